"""Predefined jobs and reports, each a function of (spark, data_dir) that returns a DataFrame.

`data_dir` holds the input tables of `shoprec.sources.inputs` and is treated as read-only. Queries
write any output to a new directory under `spark.checkpoint.dir`. Each module has a companion
`_sql` module with equivalent DuckDB queries, which the tests use as a reference.
"""
