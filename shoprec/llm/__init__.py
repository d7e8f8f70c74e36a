"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Those that add columns preserve all rows and existing columns,
overwriting an input column only if an added column has the same name. `queries` runs each operator
on a data directory. Nothing outside this package depends on it.
"""
