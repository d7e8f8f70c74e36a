"""Batch and streaming readers for the shop's input tables, using explicit schemas."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "reviews": """
        user_id string, parent_asin string, rating double, ts_ms bigint, asin string,
        title string, text string, images array<struct<url:string,kind:string>>,
        helpful_vote bigint, verified_purchase boolean""",
    "review_lines": "line_id bigint, file_name string, line string",
    "products": """
        parent_asin string, title string, price string, main_category string, store string,
        features array<string>, description array<string>, details string""",
    "model_users": "user_idx bigint, user_id string, factors array<float>, embedding array<float>",
    "model_products": """
        item_idx bigint, parent_asin string, factors array<float>, embedding array<float>""",
    "model_layers": "layer bigint, weights array<array<float>>, bias array<float>",
    "stored_lists": "user_idx bigint, recommendations array<struct<item_idx:bigint,rating:float>>",
    "cache_writes": """
        write_id bigint, cache_key string, payload string, written_ms bigint, ttl_seconds bigint""",
    "rec_requests": """
        request_id bigint, requested_ms bigint, endpoint string, user_id string, top_k int""",
    "model_runs": """
        run_id string, experiment string, run_name string, status string, started_ms bigint,
        ended_ms bigint, params array<struct<key:string,value:string>>""",
    "run_metrics": """
        run_id string, metric string, step bigint, metric_value double, logged_ms bigint""",
}

FILES_PER_BATCH = 10_000


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from `data_dir`."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_input_path(data_dir, name))


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_input(spark, data_dir, name) for name in names]


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    # The file source requires a directory or a glob; the glob also matches single-file tables.
    pattern = posixpath.join(data_dir, f"{{{name}.parquet}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)


def read_review_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines and their `file_name` from JSON Lines files or a `.parquet` landing table."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(SCHEMAS["review_lines"]).parquet(path)
    return _with_file_name(spark.read.text(path))


def stream_review_files(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream raw lines and their `file_name` from JSON Lines files as they arrive in `folder`."""
    return _with_file_name(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(folder)
    )


def _with_file_name(text_df: DataFrame) -> DataFrame:
    file_name = F.col("_metadata.file_name").alias(
        "file_name", metadata={"source": "path"}
    )
    return text_df.select(file_name, F.col("value").alias("line"))
