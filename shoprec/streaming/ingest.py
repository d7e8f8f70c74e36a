"""Streaming ingestion and parsing of raw review lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.operators import parsing
from shoprec.scaling.scratch import cached
from shoprec.session import run_in_parallel
from shoprec.sources.inputs import SCHEMAS
from shoprec.streaming.job import StreamJob


class ReviewIngest(StreamJob):
    """Appends each (file_name, line) exactly once: to `reviews` if valid, else to `quarantine`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.reviews = self.append_table(
            "reviews", f"file_name string, {SCHEMAS['reviews']}"
        )
        self.quarantine = self.append_table(
            "quarantine", "file_name string, reason string, line string"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("file_name", "line")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(parsing.parse_lines(batch_df)) as parsed_df:
            run_in_parallel(
                self.spark,
                partial(self.reviews.append, parsing.accepted(parsed_df), batch_id),
                partial(self.quarantine.append, parsing.rejected(parsed_df), batch_id),
            )

    def result(self) -> DataFrame:
        """Return accepted, rejected and user counts, rating sum and latest timestamp per file."""
        lines_df = self.reviews.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return lines_df.groupBy("file_name").agg(
            F.count_if(F.isnull("reason")).alias("n_accepted"),
            F.count("reason").alias("n_rejected"),
            F.count_distinct("user_id").alias("n_users"),
            F.sum("rating").alias("rating_sum"),
            F.max("ts_ms").alias("last_ts_ms"),
        )
