"""Streaming jobs for the serving layer: cache replication and recommendation requests."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.scaling.scratch import cached
from shoprec.serving import cache, cascade
from shoprec.streaming.job import StreamJob


class CacheReplica(StreamJob):
    """Keeps the latest write for each cache key (last write wins), regardless of arrival order.

    Expired entries are filtered on read, not deleted, so a late older write cannot replace them.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.winners = self.keyed_table(
            "winners",
            """cache_key string, write_id bigint, payload string, expires_ms bigint,
            written_ms bigint""",
            ["cache_key"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return cache.last_writes(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.winners.upsert(batch_df)

    def result(self) -> DataFrame:
        """Return the entries that have not expired as of the latest write seen."""
        latest_df = self.winners.read()
        return latest_df.filter(F.col("expires_ms") > cache.end_of_log(latest_df)).drop(
            "written_ms"
        )


class RequestServer(StreamJob):
    """Serves each request once from (user_id, entries) lists, with the popular list as fallback.

    `popular` has one row. Every micro-batch reads both DataFrames, so they should be stored tables.
    """

    def __init__(
        self, spark: SparkSession, folder: str, personal: DataFrame, popular: DataFrame
    ):
        super().__init__(spark, folder)
        self.personal, self.popular = personal, popular
        self.answers = self.append_table(
            "answers",
            """request_id bigint, user_id string, source string, asins array<string>,
            scores array<double>, n_items int""",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        requests_df = cascade.requests_to(stream_df, "recommendations")
        requests_df = requests_df.select("request_id", "user_id", "top_k")
        return requests_df.mapInArrow(
            _pre_deduplicate, requests_df.schema
        ).dropDuplicates(["request_id"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            with_lists_df = cascade.with_lists(batch_df, self.personal, self.popular)
            self.answers.append(cascade.answer(with_lists_df), batch_id)

    def result(self) -> DataFrame:
        return self.answers.read()


def _pre_deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle, which streaming `dropDuplicates` does not."""
    for batch in batches:
        yield from pa.table(batch).group_by(batch.column_names).aggregate(
            []
        ).to_batches()
