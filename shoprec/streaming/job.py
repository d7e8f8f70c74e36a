"""Base class for exactly-once streaming jobs, with tables and checkpoint in one directory."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoprec.scaling.scratch import scratch_scope
from shoprec.sources.increments import AppendTable, KeyedTable

# Tables used for lookups are partitioned by bucket, so a micro-batch reads only affected buckets.
# Jobs that expect more keys should use more buckets. The count cannot change after the first run.
N_BUCKETS = 32


class StreamJob(ABC):
    """A streaming job that maintains tables in `folder`. Reusing the folder resumes the job.

    After a restart, Spark replays the unfinished micro-batch with the same batch ID, so
    `write_batch` must be idempotent. No job uses a watermark: late data is always processed,
    however late it arrives.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for the micro-batches processed so far."""

    def start(self, stream_df: DataFrame, **trigger_kwargs) -> StreamingQuery:
        """Start or resume the query, passing any keyword arguments to `DataStreamWriter.trigger`."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(scratch_scope()(self.write_batch))
        )
        return (writer.trigger(**trigger_kwargs) if trigger_kwargs else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def keyed_table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        partition_col: str | None = None,
    ) -> KeyedTable:
        """Return a table in the job's directory that supports upserts by key."""
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, keys, partition_col
        )

    def append_table(self, name: str, schema: str) -> AppendTable:
        """Return an append-only table in the job's directory."""
        return AppendTable(self.spark, f"{self.folder}/{name}", schema)
