"""Blocks co-partitioned with a bucketed table to avoid shuffling its rows."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from shoprec.scaling.blocks import PartitionedBlocks, configure_shuffle_partitions
from shoprec.scaling.scratch import checkpoint

BUCKET_COLUMN = "bucket"
BUCKETING_SETTING = "spark.sql.sources.bucketing.enabled"


@dataclass(frozen=True)
class BucketedBlocks(PartitionedBlocks):
    """`PartitionedBlocks` with one bucket per task. Rows in their block's bucket skip the shuffle.

    Spark assigns buckets by hash, so `labels` holds one value per task that hashes to its bucket.
    """

    labels: tuple[int, ...] = ()

    @classmethod
    def store(cls, df: DataFrame, n_blocks: int, *sort_cols: str) -> BucketedBlocks:
        spark = df.sparkSession
        n_tasks = configure_shuffle_partitions(spark, n_blocks)
        # Lets Spark cogroup on (bucket, block) without reshuffling rows partitioned by bucket.
        spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
        blocks = cls(df, n_blocks, n_tasks, labels=_find_bucket_labels(spark, n_tasks))
        sorted_df = blocks._shuffled(df).sortWithinPartitions(
            BUCKET_COLUMN, "block", *sort_cols
        )
        return replace(blocks, rows=checkpoint(sorted_df))

    def write(self, df: DataFrame, block: Column, path: str) -> DataFrame:
        """Write `df` to a new Parquet directory, bucketed by `block`, and read it back.

        Spark keeps bucketing metadata only in its catalog, so a table is registered temporarily.
        """
        spark = df.sparkSession
        table_name = f"shoprec_{uuid.uuid4().hex}"
        if spark.conf.get(BUCKETING_SETTING).lower() == "false":
            df.write.parquet(path, compression="zstd")
            return spark.read.schema(df.schema).parquet(path)
        writer = df.withColumn(BUCKET_COLUMN, self._label(block)).write.bucketBy(
            self.n_tasks, BUCKET_COLUMN
        )
        writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")
        try:
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")

    def copies(self, messages: DataFrame, columns: Sequence[str]) -> DataFrame:
        keep_bucket = BUCKET_COLUMN in messages.columns and self.routes is None
        return super().copies(
            messages, [*columns, BUCKET_COLUMN] if keep_bucket else columns
        )

    def grouped_alike(self, *dfs: DataFrame) -> GroupedData:
        """Union the DataFrames, filling missing columns with nulls, and group them by `block`."""
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        return reduce(union, map(self._placed, dfs)).groupBy(BUCKET_COLUMN, "block")

    @cached_property
    def _groups(self) -> GroupedData:
        return self.rows.groupBy(BUCKET_COLUMN, "block")

    def _label(self, block: Column) -> Column:
        """Return the bucket label for `block`. IDs beyond the last block wrap round-robin."""
        labels = F.expr(f"array({', '.join(map(str, self.labels))})")
        return labels[block % self.count % self.n_tasks]

    def _shuffled(self, df: DataFrame) -> DataFrame:
        labelled_df = df.withColumn(BUCKET_COLUMN, self._label(F.col("block")))
        return labelled_df.repartition(self.n_tasks, BUCKET_COLUMN)

    def _placed(self, df: DataFrame) -> DataFrame:
        if BUCKET_COLUMN not in df.columns:
            return self._shuffled(df)
        is_colocated = F.col(BUCKET_COLUMN) == self._label(F.col("block"))
        return self._shuffled(df.filter(~is_colocated)).union(df.filter(is_colocated))


def _find_bucket_labels(spark: SparkSession, n_buckets: int) -> tuple[int, ...]:
    """Return the smallest non-negative integer that Spark hashes to each bucket."""
    bucket_labels, n_candidates = [], 16 * n_buckets
    while len(bucket_labels) < n_buckets:
        by_bucket = spark.range(n_candidates).groupBy(
            F.pmod(F.hash(F.col("id").cast("int")), n_buckets)
        )
        bucket_labels, n_candidates = by_bucket.min("id").collect(), 2 * n_candidates
    return tuple(label for _, label in sorted(bucket_labels))
