"""Block-partitioned data for iterative jobs, shuffled and sorted once and then reused."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from shoprec.functions.bundles import bundle, bundle_schema
from shoprec.scaling import limits
from shoprec.scaling.scratch import checkpoint
from shoprec.session import clone_session

ITERATION_SETTINGS = {
    # Blocks are already balanced, so AQE has nothing to improve. With it disabled, a chain of
    # steps runs as one job, and checkpoints preserve their partitioning and sort order.
    "spark.sql.adaptive.enabled": "false",
    # Lets identical steps reuse their generated code.
    "spark.sql.codegen.useIdInClassName": "false",
    # Otherwise shuffle files from every step accumulate until the next JVM garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def create_iteration_session(spark: SparkSession) -> SparkSession:
    """Clone `spark` with settings tuned for `PartitionedBlocks`."""
    return clone_session(spark, ITERATION_SETTINGS)


def configure_shuffle_partitions(spark: SparkSession, n_blocks: int) -> int:
    """Set and return an iteration session's shuffle partition count for `n_blocks` blocks."""
    n_tasks = min(n_blocks, limits.get_target_task_count(spark))
    # With AQE disabled, nothing else sizes this session's other shuffles to the data.
    spark.conf.set("spark.sql.shuffle.partitions", n_tasks)
    return n_tasks


@dataclass(frozen=True)
class PartitionedBlocks:
    """Checkpointed rows split into `n_tasks` partitions by `block`, an ID in [0, `count`).

    Each message sent to the blocks lists its destination blocks in `readers`. Hot keys are needed
    by nearly every block, so their messages leave it empty and use the fixed `routes` table.
    """

    rows: DataFrame
    count: int
    n_tasks: int
    routes: DataFrame | None = None

    @classmethod
    def store(cls, df: DataFrame, n_blocks: int, *sort_cols: str) -> PartitionedBlocks:
        """Partition `df` by block, sort each block by `sort_cols` and checkpoint the result.

        `df` must belong to a session from `create_iteration_session`.
        """
        n_tasks = configure_shuffle_partitions(df.sparkSession, n_blocks)
        sorted_df = df.repartitionById(n_tasks, "block").sortWithinPartitions(
            "block", *sort_cols
        )
        return cls(checkpoint(sorted_df), n_blocks, n_tasks)

    def with_routes(
        self, key_blocks: DataFrame, key: str, fan_out: int
    ) -> PartitionedBlocks:
        """Build hot-key routes from (`key`, block) rows, in chunks of at most `fan_out` blocks."""
        chunk_id = F.floor(F.col("block") / fan_out).alias("piece")
        routes = key_blocks.groupBy(key, chunk_id).agg(
            F.collect_set("block").alias("readers")
        )
        return replace(self, routes=checkpoint(routes))

    def copies(self, messages: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replicate each message's `columns` per destination `block`. `columns[0]` is the key."""
        return self._addressed(messages, columns).selectExpr(
            "explode(readers) AS block", *columns
        )

    def bundles(self, messages: DataFrame) -> DataFrame:
        """Replicate each message's key and vector like `copies`, batched into compressed rows."""
        schema = bundle_schema(dict(messages.dtypes)["key"])
        return self._addressed(messages, ["key", "vector"]).mapInArrow(bundle, schema)

    def _addressed(self, messages: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Resolve each message's destination blocks, looking up hot keys in `routes`.

        Route chunks are repartitioned before replication so no task handles an entire hot key.
        """
        routed = messages.select("readers", *columns)
        if self.routes is not None:
            hot_df = (
                routed.filter("size(readers) = 0")
                .drop("readers")
                .join(self.routes, columns[0])
            )
            chunks = hot_df.repartition(self.n_tasks, columns[0], "piece").drop("piece")
            routed = routed.unionByName(chunks)
        return routed

    def grouped_alike(self, df: DataFrame) -> GroupedData:
        """Co-partition `df` with the blocks and group it by `block`.

        Partitions by ID because hashing so few distinct values would leave some tasks idle.
        """
        return df.repartitionById(self.n_tasks, "block").groupBy("block")

    def visit(
        self,
        messages: DataFrame,
        columns: Sequence[str],
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each block and its replicated messages. Only messages are shuffled."""
        return self.deliver(self.copies(messages, columns), func, schema)

    def deliver(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with `messages` on `block` and apply `func` to each group."""

        # Spark inspects the callable's argument count, so it must be a plain function.
        def apply_func(block_rows: pa.Table, block_messages: pa.Table) -> pa.Table:
            return func(block_rows, block_messages)

        return self._groups.cogroup(self.grouped_alike(messages)).applyInArrow(
            apply_func, schema
        )

    @cached_property
    def _groups(self) -> GroupedData:
        return self.rows.groupBy("block")
