"""Row numbering and top-k selection that avoid sorting a large table in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoprec.scaling.scratch import materialize


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers beginning at `start`. `order_by` must have no ties.

    Each range partition is numbered independently, then offset by the preceding row count. The
    partitions are materialized first because recomputing them could change the range boundaries.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        ),
        "ranges",
    )
    partition_stats = (
        partitioned_df.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (
        1 + max((partition_id for partition_id, _, _ in partition_stats), default=0)
    )
    for partition_id, first_id, n_rows in sorted(partition_stats):
        offsets[partition_id] = start - first_id
        start += n_rows
    offset = F.expr(f"array({', '.join(map(str, offsets))})[_range]")
    return partitioned_df.select(*df.columns, (F.col("_id") + offset).alias(output_col))


def select_top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, output_col: str = "position"
) -> DataFrame:
    """Return the top `k` rows with 1-based positions. Each task emits only its local top `k`."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn(output_col, position)


def select_top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    k: int | Column,
    output_col: str = "position",
) -> DataFrame:
    """Return the top `k` rows of each group with 1-based positions.

    For a constant `k`, Spark limits each group to `k` rows per task before the shuffle, so a large
    group never ends up in a single partition in full.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, position).filter(F.col(output_col) <= k)
