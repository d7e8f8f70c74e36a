"""Skew handling for joins and aggregations in which one key or file dominates the work."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shoprec.scaling import limits
from shoprec.scaling.scratch import materialize

# A key outside the 10,000 most frequent holds less than 1/10,000 of the rows, so it is joined
# without salting. This also bounds the size of the broadcast list of salted keys.
MAX_SALTED_KEYS = 10_000
# Expected number of sampled rows for a key with `MAX_ROWS_PER_KEY` rows when estimating key sizes.
SAMPLES_PER_SALT = 50
# On-disk bytes per task: the minimum worth a task, and the size at which scans split on their own.
MIN_TASK_BYTES = 128 * 2**10
ROW_GROUP_BYTES = 128 * 2**20
# Temporary columns for salted joins, with random suffixes to avoid name collisions.
KEY, PIECES, SALT = (
    f"{name}_{uuid.uuid4().hex[:12]}" for name in ("key", "pieces", "salt")
)


def hash_bucket(n_buckets: int | Column, *columns: str | Column) -> Column:
    """Hash `columns` to a deterministic bucket ID in [0, `n_buckets`)."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_buckets)).cast("int")


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Spread `df` across cores before expensive per-row work, such as parsing or exploding.

    Shuffles only tables with too few row groups to saturate the cluster; large ones are unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = limits.estimate_input_bytes(df)
    n_tasks = int(min(n_cores, input_bytes / MIN_TASK_BYTES))
    if n_tasks < 2 or input_bytes >= n_cores * ROW_GROUP_BYTES:
        return df
    return df.repartition(n_tasks, *keys)


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    traffic: DataFrame | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key, salting hot keys to avoid skew.

    If neither side is small, each hot key in `df` is salted across several tasks and only the
    matching rows of `lookup_df` are replicated. `traffic` is an optional, cheaper DataFrame with
    the same keys as `df`, used to detect hot keys. `how` must be inner, left, left_semi or
    left_anti. Spark decides whether to broadcast unless `strategy` specifies a join hint.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    traffic = df if traffic is None else traffic
    skip_salting = limits.is_small_input(traffic) or (
        strategy is None and limits.is_small_input(lookup_df)
    )
    hot_keys = None if skip_salting else _find_hot_keys(traffic, join_keys)
    salt_cols = [] if hot_keys is None else [SALT]
    if salt_cols:
        df, lookup_df = _salt_join_inputs(df, lookup_df, join_keys, hot_keys)
    return df.join(
        lookup_df.hint(strategy) if strategy else lookup_df, join_keys + salt_cols, how
    ).drop(*salt_cols)


def _salt_join_inputs(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    def with_salt_count(side_df: DataFrame) -> DataFrame:
        joined_df = side_df.join(
            F.broadcast(hot_keys), F.xxhash64(*join_keys) == F.col(KEY), "left"
        )
        return joined_df.withColumn(PIECES, F.coalesce(PIECES, F.lit(1))).drop(KEY)

    # Numeric columns spread the rows within a file, and the partition ID spreads exact duplicates.
    # Unlike a random salt, both are deterministic across task retries.
    numeric_names = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    numeric_cols = [f"`{name.replace('`', '``')}`" for name in numeric_names]
    salt = hash_bucket(F.col(PIECES), F.spark_partition_id(), *numeric_cols)
    salted_df = with_salt_count(df).withColumn(SALT, salt)
    all_salts = F.explode(F.sequence(F.lit(0), F.col(PIECES) - 1))
    replicated_df = with_salt_count(lookup_df).withColumn(SALT, all_salts)
    return salted_df.drop(PIECES), replicated_df.drop(PIECES)


def _find_hot_keys(df: DataFrame, join_keys: list[str]) -> DataFrame | None:
    """Return the hash and salt count of each key too frequent for one task, or None if none is.

    Key sizes are estimated from a sample. Errors affect only partitioning, never the result.
    """
    spark = df.sparkSession
    max_rows_per_key = limits.MAX_ROWS_PER_KEY.of(spark)
    fraction = min(1.0, SAMPLES_PER_SALT / max_rows_per_key)
    salt_count = F.ceil(F.col("count") / (fraction * max_rows_per_key))
    hot_keys = (
        df.select(F.xxhash64(*join_keys).alias(KEY))
        .sample(fraction=fraction, seed=0)
        .groupBy(KEY)
        .count()
        .filter(salt_count > 1)
        .orderBy(F.desc("count"))
        .limit(MAX_SALTED_KEYS)
        .select(
            KEY,
            F.least(salt_count, F.lit(limits.get_target_task_count(spark))).alias(
                PIECES
            ),
        )
        .collect()
    )
    values = ", ".join(f"({key_hash}L, {n_salts})" for key_hash, n_salts in hot_keys)
    return spark.sql(f"VALUES {values} AS hot({KEY}, {PIECES})") if hot_keys else None


def heavy_keys(
    df: DataFrame, key: str, max_rows: int, rows_per_salt: int | None = None
) -> DataFrame | None:
    """Return each `key` with over `max_rows` rows and its salt count (`n_pieces`), or None.

    Each salt value gets about `rows_per_salt` rows, which defaults to `max_rows`.
    """
    salt_count = (
        F.ceil(F.col("count") / (rows_per_salt or max_rows))
        .cast("int")
        .alias("n_pieces")
    )
    hot_keys = (
        df.groupBy(key)
        .count()
        .filter(F.col("count") > max_rows)
        .select(key, salt_count)
    )
    return None if hot_keys.isEmpty() else materialize(hot_keys, "heavy-keys")


def with_salt(
    df: DataFrame,
    hot_keys: DataFrame | None,
    hash_cols: Sequence[str],
    traffic: DataFrame,
) -> DataFrame:
    """Add a salt (`piece`) and salt count (`n_pieces`) that split each hot key evenly.

    `hot_keys` is the output of `heavy_keys`; all other keys get a single salt value. Rows that
    share a key must differ in `hash_cols`.
    """
    if hot_keys is None:
        return df.withColumns({"n_pieces": F.lit(1), "piece": F.lit(0)})
    joined_df = skew_aware_join(
        df, hot_keys, hot_keys.columns[0], "left", traffic
    ).fillna({"n_pieces": 1})
    return joined_df.withColumn("piece", hash_bucket(F.col("n_pieces"), *hash_cols))
