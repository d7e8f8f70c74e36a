"""Tests that the utilities for skewed and large tables are correct and balance work across tasks."""

import random
from functools import partial
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoprec.scaling import limits, scratch
from shoprec.scaling.blocks import PartitionedBlocks, create_iteration_session
from shoprec.scaling.ordering import with_global_row_number, select_top_k_per_group
from shoprec.scaling.skew import (
    heavy_keys,
    skew_aware_join,
    repartition_for_parallelism,
    with_salt,
)
from shoprec.session import run_in_parallel, create_local_df
from tests.support import (
    get_physical_plan,
    list_scratch_tables,
    settings,
    collect_sorted_tuples,
)

NO_COALESCING_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 25 > 0 THEN id % 500 END AS key"
    return spark.range(0, 4000, 1, 8).selectExpr("id", key_expr)


def largest_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, tiny_limits, how):
    lookup_df = spark.range(400).selectExpr("id % 300 AS key", "id AS detail")
    assert collect_sorted_tuples(
        skew_aware_join(skewed, lookup_df, "key", how)
    ) == collect_sorted_tuples(skewed.join(lookup_df, "key", how))


def test_salting_preserves_columns_with_conflicting_or_special_names(
    spark, skewed, tiny_limits
):
    df = skewed.withColumns(
        dict.fromkeys(["_salt", "_key", "pieces", "a.`b"], F.col("id"))
    )
    lookup_df = spark.range(500).selectExpr("id AS key")
    assert collect_sorted_tuples(
        skew_aware_join(df, lookup_df, "key")
    ) == collect_sorted_tuples(df.join(lookup_df, "key"))


def test_skew_aware_join_spreads_hot_key_across_partitions(spark, skewed, tiny_limits):
    lookup_df = spark.range(500).selectExpr("id AS key")
    with settings(spark, NO_COALESCING_SETTINGS):
        assert largest_partition_fraction(skewed.join(lookup_df, "key")) > 0.5
        assert (
            largest_partition_fraction(skew_aware_join(skewed, lookup_df, "key")) < 0.3
        )
        single_file_df = scratch.materialize(skewed.coalesce(1), "file")
        assert (
            largest_partition_fraction(
                skew_aware_join(single_file_df, lookup_df, "key")
            )
            < 0.3
        )
        duplicates_df = spark.range(0, 4000, 1, 64).selectExpr("bigint(0) * id AS key")
        assert (
            largest_partition_fraction(skew_aware_join(duplicates_df, lookup_df, "key"))
            < 0.5
        )


def test_overestimated_lookup_table_is_broadcast_based_on_actual_size(
    spark, skewed, tiny_limits
):
    lookup_df = spark.range(50_000).filter("id < 10").selectExpr("id AS key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 10_000}):
        assert "BroadcastHashJoin" not in get_physical_plan(
            skewed.join(lookup_df, "key", "left")
        )
        joined_df = skew_aware_join(skewed, lookup_df, "key", "left")
        joined_df.collect()
        assert (
            "SortMergeJoin"
            not in get_physical_plan(joined_df).partition("Initial Plan")[0]
        )


def test_input_size_is_estimated_from_file_sizes(spark, tmp_path):
    table_dir = tmp_path / "a b%20c"
    spark.range(0, 1000, 1, 3).write.parquet(str(table_dir))
    bytes_on_disk = sum(path.stat().st_size for path in table_dir.glob("*.parquet"))
    assert (
        limits.estimate_input_bytes(spark.read.parquet(str(table_dir)).filter("id > 5"))
        == bytes_on_disk
    )
    assert not limits.is_small_input(spark.range(10**12))


def test_only_hot_keys_are_salted(skewed):
    salted_df = with_salt(skewed, heavy_keys(skewed, "key", 200), ["id"], skewed)
    salt_counts = salted_df.groupBy("key", "piece").count().collect()
    assert {row.key for row in salt_counts if row.piece > 0} == {0}
    assert max(row["count"] for row in salt_counts) < 260
    assert sum(row["count"] for row in salt_counts) == 4000


def test_single_row_group_is_repartitioned_across_cores(spark):
    single_file_df = scratch.materialize(
        spark.range(0, 100_000, 1, 1).selectExpr("xxhash64(id)"), "file"
    )
    assert largest_partition_fraction(single_file_df) == 1
    assert (
        largest_partition_fraction(repartition_for_parallelism(single_file_df)) <= 0.51
    )


def test_global_row_numbers_follow_sort_order_across_partitions(spark, skewed):
    with settings(spark, NO_COALESCING_SETTINGS):
        numbered_df = with_global_row_number(
            skewed, [F.desc("key"), F.asc("id")], "place", start=2**40
        )
    sorted_rows = sorted(
        numbered_df.collect(), key=lambda r: (r.key is None, -(r.key or 0), r.id)
    )
    assert [row.place for row in sorted_rows] == list(range(2**40, 2**40 + 4000))
    assert len(numbered_df.inputFiles()) == 8


def test_top_k_per_group_applies_limit_before_shuffle(skewed):
    pre_shuffle_plan = get_physical_plan(
        select_top_k_per_group(skewed, ["key"], [F.desc("id")], 3)
    ).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_visiting_blocks_shuffles_only_messages(spark):
    df = (
        create_iteration_session(spark)
        .range(30)
        .selectExpr("id", "int(id % 3) AS block")
    )
    messages_df = create_local_df(
        spark, [([0, 2], 10), ([1, 2], 5)], "readers array<int>, gift bigint"
    )

    def summarize_block(block, messages):
        return pa.table(
            {"n_rows": [len(block)], "gifts": [sum(messages["gift"].to_pylist())]}
        )

    result_df = PartitionedBlocks.store(df, 3).visit(
        messages_df, ["gift"], summarize_block, "n_rows bigint, gifts bigint"
    )
    assert sorted(collect_sorted_tuples(result_df)) == [(10, 5), (10, 10), (10, 15)]
    assert get_physical_plan(result_df).count("Exchange") == 1


def test_results_are_unchanged_after_losing_shuffle_outputs_and_cached_blocks(
    spark, skewed, tiny_limits
):
    with scratch.cached(skewed.select("key").distinct()) as keys_df:
        joined_df = skew_aware_join(
            skewed, with_global_row_number(keys_df, [F.asc("key")], "place"), "key"
        )
        expected = collect_sorted_tuples(joined_df)
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().removeRdd(rdd_id)
        assert collect_sorted_tuples(joined_df) == expected


def test_iteration_session_inherits_settings_without_modifying_parent(
    spark, tiny_limits
):
    assert spark.builder.config("spark.executor.memory", "3g").getOrCreate() is spark
    assert (
        limits.MAX_ROWS_PER_KEY.of(create_iteration_session(spark))
        == limits.MAX_ROWS_PER_KEY.of(spark)
        == 8
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_DIR_SETTING)
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3), "few").inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3), "outside")
    tables_before = list_scratch_tables(spark)
    write_table = partial(scratch.materialize, outer_df, "inside")
    with pytest.raises(KeyError), scratch.scratch_scope():
        run_in_parallel(spark, write_table, write_table)
        assert len(list_scratch_tables(spark) - tables_before) == 2
        raise KeyError
    assert list_scratch_tables(spark) == tables_before
    assert outer_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = Mock(conf={})
    mock_spark.sparkContext.master = master
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.get_checkpoint_root(mock_spark)


def test_rejects_non_positive_limit(spark):
    with settings(spark, {limits.MAX_ROWS_PER_KEY.setting: 0}), pytest.raises(
        ValueError, match="keyRows"
    ):
        limits.MAX_ROWS_PER_KEY.of(spark)
