"""Tests for exact and approximate top-k on multi-block catalogs. All vectors are synthetic."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoprec.functions.matrices import from_matrix, to_matrix
from shoprec.models import retrieval
from shoprec.models.approximate import (
    measure_recall,
    recommend_from_cells,
    recommend_in_two_steps,
)
from shoprec.models.model import Model
from shoprec.models.scorers import DotProductScorer
from shoprec.queries import deployed
from shoprec.scaling import limits
from shoprec.scaling.scratch import materialize
from shoprec.session import create_local_df
from tests.support import get_physical_plan, settings, collect_sorted_tuples


def create_synthetic_model(
    spark, user_vectors, item_vectors, scorer=DotProductScorer()
):
    def create_vector_df(vectors, idx_col, id_col):
        indices = pa.array(np.arange(len(vectors)))
        columns = {idx_col: indices, id_col: indices.cast(pa.string())}
        table = pa.table({**columns, "vector": from_matrix(np.float32(vectors))})
        return materialize(spark.createDataFrame(table), id_col)

    vector_dfs = create_vector_df(
        user_vectors, "user_idx", "user_id"
    ), create_vector_df(item_vectors, "item_idx", "parent_asin")
    return Model(*vector_dfs, scorer)


def directions(seed, n):
    vectors = np.random.default_rng(seed).normal(size=(n, 8))
    return np.float32(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))


def test_task_count_scales_to_bound_pairs_per_task(spark):
    model = create_synthetic_model(spark, directions(0, 2000), directions(1, 1280))
    for max_pairs_per_task, n_tasks in [(4000, 5), (1000, 20)]:
        with settings(spark, {limits.MAX_PAIRS_PER_TASK.setting: max_pairs_per_task}):
            recs_df = retrieval.recommend(model, 3)
        partition_sizes = [
            n for _, n in recs_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert len(partition_sizes) == n_tasks
        assert (
            max(partition_sizes) * 1280 * DotProductScorer.pair_cost
            < 1.5 * max_pairs_per_task
        )


def test_top_k_over_forty_blocks_is_exact_and_shuffles_few_candidates(spark):
    user_vectors = directions(0, 300)
    item_vectors = directions(1, 4000)
    model = create_synthetic_model(spark, user_vectors, item_vectors)
    k_per_user = F.col("user_idx") % 11
    with settings(spark, {limits.VECTOR_BLOCK_BYTES.setting: 5200}):
        with patch.object(retrieval, "_merge", wraps=retrieval._merge) as merge_spy:
            recs_df = retrieval.recommend(model, k_per_user)
    expected_ranking = np.argsort(
        -user_vectors.astype(float) @ item_vectors.T.astype(float), axis=1
    )
    actual = dict(recs_df.select("user_idx", "recommendations.item_idx").collect())
    assert actual == {
        user: expected_ranking[user, : user % 11].tolist() for user in range(300)
    }
    n_shuffled = sum(call.args[1].count() for call in merge_spy.call_args_list)
    assert n_shuffled < 15 * sum(map(len, actual.values()))
    assert "row_number(), 10, Partial" in get_physical_plan(recs_df)


@pytest.mark.parametrize("tastes", ["sparse", "signed", "of any length"])
def test_cell_search_reaches_90_percent_recall_on_large_catalog(spark, tastes):
    rng = np.random.default_rng(0)
    shape = (100_500, 10)
    vectors = (
        rng.gamma(0.4, size=shape) if tastes == "sparse" else rng.normal(size=shape)
    )
    if tastes != "of any length":
        vectors *= (
            rng.uniform(0.9, 1.1, (shape[0], 1))
            / np.linalg.norm(vectors, axis=1)[:, None]
        )
    model = create_synthetic_model(spark, vectors[:500], vectors[500:])
    ranked_df = materialize(recommend_from_cells(model, 10), "ranked")
    assert ranked_df.count() == 5000
    n_distinct_items = ranked_df.select("parent_asin").distinct().count()
    assert n_distinct_items > (1000 if tastes == "of any length" else 3000)
    assert measure_recall(model, ranked_df, 10) >= 0.9


def test_two_stage_retrieval_reaches_90_percent_recall_on_large_catalog(
    spark, large_shop
):
    network = deployed.network(spark, large_shop)
    rng = np.random.default_rng(0)
    user_vectors, item_vectors = (
        to_matrix(df.toArrow()["vector"]) for df in (network.users, network.items)
    )
    item_vectors = rng.multivariate_normal(
        item_vectors.mean(axis=0), np.cov(item_vectors.T), 100_000
    )
    model = create_synthetic_model(
        spark, user_vectors[:100], item_vectors, network.scorer
    )
    assert measure_recall(model, recommend_in_two_steps(model, 10), 10) >= 0.9


def test_splitting_skewed_cells_preserves_results_and_low_effort_reduces_recall(spark):
    duplicate_vectors = np.repeat(directions(2, 1), 700, axis=0)
    model = create_synthetic_model(
        spark, directions(0, 200), np.vstack([directions(1, 1400), duplicate_vectors])
    )
    baseline_df = materialize(recommend_from_cells(model, 1, effort=0.1), "ranked")
    with settings(
        spark,
        {limits.VECTOR_BLOCK_BYTES.setting: 1000, limits.MAX_ROWS_PER_KEY.setting: 3},
    ):
        assert collect_sorted_tuples(
            recommend_from_cells(model, 1, effort=0.1)
        ) == collect_sorted_tuples(baseline_df)
    assert 0.3 < measure_recall(model, baseline_df, 1) < 0.9


@pytest.mark.parametrize("ties", ["item_idx", "parent_asin"])
def test_top_k_over_multiple_blocks_needs_no_extra_shuffle(spark, ties):
    user_vectors = np.vstack([directions(0, 40), np.zeros((1, 8))])
    item_vectors = np.tile(
        directions(1, 100) * np.float32(np.linspace(0.1, 2, 100))[:, None], (5, 1)
    )
    model = create_synthetic_model(spark, user_vectors, item_vectors)
    with settings(spark, {limits.VECTOR_BLOCK_BYTES.setting: 5200}):
        recs_df = retrieval.recommend(model, F.col("user_idx") * 3, ties=ties)
    assert get_physical_plan(recs_df).count("Exchange") == 1
    actual = dict(recs_df.select("user_idx", "recommendations.item_idx").collect())
    tie_break_order = sorted(range(500), key=str if ties == "parent_asin" else int)
    for user, vector in enumerate(user_vectors):
        scores = DotProductScorer().pairs(np.tile(vector, (500, 1)), item_vectors)
        assert (
            actual[user]
            == sorted(tie_break_order, key=lambda item: -scores[item])[: user * 3]
        )


def find_vector_pair_plan_nodes(df):
    """Return the physical plan nodes that hold both a user and an item vector in one row."""
    return [
        node
        for node in get_physical_plan(df).splitlines()
        if "_user#" in node and "_item#" in node
    ]


@pytest.mark.parametrize("block_bytes", [150, 2**20])
def test_rerank_avoids_copying_vectors_and_keeps_duplicate_candidates(
    spark, block_bytes
):
    user_vectors = directions(0, 6)
    item_vectors = np.tile(directions(1, 20), (2, 1))
    candidate_items = np.random.default_rng(0).integers(45, size=(8, 25)).tolist()
    rows = [
        (u, item, i)
        for u in range(8)
        for i, item in enumerate([*candidate_items[u][: u * 5], None])
    ]
    candidates_df = create_local_df(
        spark, rows, "user_idx bigint, item_idx bigint, place int"
    )
    with settings(spark, {limits.VECTOR_BLOCK_BYTES.setting: block_bytes}):
        reranked_df = retrieval.rerank(
            create_synthetic_model(spark, user_vectors, item_vectors), candidates_df, 7
        )
    assert not find_vector_pair_plan_nodes(reranked_df)
    actual = reranked_df.sort("user_idx", "position").collect()
    expected = []
    for user, vector in enumerate(user_vectors):
        scores = DotProductScorer().pairs(np.tile(vector, (40, 1)), item_vectors)
        ranked_items = sorted(
            (-scores[item], item)
            for item in candidate_items[user][: user * 5]
            if item < 40
        )
        expected += [(user, item, -neg_score) for neg_score, item in ranked_items[:7]]
    assert [(row.user_idx, row.item_idx, row.score) for row in actual] == expected
    assert len(
        {(row.user_idx, row.item_idx, row.place) for row in actual} & {*rows}
    ) == len(actual)


def test_cell_search_shuffles_users_once_regardless_of_cells_probed(spark):
    model = create_synthetic_model(
        spark, directions(0, 50), np.tile(directions(1, 300), (3, 1))
    )
    ranked_df = recommend_from_cells(model, 4, effort=100)
    assert get_physical_plan(ranked_df).count("Exchange") == 1
    assert collect_sorted_tuples(ranked_df) == collect_sorted_tuples(
        retrieval.explode_recommendations(retrieval.recommend(model, 4))
    )
