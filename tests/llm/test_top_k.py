"""Test the pruned top-k inner product search against a brute-force reference."""

import numpy as np
import pytest

from shoprec.llm import queries, queries_sql
from shoprec.llm.norm_buckets import INT64, TopKSearch, Vectors
from shoprec.llm.tables import SCHEMAS
from shoprec.llm.top_k import quantize, top_inner_products
from shoprec.session import create_local_df
from tests.llm.support import MANY_PARTITIONS_SETTINGS, with_conflicting_columns
from tests.support import assert_same_table, settings, sql, collect_sorted_tuples

INTEGER_EMBEDDING_SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_top_k(query_vectors, candidates, k):
    rows = []
    for query_id, query in query_vectors:
        inner_products = (
            (sum(map(int.__mul__, query, v)), i) for i, v in candidates if i != query_id
        )
        top_k = sorted(
            (-min(max(score, INT64.min), INT64.max), i) for score, i in inner_products
        )[:k]
        rows += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
        ]
    return sorted(rows)


def sample(distribution, n):
    rng = np.random.default_rng(0)
    if distribution == "varied lengths":
        values = rng.normal(size=(n, 16)) * rng.lognormal(4, 1.5, (n, 1))
    elif distribution == "tight clusters":
        values = rng.normal(size=(40, 16))[rng.integers(40, size=n)] + rng.normal(
            0, 0.02, (n, 16)
        )
        values *= 1000 / np.linalg.norm(values, axis=1, keepdims=True)
    else:
        values = rng.integers(-1, 2, (n, 3))
    return values.astype(np.int64)


@pytest.mark.parametrize(
    "shape, share", [("varied lengths", 0.1), ("tight clusters", 0.2)]
)
def test_norm_or_coordinate_pruning_skips_most_inner_products(shape, share):
    values = sample(shape, 10_000)
    vectors = Vectors(np.arange(len(values)), values, np.linalg.norm(values, axis=1))
    search = TopKSearch(vectors[:30], 5, True, np.full(30, INT64.min))
    for bucket in vectors.buckets():
        search.visit(bucket)
    rows = list(enumerate(values.tolist()))
    expected = [
        (query_id, i, score)
        for query_id, _, i, score in brute_force_top_k(rows[:30], rows, 5)
    ]
    assert [tuple(row.values()) for row in search.results().to_pylist()] == expected
    assert search.n_verified < share * 30 * len(values)


@pytest.mark.parametrize("shape", ["varied lengths", "tight clusters", "many ties"])
def test_ranking_is_exact_across_blocks_and_partitions(spark, shape):
    rows = list(enumerate(sample(shape, 3000).tolist()))
    df = create_local_df(spark, rows, INTEGER_EMBEDDING_SCHEMA)
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        actual_df = top_inner_products(
            df.filter("vec_id % 50 = 0"), df, block_values=400
        )
    assert sorted(collect_sorted_tuples(actual_df)) == brute_force_top_k(
        rows[::50], rows, 10
    )


def test_ranking_is_exact_for_overflowing_short_empty_and_duplicate_vectors(spark):
    rows = [
        (1, [2**30 + 1, 3]),
        (2, [2**30 + 1, 2]),
        (3, [2**30 + 1, 1, 9]),
        (4, []),
        (5, [0, 0]),
    ]
    rows += [(6, [-1]), (7, [2**62, 2**62]), (8, [-(2**62), 5])]
    invalid_rows = [(None, [1, 1]), (9, None), (10, [1, None])]
    df = with_conflicting_columns(
        create_local_df(
            spark, [*rows, rows[0], *invalid_rows], INTEGER_EMBEDDING_SCHEMA
        )
    )
    actual_df = top_inner_products(df, df, k=20)
    assert sorted(collect_sorted_tuples(actual_df)) == brute_force_top_k(
        rows, [*rows, rows[0]], 20
    )


def test_only_finite_vectors_are_quantized(spark):
    vectors = [
        [0.5, -1e-9],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [1e300],
    ]
    df = create_local_df(spark, enumerate(vectors), SCHEMAS["embeddings"]).orderBy(
        "vec_id"
    )
    actual = [row[0] for row in df.select(quantize("embedding")).collect()]
    assert actual == [[512, -1], [], None, None, None, None, [INT64.max]]


def test_nearest_vectors_query_matches_reference_sql(spark, large_shop):
    expected = sql(large_shop, queries_sql.NEAREST_VECTORS)
    assert_same_table(queries.nearest_vectors(spark, large_shop).toArrow(), expected)
