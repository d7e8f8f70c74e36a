"""Edge-case tests for the parsing, indexing, splitting and estimation operators."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.ml.feature import StringIndexer
from shoprec.operators import profiling, split, vocabulary
from shoprec.operators.reviews import identified
from shoprec.operators.vocabulary import USER_AXIS
from shoprec.queries import features, popularity
from shoprec.queries.profiling import approx_dataset_stats
from shoprec.session import create_local_df
from shoprec.sources.inputs import read_input
from tests.support import (
    get_physical_plan,
    create_ratings_df,
    fetch_sql_rows,
    collect_sorted_tuples,
)

# Synthetic input lines, most of them intentionally malformed.
VALID_LINE = '{"user_id": "ann", "parent_asin": "P", "rating": 4, "timestamp": 7}'
EXPECTED_REJECTION_REASONS = {
    VALID_LINE: None,
    VALID_LINE.replace("{", '{"images": "none", "title": 5, '): None,
    VALID_LINE.replace("{", '{"rating": "first of two", '): None,
    VALID_LINE.replace("{", '{"title": {"a": 1, "a": 2}, '): None,
    VALID_LINE.replace("user_id", r"user_id"): None,
    VALID_LINE.replace('"user_id": "ann"', r'"user_id": 5'): "bad_user",
    VALID_LINE.replace('"ann"', "\t true"): "bad_user",
    VALID_LINE.replace('"P"', '["P"]'): "bad_product",
    VALID_LINE.replace("4", '"NaN"'): "bad_rating",
    VALID_LINE.replace("4", '""'): "bad_rating",
    VALID_LINE.replace("7", "7.0"): "bad_time",
    VALID_LINE.replace("7", str(2**63)): "bad_time",
    VALID_LINE.replace("4", "NaN"): "not_object",
    VALID_LINE.replace("4", "04"): "not_object",
    VALID_LINE.replace("}", ",}"): "not_object",
    VALID_LINE.replace("{", '{"extra": [1, }, '): "not_object",
    f'{VALID_LINE}], "seal": 1}}': "not_object",
    f'{VALID_LINE}], "found": [{VALID_LINE}': "not_object",
    f'{VALID_LINE}], "other": [1': "not_object",
    f'{VALID_LINE}, "text": {VALID_LINE}': "not_object",
    f'{VALID_LINE}}}, "other": {{"text": 1': "not_object",
    " \t": "blank",
}


def test_vocabulary_indices_match_mllib_string_indexer(spark, shop):
    reviews_df = identified(read_input(spark, shop, "reviews"))
    labels = StringIndexer(inputCol="user_id", outputCol="index").fit(reviews_df).labels
    vocabulary_df = vocabulary.build_vocabulary(reviews_df, USER_AXIS).select(
        "user_idx", "user_id"
    )
    assert sorted(collect_sorted_tuples(vocabulary_df)) == list(enumerate(labels))


def test_extend_vocabulary_is_idempotent(spark):
    existing_df = create_local_df(
        spark, [("old", 7)], "user_id string, user_idx bigint"
    )
    reviews_df = create_ratings_df(
        spark, [(user, "P", None, None) for user in ["b", "a", "c", "c", None]]
    )
    extended_once_df = vocabulary.extend_vocabulary(existing_df, reviews_df, USER_AXIS)
    extended_twice_df = vocabulary.extend_vocabulary(
        extended_once_df, reviews_df, USER_AXIS
    )
    expected = [("a", 9, False), ("b", 10, False), ("c", 8, False), ("old", 7, False)]
    assert (
        collect_sorted_tuples(extended_twice_df.select("user_id", "user_idx", "is_new"))
        == expected
    )


TIMESTAMP_CASES = {
    "one": [5],
    "mostly equal": [1] * 9 + [2],
    "extremes": [-(2**63), -1, 0, 2**63 - 3, 2**63 - 2, 2**63 - 1],
    "dense": [
        1_700_000_000_000 + t for t in random.Random(0).choices(range(10**7), k=40_000)
    ],
}


@pytest.mark.parametrize("times", TIMESTAMP_CASES.values(), ids=TIMESTAMP_CASES)
@pytest.mark.parametrize("share", ["0.1", "0.8"])
def test_time_cutoff_is_exact_quantile(spark, times, share):
    reviews_df = create_local_df(spark, zip([*times, None]), "ts_ms bigint")
    rank = math.ceil(Fraction(share) * len(times))
    assert split.find_time_cutoff(reviews_df, float(share)) == sorted(times)[rank - 1]


@pytest.mark.parametrize("folder", ["shop", "odd_shop"])
def test_approx_time_cutoff_is_within_two_percentage_points(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    report = features.approx_time_cut(spark, data_dir).first()
    timestamps = [
        row["ts_ms"]
        for row in fetch_sql_rows(data_dir, "FROM reviews WHERE ts_ms IS NOT NULL")
    ]
    assert report.cut_ms in timestamps
    assert (
        report.n_before
        == sum(ts < report.cut_ms for ts in timestamps)
        <= 0.82 * len(timestamps)
    )
    assert report.n_before + timestamps.count(report.cut_ms) >= 0.78 * len(timestamps)
    assert report.n_before + report.n_from == report.n_timed == len(timestamps)


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark, shop):
    estimate = approx_dataset_stats(spark, shop).first()
    counts_sql = (
        "SELECT count(DISTINCT user_id) u, count(DISTINCT parent_asin) p FROM reviews"
    )
    (exact,) = fetch_sql_rows(shop, counts_sql)
    assert (estimate.n_users, estimate.n_items) == pytest.approx(
        (exact["u"], exact["p"]), rel=0.05
    )
    reviews_df = read_input(spark, shop, "reviews")
    estimate_with_duplicates = profiling.estimate_matrix_size(
        reviews_df.union(reviews_df)
    ).first()
    assert estimate_with_duplicates[:3] == (
        2 * estimate.n_total,
        estimate.n_users,
        estimate.n_items,
    )


def test_popularity_ranking_prunes_columns_and_pushes_down_filters(spark, shop):
    plan = get_physical_plan(popularity.popular_top100(spark, shop))
    assert "ReadSchema: struct<user_id:string,parent_asin:string,rating:double>" in plan
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(parent_asin)]" in plan
