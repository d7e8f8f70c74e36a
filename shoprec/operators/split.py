"""Temporal train/test split, so that models are tested on ratings later than their training data."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.functions.numbers import percent
from shoprec.functions.times import utc_date
from shoprec.operators.reviews import (
    PAIR_COLUMNS,
    RATING_COLUMNS,
    filter_complete_reviews,
    filter_not_null,
)
from shoprec.scaling.skew import skew_aware_join

TRAIN_FRACTION = 0.8
APPROX_CUTOFF_TOLERANCE = 0.02
# Buckets per factor of e in the initial log-scale histogram; under 90,000 cover all 64-bit values.
LOG_BUCKETS = 1024
LINEAR_BUCKETS = 16_384


def find_time_cutoff(
    reviews: DataFrame, fraction: float = TRAIN_FRACTION, tolerance: float = 0.0
) -> int | None:
    """Return the smallest timestamp with at least `fraction` of all timestamps at or below it.

    Each pass builds a bounded-size histogram and narrows the search to the bucket containing the
    target rank, so the data is never sorted and only the first pass covers all rows. With a
    `tolerance`, a later timestamp is accepted if at most `fraction + tolerance` of all timestamps
    precede it, which usually avoids further passes. Returns None if there are no timestamps.
    """
    ts = F.col("ts_ms")
    timestamps = filter_not_null(reviews, "ts_ms").select(ts)
    signed_log = F.signum(ts) * F.log1p(F.abs(ts.cast("double")))
    histogram = _collect_histogram(timestamps, F.floor(signed_log * LOG_BUCKETS))
    total = sum(count for _, _, count in histogram)
    if total == 0:
        return None
    rank = max(1, math.ceil(Fraction(str(fraction)) * total))
    while True:
        for low, high, count in histogram:
            if rank <= count:
                break
            rank -= count
        if low == high or count - rank <= tolerance * total:
            return high
        width = 1 if count <= LINEAR_BUCKETS else (high - low) // LINEAR_BUCKETS + 1
        bucket = F.floor((ts - low) / width)
        histogram = _collect_histogram(timestamps.filter(ts.between(low, high)), bucket)


def _collect_histogram(
    timestamps: DataFrame, bucket: Column
) -> list[tuple[int, int, int]]:
    bucket_stats = timestamps.groupBy(bucket).agg(
        F.min("ts_ms"), F.max("ts_ms"), F.count("*")
    )
    return sorted(tuple(row[1:]) for row in bucket_stats.collect())


@dataclass(frozen=True)
class TrainTestSplit:
    """Complete ratings split into `train` (before `cut_ms`) and `test` (at or after it)."""

    train: DataFrame
    test: DataFrame
    cut_ms: int | None


def _cutoff_literal(cutoff_ms: int | None) -> Column:
    return F.lit(cutoff_ms).cast("bigint")


def split_at_cutoff(reviews: DataFrame, cutoff_ms: int | None) -> TrainTestSplit:
    """Split at the given timestamp. Both filters are pushed down to the file scan."""
    ratings = filter_complete_reviews(reviews)
    is_before = F.col("ts_ms") < _cutoff_literal(cutoff_ms)
    return TrainTestSplit(
        ratings.filter(is_before), ratings.filter(~is_before), cutoff_ms
    )


def split_by_time(
    reviews: DataFrame, fraction: float = TRAIN_FRACTION
) -> TrainTestSplit:
    """Split at the exact `fraction` quantile of all review timestamps."""
    return split_at_cutoff(reviews, find_time_cutoff(reviews, fraction))


def _cutoff_columns(cutoff_ms: int | None) -> list[Column]:
    cutoff = _cutoff_literal(cutoff_ms)
    return [cutoff.alias("cut_ms"), utc_date(cutoff).cast("string").alias("cut_date")]


def summarize_split(reviews: DataFrame, cutoff_ms: int | None) -> DataFrame:
    """Return one row with the cutoff and the counts of train, test and excluded reviews."""
    is_complete = F.expr(
        " AND ".join(f"{column} IS NOT NULL" for column in RATING_COLUMNS)
    )
    is_before = F.col("ts_ms") < _cutoff_literal(cutoff_ms)
    n_train = F.count_if(is_complete & is_before)
    n_test = F.count_if(is_complete & ~is_before)
    n_total = F.count("*")
    return reviews.agg(
        *_cutoff_columns(cutoff_ms),
        n_train.alias("n_train"),
        n_test.alias("n_test"),
        (n_total - n_train - n_test).alias("n_left_out"),
        percent(n_train, n_total).alias("train_pct"),
        percent(n_test, n_total).alias("test_pct"),
    )


def summarize_cutoff(reviews: DataFrame, cutoff_ms: int | None) -> DataFrame:
    """Return one row with the cutoff and the counts of timestamped reviews on each side of it."""
    is_before = F.col("ts_ms") < _cutoff_literal(cutoff_ms)
    return reviews.agg(
        F.count("ts_ms").alias("n_timed"),
        *_cutoff_columns(cutoff_ms),
        F.count_if(is_before).alias("n_before"),
        F.count_if(~is_before).alias("n_from"),
        percent(F.count_if(is_before), F.count("ts_ms")).alias("before_pct"),
    )


def filter_warm_rows(df: DataFrame, train: DataFrame) -> DataFrame:
    """Keep rows whose user and product both appear in `train`."""
    warm_df = df
    for key in PAIR_COLUMNS:
        warm_df = skew_aware_join(
            warm_df, train.select(key).distinct(), key, "left_semi", traffic=df
        )
    return warm_df.select(df.columns)


def with_train_stats(df: DataFrame, train: DataFrame) -> DataFrame:
    """Add `user_ratings`, `item_mean` and `is_warm` columns computed from `train`."""
    user_stats = train.groupBy("user_id").agg(F.count("*").alias("user_ratings"))
    item_stats = train.groupBy("parent_asin").agg(F.avg("rating").alias("item_mean"))
    enriched = skew_aware_join(df, user_stats, "user_id", "left").fillna(
        0, ["user_ratings"]
    )
    enriched = skew_aware_join(enriched, item_stats, "parent_asin", "left", traffic=df)
    return enriched.withColumn(
        "is_warm", (F.col("user_ratings") > 0) & F.isnotnull("item_mean")
    )
