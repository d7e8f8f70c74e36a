"""Popularity rankings, the fallback for users that no model knows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.functions.entries import STORED_LIST_LENGTH, collect_in_order, entry
from shoprec.functions.numbers import popularity_score, published_score
from shoprec.operators.catalog import UNKNOWN, with_details
from shoprec.operators.reviews import having, identified
from shoprec.scaling.ordering import top_per_group, top_rows


def _with_score(figures: DataFrame) -> DataFrame:
    return figures.withColumn(
        "score", popularity_score(F.col("nb_ratings"), F.col("avg_rating"))
    )


def product_scores(reviews: DataFrame, *within: str | Column) -> DataFrame:
    """`nb_ratings`, `avg_rating` and `score` per product and `within` group. Takes a stream too."""
    figures = F.count("*").alias("nb_ratings"), F.avg("rating").alias("avg_rating")
    return _with_score(
        identified(reviews).groupBy(*within, "parent_asin").agg(*figures)
    )


def popularity_table(summaries: DataFrame, products: DataFrame) -> DataFrame:
    """The score of each product's rating summary, per catalog row; missing details stay null."""
    figures = summaries.selectExpr(
        "parent_asin", "total_ratings AS nb_ratings", "avg_rating"
    )
    details = products.select("parent_asin", "title", "main_category")
    return with_details(_with_score(figures), details)


def _best_first() -> list[Column]:
    # Scores compare as published, so that floating-point noise cannot reorder equal products.
    return [published_score(F.col("score")).desc(), F.asc("parent_asin")]


def most_popular(scores: DataFrame, k: int = STORED_LIST_LENGTH) -> DataFrame:
    """The `k` best-scored products with their `position`; unrated ones are left out."""
    return top_rows(having(scores, "score"), _best_first(), k)


def most_popular_within(scores: DataFrame, groups: Sequence[str], k: int) -> DataFrame:
    """The `k` best-scored products of each group with their `position`."""
    return top_per_group(having(scores, "score"), groups, _best_first(), k)


def most_popular_by_category(
    scores: DataFrame, products: DataFrame, k: int
) -> DataFrame:
    """The `k` best products per category. A product counts once in each category that lists it."""
    default = {"main_category": UNKNOWN}
    memberships = (
        products.select("parent_asin", "main_category").fillna(default).distinct()
    )
    members = with_details(scores, memberships).fillna(default)
    return most_popular_within(members, ["main_category"], k)


def popular_list(scores: DataFrame, k: int = STORED_LIST_LENGTH) -> DataFrame:
    """One row whose `entries` are the `k` most popular products as a published list."""
    entries = collect_in_order(
        F.col("position"), entry(F.col("parent_asin"), F.col("score"))
    )
    return most_popular(scores, k).agg(entries.alias("entries"))
