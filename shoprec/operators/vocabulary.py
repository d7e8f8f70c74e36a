"""Dense indices for user and product ids. Vocabularies are tables, and encoding is a join."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.operators.reviews import identified
from shoprec.scaling.ordering import number_rows, top_rows
from shoprec.scaling.skew import lookup_join
from shoprec.session import in_parallel


class Side(NamedTuple):
    """One side of the rating matrix, with the names of its id and index columns."""

    kind: str
    id: str
    idx: str

    def common_columns(self) -> list[Column]:
        """`kind`, `id` and `idx`, under which users and products can share a table."""
        return [
            F.lit(self.kind).alias("kind"),
            F.col(self.id).alias("id"),
            F.col(self.idx).alias("idx"),
        ]


USERS = Side("user", "user_id", "user_idx")
ITEMS = Side("item", "parent_asin", "item_idx")
SIDES = (USERS, ITEMS)
INDEX_PAIR = [USERS.idx, ITEMS.idx]


class Vocabularies(NamedTuple):
    """The (user_id, user_idx) and (parent_asin, item_idx) tables, in the order of `SIDES`."""

    users: DataFrame
    items: DataFrame


def _frequencies(reviews: DataFrame, side: Side) -> DataFrame:
    return identified(reviews).groupBy(side.id).agg(F.count("*").alias("n_ratings"))


def _most_frequent_first(side: Side) -> list[Column]:
    return [F.desc("n_ratings"), F.asc(side.id)]


def number_ids(ids: DataFrame, side: Side, frequency: str = "n_ratings") -> DataFrame:
    """Number distinct ids from 0, by the column `frequency` descending and then by id."""
    counted = ids.selectExpr(side.id, f"{frequency} AS n_ratings")
    numbered = number_rows(counted, _most_frequent_first(side), side.idx)
    return numbered.select(side.id, side.idx, "n_ratings")


def build_vocabulary(reviews: DataFrame, side: Side) -> DataFrame:
    """One side's ids with their index, the most frequent first, and their `n_ratings`."""
    return number_ids(_frequencies(reviews, side), side)


def build_vocabularies(reviews: DataFrame) -> Vocabularies:
    """The vocabularies of both sides."""
    builds = (partial(build_vocabulary, reviews, side) for side in SIDES)
    return Vocabularies(*in_parallel(reviews.sparkSession, *builds))


def vocabulary_head(reviews: DataFrame, side: Side, n: int) -> DataFrame:
    """The first `n` rows of the vocabulary, without numbering the rest."""
    head = top_rows(_frequencies(reviews, side), _most_frequent_first(side), n)
    return head.select(
        (F.col("position") - 1).cast("bigint").alias(side.idx), side.id, "n_ratings"
    )


def extend_vocabulary(saved: DataFrame, reviews: DataFrame, side: Side) -> DataFrame:
    """The saved entries unchanged, plus the reviews' unknown ids, numbered after the last index.

    Adds `is_new`, and `n_ratings` as counted in `reviews`.
    """
    next_idx = saved.agg(F.coalesce(F.max(side.idx) + 1, F.lit(0))).first()[0]
    entries = (
        saved.select(side.id, side.idx)
        .join(_frequencies(reviews, side), side.id, "full")
        .fillna(0, ["n_ratings"])
        .withColumn("is_new", F.isnull(side.idx))
    )
    unknown = entries.filter("is_new").drop(side.idx)
    added = number_rows(unknown, _most_frequent_first(side), side.idx, start=next_idx)
    return entries.filter("NOT is_new").unionByName(added)


def describe(vocabulary: DataFrame, side: Side) -> DataFrame:
    """One row: `n_ids`, the greatest index `max_idx` (-1 if empty), and the lowest one's id."""
    return vocabulary.agg(
        F.count("*").alias("n_ids"),
        F.coalesce(F.max(side.idx), F.lit(-1)).alias("max_idx"),
        F.min_by(side.id, side.idx).alias("first_id"),
    )


def encode(reviews: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Add `user_idx` and `item_idx` to the reviews whose ids the vocabularies know."""
    encoded = reviews
    for side, vocabulary in zip(SIDES, vocabularies):
        indices = vocabulary.select(side.id, side.idx)
        encoded = lookup_join(encoded, indices, side.id, traffic=reviews)
    return encoded.select(*reviews.columns, USERS.idx, ITEMS.idx)


def stack_sides(
    users: DataFrame, items: DataFrame, *columns: str | Column
) -> DataFrame:
    """A user table and a product table as one, with `kind`, `id`, `idx` and `columns`."""
    user_rows = users.select(*USERS.common_columns(), *columns)
    return user_rows.union(items.select(*ITEMS.common_columns(), *columns))
