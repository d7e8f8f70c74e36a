"""Filters for usable reviews. Duplicate reviews are kept, and each occurrence counts."""

from pyspark.sql import DataFrame

PAIR_COLUMNS = ["user_id", "parent_asin"]
RATING_COLUMNS = [*PAIR_COLUMNS, "rating", "ts_ms"]


def filter_not_null(reviews: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null, using a filter that is pushed down to the scan."""
    return reviews.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def identified(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a non-null user_id and parent_asin."""
    return filter_not_null(reviews, *PAIR_COLUMNS)


def filter_complete_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews usable for training and testing: non-null user, product, rating and timestamp."""
    return filter_not_null(reviews, *RATING_COLUMNS)


def select_distinct_pairs(reviews: DataFrame) -> DataFrame:
    """Return the distinct non-null (user_id, parent_asin) pairs."""
    return identified(reviews).select(*PAIR_COLUMNS).distinct()
