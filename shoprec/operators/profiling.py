"""Size, sparsity and data quality profiling of reviews. A null id counts as one distinct id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.functions.numbers import MAX_STARS, percent
from shoprec.operators.reviews import PAIR_COLUMNS, RATING_COLUMNS

# Users with fewer ratings than this are cold-start: too little history to personalise for.
MIN_WARM_RATINGS = 3


def row_count_subquery(df: DataFrame) -> Column:
    """Return the row count of `df` as a scalar subquery."""
    return df.agg(F.count("*")).scalar()


def compute_rating_histogram(reviews: DataFrame) -> DataFrame:
    """Count the reviews for each rating value."""
    return reviews.groupBy("rating").agg(F.count("*").alias("n_reviews"))


def compute_user_activity(
    reviews: DataFrame, min_warm_ratings: int = MIN_WARM_RATINGS
) -> DataFrame:
    """Count the ratings per user and flag cold-start users."""
    counts = reviews.groupBy("user_id").agg(F.count("*").alias("nb_ratings"))
    return counts.withColumn("is_cold", F.col("nb_ratings") < min_warm_ratings)


def profile_rating_matrix(
    reviews: DataFrame, min_warm_ratings: int = MIN_WARM_RATINGS
) -> DataFrame:
    """Return one row with n_total, n_users, n_items, density_pct, cold_users and cold_pct."""
    n_items = row_count_subquery(reviews.select("parent_asin").distinct())
    return (
        compute_user_activity(reviews, min_warm_ratings)
        .agg(
            F.coalesce(F.sum("nb_ratings"), F.lit(0)).alias("n_total"),
            F.count("*").alias("n_users"),
            F.count_if("is_cold").alias("cold_users"),
        )
        .withColumn("n_items", n_items)
        .withColumn("density_pct", _density_pct())
        .withColumn("cold_pct", percent(F.col("cold_users"), F.col("n_users")))
    )


def estimate_matrix_size(
    reviews: DataFrame, relative_error: float = 0.0125
) -> DataFrame:
    """Return one row with n_total and approximate n_users, n_items and density_pct.

    The approximate distinct counts ignore null ids.
    """
    return reviews.agg(
        F.count("*").alias("n_total"),
        F.approx_count_distinct("user_id", relative_error).alias("n_users"),
        F.approx_count_distinct("parent_asin", relative_error).alias("n_items"),
    ).withColumn("density_pct", _density_pct())


def _density_pct() -> Column:
    return percent(F.col("n_total"), F.col("n_users").cast("double") * F.col("n_items"))


def build_quality_report(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per data quality check with the count and percentage of failing reviews.

    Reviews are scanned once and aggregated by identical rating, then by user-product pair, then by
    product, so the catalog is joined to only one row per product.
    """

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")))

    pair_checks = {
        "null_user": count_where(F.isnull("user_id")),
        "null_product": count_where(F.isnull("parent_asin")),
        "null_rating": count_where(F.isnull("rating")),
        "null_time": count_where(F.isnull("ts_ms")),
        "rating_range": count_where(~F.col("rating").between(1.0, MAX_STARS)),
        "repeated_pair": F.when(
            F.isnotnull("user_id") & F.isnotnull("parent_asin"), F.sum("n") - 1
        ),
        "repeated_rating": F.sum(F.col("n") - 1),
    }
    sums = [F.sum(name).alias(name) for name in ["n", *pair_checks]]
    catalog_keys = (
        products.select("parent_asin").distinct().withColumn("listed", F.lit(True))
    )
    unmatched_count = count_where(F.isnotnull("parent_asin") & F.isnull("listed"))
    totals = (
        reviews.groupBy(*RATING_COLUMNS)
        .agg(F.count("*").alias("n"))
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.sum("n").alias("n"),
            *(count.alias(name) for name, count in pair_checks.items())
        )
        .groupBy("parent_asin")
        .agg(*sums)
        .join(catalog_keys, "parent_asin", "left")
        .agg(*sums, unmatched_count.alias("not_in_catalog"))
        .fillna(0)
    )
    report = totals.unpivot(
        "n", [*pair_checks, "not_in_catalog"], "check_name", "n_rows"
    )
    return report.select(
        "check_name", "n_rows", percent(F.col("n_rows"), F.col("n")).alias("pct")
    )
