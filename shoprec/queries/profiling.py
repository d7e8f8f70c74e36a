"""Data profiling and quality checks for the input reviews."""

from pyspark.sql import DataFrame, SparkSession

from shoprec.operators import catalog, profiling
from shoprec.sources.inputs import read_input, read_inputs


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review, user and product counts and the density of the rating matrix."""
    profile = profiling.profile_rating_matrix(read_input(spark, data_dir, "reviews"))
    return profile.select("n_total", "n_users", "n_items", "density_pct")


def approx_dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rating matrix size and density from sketches, in one scan without shuffling ids."""
    return profiling.estimate_matrix_size(read_input(spark, data_dir, "reviews"))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews per rating value, including null and out-of-range values."""
    return profiling.compute_rating_histogram(read_input(spark, data_dir, "reviews"))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's ratings and flag those with fewer than three as cold-start users."""
    return profiling.compute_user_activity(read_input(spark, data_dir, "reviews"))


def cold_user_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number and percentage of cold-start users."""
    profile = profiling.profile_rating_matrix(read_input(spark, data_dir, "reviews"))
    return profile.select("n_users", "cold_users", "cold_pct")


def review_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews with nulls, out-of-range ratings or no catalog match, and duplicates."""
    return profiling.build_quality_report(
        *read_inputs(spark, data_dir, "reviews", "products")
    )


def catalog_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate and missing catalog keys, which cause join fan-out or unmatched rows."""
    return catalog.key_problems(*read_inputs(spark, data_dir, "products", "reviews"))
