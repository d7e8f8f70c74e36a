"""Streaming queries, each run from a new checkpoint over its input table's existing files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoprec.operators import popularity
from shoprec.queries import deployed
from shoprec.scaling.scratch import materialize, new_scratch_path
from shoprec.serving import lists
from shoprec.session import run_in_parallel
from shoprec.sources.inputs import read_inputs, stream_input
from shoprec.streaming.ingest import ReviewIngest
from shoprec.streaming.monitoring import MonthlyModelError
from shoprec.streaming.popularity import PopularList, WeeklyPopularity
from shoprec.streaming.serving import CacheReplica, RequestServer
from shoprec.streaming.users import UserProfiles, WarmUsers


def stream_ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming lines to the reviews or quarantine table and return per-file statistics."""
    job = ReviewIngest(spark, new_scratch_path(spark, "review-ingest"))
    return job.catch_up(stream_input(spark, data_dir, "review_lines"))


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update user profiles incrementally as reviews arrive."""
    job = UserProfiles(spark, new_scratch_path(spark, "user-profiles"))
    return job.catch_up(stream_input(spark, data_dir, "reviews"))


def stream_warm_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time of each user's third rating, which ends their cold start."""
    job = WarmUsers(spark, new_scratch_path(spark, "warm-users"))
    return job.catch_up(stream_input(spark, data_dir, "reviews"))


def stream_popular_top100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the cached popular list as reviews arrive."""
    job = PopularList(spark, new_scratch_path(spark, "popular-list"))
    return job.catch_up(stream_input(spark, data_dir, "reviews"))


def stream_weekly_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each week's ten most popular products, updating a week when late data arrives."""
    job = WeeklyPopularity(spark, new_scratch_path(spark, "weekly-popularity"))
    return job.catch_up(stream_input(spark, data_dir, "reviews"))


def stream_cache_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the cache to a table by replaying its writes, and return the unexpired entries."""
    job = CacheReplica(spark, new_scratch_path(spark, "cache-mirror"))
    return job.catch_up(stream_input(spark, data_dir, "cache_writes"))


def stream_serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each incoming request once from the stored lists, falling back to the popular list."""
    stored_lists, reviews = read_inputs(spark, data_dir, "stored_lists", "reviews")
    personalized = lists.decode_lists(
        stored_lists, deployed.load_vocabularies(spark, data_dir)
    )
    popular = popularity.popular_list(popularity.compute_product_scores(reviews))
    writes = (partial(materialize, df, "lists") for df in (personalized, popular))
    job = RequestServer(
        spark, new_scratch_path(spark, "answers"), *run_in_parallel(spark, *writes)
    )
    return job.catch_up(stream_input(spark, data_dir, "rec_requests")).drop("scores")


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the deployed factor model's monthly coverage and error as ratings arrive."""
    model = deployed.factors(spark, data_dir)
    job = MonthlyModelError(spark, new_scratch_path(spark, "model-error"), model)
    return job.catch_up(stream_input(spark, data_dir, "reviews"))
