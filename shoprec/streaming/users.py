"""User profiles and cold-start status, updated incrementally from a stream of reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.operators import profiles
from shoprec.operators.profiling import MIN_WARM_RATINGS
from shoprec.operators.reviews import PAIR_COLUMNS, filter_not_null
from shoprec.scaling.ordering import select_top_k_per_group
from shoprec.scaling.skew import hash_bucket
from shoprec.streaming.job import N_BUCKETS, StreamJob


class UserProfiles(StreamJob):
    """Upserts the user profiles that changed in each micro-batch."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.profiles = self.keyed_table(
            "profiles", profiles.USER_PROFILE_SCHEMA, ["user_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return profiles.user_profiles(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.profiles.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.profiles.read()


class WarmUsers(StreamJob):
    """Tracks the event time at which each user left cold start. Late data can move it earlier.

    State per user is bounded: a rating count and the three earliest timestamps.
    """

    def __init__(self, spark: SparkSession, folder: str, n_buckets: int = N_BUCKETS):
        super().__init__(spark, folder)
        self.n_buckets = n_buckets
        state_schema = (
            "user_id string, earliest array<bigint>, nb_ratings bigint, bucket int"
        )
        self.progress = self.keyed_table(
            "progress", state_schema, ["user_id"], "bucket"
        )
        self.warm = self.keyed_table(
            "warm",
            "user_id string, first_ms bigint, warm_ms bigint, nb_ratings bigint",
            ["user_id"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_not_null(stream_df, *PAIR_COLUMNS, "ts_ms").select(
            "user_id", "ts_ms"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy("user_id").agg(F.count("*").alias("nb_ratings"))
        earliest_df = (
            select_top_k_per_group(
                batch_df, ["user_id"], [F.asc("ts_ms")], MIN_WARM_RATINGS
            )
            .groupBy("user_id")
            .agg(F.sort_array(F.collect_list("ts_ms")).alias("earliest"))
        )
        bucket = hash_bucket(self.n_buckets, "user_id")
        batch_state_df = earliest_df.join(counts_df, "user_id").withColumn(
            "bucket", bucket
        )
        updated_df = self.progress.fold(
            batch_state_df, _merge_user_state, f"batch{batch_id}"
        )
        timestamp_cols = {
            "first_ms": F.col("earliest")[0],
            "warm_ms": F.col("earliest")[MIN_WARM_RATINGS - 1],
        }
        self.warm.upsert(
            updated_df.filter(F.col("nb_ratings") >= MIN_WARM_RATINGS).withColumns(
                timestamp_cols
            )
        )

    def result(self) -> DataFrame:
        return self.warm.read()


def _merge_user_state(partial_state_df: DataFrame) -> DataFrame:
    timestamps = F.sort_array(F.flatten(F.collect_list("earliest")))
    return partial_state_df.groupBy("user_id", "bucket").agg(
        F.slice(timestamps, 1, MIN_WARM_RATINGS).alias("earliest"),
        F.sum("nb_ratings").alias("nb_ratings"),
    )
