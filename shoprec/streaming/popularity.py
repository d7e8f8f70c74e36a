"""Popularity rankings, updated incrementally from a stream of reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.functions.entries import STORED_LIST_LENGTH
from shoprec.functions.numbers import round_score
from shoprec.functions.times import utc_week_start
from shoprec.operators import popularity
from shoprec.operators.reviews import filter_not_null
from shoprec.scaling.skew import hash_bucket, skew_aware_join
from shoprec.serving import cache
from shoprec.sources.cache_sinks import CacheSink, TableCache
from shoprec.streaming.job import N_BUCKETS, StreamJob

SCORE_SCHEMA = "parent_asin string, nb_ratings bigint, score double"


class PopularList(StreamJob):
    """Overwrites the popular list in `sink` (by default a job table) after every micro-batch.

    The top products are stored per bucket, so a micro-batch re-ranks only the affected buckets.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sink: CacheSink | None = None,
        n_buckets: int = N_BUCKETS,
    ):
        super().__init__(spark, folder)
        self.n_buckets = n_buckets
        self.sink = sink or TableCache(spark, f"{folder}/cache")
        schema = f"{SCORE_SCHEMA}, bucket int"
        self.scores = self.keyed_table("scores", schema, ["parent_asin"], "bucket")
        self.leaders = self.keyed_table(
            "best", f"position int, {schema}", ["bucket", "position"]
        )
        self.ranking = self.keyed_table(
            "ranking", f"position int, {SCORE_SCHEMA}", ["position"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        bucket = hash_bucket(self.n_buckets, "parent_asin")
        return popularity.compute_product_scores(stream_df).withColumn("bucket", bucket)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_df = self.scores.read(near=self.scores.upsert(batch_df))
        # Products are never removed from a bucket, so the upsert leaves no stale positions.
        self.leaders.upsert(
            popularity.rank_popular_by_group(
                affected_df, ["bucket"], STORED_LIST_LENGTH
            )
        )
        top_products_df = popularity.rank_popular_products(self.leaders.read())
        self.ranking.overwrite(
            top_products_df.withColumn("score", round_score(F.col("score")))
        )
        self.sink.put(cache.popular_entry(popularity.popular_list(self.ranking.read())))

    def result(self) -> DataFrame:
        """Return the most recently published ranking."""
        return self.ranking.read()


class WeeklyPopularity(StreamJob):
    """Maintains the top `k` products per UTC week, re-ranking any week that receives new rows."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, k: int = 10, n_buckets: int = N_BUCKETS
    ):
        super().__init__(spark, folder)
        self.k, self.n_buckets = k, n_buckets
        schema = f"week_start date, {SCORE_SCHEMA}, bucket int"
        self.scores = self.keyed_table(
            "scores", schema, ["week_start", "parent_asin"], "bucket"
        )
        self.rankings = self.keyed_table(
            "rankings",
            f"week_start date, position int, {SCORE_SCHEMA}",
            ["week_start", "position"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        week_start = utc_week_start(F.col("ts_ms")).alias("week_start")
        bucket = F.pmod(F.floor(F.unix_date("week_start") / 7), F.lit(self.n_buckets))
        return popularity.compute_product_scores(
            filter_not_null(stream_df, "ts_ms"), week_start
        ).withColumn("bucket", bucket)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        updated_df = self.scores.upsert(batch_df)
        weeks_df = updated_df.select("week_start").distinct()
        affected_df = skew_aware_join(
            self.scores.read(near=updated_df), weeks_df, "week_start", "left_semi"
        )
        # Products are never removed from a week, so the upsert leaves no stale positions.
        self.rankings.upsert(
            popularity.rank_popular_by_group(affected_df, ["week_start"], self.k)
        )

    def result(self) -> DataFrame:
        return self.rankings.read()
