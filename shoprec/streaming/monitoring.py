"""Monitoring of a deployed model's prediction error against incoming ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.functions.errors import add_error_sums, error_sums, errors_from_sums
from shoprec.functions.times import utc_month_start
from shoprec.models.model import Model
from shoprec.operators.reviews import PAIR_COLUMNS, filter_complete_reviews
from shoprec.streaming.job import StreamJob


class MonthlyModelError(StreamJob):
    """Incrementally aggregates prediction coverage and error sums by the ratings' UTC month."""

    def __init__(self, spark: SparkSession, folder: str, model: Model):
        super().__init__(spark, folder)
        self.model = model
        self.months = self.keyed_table(
            "months",
            """month_start date, n_ratings bigint, n_scored bigint, squared_error double,
            absolute_error double""",
            ["month_start"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        month_start = utc_month_start(F.col("ts_ms")).alias("month_start")
        return filter_complete_reviews(stream_df).select(
            *PAIR_COLUMNS, "rating", month_start
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = self.model.predict(batch_df, keep_unknown=True)
        sums_df = scored_df.groupBy("month_start").agg(*error_sums(F.col("score")))
        self.months.fold(sums_df, _merge_error_sums, f"batch{batch_id}")

    def result(self) -> DataFrame:
        """Return the total and scored rating counts, RMSE and MAE for each month."""
        sums_df = self.months.read()
        return sums_df.select(
            "month_start", "n_ratings", "n_scored", *errors_from_sums()
        )


def _merge_error_sums(partial_sums_df: DataFrame) -> DataFrame:
    return partial_sums_df.groupBy("month_start").agg(*add_error_sums())
