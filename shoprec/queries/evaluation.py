"""Evaluation of baselines, deployed models and stored recommendation lists on the test set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.evaluation import ranking, ratings
from shoprec.evaluation.reports import report_cases
from shoprec.functions.errors import error_figures
from shoprec.queries import deployed, splits
from shoprec.serving import lists
from shoprec.sources.inputs import read_input

TOP_K_VALUES = (5, 10, 20)


def relevant_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the products that each user rated four stars or more in the test period."""
    return ranking.relevant_lists(splits.load_time_split(spark, data_dir).test)


def baseline_rating_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and MAE for the baselines that predict training-set mean ratings."""
    return ratings.baseline_errors(splits.load_time_split(spark, data_dir))


def popularity_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the popularity baseline's precision and recall@10 for returning, new and all users."""
    return ranking.popularity_measures(splits.load_time_split(spark, data_dir), 10)


def popularity_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the popularity baseline year by year, training on earlier years only."""
    return ranking.popularity_backtest(read_input(spark, data_dir, "reviews"), 10)


def _compute_stored_list_hits(
    spark: SparkSession, data_dir: str, *k_values: int
) -> DataFrame:
    stored = read_input(spark, data_dir, "stored_lists")
    test = splits.load_time_split(spark, data_dir).test
    return lists.stored_list_hits(
        stored, deployed.load_vocabularies(spark, data_dir), test, k_values
    )


def stored_list_user_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each user's stored top 10 against their relevant items in the test period."""
    hits = _compute_stored_list_hits(spark, data_dir, 10)
    return hits.select("user_id", "n_relevant", *ranking.user_measures(10))


def stored_list_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored lists' mean precision@k and recall@k for k = 5, 10 and 20."""
    hits = _compute_stored_list_hits(spark, data_dir, *TOP_K_VALUES)
    return ranking.measures_by_length(hits, TOP_K_VALUES)


def saved_model_rating_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each deployed model on the rows it can score, and the network on rows both can."""
    models = {
        "als": deployed.factors(spark, data_dir),
        "neural": deployed.network(spark, data_dir),
    }
    predictions = ratings.with_predictions(
        splits.load_time_split(spark, data_dir).test, models
    )
    metrics_by_model = {
        "als": error_figures(F.col("als")),
        "neural": error_figures(F.col("neural")),
        "neural_shared": error_figures(F.col("neural"), F.isnotnull("als")),
    }
    return report_cases(predictions, "model", metrics_by_model)


def error_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the deployed factor model's coverage and error for new, cold and warm users."""
    split = splits.load_time_split(spark, data_dir)
    predictions = deployed.factors(spark, data_dir).predict(
        split.test, "prediction", keep_unknown=True
    )
    return ratings.errors_by_user_activity(predictions, split.train)
