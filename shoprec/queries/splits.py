"""80/20 train/test split of a data directory's ratings at the exact time cutoff."""

from pyspark.sql import SparkSession

from shoprec.operators.reviews import RATING_COLUMNS
from shoprec.operators.split import TrainTestSplit, split_by_time
from shoprec.plans.features import TRAINING_INPUTS, FeatureBuild
from shoprec.sources.inputs import read_input
from shoprec.sources.warehouse import Warehouse


def load_time_split(spark: SparkSession, data_dir: str) -> TrainTestSplit:
    """Return the train and test sets as filters on the reviews table."""
    return split_by_time(read_input(spark, data_dir, "reviews").select(RATING_COLUMNS))


def write_split_to_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Write the train and test sets and their vocabularies to a new warehouse for training."""
    ratings = read_input(spark, data_dir, "reviews").select(RATING_COLUMNS)
    return (
        FeatureBuild(Warehouse.scratch(spark), ratings).start(TRAINING_INPUTS).warehouse
    )
