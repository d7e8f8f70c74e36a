"""Feature queries: vocabularies, profiles and the time-based train/test split."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.models.store import save_vocabularies
from shoprec.operators import profiles, split, vocabulary
from shoprec.operators.reviews import RATING_COLUMNS
from shoprec.operators.vocabulary import ITEM_AXIS, AXES, USER_AXIS, Vocabularies
from shoprec.plans import features
from shoprec.plans.features import FeatureBuild
from shoprec.queries import deployed, drills, splits
from shoprec.session import run_in_parallel
from shoprec.sources.inputs import read_input, read_inputs
from shoprec.sources.warehouse import Warehouse

NUM_MOST_ACTIVE_USERS = 200


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all eight feature tables using an approximate time cutoff, and return a summary."""
    inputs = read_inputs(spark, data_dir, "reviews", "products")
    build = FeatureBuild(
        Warehouse.scratch(spark), *inputs, split.APPROX_CUTOFF_TOLERANCE
    )
    return build.start().summary()


def resume_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure after the user profiles are written, then resume the build and audit it.

    Reports which outputs existed after the failure and which exist after recovery.
    """
    inputs = read_inputs(spark, data_dir, "reviews", "products")
    warehouse = Warehouse.scratch(spark)

    def fail_after_user_profiles(table_name: str) -> None:
        drills.fail_if(table_name == features.USER_PROFILES)

    with drills.interrupted():
        FeatureBuild(warehouse, *inputs, on_written=fail_after_user_profiles).start()
    written_before_failure = list(filter(warehouse.has, features.OUTPUTS))
    FeatureBuild(warehouse, *inputs).resume()
    return warehouse.audit(*features.OUTPUTS).select(
        "artifact",
        F.col("artifact").isin(written_before_failure).alias("present_at_stop"),
        F.col("present").alias("present_at_end"),
        "n_rows",
    )


def user_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the user vocabulary, indexed by descending frequency."""
    users = vocabulary.build_vocabulary(
        read_input(spark, data_dir, "reviews"), USER_AXIS
    )
    return Warehouse.scratch(spark).write(features.USER_MAPPING, users)


def item_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the item vocabulary, indexed by descending frequency."""
    items = vocabulary.build_vocabulary(
        read_input(spark, data_dir, "reviews"), ITEM_AXIS
    )
    return Warehouse.scratch(spark).write(features.ITEM_MAPPING, items)


def indexed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add user and item indices to the reviews with non-null ids, and write the result."""
    reviews = read_input(spark, data_dir, "reviews")
    indexed = vocabulary.encode(reviews, vocabulary.build_vocabularies(reviews))
    stored = Warehouse.scratch(spark).write(features.ALL_INDEXED, indexed)
    return stored.select(*RATING_COLUMNS, USER_AXIS.idx, ITEM_AXIS.idx)


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary entries of the 200 users with the most ratings."""
    reviews = read_input(spark, data_dir, "reviews")
    return vocabulary.build_top_n_vocabulary(reviews, USER_AXIS, NUM_MOST_ACTIVE_USERS)


def extend_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new users and products to the deployed vocabularies, preserving existing indices."""
    reviews = read_input(spark, data_dir, "reviews")
    tasks = (
        partial(vocabulary.extend_vocabulary, existing, reviews, axis)
        for axis, existing in zip(AXES, deployed.load_vocabularies(spark, data_dir))
    )
    extended = Vocabularies(*run_in_parallel(spark, *tasks))
    stored = save_vocabularies(Warehouse.scratch(spark), extended)
    return vocabulary.union_users_and_items(*stored, "is_new", "n_ratings")


def vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each deployed vocabulary's size, maximum index, first id and unused index count."""
    users, items = (
        vocabulary.summarize_vocabulary(vocab, axis).select(
            F.lit(axis.kind).alias("kind"), "*"
        )
        for axis, vocab in zip(AXES, deployed.load_vocabularies(spark, data_dir))
    )
    return users.union(items).withColumn(
        "n_gaps", F.col("max_idx") + 1 - F.col("n_ids")
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's rating count, mean, standard deviation and last activity time."""
    users = profiles.user_profiles(read_input(spark, data_dir, "reviews"))
    return Warehouse.scratch(spark).write(features.USER_PROFILES, users)


def item_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each product's rating statistics, popularity score and catalog attributes."""
    reviews, products = read_inputs(spark, data_dir, "reviews", "products")
    items = profiles.item_profiles(profiles.item_summaries(reviews), products)
    return Warehouse.scratch(spark).write(features.ITEM_PROFILES, items)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the earliest 80% of the ratings to the train table and the rest to the test table."""
    train_test = split.split_by_time(read_input(spark, data_dir, "reviews"))
    warehouse = Warehouse.scratch(spark)

    def write_split(name: str, df: DataFrame) -> DataFrame:
        return warehouse.write(name, df).select(
            *RATING_COLUMNS, F.lit(name).alias("split_name")
        )

    tables = {features.TRAIN: train_test.train, features.TEST: train_test.test}
    train, test = run_in_parallel(
        spark, *(partial(write_split, *table) for table in tables.items())
    )
    return train.union(test)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact time cutoff and the sizes of the train and test sets."""
    reviews = read_input(spark, data_dir, "reviews")
    return split.summarize_split(reviews, split.find_time_cutoff(reviews))


def approx_time_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a cutoff within two percentage points of 80% and report the resulting split.

    Finding the cutoff usually takes a single scan.
    """
    reviews = read_input(spark, data_dir, "reviews")
    cutoff_ms = split.find_time_cutoff(reviews, tolerance=split.APPROX_CUTOFF_TOLERANCE)
    return split.summarize_cutoff(reviews, cutoff_ms)


def warm_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test ratings whose user and product both appear in the training set."""
    train_test = splits.load_time_split(spark, data_dir)
    return split.filter_warm_rows(train_test.test, train_test.train)
