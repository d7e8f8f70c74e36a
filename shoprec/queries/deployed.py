"""Loaders for the deployed vocabularies and models in a data directory."""

from pyspark.sql import SparkSession

from shoprec.models.model import Model, build_factor_model, build_network_model
from shoprec.operators.vocabulary import ITEM_AXIS, USER_AXIS, Vocabularies
from shoprec.sources.inputs import read_inputs


def load_vocabularies(spark: SparkSession, data_dir: str) -> Vocabularies:
    """Load the id-to-index mappings shared by both deployed models and the stored lists."""
    users, products = read_inputs(spark, data_dir, "model_users", "model_products")
    return Vocabularies(
        users.select(USER_AXIS.id, USER_AXIS.idx),
        products.select(ITEM_AXIS.id, ITEM_AXIS.idx),
    )


def factors(spark: SparkSession, data_dir: str) -> Model:
    """Load the deployed matrix factorization model."""
    return build_factor_model(
        *read_inputs(spark, data_dir, "model_users", "model_products")
    )


def network(spark: SparkSession, data_dir: str) -> Model:
    """Load the deployed neural network model."""
    tables = read_inputs(
        spark, data_dir, "model_users", "model_products", "model_layers"
    )
    return build_network_model(*tables)
