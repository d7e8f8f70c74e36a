"""Shared fixtures: the Spark session and the test data directories."""

import os

import pytest
from pyspark import cloudpickle

import tests
from shoprec.session import create_session
from tests import odd_shop
from tests.support import TINY_LIMITS, settings

# Workers cannot import the tests package, so pickle its test doubles by value with each task.
cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.driver.memory": "6g",
            # Codegen for thousands of small query plans overflows the default JVM code cache.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset so that tests catch results that depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tiny_limits(spark):
    """Lower the size thresholds so that small inputs use the query plans meant for large tables."""
    with settings(spark, TINY_LIMITS):
        yield


@pytest.fixture(scope="session")
def small_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session", name="odd_shop")
def odd_shop_folder(tmp_path_factory):
    return odd_shop.write(
        tmp_path_factory.mktemp("odd-shop"), odd_shop.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    tables = {"model_layers": odd_shop.generate_tables()["model_layers"]}
    return odd_shop.write(tmp_path_factory.mktemp("empty-shop"), tables)
