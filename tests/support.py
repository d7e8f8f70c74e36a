"""Helpers for building small DataFrames and comparing results."""

import math
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np

from shoprec.queries.common_sql import SPLIT_CTE
from shoprec.scaling import limits
from shoprec.session import create_local_df
from shoprec.sources.files import SUCCESS_MARKER

RATINGS_SCHEMA = "user_id string, parent_asin string, rating double, ts_ms bigint"
TINY_LIMITS = {
    limits.VECTOR_BLOCK_BYTES.setting: 2000,
    limits.MAX_ROWS_PER_KEY.setting: 8,
    limits.BLOCK_ROWS.setting: 100,
    limits.SMALL_INPUT_BYTES.setting: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextmanager
def settings(spark, overrides):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def side_by_side(spark, queries, data_dir):
    """Run the queries concurrently and yield a function that returns a query's result.

    Concurrency helps because queries on small tables spend most of their time waiting.
    Also asserts that no query plan contains a Cartesian product or nested loop join.
    """

    def run_query(query):
        result_df = query(spark, data_dir)
        table = result_df.toArrow()
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin", get_physical_plan(result_df)
        )
        return table

    with ThreadPoolExecutor(6) as pool:
        futures = {query: pool.submit(run_query, query) for query in queries}
        yield lambda query: futures[query].result()
        pool.shutdown(cancel_futures=True)


def get_selected_param_values(request, param_name):
    """Return the distinct values of a parameter across this module's selected tests."""
    tests = (test for test in request.session.items if test.module is request.module)
    param_sets = (
        test.callspec.params for test in tests if param_name in test.fixturenames
    )
    return list(dict.fromkeys(params[param_name] for params in param_sets))


def simulate_incomplete_write(table_dir):
    """Delete a table's success marker to simulate an interrupted write."""
    Path(table_dir, SUCCESS_MARKER).unlink()


def list_scratch_tables(spark):
    """Return this application's scratch table paths in the shared checkpoint directory."""
    scratch_dir = Path(
        spark.conf.get("spark.checkpoint.dir"), spark.sparkContext.applicationId
    )
    return set(scratch_dir.glob("*"))


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def create_ratings_df(spark, rows):
    return create_local_df(spark, rows, RATINGS_SCHEMA)


def collect_sorted_tuples(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def sql(data_dir, statement):
    """Run a DuckDB query over the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(data_dir, statement):
    """Run a DuckDB query and return its rows as dictionaries."""
    return sql(data_dir, statement).to_pylist()


def load_train_test_rows(data_dir):
    """Return the train and test ratings for a data directory."""
    return [
        fetch_sql_rows(data_dir, f"WITH {SPLIT_CTE} FROM {split}")
        for split in ("train", "test")
    ]


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert [_type_name(t) for t in actual.schema.types] == [
        _type_name(t) for t in expected.schema.types
    ]
    assert_same_rows(
        *([tuple(row.values()) for row in t.to_pylist()] for t in (actual, expected))
    )


def assert_same_rows(actual, expected):
    """Assert that the rows match within floating-point tolerance, ignoring order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def rmse(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def reference_network_score(layers, user_vector, item_vector):
    """Score one user-item pair with a reference NumPy implementation of the forward pass."""
    user_vector = np.asarray(user_vector, float)
    item_vector = np.asarray(item_vector, float)
    activations = np.concatenate(
        [user_vector, item_vector, [user_vector @ item_vector]]
    )
    for weights, bias in layers[:-1]:
        activations = np.maximum(weights.astype(float) @ activations + bias, 0)
    weights, bias = layers[-1]
    return float((weights.astype(float) @ activations + bias)[0])


def _type_name(arrow_type):
    element_type = getattr(arrow_type, "value_type", None)
    return (
        str(arrow_type) if element_type is None else f"list<{_type_name(element_type)}>"
    )


def _sort_key(row):
    # Sort by exact values first so floating-point error cannot change which rows are compared.
    def is_inexact(value):
        return isinstance(value, float) or (
            isinstance(value, list) and any(map(is_inexact, value))
        )

    exact_values = [repr(value) for value in row if not is_inexact(value)]
    return exact_values, [f"{value:.6f}" for value in row if isinstance(value, float)]


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return a == b
