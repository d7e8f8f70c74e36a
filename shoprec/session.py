"""Spark session creation and session-level utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Every training step leaves shuffle files and checkpoints behind; clean them up periodically.
    "spark.cleaner.periodicGC.interval": "5min",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state is kept per user or product and may not fit in an executor's heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Capturing the Python call site of each column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library also works with sessions created elsewhere."""
    builder = SparkSession.builder.appName("shoprec")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the config of `spark` plus `settings`; `spark` is unchanged."""
    new_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - new_session.conf.getAll.items():
        # Static configs apply only at startup and cannot be set at runtime.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    return new_session


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        wrapped_jobs = (inheritable_thread_target(spark)(job) for job in jobs)
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, with size statistics known to Spark."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    if not records:
        return spark.range(0).select(
            *(F.lit(None).cast(f.dataType).alias(f.name) for f in struct_type)
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
