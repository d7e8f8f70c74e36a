"""Intermediate results stored in the shared checkpoint directory to survive executor loss."""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shoprec.scaling import limits
from shoprec.sources.files import ManagedCheckpoint, ManagedDirectory

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_checkpoint_root_lock = threading.Lock()
_scratch_scope: ContextVar[list[ManagedDirectory]] = ContextVar("scratch_scope")


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, made ready for Spark's own checkpoints too.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    with _checkpoint_root_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _create_temp_dir(master: str) -> str:
    if master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="shoprec-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's directory in the checkpoint root."""
    scratch_dir = ManagedDirectory(
        spark, f"{get_checkpoint_root(spark)}/{spark.sparkContext.applicationId}", label
    )
    _scratch_scope.get([]).append(scratch_dir)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the `with` block or decorated function.

    DataFrames that read them must be written or collected before then. Directories created outside
    any scope are not deleted.
    """
    token = _scratch_scope.set(scratch_dirs := [])
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def materialize(
    rows: DataFrame, label: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write `rows` to Parquet and read it back, so it is computed once and Spark knows its size."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize_and_clean_up(
    spark: SparkSession, job: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `job` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, label)
    with scratch_scope():
        result_df = job()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def materialize_if_large(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` unless its input is small enough that recomputing is cheaper."""
    return rows if limits.is_small_input(rows) else materialize(rows, label)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of `rows`. For long vectors this is much faster than writing a table."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


class IterationCheckpoints:
    """Tracks one iteration's checkpoints so they can be deleted once superseded."""

    def __init__(self) -> None:
        self._made: list[ManagedCheckpoint] = []

    def checkpoint(self, rows: DataFrame) -> DataFrame:
        """Checkpoint `rows`. The result is valid until `remove` is called."""
        get_checkpoint_root(rows.sparkSession)
        self._made.append(ManagedCheckpoint(rows))
        return self._made[-1].rows

    def remove(self) -> None:
        """Delete the checkpoints created in this iteration."""
        while self._made:
            self._made.pop().remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
