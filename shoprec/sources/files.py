"""File utilities and commit detection for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Spark adds this file to the output directory once every task of a write has been committed.
SUCCESS_MARKER = "_SUCCESS"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including the file system Spark resolves it to."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_modified_ms(spark: SparkSession, path: str) -> int | None:
    """Return the modification time of `path` in epoch ms, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    return fs.getFileStatus(hadoop_path).getModificationTime()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_dirs(spark: SparkSession, path: str) -> bool:
    """Create a directory and any missing parents, and return whether it now exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Write an empty file whose modification time records the current time."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def list_dir(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the entries directly under `parent`, using a single listing."""
    fs, hadoop_path = _get_fs_and_path(spark, parent)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    # Fetch the paths as one "{path,path,...}" string to avoid a JVM round trip per path.
    paths_str = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return sorted(
        f",{paths_str[1:-1]}".split(f",{qualify_path(spark, parent).rstrip('/')}/")[1:]
    )


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the write to `folder` was committed."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_committed_dirs(
    spark: SparkSession, parent: str, marker: str = SUCCESS_MARKER
) -> list[str]:
    """Return the sorted names of the committed directories directly under `parent`."""
    fs, pattern = _get_fs_and_path(spark, f"{parent}/*/{marker}")
    statuses = fs.globStatus(pattern) or []
    return sorted(status.getPath().getParent().getName() for status in statuses)


class ManagedDirectory:
    """A new directory with a random name, so it contains only data written by this run."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


class ManagedCheckpoint:
    """A new checkpoint in its own Spark-created directory, readable through `rows`."""

    def __init__(self, rows: DataFrame):
        self.rows = rows.checkpoint()
        self._path = self.rows._jdf.logicalPlan().rdd().getCheckpointFile().get()

    def remove(self) -> None:
        """Delete the checkpoint files. `rows` must not be read afterwards."""
        fs, hadoop_path = _get_fs_and_path(self.rows.sparkSession, self._path)
        fs.delete(hadoop_path, True)
