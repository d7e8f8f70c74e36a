"""Named tables under one root directory, each overwritten atomically by the job that owns it.

Every write goes to a new version directory and is published by adding a marker file. Readers use
the latest published version, so they see the previous data during a write or after a failed one,
and running queries keep access to their files. Delta tables provide these guarantees natively.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoprec.scaling.scratch import new_scratch_path
from shoprec.session import run_in_parallel, create_local_df
from shoprec.sources import files

DELTA_FORMAT = "delta"
PUBLISHED_MARKER = "_PUBLISHED"


class MissingTableError(LookupError):
    """Raised when a required table does not exist or its write was not committed."""


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes the tables under `root`, in any format the session supports."""

    spark: SparkSession
    root: str
    format: str = "parquet"
    _schemas: dict[str, StructType] = field(
        default_factory=dict, init=False, compare=False
    )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the base directory for `name`, which holds all of its versions."""
        return posixpath.join(self.root, name)

    def location(self, name: str) -> str:
        """Return the current version's directory, or `path` for a table written by another tool."""
        return posixpath.join(self.path(name), *self._versions(name)[-1:])

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table and return a DataFrame that reads the written data."""
        with self.replacing(name, df):
            pass
        return self._load(self.location(name))

    @contextmanager
    def replacing(self, name: str, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the new data for validation, then overwrite the table unless the block raises."""
        writer = df.write.format(self.format)
        if self.format == DELTA_FORMAT:
            yield df
            writer.mode("overwrite").save(self.path(name))
            return
        last_version = max(
            (int(dir_name.partition("-")[0]) for dir_name in self._versions(name)),
            default=0,
        )
        version_dir = files.ManagedDirectory(
            self.spark, self.path(name), f"{last_version + 1:010d}"
        )
        try:
            writer.save(version_dir.path)
            self._schemas[version_dir.path] = df.schema
            yield self._load(version_dir.path)
        except BaseException:
            version_dir.remove()
            raise
        files.touch(self.spark, f"{version_dir.path}/{PUBLISHED_MARKER}")

    def read(self, name: str) -> DataFrame:
        """Read the table, raising `MissingTableError` if it is missing or incomplete."""
        self.require(name)
        return self._load(self.location(name))

    def read_all(self, *names: str) -> list[DataFrame]:
        """Read several tables and return them in the order given."""
        return run_in_parallel(
            self.spark, *(partial(self.read, name) for name in names)
        )

    def written_ms(self, name: str) -> int | None:
        """Return the table's commit time in epoch milliseconds, or None if it has no commit."""
        marker = "_delta_log" if self.format == DELTA_FORMAT else files.SUCCESS_MARKER
        return files.get_modified_ms(self.spark, f"{self.location(name)}/{marker}")

    def has(self, name: str) -> bool:
        """Return whether the table has a committed write."""
        return self.written_ms(name) is not None

    def require(self, *names: str) -> None:
        """Raise `MissingTableError` if any of the tables is missing or incomplete."""
        missing = [name for name in names if not self.has(name)]
        if missing:
            raise MissingTableError(
                f"missing or unfinished in {self.root}: {', '.join(missing)}"
            )

    def audit(self, *names: str) -> DataFrame:
        """Return one row per table with `artifact`, `present` and `n_rows` (null if missing)."""

        def audit_table(name: str) -> DataFrame:
            if not self.has(name):
                schema = "artifact string, present boolean, n_rows bigint"
                return create_local_df(self.spark, [(name, False, None)], schema)
            return self.read(name).agg(
                F.lit(name).alias("artifact"),
                F.lit(True).alias("present"),
                F.count("*").alias("n_rows"),
            )

        return reduce(DataFrame.union, map(audit_table, names))

    def _versions(self, name: str) -> list[str]:
        return files.list_committed_dirs(self.spark, self.path(name), PUBLISHED_MARKER)

    def _load(self, location: str) -> DataFrame:
        """Load `location`, using the cached schema if available to skip a schema inference job."""
        return self.spark.read.load(location, self.format, self._schemas.get(location))
