"""Size thresholds for choosing between a direct plan and one that partitions the work further.

Limits never add or drop rows, and affect models only through rounding differences.
Each can be overridden in the Spark session config.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from shoprec.session import run_in_parallel
from shoprec.sources import files

MAX_FILES_FOR_SIZE_ESTIMATE = 64


@dataclass(frozen=True)
class ConfigLimit:
    """A positive integer limit read from the session config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the limit's value for this session."""
        value = int(spark.conf.get(self.setting, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.setting} must be positive, not {value}")
        return value


# Bytes of product vectors broadcast as one block. A task ranks against one block at a time.
VECTOR_BLOCK_BYTES = ConfigLimit("spark.shoprec.vectorBlockBytes", 32 * 2**20)
# Pairs scored per task by the neural network (about 30 seconds); dot products are weighted less.
MAX_PAIRS_PER_TASK = ConfigLimit("spark.shoprec.taskPairs", 2**26)
# Maximum rows per key in one task before the key is split across tasks.
MAX_ROWS_PER_KEY = ConfigLimit("spark.shoprec.keyRows", 20_000)
# Ratings held in memory per factorization task. Each vector is shuffled once per block.
BLOCK_ROWS = ConfigLimit("spark.shoprec.blockRows", 2**20)
# Total ratings in the network shards trained by one task. Each embedding is sent once for them all.
SHARD_BLOCK_ROWS = ConfigLimit("spark.shoprec.shardBlockRows", 2**18)
# Inputs up to this size cannot overload a task, regardless of key skew.
SMALL_INPUT_BYTES = ConfigLimit("spark.shoprec.smallInputBytes", 4 * 2**20)


def estimate_input_bytes(df: DataFrame) -> float:
    """Return the total size of the input files of `df`, or infinity if it has none or too many."""
    paths = [] if df.isStreaming else df.inputFiles()
    if not 0 < len(paths) <= MAX_FILES_FOR_SIZE_ESTIMATE:
        return math.inf
    return sum(files.size(df.sparkSession, unquote(path)) for path in paths)


def is_small_input(df: DataFrame) -> bool:
    """Return whether the source tables of `df` are known to be small."""
    return estimate_input_bytes(df) <= SMALL_INPUT_BYTES.of(df.sparkSession)


def run_sequentially_if_large(df: DataFrame, *jobs: Callable[[], Any]) -> list:
    """Run jobs in parallel if `df` is small, otherwise sequentially to limit temporary disk use."""
    return (
        run_in_parallel(df.sparkSession, *jobs)
        if is_small_input(df)
        else [job() for job in jobs]
    )


def get_target_task_count(spark: SparkSession) -> int:
    """Return a task count that fills the cluster for several waves, keeping retries cheap."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(4 * spark.sparkContext.defaultParallelism, shuffle_partitions)
