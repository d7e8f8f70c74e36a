"""Tree aggregation of hashed key counts that returns to each sender the totals for its own keys.

Senders range-partition their sorted keys by hash, producing one row per shard. Each shard serves a
single region of about `fan_in` senders. This bounds how often it receives a hot key held by every
sender, and keeps many keys in each row regardless of the number of senders. The regions then
recursively request totals for their partial sums until one region remains, and the totals are
propagated back down the same tree.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoprec.llm import batches
from shoprec.scaling.scratch import materialize
from shoprec.scaling.skew import hash_bucket

FAN_IN = 2**14
REQUEST_SCHEMA = "sender bigint, part int, shard int, keys binary, counts binary"
RESPONSE_SCHEMA = "sender bigint, part int, shard int, counts binary, n_distinct bigint"


@dataclass(frozen=True)
class CountExchange:
    """One level of the aggregation tree.

    `n_shards` is divided among the regions. `count_type` must be wide enough for any total.
    """

    n_senders: int
    n_shards: int
    count_type: np.dtype
    fan_in: int = FAN_IN

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError("fan_in must be at least 2")

    @property
    def n_regions(self) -> int:
        """Number of regions the senders are partitioned into."""
        return max(1, math.ceil(self.n_senders / self.fan_in))

    def requests(
        self, keys: np.ndarray, counts: np.ndarray, sender: int, part: int = 0
    ) -> pa.RecordBatch:
        """Build `REQUEST_SCHEMA` rows for 64-bit keys sorted in ascending order.

        A sender may split its requests into several numbered parts.
        """
        shards = (keys >> 32) * math.ceil(self.n_shards / self.n_regions) >> 32
        bounds = batches.run_offsets(shards)
        return pa.record_batch(
            {
                "sender": np.full(len(bounds) - 1, sender, np.int64),
                "part": np.full(len(bounds) - 1, part, np.int32),
                "shard": shards[bounds[:-1]].astype(np.int32),
                "keys": batches.to_binaries(keys, bounds),
                "counts": batches.to_binaries(counts.astype(self.count_type), bounds),
            }
        )

    def add_up(
        self, shard_requests: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a shard's distinct keys, each requested key's index in them, and per-key sums."""
        requested_keys, _ = batches.from_binaries(shard_requests["keys"], np.uint64)
        counts, _ = batches.from_binaries(shard_requests["counts"], self.count_type)
        keys, key_indices = np.unique(requested_keys, return_inverse=True)
        return (
            keys,
            key_indices,
            np.bincount(key_indices, counts).astype(self.count_type),
        )

    def reply(
        self, shard_requests: pa.Table, totals: np.ndarray, n_distinct: int
    ) -> pa.Table:
        """Build a shard's `RESPONSE_SCHEMA` rows from one total per requested key."""
        _, bounds = batches.from_binaries(shard_requests["counts"], self.count_type)
        return (
            shard_requests.select(["sender", "part", "shard"])
            .append_column("counts", batches.to_binaries(totals, bounds))
            .append_column(
                "n_distinct",
                pa.array(n_distinct * (np.arange(len(shard_requests)) == 0)),
            )
        )

    def totals(self, responses: pa.Table) -> np.ndarray:
        """Return the totals in key order, given all responses for one (sender, part)."""
        return batches.from_binaries(
            responses.sort_by("shard")["counts"], self.count_type
        )[0]


def answer_count_requests(requests: DataFrame, exchange: CountExchange) -> DataFrame:
    """Return one `RESPONSE_SCHEMA` row per request.

    The `n_distinct` column sums to the number of distinct keys with a positive total.
    """
    n_regions = exchange.n_regions
    parent_exchange = replace(exchange, n_senders=exchange.n_regions)

    def build_responses(shard_requests: pa.Table) -> pa.Table:
        _, key_indices, sums = exchange.add_up(shard_requests)
        return exchange.reply(shard_requests, sums[key_indices], np.count_nonzero(sums))

    def build_parent_requests(
        group_key: tuple[pa.Scalar, ...], shard_requests: pa.Table
    ) -> pa.Table:
        keys, _, sums = exchange.add_up(shard_requests)
        region, shard = (scalar.as_py() for scalar in group_key)
        return pa.Table.from_batches(
            [parent_exchange.requests(keys, sums, region, shard)]
        )

    def propagate_totals(shard_requests: pa.Table, responses: pa.Table) -> pa.Table:
        _, key_indices, _ = exchange.add_up(shard_requests)
        n_distinct = responses["n_distinct"].to_numpy().sum()
        return exchange.reply(
            shard_requests, exchange.totals(responses)[key_indices], n_distinct
        )

    if n_regions == 1:
        return requests.groupBy("shard").applyInArrow(build_responses, RESPONSE_SCHEMA)
    requests = requests.withColumn(
        "region", hash_bucket(n_regions, "sender").cast("bigint")
    )
    by_shard = materialize(requests, "count-requests").groupBy("region", "shard")
    totals = materialize(
        answer_count_requests(
            by_shard.applyInArrow(build_parent_requests, REQUEST_SCHEMA),
            parent_exchange,
        ),
        "totals",
    )
    return by_shard.cogroup(totals.groupBy("sender", "part")).applyInArrow(
        propagate_totals, RESPONSE_SCHEMA
    )
