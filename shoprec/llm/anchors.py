"""Hamming-distance similarity join for 64-bit fingerprints, using a covering code.

Implements the anchor-points join (Afrati et al., 2014). The anchors are the codewords of a Hamming
code, whose covering radius is 1: every bit string has exactly one home anchor at most one bit away.
Each string is replicated to every anchor within that radius plus the distance threshold, so it
reaches the home anchor of each neighbour, and only strings that share an anchor are compared.

For full fingerprints and a threshold of 3, the replication factor would be about 10,000. The code
is therefore applied to segments of the fingerprint, with enough segments that close fingerprints
differ by at most one bit in at least one of them. A threshold of 3 needs two 31-bit segments, each
with 2**26 anchors and 16 replicas. There are no false negatives, and candidate pairs are verified
on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.llm import batches
from shoprec.llm.components import EDGE_SCHEMA, contract_to_stars
from shoprec.scaling.skew import heavy_keys, with_salt

MAX_DISTANCE = 7
TILE_ROWS = 4096
PAIR_BATCH_SIZE = 2**20


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return `EDGE_SCHEMA` edges between distinct fingerprints that connect all near duplicates.

    A skewed anchor with more than `tile_rows` replicas is salted into tiles. Each tile joins one
    salt bucket of the anchor's home rows (`is_resident`) with one bucket of all its rows (the probe
    side). Tasks emit a spanning forest of the pairs they find, which has the same connected
    components as the pairs themselves.
    """
    replicas = replicate_to_anchors(fingerprints, max_distance)
    salted = with_salt(
        replicas, heavy_keys(replicas, "anchor", tile_rows), ["fingerprint"], replicas
    )
    join_sides = F.when(F.col("is_home"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    tile_expr = (
        "if(is_resident, piece * n_pieces + other, other * n_pieces + piece) AS tile"
    )
    tiled = (
        salted.withColumn("n_pieces", F.col("n_pieces").cast("bigint"))
        .withColumn("is_resident", F.explode(join_sides))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_pieces") - 1)))
        .selectExpr(
            "anchor", tile_expr, "bigint(is_resident) AS is_resident", "fingerprint"
        )
    )

    def find_partition_edges(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_to_stars(
            pairs
            for tiles in _rebatch_by_tile(record_batches)
            for pairs in _find_close_pairs(tiles, max_distance)
        )

    return (
        tiled.repartition("anchor", "tile")
        .sortWithinPartitions("anchor", "tile", "is_resident")
        .mapInArrow(find_partition_edges, EDGE_SCHEMA)
    )


def replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each `fingerprint` to every `anchor` within two bits of one of its segments.

    `is_home` flags the home anchor of each segment.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    n_segments = max_distance // 2 + 1
    n_parity_bits = (64 // n_segments + 1).bit_length() - 1
    width = 2**n_parity_bits - 1

    shifted = F.call_function(
        "shiftrightunsigned", F.col("fingerprint"), F.col("part") * width
    )
    bits, first_flip = F.col("bits"), F.col("first")
    # Flipping two bits changes the syndrome by the XOR of their positions. Position 0 is no flip.
    second_flip = first_flip.bitwiseXOR(F.col("syndrome"))
    codeword = bits.bitwiseXOR(_bit_mask_at(first_flip)).bitwiseXOR(
        _bit_mask_at(second_flip)
    )
    return (
        fingerprints.select(
            "fingerprint", F.explode(F.lit(list(range(n_segments)))).alias("part")
        )
        .withColumn("bits", shifted.bitwiseAND(2**width - 1))
        .withColumn("syndrome", _syndrome(bits, n_parity_bits))
        .withColumn("first", F.explode(F.sequence(F.lit(0), F.lit(width))))
        .filter((first_flip == 0) | (first_flip < second_flip))
        .select(
            "fingerprint",
            (codeword * n_segments + F.col("part")).alias("anchor"),
            (first_flip == 0).alias("is_home"),
        )
    )


def _syndrome(bits: Column, n_parity_bits: int) -> Column:
    """Return the XOR of the 1-based positions of all set bits, which is 0 only for codewords."""

    def parity_bit(index: int) -> Column:
        mask = sum(
            1 << position - 1
            for position in range(1, 2**n_parity_bits)
            if position >> index & 1
        )
        return F.shiftleft(F.bit_count(bits.bitwiseAND(mask)) % 2, index)

    return sum(map(parity_bit, range(n_parity_bits)))


def _bit_mask_at(position: Column) -> Column:
    return F.shiftrightunsigned(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position), 1
    )


def _rebatch_by_tile(record_batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup sorted batches into matrices of their four columns, so that no tile is split."""
    buffer = np.empty((4, 0), np.int64)
    for batch in record_batches:
        buffer = np.hstack([buffer, np.stack(batch.columns)])
        last_tile_start = batches.run_offsets(buffer[0], buffer[1])[-2]
        yield buffer[:, :last_tile_start]
        buffer = buffer[:, last_tile_start:]
    yield buffer


def _find_close_pairs(tiles: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    anchor, tile, is_resident, fingerprint = tiles
    tile_offsets = batches.run_offsets(anchor, tile)
    home_rows = np.flatnonzero(is_resident)
    tile_indices = np.searchsorted(tile_offsets, home_rows, "right") - 1
    n_probes = batches.segment_sums(1 - is_resident, np.diff(tile_offsets))[
        tile_indices
    ]
    for chunk in batches.slice_by_size(n_probes, PAIR_BATCH_SIZE):
        left = np.repeat(fingerprint[home_rows[chunk]], n_probes[chunk])
        right = fingerprint[
            batches.ranges(tile_offsets[tile_indices[chunk]], n_probes[chunk])
        ]
        distance = np.bitwise_count((left ^ right).view(np.uint64))
        is_close = (left < right) & (distance <= max_distance)
        yield np.stack([left[is_close], right[is_close]])
