"""Top-k maximum inner product search over vectors in descending norm order (Teflioudi et al., 2015).

Vectors are bucketed by norm. To beat a query's k-th best score, a vector in a bucket must reach a
minimum cosine similarity with the query, the local threshold. If the threshold exceeds 1, the
bucket is skipped. If it is near 1, candidates are pruned by coordinate range; otherwise they are
pruned by norm. Exact inner products are computed for the remaining candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoprec.llm import batches

MIN_BUCKET_ROWS, MAX_BUCKET_ROWS = 32, 1024
# A bucket ends before the first vector whose norm is below this fraction of the bucket's maximum.
LENGTH_RATIO = 0.9
N_FOCUS_COORDS = 6
# Pruning bounds are relaxed by this much so that rounding errors never drop a tied candidate.
TOLERANCE = 1e-6
MAX_BATCH_VALUES = 2**20
INT64 = np.iinfo(np.int64)


@dataclass(frozen=True)
class Vectors:
    """Integer vectors stored as matrix rows, with their ids and L2 norms."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, width: int) -> Vectors:
        """Build from `id`, `vector` and `norm` columns, truncating or zero-padding to `width`."""
        lengths = pc.list_value_length(rows["vector"]).to_numpy()
        indices = batches.ranges(
            batches.offsets(lengths)[:-1], np.minimum(lengths, width)
        )
        components = pc.list_flatten(rows["vector"]).to_numpy()
        values = np.zeros((len(rows), width), np.int64)
        values[np.arange(width) < lengths[:, None]] = components[indices]
        return cls(rows["id"].to_numpy(), values, rows["norm"].to_numpy())

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: slice | np.ndarray) -> Vectors:
        return Vectors(self.ids[rows], self.values[rows], self.norms[rows])

    def directions(self) -> np.ndarray:
        """Return the L2-normalized vectors, leaving zero vectors unchanged."""
        return self.values / np.maximum(self.norms, 1)[:, None]

    def buckets(self) -> Iterator[Vectors]:
        """Yield buckets of vectors with similar norms, in descending norm order."""
        sorted_vectors = self[np.argsort(-self.norms, kind="stable")]
        start = 0
        while start < len(sorted_vectors):
            norms = sorted_vectors.norms[start : start + MAX_BUCKET_ROWS]
            size = max(
                MIN_BUCKET_ROWS, np.count_nonzero(norms >= LENGTH_RATIO * norms[0])
            )
            yield sorted_vectors[start : start + size]
            start += size


class TopKSearch:
    """Tracks the running top `k` results per query. `floors` holds each query's minimum score."""

    def __init__(
        self, queries: Vectors, k: int, skip_own_id: bool, floors: np.ndarray
    ) -> None:
        self.queries = queries
        self.k = k
        self.skip_own_id = skip_own_id
        self.floors = floors.copy()
        self.n_verified = 0
        self._best = np.empty((3, 0), np.int64)
        directions = queries.directions()
        self._focus = np.argsort(-np.abs(directions), axis=1)[:, :N_FOCUS_COORDS].copy()
        self._focus_values = np.take_along_axis(directions, self._focus, axis=1).clip(
            -1, 1
        )

    def visit(self, bucket: Vectors) -> None:
        """Search a bucket and merge qualifying candidates into the top-k results."""
        min_norms = self.needed_lengths()
        min_cosine = min_norms / max(bucket.norms[0], 1)
        # Coordinate pruning pays off once the threshold fixes the sign of every focus coordinate.
        use_coords = min_cosine > np.sqrt(1 - self._focus_values[:, -1] ** 2)
        coord_queries = np.flatnonzero(use_coords & (min_cosine <= 1))
        norm_queries = np.flatnonzero(~use_coords)
        if len(coord_queries):
            self._keep(
                bucket,
                *self._by_coordinates(bucket, coord_queries, min_cosine[coord_queries]),
            )
        if len(norm_queries):
            self._keep(
                bucket, *self._by_length(bucket, norm_queries, min_norms[norm_queries])
            )

    def needed_lengths(self) -> np.ndarray:
        """Return the minimum norm a vector needs to reach each query's score threshold."""
        return (
            np.maximum(self.floors, 0)
            / np.maximum(self.queries.norms, 1)
            * (1 - TOLERANCE)
        )

    def results(self) -> pa.RecordBatch:
        """Return up to `k` rows per query."""
        query_idx, scores, ids = self._best
        return pa.record_batch(
            {"query_id": self.queries.ids[query_idx], "id": ids, "score": scores}
        )

    def _by_length(
        self, bucket: Vectors, active_idx: np.ndarray, min_norms: np.ndarray
    ) -> tuple:
        candidates = bucket[: np.count_nonzero(bucket.norms >= min_norms.min())]
        scores = self._verify("qd,vd->qv", self.queries[active_idx], candidates)
        query_idx, row_idx = np.nonzero(scores >= self.floors[active_idx, None])
        return active_idx[query_idx], row_idx, scores[query_idx, row_idx]

    def _by_coordinates(
        self, bucket: Vectors, active_idx: np.ndarray, min_cosine: np.ndarray
    ) -> tuple:
        """Prune candidates by coordinate range, then score the remaining pairs.

        By the triangle inequality, a vector's angle to an axis differs from the query's by at most
        the angle between the vector and the query.
        """
        angle = np.arccos(self._focus_values[active_idx])
        margin = np.arccos(min_cosine)[:, None] + TOLERANCE
        lows = np.cos(np.minimum(angle + margin, np.pi))
        highs = np.cos(np.maximum(angle - margin, 0))
        coordinates = bucket.directions().T.clip(-1, 1)
        is_feasible = True
        for axis, low, high in zip(
            self._focus[active_idx].T, lows.T, highs.T, strict=True
        ):
            values = coordinates[axis]
            is_feasible &= (values >= low[:, None]) & (values <= high[:, None])
        query_idx, row_idx = np.nonzero(is_feasible)
        query_idx = active_idx[query_idx]
        scores = np.empty(len(row_idx), np.int64)
        for chunk in batches.slice_by_size(
            np.full(len(row_idx), len(coordinates)), MAX_BATCH_VALUES
        ):
            scores[chunk] = self._verify(
                "pd,pd->p", self.queries[query_idx[chunk]], bucket[row_idx[chunk]]
            )
        return query_idx, row_idx, scores

    def _verify(self, subscripts: str, left: Vectors, right: Vectors) -> np.ndarray:
        """Compute exact inner products, saturating on int64 overflow.

        Uses float64 where possible: it is exact up to 2 ** 53 and much faster than integer math.
        """
        float_operands = left.values.astype(float), right.values.astype(float)
        approx = np.einsum(subscripts, *float_operands, optimize=True)
        self.n_verified += approx.size
        if left.norms.max(initial=0) * right.norms.max(initial=0) < 2**52:
            return approx.astype(np.int64)
        exact = np.einsum(subscripts, left.values, right.values)
        has_overflowed = np.abs(approx - exact) >= 2**63
        return np.where(
            has_overflowed, np.where(approx > 0, INT64.max, INT64.min), exact
        )

    def _keep(
        self,
        bucket: Vectors,
        query_idx: np.ndarray,
        row_idx: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        is_self_match = self.skip_own_id & (
            bucket.ids[row_idx] == self.queries.ids[query_idx]
        )
        is_eligible = (scores >= self.floors[query_idx]) & ~is_self_match
        if not is_eligible.any():
            return
        merged = np.hstack(
            [
                self._best,
                np.stack([query_idx, scores, bucket.ids[row_idx]])[:, is_eligible],
            ]
        )
        merged = merged[:, np.lexsort((merged[2], ~merged[1], merged[0]))]
        rank = np.arange(merged.shape[1]) - np.searchsorted(merged[0], merged[0]) + 1
        self._best = merged[:, rank <= self.k]
        self.floors[merged[0, rank == self.k]] = merged[1, rank == self.k]
