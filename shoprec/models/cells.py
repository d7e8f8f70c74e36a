"""Cluster item vectors into cells and probe those most likely to contain a user's top items."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.functions.matrices import to_matrix
from shoprec.models.scorers import Scorer
from shoprec.models.shortlist import (
    BlockRanker,
    Pairs,
    CandidatePrefilter,
    select_top_k_pairs,
)

KMEANS_ITERATIONS = 4
# Number of vectors compared against all centroids per batch.
BATCH_ROWS = 512
# Number of (user, cell) pairs searched per batch.
PROBES_PER_BATCH = 400_000


@dataclass(frozen=True, eq=False)
class CellStats:
    """The size and per-dimension mean and variance of each non-empty cluster (cell).

    Each item is assigned to the cell with the nearest centroid in `centres`.
    """

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def fit(cls, items: DataFrame, n_cells: int) -> CellStats:
        """Cluster all items with k-means, sampling the initial centroids by hash."""
        seed_items = items.orderBy(F.xxhash64("item_idx"), "item_idx").limit(n_cells)
        means = np.unique(
            to_matrix(seed_items.toArrow()["vector"]).astype(np.float32), axis=0
        )
        for _ in range(KMEANS_ITERATIONS):
            centroids = np.float32(means)
            totals = sum_over_vectors(items, partial(_cell_sums, centroids))
            is_nonempty = totals[:, 0] > 0
            sizes = totals[is_nonempty, :1]
            means, mean_squares = np.hsplit(totals[is_nonempty, 1:] / sizes, 2)
        return cls(
            centroids[is_nonempty],
            sizes[:, 0],
            means,
            np.maximum(mean_squares - means**2, 0),
        )

    def nearest(self, vector_column: str) -> Column:
        """Return the index of the nearest cell for each item vector."""
        return _batched_udf(
            lambda items: pa.array(_nearest_centroid(self.centres, items)), "bigint"
        )(vector_column)

    def promising(self, users: pa.Array, n_probes: int) -> np.ndarray:
        """Return each user's cells with the highest expected maximum score (Bruch et al., 2024)."""
        std_multipliers, n_probes = np.sqrt(2 * np.log(self.sizes)), min(
            n_probes, len(self.sizes)
        )

        def select_top_cells(user_vectors: np.ndarray) -> np.ndarray:
            expected_max = user_vectors @ self.means.T + std_multipliers * np.sqrt(
                user_vectors**2 @ self.variances.T
            )
            return np.argpartition(-expected_max, n_probes - 1, axis=1)[
                :, :n_probes
            ].copy()

        return np.concatenate(
            [select_top_cells(matrix) for matrix in _iter_matrix_batches(users)]
        )


class CellRanker(BlockRanker):
    """Ranks only the items in a block whose `cell` is one of the user's probed cells."""

    def __init__(
        self,
        cells: CellStats,
        n_probes: int,
        block: pa.Table,
        scorer: Scorer,
        ties: str,
    ):
        super().__init__(block, scorer, ties)
        self.cells, self.n_probes = cells, n_probes
        self.members = _group_indices_by_value(self.block["cell"].to_numpy())

    def _users_per_step(self) -> int:
        return max(1, PROBES_PER_BATCH // self.n_probes)

    def _shortlist(
        self, users: pa.RecordBatch, vectors: np.ndarray, k: np.ndarray
    ) -> Pairs:
        probed_cells = self.cells.promising(users["vector"], self.n_probes)
        probes_by_cell = _group_indices_by_value(probed_cells.ravel())
        thresholds = users["floor"].to_numpy().copy()
        encoded_pairs = [np.empty(0, int)]
        for cell in probes_by_cell.keys() & self.members.keys():
            cell_items = self.members[cell]
            cell_users = probes_by_cell[cell] // probed_cells.shape[1]
            prefilter = CandidatePrefilter(self.vectors[cell_items], self.scorer)
            for start in range(0, len(cell_users), prefilter.users_per_step):
                user_batch = cell_users[start : start + prefilter.users_per_step]
                user_rows, item_rows = prefilter.shortlist(
                    vectors[user_batch], k[user_batch], thresholds[user_batch]
                )
                user_rows = user_batch[user_rows]
                item_rows = cell_items[item_rows]
                scores = self._scores(vectors, user_rows, item_rows)
                top_pairs, ranks = select_top_k_pairs(user_rows, scores, k)
                kth_pairs = top_pairs[ranks == k[user_rows[top_pairs]] - 1]
                thresholds[user_rows[kth_pairs]] = np.fmax(
                    thresholds[user_rows[kth_pairs]], scores[kth_pairs]
                )
                encoded_pairs.append(
                    user_rows[top_pairs] * len(self.vectors) + item_rows[top_pairs]
                )
        return np.divmod(np.sort(np.concatenate(encoded_pairs)), len(self.vectors))


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    starts = np.flatnonzero(np.diff(values[order], prepend=-1))
    return dict(zip(values[order[starts]].tolist(), np.split(order, starts[1:])))


def sum_over_vectors(
    df: DataFrame, aggregate_batch: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `aggregate_batch` to batches of the `vector` column and sum the resulting matrices.

    The matrices must all have the same shape, and `df` must not be empty.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            aggregate_batch(matrix)
            for batch in batches
            for matrix in _iter_matrix_batches(batch["vector"])
        )
        if np.ndim(total):
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.record_batch({"i": i, "j": j, "value": total.ravel()})

    partial_sums = df.select("vector").mapInArrow(
        sum_partition, "i bigint, j bigint, value double"
    )
    i, j, values = map(
        np.asarray, partial_sums.groupBy("i", "j").sum("value").toArrow().columns
    )
    return values[np.lexsort((j, i))].reshape(i.max() + 1, -1)


def _iter_matrix_batches(vectors: pa.Array) -> Iterator[np.ndarray]:
    for start in range(0, len(vectors), BATCH_ROWS):
        yield to_matrix(vectors.slice(start, BATCH_ROWS)).astype(np.float64)


def _batched_udf(
    func: Callable[[np.ndarray], pa.Array], return_type: str
) -> Callable[..., Column]:
    @F.arrow_udf(return_type)
    def apply_in_batches(vectors: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(matrix) for matrix in _iter_matrix_batches(vectors)]
        )

    return apply_in_batches


def _nearest_centroid(centroids: np.ndarray, items: np.ndarray) -> np.ndarray:
    return np.argmax(
        2 * items @ centroids.T - np.square(centroids, dtype=float).sum(axis=1), axis=1
    )


def _cell_sums(centroids: np.ndarray, items: np.ndarray) -> np.ndarray:
    terms = np.column_stack([np.ones(len(items)), items, items**2])
    sums = np.zeros((len(centroids), terms.shape[1]))
    np.add.at(sums, _nearest_centroid(centroids, items), terms)
    return sums
