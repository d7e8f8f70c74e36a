"""Per-task ranking of one product block: a fast prefilter, then exact scoring of the shortlist."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoprec.functions.matrices import list_parent_indices, to_list_array, to_matrix
from shoprec.models.ceilings import ScoreUpperBounds
from shoprec.models.scorers import NetworkScorer, Scorer

MAX_SCORES_PER_CHUNK = 500_000
MAX_PAIRS_PER_CHUNK = 1536
CANDIDATE_LISTS_PER_CHUNK = 256
CHUNKS_PER_BATCH = 16
MAX_GROUP_SIZE = 64
# Beyond this margin, single precision may have overflowed, so all products are scored exactly.
MAX_ERROR_MARGIN = 1e30
# Below this product count, upper bounds prune too little to justify their cost.
MIN_ITEMS_FOR_UPPER_BOUNDS = 8192

Pairs = tuple[np.ndarray, np.ndarray]
EMPTY_PAIRS = np.empty(0, int), np.empty(0, int)


class CandidatePrefilter:
    """Uses single-precision scores to find the products that could be in a user's top k."""

    def __init__(self, vectors: np.ndarray, scorer: Scorer):
        self.n_items, dim = vectors.shape
        self.users_per_step = max(dim, MAX_SCORES_PER_CHUNK // self.n_items)
        padded = np.pad(vectors, [(0, -self.n_items % MAX_GROUP_SIZE), (0, 0)])
        is_deep = isinstance(scorer, NetworkScorer) and len(scorer.layers) > 2
        self.has_ceilings = is_deep and self.n_items >= MIN_ITEMS_FOR_UPPER_BOUNDS
        self.screen = (
            ScoreUpperBounds(scorer, padded)
            if self.has_ceilings
            else scorer.screen(padded)
        )

    def shortlist(
        self,
        users: np.ndarray,
        k: np.ndarray,
        thresholds: np.ndarray,
        excluded: Pairs = EMPTY_PAIRS,
    ) -> Pairs:
        """Return the sorted (user row, product row) pairs whose exact score could be top `k`."""
        k = np.clip(k, 1, self.n_items)
        with np.errstate(over="ignore", invalid="ignore"):
            scores, margins = self.screen(users)
        is_unreliable = ~(margins < MAX_ERROR_MARGIN)
        scores[is_unreliable], margins[is_unreliable] = 0.0, np.inf
        scores[:, self.n_items :] = scores[excluded] = -np.inf
        for tied_row in np.flatnonzero(margins == 0):
            scores[tied_row, np.isfinite(scores[tied_row]).cumsum() > k[tied_row]] = (
                -np.inf
            )
        if self.has_ceilings:
            for row in np.flatnonzero(~is_unreliable):
                self.screen.settle(
                    users[row], scores[row], k[row], margins[row], thresholds[row]
                )
        return _find_top_k_candidates(scores, k, margins, thresholds)


class BlockRanker:
    """Ranks one block of (item_idx, parent_asin, vector) rows for any number of users."""

    def __init__(self, block: pa.Table, scorer: Scorer, ties: str):
        self.block = block.sort_by(ties).combine_chunks().to_batches()[0]
        self.vectors = to_matrix(self.block["vector"])
        self.scorer, self.ties = scorer, ties

    def lists(
        self, users: pa.RecordBatch, key_columns: list[str]
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches with the `key_columns` of `users` and each user's `recommendations`.

        `users` has the columns `vector`, `k` (number of products to return), `floor` (threshold
        below which scores may be pruned) and optionally `excluded` (item_idx values to skip).
        """
        chunk_size = self._users_per_step()
        for batch in _iter_slices(users, CHUNKS_PER_BATCH * chunk_size):
            top_k = pa.concat_arrays(
                [self._best(chunk) for chunk in _iter_slices(batch, chunk_size)]
            )
            yield batch.select(key_columns).append_column("recommendations", top_k)

    def _best(self, users: pa.RecordBatch) -> pa.ListArray:
        vectors = to_matrix(users["vector"])
        k = users["k"].to_numpy()
        user_rows, item_rows = self._shortlist(users, vectors, k)
        scores = self._scores(vectors, user_rows, item_rows)
        selected, _ = select_top_k_pairs(user_rows, scores, k)
        entries = self.block.select(["item_idx", "parent_asin"]).take(
            item_rows[selected]
        )
        entries = entries.append_column("score", pa.array(scores[selected]))
        return to_list_array(
            entries.to_struct_array(),
            np.bincount(user_rows[selected], minlength=len(users)),
        )

    @cached_property
    def _sieve(self) -> CandidatePrefilter:
        return CandidatePrefilter(self.vectors, self.scorer)

    def _users_per_step(self) -> int:
        return self._sieve.users_per_step

    def _shortlist(
        self, users: pa.RecordBatch, vectors: np.ndarray, k: np.ndarray
    ) -> Pairs:
        """Return the sorted (user row, product row) pairs to score exactly."""
        excluded = (
            self._listed(users["excluded"])
            if "excluded" in users.schema.names
            else EMPTY_PAIRS
        )
        return self._sieve.shortlist(vectors, k, users["floor"].to_numpy(), excluded)

    def _scores(
        self, vectors: np.ndarray, user_rows: np.ndarray, item_rows: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(user_rows))
        for start in range(0, len(user_rows), MAX_PAIRS_PER_CHUNK):
            chunk = slice(start, start + MAX_PAIRS_PER_CHUNK)
            scores[chunk] = self.scorer.pairs(
                vectors[user_rows[chunk]], self.vectors[item_rows[chunk]]
            )
        return scores

    def _listed(self, item_lists: pa.ListArray) -> Pairs:
        """Map per-user item_idx lists to (user row, product row) pairs present in this block."""
        item_rows = (
            pc.index_in(pc.list_flatten(item_lists), self.block["item_idx"])
            .fill_null(-1)
            .to_numpy()
        )
        return (
            list_parent_indices(item_lists)[item_rows >= 0],
            item_rows[item_rows >= 0],
        )


class CandidateRanker(BlockRanker):
    """Scores only the products in each user's `candidates`, after deduplicating them."""

    def _users_per_step(self) -> int:
        return CANDIDATE_LISTS_PER_CHUNK

    def _shortlist(
        self, users: pa.RecordBatch, vectors: np.ndarray, k: np.ndarray
    ) -> Pairs:
        user_rows, item_rows = self._listed(users["candidates"])
        pair_keys = np.sort(user_rows * len(self.vectors) + item_rows)
        return np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) != 0], len(self.vectors)
        )


def select_top_k_pairs(
    user_rows: np.ndarray, scores: np.ndarray, k: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the shortlist indices and 0-based ranks of each user's top `k` pairs, best first."""
    # The sort is stable and the block is sorted by the tie-breaker, so ties keep that order.
    order = np.lexsort((-scores, user_rows))
    counts = np.bincount(user_rows)
    ranks = np.arange(len(user_rows)) - (np.cumsum(counts) - counts)[user_rows]
    is_top_k = ranks < k[user_rows]
    return order[is_top_k], ranks[is_top_k]


def _iter_slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, size) for start in range(0, len(batch), size))


def _find_top_k_candidates(
    scores: np.ndarray, k: np.ndarray, margins: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the finite cells that reach their row's threshold and k-th score, within the margin.

    A single scan computes the maxima of many small column groups. The k-th largest maximum is a
    lower bound on the k-th largest score, so only the few groups that come close are rescanned.
    """
    n_rows, n_columns = scores.shape
    group_size = MAX_GROUP_SIZE
    while group_size > 1 and n_columns // group_size < 16 * int(k.max()):
        group_size //= 2
    groups = scores.reshape(n_rows, group_size, -1)
    maxima = groups.max(axis=1)
    kth_maxima = np.sort(maxima, axis=1)[np.arange(n_rows), -k]
    cutoffs = np.maximum(kth_maxima - margins, thresholds) - margins
    cutoffs = np.maximum(cutoffs, np.finfo(scores.dtype).min)[:, None]
    rows, group_ids = np.divmod(np.flatnonzero(maxima >= cutoffs), maxima.shape[1])
    hits, offsets = np.divmod(
        np.flatnonzero(groups[rows, :, group_ids] >= cutoffs[rows]), group_size
    )
    flat_indices = np.ravel_multi_index(
        (rows[hits], offsets, group_ids[hits]), groups.shape
    )
    return np.divmod(np.sort(flat_indices), n_columns)
