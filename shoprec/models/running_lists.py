"""Per-task top-k ranking across multiple product blocks, loading one block at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from shoprec.functions.matrices import list_parent_indices, to_list_array, to_matrix
from shoprec.models.scorers import Scorer
from shoprec.models.shortlist import BlockRanker

Ranker = Callable[[pa.Table, Scorer, str], BlockRanker]

# Allows for floating-point error in the product of two norms.
NORM_TOLERANCE_FACTOR = 1 + 1e-9
# Budget for the total number of top-k entries in one batch of users.
MAX_BATCH_ENTRIES = 1_000_000


def rank_blocks(
    blocks: Sequence[Broadcast],
    ranker: Ranker,
    scorer: Scorer,
    ties: str,
    key_columns: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply `BlockRanker.lists` to all `blocks` and merge the results per user.

    For dot-product scoring, the blocks must be sorted by descending vector norm.
    """
    if len(blocks) == 1:
        block_ranker = ranker(_load(blocks[0]), scorer, ties)
        for batch in batches:
            yield from block_ranker.lists(batch, key_columns)
        return

    def rank_block(block: pa.Table, users: pa.RecordBatch) -> pa.ListArray:
        results = ranker(block, scorer, ties).lists(users, key_columns)
        return pa.concat_arrays([result["recommendations"] for result in results])

    for users in (
        sub_batch for batch in batches for sub_batch in _split_user_batches(batch)
    ):
        k = users["k"].to_numpy()
        top_k = rank_block(_load(blocks[0]), users)
        norms = np.linalg.norm(to_matrix(users["vector"]).astype(np.float64), axis=1)
        for block in map(_load, blocks[1:]):
            thresholds = np.fmax(users["floor"].to_numpy(), _kth_scores(top_k, k))
            upper_bounds = norms * (
                pc.max(block["length"]).as_py() * NORM_TOLERANCE_FACTOR
            )
            active_rows = np.flatnonzero(
                (k > 0) & ~((upper_bounds < thresholds) & scorer.bounded_by_lengths)
            )
            if len(active_rows) == 0:
                break
            updated_users = users.drop_columns("floor").append_column(
                "floor", pa.array(thresholds)
            )
            top_k = _merge_top_k(
                top_k,
                rank_block(block, updated_users.take(active_rows)),
                active_rows,
                k,
                ties,
            )
        yield users.select(key_columns).append_column("recommendations", top_k)


def _load(block: Broadcast) -> pa.Table:
    """Load a block from the executor's disk, since `value` would cache it in worker memory."""
    path = getattr(block, "_path", None)
    return block.load_from_path(path) if path else block.value


def _split_user_batches(users: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    cumulative_k = np.clip(users["k"].to_numpy(), 1, MAX_BATCH_ENTRIES).cumsum()
    starts = np.flatnonzero(
        np.diff((cumulative_k - 1) // MAX_BATCH_ENTRIES, prepend=-1)
    )
    return (
        users.slice(start, end - start)
        for start, end in pairwise([*starts, len(users)])
    )


def _kth_scores(top_k: pa.ListArray, k: np.ndarray) -> np.ndarray:
    """Return the k-th score of each list, or -inf if the list is not full."""
    counts = pc.list_value_length(top_k).to_numpy()
    scores = np.append(-np.inf, top_k.flatten().field("score"))
    return np.where(counts == np.maximum(k, 1), scores[counts.cumsum()], -np.inf)


def _merge_top_k(
    top_k: pa.ListArray,
    new_entries: pa.ListArray,
    active_rows: np.ndarray,
    k: np.ndarray,
    ties: str,
) -> pa.ListArray:
    """Merge `new_entries` into the lists at `active_rows`, then re-sort and truncate to `k`."""
    if len(new_entries.flatten()) == 0:
        return top_k
    entries = pa.concat_arrays([top_k.flatten(), new_entries.flatten()])
    user_rows = np.append(
        list_parent_indices(top_k), active_rows[list_parent_indices(new_entries)]
    )
    entry_batch = pa.RecordBatch.from_struct_array(entries).append_column(
        "owner", pa.array(user_rows)
    )
    sort_keys = [("owner", "ascending"), ("score", "descending"), (ties, "ascending")]
    order = pc.sort_indices(entry_batch, sort_keys).to_numpy()
    counts = np.bincount(user_rows, minlength=len(top_k))
    ranks = np.arange(len(order)) - np.repeat(counts.cumsum() - counts, counts)
    return to_list_array(
        entries.take(order[ranks < np.repeat(k, counts)]), np.clip(k, 0, counts)
    )
