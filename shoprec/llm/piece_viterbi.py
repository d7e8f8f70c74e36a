"""Batched subword segmentation using a Viterbi search vectorized with NumPy.

Words of equal length are processed together. Their substring hashes are looked up in the sorted
piece keys, and at each position an argmax selects the last piece, which serves as the backpointer.

For a unigram model, a path's score is the sum of its piece scores. BPE scores are merge priorities
and cannot be summed. The BPE encoding is instead the unique path on which every pair of adjacent
pieces would remain unmerged if encoded in isolation (Berglund and van der Merwe, 2023), so all
other transitions score -inf. This produces exactly the same ids as standard BPE merging.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shoprec.functions.matrices import to_list_array
from shoprec.llm import batches
from shoprec.llm.piece_model import (
    HASH_MULTIPLIER,
    PREFILTER_BITS,
    SPACE_MARKER,
    PieceModel,
    prefilter_index,
)

HASH_MULTIPLIER_U64 = np.uint64(HASH_MULTIPLIER)
CHARS_AT_ONCE = 2**16
NO_PIECE = -1


class Encoder:
    """Encodes texts as piece ids, with a fixed-size cache of which BPE pieces may be adjacent."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._max_chars = int(model.lengths.max())
        self._shifts = HASH_MULTIPLIER_U64 ** model.lengths.astype(np.uint64)
        self._remembered = np.full(2**PREFILTER_BITS, -1, np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the piece ids of each text. Words are deduplicated before segmentation."""
        code_points, text_offsets = self._marked(texts)
        word_offsets = self._word_bounds(code_points, text_offsets)
        words = batches.to_binaries(code_points, word_offsets).dictionary_encode()
        distinct_word_ids = self._encode_words(
            *batches.from_binaries(words.dictionary, np.uint32)
        )
        ids_per_word = distinct_word_ids.take(words.indices)
        id_offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return to_list_array(ids_per_word.values, np.diff(id_offsets))

    def _marked(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._model.dummy_prefix:
            texts = pa.array(
                [text and " " + text for text in texts.to_pylist()], pa.string()
            )
        code_points, offsets = batches.to_code_points(texts)
        return (
            np.where(
                code_points == ord(" "), np.uint32(ord(SPACE_MARKER)), code_points
            ),
            offsets,
        )

    def _word_bounds(
        self, code_points: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Find boundaries that no piece can span. This also works for scripts without spaces."""
        is_boundary = np.ones(len(code_points) + 1, bool)
        for start in range(0, len(code_points), CHARS_AT_ONCE):
            hashes = (
                code_points[start : start + CHARS_AT_ONCE + 1] + np.uint64(1)
            ) * HASH_MULTIPLIER_U64
            is_inner = self._model.inner_pairs.take(
                prefilter_index(hashes[:-1] * HASH_MULTIPLIER_U64 + hashes[1:])
            )
            is_boundary[start + 1 : start + len(hashes)] = ~is_inner
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        model, lengths = self._model, np.diff(offsets)
        piece_ending_at = np.empty(len(code_points), np.int32)
        for length in np.flatnonzero(np.bincount(lengths)):
            starts = offsets[:-1][lengths == length]
            batch_size = max(1, CHARS_AT_ONCE // length)
            for batch_start in range(0, len(starts), batch_size):
                positions = (
                    starts[batch_start : batch_start + batch_size]
                    + np.arange(length)[:, None]
                )
                piece_ending_at[positions] = self._viterbi(code_points[positions])

        n_ids = (piece_ending_at != NO_PIECE).astype(np.int64)
        if model.byte_ids is None:
            return to_list_array(
                np.repeat(piece_ending_at, n_ids), batches.segment_sums(n_ids, lengths)
            )
        unknown_idx = np.flatnonzero(piece_ending_at == model.unknown_id)
        unknown_chars = batches.from_code_points(
            code_points[unknown_idx], np.arange(len(unknown_idx) + 1)
        )
        utf8_bytes, byte_offsets = batches.from_binaries(unknown_chars, np.uint8)
        n_ids[unknown_idx] = np.diff(byte_offsets)
        ids = np.repeat(piece_ending_at, n_ids)
        ids[ids == model.unknown_id] = model.byte_ids[utf8_bytes]
        return to_list_array(ids, batches.segment_sums(n_ids, lengths))

    def _viterbi(self, words: np.ndarray) -> np.ndarray:
        """Return the best-path piece ending at each character, or `NO_PIECE`, one word per column."""
        model, (length, n_words) = self._model, words.shape
        lattice = self._lattice(words)
        all_word_idx = np.arange(n_words)
        best_scores = np.zeros((length + 1, n_words))
        backpointers = np.full((length + 1, n_words), model.unknown_id, np.int32)
        for end, pieces in enumerate(lattice, 1):
            length_idx, word_idx = np.nonzero(pieces != NO_PIECE)
            piece = pieces[length_idx, word_idx]
            start = end - 1 - length_idx
            path_scores = best_scores[start, word_idx] + model.scores[piece]
            if model.derivations is not None:
                path_scores[~self._may_follow(backpointers[start, word_idx], piece)] = (
                    -np.inf
                )
            scores = np.full((length_idx[-1] + 1, n_words), -np.inf)
            scores[length_idx, word_idx] = path_scores
            best_idx = scores.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                scores[best_idx, all_word_idx],
                pieces[best_idx, all_word_idx],
            )

        path = np.full(words.shape, NO_PIECE, np.int32)
        word_idx = all_word_idx
        end = np.full(n_words, length)
        while len(word_idx):
            path[end - 1, word_idx] = piece = backpointers[end, word_idx]
            end = end - model.lengths[piece]
            word_idx, end = word_idx[end > 0], end[end > 0]
        return path

    def _lattice(self, words: np.ndarray) -> np.ndarray:
        """Build a lattice of piece ids indexed by (end position, piece length - 1, word).

        Out-of-vocabulary characters map to the unknown piece.
        """
        length, n_words = words.shape
        lattice = np.full(
            (length, min(length, self._max_chars), n_words), NO_PIECE, np.int32
        )
        characters = words + np.uint64(1)
        hashes = np.zeros((length + 1, n_words), np.uint64)
        for length_idx in range(lattice.shape[1]):
            hashes = (hashes[:-1] + characters[length_idx:]) * HASH_MULTIPLIER_U64
            lattice[length_idx:, length_idx] = self._model.find(hashes)
        lattice[:, 0][lattice[:, 0] == NO_PIECE] = self._model.unknown_id
        return lattice

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 31 | right
        slots = prefilter_index(keys.view(np.uint64) * HASH_MULTIPLIER_U64)
        entries = self._remembered[slots]
        cache_misses = np.flatnonzero(entries >> 1 != keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            entries[cache_misses] = (
                new_keys << 1 | self._stay_apart(*np.divmod(new_keys, 2**31))
            )[inverse]
            self._remembered[slots[cache_misses]] = entries[cache_misses]
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges and check that no cross-boundary merge ever takes priority."""
        model = self._model
        derivations = self._model.derivations
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        left_step = np.zeros_like(left)
        right_step = np.zeros_like(right)
        while len(active):
            left_idx = (left[active], left_step[active])
            right_idx = (right[active], right_step[active])
            left_symbol = derivations.last[left_idx]
            right_symbol = derivations.first[right_idx]
            merged = model.find(
                model.hashes[left_symbol] * self._shifts[right_symbol]
                + model.hashes[right_symbol]
            )
            merged[
                (left_symbol == model.unknown_id) | (right_symbol == model.unknown_id)
            ] = NO_PIECE
            cross_priority = np.where(
                merged == NO_PIECE, -np.inf, derivations.own_priority[merged]
            )
            left_priority = derivations.priority[left_idx]
            right_priority = derivations.priority[right_idx]
            merges_across = (cross_priority > left_priority) & (
                cross_priority >= right_priority
            )
            is_compatible[active[merges_across]] = False
            left_step[active] += left_priority >= right_priority
            right_step[active] += left_priority < right_priority
            active = active[
                ~merges_across & (np.maximum(left_priority, right_priority) > -np.inf)
            ]
        return is_compatible
