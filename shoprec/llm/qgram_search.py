"""Approximate matching of many short passages against texts, using a lossless q-gram filter.

A match of an m-character passage with at most k edits preserves at least m + 1 - q(k + 1) of the
passage's q-grams, and they lie on k + 1 adjacent diagonals (text position minus passage position).
Shared q-grams are therefore counted in overlapping diagonal bands, and only bands that reach this
threshold are aligned (Rasmussen, Stoye and Myers, 2006). Hash collisions can only increase the
counts, so they never cause a missed match.

A passage longer than the index's window matches wherever any of its windows matches. The threshold
is then computed for a single window, and q-grams from the whole passage count towards it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shoprec.llm import batches

SPACE = ord(" ")
# Separates concatenated texts and never matches a passage character.
TEXT_DELIMITER = 0
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
SLOTS_PER_GRAM = 8
CHARS_AT_ONCE = HITS_AT_ONCE = 2**20
BAND_BATCH_SIZE = 2**14


def normalize_texts(
    texts: pa.Array, fence: int = 1
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase the texts and collapse each run of non-alphanumeric characters to one space.

    Returns the normalized code points, with `fence` delimiters after each text; the position of
    each in the original concatenated texts, delimiters included; and each text's offset in that
    concatenation.
    """
    code_points, offsets = batches.to_code_points(texts, after=" " * fence)
    normalized = batches.map_characters(code_points, _alphanumeric_or_space, np.uint32)
    normalized[offsets[1:, None] - np.arange(1, fence + 1)] = TEXT_DELIMITER
    keep_mask = normalized != SPACE
    keep_mask[1:] |= normalized[:-1] > SPACE
    source_pos = np.flatnonzero(keep_mask)
    return normalized[source_pos], source_pos, offsets


@dataclass(frozen=True)
class PassageIndex:
    """Inverted q-gram index of normalized passages, each with a window size and edit budget."""

    q: int
    characters: np.ndarray
    lengths: np.ndarray
    windows: np.ndarray
    budgets: np.ndarray
    slot_bounds: np.ndarray
    gram_passage: np.ndarray
    gram_place: np.ndarray

    @classmethod
    def of(
        cls, passages: pa.Array, q: int, chars_per_edit: int, window: int | None = None
    ) -> PassageIndex:
        """Index one or more passages, to match in full or on any `window` consecutive characters.

        Passage lengths, `chars_per_edit` and `window` must all be at least `q`.
        """
        code_points, offsets = batches.to_code_points(passages)
        lengths = np.diff(offsets)
        windows = np.minimum(lengths, window or lengths)
        characters = np.zeros((len(lengths), lengths.max()), np.uint32)
        characters[np.arange(lengths.max()) < lengths[:, None]] = code_points

        n_grams = lengths - q + 1
        starts = batches.ranges(offsets[:-1], n_grams)
        passage_idx = batches.segment_ids(n_grams)
        n_slots = 1 << (SLOTS_PER_GRAM * len(starts)).bit_length()
        slots = _hash_qgrams(code_points, q, n_slots)[starts]
        order = np.argsort(slots)
        return cls(
            q,
            characters,
            lengths,
            windows,
            windows // chars_per_edit,
            batches.offsets(np.bincount(slots, minlength=n_slots)).astype(np.int32),
            passage_idx[order].astype(np.int32),
            (starts - offsets[passage_idx])[order].astype(np.int32),
        )

    def search(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the best match of each passage in each text as (text, passage, edits, start, end).

        Ties go to the match that ends first. Positions are code point offsets in the original text.
        The start is estimated as one window before the end, so it may be off by the edit count.
        """
        step = max(1, int(self.budgets.max()))
        normalized, source_pos, offsets = normalize_texts(texts, fence=step + 1)
        text_starts = np.searchsorted(source_pos, offsets)
        matches = np.empty((4, 0), np.int64)
        for passage_idx, window_start, diagonal in self._promising_windows(
            normalized, step
        ):
            lengths = self.windows[passage_idx]
            edits, end = self._align(
                normalized, passage_idx, window_start, lengths, diagonal, 2 * step
            )
            text_idx = np.searchsorted(text_starts, end - 1, "right") - 1
            new_matches = np.stack([text_idx, passage_idx, edits, end])[
                :, edits <= self.budgets[passage_idx]
            ]
            matches = np.hstack([matches, new_matches])
            matches = matches[:, np.lexsort(matches[::-1])]
            matches = matches[:, batches.run_offsets(matches[0], matches[1])[:-1]]
        text_idx, passage_idx, edits, end = matches
        start = np.maximum(end - self.windows[passage_idx], text_starts[text_idx])
        start = source_pos[start] - offsets[text_idx]
        end = source_pos[end - 1] + 1 - offsets[text_idx]
        return text_idx, passage_idx, edits, start, end

    def _promising_windows(
        self, normalized: np.ndarray, step: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (passage, window start, first diagonal) for the candidate windows in each band.

        All windows of a passage share its middle section, so if that section alone exceeds the edit
        budget, they can all be pruned.
        """
        for passage_idx, diagonal in self._promising_bands(normalized, step):
            last_start = self.lengths[passage_idx] - self.windows[passage_idx]
            shared_lengths = np.maximum(self.windows[passage_idx] - last_start, 0)
            edits, _ = self._align(
                normalized, passage_idx, last_start, shared_lengths, diagonal, 2 * step
            )
            counts = np.where(edits <= self.budgets[passage_idx], last_start + 1, 0)
            for batch in batches.slice_by_size(counts, BAND_BATCH_SIZE):
                if len(band_idx := batches.segment_ids(counts[batch]) + batch.start):
                    window_start = batches.ranges(
                        np.zeros_like(counts[batch]), counts[batch]
                    )
                    yield passage_idx[band_idx], window_start, diagonal[band_idx]

    def _promising_bands(
        self, normalized: np.ndarray, step: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (passage, first diagonal) for the bands that reach the q-gram hit threshold.

        Hits are counted in bins of `step` diagonals. A band is two adjacent bins, so it overlaps
        the next by half, and any `step` + 1 adjacent diagonals lie within one band.
        """
        min_hits = self.windows + 1 - self.q * (self.budgets + 1)
        shift = self.characters.shape[1] + step
        n_bins = (len(normalized) + shift) // step + 2
        for position, gram_idx in self._hits(normalized, overlap=shift):
            hit_bins = (position - self.gram_place[gram_idx] + shift) // step
            hit_bins += self.gram_passage[gram_idx] * np.int64(n_bins)
            bins, counts = batches.value_counts(hit_bins)
            # A band can only reach the threshold if one of its two bins has at least half that many.
            dense_idx = np.flatnonzero(2 * counts >= min_hits.min())
            bands = []
            for side in (-1, 1):
                adjacent_idx = np.clip(dense_idx + side, 0, len(bins) - 1)
                band_hits = counts[dense_idx] + counts[adjacent_idx] * (
                    bins[adjacent_idx] == bins[dense_idx] + side
                )
                is_candidate = band_hits >= min_hits[bins[dense_idx] // n_bins]
                bands.append(bins[dense_idx[is_candidate]] + min(side, 0))
            bands = np.union1d(*bands)
            for start in range(0, len(bands), BAND_BATCH_SIZE):
                passage_idx, first_bin = np.divmod(
                    bands[start : start + BAND_BATCH_SIZE], n_bins
                )
                yield passage_idx, first_bin * step - shift

    def _hits(
        self, normalized: np.ndarray, overlap: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (text position, indexed q-gram) pairs in chunks that overlap by a match length."""
        for start in range(0, len(normalized), CHARS_AT_ONCE):
            chunk = normalized[start : start + CHARS_AT_ONCE + overlap]
            slots = _hash_qgrams(chunk, self.q, len(self.slot_bounds) - 1)
            slot_starts = self.slot_bounds.take(slots)
            counts = self.slot_bounds[1:].take(slots) - slot_starts
            positions = np.flatnonzero(counts > 0)
            slot_starts = slot_starts[positions]
            counts = counts[positions]
            positions = positions + start
            for batch in batches.slice_by_size(counts, HITS_AT_ONCE):
                batch = slice(batch.start, batch.stop + overlap)
                yield positions[batch].repeat(counts[batch]), batches.ranges(
                    slot_starts[batch], counts[batch]
                )

    def _align(
        self,
        normalized: np.ndarray,
        passage_idx: np.ndarray,
        start: np.ndarray,
        lengths: np.ndarray,
        diagonal: np.ndarray,
        width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the banded edit distance of each passage substring and where its match ends."""
        passage_pos = (
            passage_idx * self.characters.shape[1]
            + start
            + np.arange(lengths.max())[:, None]
        )
        text_pos = diagonal + start + np.arange(lengths.max() + width)[:, None]
        text_chars = np.where(
            text_pos < 0, TEXT_DELIMITER, normalized.take(text_pos, mode="clip")
        )
        band_offsets = np.arange(width, dtype=np.int32)[:, None]
        costs = np.zeros((width, len(passage_idx)), np.int32)
        for row, passage_chars in enumerate(
            self.characters.take(passage_pos, mode="clip")
        ):
            next_costs = costs + (text_chars[row : row + width] != passage_chars)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            next_costs = np.minimum.accumulate(next_costs - band_offsets) + band_offsets
            costs = np.where(row < lengths, next_costs, costs)
        return costs.min(axis=0), diagonal + start + costs.argmin(axis=0) + lengths


def _hash_qgrams(code_points: np.ndarray, q: int, n_slots: int) -> np.ndarray:
    """Hash the q-gram at each position into [0, `n_slots`). `n_slots` must be a power of two."""
    hashes = np.zeros(max(0, len(code_points) - q + 1), np.uint32)
    for offset in range(q):
        hashes += code_points[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
    return (hashes >> (33 - n_slots.bit_length())).astype(np.intp)


def _alphanumeric_or_space(character: str) -> int:
    return ord(character.lower()[0]) if character.isalnum() else SPACE
