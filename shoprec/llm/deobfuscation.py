"""Restore words obfuscated with leetspeak, separators or repeated letters.

Obfuscation is modelled as a noisy channel. Each observed character may represent itself, a letter
it resembles, or nothing, which gives a lattice of candidates. Viterbi decoding finds the most
likely path under the channel model and a character 4-gram word model trained on the corpus. A word
with no sign of obfuscation has a single-path lattice and is left unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.llm import batches
from shoprec.llm.expressions import sanitize_text

# Maps each leetspeak symbol to the letters it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
}
SEPARATORS = " .-_*~"
# Channel costs (negative natural log-probabilities) for decoding a symbol as a letter, and for
# deleting a separator, a character from a run of three or more, or one of a doubled pair.
HOMOGLYPH_COST = 2.0
SEPARATOR_COST = 1.0
REPEAT_COST = 0.5
DOUBLING_COST = 8.0
# Cost of keeping a character that is unlikely to be literal: a symbol that is not at the end of
# its word, or a separator between two single characters.
ODD_LITERAL_COST = 6.0

# The model's 32 symbols: a word boundary, a to z, any digit, and four classes of other letters.
BOUNDARY, DIGIT, OTHER_LETTER = 0, 27, 28
SYMBOL_BITS, ORDER = 5, 4
N_SYMBOLS, N_HISTORIES, N_GRAMS = (
    2 ** (SYMBOL_BITS * n) for n in (1, ORDER - 1, ORDER)
)

LETTER, LOOKALIKE, SPACER = 1, 2, 3
DROPPED = -1
# Longer runs are not real words. They are split into chunks of this length, decoded in parallel.
STRETCH_CHARS = 128
CHARS_AT_ONCE = 2**17


@dataclass(frozen=True)
class Deobfuscator:
    """Viterbi decoder backed by a character n-gram model.

    `costs[history * 32 + symbol]` is the negative log-probability of a word's next symbol.
    """

    costs: np.ndarray

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely decoding of each text."""
        return batches.from_code_points(*self.restored_points(texts))

    def restored_points(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely decodings as flat code points and text offsets."""
        code_points, bounds = batches.to_code_points(texts, after="\n")
        restored = code_points.astype(np.int32)
        starts, lengths = _find_suspect_words(code_points)
        for chunk in batches.slice_by_size(lengths, CHARS_AT_ONCE):
            positions = batches.ranges(starts[chunk], lengths[chunk])
            candidates, channel_costs = _lattice(code_points[positions], lengths[chunk])
            restored[positions] = self._viterbi(
                candidates, channel_costs, lengths[chunk]
            )
        restored[bounds[1:] - 1] = DROPPED
        is_dropped = restored == DROPPED
        return restored[~is_dropped], bounds - np.searchsorted(
            np.flatnonzero(is_dropped), bounds
        )

    def _viterbi(
        self, candidates: np.ndarray, channel_costs: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Select one candidate per character.

        All words are decoded in lockstep, keeping the best path per word and n-gram history.
        """
        symbols = batches.map_characters(
            candidates.clip(0).ravel(), _encode_symbol, np.int64
        )
        symbols = symbols.reshape(candidates.shape)
        starts = batches.offsets(lengths)
        word_ids = np.arange(len(lengths))
        history = np.zeros_like(word_ids)
        cost = np.zeros(len(word_ids))
        backpointers = []
        for step in range(lengths.max()):
            active = np.flatnonzero(lengths[word_ids] > step)
            prev, choice = np.nonzero(
                np.isfinite(channel_costs[starts[word_ids[active]] + step])
            )
            prev = active[prev]
            word_ids, history, pos = (
                word_ids[prev],
                history[prev],
                starts[word_ids[prev]] + step,
            )
            symbol = symbols[pos, choice]
            is_emitted = candidates[pos, choice] != DROPPED
            ngram = history * N_SYMBOLS + symbol
            is_last = lengths[word_ids] == step + 1
            history = np.where(
                is_emitted, ngram % N_HISTORIES * (symbol != BOUNDARY), history
            )
            cost = (
                cost[prev] + channel_costs[pos, choice] + is_emitted * self.costs[ngram]
            )
            cost += is_last * self.costs[history * N_SYMBOLS + BOUNDARY]
            state = word_ids * N_HISTORIES + history * ~is_last
            order = np.lexsort((cost, state))
            best = order[batches.run_offsets(state[order])[:-1]]
            word_ids = word_ids[best]
            history = history[best]
            cost = cost[best]
            backpointers.append(
                (prev[best], pos[best], choice[best], np.flatnonzero(is_last[best]))
            )

        decoded = np.empty(len(candidates), np.int32)
        path = np.empty(0, np.int64)
        for prev, pos, choice, finished in reversed(backpointers):
            path = np.append(path, finished)
            decoded[pos[path]] = candidates[pos[path], choice[path]]
            path = prev[path]
        return decoded


def fit_deobfuscator(documents: DataFrame, text_col: str = "text") -> Deobfuscator:
    """Fit the character model on all texts. It holds 32 ** 4 counts regardless of corpus size."""

    def count_ngrams(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_GRAMS, np.int64)
        for (texts,) in (batch.columns for batch in record_batches):
            for chunk in batches.slice_texts(texts):
                counts += np.bincount(_extract_ngrams(texts[chunk]), minlength=N_GRAMS)
        yield pa.record_batch({"gram": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = documents.select(sanitize_text(text_col)).mapInArrow(
        count_ngrams, "gram bigint, n bigint"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(N_GRAMS)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    costs = -np.log(_witten_bell(counts.reshape([N_SYMBOLS] * ORDER))).ravel()
    # Allow any number of spaces and punctuation marks between words at no cost.
    costs[BOUNDARY] = 0
    return Deobfuscator(costs.astype(np.float32))


def deobfuscate_texts(
    documents: DataFrame, model: Deobfuscator, text_col: str = "text"
) -> DataFrame:
    """Add a `restored` column with the full deobfuscated text. Nulls become empty strings."""
    return documents.withColumn(
        "restored", batches.map_text_batches(model.restore, text_col, "string")
    )


def _encode_symbol(character: str) -> int:
    if not character.isalpha():
        return DIGIT if character.isdigit() else BOUNDARY
    letter = ord(character.lower()[0])
    return letter - ord("a") + 1 if letter <= ord("z") else OTHER_LETTER + letter % 4


def _classify_character(character: str) -> int:
    if character in LEETSPEAK:
        return LOOKALIKE
    return SPACER if character in SEPARATORS else LETTER * character.isalpha()


def _extract_ngrams(texts: pa.Array) -> np.ndarray:
    """Encode each symbol and its history as an n-gram ID. Histories reset at word boundaries."""
    symbols = batches.map_characters(
        batches.to_code_points(texts, " ", " ")[0], _encode_symbol, np.int32
    )
    ngrams, in_word = symbols, symbols != BOUNDARY
    for _ in range(ORDER - 1):
        ngrams = np.roll(ngrams * in_word, 1) << SYMBOL_BITS | symbols
    return ngrams[ngrams != BOUNDARY]


def _witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return Witten-Bell smoothed probabilities of the last axis conditioned on the others."""
    lower_order = _witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / N_SYMBOLS
    n_followers = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + n_followers * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + n_followers
    )


def _find_suspect_words(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of words with a homoglyph, separator or repeated letter.

    A space counts as a separator only within a sequence of three or more single characters.
    `code_points` must end with a newline so that `np.roll` cannot match across the array's ends.
    """
    char_class = batches.map_characters(code_points, _classify_character, np.uint8)
    is_letter = char_class == LETTER
    is_homoglyph = char_class == LOOKALIKE
    in_word = is_letter | is_homoglyph
    prev_in_word = np.roll(in_word, 1)
    next_in_word = np.roll(in_word, -1)
    is_single = in_word & ~prev_in_word & ~next_in_word
    between_singles = (
        (char_class == SPACER) & np.roll(is_single, 1) & np.roll(is_single, -1)
    )
    is_separator = between_singles & (
        np.roll(between_singles, 2) | np.roll(between_singles, -2)
    )
    is_separator |= (
        (char_class == SPACER) & (code_points != ord(" ")) & prev_in_word & next_in_word
    )
    is_repeat = is_letter & (code_points == np.roll(code_points, 1))
    suspect_positions = np.flatnonzero(is_homoglyph | is_separator | is_repeat)

    bounds = np.flatnonzero(np.diff(in_word | is_separator, prepend=False))
    end_idx, _ = batches.value_counts(
        np.searchsorted(bounds, suspect_positions, "right")
    )
    starts = bounds[end_idx - 1]
    lengths = bounds[end_idx] - bounds[end_idx - 1]
    n_letters = batches.segment_sums(
        is_letter[batches.ranges(starts, lengths)], lengths
    )
    n_chunks = -(-lengths // STRETCH_CHARS) * (n_letters > 0)
    chunk_offsets = STRETCH_CHARS * batches.ranges(np.zeros_like(starts), n_chunks)
    word_ids = batches.segment_ids(n_chunks)
    return starts[word_ids] + chunk_offsets, np.minimum(
        lengths[word_ids] - chunk_offsets, STRETCH_CHARS
    )


def _lattice(
    observed: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates per character (itself, two letters, deletion) and their costs."""

    def map_homoglyphs(choice: int) -> np.ndarray:
        letters = {
            key: ord(value[choice])
            for key, value in LEETSPEAK.items()
            if value[choice:]
        }
        return batches.map_characters(
            observed, lambda symbol: letters.get(symbol, 0), np.int32
        )

    lowercased = batches.map_characters(
        observed, lambda symbol: ord(symbol.lower()[0]), np.int32
    )
    char_class = batches.map_characters(observed, _classify_character, np.uint8)
    word_ids = batches.segment_ids(lengths)
    run_bounds = batches.run_offsets(word_ids, lowercased)
    run_ids = batches.segment_ids(np.diff(run_bounds))
    positions = np.arange(len(observed))
    is_repeat = positions > run_bounds[run_ids]
    is_trailing = run_bounds[run_ids + 1] == np.cumsum(lengths)[word_ids]
    is_separator = char_class == SPACER
    is_spaced_out = (3 * batches.segment_sums(is_separator, lengths) > lengths)[
        word_ids
    ]

    is_unlikely_literal = ((char_class == LOOKALIKE) & ~is_trailing) | (
        is_separator & is_spaced_out
    )
    letters = np.column_stack([map_homoglyphs(0), map_homoglyphs(1)])
    deletion_costs = np.select(
        [is_separator, is_repeat & (np.diff(run_bounds)[run_ids] > 2), is_repeat],
        [SEPARATOR_COST, REPEAT_COST, DOUBLING_COST],
        np.inf,
    )
    candidates = np.column_stack([observed, letters, np.full(len(observed), DROPPED)])
    channel_costs = [
        ODD_LITERAL_COST * is_unlikely_literal,
        np.where(letters > 0, HOMOGLYPH_COST, np.inf),
        deletion_costs,
    ]
    return candidates, np.column_stack(channel_costs)
