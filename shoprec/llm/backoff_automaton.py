"""An n-gram language model as a weighted automaton with failure arcs (Allauzen et al., 2003).

Each history is a state, and each observed n-gram is an arc weighted by its log-probability. If a
state has no arc for the next word, its backoff weight is added and the failure arc leads to the
history that is one word shorter. The empty history has an arc for every word.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from shoprec.llm import batches

END_TOKEN = 0
ROOT_STATE = 0
NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C13)
LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Parameters for interpolating a history's counts with the next lower-order model.

    A history seen c times gives P(w | h) = (count(h, w) + t * P(w | shorter h)) / (c + t). This is
    Witten-Bell interpolation with the number t of distinct continuations estimated by Heaps' law,
    t = `scale` * c ** `growth`, so that n-gram counts alone define the model. Unigrams use add-0.5
    smoothing, with one extra pseudocount of 0.5 for out-of-vocabulary words.
    """

    scale: float = 4.0
    growth: float = 0.75

    def backoff(self, count: np.ndarray) -> np.ndarray:
        """Return the lower-order weight t / (c + t), which is 1 for an unseen history."""
        return self.scale / (self.scale + count ** (1 - self.growth))


@dataclass(frozen=True)
class TokenBlock:
    """Texts concatenated into one token array, with `END_TOKEN` at the start and after each text.

    Tokens are indices into `words`, which holds 64-bit hashes. `lengths` include the end token.
    """

    words: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenBlock:
        """Tokenize texts into words. The end token is represented by the empty string."""
        words, n_words = batches.split_words(texts)
        encoded = words.cast(pa.binary()).dictionary_encode()
        hashes = map(xxhash.xxh64_intdigest, [b"", *encoded.dictionary.to_numpy(False)])
        tokens = np.insert(
            encoded.indices.to_numpy() + 1, batches.offsets(n_words), END_TOKEN
        )
        return cls(np.fromiter(hashes, np.uint64), tokens, n_words + 1)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's end index and hash. It may start at the end token before its text."""
        position_in_text = np.append(
            0, batches.ranges(np.ones_like(self.lengths), self.lengths)
        )
        ends = np.flatnonzero(position_in_text >= n - 1)
        word_hashes = self.words[self.tokens]
        hashes = np.zeros(len(ends), np.uint64)
        for lag in reversed(range(n)):
            hashes *= NGRAM_HASH_MULTIPLIER
            hashes += word_hashes[ends - lag]
        return ends, hashes

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values by text, excluding the end token before the first text."""
        return np.add.reduceat(values[1:], batches.offsets(self.lengths)[:-1])


@dataclass(frozen=True)
class BackoffAutomaton:
    """The subset of a model reachable from a block of texts, with the full model's weights."""

    order: int
    n_words: int
    arcs: pd.Index
    arc_weight: np.ndarray
    arc_target: np.ndarray
    failure_weight: np.ndarray
    failure_target: np.ndarray

    @classmethod
    def for_block(
        cls,
        block: TokenBlock,
        counts: Sequence[np.ndarray],
        unigram_total: float,
        smoothing: Smoothing,
    ) -> BackoffAutomaton:
        """Build the automaton from the corpus counts of the block's n-grams.

        `counts` holds one array per n-gram order, sorted by ascending hash. `unigram_total` is the
        sum of all smoothed unigram counts.
        """
        n_words = len(block.words)
        n_nodes = 1 + sum(map(len, counts))
        count = np.concatenate([[0], *counts], dtype=float)
        probability = np.ones(n_nodes)
        arc_key = np.zeros(n_nodes, np.int64)
        suffix_link = np.zeros(n_nodes, np.int32)
        target = np.arange(n_nodes, dtype=np.int32)
        node_at = np.full(len(block.tokens), ROOT_STATE, np.int32)
        first_node = 1
        for n, n_grams in enumerate(map(len, counts), 1):
            ends, hashes = block.grams(n)
            rank = np.unique(hashes, return_inverse=True)[1]
            nodes = slice(first_node, first_node + n_grams)
            position = np.zeros(n_grams, np.int32)
            position[rank] = ends
            history, word, suffix_link[nodes] = (
                node_at[position - 1],
                block.tokens[position],
                node_at[position],
            )
            arc_key[nodes] = history * np.int64(n_words) + word
            if n == 1:
                probability[nodes] = (count[nodes] + 0.5) / unigram_total
            else:
                backoff = smoothing.backoff(count[history])
                mle = count[nodes] / np.maximum(count[history], 1)
                probability[nodes] = (1 - backoff) * mle + backoff * probability[
                    suffix_link[nodes]
                ]
            # Highest-order n-grams are not histories, and histories never cross a text boundary.
            is_history = (n < len(counts)) & ((n == 1) | (word != END_TOKEN))
            target[nodes] = np.where(
                is_history, target[nodes], target[suffix_link[nodes]]
            )
            node_at[ends], first_node = first_node + rank, nodes.stop

        is_arc = count > 0
        states = slice(n_nodes - len(counts[-1]))
        is_arc[1 : 1 + len(counts[0])] = True
        return cls(
            len(counts),
            n_words,
            pd.Index(arc_key[is_arc]),
            np.log10(probability[is_arc]),
            target[is_arc],
            np.log10(smoothing.backoff(count[states])),
            suffix_link[states],
        )

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        The tokens are split into lanes of `LANE_TOKENS` that advance in vectorized steps. A state
        depends on at most `order - 1` tokens, so each lane starts that many tokens early to be in
        the correct state at its first token.
        """
        starts = np.arange(0, len(tokens), LANE_TOKENS)
        states = np.full(len(starts), ROOT_STATE)
        weights = np.empty((len(starts), LANE_TOKENS))
        for step in range(1 - self.order, LANE_TOKENS):
            words = tokens.take(starts + step, mode="clip")
            weights[:, max(step, 0)] = self._advance(states, words)
        return weights.ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state in place by its word, backing off as needed; return summed weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        for _ in range(self.order):
            arc = self.arcs.get_indexer(states[pending] * self.n_words + words[pending])
            matched = pending[arc >= 0]
            pending = pending[arc < 0]
            arc = arc[arc >= 0]
            weights[matched] += self.arc_weight[arc]
            states[matched] = self.arc_target[arc]
            weights[pending] += self.failure_weight[states[pending]]
            states[pending] = self.failure_target[states[pending]]
        return weights
