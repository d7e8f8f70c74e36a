"""Scoring functions for user and product vectors.

Each scorer has three implementations. `column` is a Spark expression that scores given pairs.
`pairs` computes the same double-precision value in NumPy, such that equal vectors tie exactly
regardless of row position. `screen` scores users against a whole block of products in single
precision and returns a per-user error margin; a margin of zero means that all of that user's
scores are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoprec.functions.matrices import to_matrix
from shoprec.functions.numbers import dot

Layer = tuple[np.ndarray, np.ndarray]
ScreeningFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

FLOAT32_EPS = float(np.finfo(np.float32).eps)
UNDERFLOW_TOLERANCE = 1e-30
# Products per forward-pass tile, small enough to fit in the CPU cache.
TILE_ITEMS = 384
# A multiple of every row block size used by BLAS kernels.
TILE_PAIRS = 192


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))


def _rowwise_dot(users: np.ndarray, items: np.ndarray) -> np.ndarray:
    return np.multiply(users, items, dtype=np.float64).cumsum(axis=1)[:, -1]


@dataclass(frozen=True)
class DotProductScorer:
    """Matrix factorization scorer. Scores are bounded by the product of the two vector norms."""

    bounded_by_lengths = True
    pair_cost = 1 / 128

    def column(self, user: Column, item: Column) -> Column:
        return dot(user, item)

    def pairs(self, users: np.ndarray, items: np.ndarray) -> np.ndarray:
        return _rowwise_dot(users, items)

    def screen(self, items: np.ndarray) -> ScreeningFn:
        items_t = np.ascontiguousarray(items.T, np.float32)
        error_per_norm = (len(items_t) + 2) * FLOAT32_EPS * _l2_norms(items).max()

        def screen_users(users: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            norms = _l2_norms(users)
            margins = error_per_norm * norms + UNDERFLOW_TOLERANCE * (norms > 0)
            return users.astype(np.float32) @ items_t, margins

        return screen_users


@dataclass(frozen=True, eq=False)
class NetworkScorer:
    """MLP with ReLU hidden activations over both embeddings and their dot product.

    Each layer is a (weights, bias) tuple, with one row of weights per output.
    """

    layers: tuple[Layer, ...]
    bounded_by_lengths = False
    pair_cost = 1

    def __post_init__(self) -> None:
        inputs = [weights.shape[1] for weights, _ in self.layers]
        outputs = [weights.shape[0] for weights, _ in self.layers]
        biases = [len(bias) for _, bias in self.layers]
        if outputs != [*inputs[1:], 1] or biases != outputs or inputs[0] % 2 == 0:
            raise ValueError(f"layers do not fit: {inputs=}, {outputs=}, {biases=}")

    @property
    def embedding_dim(self) -> int:
        return self.layers[0][0].shape[1] // 2

    def column(self, user: Column, item: Column) -> Column:
        @F.arrow_udf("double")
        def network_score(users: pa.Array, items: pa.Array) -> pa.Array:
            is_valid = pc.and_(users.is_valid(), items.is_valid())
            scores = np.zeros(len(is_valid))
            mask = np.asarray(is_valid)
            if mask.any():
                scores[mask] = self.pairs(
                    *(to_matrix(v.filter(is_valid)) for v in (users, items))
                )
            return pa.array(scores, mask=~mask)

        return network_score(user, item)

    def pairs(self, users: np.ndarray, items: np.ndarray) -> np.ndarray:
        return _forward(
            self.layers, np.column_stack([users, items, _rowwise_dot(users, items)])
        )

    def screen(self, items: np.ndarray) -> ScreeningFn:
        dim = self.embedding_dim
        (first_weights, first_bias), *later_layers = self.layers
        transposed = [np.ascontiguousarray(weights.T) for weights, _ in later_layers]
        # relu(x + c) = max(x, -c) + c, so the item-only terms are propagated through the layers
        # once for all users, and each ReLU reduces to a lower clamp on the user-dependent terms.
        item_terms, clamps = items @ first_weights[:, dim:-1].T + first_bias, []
        for weights, bias in later_layers:
            clamps.append(-item_terms)
            item_terms = item_terms @ weights.T + bias
        compute_margins = self.margins(items)

        def score_tile_in_place(
            dots: np.ndarray, user_terms: np.ndarray, tile: slice
        ) -> None:
            inputs = np.ones((dots.shape[1], 2), dots.dtype)
            coeffs = np.tile(first_weights[:, -1], (2, 1))
            for row, user_term in zip(dots, user_terms):
                inputs[:, 0], coeffs[1] = row, user_term
                values = inputs @ coeffs
                for clamp, weights in zip(clamps, transposed):
                    values = np.maximum(values, clamp[tile], out=values) @ weights
                row[:] = values[:, 0]
            dots += item_terms[tile, 0]

        def screen_users(users: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            scores = users @ items.T
            user_terms = users @ first_weights[:, :dim].T
            for start in range(0, len(items), TILE_ITEMS):
                tile = slice(start, start + TILE_ITEMS)
                score_tile_in_place(scores[:, tile], user_terms, tile)
            return scores, compute_margins(users)

        return screen_users

    def margins(self, items: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that bounds each user's single-precision score error over `items`."""
        max_abs = np.abs(items).max(axis=0)
        max_norm = _l2_norms(items).max()
        abs_layers = [(np.abs(weights), np.abs(bias)) for weights, bias in self.layers]
        n_terms = self.embedding_dim + sum(
            weights.shape[1] + 2 for weights, _ in self.layers
        )
        relative_error = FLOAT32_EPS * n_terms

        def compute_margins(users: np.ndarray) -> np.ndarray:
            input_bounds = [
                np.abs(users),
                np.tile(max_abs, (len(users), 1)),
                _l2_norms(users) * max_norm,
            ]
            return (
                relative_error * _forward(abs_layers, np.column_stack(input_bounds))
                + UNDERFLOW_TOLERANCE
            )

        return compute_margins


def _forward(layers: Sequence[Layer], inputs: np.ndarray) -> np.ndarray:
    """Run the forward pass in padded, equal tiles so summation order is the same for every row."""
    values = np.pad(inputs, [(0, -len(inputs) % TILE_PAIRS), (0, 0)])
    values = values.reshape(-1, TILE_PAIRS, inputs.shape[1])
    for weights, bias in layers:
        outputs = values @ weights.T.astype(np.float64)
        outputs += bias
        values = np.maximum(outputs, 0.0)
    return outputs.ravel()[: len(inputs)]


Scorer = DotProductScorer | NetworkScorer
