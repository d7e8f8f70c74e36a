"""Upper bounds on network scores, used to prune most items at a fraction of the scoring cost.

Each unit in the last hidden layer has either a positive or a non-positive output weight. Since
relu(x) >= x and relu(x) >= 0, treating a non-positive unit as always active or always inactive can
only overestimate the score, and all such units then collapse into one linear unit. Only items whose
upper bound reaches a user's top-k threshold get a full forward pass, so the search stays exact
however loose the bounds are.
"""

from __future__ import annotations

import numpy as np

from shoprec.models.scorers import NetworkScorer

# Users and items per tile of the forward pass. The BLAS library repacks each user's weights for
# every tile, so tiles need many items to amortize that cost.
TILE_USERS, TILE_ITEMS = 8, 512
# Items sampled to estimate which units are usually active for a user. Affects runtime only.
PROBED_ITEMS = 64
# The k * TOP_ITEMS_PER_RANK items with the highest bounds are scored to set the pruning threshold.
TOP_ITEMS_PER_RANK = 16
ITEMS_PER_STEP = 512


class ScoreUpperBounds:
    """Computes score upper bounds over a block of items for a network with 2+ hidden layers."""

    def __init__(self, network: NetworkScorer, items: np.ndarray):
        (input_weights, bias), *self.later = network.layers
        self.by_user, item_weights, dot_weights = np.split(
            input_weights, [network.embedding_dim, -1], axis=1
        )
        self.items = items
        self.by_dot = dot_weights[:, 0].copy()
        self.margins = network.margins(items)
        self.raises = self.later[-1][0][0] > 0
        # As in `NetworkScorer.screen`, item-only terms are folded into each layer's ReLU floor.
        self.item_parts = item_terms = items @ item_weights.T + bias
        self.floors = []
        for weights, bias in self.later[:-1]:
            self.floors.append(-item_terms)
            item_terms = item_terms @ weights.T + bias
        always_active = np.full((len(item_terms), 1), np.inf, item_terms.dtype)
        self.floors.append(
            np.negative(
                np.hstack([item_terms[:, self.raises], always_active]), order="C"
            )
        )
        self.last_parts = item_terms

    def __call__(self, users: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the upper bound for each user-item pair, and the rounding error margins."""
        *middle_layers, (last_weights, _), ((output_weights,), output_bias) = self.later
        negative_weights = output_weights * (
            ~self.raises & np.array([self._usually_on(user) for user in users])
        )
        positive_unit_weights = np.tile(last_weights[self.raises], (len(users), 1, 1))
        reduced_weights = np.concatenate(
            [positive_unit_weights, (negative_weights @ last_weights)[:, None]], axis=1
        ).mT.copy()
        shared_weights = [weights.T.copy() for weights, _ in middle_layers]
        reduced_output_weights = np.append(output_weights[self.raises], np.float32(1))[
            :, None
        ]
        input_weights = np.stack(
            np.broadcast_arrays(self.by_dot, users @ self.by_user.T), axis=1
        )
        dot_products = users @ self.items.T
        upper_bounds = (
            negative_weights + output_weights * self.raises
        ) @ self.last_parts.T
        upper_bounds += output_bias
        for start in range(0, len(users), TILE_USERS):
            tile = slice(start, start + TILE_USERS)
            layers = [*shared_weights, reduced_weights[tile], reduced_output_weights]
            upper_bounds[tile] += self._joint_parts(
                dot_products[tile], input_weights[tile], layers
            )
        return upper_bounds, self.margins(users)

    def settle(
        self,
        user: np.ndarray,
        bounds: np.ndarray,
        k: int,
        margin: float,
        min_score: float,
    ) -> None:
        """Replace `bounds` in place with scores, or -inf for items pruned from the top `k`."""
        n_top = min(TOP_ITEMS_PER_RANK * int(k), len(bounds))
        top_items = np.argpartition(bounds, -n_top)[-n_top:]
        top_scores = np.sort(
            self._scores(user, top_items[np.isfinite(bounds[top_items])])
        )
        kth_score = top_scores[-k] if len(top_scores) >= k else -np.inf
        candidates = np.flatnonzero(
            np.isfinite(bounds)
            & (bounds >= max(kth_score - margin, min_score) - margin)
        )
        bounds[:] = -np.inf
        bounds[candidates] = self._scores(user, candidates)

    def _joint_parts(
        self, dot_products: np.ndarray, input_weights: np.ndarray, layers: list
    ) -> np.ndarray:
        """Compute the user-item interaction terms of the bounds, overwriting `dot_products`."""
        widths = [2, *(weights.shape[-1] for weights in (input_weights, *layers))]
        buffers = [
            np.ones((len(dot_products), TILE_ITEMS, width), dot_products.dtype)
            for width in widths
        ]
        for start in range(0, len(self.items), TILE_ITEMS):
            tile = slice(start, start + TILE_ITEMS)
            if tile.stop > len(self.items):
                buffers = [buffer[:, : len(self.items) - start] for buffer in buffers]
            inputs, first_buffer, *layer_buffers = buffers
            inputs[..., 0] = dot_products[:, tile]
            activations = np.matmul(inputs, input_weights, out=first_buffer)
            for floor, weights, outputs in zip(self.floors, layers, layer_buffers):
                np.maximum(activations, floor[tile], out=activations)
                activations = np.matmul(activations, weights, out=outputs)
            dot_products[:, tile] = activations[..., 0]
        return dot_products

    def _usually_on(self, user: np.ndarray) -> np.ndarray:
        sampled_items = np.arange(PROBED_ITEMS) * len(self.items) // PROBED_ITEMS
        return (self._last_hidden(user, sampled_items) > 0).mean(axis=0) > 0.5

    def _scores(self, user: np.ndarray, items: np.ndarray) -> np.ndarray:
        ((output_weights,), bias), scores = self.later[-1], np.empty(len(items))
        for start in range(0, len(items), ITEMS_PER_STEP):
            batch = slice(start, start + ITEMS_PER_STEP)
            scores[batch] = (
                self._last_hidden(user, items[batch]) @ output_weights + bias
            )
        return scores

    def _last_hidden(self, user: np.ndarray, items: np.ndarray) -> np.ndarray:
        dot_products = self.items[items] @ user
        inputs = np.column_stack([dot_products, np.ones_like(dot_products)])
        activations = inputs @ np.stack([self.by_dot, self.by_user @ user])
        activations += self.item_parts[items]
        for weights, bias in self.later[:-1]:
            activations = _relu(activations) @ weights.T
            activations += bias
        return _relu(activations)


def _relu(values: np.ndarray) -> np.ndarray:
    """Apply ReLU in place. NumPy is several times faster with an array of zeros than a scalar."""
    return np.maximum(values, np.zeros_like(values), out=values)
