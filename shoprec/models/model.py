"""A rating model made up of user vectors, item vectors and a scorer for user-item pairs."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.models.scorers import DotProductScorer, NetworkScorer, Scorer
from shoprec.operators.reviews import filter_not_null
from shoprec.operators.vocabulary import ITEM_AXIS, AXES, USER_AXIS, MatrixAxis
from shoprec.scaling.skew import skew_aware_join


@dataclass(frozen=True)
class Model:
    """User and item vectors with their scorer.

    `users` has columns (user_idx, user_id, vector) and `items` has (item_idx, parent_asin, vector).
    """

    users: DataFrame
    items: DataFrame
    scorer: Scorer

    def for_users(self, users: DataFrame) -> Model:
        """Restrict the model to `users`, keeping its other columns. `user_id` must be unique."""
        return replace(self, users=self.users.join(users, USER_AXIS.id))

    def among(self, items: DataFrame) -> Model:
        """Restrict the model to the `parent_asin`s in `items`."""
        return replace(
            self,
            items=self.items.join(
                items.select(ITEM_AXIS.id), ITEM_AXIS.id, "left_semi"
            ),
        )

    def predict(
        self,
        pairs: DataFrame,
        output_column: str = "score",
        keep_unknown: bool = False,
        skew_source: DataFrame | None = None,
    ) -> DataFrame:
        """Add the score of each (user_id, parent_asin) row as `output_column`.

        Rows with an id unknown to the model are dropped, or kept with a null score if
        `keep_unknown` is set. If `pairs` is expensive to compute, pass its upstream table as
        `skew_source` to detect hot join keys there instead.
        """
        skew_source = pairs if skew_source is None else skew_source
        joined = pairs
        join_type = "left" if keep_unknown else "inner"
        for axis, table in zip(AXES, (self.users, self.items)):
            vectors = table.select(axis.id, F.col("vector").alias(f"_{axis.kind}"))
            joined = skew_aware_join(joined, vectors, axis.id, join_type, skew_source)
        score = self.scorer.column(F.col("_user"), F.col("_item"))
        return joined.select(*pairs.columns, score.alias(output_column))


def _select_vectors(table: DataFrame, axis: MatrixAxis, column: str) -> DataFrame:
    return filter_not_null(table, column).select(
        axis.idx, axis.id, F.col(column).alias("vector")
    )


def build_factor_model(users: DataFrame, products: DataFrame) -> Model:
    """Build a factor model from the vocabularies' `factors` columns, skipping null (untrained) rows."""
    factors = _select_vectors(users, USER_AXIS, "factors"), _select_vectors(
        products, ITEM_AXIS, "factors"
    )
    return Model(*factors, DotProductScorer())


def build_network_model(
    users: DataFrame, products: DataFrame, layers: DataFrame
) -> Model:
    """Build a network model from the `embedding` columns and a table with one row per dense layer."""
    dense_layers = tuple(
        (np.array(row.weights, np.float32), np.array(row.bias, np.float32))
        for row in sorted(layers.collect(), key=lambda row: row.layer)
    )
    embeddings = _select_vectors(users, USER_AXIS, "embedding"), _select_vectors(
        products, ITEM_AXIS, "embedding"
    )
    return Model(*embeddings, NetworkScorer(dense_layers))
