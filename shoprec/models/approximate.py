"""Approximate top-k recommendations for catalogs too large to score every user-item pair.

Only candidate selection is approximate; all returned scores are exact model scores. Both search
methods work the same way at any catalog size. Use `measure_recall` to evaluate the recall of a
given search effort on a given model.
"""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.functions.matrices import from_matrix, to_matrix
from shoprec.functions.numbers import ratio
from shoprec.models import retrieval
from shoprec.models.cells import CellRanker, CellStats, sum_over_vectors
from shoprec.models.model import Model
from shoprec.models.retrieval import ITEM_COLUMNS, explode_recommendations, recommend
from shoprec.models.scorers import DotProductScorer
from shoprec.scaling.scratch import materialize
from shoprec.scaling.skew import hash_bucket, repartition_for_parallelism

SEARCH_EFFORT = 3.0
N_CANDIDATES = 200
# Caps the number of centroids sent to every task. Larger catalogs get larger cells instead.
MAX_CELLS = 16_384
# Number of synthetic users sampled per embedding dimension to fit the linear surrogate.
FIT_SAMPLES_PER_DIMENSION = 16


def recommend_from_cells(
    model: Model, k: int, effort: float = SEARCH_EFFORT
) -> DataFrame:
    """Return each user's ranked top `k` items under a factor model, using an IVF-style search.

    The n items are clustered into about c = sqrt(n) cells. Each user probes the `effort` * sqrt(c)
    most promising cells, and at least `k`. By default that covers about a tenth of a million items,
    or a thirtieth of a hundred million. Higher effort improves recall.
    """
    items = model.items.select(ITEM_COLUMNS)
    n_items = items.count()
    if n_items == 0:
        return explode_recommendations(recommend(model, k))
    cells = CellStats.fit(items, min(math.isqrt(n_items), MAX_CELLS))
    n_probes = max(k, math.ceil(effort * math.sqrt(len(cells.sizes))))
    clustered_items = materialize(
        items.withColumn("cell", cells.nearest("vector")), "cells"
    )
    clustered_model = Model(model.users, clustered_items, DotProductScorer())
    ranker_factory = partial(CellRanker, cells, n_probes)
    return explode_recommendations(
        retrieval.search(clustered_model, k, ranker_factory, item_extras=["cell"])
    )


def recommend_in_two_steps(
    network: Model, k: int, n_candidates: int = N_CANDIDATES
) -> DataFrame:
    """Retrieve `n_candidates` per user with a linear surrogate, then rerank to the network's top `k`.

    More candidates improve recall, at the cost of one forward pass each.
    """
    surrogate_recs = recommend(fit_linear_surrogate(network), max(k, n_candidates))
    candidates = surrogate_recs.selectExpr(
        "user_idx", "recommendations.item_idx AS candidates"
    )
    return explode_recommendations(
        retrieval.recommend_from_candidates(network, candidates, k)
    )


def fit_linear_surrogate(network: Model) -> Model:
    """Fit a dot-product model that approximates the network at about 1% of the cost per pair.

    Each item vector is the least-squares fit of the item's network scores over a normal
    distribution with the mean and covariance of all user embeddings.
    """
    if network.users.isEmpty():
        return network
    users = network.users.withColumn("vector", F.expr("array_append(vector, float(1))"))
    gram_matrix = sum_over_vectors(users, lambda vectors: vectors.T @ vectors)
    samples = _sample_antithetic_normal(gram_matrix / gram_matrix[-1, -1])
    scorer = network.scorer
    pseudoinverse = np.linalg.pinv(
        np.column_stack([samples, np.ones(len(samples))]), rtol=1e-4
    )

    @F.arrow_udf("array<float>")
    def fit_coefficients(embeddings: pa.Array) -> pa.Array:
        scores, _ = scorer.screen(to_matrix(embeddings))(samples)
        return from_matrix(np.float32(scores.T @ pseudoinverse.T))

    items = repartition_for_parallelism(network.items, "item_idx").withColumn(
        "vector", fit_coefficients("vector")
    )
    return Model(users, materialize(items, "stand-in"), DotProductScorer())


def measure_recall(
    model: Model, recommendations: DataFrame, k: int, sample_one_in: int = 1
) -> float | None:
    """Return the fraction of `recommendations` scoring at least their user's exact k-th best score.

    This requires an exact search, so it can be limited to about one in `sample_one_in` users.
    """
    sampled_model = replace(
        model, users=model.users.filter(hash_bucket(sample_one_in, "user_id") == 0)
    )
    thresholds = recommend(sampled_model, k).selectExpr(
        "user_id", "array_min(recommendations.score) AS bar"
    )
    n_hits = F.count_if(F.col("score") >= F.col("bar"))
    return (
        recommendations.join(thresholds, "user_id")
        .agg(ratio(n_hits, F.count("*")))
        .first()[0]
    )


def _sample_antithetic_normal(moments: np.ndarray) -> np.ndarray:
    """Draw antithetic pairs from a multivariate normal distribution, using a fixed seed.

    `moments` is the mean outer product of vectors augmented with a trailing 1.
    """
    mean = moments[-1, :-1]
    eigenvalues, eigenvectors = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
    n_pairs = FIT_SAMPLES_PER_DIMENSION * len(mean) // 2
    noise = np.random.default_rng(0).normal(size=(n_pairs, len(mean)))
    offsets = noise @ (eigenvectors * np.sqrt(eigenvalues.clip(0))) @ eigenvectors.T
    return np.float32(mean + np.concatenate([offsets, -offsets]))
