"""Distributed connected components for graphs that need not fit on a single machine."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.scaling.scratch import materialize
from shoprec.scaling.skew import skew_aware_join

# Each edge points from a node to a node with a smaller ID.
EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots get no row.

    Alternating large-star and small-star steps (Kiveris et al., 2014) converge in a number of
    rounds that is polylogarithmic in the graph size. Between rounds, each task contracts its edges
    locally, which saves most rounds. A node's neighbours are only aggregated to their minimum,
    never collected, and every step is materialized, so losing an executor costs at most one step.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_to_stars(
            (np.stack(batch.columns) for batch in batches), links_per_task
        )

    while True:
        edges = materialize(edges.distinct(), "links")
        n_tasks = math.ceil(edges.count() / links_per_task)
        if n_tasks == 0:
            return edges
        edges = materialize(
            edges.coalesce(n_tasks).mapInArrow(contract_partition, EDGE_SCHEMA), "stars"
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges), "large-stars"))


def contract_to_stars(
    edges: Iterable[np.ndarray], limit: int = EDGES_PER_TASK
) -> Iterator[pa.RecordBatch]:
    """Contract 2 x n edge arrays into stars, about `limit` edges at a time.

    The output batches follow `EDGE_SCHEMA` and preserve connectivity.
    """
    pending, n_pending = [], 0
    for chunk in edges:
        pending.append(chunk)
        n_pending += chunk.shape[1]
        if n_pending >= limit:
            yield _build_star_edges(np.hstack(pending))
            pending, n_pending = [], 0
    if n_pending:
        yield _build_star_edges(np.hstack(pending))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[parent[is_leaf]]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node that has a root appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("n"), F.max("has_root").alias("has_root")
    )
    return degrees.filter("has_root AND n > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    root_minimums = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = skew_aware_join(edges, root_minimums, "root", "left")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_edges = _min_neighbours(edges)
    other_edges = skew_aware_join(edges, min_edges, "node").filter("root != smallest")
    return other_edges.select("root", "smallest").union(min_edges).toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("node").agg(F.min("root").alias("smallest")), "smallest"
    )
