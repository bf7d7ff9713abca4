"""Distributed connected components for graphs too large for a single machine.

Alternates the large-star and small-star steps of Kiveris, Lattanzi, Mirrokni, Rastogi and
Vassilvitskii, "Connected components in MapReduce and beyond" (2014). Neither step increases the
edge count, and a chain of n nodes converges in about log n iterations. Each step is an aggregation
and a lookup join, so a node's neighbours are never collected in one task.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmark.plans.joins import skew_aware_lookup
from rowmark.plans.lineage import materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum, given edges from ``node`` to a smaller ``root``.

    The minimum node of each component has no row. Iterations run eagerly, and each is materialized
    to the shared directory.
    """
    edges = materialize_to_parquet(edges.select("node", "root").distinct(), "edges")
    while True:
        adjacency = edges.selectExpr(
            "stack(2, node, root, root, node) AS (centre, neighbour)"
        )
        node_stats = adjacency.groupBy("centre").agg(
            F.least(F.min("neighbour"), F.col("centre")).alias("least"),
            F.count("*").alias("degree"),
        )
        # Once a component converges to a star, only its minimum node has more than one neighbour.
        unconverged = node_stats.filter("least < centre AND degree > 1")
        unconverged = materialize_to_parquet(
            unconverged.selectExpr("centre AS root", "least"), "unsettled"
        )
        if unconverged.isEmpty():
            return edges
        # Large-star step: relink each node's larger neighbours to its minimum neighbour.
        relinked = skew_aware_lookup(edges, unconverged, "root")
        relinked = materialize_to_parquet(
            relinked.selectExpr("node", "coalesce(least, root) AS root"), "edges"
        )
        edges = materialize_to_parquet(_small_star(relinked), "edges")


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal equivalent edge set, linking each node to its component's minimum."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and relink other smaller neighbours there."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = skew_aware_lookup(edges, min_neighbours, "node", measure=False)
    return joined.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()
