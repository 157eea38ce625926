"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The
number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.scaling.joins import with_group_totals
from linetally.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the bigint edges ``(node, other)``, ignoring self-loops.

    A component's ID is its smallest node. Components are first contracted within each partition,
    so colocating a component's edges reduces the number of iterations.
    """
    current_edges = materialize(_contract_partition_components(edges).distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _canonicalize_edges(_small_star(_large_star(current_edges)))
        )
    roots = current_edges.select("other", "other").distinct()
    return current_edges.union(roots).toDF("node", "component")


def _contract_partition_components(edges: DataFrame) -> DataFrame:
    """Connect each node directly to the smallest node reachable within its partition."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = [np.stack([batch["node"], batch["other"]]) for batch in batches]
        if not endpoints:
            return
        nodes, indices = np.unique(np.hstack(endpoints), return_inverse=True)
        indices = indices.reshape(2, -1)
        roots = np.arange(len(nodes))
        while (indices[0] != indices[1]).any():
            np.minimum.at(roots, indices.max(axis=0), indices.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            indices = roots[indices]
        yield pa.record_batch({"node": nodes, "other": nodes[roots]})

    stars = edges.select("node", "other").mapInArrow(
        contract_partition, "node bigint, other bigint"
    )
    return stars.filter("node != other")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    return (
        edges.filter("node != other")
        .selectExpr("greatest(node, other) AS node", "least(node, other) AS other")
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    return (
        _with_min_neighbour(bidirectional_edges)
        .filter("other > node")
        .selectExpr("other AS node", "least(node, smallest) AS other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return _with_min_neighbour(edges).selectExpr(
        "IF(other = smallest, node, other) AS node", "smallest AS other"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour, using salting since roots link to whole components."""
    return with_group_totals(edges, ["node"], ["other"], smallest=(F.min, "other"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    return (
        edges.selectExpr("stack(2, node, true, other, false) AS (node, is_leaf)")
        .groupBy("node")
        .agg(F.expr("bool_or(is_leaf) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
