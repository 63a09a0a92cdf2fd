"""Connected components for distributed graphs and for small in-memory graphs within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmill.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in the edge list (``node``, ``root``) to the smallest node in its component.

    Component roots get no row of their own. Large-star and small-star steps alternate (Kiveris
    et al., "Connected Components in MapReduce and Beyond", 2014), so long chains converge quickly.
    Each step is a min aggregation and a join, so no task collects a node's adjacency list.
    """
    node, root = F.col("node"), F.col("root")
    oriented_edges = edges.select(
        F.greatest(node, root).alias("node"), F.least(node, root).alias("root")
    )
    edges = materialize(oriented_edges.filter(node != root).distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for nodes numbered from zero."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points_down", "node")
    )
    is_unconverged = ((F.sum("points_down") > 0) & (F.count("*") > 1)).alias(
        "is_unsettled"
    )
    return (
        endpoints.groupBy("node").agg(is_unconverged).filter("is_unsettled").count()
        == 0
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = edges.join(_get_min_neighbours(edges), "node")
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()
