"""Connected components of an edge list, computed with DataFrame joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscore.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges (node, root) with ``root < node``.

    The result has the same columns and no row for a component's smallest node. Each iteration links a node's
    roots to the smallest of them, then repoints every edge to its root's root (pointer jumping). Path lengths
    halve, the table never grows, and the loop ends when the graph is a star forest.
    """
    edges = materialize(edges)
    while not edges.isEmpty():
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        root_edges = (
            edges.join(parents, "node")
            .filter("root != parent")
            .select("root", "parent")
        )
        stars = parents.union(root_edges.distinct()).toDF("node", "root")
        # Both sides are plain shuffles, so AQE can split the skewed partition of a very large star.
        with_grandparents = stars.join(
            parents.toDF("root", "grandparent"), "root", "left"
        )
        edges = materialize(
            with_grandparents.select(
                "node", F.coalesce("grandparent", "root").alias("root")
            )
        )
        if _is_star_forest(edges):
            break
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one edge and no node is also a root."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("n_links"), F.min("is_root").alias("is_only_root")
    )
    return degrees.filter("is_only_root = 0 and n_links > 1").count() == 0
