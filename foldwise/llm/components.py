"""Distributed connected components over an edge DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.operators.joins import LookupTable
from foldwise.session import materialize

BYTES_PER_EDGE = 24


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two long columns. Root nodes get no row of their own in the result.

    Each iteration takes a node's smallest neighbour as its parent, shortcuts the node to its
    grandparent and rewires its other edges to the parents of their endpoints (Liu and Tarjan 2019).
    Path lengths halve, the edge count never grows, and no component is collected in one place.
    """
    edges = _orient_edges(edges, *map(F.col, edges.columns), moved=F.lit(True))
    while True:
        n_edges, n_moved = edges.agg(F.count("*"), F.count_if("moved")).first()
        if not n_moved:
            return edges.select("node", "root")
        parents = materialize(edges.groupBy("node").agg(F.min("root")))
        for endpoint in ("node", "root"):
            parent_lookup = parents.toDF(endpoint, f"{endpoint}_parent")
            edges = LookupTable(
                parent_lookup, [endpoint], n_edges, BYTES_PER_EDGE * n_edges
            ).attach(edges)
        is_parent_edge = F.col("root") == F.col("node_parent")
        edges = _orient_edges(
            edges,
            F.when(is_parent_edge, F.col("node")).otherwise(F.col("node_parent")),
            F.coalesce("root_parent", "root"),
            moved=~is_parent_edge | F.col("root_parent").isNotNull(),
        )


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    return materialize(
        edges.filter(src != dst).groupBy(*endpoints).agg(F.max(moved).alias("moved"))
    )
