"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadvalue.llm.scratch import ScratchSpace
from leadvalue.operators.joins import look_up


def connected_components(edge_list: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the minimum node ID in its component.

    Roots themselves are omitted. The iteration count is logarithmic in the component size, and no step
    collects all edges of a node in a single task.
    """
    directed = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("root"),
    )
    edges = scratch.store(directed.filter("node > root").distinct())
    while not _is_star_forest(edges):
        large_star = look_up(edges, _min_neighbours(edges), {"root": "node"})
        large_star = scratch.store(
            large_star.select("node", F.coalesce("least", "root").alias("root"))
        )
        joined = look_up(large_star, _min_neighbours(large_star), ["node"], how="inner")
        small_star = scratch.store(
            joined.selectExpr(
                "IF(root = least, node, root) AS node", "least AS root"
            ).distinct()
        )
        scratch.release(edges, large_star)
        edges = small_star
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr("node", "true AS has_root").union(
        edges.selectExpr("root", "false")
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(has_root) AND count(*) > 1").alias("loose"))
        .filter("loose")
        .isEmpty()
    )
