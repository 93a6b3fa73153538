"""Biconnected components (blocks) of graphs too large for one task (Tarjan and Vishkin 1985).

The algorithm works with any spanning tree. Each tree edge is identified by its child vertex. Two
tree edges lie on a common cycle, and so are linked into the same block, if either:

- a non-tree edge joins their child vertices, and neither vertex is an ancestor of the other;
- one is directly below the other, and some edge leads from the subtree of the lower one to a vertex
  outside the subtree of the upper one.

The blocks are the connected components of this auxiliary graph. An edge with no link and no cycle
forms its own block, so trees and chains of any depth are split into single edges in the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.components import connected_components
from reelmine.operators.trees import rooted_trees, spanning_forest, subtree_min_max
from reelmine.plans.joins import lookup_join
from reelmine.plans.scratch import materialize

# Sentinel bounds for a root, whose interval covers the entire Euler tour.
_BEFORE_THE_TOUR, _AFTER_THE_TOUR = -1, 2**62


def biconnected_components(edges: DataFrame) -> DataFrame:
    """Return ``src, dst, component_id, src_weight, dst_weight``, using block ids as component ids.

    Each ``component_id`` in ``edges`` must be a vertex of that component. Each block gets one of
    its own vertices as a unique id. A vertex's weight is the number of vertices it represents in
    the block: itself and all those reachable from it without using the block's edges.
    """
    edges = materialize(edges.select("component_id", "src", "dst"))
    trees = materialize(rooted_trees(spanning_forest(edges)))
    interval_edges = materialize(_with_subtree_intervals(edges, trees))
    tree_edges = trees.withColumnRenamed("component_id", "root")
    members = connected_components(_links(interval_edges, trees), tree_edges)
    members = materialize(members.withColumnRenamed("component_id", "block"))

    # An edge belongs to the same block as the parent edge of its endpoint with the smaller subtree.
    lower_endpoint_sql = (
        "if(src_last - src_first < dst_last - dst_first, src, dst) AS vertex"
    )
    block_edges = lookup_join(
        interval_edges.selectExpr("src", "dst", lower_endpoint_sql), members, "vertex"
    )
    weights = materialize(_block_vertex_weights(members))
    for end in ("src", "dst"):
        block_edges = lookup_join(
            block_edges, weights.toDF("block", end, f"{end}_weight"), ["block", end]
        )
    return block_edges.selectExpr(
        "src", "dst", "block AS component_id", "src_weight", "dst_weight"
    )


def _with_subtree_intervals(edges: DataFrame, trees: DataFrame) -> DataFrame:
    """Add the ``parent, first, last`` of both endpoints, prefixed with ``src_`` and ``dst_``."""
    for end in ("src", "dst"):
        tree_cols = (f"{name} AS {end}_{name}" for name in ("parent", "first", "last"))
        edges = lookup_join(
            edges, trees.selectExpr(f"vertex AS {end}", *tree_cols), end, "left"
        )
        edges = edges.fillna(
            {f"{end}_first": _BEFORE_THE_TOUR, f"{end}_last": _AFTER_THE_TOUR}
        )
    return edges


def _links(interval_edges: DataFrame, trees: DataFrame) -> DataFrame:
    """Return ``src, dst`` links between the child vertices of tree edges on a common cycle."""
    non_tree_edges = interval_edges.where(
        "NOT src_parent <=> dst AND NOT dst_parent <=> src"
    )
    cross_edges = non_tree_edges.where(
        "src_last < dst_first OR dst_last < src_first"
    ).select("src", "dst")
    symmetrize_sql = (
        "stack(2, src_first, dst_first, dst_first, src_first) AS (place, reached)"
    )
    neighbor_bounds = materialize(
        non_tree_edges.selectExpr("component_id", symmetrize_sql)
        .where(f"place != {_BEFORE_THE_TOUR}")
        .groupBy("component_id", "place")
        .agg(F.expr("min(reached) AS low"), F.expr("max(reached) AS high"))
    )
    subtree_bounds = subtree_min_max(trees, neighbor_bounds).join(
        trees.select("vertex", "parent"), "vertex"
    )
    with_parent = lookup_join(
        subtree_bounds, trees.selectExpr("vertex AS parent", "first", "last"), "parent"
    )
    return cross_edges.union(
        with_parent.where("low < first OR high > last").select("vertex", "parent")
    )


def _block_vertex_weights(members: DataFrame) -> DataFrame:
    """Return ``block, vertex, weight`` for each vertex of each block.

    The weight is the component size minus the number of vertices reached through the vertex's tree
    edges in that block.
    """
    sizes = members.groupBy("root").agg(F.expr("count(*) + 1 AS n_vertices"))
    return (
        lookup_join(members, sizes, "root")
        .withColumn("n_below", F.expr("(last - first + 1) DIV 2"))
        .selectExpr(
            "block",
            "n_vertices",
            "stack(2, parent, n_below, vertex, n_vertices - n_below) AS (vertex, n_beyond)",
        )
        .groupBy("block", "vertex")
        .agg(F.expr("max(n_vertices) - sum(n_beyond) AS weight"))
    )
