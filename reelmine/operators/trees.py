"""Rooted spanning trees for components of any size and depth, without level-by-level traversal.

An Euler tour traverses each tree edge once in each direction. The tour is built from the adjacency
lists alone, and its positions are computed by pointer jumping. A vertex's subtree is then the tour
interval between the two traversals of its parent edge (Tarjan and Vishkin 1985). The number of
passes over the data is logarithmic in the tree size, even for a path graph.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.kernels.forests import range_extremes, find_spanning_forest_rows
from reelmine.operators.components import connected_components
from reelmine.plans.joins import apply_in_shards, lookup_join, union_all
from reelmine.plans.ranking import numbered
from reelmine.plans.scratch import iterate, materialize, row_count
from reelmine.settings import TASK_ROWS

_EDGE_KEY = ["component_id", "src", "dst"]


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the ``component_id, src, dst`` edges that form one spanning tree per component.

    In each iteration every tree selects its minimum outgoing edge, which at least halves the number
    of trees (Boruvka 1926). Once the edges between trees fit in a task, each component is completed
    in a single task.
    """
    cross_edges = materialize(
        edges.selectExpr(f"struct({', '.join(_EDGE_KEY)}) AS edge", "src", "dst")
    )
    selected_edges = []
    while row_count(cross_edges) > TASK_ROWS.of(edges):
        min_edges = materialize(
            cross_edges.selectExpr(
                "struct(edge, src, dst) AS link", "stack(2, src, dst) AS tree"
            )
            .groupBy("tree")
            .agg(F.min("link").alias("link"))
            .select("link.*")
            .distinct()
        )
        selected_edges.append(min_edges)
        trees = materialize(connected_components(min_edges))
        for side in ("src", "dst"):
            cross_edges = lookup_join(
                cross_edges, trees.toDF(side, f"{side}_tree"), side
            )
        endpoints = F.expr("least(src_tree, dst_tree) src"), F.expr(
            "greatest(src_tree, dst_tree) dst"
        )
        unmerged = cross_edges.where("src_tree != dst_tree")
        cross_edges = materialize(
            unmerged.groupBy(*endpoints).agg(F.min("edge").alias("edge"))
        )

    def select_forest_edges(edge_table: pa.Table) -> pa.Table:
        return edge_table.take(find_spanning_forest_rows(edge_table))

    remaining = cross_edges.withColumn("component_id", F.col("edge.component_id"))
    selected_edges.append(
        remaining.groupBy("component_id").applyInArrow(
            select_forest_edges, remaining.schema
        )
    )
    return union_all(df.select("edge.*") for df in selected_edges)


def rooted_trees(forest: DataFrame) -> DataFrame:
    """Return ``component_id, vertex, parent, first, last`` for every non-root vertex.

    Each tree is rooted at the vertex whose id is its ``component_id``. ``first`` and ``last`` are
    zero-based positions in the tree's Euler tour. A vertex is a descendant of another if its
    ``first`` lies between the other's ``first`` and ``last``.
    """
    directed_edges = materialize(forest).selectExpr(
        "component_id", "stack(2, src, dst, dst, src) AS (src, dst)"
    )
    arcs = materialize(numbered(directed_edges, [], ["src", "dst"], "arc"))
    arc_ranges = arcs.groupBy("src").agg(
        F.expr("min(arc) AS opening"), F.expr("max(arc) AS closing")
    )
    # The tour enters a vertex by one edge and leaves by the next in its adjacency list. It ends
    # with the root's last edge.
    successors = lookup_join(arcs, arc_ranges, "src").selectExpr(
        "dst AS src",
        "src AS dst",
        "CASE WHEN arc < closing THEN arc + 1 WHEN src != component_id THEN opening END AS next",
    )
    positions = _rank_linked_lists(
        arcs.join(successors, ["src", "dst"]).select("arc", "next")
    )
    return (
        arcs.join(positions, "arc")
        .groupBy("component_id", F.least("src", "dst"), F.greatest("src", "dst"))
        .agg(
            F.expr("max_by(dst, steps) AS vertex"),
            F.expr("max_by(src, steps) AS parent"),
            F.expr("min(steps) AS first"),
            F.expr("max(steps) AS last"),
        )
        .select("component_id", "vertex", "parent", "first", "last")
    )


def _rank_linked_lists(links: DataFrame) -> DataFrame:
    """Return ``arc, steps``, each arc's distance to the tail of its ``arc, next`` linked list.

    Uses pointer jumping: each iteration doubles the distance that ``next`` spans.
    """

    def jump_pointers(state: DataFrame, _: int) -> DataFrame:
        successors = state.selectExpr("arc AS next", "next AS further", "steps AS more")
        advanced = state.join(successors, "next").selectExpr(
            "arc", "further", "steps + more"
        )
        return state.where("next IS NULL").union(advanced)

    initial_state = materialize(links.selectExpr("*", "nvl2(next, 1L, 0L) AS steps"))
    return iterate(
        initial_state,
        jump_pointers,
        math.ceil(math.log2(max(1, row_count(initial_state)))),
    ).drop("next")


def subtree_min_max(trees: DataFrame, values: DataFrame) -> DataFrame:
    """Return ``vertex, low, high``: the minimum ``low`` and maximum ``high`` in each subtree.

    ``values`` has ``component_id, place, low, high``, with at most one row per vertex, where
    ``place`` is the vertex's ``first``. Subtrees with no values are omitted.

    The tour is split into sections that fit in a task. Each range query is evaluated directly on
    its two boundary sections. The sections in between are handled at the next level, where each
    section is aggregated into a single position.
    """
    section_size = max(2, TASK_ROWS.of(trees))
    partial_results = []
    intervals = trees.select("component_id", "vertex", "first", "last")
    min_max_aggs = F.min("low").alias("low"), F.max("high").alias("high")
    while not partial_results or row_count(intervals):
        boundary_sections = f"explode(array_distinct(array(first DIV {section_size}, last DIV {section_size}))) AS section"
        sectioned = values.selectExpr("*", f"place DIV {section_size} AS section")
        level_results = apply_in_shards(
            intervals.selectExpr("*", boundary_sections),
            sectioned,
            ["component_id", "section"],
            work_id="vertex",
            shard_rows=section_size,
            task=range_extremes,
            schema="vertex long, low long, high long",
        )
        partial_results.append(level_results)
        inner_bounds = {
            "first": F.expr(f"first DIV {section_size} + 1"),
            "last": F.expr(f"last DIV {section_size} - 1"),
        }
        intervals = materialize(
            intervals.withColumns(inner_bounds).where("first <= last")
        )
        values = sectioned.groupBy("component_id", F.col("section").alias("place")).agg(
            *min_max_aggs
        )
    return union_all(partial_results).groupBy("vertex").agg(*min_max_aggs)
