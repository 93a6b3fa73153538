"""Shortest paths and edge betweenness.

For a given root, a vertex's *parents* are its neighbours one hop closer to the root. Each non-root
vertex has a credit of 1 plus the credit propagated from its children. ``split`` controls how that
credit is distributed among its parents:

- ``paths``: in proportion to their shortest-path counts, the standard definition;
- ``equal``: in equal shares;
- ``scaled``: like ``paths``, but a path's contribution scales linearly from 0 at the root to 2 at
  the target. Both directions of a path still sum to 2, but edges near a root are no longer
  overweighted, which makes root sampling a far better estimator (Geisberger, Sanders and Schultes
  2008).
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.kernels.paths import path_links, summed_credits
from reelmine.operators.graph import Graph, with_weights
from reelmine.operators.shared_search import NUM_LANES, batch_credits, assign_root_lanes
from reelmine.operators.twins import merge_twins
from reelmine.plans.joins import apply_in_shards, lookup_join, union_all
from reelmine.plans.scratch import (
    iterate,
    materialize,
    materialize_with_metrics,
    row_count,
)
from reelmine.settings import TASK_ROWS, get_parallelism

logger = logging.getLogger(__name__)

SPLITS = ("paths", "equal", "scaled")

_LINKS = "root long, parent long, child long, depth int, n_paths double, credit double"
_CREDITS = "component_id long, src long, dst long, to_src double, to_dst double"
# Key columns that identify a vertex within one root's search.
_STATE = ["component_id", "root", "child"]
_ROOTS_PER_TASK = 256
# Component replicas are hash-partitioned, so use several per task to avoid idle tasks.
_COPIES_PER_TASK = 3
# Joins stream their rows, so a task can process this multiple of its in-memory row limit.
_STREAMED_ROWS_FACTOR = 64


def shortest_path_dag(graph: Graph, roots: DataFrame | None = None) -> DataFrame:
    """Return ``root, vertex, depth, n_paths, parents`` for each vertex reachable from each root.

    ``roots`` has a ``vertex`` column and defaults to the smallest vertex of each component. Use
    ``shortest_path_links`` if a vertex may have too many parents to fit in one row.
    """
    roots = _resolve_roots(graph, roots)
    reachable = (
        _links(graph, roots, "paths")
        .groupBy("root", F.col("child").alias("vertex"), "depth")
        .agg(
            F.expr("sum(n_paths) AS n_paths"),
            F.expr("sort_array(collect_list(parent)) AS parents"),
        )
    )
    return reachable.union(roots.selectExpr("root", "root", "0", "1D", "array()"))


def shortest_path_links(graph: Graph, roots: DataFrame | None = None) -> DataFrame:
    """Return the shortest-path DAG in long format: ``root, vertex, depth, parent, n_paths``.

    ``n_paths`` counts the shortest paths that reach the vertex through that parent.
    """
    links = _links(graph, _resolve_roots(graph, roots), "paths")
    return links.selectExpr("root", "child AS vertex", "depth", "parent", "n_paths")


def edge_credits(
    graph: Graph, roots: DataFrame | None = None, split: str = "paths"
) -> DataFrame:
    """Return ``root, parent, child, credit`` for each edge on a shortest path from a root."""
    return _links(graph, _resolve_roots(graph, roots), split).select(
        "root", "parent", "child", "credit"
    )


def edge_betweenness(graph: Graph, split: str = "paths") -> DataFrame:
    """Return unnormalised ``src, dst, betweenness, component_id``, using every vertex as a root.

    With ``paths``, betweenness is the fraction of shortest paths that use the edge, summed over
    unordered vertex pairs. With ``equal``, it is the credit propagated from ``dst`` to ``src``, not
    halved. The two agree wherever shortest paths are unique.

    Large components are first split at their cut vertices, and twin vertices are merged in large
    subgraphs.
    """
    subgraphs = graph.split_at_cut_vertices()
    has_large_subgraph = subgraphs.most_edges > subgraphs.quickly_searched_edges
    if has_large_subgraph and (merged := merge_twins(subgraphs)):
        scores = _credits_to_betweenness(
            merged.spread(_credits_from_subgraphs(merged.graph, split)), split
        )
    elif subgraphs is graph:
        return betweenness_from_roots(graph, graph.vertices, split)
    else:
        scores = _credits_to_betweenness(
            _credits_from_subgraphs(subgraphs, split), split
        )
    return scores.drop("component_id").join(graph.edges, ["src", "dst"])


def betweenness_from_roots(graph: Graph, roots: DataFrame, split: str) -> DataFrame:
    """Compute the contribution to ``edge_betweenness`` from a subset of ``graph.vertices``."""
    return _credits_to_betweenness(_credits_from_roots(graph, roots, split), split)


def _credits_to_betweenness(credits: DataFrame, split: str) -> DataFrame:
    score_sql = "to_src" if split == "equal" else "(to_src + to_dst) / 2"
    return credits.selectExpr(
        "src", "dst", f"{score_sql} AS betweenness", "component_id"
    )


def _credits_from_subgraphs(subgraphs: Graph, split: str) -> DataFrame:
    """Compute edge credits for each subgraph.

    A single-edge subgraph is a bridge. Every path between its two sides uses it, so its credit
    needs no search.
    """
    bridge_components = subgraphs.sizes.where("n_edges = 1")
    credit_exprs = (
        f"double(src_weight) * dst_weight AS to_{endpoint}"
        for endpoint in ("src", "dst")
    )
    bridge_credits = lookup_join(
        subgraphs.edges, bridge_components, "component_id", "left_semi"
    ).selectExpr("component_id", "src", "dst", *credit_exprs)
    roots = lookup_join(
        subgraphs.vertices, bridge_components, "component_id", "left_anti"
    )
    return _credits_from_roots(subgraphs, roots, split).unionByName(bridge_credits)


def _credits_from_roots(graph: Graph, roots: DataFrame, split: str) -> DataFrame:
    """Sum credits over the roots, returning one row per edge with the ``_CREDITS`` schema."""
    roots = roots.selectExpr("vertex AS root", "component_id")
    small_roots, large_roots = graph.divide(roots, graph.searchable_edges)
    small_edges, large_edges = graph.divide(graph.edges, graph.searchable_edges)
    # Credits are accumulated incrementally, so a task can process any number of roots.
    max_replicas = _COPIES_PER_TASK * get_parallelism(roots)
    credits = _search_in_tasks(
        small_roots, small_edges, summed_credits, split, _CREDITS, max_replicas
    )
    if large_edges is not None:
        credits = credits.unionByName(
            _credits_by_joins(large_roots, large_edges, split)
        )
    agg_exprs = F.expr("sum(to_src) AS to_src"), F.expr("sum(to_dst) AS to_dst")
    return credits.groupBy("src", "dst", "component_id").agg(*agg_exprs)


def _resolve_roots(graph: Graph, roots: DataFrame | None) -> DataFrame:
    if roots is None:
        root_vertices = graph.vertices.where("vertex = component_id")
    else:
        root_vertices = graph.vertices.join(roots, "vertex", "left_semi")
    return root_vertices.selectExpr("vertex AS root", "component_id")


def _search_in_tasks(
    roots: DataFrame,
    edges: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table, str], pa.Table],
    split: str,
    schema: str,
    max_replicas: int | None = None,
) -> DataFrame:
    """Shard each small component's roots and search each shard against a replica of its edges."""
    if split not in SPLITS:
        raise ValueError(f"split must be one of {SPLITS}, got {split!r}")
    return apply_in_shards(
        roots,
        edges,
        ["component_id"],
        work_id="root",
        shard_rows=_ROOTS_PER_TASK,
        task=lambda shard_roots, component_edges: search_fn(
            shard_roots, component_edges, split
        ),
        schema=schema,
        max_shards=max_replicas,
    )


def _links(graph: Graph, roots: DataFrame, split: str) -> DataFrame:
    small_roots, large_roots = graph.divide(roots)
    small_edges, large_edges = graph.divide(graph.edges)
    links = _search_in_tasks(small_roots, small_edges, path_links, split, _LINKS)
    if large_edges is None:
        return links
    return union_all(
        [links, *_search_by_joins(large_roots, _build_arcs(large_edges), split)]
    )


def _credits_by_joins(roots: DataFrame, edges: DataFrame, split: str) -> DataFrame:
    """Compute edge credits with multi-source BFS, in rounds that bound shuffle and disk usage."""
    arcs = _build_arcs(edges)
    roots, metrics = materialize_with_metrics(
        assign_root_lanes(roots, arcs), batches="nvl(max(batch) + 1, 0)"
    )
    rows_per_round = get_parallelism(arcs) * TASK_ROWS.of(arcs) * _STREAMED_ROWS_FACTOR
    n_rounds = min(
        metrics.batches,
        math.ceil(metrics.batches * NUM_LANES * row_count(arcs) / rows_per_round),
    )

    def accumulate_credits(totals: DataFrame, round_index: int) -> DataFrame:
        logger.info(
            "searching large components by joins: wave %d of %d",
            round_index + 1,
            n_rounds,
        )
        credits = batch_credits(
            roots.where(f"batch % {n_rounds} = {round_index}"), arcs, split
        ).selectExpr(
            "NULL AS component_id",
            "least(parent, child) AS src",
            "greatest(parent, child) AS dst",
            "if(parent < child, credit, 0) AS to_src",
            "if(parent < child, 0, credit) AS to_dst",
        )
        agg_exprs = (
            "max(component_id) AS component_id",
            "sum(to_src) AS to_src",
            "sum(to_dst) AS to_dst",
        )
        return (
            totals.unionByName(credits)
            .groupBy("src", "dst")
            .agg(*map(F.expr, agg_exprs))
        )

    initial_credits = edges.selectExpr(
        "src", "dst", "component_id", "0D AS to_src", "0D AS to_dst"
    )
    return iterate(initial_credits, accumulate_credits, n_rounds)


def _build_arcs(edges: DataFrame) -> DataFrame:
    """Expand each edge into two directed arcs, with each endpoint's weight and twin count."""
    if "src_twins" not in edges.columns:
        edges = edges.selectExpr("*", "1L AS src_twins", "1L AS dst_twins")
    src, dst, parent, child = (
        f"{endpoint}, {endpoint}_weight, {endpoint}_twins"
        for endpoint in ("src", "dst", "parent", "child")
    )
    stack_sql = f"stack(2, {src}, {dst}, {dst}, {src}) AS ({parent}, {child})"
    return materialize(with_weights(edges).selectExpr("component_id", stack_sql))


def _search_by_joins(roots: DataFrame, arcs: DataFrame, split: str) -> list[DataFrame]:
    """Return the links and their credits by depth, with one forward and one backward join each."""
    levels = _links_by_depth(roots, arcs)
    split_weight_sql = "1D" if split == "equal" else "n_paths"
    received_credits = roots.limit(0).selectExpr("*", "root AS child", "0D AS received")
    credits_by_depth = []
    for depth, links in reversed(list(enumerate(levels, 1))):
        base_credit, scale = (1 / depth, 2 * depth - 1) if split == "scaled" else (1, 1)
        split_totals = links.groupBy(*_STATE).agg(
            F.expr(f"sum({split_weight_sql} * parent_twins) AS claims")
        )
        credit_sql = (
            f"{base_credit}D * root_weight * child_weight + coalesce(received, 0)"
        )
        link_credits = materialize(
            lookup_join(
                links, split_totals.join(received_credits, _STATE, "left"), _STATE
            ).selectExpr(
                *_STATE,
                "parent",
                "child_twins",
                "n_paths",
                f"{split_weight_sql} / claims * ({credit_sql}) passed",
            )
        )
        received_credits = link_credits.groupBy(
            "component_id", "root", F.col("parent").alias("child")
        ).agg(F.expr("sum(passed * child_twins) AS received"))
        output_exprs = f"{depth} AS depth", "n_paths", f"passed * {scale} AS credit"
        credits_by_depth.append(
            link_credits.selectExpr("root", "parent", "child", *output_exprs)
        )
    return credits_by_depth


def _links_by_depth(roots: DataFrame, arcs: DataFrame) -> list[DataFrame]:
    """Run breadth-first search from all roots at once. Each link has its parent's ``n_paths``."""
    frontier = previous_frontier = roots.selectExpr(
        "*", "root AS child", "1D AS n_paths", "CAST(NULL AS LONG) AS root_weight"
    )
    levels = []
    while True:
        # An undirected edge leads at most one level back, so only the last two levels are checked.
        visited = frontier.select(*_STATE).union(previous_frontier.select(*_STATE))
        parents = frontier.withColumnRenamed("child", "parent")
        expanded = lookup_join(parents, arcs, ["component_id", "parent"]).withColumn(
            "root_weight", F.expr("coalesce(root_weight, parent_weight * parent_twins)")
        )
        links = materialize(
            lookup_join(expanded.drop("parent_weight"), visited, _STATE, "left_anti")
        )
        if not row_count(links):
            return levels
        levels.append(links)
        previous_frontier = frontier
        n_paths = F.expr("sum(n_paths * parent_twins) AS n_paths")
        frontier = links.groupBy(*_STATE, "root_weight").agg(n_paths)
