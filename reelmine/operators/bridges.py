"""Estimate edge betweenness from sampled roots and find the highest-scoring edges.

Exact betweenness requires a search from every vertex. Sampling roots takes time linear in the
number of edges, but the required sample size depends on the graph: a few roots reveal clear
bridges, while a graph whose edges have similar scores needs many. Each estimate therefore includes
an error, derived from the difference between the two halves of the sample.
"""

from __future__ import annotations

import logging
import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.graph import Graph
from reelmine.operators.paths import betweenness_from_roots
from reelmine.plans.joins import lookup_join, union_all
from reelmine.plans.ranking import numbered, top_n_per_group
from reelmine.plans.scratch import materialize, materialize_with_metrics, row_count
from reelmine.settings import require_positive

logger = logging.getLogger(__name__)

_SAMPLE_GROWTH = 4


def estimate_betweenness(graph: Graph, n_roots: int = 128, seed: int = 0) -> DataFrame:
    """Return ``src, dst``, an unbiased betweenness ``estimate``, and its estimated ``error``.

    Each component is searched from ``n_roots`` random roots. Components with at most ``n_roots``
    vertices get exact values and an error of 0.
    """
    require_positive(n_roots=n_roots)
    return _estimate_from_subgraphs(graph.split_at_hubs(), n_roots, seed)


def bridge_edges(
    graph: Graph, percent: float = 1, n_roots: int = 128, precision: float = 0.85
) -> DataFrame:
    """Return ``src, dst, estimate`` for the top ``percent`` of edges by estimated betweenness.

    The edge count ``k`` is rounded up. The sample starts at ``n_roots`` per component and grows
    until a fraction ``precision`` of the selected edges would remain in the top ``2k`` after
    subtracting their error. In the worst case it includes every vertex and the result is exact.
    """
    require_positive(percent=percent, n_roots=n_roots)
    n_bridges = math.ceil(row_count(graph.edges) * percent / 100)
    subgraphs = graph.split_at_hubs()
    while True:
        order = [F.desc("estimate"), "src", "dst"]
        ranked = numbered(
            materialize(_estimate_from_subgraphs(subgraphs, n_roots, seed=0)),
            [],
            order,
            "place",
        )
        candidates, cutoff = materialize_with_metrics(
            ranked.where(F.col("place") <= 2 * n_bridges),
            estimate="coalesce(min(estimate), 0)",
        )
        selected = candidates.where(F.col("place") <= n_bridges)
        n_confident = selected.where(
            F.expr("estimate - error") >= cutoff.estimate
        ).count()
        logger.info(
            "%d roots per component settle %d of %d bridges",
            n_roots,
            n_confident,
            n_bridges,
        )
        if n_confident >= min(precision, 1) * n_bridges:
            # Betweenness is at least 1: every edge is the only shortest path between its endpoints.
            return selected.selectExpr(
                "src", "dst", "greatest(estimate, 1D) AS estimate"
            )
        n_roots *= _SAMPLE_GROWTH


def _estimate_from_subgraphs(subgraphs: Graph, n_roots: int, seed: int) -> DataFrame:
    """Sample paths within each subgraph, and add exact counts for paths leaving through its hub."""
    unweighted = replace(
        subgraphs, edges=subgraphs.edges.drop("src_weight", "dst_weight")
    )
    random_order = [F.xxhash64("vertex", F.lit(seed)), "vertex"]
    roots = materialize(
        top_n_per_group(subgraphs.vertices, ["component_id"], random_order, n_roots)
    )
    half_scores = union_all(
        betweenness_from_roots(unweighted, roots.where(predicate), "scaled").withColumn(
            "sign", F.lit(sign)
        )
        for predicate, sign in (
            (f"2 * rank <= {n_roots}", 1),
            (f"2 * rank > {n_roots}", -1),
        )
    )
    scales = subgraphs.vertices.groupBy("component_id").agg(
        F.expr(f"greatest(count(*) / {n_roots}, 1D) AS scale")
    )
    terms = lookup_join(half_scores, scales, "component_id").selectExpr(
        "src",
        "dst",
        "betweenness * scale AS estimate",
        "betweenness * sign * sqrt(scale * (scale - 1)) AS error",
    )
    if "weight" in subgraphs.vertices.columns:
        hubs = subgraphs.vertices.where("weight > 1")
        hub_scores = lookup_join(
            betweenness_from_roots(unweighted, hubs, "paths"), hubs, "component_id"
        )
        terms = terms.union(
            hub_scores.selectExpr("src", "dst", "2 * (weight - 1) * betweenness", "0")
        )
    return terms.groupBy("src", "dst").agg(
        F.expr("sum(estimate) AS estimate"), F.expr("abs(sum(error)) AS error")
    )
