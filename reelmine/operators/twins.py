"""Compress dense components by merging twin vertices (Sariyuce, Kaya, Saule and Catalyurek 2017).

*Twins* are adjacent vertices that share all their other neighbours, such as users who rated only
the same few popular movies. These users form one large clique with no cut vertex to split on. Twins
are interchangeable from any other vertex, so a search needs only one representative and the class
size. An edge between two twins lies on no shortest path except the one between them.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.graph import Graph, with_weights
from reelmine.plans.joins import lookup_join
from reelmine.plans.scratch import materialize, materialize_with_metrics, row_count

logger = logging.getLogger(__name__)

_BOTH_WAYS = (
    "stack(2, src, src_weight, dst, dst, dst_weight, src) AS (vertex, weight, neighbor)"
)
# Twins have the same weight, the same degree and the same two closed-neighbourhood checksums.
_SIGNATURE = """struct(
    weight,
    count(*),
    bit_xor(xxhash64(neighbor, 1)) ^ xxhash64(vertex, 1),
    bit_xor(xxhash64(neighbor, 2)) ^ xxhash64(vertex, 2))"""


@dataclass(frozen=True)
class MergedTwins:
    """A graph with each twin class contracted to its smallest member, the *leader*."""

    #: The leaders and their edges, with each endpoint's class size as ``src_twins, dst_twins``.
    graph: Graph
    #: The original weighted edges, with each endpoint's leader as ``src_leader, dst_leader``.
    edges: DataFrame

    def spread(self, credits: DataFrame) -> DataFrame:
        """Map the ``to_src, to_dst`` credits of edges between leaders to all original edges."""
        both_directions = """stack(2, src, dst, to_src, to_dst, dst, src, to_dst, to_src)
            AS (src_leader, dst_leader, to_src, to_dst)"""
        joined = lookup_join(
            self.edges,
            credits.selectExpr(both_directions),
            ["src_leader", "dst_leader"],
            "left",
        )
        intra_class_credit = "double(src_weight) * dst_weight"
        credit_exprs = (
            f"if(src_leader = dst_leader, {intra_class_credit}, to_{side}) AS to_{side}"
            for side in ("src", "dst")
        )
        return joined.selectExpr("component_id", "src", "dst", *credit_exprs)


def twin_classes(edges: DataFrame) -> DataFrame:
    """Return ``component_id, vertex, leader, twins`` for vertices in classes of two or more.

    Adjacency lists are never collected, so the cost of a hub is linear in its degree.
    """
    signatures = materialize(
        with_weights(edges)
        .selectExpr("component_id", _BOTH_WAYS)
        .groupBy("component_id", "vertex", "weight")
        .agg(F.expr(f"{_SIGNATURE} AS signature"))
    )
    classes = (
        signatures.groupBy("component_id", "signature")
        .agg(F.expr("min(vertex) AS leader"), F.expr("count(*) AS twins"))
        .where("twins > 1")
    )
    members = lookup_join(signatures, classes, ["component_id", "signature"])
    return members.select("component_id", "vertex", "leader", "twins")


def merge_twins(graph: Graph) -> MergedTwins | None:
    """Return the graph with its twins merged, or ``None`` if it has no twins.

    Checksums can collide, so candidate classes are validated by edge counts: every class must be a
    clique, and adjacent classes must be fully connected. If validation fails, nothing is merged and
    ``None`` is returned.
    """
    classes = materialize(twin_classes(graph.edges))
    if not row_count(classes):
        return None
    edges = with_weights(graph.edges)
    for side in ("src", "dst"):
        class_lookup = classes.toDF(
            "component_id", side, f"{side}_leader", f"{side}_twins"
        )
        edges = lookup_join(edges, class_lookup, ["component_id", side], "left").fillna(
            {f"{side}_twins": 1}
        )
        edges = edges.withColumn(f"{side}_leader", F.coalesce(f"{side}_leader", side))

    src, dst = (
        f"struct({side}_leader AS leader, {side}_weight AS weight, {side}_twins AS twins)"
        for side in ("src", "dst")
    )
    n_expected = (
        "if(low = high, low.twins * (low.twins - 1) DIV 2, low.twins * high.twins)"
    )
    edge_counts, metrics = materialize_with_metrics(
        edges.selectExpr(
            "component_id", f"least({src}, {dst}) low", f"greatest({src}, {dst}) high"
        )
        .groupBy("component_id", "low", "high")
        .agg(F.expr("count(*) AS n_edges")),
        n_incomplete=f"count_if(n_edges != {n_expected})",
    )
    if metrics.n_incomplete:
        logger.warning(
            "different neighbourhoods share a checksum, so no twins are merged"
        )
        return None
    leader_edges = edge_counts.where("low != high").selectExpr(
        "component_id",
        *(
            f"{struct_col}.{field} AS {side}{suffix}"
            for struct_col, side in (("low", "src"), ("high", "dst"))
            for field, suffix in (
                ("leader", ""),
                ("weight", "_weight"),
                ("twins", "_twins"),
            )
        ),
    )
    return MergedTwins(Graph.of_pieces(leader_edges), edges)
