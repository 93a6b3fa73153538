"""The user co-rating graph. Edges are undirected and stored once, with ``src < dst``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.kernels.blocks import biconnected_blocks
from reelmine.operators.biconnected import biconnected_components
from reelmine.operators.components import (
    symmetrize_edges,
    connected_components,
    with_component_sizes,
)
from reelmine.operators.overlap import compute_overlaps
from reelmine.operators.similarity import build_entries
from reelmine.plans.joins import lookup_join
from reelmine.plans.ranking import numbered
from reelmine.plans.scratch import materialize, materialize_with_metrics
from reelmine.settings import HUB_SPLIT_EDGES, SEARCH_BYTES, TASK_ROWS, get_parallelism

#: Default minimum number of co-rated movies for an edge between two users.
MIN_COMMON_MOVIES = 3

# Task memory per edge: the packed arcs in both directions, plus the arrays for one search.
_SEARCH_BYTES_PER_EDGE = 256
_SUBGRAPH_SCHEMA = (
    "src long, dst long, component_id long, src_weight long, dst_weight long"
)


def corating_edges(pairs: DataFrame, min_common: int = MIN_COMMON_MOVIES) -> DataFrame:
    """Return ``src, dst, n_common`` for users with at least ``min_common`` movies in common.

    ``pairs`` must be deduplicated.
    """
    return compute_overlaps(build_entries(pairs, "user"), min_common).selectExpr(
        "entity_a AS src", "entity_b AS dst", "n_common"
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``vertex, degree`` for each vertex."""
    endpoints = edges.selectExpr("stack(2, src, dst) AS vertex")
    return endpoints.groupBy("vertex").agg(F.expr("count(*) AS degree"))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return ``vertex, degree, neighbors`` with a sorted neighbor array, for display and export.

    A hub's array may be too large for one row, so no operator consumes this format. Use
    ``with_neighbor_positions`` for adjacency lists of unbounded length.
    """
    return (
        symmetrize_edges(edges)
        .groupBy(F.col("src").alias("vertex"))
        .agg(
            F.expr("count(*) AS degree"),
            F.expr("sort_array(collect_list(dst)) AS neighbors"),
        )
    )


def with_neighbor_positions(edges: DataFrame) -> DataFrame:
    """Return adjacency lists of any length as ``vertex, neighbor, neighbor_no, degree`` rows."""
    edges = materialize(edges)
    arcs = symmetrize_edges(edges).toDF("vertex", "neighbor")
    return lookup_join(
        numbered(arcs, ["vertex"], ["neighbor"], "neighbor_no"),
        degrees(edges),
        "vertex",
    )


def with_weights(edges: DataFrame) -> DataFrame:
    """Add endpoint weights of 1 if missing. A weight is the number of vertices represented."""
    if "src_weight" in edges.columns:
        return edges
    return edges.selectExpr("*", "1L AS src_weight", "1L AS dst_weight")


@dataclass(frozen=True)
class Graph:
    """A graph partitioned into connected components, which path searches process independently.

    A component is *small* if its edges fit in one task. Small components are searched within a
    task, and large ones with distributed joins.
    """

    #: Columns: ``vertex, component_id``.
    vertices: DataFrame
    #: Columns: ``src, dst, component_id``.
    edges: DataFrame
    #: Columns: ``component_id, n_edges``.
    sizes: DataFrame
    #: The number of edges in the largest component.
    most_edges: int

    @classmethod
    def from_edges(cls, edges: DataFrame) -> Graph:
        """Build a graph and its connected components from distinct ``src < dst`` edges."""
        edges = materialize(edges.select("src", "dst"))
        vertices = materialize(connected_components(edges))
        return cls._of(
            vertices,
            lookup_join(edges, vertices.withColumnRenamed("vertex", "src"), "src"),
        )

    @classmethod
    def _of(cls, vertices: DataFrame, edges: DataFrame) -> Graph:
        edges = materialize(edges)
        sizes, metrics = materialize_with_metrics(
            edges.groupBy("component_id").agg(F.expr("count(*) AS n_edges")),
            most_edges="coalesce(max(n_edges), 0)",
        )
        return cls(vertices, edges, sizes, metrics.most_edges)

    @property
    def searchable_edges(self) -> int:
        """The maximum number of edges whose packed adjacency lists fit in one task."""
        return SEARCH_BYTES.of(self.edges) // _SEARCH_BYTES_PER_EDGE

    @property
    def quickly_searched_edges(self) -> int:
        """The edge count up to which a component is not worth reducing before a search."""
        return min(self.searchable_edges, HUB_SPLIT_EDGES.of(self.edges))

    def divide(
        self, df: DataFrame, max_edges: int | None = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split rows by ``component_id`` into those of small and of large components.

        The second result is ``None`` if the graph has no large components.
        """
        max_edges = TASK_ROWS.of(df) if max_edges is None else max_edges
        if self.most_edges <= max_edges:
            return df, None
        large_components = self.sizes.where(F.col("n_edges") > max_edges).select(
            "component_id"
        )
        return (
            lookup_join(df, large_components, "component_id", "left_anti"),
            lookup_join(df, large_components, "component_id", "left_semi"),
        )

    def split_at_hubs(self) -> Graph:
        """Split each component into the subgraphs connected only by its hub, keeping all edges.

        The *hub* is the highest-degree vertex. One user who rated everything merges all groups
        into a giant component, but every path between two groups passes through that user. Each
        subgraph therefore gets a copy of the hub that represents all vertices outside it, and can
        be searched independently (Sariyüce, Kaya, Saule and Çatalyürek 2017). A vertex's
        ``weight``, also stored as ``src_weight`` or ``dst_weight`` on its edges, is the number of
        vertices it represents.

        The graph is returned unchanged if no component has more than ``HUB_SPLIT_EDGES`` edges.
        """
        if self.most_edges <= HUB_SPLIT_EDGES.of(self.edges):
            return self
        hubs = materialize(
            degrees(self.edges)
            .join(self.vertices, "vertex")
            .groupBy("component_id")
            .agg(
                F.expr("max_by(vertex, degree) AS hub"),
                F.expr("count(*) AS n_vertices"),
            )
        )
        edges = lookup_join(self.edges, hubs, "component_id").drop("component_id")
        # Replace each hub edge with a self-loop on its other endpoint, so that no vertex is lost.
        non_hub_src = "if(src = hub, dst, src)"
        non_hub_dst = "if(dst = hub, src, dst)"
        without_hubs = edges.selectExpr(
            f"{non_hub_src} AS src", f"{non_hub_dst} AS dst"
        )
        components = with_component_sizes(connected_components(without_hubs))
        weight_exprs = (
            f"if({endpoint} = hub, n_vertices - component_size, 1) AS {endpoint}_weight"
            for endpoint in ("src", "dst")
        )
        labeled_edges = lookup_join(
            edges.withColumn("vertex", F.expr(non_hub_src)), components, "vertex"
        )
        return self.of_pieces(
            labeled_edges.selectExpr("src", "dst", "component_id", *weight_exprs)
        )

    def split_at_cut_vertices(self) -> Graph:
        """Split components like ``split_at_hubs``, but at every cut vertex (articulation point).

        The subgraphs are the biconnected blocks, so trees and chains decompose into single edges.
        Blocks are found in one pass within a task, or with joins if the component is too large to
        search in a task. Other components of up to ``HUB_SPLIT_EDGES`` edges are faster to search
        without splitting.
        """
        max_task_edges = self.searchable_edges
        split_threshold = self.quickly_searched_edges
        if self.most_edges <= split_threshold:
            return self
        unsplit_edges, edges_to_split = self.divide(
            with_weights(self.edges), split_threshold
        )
        local_edges, distributed_edges = self.divide(edges_to_split, max_task_edges)
        subgraph_edges = unsplit_edges.unionByName(
            local_edges.repartition(get_parallelism(edges_to_split), "component_id")
            .groupBy("component_id")
            .applyInArrow(biconnected_blocks, _SUBGRAPH_SCHEMA)
        )
        if distributed_edges is not None:
            subgraph_edges = subgraph_edges.unionByName(
                biconnected_components(distributed_edges)
            )
        return self.of_pieces(subgraph_edges)

    @classmethod
    def of_pieces(cls, edges: DataFrame) -> Graph:
        """Build a graph from weighted edges whose ``component_id`` identifies their subgraph."""
        edges = materialize(edges)
        endpoints_expr = (
            "stack(2, src, src_weight, dst, dst_weight) AS (vertex, weight)"
        )
        return cls._of(
            materialize(edges.selectExpr(endpoints_expr, "component_id").distinct()),
            edges,
        )
