"""Track how a graph's components merge as edges are added in ascending ``level`` order.

Scoring every cut from scratch would require a connected components run per level. Because the cuts
are nested, a single pass over the edges yields the modularity terms for every level.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.kernels.forests import merges_by_level, splits_by_level
from reelmine.operators.components import connected_components
from reelmine.operators.graph import Graph, degrees, with_weights
from reelmine.plans.joins import lookup_join, union_all
from reelmine.plans.scratch import materialize
from reelmine.settings import TASK_ROWS, get_parallelism

#: Squared degree sums overflow 64 bits at about 1.5 billion edges.
BIG_INTEGER = "DECIMAL(18, 0)"

#: Each row is a community that first appears when the edges at level ``threshold`` are removed.
SPLIT_HISTORY_SCHEMA = "community_id long, parent_id long, threshold double, community_size long, parent_size long"

_PART_KEY = ["component_id", "part"]
# Upper bound on generated row ids, so each iteration can assign vertex ids from a disjoint range.
_ID_RANGE = 1 << 55


def level_effects(graph: Graph, edges: DataFrame) -> DataFrame:
    """Compute the effect of adding each level's edges after those of all lower levels.

    ``edges`` holds the graph's edges with their ``component_id`` and ``level``. Levels that cause
    no merges are omitted. Summing the rows per ``component_id, level`` gives:

    - ``n_merges``, the decrease in the number of communities;
    - ``n_inner``, the number of edges that become intra-community edges;
    - ``squares``, the increase in the sum of the communities' squared degree sums.
    """
    small, large = graph.divide(edges.select("component_id", "src", "dst", "level"))
    effects = [_effects_in_tasks(small, ["component_id"])]
    if large is not None:
        large = materialize(large)
        for task_sized, single_level in _partition_by_level(
            large, degrees(large).toDF("vertex", "weight")
        ):
            effects += [
                _effects_in_tasks(task_sized, _PART_KEY),
                _effects_of_one_level(single_level),
            ]
    return union_all(effects)


def split_history(graph: Graph, edges: DataFrame) -> DataFrame:
    """Return the community splits caused by removing edges in descending ``level`` order.

    Edges with the same level are removed together. The result follows ``SPLIT_HISTORY_SCHEMA``. A
    community's id is its smallest vertex, and ``parent_id`` is the community it split from. There
    is one row per vertex, except for the smallest vertex of each component.
    """
    small, large = graph.divide(edges.select("component_id", "src", "dst", "level"))
    splits = [_splits_in_tasks(with_weights(small), ["component_id"])]
    if large is not None:
        large = materialize(large)
        for task_sized, single_level in _partition_by_level(
            large, degrees(large).selectExpr("vertex", "1L AS weight")
        ):
            relabeled = task_sized.withColumns(
                {side: F.col(f"{side}_name") for side in ("src", "dst")}
            )
            splits += [
                _splits_in_tasks(relabeled.dropna(), _PART_KEY),
                _splits_of_one_level(single_level),
            ]
    return union_all(splits)


def _splits_in_tasks(edges: DataFrame, group_cols: list[str]) -> DataFrame:
    grouped = edges.repartition(get_parallelism(edges), *group_cols).groupBy(
        *group_cols
    )
    return grouped.applyInArrow(splits_by_level, SPLIT_HISTORY_SCHEMA)


def _splits_of_one_level(edges: DataFrame) -> DataFrame:
    vertices = _weighted_vertices(edges)
    parents = (
        vertices.groupBy(*_PART_KEY)
        .agg(F.expr("min(name) AS parent_id"), F.expr("sum(weight) AS parent_size"))
        .join(
            edges.groupBy(*_PART_KEY).agg(F.expr("max(level) AS threshold")), _PART_KEY
        )
    )
    return (
        lookup_join(vertices, parents, _PART_KEY)
        .where("name != parent_id")
        .withColumnsRenamed({"name": "community_id", "weight": "community_size"})
        .drop("vertex", *_PART_KEY)
    )


def _effects_in_tasks(edges: DataFrame, group_cols: list[str]) -> DataFrame:
    schema = (
        "component_id long, level double, weight_a long, weight_b long, n_inner long"
    )
    return (
        edges.repartition(get_parallelism(edges), *group_cols)
        .groupBy(*group_cols)
        .applyInArrow(merges_by_level, schema)
        .selectExpr(
            "component_id",
            "level",
            "1L AS n_merges",
            "n_inner",
            f"CAST(2 * weight_a AS {BIG_INTEGER}) * CAST(weight_b AS {BIG_INTEGER}) AS squares",
        )
    )


def _partition_by_level(
    edges: DataFrame, vertices: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Split connected subgraphs at their median level until each fits in a task or has one level.

    Each iteration yields the edges of the task-sized subgraphs and of the single-level ones. An
    endpoint represents a contracted set of the weighted ``vertices``: its weight is their total
    weight and its name is their smallest id.
    """
    nodes = materialize(vertices.withColumn("node", F.monotonically_increasing_id()))
    for side in ("src", "dst"):
        node_lookup = nodes.selectExpr(
            f"vertex AS {side}_name", f"node AS {side}", f"weight {side}_weight"
        )
        edges = lookup_join(
            edges.withColumnRenamed(side, f"{side}_name"), node_lookup, f"{side}_name"
        )
    edges = edges.selectExpr("*", "0L AS part")

    for depth in count(1):
        edges = materialize(edges)
        part_stats = materialize(
            edges.groupBy(*_PART_KEY).agg(
                F.expr(f"count(*) <= {TASK_ROWS.of(edges)} AS fits"),
                F.expr("min(level) = max(level) AS flat"),
                F.expr("percentile_approx(level, 0.5, 100) AS median"),
                F.expr("max(level) AS top"),
            )
        )
        task_sized, single_level, remaining = (
            part_stats.where(condition)
            for condition in ("fits", "flat AND NOT fits", "NOT flat AND NOT fits")
        )
        yield lookup_join(edges, task_sized, _PART_KEY, "left_semi"), lookup_join(
            edges, single_level, _PART_KEY, "left_semi"
        )
        if remaining.isEmpty():
            return
        edges = _split_at_median_level(
            lookup_join(edges, remaining, _PART_KEY), depth * _ID_RANGE
        )


def _weighted_vertices(edges: DataFrame) -> DataFrame:
    endpoints_expr = "stack(2, src, src_weight, src_name, dst, dst_weight, dst_name) (vertex, weight, name)"
    return edges.selectExpr(*_PART_KEY, endpoints_expr).distinct()


def _effects_of_one_level(edges: DataFrame) -> DataFrame:
    """Compute the effects for single-level subgraphs, whose vertices all merge in one step."""
    weight = f"CAST(weight AS {BIG_INTEGER})"
    total = f"CAST(sum(weight) AS {BIG_INTEGER})"
    vertex_stats = (
        _weighted_vertices(edges)
        .groupBy(*_PART_KEY)
        .agg(
            F.expr("count(*) - 1 AS n_merges"),
            F.expr(f"{total} * {total} - sum({weight} * {weight}) AS squares"),
        )
    )
    edge_stats = edges.groupBy(*_PART_KEY).agg(
        F.expr("max(level) AS level"), F.expr("count(*) AS n_inner")
    )
    return edge_stats.join(vertex_stats, _PART_KEY).drop("part")


def _split_at_median_level(edges: DataFrame, id_offset: int) -> DataFrame:
    """Split each subgraph into *blocks* connected by its lower levels, plus a contracted graph.

    Each block becomes a new ``part``. A higher-level edge inside a block cannot cause a merge, so
    its level is set to null, but it is kept for the edge counts. The original ``part`` becomes the
    contracted graph, with one vertex per block.
    """
    edges = edges.selectExpr("*", "level <= median AND level < top AS lower")
    vertices = _weighted_vertices(edges).drop(*_PART_KEY)
    members = materialize(connected_components(edges.where("lower"), vertices))
    blocks = materialize(
        members.groupBy("component_id")
        .agg(F.expr("sum(weight) AS total"), F.expr("min(name) AS least"))
        .withColumn("block", F.monotonically_increasing_id() + id_offset)
    )
    vertex_blocks = lookup_join(members, blocks, "component_id")
    for side in ("src", "dst"):
        block_cols = (
            f"{name} AS {side}_{name}" for name in ("block", "total", "least")
        )
        edges = lookup_join(
            edges, vertex_blocks.selectExpr(f"vertex AS {side}", *block_cols), side
        )
    return edges.selectExpr("*", "src_block = dst_block AS inside").selectExpr(
        "component_id",
        "if(inside, src_block, part) AS part",
        "if(inside AND NOT lower, NULL, level) AS level",
        *(f"if(inside, {side}, {side}_block) AS {side}" for side in ("src", "dst")),
        *(
            f"if(inside, {side}_weight, {side}_total) AS {side}_weight"
            for side in ("src", "dst")
        ),
        *(
            f"if(inside, {side}_name, {side}_least) AS {side}_name"
            for side in ("src", "dst")
        ),
    )
