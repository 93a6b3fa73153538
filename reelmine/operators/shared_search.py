"""Edge credits by multi-source BFS, for components too large to fit in one task.

Roots are grouped into *batches*, and each root is assigned a *lane* in its batch. A row represents
a vertex at one depth from any number of the batch's roots: the ``lanes`` bitmask identifies those
roots, and array columns hold one value per lane. In a small-world graph a vertex occurs at only a
few distinct depths, so each edge is joined a few times per batch instead of once per root (Then et
al. 2014). Only vertex state is materialized, never the traversed edges.

``arcs`` contains both directions of every edge, from ``parent`` to ``child``, with each endpoint's
weight and twin count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.arrays import dot_product
from reelmine.plans.joins import lookup_join, union_all
from reelmine.plans.ranking import numbered
from reelmine.plans.scratch import materialize, row_count

#: Roots per batch. Small enough for Spark to generate code for an aggregate with one sum per lane.
NUM_LANES = 32

_BATCH_KEY = ["component_id", "batch"]
_STATE_KEY = [*_BATCH_KEY, "vertex"]
_LANE_SUM_SQL = "sum(offers[{lane}] * parent_twins)"


def assign_root_lanes(roots: DataFrame, arcs: DataFrame) -> DataFrame:
    """Assign each ``root`` a batch and lane, returning ``component_id, batch, vertex, lane, worth``.

    ``worth`` is the root's total weight: the number of original vertices it represents.
    """
    weight_sql = "double(parent_weight) * parent_twins AS worth"
    vertex_weights = arcs.selectExpr(
        "component_id", "parent AS root", weight_sql
    ).distinct()
    weighted_roots = materialize(roots.join(vertex_weights, ["component_id", "root"]))
    return numbered(weighted_roots, ["component_id"], ["root"], "root_no").selectExpr(
        "component_id",
        f"(root_no - 1) DIV {NUM_LANES} AS batch",
        "root AS vertex",
        f"int((root_no - 1) % {NUM_LANES}) AS lane",
        "worth",
    )


def batch_credits(roots: DataFrame, arcs: DataFrame, split: str) -> DataFrame:
    """Return partial ``parent, child, credit`` rows for one or more complete batches of roots.

    Summing the rows per edge gives its total credit from those roots.
    """
    split_weight_sql = "1D" if split == "equal" else "claims[{lane}]"
    levels = _bfs_levels(roots, arcs, split_weight_sql)
    parents = union_all(
        level.withColumn("depth", F.lit(depth))
        for depth, level in enumerate(levels[:-1], 1)
    )
    children = _backpropagate_credits(
        roots, levels, arcs, split_weight_sql, split == "scaled"
    )
    links = lookup_join(
        _steps(_with_lane_messages(parents, split_weight_sql), arcs),
        children,
        [*_STATE_KEY, "depth"],
    )
    scale = F.expr("2 * depth - 1" if split == "scaled" else "1")
    credit = scale * dot_product("offers", "shares", NUM_LANES)
    return links.select(
        "parent", F.col("vertex").alias("child"), credit.alias("credit")
    )


def _bfs_levels(
    roots: DataFrame, arcs: DataFrame, split_weight_sql: str
) -> list[DataFrame]:
    """Return the vertices at each BFS depth, with their ``weight`` and ``claims``.

    ``claims`` holds the per-lane sum of the split weights of a vertex's parents.
    """
    initial_exprs = (
        "shiftleft(1L, lane) AS lanes",
        f"array_repeat(1D, {NUM_LANES}) AS claims",
        "0L AS weight",
    )
    levels = [roots.selectExpr(*_STATE_KEY, *initial_exprs)]
    while True:
        # An undirected edge leads at most one level back, so only the last two levels are checked.
        visited = union_all(
            level.selectExpr(*_STATE_KEY, "lanes AS seen") for level in levels[-2:]
        )
        frontier = materialize(
            _steps(_with_lane_messages(levels[-1], split_weight_sql), arcs)
            .unionByName(visited, allowMissingColumns=True)
            .groupBy(*_STATE_KEY)
            .agg(
                F.expr("bit_or(lanes) & ~nvl(bit_or(seen), 0) AS lanes"),
                F.expr(f"{_lane_array_sql(_LANE_SUM_SQL)} AS claims"),
                F.expr("max(child_weight) AS weight"),
            )
            .where("lanes != 0")
        )
        if not row_count(frontier):
            return levels
        levels.append(frontier)


def _backpropagate_credits(
    roots: DataFrame,
    levels: list[DataFrame],
    arcs: DataFrame,
    split_weight_sql: str,
    is_scaled: bool,
) -> DataFrame:
    """Return ``shares`` per vertex and ``depth``: the credit propagated per unit of split weight."""
    root_weights_sql = _lane_array_sql("sum(if(lane = {lane}, worth, 0))")
    root_weights = materialize(
        roots.groupBy(*_BATCH_KEY).agg(F.expr(f"{root_weights_sql} AS worths"))
    )
    child_shares = roots.limit(0).selectExpr(
        *_STATE_KEY, "CAST(NULL AS ARRAY<DOUBLE>) AS pulled"
    )
    shares_by_depth = []
    for depth in range(len(levels) - 1, 0, -1):
        base_credit = 1 / depth if is_scaled else 1
        credit_sql = f"{base_credit}D * weight * worths[{{lane}}] + {split_weight_sql} * nvl(pulled[{{lane}}], 0)"
        level = lookup_join(
            levels[depth].join(child_shares, _STATE_KEY, "left"),
            root_weights,
            _BATCH_KEY,
        )
        level = _with_lane_messages(level, f"({credit_sql}) / claims[{{lane}}]")
        level = materialize(level.select(*_STATE_KEY, "offers"))
        child_shares = (
            _steps(level, arcs)
            .groupBy(*_STATE_KEY)
            .agg(F.expr(f"{_lane_array_sql(_LANE_SUM_SQL)} pulled"))
        )
        shares_by_depth.append(
            level.selectExpr(*_STATE_KEY, f"{depth} AS depth", "offers AS shares")
        )
    return union_all(shares_by_depth)


def _with_lane_messages(level: DataFrame, sql_template: str) -> DataFrame:
    """Add the ``offers`` message array: ``sql_template`` in a row's active lanes, 0 elsewhere."""
    masked_template = f"if(getbit(lanes, {{lane}}) = 1, {sql_template}, 0D)"
    return level.withColumn("offers", F.expr(_lane_array_sql(masked_template)))


def _steps(level: DataFrame, arcs: DataFrame) -> DataFrame:
    """Expand each row to all neighbours of its ``vertex``, which becomes the ``parent``."""
    parents = level.withColumnRenamed("vertex", "parent")
    return lookup_join(parents, arcs, ["component_id", "parent"]).withColumnRenamed(
        "child", "vertex"
    )


def _lane_array_sql(sql_template: str) -> str:
    return f"array({', '.join(sql_template.format(lane=lane) for lane in range(NUM_LANES))})"
