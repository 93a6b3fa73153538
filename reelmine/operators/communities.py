"""Community detection by removing high-betweenness edges (Newman and Girvan 2004).

Betweenness is computed once. ``scored_edges`` are the graph's edges with a ``level`` column from
``with_levels``. A *cut* removes all edges at or above a threshold level; the remaining components
are its communities, each identified by its smallest vertex. Modularity is always measured on the
uncut graph: with ``m`` edges it is the sum of ``inner edges / m - (degree sum / 2m)**2`` over the
communities. Cuts are compared on that sum times ``4 m**2``, which is an integer, and ties go to the
cut that removes fewer edges.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.numbers import round_half_up
from reelmine.kernels.forests import find_component_roots
from reelmine.operators.components import connected_components
from reelmine.operators.graph import Graph
from reelmine.operators.sweep import BIG_INTEGER, level_effects
from reelmine.plans.joins import lookup_join
from reelmine.plans.ranking import with_running_totals
from reelmine.plans.scratch import materialize, row_count
from reelmine.settings import get_parallelism

LEVEL_DECIMALS = 6


def with_levels(betweenness: DataFrame, truncate_to: int | None = None) -> DataFrame:
    """Materialize edges with a ``level``: the score rounded to 6 decimals, optionally truncated."""
    scored_edges = betweenness.withColumn(
        "level", round_half_up("betweenness", LEVEL_DECIMALS)
    )
    if truncate_to is not None:
        decimal_sql = f"CAST(level AS DECIMAL(38, {LEVEL_DECIMALS}))"
        scored_edges = scored_edges.withColumn(
            "level", F.expr(f"double(floor({decimal_sql}, {truncate_to}))")
        )
    return materialize(scored_edges)


def cut_edges(scored_edges: DataFrame, threshold: float | None) -> DataFrame:
    """Add a ``kept`` flag for edges whose level is below the threshold. ``None`` keeps all edges."""
    is_kept = F.lit(True) if threshold is None else F.col("level") < threshold
    return scored_edges.withColumn("kept", is_kept)


def assign_communities(graph: Graph, cut: DataFrame) -> DataFrame:
    """Return ``vertex, community_id`` for all vertices, given the edges with a ``kept`` flag."""
    # Replace each removed edge with a self-loop on both endpoints so that no vertex is dropped.
    edges_sql = (
        "stack(2, src, if(kept, dst, src), if(kept, NULL, dst), dst) AS (src, dst)"
    )
    small, large = graph.divide(
        cut.selectExpr("component_id", edges_sql).where("src IS NOT NULL")
    )

    def label_communities(edges: pa.Table) -> pa.Table:
        return find_component_roots(edges).rename_columns(["vertex", "community_id"])

    communities = (
        small.repartition(get_parallelism(cut), "component_id")
        .groupBy("component_id")
        .applyInArrow(label_communities, "vertex long, community_id long")
    )
    return (
        communities if large is None else communities.union(connected_components(large))
    )


def communities_from_history(history: DataFrame, threshold: float) -> DataFrame:
    """Return ``vertex, community_id`` for the cut at ``threshold``, using only ``split_history``."""
    is_below_threshold = F.col("threshold") < threshold
    merge_edges = history.where(is_below_threshold).selectExpr(
        "community_id AS src", "parent_id AS dst"
    )
    vertices = history.selectExpr(
        "stack(2, community_id, parent_id) AS vertex"
    ).distinct()
    return connected_components(merge_edges, vertices).toDF("vertex", "community_id")


def cut_degrees(cut: DataFrame) -> DataFrame:
    """Count the kept and removed edges of each vertex as ``vertex, n_kept, n_removed``."""
    return (
        cut.selectExpr("stack(2, src, dst) AS vertex", "kept")
        .groupBy("vertex")
        .agg(
            F.expr("count_if(kept) AS n_kept"),
            F.expr("count_if(NOT kept) AS n_removed"),
        )
    )


def modularity(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``attribute, n_communities, modularity`` for each ``labels`` column except ``vertex``.

    Vertices with equal values form a community. Vertices with a null value or missing from
    ``labels`` form one additional community. A graph with no edges returns no rows.
    """
    attributes = [name for name in labels.columns if name != "vertex"]
    values = F.array(*(F.col(name).cast("string") for name in attributes))
    for end in ("src", "dst"):
        endpoint_labels = labels.select(
            F.col("vertex").alias(end), values.alias(f"{end}_values")
        )
        edges = lookup_join(edges, endpoint_labels, end, "left")
    communities = (
        edges.selectExpr(
            "*", f"explode(sequence(0, {len(attributes) - 1})) AS position"
        )
        .selectExpr(
            "position",
            "stack(2, src_values[position], dst_values[position]) AS community",
            "src_values[position] <=> dst_values[position] AS is_inner",
        )
        .groupBy("position", "community")
        .agg(
            F.expr("double(count(*)) AS n_ends"),
            F.expr("count_if(is_inner) AS n_inner_ends"),
        )
    )
    modularity_sql = "sum(n_inner_ends) / sum(n_ends) - sum(n_ends * n_ends) / (sum(n_ends) * sum(n_ends))"
    return communities.groupBy(
        F.lit(attributes)[F.col("position")].alias("attribute")
    ).agg(
        F.expr("count(*) AS n_communities"),
        round_half_up(modularity_sql).alias("modularity"),
    )


def describe_communities(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Compute cohesion metrics for each community in a ``vertex, community_id`` assignment.

    Returns ``community_id, n_members, n_inner_edges, n_outer_edges``, along with ``outer_share``
    (the fraction of its members' total degree that leads to other communities) and ``modularity``
    (its contribution to the graph's modularity).
    """
    membership = materialize(membership)
    total_degree = max(1, 2 * row_count(edges))
    for end in ("src", "dst"):
        edges = lookup_join(
            edges, membership.selectExpr(f"vertex {end}", f"community_id {end}_id"), end
        )
    degrees = (
        edges.selectExpr(
            "stack(2, src_id, dst_id) AS community_id", "src_id != dst_id AS is_outer"
        )
        .groupBy("community_id")
        .agg(
            F.expr("count(*) AS n_ends"), F.expr("count_if(is_outer) AS n_outer_edges")
        )
    )
    sizes = membership.groupBy("community_id").agg(F.expr("count(*) AS n_members"))
    modularity_sql = (
        f"(n_ends - n_outer_edges) / {total_degree} - pow(n_ends / {total_degree}, 2)"
    )
    return sizes.join(degrees, "community_id").select(
        "community_id",
        "n_members",
        F.expr("(n_ends - n_outer_edges) DIV 2 AS n_inner_edges"),
        "n_outer_edges",
        F.expr("n_outer_edges / n_ends AS outer_share"),
        round_half_up(modularity_sql).alias("modularity"),
    )


def _modularity_gain_sql(n_edges_sql: str) -> str:
    """Build the SQL that aggregates a level's effects into its modularity gain times ``4 m**2``."""
    return f"sum(squares) - CAST(4 * {n_edges_sql} AS {BIG_INTEGER}) * sum(n_inner)"


def _level_gains(graph: Graph, scored_edges: DataFrame) -> DataFrame:
    gain_sql = _modularity_gain_sql(f"{row_count(graph.edges)}L")
    return materialize(
        level_effects(graph, scored_edges)
        .groupBy("level")
        .agg(F.expr("sum(n_merges) AS n_splits"), F.expr(f"{gain_sql} AS gain"))
    )


def _cumulative_gains(gains: DataFrame) -> DataFrame:
    return with_running_totals(
        gains, [], [F.desc("level")], total_gain="gain", total_splits="n_splits"
    )


def _best_level(cuts: DataFrame) -> float | None:
    best = (
        cuts.where("total_gain > 0")
        .orderBy(F.desc("total_gain"), F.desc("level"))
        .first()
    )
    return best.level if best else None


def best_threshold(graph: Graph, scored_edges: DataFrame) -> float | None:
    """Return the threshold that maximizes modularity, or ``None`` if the uncut graph is best."""
    return _best_level(_cumulative_gains(_level_gains(graph, scored_edges)))


def near_best_threshold(
    graph: Graph, scored_edges: DataFrame, quality: float = 0.8, step: float = 0.02
) -> float | None:
    """Return a threshold that achieves at least ``quality`` times the best modularity gain.

    Levels are bucketed into logarithmic bands before the sweep, each wider than the last by a
    fraction ``step``: at 2%, scores from 1 to 1e18 need about 2,000 bands. The gain of a cut inside
    a band is bounded by the gain of the whole band at the cost of a single edge. Only bands whose
    upper bound could violate the quality guarantee are swept again, level by level.
    """
    banded = scored_edges.withColumn(
        "band", F.expr(f"floor(log({1 + step}D, greatest(level, 1)))")
    )
    bands = materialize(
        banded.groupBy("band").agg(
            F.expr("min(level) AS lowest"), F.expr("max(level) AS highest")
        )
    )
    n_edges = row_count(graph.edges)

    def coarsen_levels(excluded_bands: list[float]) -> DataFrame:
        level = F.when(F.col("lowest").isin(excluded_bands), F.col("level")).otherwise(
            F.col("lowest")
        )
        return lookup_join(banded, bands, "band").withColumn("level", level)

    effects = level_effects(graph, coarsen_levels([])).groupBy(
        F.col("level").alias("lowest")
    )
    gains = effects.agg(
        F.expr(f"{_modularity_gain_sql(f'{n_edges}L')} AS gain"),
        F.expr("sum(squares) AS most"),
    )
    best_level, best_gain, total_gain, upper_bounds = None, 0, 0, {}
    for band in sorted(gains.join(bands, "lowest").collect(), reverse=True):
        if band.lowest < band.highest:
            upper_bounds[band.lowest] = total_gain + int(band.most) - 4 * n_edges
        total_gain += int(band.gain)
        if total_gain > best_gain:
            best_level, best_gain = band.lowest, total_gain
    bands_to_refine = [
        lowest for lowest, bound in upper_bounds.items() if quality * bound > best_gain
    ]
    return (
        best_threshold(graph, coarsen_levels(bands_to_refine))
        if bands_to_refine
        else best_level
    )


def best_communities(graph: Graph, scored_edges: DataFrame) -> DataFrame:
    """Return ``vertex, community_id`` for the cut with the highest modularity."""
    return assign_communities(
        graph, cut_edges(scored_edges, best_threshold(graph, scored_edges))
    )


def modularity_sweep(graph: Graph, scored_edges: DataFrame) -> DataFrame:
    """Return ``n_communities, threshold, modularity, is_best`` for every distinct cut.

    ``threshold`` is the highest level that produces the cut, or null for the uncut graph.
    """
    degree_sum_sql = f"CAST(2 * n_edges AS {BIG_INTEGER})"
    uncut_stats = graph.sizes.selectExpr(
        "count(*) AS n_components",
        "sum(n_edges)",
        f"sum({degree_sum_sql} * {degree_sum_sql})",
    ).where("n_components > 0")
    n_components, n_edges, sum_of_squares = uncut_stats.first() or (0, 1, 0)
    scale = 4 * n_edges**2
    cuts = _cumulative_gains(_level_gains(graph, scored_edges))
    cut_totals = cuts.select("level", "total_splits", "total_gain")
    return cut_totals.union(uncut_stats.selectExpr("NULL", "0", "0")).select(
        F.expr(f"total_splits + {n_components} AS n_communities"),
        F.col("level").alias("threshold"),
        round_half_up(
            f"double(total_gain + {scale - int(sum_of_squares)}BD) / {scale}D"
        ).alias("modularity"),
        F.col("level").eqNullSafe(_best_level(cuts)).alias("is_best"),
    )


def best_communities_per_component(graph: Graph, scored_edges: DataFrame) -> DataFrame:
    """Return ``vertex, component_id, community_id``, maximizing modularity per component.

    In a very large graph, global modularity would leave all small components uncut (the resolution
    limit).
    """
    gains = (
        lookup_join(level_effects(graph, scored_edges), graph.sizes, "component_id")
        .groupBy("component_id", "level")
        .agg(F.expr(f"{_modularity_gain_sql('max(n_edges)')} AS gain"))
    )
    thresholds = (
        with_running_totals(
            gains, ["component_id"], [F.desc("level")], total_gain="gain"
        )
        .where("total_gain > 0")
        .groupBy("component_id")
        .agg(F.expr("max(struct(total_gain, level)).level AS threshold"))
    )
    cut = lookup_join(scored_edges, thresholds, "component_id", "left").selectExpr(
        "*", "threshold IS NULL OR level < threshold AS kept"
    )
    return graph.vertices.join(assign_communities(graph, cut), "vertex")
