"""All-pairs cosine similarity join that uses prefix filtering to avoid self-joining hot keys.

Keys are ordered by descending frequency. An entry's *prefix norm* (the ``reach`` column) is the
norm of its entity's unit vector up to and including that key. All keys shared by two entities come
at or before their rarest shared key, so their cosine is at most the product of their prefix norms
at that key (Bayardo, Ma and Srikant 2007; Anastasiu and Karypis 2014). A candidate pair is
generated only on keys where this product meets the threshold. On the most frequent key the product
is exactly that key's contribution to the cosine, so with positive values every candidate generated
there is part of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.numbers import TIE_MARGIN
from reelmine.plans.joins import lookup_join, union_all
from reelmine.plans.ranking import with_running_totals
from reelmine.plans.scratch import materialize, materialize_split, row_count
from reelmine.settings import TILE_SIDE, get_parallelism

_PROFILE_COLUMNS = ["size", "total", "squares"]


def cosine_candidate_stats(entries: DataFrame, min_similarity: float) -> DataFrame:
    """Return statistics for a superset of the pairs whose cosine meets a positive threshold.

    ``entries`` must be materialized with their profile columns, as returned by ``build_entries``.
    The result has ``entity_a < entity_b``, both profiles, ``n_common`` and ``sum_ab``.
    """
    threshold = max(min_similarity - TIE_MARGIN, min_similarity / 2)
    pairs = _candidate_pairs(entries, threshold)
    # Collect each small entity's entries into a map, so two of them can be compared without a key join.
    is_small = f"size <= {TILE_SIDE.of(entries)}"
    value_map_sql = f"map_from_entries(collect_list(if({is_small}, struct(key, value), NULL))) AS held"
    small_entries = entries.where(is_small).repartition("entity")
    profiles = materialize(
        union_all(
            df.groupBy("entity", *_PROFILE_COLUMNS).agg(F.expr(value_map_sql))
            for df in (small_entries, entries.where(f"NOT {is_small}"))
        )
    )
    for side in "ab":
        side_profiles = profiles.toDF(*(f"{name}_{side}" for name in profiles.columns))
        pairs = lookup_join(pairs, side_profiles, f"entity_{side}")
    pair_stats = (
        pairs.selectExpr(
            "*", "array_intersect(map_keys(held_a), map_keys(held_b)) AS common"
        )
        .selectExpr(
            *pairs.drop("held_a", "held_b").columns,
            "bigint(size(common)) AS n_common",
            "aggregate(common, 0D, (total, key) -> total + held_a[key] * held_b[key]) AS sum_ab",
        )
        .where(
            f"n_common = 0 OR sum_ab >= {threshold}D * sqrt(squares_a) * sqrt(squares_b)"
        )
    )
    # Every candidate pair shares a key, so n_common = 0 means an entity was too large for a map.
    unscored, scored = materialize_split(pair_stats, "n_common = 0")
    if not row_count(unscored):
        return scored
    return scored.unionByName(
        _with_dot_products(unscored.drop("n_common", "sum_ab"), entries)
    )


def _with_dot_products(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``n_common, sum_ab`` by looking up the smaller entity's keys in the larger entity."""
    ordered = pairs.selectExpr(
        "*",
        "if(size_a <= size_b, entity_a, entity_b) AS smaller",
        "if(size_a <= size_b, entity_b, entity_a) AS larger",
    )
    smaller_entries = lookup_join(
        ordered, entries.selectExpr("entity AS smaller", "key", "value"), "smaller"
    )
    larger_entries = entries.selectExpr(
        "entity AS larger", "key", "value AS other_value"
    )
    return (
        lookup_join(smaller_entries, larger_entries, ["larger", "key"])
        .groupBy(pairs.columns)
        .agg(
            F.expr("count(*) AS n_common"), F.expr("sum(value * other_value) AS sum_ab")
        )
    )


def _candidate_pairs(entries: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct pairs whose prefix norm product is at least ``threshold`` on some key.

    At least one entry of each pair must be *strong*, with a prefix norm of ``sqrt(threshold)`` or
    more. Each key's strong entries are ranked by descending prefix norm, so the matches for any
    entry are the top N of that ranking.
    """
    key_counts = entries.groupBy("key").agg(F.expr("count(*) AS crowd"))
    normalized_squares = lookup_join(
        entries.where("squares > 0"), key_counts, "key"
    ).selectExpr("entity", "key", "crowd", "value * value / squares AS share")
    prefix_norms = (
        with_running_totals(
            normalized_squares, ["entity"], [F.desc("crowd"), "key"], so_far="share"
        )
        .where(f"crowd > 1 AND sqrt(so_far) >= {threshold}D")
        .selectExpr("key", "entity", "sqrt(so_far) AS reach")
    )
    # Emit a probe row at the minimum norm a match needs and, for strong entries, an index row at their
    # own norm. One running count of index rows then gives both their ranks and each probe's match count.
    ranking = prefix_norms.selectExpr(
        "key",
        "entity",
        f"stack(2, true, reach, false, {threshold}D / reach) AS (is_strong, level)",
    ).where(f"NOT is_strong OR level * level >= {threshold}D")
    sort_order = [F.desc("level"), F.desc("is_strong"), "entity"]
    ranking = materialize(
        with_running_totals(ranking, ["key"], sort_order, n_strong="int(is_strong)")
    )

    join_keys = ["key", "block"]
    n_partitions = get_parallelism(entries)
    last_block_sql = f"(n_strong - 1) DIV {TILE_SIDE.of(entries)}"
    index_rows = ranking.where("is_strong").selectExpr(
        "key", f"{last_block_sql} AS block", "entity AS partner", "n_strong AS rank"
    )
    probe_rows = ranking.where("NOT is_strong AND n_strong > 0").repartition(
        n_partitions, "entity"
    )
    probe_rows = probe_rows.selectExpr(
        "*", f"explode(sequence(0, {last_block_sql})) AS block"
    )
    return materialize(
        lookup_join(probe_rows, index_rows, join_keys)
        .where("rank <= n_strong AND entity != partner")
        .selectExpr(
            "least(entity, partner) AS entity_a",
            "greatest(entity, partner) AS entity_b",
        )
        .distinct()
    )
