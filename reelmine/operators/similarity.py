"""Pearson, cosine and Jaccard similarity between users or between movies.

``by`` selects the entity type to compare: 'user' or 'movie'. Inputs have one row per user and
movie. Each pair is returned once, with ``<by>_a < <by>_b``. Pairs with no common keys score 0 and
are omitted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.numbers import VARIANCE_TOLERANCE, TIE_MARGIN, round_half_up
from reelmine.kernels.profiles import Cosine, SimilarityMetric, Jaccard, Pearson
from reelmine.operators.blockbusters import HotKeyGroups
from reelmine.operators.cosine_join import cosine_candidate_stats
from reelmine.operators.overlap import (
    HotKeys,
    restrict_to_target_keys,
    compute_overlaps,
)
from reelmine.operators.profile_search import ProfileIndex
from reelmine.operators.ratings import resolve_id_columns
from reelmine.plans.joins import lookup_join
from reelmine.plans.scratch import materialize, select_materialized
from reelmine.settings import require_positive


@dataclass(frozen=True)
class SimilarityMeasure:
    """A similarity measure defined as SQL over pair statistics. Instantiate it for a custom measure.

    ``score`` may use ``n_common, sum_a, sum_b, sum_aa, sum_bb, sum_ab``, which are aggregated over
    the common keys. With ``uses_profiles`` it may also use ``size``, ``total`` and ``squares``
    (count, sum and sum of squares of all of an entity's ratings), suffixed ``_a`` or ``_b``.

    Set ``min_common`` to 2 if the measure is always 0 for a single common key. Otherwise, neighbour
    searches can avoid enumerating all pairs on a hot key if the measure defines the ``strength`` of
    an entry and the ``lone_score`` of two entities whose only common key has strengths ``{a}`` and
    ``{b}``. That score must increase with either strength, at a rate that does not fall as the
    other strength increases. To also avoid enumerating pairs that share several hot keys, provide
    an equivalent ``geometry`` and set ``norm`` to the one profile column the score uses, if any.
    """

    name: str
    score: str
    min_common: int = 1
    uses_profiles: bool = True
    strength: str | None = None
    lone_score: str | None = None
    norm: str | None = None
    geometry: SimilarityMetric | None = None


_SCALED_VARIANCE_A = "(n_common * sum_aa - sum_a * sum_a)"
_SCALED_VARIANCE_B = "(n_common * sum_bb - sum_b * sum_b)"
_BOTH_HAVE_VARIANCE = f"""{_SCALED_VARIANCE_A} > {VARIANCE_TOLERANCE}D * sum_a * sum_a
    AND {_SCALED_VARIANCE_B} > {VARIANCE_TOLERANCE}D * sum_b * sum_b"""

#: Correlation over the common keys, centred on the means over those keys; 0 if a side is constant.
PEARSON = SimilarityMeasure(
    "pearson",
    f"if({_BOTH_HAVE_VARIANCE}, (n_common * sum_ab - sum_a * sum_b) / sqrt({_SCALED_VARIANCE_A} * {_SCALED_VARIANCE_B}), 0D)",
    min_common=2,
    uses_profiles=False,
    geometry=Pearson(),
)
#: Dot product divided by the norms of both full profiles; -1 if a norm is 0. Neighbour searches
#: with this measure assume positive ratings.
COSINE = SimilarityMeasure(
    "cosine",
    "coalesce(try_divide(sum_ab, sqrt(squares_a) * sqrt(squares_b)), -1D)",
    strength="try_divide(value * value, squares)",
    lone_score="sqrt({a} * {b})",
    norm="squares",
    geometry=Cosine(),
)
#: Cosine variant normalised by the square root of each rating sum. Favours high ratings and may
#: exceed 1.
COSINE_SQRT_SUM = SimilarityMeasure(
    "cosine_sqrt_sum",
    "coalesce(try_divide(sum_ab, sqrt(total_a) * sqrt(total_b)), -1D)",
    strength="try_divide(value * value, total)",
    lone_score="sqrt({a} * {b})",
    norm="total",
    geometry=Cosine(),
)
#: Intersection over union of the two key sets; rating values are ignored.
JACCARD = SimilarityMeasure(
    "jaccard",
    "n_common / (size_a + size_b - n_common)",
    strength="-size",
    lone_score="-1 / ({a} + {b} + 1)",
    norm="size",
    geometry=Jaccard(),
)

MEASURES = {
    measure.name: measure for measure in (PEARSON, COSINE, COSINE_SQRT_SUM, JACCARD)
}


def resolve_measure(measure: SimilarityMeasure | str) -> SimilarityMeasure:
    """Look up a built-in measure by name, or return a ``SimilarityMeasure`` unchanged."""
    if isinstance(measure, SimilarityMeasure):
        return measure
    if measure not in MEASURES:
        raise ValueError(f"unknown measure {measure!r}; choose from {sorted(MEASURES)}")
    return MEASURES[measure]


def build_entries(
    ratings: DataFrame, by: str, with_profiles: bool = False
) -> DataFrame:
    """Materialize ratings, or pairs without ratings, as input entries for ``compute_overlaps``."""
    entity_col, key_col = resolve_id_columns(by)
    columns = [f"{entity_col} AS entity", f"{key_col} AS key"]
    profile_exprs = ["count(*) AS size"]
    if "rating" in ratings.columns:
        columns.append("rating AS value")
        profile_exprs += ["sum(value) AS total", "sum(value * value) AS squares"]
    if not with_profiles:
        return select_materialized(materialize(ratings), *columns)
    entries = ratings.selectExpr(*columns)
    profiles = entries.groupBy("entity").agg(*map(F.expr, profile_exprs))
    return materialize(lookup_join(entries, profiles, "entity"))


def _rename_entity_columns(pairs: DataFrame, by: str) -> DataFrame:
    return pairs.withColumnsRenamed({"entity_a": f"{by}_a", "entity_b": f"{by}_b"})


def pearson_similarity(
    ratings: DataFrame,
    by: str,
    min_common: int = 1,
    target_ids: DataFrame | None = None,
) -> DataFrame:
    """Return ``<by>_a, <by>_b, n_common, mean_a, mean_b, similarity`` using Pearson correlation.

    The similarity is rounded to 9 decimals. Pairs with one common key always score 0, and a hot key
    produces quadratically many of them, so pass ``min_common=2`` unless they are needed.
    ``target_ids`` restricts both the result and the computation to pairs that include an id from
    its ``<by>_id`` column.
    """
    entries = build_entries(ratings, by)
    if target_ids is not None:
        entries = restrict_to_target_keys(
            entries, target_ids.selectExpr(f"{by}_id AS entity")
        )
    return _rename_entity_columns(compute_overlaps(entries, min_common), by).select(
        f"{by}_a",
        f"{by}_b",
        "n_common",
        F.expr("sum_a / n_common AS mean_a"),
        F.expr("sum_b / n_common AS mean_b"),
        round_half_up(PEARSON.score).alias("similarity"),
    )


def cosine_similarity(
    ratings: DataFrame,
    by: str,
    min_common: int = 1,
    min_similarity: float | None = None,
) -> DataFrame:
    """Return ``<by>_a, <by>_b, n_common, similarity, similarity_sqrt_sum`` (both cosine variants).

    Enumerating all pairs is quadratic in the row count of the most frequent key. With a positive
    ``min_similarity``, compared at 9 decimals, that key generates only the pairs that are returned.
    """
    entries = build_entries(ratings, by, with_profiles=True)
    if min_similarity is None:
        pairs = compute_overlaps(entries, min_common)
    else:
        require_positive(min_common=min_common, min_similarity=min_similarity)
        pairs = cosine_candidate_stats(entries, min_similarity).where(
            F.col("n_common") >= min_common
        )
        pairs = pairs.where(round_half_up(COSINE.score) >= min_similarity)
    return _rename_entity_columns(pairs, by).selectExpr(
        f"{by}_a",
        f"{by}_b",
        "n_common",
        f"least({COSINE.score}, 1D) AS similarity",
        f"{COSINE_SQRT_SUM.score} AS similarity_sqrt_sum",
    )


def jaccard_similarity(
    pairs: DataFrame, by: str, min_common: int = 1, min_similarity: float = 0.0
) -> DataFrame:
    """Return ``<by>_a, <by>_b, n_a, n_b, n_common, similarity`` for pairs meeting both thresholds.

    Jaccard similarity is bounded by the ratio of the two set sizes, so pairs whose sizes differ too
    much are pruned before their common keys are counted.
    """
    entries = build_entries(pairs.drop("rating"), by, with_profiles=True)
    size_filter = (
        f"least(size_a, size_b) / greatest(size_a, size_b) >= {float(min_similarity)}D"
    )
    hot_keys = HotKeys.of(entries)
    if min_similarity > 0 and (
        groups := HotKeyGroups.if_cheaper(entries, hot_keys, min_common - 1)
    ):
        pair_stats = _jaccard_by_hot_key_groups(groups, min_common, min_similarity)
    else:
        pair_stats = compute_overlaps(
            entries, min_common, where=size_filter, crowds=hot_keys
        )
    return (
        _rename_entity_columns(pair_stats, by)
        .selectExpr(
            f"{by}_a",
            f"{by}_b",
            "size_a AS n_a",
            "size_b AS n_b",
            "n_common",
            f"{JACCARD.score} AS similarity",
        )
        .where(F.col("similarity") >= min_similarity)
    )


def _jaccard_by_hot_key_groups(
    groups: HotKeyGroups, min_common: int, min_similarity: float
) -> DataFrame:
    """Return pairs that share a non-hot key, plus those that qualify on hot keys alone.

    Whether a pair qualifies on hot keys depends only on its two groups and set sizes, so
    non-qualifying pairs of that kind are never enumerated.
    """
    pair_key = ["entity_a", "entity_b"]
    profile_key = ["hot", "norm"]
    members = groups.members.where(F.size("hot") / F.col("size") >= min_similarity)
    members = members.withColumn("norm", F.col("size"))
    distinct_profiles = materialize(
        members.groupBy(*profile_key).agg(F.expr("min(entity) AS seeker"))
    )
    candidates = distinct_profiles.withColumnRenamed("seeker", "neighbor_id")
    index = ProfileIndex(candidates, Jaccard(min_common), len(groups.keys))
    matches = index.reaching(distinct_profiles, min_similarity - TIE_MARGIN)
    members = lookup_join(members, distinct_profiles, profile_key)
    for side, join_key in zip("ab", ("seeker", "neighbor_id")):
        side_members = members.selectExpr(
            f"seeker {join_key}", f"entity entity_{side}", f"size size_{side}"
        )
        matches = lookup_join(matches, side_members, join_key)
    n_common = F.expr("bigint(rint((size_a + size_b) * similarity / (1 + similarity)))")
    columns = [*pair_key, "size_a", "size_b", "n_common"]
    non_hot_pairs = groups.meeting_pairs
    hot_only_pairs = matches.where("entity_a < entity_b").join(
        non_hot_pairs, pair_key, "left_anti"
    )
    hot_only_pairs = hot_only_pairs.withColumn("n_common", n_common).select(*columns)
    return (
        non_hot_pairs.where(F.col("n_common") >= min_common)
        .select(*columns)
        .union(hot_only_pairs)
    )
