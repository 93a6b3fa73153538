"""Exact overlap join for entities that share keys, such as users with movies in common.

Similarities, the co-rating graph and frequent pairs all build on this module. The input is a
materialized table of *entries*: unique ``entity, key`` rows with an optional numeric ``value``.
The ``scope`` columns partition it into independent problems. Any other column is an entity
attribute and appears twice in the output, suffixed ``_a`` and ``_b``. If there is a boolean
attribute ``wanted``, only pairs with at least one such target entity are returned.

A plain self-join on the key is quadratic in the size of a hot key, such as a very popular movie.
Instead, keys are ordered by frequency and each entity *excludes* its few hottest keys from the join
(prefix filtering; Chaudhuri, Ganti and Kaushik 2006). Two entities that share more keys than they
exclude must still *co-occur* on a key that both retained. The excluded keys are then looked up per
candidate pair, so every key counts in the result but the hottest ones generate no candidates.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.plans.joins import lookup_join, tiled_self_join, union_all
from reelmine.plans.ranking import top_n_per_group
from reelmine.plans.scratch import materialize, materialize_with_metrics, row_count
from reelmine.plans.shuffles import should_pack_shuffle, aggregate_by_key
from reelmine.settings import HOT_KEY_ROWS, SHUFFLE_ROWS, require_positive

# Each entity excludes up to ``HotKeys.n_blockbusters`` keys, clamped to these bounds and kept below
# the minimum overlap. Each excluded key costs one more lookup per pair.
_MIN_SET_ASIDE, _MAX_SET_ASIDE = 2, 12

# Co-occurrences are counted up front if this many per entry would be too many for one task.
_COOCCURRENCES_PER_ENTRY = 10

# The contribution of one shared key to each of a pair's sums.
_VALUE_SUMS = {
    "sum_a": "value_a",
    "sum_b": "value_b",
    "sum_aa": "value_a * value_a",
    "sum_bb": "value_b * value_b",
    "sum_ab": "value_a * value_b",
}
# Sums that equal the product of two others, as long as a pair has only one co-occurrence.
_PRODUCT_FACTORS = {
    f"sum_{a}{b}": (f"sum_{a}", f"sum_{b}") for a, b in ("aa", "bb", "ab")
}

# An entity is a heavy hitter if its entries reach _HEAVY_SHARE of a task's rows, which corresponds
# to about _HEAVY_SAMPLE_ENTRIES sampled entries. Beyond the top _MAX_HEAVY, no entity has a large
# enough share of all entries to cause skew.
_HEAVY_SHARE = 1 / 1000
_HEAVY_SAMPLE_ENTRIES = 20
_MAX_HEAVY = 2048


def compute_overlaps(
    entries: DataFrame,
    min_common: int,
    scope: Sequence[str] = (),
    where: str = "true",
    crowds: HotKeys | None = None,
) -> DataFrame:
    """Return every pair ``entity_a < entity_b`` with at least ``min_common`` keys in common.

    ``n_common`` counts the shared keys. If entries have a ``value``, then ``sum_a, sum_b, sum_aa,
    sum_bb, sum_ab`` sum the two values and their products over those keys. ``where`` is a
    predicate on the two entities' attributes that filters pairs before the shuffle.
    """
    require_positive(min_common=min_common)
    crowds = crowds or HotKeys.of(entries, scope)
    if min_common > 1 and crowds.are_costly:
        n_aside = min(
            max(crowds.n_blockbusters, _MIN_SET_ASIDE), _MAX_SET_ASIDE, min_common - 1
        )
        return PrefixFilterSearch(entries, n_aside, scope, crowds).pairs(
            min_common, where
        )
    # Skip prefix filtering: either every co-occurrence is in the result, or hot keys add too few
    # pairs to matter.
    key_sizes = crowds.sizes.withColumnRenamed("crowd", "group_size")
    cooccurrences = _join_cooccurrences(entries, scope, key_sizes).where(where)
    n_cooccurrences = (
        _count_cooccurrences(entries)
        if _needs_shuffle_planning(entries, scope, crowds)
        else 0
    )
    return _sum_by_pair(cooccurrences, n_cooccurrences, entries, scope).where(
        f"n_common >= {min_common}"
    )


def restrict_to_target_keys(entries: DataFrame, targets: DataFrame) -> DataFrame:
    """Filter entries to the keys of the target entities, and flag the targets as ``wanted``.

    Statistics stay exact for pairs that include a target, since no other key contributes to them.
    """
    flagged = lookup_join(
        entries, targets.distinct().selectExpr("*", "true AS wanted"), "entity", "left"
    )
    flagged = flagged.withColumn("wanted", F.expr("wanted IS NOT NULL"))
    target_keys = flagged.where("wanted").select("key").distinct()
    return materialize(lookup_join(flagged, target_keys, "key", "left_semi"))


class HotKeys(NamedTuple):
    """Statistics on the hot keys of an entries table."""

    #: Columns: ``key``, the scope columns, and ``crowd`` (the key's entry count).
    sizes: DataFrame
    #: Whether the hot keys together would generate more pairs than there are entries.
    are_costly: bool
    #: The number of hot keys that would each generate more pairs than there are entries.
    n_blockbusters: int
    n_entries: int

    @classmethod
    def of(cls, entries: DataFrame, scope: Sequence[str] = ()) -> HotKeys:
        """Detect hot keys by counting the entries per key."""
        n_pairs_expr = "crowd / 2 * (crowd - 1)"
        n_entries = row_count(entries)
        sizes, metrics = materialize_with_metrics(
            entries.groupBy("key", *scope)
            .agg(F.expr("count(*) AS crowd"))
            .where(f"crowd > {HOT_KEY_ROWS.of(entries)}"),
            are_costly=f"coalesce(sum({n_pairs_expr}), 0) > {n_entries}",
            n_blockbusters=f"count_if({n_pairs_expr} > {n_entries})",
        )
        return cls(sizes, metrics.are_costly, metrics.n_blockbusters, n_entries)


def _join_cooccurrences(
    entries: DataFrame, scope: Sequence[str], key_sizes: DataFrame
) -> DataFrame:
    target_column = "wanted" if "wanted" in entries.columns else None
    return tiled_self_join(entries, ["key", *scope], "entity", key_sizes, target_column)


def _needs_shuffle_planning(
    entries: DataFrame, scope: Sequence[str], crowds: HotKeys
) -> bool:
    """Return whether the entries are unscoped and large enough to need shuffle planning."""
    return not scope and _COOCCURRENCES_PER_ENTRY * crowds.n_entries > SHUFFLE_ROWS.of(
        entries
    )


def _count_cooccurrences(entries: DataFrame, excluded: DataFrame | None = None) -> int:
    """Count the co-occurrences of two entities on a key, ignoring ``excluded`` entries."""
    target_expr = "wanted" if "wanted" in entries.columns else "true AS wanted"
    signed_counts = entries.selectExpr("key", target_expr, "1 AS n")
    if excluded is not None:
        signed_counts = signed_counts.union(
            excluded.selectExpr("key", target_expr, "-1")
        )
    sizes = signed_counts.groupBy("key").agg(
        F.expr("sum(n) n"), F.expr("sum(n * int(wanted)) n_wanted")
    )
    return round(
        sizes.selectExpr("nvl(sum(n_wanted * (n - (n_wanted + 1) / 2)), 0)").first()[0]
    )


def value_sum_expressions(entries: DataFrame) -> dict[str, str]:
    """Map each sum column to its per-key SQL expression. Empty if entries have no ``value``."""
    return _VALUE_SUMS if "value" in entries.columns else {}


def attribute_columns(entries: DataFrame, scope: Sequence[str] = ()) -> list[str]:
    """Return the names of the entity attribute columns."""
    return [
        name
        for name in entries.columns
        if name not in ("entity", "key", "value", *scope)
    ]


def _sum_by_pair(
    cooccurrences: DataFrame,
    n_cooccurrences: int,
    entries: DataFrame,
    scope: Sequence[str],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    attributes = [
        f"{name}_{side}" for name in attribute_columns(entries, scope) for side in "ab"
    ]
    pair_key = [*scope, "entity_a", "entity_b"]
    passthrough = [*attributes, *extra_columns]
    sums = {"n_common": "bigint(key IS NOT NULL)"} | value_sum_expressions(entries)
    terms = cooccurrences.selectExpr(
        *pair_key, *(f"{term} AS {name}" for name, term in sums.items()), *passthrough
    )
    aggregations = dict.fromkeys(sums, "sum") | dict.fromkeys(passthrough, "max")
    partition_key = (
        _pair_partition_key(entries)
        if should_pack_shuffle(terms, n_cooccurrences)
        else None
    )
    return aggregate_by_key(
        terms,
        n_cooccurrences,
        pair_key,
        partition_key,
        _PRODUCT_FACTORS,
        **aggregations,
    )


def _pair_partition_key(entries: DataFrame) -> Column:
    """Return a hash of ``entity_a``, salted with ``entity_b`` for heavy hitters to avoid skew."""
    stride = max(
        1, int(_HEAVY_SHARE * SHUFFLE_ROWS.of(entries) / _HEAVY_SAMPLE_ENTRIES)
    )
    sample_counts = (
        entries.where(f"pmod(xxhash64(entity, key), {stride}) = 0")
        .groupBy("entity")
        .count()
    )
    heavy_hitters = sample_counts.where(f"count >= {_HEAVY_SAMPLE_ENTRIES}").orderBy(
        F.desc("count")
    )
    is_heavy = F.col("entity_a").isin(
        [row.entity for row in heavy_hitters.take(_MAX_HEAVY)]
    )
    return F.xxhash64("entity_a", F.when(is_heavy, F.col("entity_b")))


def _signature_bit(key: str) -> str:
    return f"shiftleft(1L, pmod(hash({key}), 64))"


class PrefixFilterSearch:
    """A pair search in which each entity excludes up to ``n_aside`` hot keys from the self-join.

    The excluded keys are stored in numbered slot columns, hottest first:
    ``key1, value1, key2, ...``.
    """

    def __init__(
        self,
        entries: DataFrame,
        n_aside: int = 1,
        scope: Sequence[str] = (),
        crowds: HotKeys | None = None,
    ) -> None:
        self._entries, self._scope = entries, list(scope)
        self._slots = range(1, n_aside + 1)
        self._held = [name for name in ("key", "value") if name in entries.columns]
        crowds = crowds or HotKeys.of(entries, scope)
        self._is_large = _needs_shuffle_planning(entries, scope, crowds)
        #: The entries of hot keys, with each key's entry count as ``crowd``.
        self.crowded = materialize(lookup_join(entries, crowds.sizes, ["key", *scope]))
        frequency_order = [F.desc("crowd"), F.desc("key")]
        self._aside = top_n_per_group(
            self.crowded, ["entity", *scope], frequency_order, n_aside, "slot"
        )

    def pairs(
        self,
        min_common: int = 1,
        where: str = "true",
        extra_pairs: DataFrame | None = None,
    ) -> DataFrame:
        """Return exact statistics, as in ``compute_overlaps``, for the candidate pairs.

        Candidates either co-occur on a retained key or are listed in ``extra_pairs``, whose
        ``entity_a < entity_b`` rows must share a hot key and may contain duplicates.
        """
        candidates = self._meetings()
        n_candidates = (
            _count_cooccurrences(self._entries, self._aside) if self._is_large else 0
        )
        if extra_pairs is not None:
            if self._is_large:
                extra_pairs = materialize(extra_pairs)
                n_candidates += row_count(extra_pairs)
            candidates = candidates.unionByName(
                self._with_slots(extra_pairs), allowMissingColumns=True
            )

        # The lead entity is the one whose slots extend further down the frequency order: every
        # shared key that the self-join missed is among its excluded keys.
        last_key = f"key{self._slots[-1]}"
        a_leads = f"reach_a = 0 OR reach_a < reach_b OR reach_a = reach_b AND {last_key}_a < {last_key}_b"
        probe_columns = [f"{name}{slot}" for slot in self._slots for name in self._held]
        candidates = (
            candidates.where(where)
            .selectExpr("*", f"coalesce({a_leads}, reach_a IS NULL) AS a_leads")
            .selectExpr(
                "*",
                *(
                    f"if(a_leads, {name}_a, {name}_b) AS {name}"
                    for name in probe_columns
                ),
            )
        )
        n_probes = " + ".join(f"int(key{slot} IS NOT NULL)" for slot in self._slots)
        extra_columns = ["a_leads", *probe_columns]
        if should_pack_shuffle(candidates, n_candidates):
            pairs = self._sum_with_slots(candidates, n_candidates, extra_columns)
            resolved = [pairs.where(f"{n_probes} = 0")]
            pairs = pairs.where(f"{n_probes} > 0")
        else:
            resolved = []
            pairs = _sum_by_pair(
                candidates, 0, self._entries, self._scope, extra_columns
            )
        pairs = pairs.where(f"n_common + {n_probes} >= {min_common}")
        for slot in self._slots:
            pairs = self._probe(pairs, slot)
        return (
            union_all([pairs, *resolved])
            .drop(*extra_columns)
            .where(f"n_common >= {min_common}")
        )

    def _sum_with_slots(
        self, candidates: DataFrame, n_candidates: int, extra_columns: list[str]
    ) -> DataFrame:
        """Aggregate by pair, and null out the lead entity's slots that need no lookup.

        No lookup is needed if the other entity also has the key in a slot, or if its signature
        rules the key out.
        """

        def other_side(name: str) -> str:
            return f"if(a_leads, {name}_b, {name}_a)"

        def slot_match_expr(slot: int) -> str:
            cases = (
                f"WHEN {other_side(f'key{other_slot}')} THEN {other_side(f'{self._held[-1]}{other_slot}')}"
                for other_slot in self._slots
            )
            return f"CASE key{slot} {' '.join(cases)} END AS found{slot}"

        def unresolved_key(slot: int) -> Column:
            might_contain = (
                f"{other_side('signature')} & {_signature_bit(f'key{slot}')} != 0"
            )
            return F.expr(
                f"if(found{slot} IS NULL AND {might_contain}, key{slot}, NULL)"
            )

        with_matches = candidates.selectExpr(
            "*", *map(slot_match_expr, self._slots)
        ).withColumns({f"key{slot}": unresolved_key(slot) for slot in self._slots})
        extra_columns = [*extra_columns, *(f"found{slot}" for slot in self._slots)]
        pairs = _sum_by_pair(
            with_matches, n_candidates, self._entries, self._scope, extra_columns
        )
        for slot in self._slots:
            pairs = self._count_found(
                pairs.withColumnRenamed(f"found{slot}", "found"), slot
            )
        return pairs

    def _slot_table(self, *attributes: str) -> DataFrame:
        """Pivot each entity's excluded keys into slot columns.

        ``reach`` is the entry count of the key in the last slot, or 0 if that slot is empty. In a
        large search, ``signature`` is a 64-bit Bloom filter of the entity's hot keys.
        """
        hot_entries, signature_aggs = self._aside, []
        if self._is_large:
            hot_entries = hot_entries.unionByName(
                self.crowded, allowMissingColumns=True
            )
            signature_aggs = [F.expr(f"bit_or({_signature_bit('key')}) AS signature")]
        return hot_entries.groupBy("entity", *self._scope, *attributes).agg(
            *signature_aggs,
            F.expr(f"max(if(slot = {self._slots[-1]}, crowd, 0)) AS reach"),
            *(
                F.expr(f"max(if(slot = {slot}, {name}, NULL)) AS {name}{slot}")
                for slot in self._slots
                for name in self._held
            ),
        )

    def _meetings(self) -> DataFrame:
        key_columns = ["key", *self._scope]
        is_retained = " AND ".join(f"NOT key <=> key{slot}" for slot in self._slots)
        with_slots = lookup_join(
            self._entries, self._slot_table(), ["entity", *self._scope], "left"
        )
        key_sizes = (
            self.crowded.selectExpr(*key_columns, "1 AS n")
            .union(self._aside.selectExpr(*key_columns, "-1"))
            .groupBy(*key_columns)
            .agg(F.expr("sum(n) AS group_size"))
        )
        return _join_cooccurrences(
            with_slots.where(is_retained), self._scope, key_sizes
        )

    def _with_slots(self, pairs: DataFrame) -> DataFrame:
        slots = self._slot_table(*attribute_columns(self._entries, self._scope))
        entity_columns = [name for name in slots.columns if name not in self._scope]
        for side in "ab":
            side_slots = slots.withColumnsRenamed(
                {name: f"{name}_{side}" for name in entity_columns}
            )
            pairs = lookup_join(pairs, side_slots, [f"entity_{side}", *self._scope])
        return (
            pairs.where("wanted_a OR wanted_b") if "wanted" in entity_columns else pairs
        )

    def _probe(self, pairs: DataFrame, slot: int) -> DataFrame:
        """Look up the lead entity's key in ``slot`` for the other entity, and count any match."""
        lookup = self.crowded.selectExpr(
            *self._scope,
            "entity AS other",
            f"key AS key{slot}",
            f"{self._held[-1]} AS found",
        )
        probed = lookup_join(
            pairs.selectExpr("*", "if(a_leads, entity_b, entity_a) AS other"),
            lookup,
            ["other", f"key{slot}", *self._scope],
            "left",
        )
        return self._count_found(probed.drop("other"), slot)

    def _count_found(self, probed: DataFrame, slot: int) -> DataFrame:
        """Add the lead entity's key in ``slot`` to the sums of pairs with a non-null ``found``."""
        sums = value_sum_expressions(self._entries)
        columns = probed.drop("found").columns
        if sums:
            probed = probed.selectExpr(
                "*",
                f"if(a_leads, value{slot}, found) AS value_a",
                f"if(a_leads, found, value{slot}) AS value_b",
            )
        terms = {"n_common": "1"} | sums
        return probed.selectExpr(
            *(name for name in columns if name not in terms),
            *(
                f"nvl({name}, 0) + nvl2(found, {term}, 0) AS {name}"
                for name, term in terms.items()
            ),
        )


def orient_pairs_by_size(
    pairs: DataFrame, entries: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add each pair's entities as ``rare`` (the one with fewer entries) and ``other``.

    Pairs in which either entity has no entries are dropped.
    """
    sizes = entries.groupBy(*scope, "entity").count()
    with_sizes = pairs
    for side in "ab":
        side_sizes = sizes.toDF(*scope, f"entity_{side}", f"_size_{side}")
        with_sizes = lookup_join(with_sizes, side_sizes, [f"entity_{side}", *scope])
    return with_sizes.selectExpr(
        *pairs.columns,
        "if(_size_a <= _size_b, entity_a, entity_b) AS rare",
        "if(_size_a <= _size_b, entity_b, entity_a) AS other",
    )


def join_shared_keys(
    pairs: DataFrame, entries: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Expand each ``rare, other`` pair to one row per ``key`` that both entities share.

    Only the keys of ``rare`` are expanded. Those of ``other``, which may be far more numerous, are
    only checked with a semi join.
    """
    rare_keys = entries.selectExpr(*scope, "entity AS rare", "key")
    other_keys = entries.selectExpr(*scope, "entity AS other", "key")
    candidates = lookup_join(pairs, rare_keys, ["rare", *scope])
    return lookup_join(candidates, other_keys, ["other", "key", *scope], "left_semi")
