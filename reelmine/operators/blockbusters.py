"""Pair statistics for skewed data in which several hot keys share the same entities.

Excluding one key per entity, as ``overlap`` does, is not enough in this case: the self-join is
still quadratic on the second hot key. The hot keys are therefore removed from pair generation
entirely. Each entity stores its hot-key values in a short, dense vector (its *profile*), and
entities with identical profiles form a *group*. Only pairs that also share a non-hot key get a row.
All other pairs are processed inside tasks: by ``profile_search`` for top matches, and by
``group_pulls`` for aggregates over all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.kernels.profiles import Profiles, compute_pair_sums, row_by_row
from reelmine.operators.overlap import (
    HotKeys,
    attribute_columns,
    compute_overlaps,
    value_sum_expressions,
)
from reelmine.plans.joins import lookup_join
from reelmine.plans.scratch import materialize

# Hot keys beyond this limit are treated as regular keys, which is slower but still exact.
_MAX_HOT_KEYS = 128
# Approximate speedup per pair of matrix multiplication over a join.
_MATRIX_SPEEDUP = 16


class HotKeyGroups:
    """Entities grouped by their values on the hot keys. Create instances with ``if_cheaper``."""

    def __init__(
        self, entries: DataFrame, keys: list[int], profiles: DataFrame
    ) -> None:
        self._entries, self.keys = entries, keys
        self._sums = ["n_common", *value_sum_expressions(entries)]
        profiles = profiles.withColumn("hot", F.slice("hot", 1, len(keys)))
        profiles = profiles.where("array_max(hot) IS NOT NULL")
        groups = profiles.groupBy("hot").agg(F.expr("min(entity) AS group_id"))
        #: One row per entity with a hot key: its attributes, profile (``hot``) and ``group_id``.
        self.members = materialize(lookup_join(profiles, groups, "hot"))

    @classmethod
    def if_cheaper(
        cls, entries: DataFrame, key_stats: HotKeys, n_aside: int = 1
    ) -> HotKeyGroups | None:
        """Group by the most cost-effective number of hot keys, or return ``None`` if not cheaper.

        The alternative strategy excludes up to ``n_aside`` keys per entity. The choice compares the
        number of pairs each strategy would generate, and never affects results.
        """
        if key_stats.n_blockbusters <= n_aside:
            return None
        keys_by_frequency = key_stats.sizes.orderBy(F.desc("crowd"), F.desc("key"))
        top_keys = keys_by_frequency.take(min(key_stats.n_blockbusters, _MAX_HOT_KEYS))
        keys = [row.key for row in top_keys]
        value_sql = "double(value)" if value_sum_expressions(entries) else "1D"
        profiles = materialize(
            entries.where(F.col("key").isin(keys))
            .groupBy("entity", *attribute_columns(entries))
            .agg(
                F.expr(
                    f"map_from_entries(collect_list(struct(key, {value_sql}))) AS hot"
                )
            )
            .withColumn("hot", F.array(*(F.col("hot")[key] for key in keys)))
        )
        # For each prefix of hot keys, count the groups and the entities unable to exclude its last key.
        prefix_stats = sorted(
            profiles.selectExpr("hot", f"explode(sequence(1, {len(keys)})) AS n")
            .withColumn("hot", F.expr("slice(hot, 1, n)"))
            .groupBy("n")
            .agg(
                F.expr("approx_count_distinct(string(hot), 0.2D) AS n_groups"),
                F.expr(
                    f"count(if(size(array_compact(hot)) > {n_aside}, hot[n - 1], NULL)) n_kept"
                ),
            )
            .collect()
        )
        exclusion_cost = sum(prefix.n_kept**2 for prefix in prefix_stats)
        grouping_cost, n_hot = min(
            (
                n_groups**2 / _MATRIX_SPEEDUP
                + sum(row.crowd**2 for row in top_keys[n:]),
                n,
            )
            for n, n_groups, _ in prefix_stats
        )
        is_cheaper = exclusion_cost > max(grouping_cost, key_stats.n_entries)
        return cls(entries, keys[:n_hot], profiles) if is_cheaper else None

    @cached_property
    def meeting_pairs(self) -> DataFrame:
        """Pairs that share a non-hot key, in the format returned by ``compute_overlaps``.

        The statistics cover all keys. The hot keys' contribution is in columns prefixed ``hot_``.
        """
        pairs = compute_overlaps(
            materialize(self._entries.where(~F.col("key").isin(self.keys))), 1
        )
        sum_cols = self._sums
        empty_profile = F.array_repeat(F.lit(None).cast("double"), len(self.keys))
        hot_fields_ddl = ", ".join(f"hot_{name} double" for name in sum_cols)
        schema = f"{pairs.schema.toNullable().toDDL()}, {hot_fields_ddl}"
        for side in "ab":
            side_profiles = self.members.selectExpr(
                f"entity AS entity_{side}", f"hot AS hot_{side}"
            )
            pairs = lookup_join(pairs, side_profiles, f"entity_{side}", "left")
            pairs = pairs.withColumn(
                f"hot_{side}", F.coalesce(f"hot_{side}", empty_profile)
            )

        def add_hot_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                a = Profiles.of(batch, "hot_a")
                b = Profiles.of(batch, "hot_b")
                sums = compute_pair_sums(a, b, row_by_row)
                batch = batch.drop_columns(["hot_a", "hot_b"])
                for name in sum_cols:
                    batch = batch.append_column(f"hot_{name}", pa.array(sums[name]))
                yield batch

        return materialize(
            pairs.mapInArrow(add_hot_sums, schema)
            .withColumn("hot_n_common", F.expr("bigint(hot_n_common)"))
            .withColumns({name: F.expr(f"{name} + hot_{name}") for name in sum_cols})
        )

    def hot_part(self, pairs: DataFrame) -> DataFrame:
        """Replace the statistics in rows of ``meeting_pairs`` with their hot-key contribution."""
        return pairs.withColumns({name: F.col(f"hot_{name}") for name in self._sums})
