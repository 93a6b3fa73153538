"""Frequent itemset mining and association rules over long-format baskets.

Support is an absolute basket count. Itemsets are rows of ``items`` (a sorted array) and
``support``. MLlib's FP-growth is not used because it requires one row per basket and collects all
frequent items to the driver.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.arrays import format_id_list
from reelmine.kernels.itemsets import mine
from reelmine.operators.overlap import compute_overlaps, join_shared_keys
from reelmine.plans.joins import lookup_join, union_all
from reelmine.plans.ranking import top_n_per_group
from reelmine.plans.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_split,
    row_count,
)
from reelmine.settings import TASK_ROWS, get_parallelism, require_positive

logger = logging.getLogger(__name__)

# A task intersects its items pairwise, so its item count is capped as well as its row count.
_MAX_TASK_ITEMS = 1000
# Candidate sets up to this size are collected into arrays, so that duplicates are counted once.
_MAX_COLLECTED_ITEMS = 256


def frequent_items(baskets: DataFrame, support: int, strict: bool = False) -> DataFrame:
    """Return ``item, support`` for items in at least ``support`` baskets (more, if ``strict``)."""
    counts = baskets.groupBy("item").agg(F.expr("count(*) AS support"))
    return counts.where(F.col("support") >= (support + 1 if strict else support))


def _frequent_entries(
    baskets: DataFrame, support: int, strict: bool = False
) -> DataFrame:
    """Return the entries of frequent items, with items as entities and baskets as keys."""
    require_positive(support=support)
    filtered = lookup_join(baskets, frequent_items(baskets, support, strict), "item")
    return materialize(
        filtered.selectExpr("item AS entity", "basket AS key", "support AS size")
    )


def frequent_pairs(baskets: DataFrame, support: int) -> DataFrame:
    """Return the frequent itemsets of size two."""
    pairs = compute_overlaps(_frequent_entries(baskets, support), support)
    return pairs.selectExpr("array(entity_a, entity_b) AS items", "n_common AS support")


def frequent_itemsets(
    baskets: DataFrame, support: int, strict_singletons: bool = False
) -> DataFrame:
    """Return all itemsets, of any size, that occur in at least ``support`` baskets.

    With ``strict_singletons``, only items in more than ``support`` baskets are considered.

    Frequent pairs are counted with a join. Each larger itemset belongs to the *equivalence class*
    of its rarest item: that item's baskets, projected onto the items that form a frequent pair
    with it. The pair counts give each class's size in advance. A class that fits in a task is
    mined there; a larger one is split recursively, with its item appended to a shared ``prefix``.
    """
    entries = _frequent_entries(baskets, support, strict_singletons)
    singletons = entries.selectExpr(
        "array(entity) AS path", "size AS support"
    ).distinct()
    paths = singletons.union(_mine_extensions(entries, support))
    return paths.selectExpr("sort_array(path) AS items", "support")


def frequent_paths_by_chunk(baskets: DataFrame, support: int) -> DataFrame:
    """Return ``chunk, path, support`` for itemsets that are frequent within a ``chunk``.

    Chunks must be of similar size, with long IDs starting at 0. Each is mined as an equivalence
    class with its ID as the prefix, so it need not fit in a task. A path lists an itemset's items,
    rarest first.
    """
    item_key = ["chunk", "item"]
    counts, metrics = materialize_with_metrics(
        baskets.groupBy(*item_key)
        .agg(F.expr("count(*) AS size"))
        .where(F.col("size") >= support),
        n_chunks="coalesce(max(chunk) + 1, 1)",
        n_entries="coalesce(sum(size), 0)",
    )
    entries = lookup_join(baskets, counts, item_key).selectExpr(
        "array(chunk) AS prefix", "item AS entity", "basket AS key", "size"
    )
    avg_items = metrics.n_rows / metrics.n_chunks
    avg_entries = metrics.n_entries / metrics.n_chunks
    if avg_items <= _MAX_TASK_ITEMS and avg_entries <= TASK_ROWS.of(baskets):
        extensions = _mine_classes(entries, support)
    else:
        logger.info(
            "dividing %d chunks that are too large for a task", metrics.n_chunks
        )
        extensions = _mine_extensions(materialize(entries), support)
    paths = extensions.union(counts.selectExpr("array(chunk, item)", "size"))
    return paths.selectExpr(
        "path[0] AS chunk", "slice(path, 2, size(path)) AS path", "support"
    )


def _mine_extensions(entries: DataFrame, support: int) -> DataFrame:
    """Return ``path, support`` for frequent extensions of ``prefix`` by two or more entities."""
    scope, prefix, results = ["prefix"], "prefix", []
    if "prefix" not in entries.columns:
        scope, prefix = [], "CAST(array() AS ARRAY<LONG>)"
    while True:
        pairs = materialize(
            compute_overlaps(entries, support, scope).selectExpr(
                *scope,
                "if(size_a <= size_b, entity_a, entity_b) AS rare",
                "if(size_a <= size_b, entity_b, entity_a) AS other",
                "n_common AS support",
            )
        )
        results.append(
            pairs.selectExpr(f"{prefix} || array(rare, other) AS path", "support")
        )
        small, large = materialize_split(
            pairs.groupBy("rare", *scope)
            .agg(F.expr("count(*) AS n_items"), F.expr("sum(support) AS n_entries"))
            .where("n_items >= 2"),
            f"n_entries <= {TASK_ROWS.of(entries)} AND n_items <= {_MAX_TASK_ITEMS}",
        )
        if row_count(small):
            results.append(
                _mine_classes(
                    _project_entries(entries, pairs, small, scope, prefix), support
                )
            )
        if not row_count(large):
            return union_all(results)
        logger.info(
            "dividing %d classes that are too large for a task", row_count(large)
        )
        entries = materialize(_project_entries(entries, pairs, large, scope, prefix))
        scope, prefix = ["prefix"], "prefix"


def _project_entries(
    entries: DataFrame,
    pairs: DataFrame,
    classes: DataFrame,
    scope: list[str],
    prefix: str,
) -> DataFrame:
    """Project entries onto the given equivalence classes, extending the prefix of each."""
    class_pairs = lookup_join(pairs, classes, ["rare", *scope], "left_semi")
    return join_shared_keys(class_pairs, entries, scope).selectExpr(
        f"{prefix} || array(rare) AS prefix",
        "other AS entity",
        "key",
        "support AS size",
    )


def _mine_classes(entries: DataFrame, support: int) -> DataFrame:
    def mine_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        yield from mine(table, support, table["prefix"][0].as_py(), min_added=2)

    return (
        entries.selectExpr("prefix", "entity AS item", "key AS basket")
        .repartition(get_parallelism(entries), "prefix")
        .groupBy("prefix")
        .applyInArrow(mine_class, "path array<long>, support long")
    )


def itemset_support(baskets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``set_id, set_size, support`` for candidate sets given as ``set_id, item`` rows.

    Null and duplicate items are ignored. A set that occurs in no basket has support 0.
    """
    baskets = materialize(baskets)
    members = candidates.select("set_id", "item").dropna().distinct()
    item_counts = frequent_items(baskets, 1).withColumnRenamed("support", "n_baskets")
    members = materialize(
        lookup_join(members, item_counts, "item", "left").fillna({"n_baskets": 0})
    )
    sizes = members.groupBy("set_id").agg(F.expr("int(count(*)) AS set_size"))
    itemsets = materialize(
        top_n_per_group(
            members, ["set_id"], ["n_baskets", "item"], _MAX_COLLECTED_ITEMS
        )
        .groupBy("set_id")
        .agg(
            F.expr("sort_array(collect_list(struct(rank, item))).item AS rarest"),
            F.expr("min(n_baskets) AS n_rare"),
        )
        .join(sizes, "set_id")
        .withColumn(
            "longer_set", F.expr(f"if(set_size > {_MAX_COLLECTED_ITEMS}, set_id, 0)")
        )
    )
    dedup_key = ["rarest", "set_size", "longer_set"]
    distinct_sets = materialize(
        itemsets.groupBy(*dedup_key, "n_rare").agg(F.min("set_id").alias("set_id"))
    )
    supports = distinct_sets.join(
        _count_supporting_baskets(baskets, distinct_sets, members), "set_id"
    )
    return lookup_join(
        itemsets, supports.select(*dedup_key, "support"), dedup_key, "left"
    ).selectExpr("set_id", "set_size", "coalesce(support, 0) AS support")


def _count_supporting_baskets(
    baskets: DataFrame, itemsets: DataFrame, members: DataFrame
) -> DataFrame:
    """Count each itemset's support, checking only baskets that contain its two rarest items."""
    entries = baskets.selectExpr("item AS entity", "basket AS key")
    pair_key = ["rare", "other"]
    itemsets = itemsets.selectExpr(
        "set_id", "set_size", "n_rare", "rarest[0] AS rare", "get(rarest, 1) AS other"
    )
    pair_baskets = materialize(
        join_shared_keys(itemsets.select(*pair_key).dropna().distinct(), entries)
    )
    pair_support = pair_baskets.groupBy(*pair_key).agg(F.expr("count(*) AS support"))
    remaining_items = lookup_join(members, itemsets, "set_id").where(
        "item != rare AND item != other"
    )
    supporting_baskets = (
        lookup_join(
            remaining_items, pair_baskets.withColumnRenamed("key", "basket"), pair_key
        )
        .join(baskets, ["item", "basket"], "left_semi")
        .groupBy("set_id", "set_size", "basket")
        .agg(F.expr("count(*) AS n_held"))
        .where("n_held = set_size - 2")
    )
    return union_all(
        [
            itemsets.where("set_size = 1").selectExpr("set_id", "n_rare AS support"),
            lookup_join(itemsets.where("set_size = 2"), pair_support, pair_key).select(
                "set_id", "support"
            ),
            supporting_baskets.groupBy("set_id").agg(F.expr("count(*) AS support")),
        ]
    )


def sampled_itemsets(
    entries: DataFrame, share: float, margin: float = 0.005, risk: float = 1e-6
) -> DataFrame:
    """Return ``items, share`` for itemsets with relative support >= ``share`` (Toivonen 1996).

    ``entries`` are ``basket, item`` rows and may contain duplicates. A sample of whole baskets is
    mined at a threshold lowered by ``margin``, and the resulting candidates are counted over all
    baskets, so every reported share is exact. The sample is sized by Hoeffding's bound so that a
    frequent itemset is missed with probability at most ``risk``. The time to mine the sample is
    independent of the input size.
    """
    require_positive(share=share, margin=margin, risk=risk)
    baskets = materialize(entries.select("basket", "item").distinct())
    margin = min(margin, share / 2)
    n_baskets = _count_baskets(baskets)
    support = _absolute_support(share, n_baskets)
    fraction = math.log(1 / risk) / (2 * margin**2) / n_baskets
    if fraction >= 1:
        frequent = frequent_itemsets(baskets, support)
    else:
        uniform_hash = "shiftrightunsigned(xxhash64(basket, 'sample'), 11) / pow(2, 53)"
        sample = materialize(baskets.where(f"{uniform_hash} < {fraction}"))
        sample_itemsets = frequent_itemsets(
            sample, _absolute_support(share - margin, _count_baskets(sample))
        )
        candidates = materialize(
            sample_itemsets.selectExpr(
                "items", "monotonically_increasing_id() AS set_id"
            )
        )
        supports = itemset_support(
            baskets, candidates.selectExpr("set_id", "explode(items) AS item")
        )
        frequent = candidates.join(supports, "set_id").where(
            F.col("support") >= support
        )
    return frequent.selectExpr("items", f"support / {n_baskets} AS share")


def _count_baskets(baskets: DataFrame) -> int:
    return max(1, baskets.select("basket").distinct().count())


def _absolute_support(share: float, n_baskets: int) -> int:
    return max(1, math.ceil(round(share * n_baskets, 6)))


def _leave_one_out_subsets(itemsets: DataFrame) -> DataFrame:
    """Explode itemsets of two or more items by ``item``, with the remaining items as ``rest``."""
    exploded = itemsets.where("size(items) >= 2").selectExpr(
        "*", "explode(items) AS item"
    )
    return exploded.selectExpr("item", "array_remove(items, item) AS rest", "support")


def maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return itemsets with no frequent superset. The input must contain all frequent itemsets."""
    itemsets = materialize(itemsets)
    non_maximal = (
        _leave_one_out_subsets(itemsets).selectExpr("rest AS items").distinct()
    )
    return itemsets.join(non_maximal, "items", "left_anti")


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return itemsets with no superset of equal support, given all frequent itemsets.

    This is lossless: a frequent itemset's support is the maximum support of its closed supersets.
    """
    itemsets = materialize(itemsets)
    non_closed = (
        _leave_one_out_subsets(itemsets)
        .selectExpr("rest AS items", "support")
        .distinct()
    )
    return itemsets.join(non_closed, ["items", "support"], "left_anti")


def association_rules(
    itemsets: DataFrame, n_baskets: int, min_confidence: float
) -> DataFrame:
    """Return single-consequent rules as ``antecedent, consequent, support, confidence, lift``."""
    itemsets = materialize(itemsets)
    antecedents = itemsets.selectExpr("items AS rest", "support AS n_rest")
    consequents = itemsets.where("size(items) = 1").selectExpr(
        "items[0] item", "support n_item"
    )
    confident_rules = (
        lookup_join(_leave_one_out_subsets(itemsets), antecedents, "rest")
        .withColumn("confidence", F.expr("support / n_rest"))
        .where(F.col("confidence") >= min_confidence)
    )
    return lookup_join(confident_rules, consequents, "item").selectExpr(
        "rest AS antecedent",
        "item AS consequent",
        "support",
        "confidence",
        f"confidence / (n_item / {max(n_baskets, 1)}) AS lift",
    )


def apply_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``basket, item, n_rules, confidence`` for items that ``association_rules`` recommend.

    A rule applies to a basket that contains its entire antecedent but not its consequent. Each
    distinct antecedent is matched once, and only against baskets that contain its rarest item.
    """
    baskets = materialize(baskets)
    rules = materialize(rules)
    antecedent_items = (
        rules.select("antecedent")
        .distinct()
        .withColumn("item", F.explode("antecedent"))
    )
    rarest_items = (
        lookup_join(antecedent_items, frequent_items(baskets, 1), "item")
        .groupBy("antecedent")
        .agg(F.expr("min(struct(support, item)).item AS item"))
    )
    candidates = lookup_join(rarest_items, baskets, "item")
    multi_item_matches = (
        candidates.selectExpr(
            "antecedent", "basket", "explode(array_remove(antecedent, item)) item"
        )
        .join(baskets, ["basket", "item"], "left_semi")
        .groupBy("antecedent", "basket")
        .count()
        .where("count = size(antecedent) - 1")
    )
    matches = (
        candidates.where("size(antecedent) = 1")
        .drop("item")
        .union(multi_item_matches.drop("count"))
    )
    return (
        lookup_join(matches, rules, "antecedent")
        .groupBy("basket", F.col("consequent").alias("item"))
        .agg(F.expr("count(*) AS n_rules"), F.expr("max(confidence) AS confidence"))
        .join(baskets, ["basket", "item"], "left_anti")
    )


def flatten_itemsets(itemsets: DataFrame, output_column: str) -> DataFrame:
    """Replace ``items`` with a comma-separated list in ``output_column`` and add ``set_size``."""
    metric_columns = [column for column in itemsets.columns if column != "items"]
    return itemsets.select(
        format_id_list("items").alias(output_column),
        F.size("items").alias("set_size"),
        *metric_columns,
    )
