"""Check frequent itemset mining against brute-force subset counts."""

import random
from collections import defaultdict
from fractions import Fraction

import pyarrow as pa
import pytest

from reelmine.kernels import itemsets as kernel
from reelmine.operators import itemsets
from reelmine.operators.baskets import prune_baskets
from reelmine.operators.partitioned_mining import (
    candidate_itemsets,
    partitioned_itemsets,
)
from tests import brute_force
from tests.helpers import assert_rows, configured, rows

FIVE_BASKETS = [{1, 2, 3}, {1, 2, 3}, {1, 2, 4}, {1, 3, 4}, {2, 5}]


def _make_random_baskets(count):
    """Generate baskets with a hot item and a frequent 5-itemset, plus one basket of all items."""
    rng = random.Random(5)
    items = [2**50, 0, -4, *range(1, 10)]
    baskets = [
        {item for item in items if rng.random() < (0.8 if item == 0 else 0.2)}
        for _ in range(count)
    ]
    return [
        set(items),
        *(b | set(items[:5]) if rng.random() < 0.3 else b for b in baskets),
    ]


def _make_baskets_df(spark, baskets, id_col="basket"):
    entries = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(entries, f"{id_col} long, item long")


def _assert_itemsets(actual, expected):
    assert_rows(actual, [(list(items), support) for items, support in expected.items()])


def test_strict_singletons_excludes_item_at_threshold_and_its_supersets(spark):
    baskets = _make_baskets_df(spark, FIVE_BASKETS)
    default_rows = rows(itemsets.frequent_itemsets(baskets, 2))
    strict_rows = rows(itemsets.frequent_itemsets(baskets, 2, strict_singletons=True))
    assert len(default_rows) == 9
    assert [row for row in default_rows if row not in strict_rows] == [
        ([1, 4], 2),
        ([4], 2),
    ]


def test_finds_frequent_itemsets_of_every_size(spark, any_limits):
    baskets = _make_random_baskets(50)
    expected = brute_force.frequent_itemsets(baskets, 5)
    assert max(map(len, expected)) >= 6
    _assert_itemsets(
        itemsets.frequent_itemsets(_make_baskets_df(spark, baskets), 5), expected
    )


@pytest.mark.parametrize("support, chunks", [(20, 2), (20, 6), (4, 6)])
def test_partitioned_mining_is_independent_of_chunk_count(spark, support, chunks):
    baskets = _make_random_baskets(150)
    actual = partitioned_itemsets(_make_baskets_df(spark, baskets), support, chunks)
    _assert_itemsets(actual, brute_force.frequent_itemsets(baskets, support))


def test_candidates_are_independent_of_shuffle_partitions(spark, caplog):
    baskets = _make_baskets_df(spark, _make_random_baskets(150))
    for n_partitions in (4, 200):
        with configured(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            with caplog.at_level("INFO", "reelmine"):
                partitioned_itemsets(baskets, 20)
    first_run_stats, second_run_stats = (
        log.args for log in caplog.records if "nominate" in log.msg
    )
    assert first_run_stats == second_run_stats


def test_both_passes_run_on_thousands_of_frequent_items(spark, caplog):
    rng = random.Random(1)
    patterns = [range(4 * i, 4 * i + 4) for i in range(1_400) for _ in range(14)]
    baskets = [
        [item for item in (-1, *pattern) if rng.random() < 0.8] for pattern in patterns
    ]
    expected = brute_force.frequent_itemsets(baskets, 8)
    assert sum(len(items) == 1 for items in expected) > 5_000
    with caplog.at_level("INFO", "reelmine"):
        _assert_itemsets(
            partitioned_itemsets(_make_baskets_df(spark, baskets), 8), expected
        )
    [(n_chunks, n_candidates, n_recounted)] = (
        r.args for r in caplog.records if "nominate" in r.msg
    )
    assert n_chunks == 2 and n_candidates > len(expected) and n_recounted > 5_000


@pytest.mark.parametrize(
    "n_baskets, support, chunks", [(61, 9, 2), (50, 10, 3), (3, 2, 7)]
)
def test_candidates_use_per_chunk_support_threshold(
    spark, any_limits, n_baskets, support, chunks
):
    baskets = [basket for basket in _make_random_baskets(n_baskets) if basket]
    candidates = {}
    for chunk in filter(None, (baskets[offset::chunks] for offset in range(chunks))):
        local_min_support = Fraction(9 * support * len(chunk), 10 * len(baskets))
        for items, n in brute_force.frequent_itemsets(chunk, local_min_support).items():
            candidates.setdefault(items, []).append(n)
    counts = brute_force.frequent_itemsets(baskets, 1)
    assert {items for items, n in counts.items() if n >= support} <= candidates.keys()
    assert rows(
        candidate_itemsets(_make_baskets_df(spark, baskets), support, chunks)
    ) == sorted(
        (
            [*items],
            len(local_counts),
            sum(local_counts),
            counts[items],
            counts[items] >= support,
        )
        for items, local_counts in candidates.items()
    )


def test_trie_counts_match_brute_force_when_baskets_are_batched(monkeypatch):
    monkeypatch.setattr(kernel, "_WORDS_PER_STEP", 1)
    baskets = _make_random_baskets(200)
    counts = brute_force.frequent_itemsets(baskets, 1)
    entries = [
        {"basket": n, "item": item}
        for n, basket in enumerate(baskets)
        for item in basket
    ]
    paths = pa.table({"path": [items[::-1] for items in counts]})
    actual = kernel.count_along_trie(pa.Table.from_pylist(entries), paths)
    assert actual["support"].to_pylist() == list(counts.values())


def test_min_support_above_basket_count_returns_empty_and_zero_raises(spark):
    assert itemsets.frequent_itemsets(
        _make_baskets_df(spark, FIVE_BASKETS), 6
    ).isEmpty()
    with pytest.raises(ValueError, match="support"):
        itemsets.frequent_itemsets(_make_baskets_df(spark, FIVE_BASKETS), 0)


def test_counts_support_of_given_itemsets(spark):
    candidates = [
        [1],
        [1, 2],
        [2, 1, 1, None],
        [1, 2, 3],
        [1, 2, 3, 4],
        [3, 5],
        [9],
        [1, 2, 9],
        [None],
    ]
    actual = itemsets.itemset_support(
        _make_baskets_df(spark, FIVE_BASKETS),
        _make_baskets_df(spark, candidates, "set_id"),
    )
    sizes_and_supports = [
        (1, 4),
        (2, 3),
        (2, 3),
        (3, 2),
        (4, 0),
        (2, 0),
        (1, 0),
        (3, 0),
    ]
    assert rows(actual) == [
        (set_id, *row) for set_id, row in enumerate(sizes_and_supports)
    ]


def test_support_handles_duplicate_hot_itemsets_and_long_shared_prefixes(spark):
    hot_itemsets = spark.range(30_000).selectExpr(
        "id + 10 AS id", "explode(array(-1L, -2L, -3L)) item"
    )
    prefix = list(range(300))
    baskets = _make_baskets_df(spark, [[*prefix, -1], [*prefix, -1, -2]]).union(
        hot_itemsets
    )
    candidates = _make_baskets_df(
        spark, [[*prefix, last] for last in (-1, -2, -3)], "set_id"
    )
    actual = itemsets.itemset_support(baskets, candidates.union(hot_itemsets))
    assert rows(actual.where("set_id <= 10")) == [
        (0, 301, 2),
        (1, 301, 1),
        (2, 301, 0),
        (10, 3, 30_000),
    ]


def test_maximal_and_closed_itemsets_rules_and_pruning(spark):
    baskets = _make_baskets_df(spark, [*FIVE_BASKETS, {5}])
    frequent = itemsets.frequent_itemsets(baskets, 2)
    assert rows(itemsets.maximal_itemsets(frequent)) == [
        ([1, 2, 3], 2),
        ([1, 4], 2),
        ([5], 2),
    ]
    not_closed = frequent.subtract(itemsets.closed_itemsets(frequent))
    assert rows(not_closed) == [([2, 3], 2), ([3], 3), ([4], 2)]
    assert_rows(
        itemsets.association_rules(frequent, 6, min_confidence=1.0),
        [([2, 3], 1, 2, 1.0, 1.5), ([3], 1, 3, 1.0, 1.5), ([4], 1, 2, 1.0, 1.5)],
    )
    pruned = prune_baskets(baskets, itemsets.frequent_pairs(baskets, 3))
    assert rows(pruned) == rows(baskets.where("item <= 3"))


def test_rules_apply_to_baskets_containing_full_antecedent(spark):
    baskets = _make_random_baskets(50)
    supports = brute_force.frequent_itemsets(baskets, 8)
    expected = defaultdict(list)
    for items, support in supports.items():
        for item in items * (len(items) > 1):
            antecedent = tuple(other for other in items if other != item)
            for basket_id, basket in enumerate(baskets):
                if (
                    basket >= set(antecedent)
                    and item not in basket
                    and support >= 0.5 * supports[antecedent]
                ):
                    expected[basket_id, item].append(support / supports[antecedent])
    baskets_df = _make_baskets_df(spark, baskets)
    rules = itemsets.association_rules(
        itemsets.frequent_itemsets(baskets_df, 8), len(baskets), 0.5
    )
    assert_rows(
        itemsets.apply_rules(baskets_df, rules),
        [
            (*key, len(confidences), max(confidences))
            for key, confidences in expected.items()
        ],
    )


def test_sampled_candidates_are_counted_over_all_baskets(spark):
    entries = (
        spark.range(60_000)
        .selectExpr("id AS basket", "explode(array(2L, 2L, 3L, 50L)) AS item")
        .where("basket % item = 0")
        .union(spark.range(60_000).selectExpr("id", "-id - 1"))
    )
    actual = itemsets.sampled_itemsets(entries, share=1 / 6, margin=0.03)
    assert_rows(actual, [([2], 1 / 2), ([3], 1 / 3), ([2, 3], 1 / 6)])
