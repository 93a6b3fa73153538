"""Basket operators: group movies by user, or users by movie.

Baskets are kept in long format, one unique ``basket, item`` row per entry, because the basket of a
very popular movie contains most users. Only ``collect_baskets`` aggregates them into arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.ratings import resolve_id_columns
from reelmine.plans.joins import lookup_join
from reelmine.plans.ranking import numbered
from reelmine.plans.scratch import materialize
from reelmine.plans.shuffles import spread


def build_baskets(pairs: DataFrame, by: str, n_rows: int = 0) -> DataFrame:
    """Build one basket per user or movie, depending on ``by``, dropping duplicates and null ids.

    Pass an approximate row count as ``n_rows`` to keep partition sizes stable as the input grows.
    """
    basket_col, item_col = resolve_id_columns(by)
    entries = pairs.selectExpr(
        f"{basket_col} AS basket", f"{item_col} AS item"
    ).dropna()
    return spread(entries, n_rows, entries.columns).distinct()


def basket_sizes(baskets: DataFrame) -> DataFrame:
    """Return the item count of each basket as ``basket, basket_size``."""
    return baskets.groupBy("basket").agg(F.expr("count(*) AS basket_size"))


def collect_baskets(baskets: DataFrame) -> DataFrame:
    """Return ``basket, basket_size, items``, with the items collected into a sorted array.

    Each basket becomes one row. Use ``with_item_positions`` if a basket may be too large for that.
    """
    return baskets.groupBy("basket").agg(
        F.expr("count(*) AS basket_size"),
        F.expr("sort_array(collect_list(item)) AS items"),
    )


def with_item_positions(baskets: DataFrame) -> DataFrame:
    """Number the sorted items in baskets of any size: ``basket, item, entry_no, basket_size``."""
    baskets = materialize(baskets)
    entries = numbered(baskets, ["basket"], ["item"], "entry_no")
    return lookup_join(entries, basket_sizes(baskets), "basket")


def basket_stats(baskets: DataFrame) -> DataFrame:
    """Return one row of ``n_baskets, max_size, n_entries``, all 0 for empty input."""
    return basket_sizes(baskets).selectExpr(
        "count(*) AS n_baskets",
        "coalesce(max(basket_size), 0) AS max_size",
        "coalesce(sum(basket_size), 0) AS n_entries",
    )


def prune_baskets(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Keep entries whose item appears in any itemset's ``items``. Empty baskets are dropped."""
    itemset_items = itemsets.selectExpr("explode(items) AS item").distinct()
    return lookup_join(baskets, itemset_items, "item", "left_semi")
