"""Queries for baskets, frequent itemsets and association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.functions.arrays import format_id_list
from reelmine.jobs.itemsets import basket_sets, cohort_sets, partitioned_sets
from reelmine.operators import baskets, itemsets
from reelmine.operators.itemsets import flatten_itemsets, frequent_itemsets
from reelmine.plans.joins import union_all
from reelmine.plans.scratch import materialize
from reelmine.queries import inputs
from reelmine.queries.inputs import PAIRS_CTE, resolve_output_path
from reelmine.sources.formats import BASKETS_CSV
from reelmine.sources.lines import parse_lines
from reelmine.sources.tables import read_file_lines, read_table, table_path


def _read_baskets(spark: SparkSession, sf_dir: str, by: str) -> DataFrame:
    ratings_df = read_table(spark, sf_dir, "ratings")
    return baskets.build_baskets(ratings_df, by, ratings_df.count())


def _itemset_ctes(
    source: str, item: str, basket: str, support: int | str, strict: bool = False
) -> str:
    """Build the recursive CTE ``sets``: frequent ``items`` and their basket IDs (``holders``)."""
    return f"""singles AS (
        SELECT {item} AS item, list(DISTINCT {basket}) AS holders FROM {source}
        GROUP BY ALL HAVING len(holders) {">" if strict else ">="} {support}),
    sets AS (
        SELECT [item] AS items, holders FROM singles
        UNION ALL
        SELECT list_append(items, item), list(holder)
        FROM (SELECT items, unnest(holders) AS holder FROM sets)
        JOIN (SELECT item, unnest(holders) AS holder FROM singles) USING (holder)
        WHERE item > items[-1] GROUP BY items, item HAVING count(*) >= {support})"""


def _itemset_columns_sql(name: str) -> str:
    return f"array_to_string(items, ',') {name}, len(items)::INT set_size, len(holders) AS support"


def user_baskets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's distinct movie IDs as a comma-separated list."""
    return baskets.collect_baskets(_read_baskets(spark, sf_dir, "user")).select(
        F.col("basket").alias("user_id"),
        "basket_size",
        format_id_list("items").alias("movie_ids"),
    )


USER_BASKETS_SQL = f"""
WITH {PAIRS_CTE}
SELECT user_id, count(*) AS basket_size, string_agg(movie_id, ',' ORDER BY movie_id) AS movie_ids
FROM pairs GROUP BY ALL"""


def inverted_baskets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each movie's distinct users, one per row, numbered in ascending user ID order."""
    entries_df = baskets.with_item_positions(_read_baskets(spark, sf_dir, "movie"))
    return entries_df.toDF("movie_id", "user_id", "entry_no", "basket_size")


INVERTED_BASKETS_SQL = f"""
WITH {PAIRS_CTE}
SELECT movie_id, user_id, row_number() OVER (PARTITION BY movie_id ORDER BY user_id) AS entry_no,
    count(*) OVER (PARTITION BY movie_id) AS basket_size
FROM pairs"""


def basket_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return basket count and size statistics by user and by movie, to help choose thresholds."""
    user_baskets_df = _read_baskets(spark, sf_dir, "user")
    baskets_by_key = {
        "user": user_baskets_df,
        "movie": user_baskets_df.toDF("item", "basket"),
    }
    return union_all(
        baskets.basket_stats(baskets_df).selectExpr(f"'{by}' AS basket_by", "*")
        for by, baskets_df in baskets_by_key.items()
    )


BASKET_STATS_SQL = f"""
WITH {PAIRS_CTE}
SELECT 'user' AS basket_by, count(*) AS n_baskets, coalesce(max(n), 0) AS max_size,
    coalesce(sum(n), 0)::BIGINT AS n_entries
FROM (SELECT count(*) AS n FROM pairs GROUP BY user_id)
UNION ALL SELECT 'movie', count(*), coalesce(max(n), 0), coalesce(sum(n), 0)::BIGINT
FROM (SELECT count(*) AS n FROM pairs GROUP BY movie_id)"""


def frequent_movies(spark: SparkSession, sf_dir: str, support: int = 12) -> DataFrame:
    """Return movies rated by at least ``support`` users, flagging those above the threshold."""
    frequent_df = itemsets.frequent_items(_read_baskets(spark, sf_dir, "user"), support)
    return frequent_df.selectExpr(
        "item AS movie_id", "support", f"support > {support} AS above_threshold"
    )


FREQUENT_MOVIES_SQL = f"""
WITH {PAIRS_CTE}
SELECT movie_id, count(*) AS support, count(*) > 12 AS above_threshold
FROM pairs GROUP BY ALL HAVING count(*) >= 12"""


def bundle_support(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each candidate bundle, count the users who rated all of its movies."""
    candidates_df = read_table(spark, sf_dir, "bundles").toDF("set_id", "item")
    support_df = itemsets.itemset_support(
        _read_baskets(spark, sf_dir, "user"), candidates_df
    )
    return support_df.withColumnRenamed("set_id", "bundle_id")


BUNDLE_SUPPORT_SQL = f"""
WITH {PAIRS_CTE},
members AS (SELECT DISTINCT * FROM bundles WHERE movie_id IS NOT NULL),
sizes AS (SELECT bundle_id, count(*)::INT AS set_size FROM members GROUP BY ALL),
held AS (
    SELECT bundle_id, user_id, count(*) AS set_size FROM members JOIN pairs USING (movie_id)
    GROUP BY ALL)
SELECT bundle_id, sizes.set_size, count(user_id) AS support
FROM sizes LEFT JOIN held USING (bundle_id, set_size) GROUP BY ALL"""


def pruned_baskets(spark: SparkSession, sf_dir: str, support: int = 12) -> DataFrame:
    """Prune user baskets to the movies that occur in at least one frequent pair."""
    baskets_df = materialize(_read_baskets(spark, sf_dir, "user"))
    pruned_df = baskets.prune_baskets(
        baskets_df, itemsets.frequent_pairs(baskets_df, support)
    )
    original_sizes_df = baskets.basket_sizes(baskets_df).toDF("basket", "whole_size")
    return (
        baskets.collect_baskets(pruned_df)
        .join(original_sizes_df, "basket")
        .select(
            F.col("basket").alias("user_id"),
            "basket_size",
            F.expr("whole_size - basket_size AS n_removed"),
            format_id_list("items").alias("movie_ids"),
        )
    )


FREQUENT_PAIRS_CTE = """frequent_pairs AS (
    SELECT x.movie_id AS movie_a, y.movie_id AS movie_b, count(*) AS support
    FROM pairs x JOIN pairs y ON x.user_id = y.user_id AND x.movie_id < y.movie_id
    GROUP BY ALL HAVING count(*) >= 12)"""

PRUNED_BASKETS_SQL = f"""
WITH {PAIRS_CTE}, {FREQUENT_PAIRS_CTE},
marked AS (
    SELECT *, movie_id IN (SELECT unnest([movie_a, movie_b]) FROM frequent_pairs) AS kept
    FROM pairs)
SELECT user_id, count(*) FILTER (kept) AS basket_size, count(*) FILTER (NOT kept) AS n_removed,
    string_agg(movie_id, ',' ORDER BY movie_id) FILTER (kept) AS movie_ids
FROM marked GROUP BY user_id HAVING basket_size > 0"""


def pruned_basket_entries(
    spark: SparkSession, sf_dir: str, support: int = 12
) -> DataFrame:
    """Return the pruned baskets with one row per movie, which scales to any basket size."""
    baskets_df = materialize(_read_baskets(spark, sf_dir, "user"))
    pruned_df = baskets.prune_baskets(
        baskets_df, itemsets.frequent_pairs(baskets_df, support)
    )
    return baskets.with_item_positions(pruned_df).toDF(
        "user_id", "movie_id", "entry_no", "basket_size"
    )


PRUNED_BASKET_ENTRIES_SQL = f"""
WITH {PAIRS_CTE}, {FREQUENT_PAIRS_CTE}
SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY movie_id) AS entry_no,
    count(*) OVER (PARTITION BY user_id) AS basket_size
FROM pairs WHERE movie_id IN (SELECT unnest([movie_a, movie_b]) FROM frequent_pairs)"""


def frequent_movie_sets(
    spark: SparkSession, sf_dir: str, support: int = 12
) -> DataFrame:
    """Return movie itemsets of every size that occur in at least ``support`` user baskets."""
    frequent_df = frequent_itemsets(_read_baskets(spark, sf_dir, "user"), support)
    return flatten_itemsets(frequent_df, "movie_ids")


_MOVIE_SETS = (
    f"WITH RECURSIVE {PAIRS_CTE}, {_itemset_ctes('pairs', 'movie_id', 'user_id', 12)}"
)

FREQUENT_MOVIE_SETS_SQL = (
    f"{_MOVIE_SETS} SELECT {_itemset_columns_sql('movie_ids')} FROM sets"
)


def partitioned_mining_job(
    spark: SparkSession,
    sf_dir: str,
    support: int = 12,
    chunks: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Mine candidate movie itemsets per chunk of users and flag the globally frequent ones."""
    ratings_path = table_path(sf_dir, "ratings")
    return partitioned_sets(
        spark, ratings_path, support, resolve_output_path(spark, output), chunks
    ).table


PARTITIONED_MINING_JOB_SQL = f"""
WITH RECURSIVE {PAIRS_CTE},
dealt AS MATERIALIZED (
    SELECT user_id, (row_number() OVER (ORDER BY user_id) - 1) % 2 AS chunk, count(*) OVER () AS n
    FROM (SELECT DISTINCT user_id FROM pairs)),
bars AS MATERIALIZED (
    SELECT chunk, (9 * 12 * count(*) + 10 * n - 1) // (10 * n) AS bar, list(user_id) AS holders
    FROM dealt GROUP BY chunk, n),
sets AS (
    SELECT chunk, bar, []::BIGINT[] AS items, holders FROM bars
    UNION ALL
    SELECT chunk, bar, list_append(items, movie_id), list(user_id)
    FROM (SELECT chunk, bar, items, unnest(holders) AS user_id FROM sets) JOIN pairs USING (user_id)
    WHERE coalesce(movie_id > items[-1], true)
    GROUP BY chunk, bar, items, movie_id HAVING count(*) >= bar),
nominated AS MATERIALIZED (
    SELECT items, count(*)::INT AS n_chunks, sum(len(holders))::BIGINT AS local_support
    FROM sets WHERE len(items) > 0 GROUP BY ALL),
holders AS (
    SELECT items FROM (SELECT items, unnest(items) AS movie_id FROM nominated)
    JOIN pairs USING (movie_id) GROUP BY items, user_id HAVING count(*) = len(items))
SELECT array_to_string(items, ',') AS movie_ids, len(items)::INT AS set_size, n_chunks,
    local_support, count(*) AS support, count(*) >= 12 AS is_frequent
FROM nominated JOIN holders USING (items) GROUP BY items, n_chunks, local_support"""


def closed_movie_sets(spark: SparkSession, sf_dir: str, support: int = 12) -> DataFrame:
    """Return closed frequent movie itemsets: those with no superset of equal support."""
    frequent_df = frequent_itemsets(_read_baskets(spark, sf_dir, "user"), support)
    return flatten_itemsets(itemsets.closed_itemsets(frequent_df), "movie_ids")


CLOSED_MOVIE_SETS_SQL = f"""
{_MOVIE_SETS},
extended AS (
    SELECT items FROM (SELECT items, len(holders) AS support, unnest(holders) AS user_id FROM sets)
    JOIN pairs USING (user_id) WHERE NOT list_contains(items, movie_id)
    GROUP BY items, support, movie_id HAVING count(*) = support)
SELECT {_itemset_columns_sql("movie_ids")} FROM sets ANTI JOIN extended USING (items)"""


def maximal_user_sets(spark: SparkSession, sf_dir: str, support: int = 12) -> DataFrame:
    """Return maximal frequent user itemsets (no frequent superset), using movies as baskets."""
    frequent_df = frequent_itemsets(_read_baskets(spark, sf_dir, "movie"), support)
    return flatten_itemsets(itemsets.maximal_itemsets(frequent_df), "user_ids")


MAXIMAL_USER_SETS_SQL = f"""
WITH RECURSIVE {PAIRS_CTE}, {_itemset_ctes("pairs", "user_id", "movie_id", 12)}
SELECT {_itemset_columns_sql("user_ids")} FROM sets AS own
WHERE NOT EXISTS (
    FROM sets AS other
    WHERE len(other.items) > len(own.items) AND list_has_all(other.items, own.items))"""


def _mine_rules(
    baskets_df: DataFrame, support: int, min_confidence: float
) -> DataFrame:
    n_baskets = baskets.basket_sizes(baskets_df).count()
    return itemsets.association_rules(
        frequent_itemsets(baskets_df, support), n_baskets, min_confidence
    )


def movie_association_rules(
    spark: SparkSession, sf_dir: str, support: int = 12, min_confidence: float = 0.5
) -> DataFrame:
    """Mine association rules from a set of antecedent movies to a single consequent movie."""
    rules_df = _mine_rules(
        materialize(_read_baskets(spark, sf_dir, "user")), support, min_confidence
    )
    return rules_df.withColumn(
        "antecedent", format_id_list("antecedent")
    ).withColumnsRenamed(
        {"antecedent": "antecedent_ids", "consequent": "consequent_id"}
    )


MOVIE_ASSOCIATION_RULES_SQL = f"""
{_MOVIE_SETS},
rules AS (
    SELECT list_filter(items, lambda other: other != item) AS items, item, len(holders) AS support
    FROM (SELECT *, unnest(items) AS item FROM sets))
SELECT array_to_string(items, ',') AS antecedent_ids, item AS consequent_id, support,
    support / len(sets.holders) AS confidence,
    confidence / (len(singles.holders) / (SELECT count(DISTINCT user_id) FROM pairs)) AS lift
FROM rules JOIN sets USING (items) JOIN singles USING (item) WHERE confidence >= 0.5"""


def rule_based_recommendations(
    spark: SparkSession, sf_dir: str, support: int = 12, min_confidence: float = 0.5
) -> DataFrame:
    """Recommend unrated movies by applying association rules to each user's basket."""
    baskets_df = materialize(_read_baskets(spark, sf_dir, "user"))
    recommendations_df = itemsets.apply_rules(
        baskets_df, _mine_rules(baskets_df, support, min_confidence)
    )
    return recommendations_df.toDF("user_id", "movie_id", "n_rules", "confidence")


RULE_BASED_RECOMMENDATIONS_SQL = f"""
{_MOVIE_SETS},
rules AS (
    SELECT list_filter(items, lambda other: other != item) AS items, item, holders AS satisfied
    FROM (SELECT *, unnest(items) AS item FROM sets)),
applied AS (
    SELECT unnest(holders) AS user_id, item, satisfied, len(satisfied) / len(holders) AS confidence
    FROM rules JOIN sets USING (items) WHERE confidence >= 0.5)
SELECT user_id, item AS movie_id, count(*) AS n_rules, max(confidence) AS confidence
FROM applied WHERE NOT list_contains(satisfied, user_id) GROUP BY ALL"""


def _run_cohort_sets_job(
    spark: SparkSession, sf_dir: str, case: int, support: int, output: str | None
) -> DataFrame:
    line_dfs = (
        read_file_lines(spark, sf_dir, name) for name in ("ratings.dat", "users.dat")
    )
    return cohort_sets(
        spark, case, *line_dfs, support, resolve_output_path(spark, output)
    ).table


def _cohort_sql(gender: str, item: str, basket: str) -> str:
    cohort = f"dat_pairs WHERE user_id IN (SELECT user_id FROM dat_users WHERE gender = '{gender}')"
    return f"""
    WITH RECURSIVE {inputs.DAT_PAIRS_CTE}, {inputs.DAT_USERS_CTE},
    {_itemset_ctes(cohort, item, basket, 8, strict=True)}
    SELECT {_itemset_columns_sql(f"{item}s")} FROM sets"""


def male_movie_sets_job(
    spark: SparkSession, sf_dir: str, support: int = 8, output: str | None = None
) -> DataFrame:
    """Read the .dat files and write the movie itemsets that are frequent among male users."""
    return flatten_itemsets(
        _run_cohort_sets_job(spark, sf_dir, 1, support, output), "movie_ids"
    )


MALE_MOVIE_SETS_JOB_SQL = _cohort_sql("M", "movie_id", "user_id")


def female_user_sets_job(
    spark: SparkSession, sf_dir: str, support: int = 8, output: str | None = None
) -> DataFrame:
    """Read the .dat files and write frequent itemsets of female users, using movies as baskets."""
    return flatten_itemsets(
        _run_cohort_sets_job(spark, sf_dir, 2, support, output), "user_ids"
    )


FEMALE_USER_SETS_JOB_SQL = _cohort_sql("F", "user_id", "movie_id")


def basket_file_user_sets_job(
    spark: SparkSession,
    sf_dir: str,
    support: int = 3000,
    max_percent: float = 3,
    output: str | None = None,
) -> DataFrame:
    """Read a file of user-movie pairs and write frequent user itemsets, using movies as baskets."""
    lines_df = read_file_lines(spark, sf_dir, "basket_lines")
    result = basket_sets(
        spark,
        lines_df,
        "movie",
        support,
        resolve_output_path(spark, output),
        max_percent,
    )
    return flatten_itemsets(result.table, "user_ids")


_FILE_SUPPORT = (
    "(SELECT least(3000, ceil(3 * count(DISTINCT movie_id) / 100)) FROM basket_pairs)"
)

BASKET_FILE_USER_SETS_JOB_SQL = f"""
WITH RECURSIVE {inputs.BASKET_PAIRS_CTE},
{_itemset_ctes("basket_pairs", "user_id", "movie_id", _FILE_SUPPORT)}
SELECT {_itemset_columns_sql("user_ids")} FROM sets"""


def approx_frequent_user_sets(
    spark: SparkSession, sf_dir: str, share: float = 0.03
) -> DataFrame:
    """Mine candidate user itemsets from a basket file sample and count them in all baskets."""
    parsed_df = parse_lines(
        read_file_lines(spark, sf_dir, "basket_lines"), BASKETS_CSV
    ).rows
    baskets_df = parsed_df.selectExpr("movie_id AS basket", "user_id AS item")
    return flatten_itemsets(itemsets.sampled_itemsets(baskets_df, share), "user_ids")
