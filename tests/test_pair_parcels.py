"""Tests for hints that shrink a pair search's packed shuffle batches without changing its sums."""

from pyspark.sql import functions as F

from reelmine.operators.overlap import compute_overlaps
from reelmine.operators.similarity import build_entries
from reelmine.plans.shuffles import aggregate_by_key
from reelmine.settings import SHUFFLE_ROWS
from tests.helpers import configured, rows


def test_user_pairs_are_colocated_unless_user_is_hot_key(spark):
    uniform_ratings = spark.range(900).selectExpr(
        "id AS user_id", "id DIV 10 AS movie_id"
    )
    ratings = uniform_ratings.union(spark.range(90).selectExpr("-1L", "id"))
    with configured(spark, {SHUFFLE_ROWS.key: 2_000}):
        pairs = compute_overlaps(build_entries(ratings, "user"), 1).withColumn(
            "task", F.spark_partition_id()
        )
        n_tasks = dict(
            pairs.groupBy("entity_a").agg(F.count_distinct("task")).collect()
        )
    assert n_tasks.pop(-1) == 4 and set(n_tasks.values()) == {1}


def test_inexact_product_hint_preserves_column_values(spark):
    terms = spark.range(900).selectExpr(
        "id % 700 AS key", "nullif(id % 7, 0) / 2 AS x", "nullif(id % 5, 0) / 4 AS xx"
    )
    products = {"xx": ("x", "x")}
    with configured(spark, {SHUFFLE_ROWS.key: 500}):
        packed = rows(
            aggregate_by_key(terms, 900, ["key"], products=products, x="sum", xx="sum")
        )
    assert packed == rows(aggregate_by_key(terms, 0, ["key"], x="sum", xx="sum"))
