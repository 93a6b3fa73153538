"""Test that aggregations over rating pairs use more partitions as the input grows."""

from pyspark.sql import functions as F

from reelmine.operators.baskets import build_baskets
from reelmine.operators.ratings import current_ratings
from reelmine.settings import SHUFFLE_ROWS
from tests.helpers import configured


def test_current_ratings_partition_size_is_bounded(spark):
    log_df = spark.range(8000).selectExpr(
        "id rating_id", "id user_id", "-id movie_id", "3D rating"
    )
    with configured(spark, {SHUFFLE_ROWS.key: 500}):
        sizes = (
            current_ratings(log_df).groupBy(F.spark_partition_id()).count().collect()
        )
    assert (
        sum(size for _, size in sizes) == 8000 and max(size for _, size in sizes) < 650
    )


def test_basket_partition_size_is_bounded(spark):
    log_df = spark.range(9000).selectExpr("id % 8000 AS user_id", "id % 2 AS movie_id")
    with configured(spark, {SHUFFLE_ROWS.key: 500}):
        sizes = (
            build_baskets(log_df, "movie", 9000)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert (
        sum(size for _, size in sizes) == 8000 and max(size for _, size in sizes) < 650
    )
