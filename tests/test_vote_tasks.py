"""Test that the item-based recommender aggregates votes in partitions of bounded size."""

from reelmine.operators.recommend import recommend_item_based
from reelmine.settings import SHUFFLE_ROWS
from tests.helpers import configured, get_final_plan, rows


def test_vote_partition_count_scales_with_input_size(spark):
    ratings_df = spark.range(1000).selectExpr("id user_id", "id movie_id", "4D rating")
    model_df = spark.range(1000).selectExpr(
        "id + 1 movie_id", "id neighbor_id", "1D similarity"
    )
    with configured(spark, {SHUFFLE_ROWS.key: 500}):
        recommendations_df = recommend_item_based(ratings_df, model_df)
        assert ", 10), REPARTITION_BY_NUM" in get_final_plan(recommendations_df)
    assert rows(recommendations_df) == [
        (user, 1, user + 1, 4.0) for user in range(1000)
    ]
