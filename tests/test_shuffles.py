"""Tests for shuffles that adapt to the row count and for the pair searches that use them."""

import pytest
from reelmine.operators.overlap import compute_overlaps
from reelmine.operators.similarity import build_entries
from reelmine.plans.scratch import materialize
from reelmine.plans.shuffles import aggregate_by_key
from reelmine.settings import SHUFFLE_ROWS
from tests.helpers import (
    configured,
    make_ratings_df,
    rows,
    rows_shuffled,
    make_skewed_ratings,
)


def test_packed_aggregation_matches_plain_aggregation_with_nulls(spark):
    terms = spark.range(3000).selectExpr(
        "shiftleft(id % 700, 40) AS key",
        "nullif(id % 7, 0) / 2 AS x",
        "id % 9 = 0 AS flag",
    )
    with configured(spark, {SHUFFLE_ROWS.key: 500}), rows_shuffled() as counts:
        packed = materialize(
            aggregate_by_key(terms, 3000, ["key"], x="sum", flag="max")
        )
    assert rows(packed) == rows(
        aggregate_by_key(terms, 0, ["key"], x="sum", flag="max")
    )
    assert max(counts) < 100


@pytest.mark.parametrize(
    "min_common, dropped", [(1, "none"), (2, "none"), (4, "rating")]
)
def test_overlaps_are_independent_of_shuffle_row_limit(
    spark, tiny_limits, min_common, dropped
):
    entries = build_entries(
        make_ratings_df(spark, make_skewed_ratings(seed=1)).drop(dropped), "user"
    )
    with configured(spark, {SHUFFLE_ROWS.key: 200}):
        actual = rows(compute_overlaps(entries, min_common))
    assert actual and actual == rows(compute_overlaps(entries, min_common))


def test_pairs_sharing_hot_key_are_not_shuffled_individually(spark):
    ratings = spark.range(2000).selectExpr(
        "id user_id", "explode(array(-1, id DIV 40)) AS movie_id"
    )
    settings = {SHUFFLE_ROWS.key: 10_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    with configured(spark, settings), rows_shuffled() as counts:
        pairs = materialize(compute_overlaps(build_entries(ratings, "user"), 2))
    assert pairs.count() == 39_000 and max(counts) <= 6000
