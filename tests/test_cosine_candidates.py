"""Test candidate verification in the cosine similarity join."""

from reelmine.operators.similarity import cosine_similarity
from reelmine.plans.scratch import materialize
from tests.helpers import configured, rows, rows_shuffled


def test_candidate_pair_is_not_shuffled_once_per_rater(spark):
    ratings = spark.range(1200).selectExpr(
        "id % 20 user_id", "id DIV 20 movie_id", "4D rating"
    )
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), rows_shuffled() as counts:
        pairs = materialize(cosine_similarity(ratings, "movie", min_similarity=0.9))
    assert rows(pairs.groupBy("n_common").count()) == [(20, 1770)]
    assert max(counts) < 10 * 1770
