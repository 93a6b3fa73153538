"""Test means, cohorts and holdout splits on datasets small enough to verify by hand."""

import pytest

from reelmine.operators import ratings, summaries
from reelmine.operators.audits import audit_ratings
from tests.helpers import PAIRS_SCHEMA, RATINGS_SCHEMA, rows

RATING_LOG_SCHEMA = f"rating_id long, {RATINGS_SCHEMA}"


@pytest.fixture(scope="module")
def site(spark):
    base_rows = [
        (1, 2, 5.0),
        (2, 2, 3.0),
        (3, 2, 4.0),
        (1, 10, 4.0),
        (2, 10, 2.0),
        (9, 2, 1.0),
    ]
    edge_case_rows = [(3, 77, 5.0), (None, 2, 1.0), (1, None, 1.0), (1, 2, None)]
    return (
        spark.createDataFrame(base_rows + edge_case_rows, RATINGS_SCHEMA),
        spark.createDataFrame(
            [(1, "F"), (2, "M"), (3, "M")], "user_id long, gender string"
        ),
        spark.createDataFrame(
            [(2, "Comedy|Drama"), (10, "Comedy")], ["movie_id", "genres"]
        ),
    )


def test_movie_means_drop_unknown_users_but_keep_unknown_movies(site):
    assert rows(summaries.movie_gender_means(*site[:2])) == [
        (2, "F", 1, 5.0),
        (2, "M", 2, 3.5),
        (10, "F", 1, 4.0),
        (10, "M", 1, 2.0),
        (77, "M", 1, 5.0),
    ]


def test_genre_means_keep_genres_unsplit_and_count_duplicate_dimension_rows(site):
    log_df, users_df, movies_df = site
    users_df = users_df.union(users_df.where("user_id = 3"))
    movies_df = movies_df.union(movies_df.where("movie_id = 2"))
    assert rows(summaries.genres_gender_means(log_df, users_df, movies_df)) == [
        ("Comedy", "F", 1, 4.0),
        ("Comedy", "M", 1, 2.0),
        ("Comedy|Drama", "F", 2, 5.0),
        ("Comedy|Drama", "M", 6, 11 / 3),
    ]


def test_duplicate_users_do_not_duplicate_cohort_ratings(site):
    log_df, users_df, _ = site
    assert ratings.cohort_ratings(log_df, users_df.union(users_df), "F").count() == 4
    assert ratings.cohort_ratings(log_df, users_df, "f").isEmpty()


def test_holdout_pairs_do_not_leak_into_training_set(spark):
    rating_log = [
        (1, 1, 1, 2.0),
        (2, 1, 1, 4.0),
        (3, 1, 1, None),
        (4, 1, 2, 1.0),
        (5, 1, 2, 3.0),
    ]
    test_pairs_df = spark.createDataFrame(
        [(1, 1), (1, 1), (7, 7), (None, 2)], PAIRS_SCHEMA
    )
    rating_log = spark.createDataFrame(rating_log, RATING_LOG_SCHEMA)
    for holdout in (
        ratings.holdout_split(ratings.current_ratings(rating_log), test_pairs_df),
        ratings.holdout_from_log(rating_log, test_pairs_df),
    ):
        assert rows(holdout.train) == [(1, 2, 3.0)]
        assert rows(holdout.tests) == [(1, 1, 4.0), (7, 7, None)]
        assert rows(holdout.truth) == [(1, 1, 4.0)]


def test_audit_accounts_for_every_row(spark, site):
    rating_log = [
        (1, 1, 2, 2.0),
        (1, 1, 2, 2.0),
        (2, 1, 2, 4.0),
        (3, None, 2, 1.0),
        (4, 9, 9, 1.0),
    ]
    audit_df = audit_ratings(
        spark.createDataFrame(rating_log, RATING_LOG_SCHEMA), *site[1:]
    )
    assert rows(audit_df) == [(5, 1, 1, 2, 1, 1, 1)]
