"""Views of a rating log: distinct user-movie pairs, latest ratings, cohorts and holdout splits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.plans.joins import lookup_join
from reelmine.plans.scratch import materialize_split, row_count, select_materialized
from reelmine.plans.shuffles import spread

PAIR_KEY = ["user_id", "movie_id"]
HAS_PAIR = "user_id IS NOT NULL AND movie_id IS NOT NULL"
IS_COMPLETE = f"{HAS_PAIR} AND rating IS NOT NULL"


def resolve_id_columns(by: str) -> tuple[str, str]:
    """Return the id column for ``by`` ('user' or 'movie'), followed by the other id column."""
    if by not in ("user", "movie"):
        raise ValueError(f"expected 'user' or 'movie', got {by!r}")
    return ("user_id", "movie_id") if by == "user" else ("movie_id", "user_id")


def distinct_pairs(rating_log: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, movie_id`` pairs with non-null ids, regardless of rating."""
    return rating_log.select(*PAIR_KEY).where(HAS_PAIR).distinct()


def current_ratings(rating_log: DataFrame, order: str = "rating_id") -> DataFrame:
    """Return ``user_id, movie_id, rating`` from each pair's latest complete row by ``order``."""
    complete_rows = spread(
        rating_log.where(IS_COMPLETE), row_count(rating_log), PAIR_KEY
    )
    return complete_rows.groupBy(*PAIR_KEY).agg(
        F.expr(f"max_by(rating, {order}) AS rating")
    )


def cohort_ratings(rating_log: DataFrame, users: DataFrame, gender: str) -> DataFrame:
    """Filter the log to users whose gender matches exactly. Duplicate users add no extra rows."""
    cohort = users.where(F.col("gender") == gender).select("user_id").distinct()
    return lookup_join(
        rating_log.where("user_id IS NOT NULL"), cohort, "user_id", "left_semi"
    )


def user_means(ratings: DataFrame) -> DataFrame:
    """Return ``user_id, n_ratings, mean_rating`` for each user."""
    return ratings.groupBy("user_id").agg(
        F.expr("count(*) AS n_ratings"), F.expr("avg(rating) AS mean_rating")
    )


def training_ratings(ratings: DataFrame, test_pairs: DataFrame) -> DataFrame:
    """Exclude the test pairs from ``ratings``, for callers that do not need the ground truth."""
    return ratings.join(distinct_pairs(test_pairs), PAIR_KEY, "left_anti")


@dataclass(frozen=True)
class Holdout:
    """A train/test split of ratings for evaluating a predictor."""

    #: ``user_id, movie_id, rating`` for all pairs outside the test set.
    train: DataFrame
    #: ``user_id, movie_id, actual`` for every test pair; ``actual`` is null if it was never rated.
    tests: DataFrame

    @property
    def truth(self) -> DataFrame:
        """The test pairs that have a held-out rating."""
        return self.tests.where("actual IS NOT NULL")


def holdout_split(ratings: DataFrame, test_pairs: DataFrame) -> Holdout:
    """Split ``ratings``, which must have one row per pair, into train and test sets."""
    return holdout_from_log(ratings, test_pairs, order="0")


def holdout_from_log(
    rating_log: DataFrame, test_pairs: DataFrame, order: str = "rating_id"
) -> Holdout:
    """Deduplicate a log as in ``current_ratings`` and hold out the test pairs, in one shuffle."""
    rating_rows = rating_log.where(IS_COMPLETE).selectExpr(
        *PAIR_KEY, "rating", f"{order} AS place", "false AS held"
    )
    test_rows = test_pairs.where(HAS_PAIR).selectExpr(*PAIR_KEY, "true AS held")
    flagged_ratings = (
        rating_rows.unionByName(test_rows, allowMissingColumns=True)
        .groupBy(*PAIR_KEY)
        .agg(F.expr("max_by(rating, place) AS rating"), F.expr("bool_or(held) AS held"))
    )
    test_df, train_df = materialize_split(flagged_ratings, "held")
    return Holdout(
        train=select_materialized(train_df, *PAIR_KEY, "rating"),
        tests=select_materialized(test_df, *PAIR_KEY, "rating AS actual"),
    )
