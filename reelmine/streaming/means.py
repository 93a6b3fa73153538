"""Update mean ratings incrementally as ratings arrive. Users and movies are static dimensions.

Joins and aggregations run inside each micro-batch, where adaptive query execution (AQE) can handle
skewed user or movie keys. Spark disables AQE in stateful streaming plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.operators.summaries import with_gender, with_genres
from reelmine.plans.scratch import materialize
from reelmine.streaming.base import StreamJob
from reelmine.streaming.current import CurrentRatings


class _RunningMeans(StreamJob):
    """Maintains a running count, total and mean per key. Each batch upserts only affected keys."""

    #: Maps key column names to their SQL types.
    key: dict[str, str]
    #: Columns of type long that track a running maximum per key.
    maxima: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        column_types = self.key | {
            "n_ratings": "long",
            "total": "double",
            "mean_rating": "double",
        }
        column_types |= dict.fromkeys(self.maxima, "long")
        schema = ", ".join(
            f"{name} {sql_type}" for name, sql_type in column_types.items()
        )
        self.means = self.table(
            "means", schema, *self.key, sorted_by=next(iter(self.key))
        )

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Merge ``n_ratings`` and ``total`` deltas into the stored aggregates for their keys."""
        agg_exprs = [F.sum(name).alias(name) for name in ("n_ratings", "total")]
        agg_exprs += [F.max(name).alias(name) for name in self.maxima]
        deltas = materialize(deltas.groupBy(*self.key).agg(*agg_exprs))
        stored_df = self.means.read(before=batch_id, keys=deltas.select(*self.key))
        totals = (
            deltas.unionByName(stored_df.drop("mean_rating"))
            .groupBy(*self.key)
            .agg(*agg_exprs)
        )
        self.means.commit(
            batch_id, totals.selectExpr("*", "total / n_ratings AS mean_rating")
        )

    def result(self) -> DataFrame:
        return self.means.read().drop("total")


class UserMeans(_RunningMeans):
    """Maintains ``user_id, n_ratings, mean_rating, last_rating_id`` over the current ratings.

    State is one row per user-movie pair and one per user, never a user's whole profile. When a
    rating is replaced, the total is adjusted by the difference between the new and old values.
    """

    key = {"user_id": "long"}
    maxima = ("last_rating_id",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.current = CurrentRatings(spark, folder)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deltas = self.current.merge(batch_df, batch_id).selectExpr(
            "user_id",
            "if(replaced_rating IS NULL, 1, 0) AS n_ratings",
            "rating - coalesce(replaced_rating, 0) AS total",
            "rating_id AS last_rating_id",
        )
        self.add(deltas, batch_id)


class MovieGenderMeans(_RunningMeans):
    """Maintains ``movie_id, gender, n_ratings, mean_rating`` without deduplicating ratings."""

    key = {"movie_id": "long", "gender": "string"}

    def __init__(self, spark: SparkSession, folder: str, users: DataFrame) -> None:
        super().__init__(spark, folder)
        self.users = users

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        ratings = with_gender(batch_df.where("movie_id IS NOT NULL"), self.users)
        self.add(
            ratings.selectExpr(*self.key, "1 AS n_ratings", "rating AS total"), batch_id
        )


class MonthlyGenresMeans(_RunningMeans):
    """Maintains ``rating_month, genres, gender, n_ratings, mean_rating``.

    Ratings are deduplicated on ``rating_id`` and grouped by the UTC month of ``rated_at``. There is
    no watermark, because a row that arrives a year late must still count towards its month, and
    duplicates must be detected however late they arrive.
    """

    key = {"rating_month": "string", "genres": "string", "gender": "string"}
    unique_by = "rating_id"

    def __init__(
        self, spark: SparkSession, folder: str, users: DataFrame, movies: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.users, self.movies = users, movies

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        timestamped_df = batch_df.where("rated_at IS NOT NULL")
        utc_date_sql = "date_from_unix_date(int(floor(unix_seconds(rated_at) / 86400)))"
        deltas = with_genres(
            with_gender(timestamped_df, self.users), self.movies
        ).selectExpr(
            f"date_format({utc_date_sql}, 'yyyy-MM') AS rating_month",
            "genres",
            "gender",
            "1 AS n_ratings",
            "rating AS total",
        )
        self.add(deltas, batch_id)
