"""Mean ratings by movie, genres and gender.

Rows are not deduplicated, and strings are compared exactly. A ``genres`` value such as
``Comedy|Drama`` is a single category. Ratings are pre-aggregated per movie before the genres join,
so a popular movie contributes only a few rows to that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.numbers import round_half_up
from reelmine.plans.joins import lookup_join
from reelmine.plans.ranking import top_n_per_group
from reelmine.plans.scratch import materialize

# 2**14 registers give a standard error under 1%; low-cardinality sketches stay small.
_SKETCH_LOG_REGISTERS = 14


def with_gender(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Join non-null ratings to users, returning one row per matching user record with a gender."""
    genders = users.select("user_id", "gender").where("gender IS NOT NULL")
    return lookup_join(
        ratings.where("user_id IS NOT NULL AND rating IS NOT NULL"), genders, "user_id"
    )


def with_genres(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Join ``df`` to movies, returning one row per matching movie record with non-null genres."""
    genres = movies.select("movie_id", "genres").where("genres IS NOT NULL")
    return lookup_join(df.where("movie_id IS NOT NULL"), genres, "movie_id")


def _count_dimension_rows(dim_df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Collapse duplicate dimension rows into a count, used as a weight to avoid join fan-out."""
    non_null_df = dim_df.where(f"{value_col} IS NOT NULL")
    return non_null_df.groupBy(key_col, value_col).agg(F.expr("count(*) AS n_listings"))


def _movie_gender_totals(ratings: DataFrame, users: DataFrame) -> DataFrame:
    valid_df = ratings.where(
        "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"
    )
    return (
        lookup_join(
            valid_df, _count_dimension_rows(users, "user_id", "gender"), "user_id"
        )
        .groupBy("movie_id", "gender")
        .agg(
            F.expr("sum(n_listings) AS n_ratings"),
            F.expr("sum(rating * n_listings) AS total"),
        )
    )


def movie_gender_means(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``movie_id, gender, n_ratings, mean_rating``, excluding unmatched users."""
    return _movie_gender_totals(ratings, users).selectExpr(
        "movie_id", "gender", "n_ratings", "total / n_ratings AS mean_rating"
    )


def genres_gender_means(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return ``genres, gender, n_ratings, mean_rating``, excluding unmatched users and movies."""
    genres = _count_dimension_rows(movies, "movie_id", "genres")
    return (
        lookup_join(_movie_gender_totals(ratings, users), genres, "movie_id")
        .groupBy("genres", "gender")
        .agg(
            F.expr("sum(n_ratings * n_listings) AS n_ratings"),
            F.expr(
                "sum(total * n_listings) / sum(n_ratings * n_listings) AS mean_rating"
            ),
        )
    )


def gender_gap(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Compare the rating counts and means of genders F and M for movies rated by both."""
    means = movie_gender_means(ratings, users.where("gender IN ('F', 'M')"))
    return (
        means.groupBy("movie_id")
        .agg(
            F.expr("max(n_ratings) FILTER (WHERE gender = 'F') AS n_female"),
            F.expr("max(n_ratings) FILTER (WHERE gender = 'M') AS n_male"),
            F.expr("max(mean_rating) FILTER (WHERE gender = 'F') AS mean_female"),
            F.expr("max(mean_rating) FILTER (WHERE gender = 'M') AS mean_male"),
        )
        .where("n_female > 0 AND n_male > 0")
        .withColumn("gap", round_half_up("mean_female - mean_male"))
    )


def top_movies(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    top_n: int = 10,
    min_ratings: int = 5,
) -> DataFrame:
    """Return the top-rated movies per genres and gender, along with each group's mean rating.

    Only movies with at least ``min_ratings`` ratings are ranked, with ties broken by smallest id,
    but all movies contribute to ``group_mean``. ``movies`` must be unique on ``movie_id``.
    """
    group_cols = ["genres", "gender"]
    totals = materialize(with_genres(_movie_gender_totals(ratings, users), movies))
    group_means = totals.groupBy(*group_cols).agg(
        F.expr("sum(total) / sum(n_ratings) AS group_mean")
    )
    eligible = totals.where(F.col("n_ratings") >= min_ratings).selectExpr(
        "*", "total / n_ratings AS mean_rating"
    )
    order = [round_half_up("mean_rating").desc(), "movie_id"]
    ranked = top_n_per_group(eligible, group_cols, order, top_n, "movie_rank")
    return ranked.join(group_means, group_cols).select(
        *group_cols, "movie_rank", "movie_id", "n_ratings", "mean_rating", "group_mean"
    )


def genres_audience(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return ``genres, gender, n_ratings, n_users``, where ``n_users`` is a HyperLogLog estimate.

    Unlike an exact distinct count, sketches can be merged before the shuffle.
    """
    n_users_expr = (
        f"hll_sketch_estimate(hll_sketch_agg(user_id, {_SKETCH_LOG_REGISTERS}))"
    )
    return (
        with_genres(with_gender(ratings, users), movies)
        .groupBy("genres", "gender")
        .agg(F.expr("count(*) AS n_ratings"), F.expr(f"{n_users_expr} AS n_users"))
    )


def genre_profiles(
    pairs: DataFrame,
    membership: DataFrame,
    movies: DataFrame,
    group_col: str,
    top_n: int = 3,
) -> DataFrame:
    """Return the most frequently rated genres per user group, breaking ties in code point order.

    ``membership`` maps ``user_id`` to ``group_col``. The result has ``group_col``, ``genres_rank,
    genres, n_pairs`` and ``share``, the fraction of the group's pairs with known genres.
    """
    member_pairs = lookup_join(
        pairs, membership.select("user_id", group_col), "user_id"
    )
    counts = materialize(
        with_genres(member_pairs, movies)
        .groupBy(group_col, "genres")
        .agg(F.expr("count(*) AS n_pairs"))
    )
    totals = counts.groupBy(group_col).agg(F.expr("sum(n_pairs) AS total"))
    ranked = top_n_per_group(
        counts, [group_col], [F.desc("n_pairs"), "genres"], top_n, "genres_rank"
    )
    return ranked.join(totals, group_col).selectExpr(
        group_col, "genres_rank", "genres", "n_pairs", "n_pairs / total AS share"
    )
