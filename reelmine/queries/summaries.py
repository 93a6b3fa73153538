"""Queries for cohort filters, train/test splits and mean ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmine.jobs import means
from reelmine.operators import ratings, summaries
from reelmine.operators.ratings import PAIR_KEY
from reelmine.plans.scratch import write_and_reload
from reelmine.queries import inputs
from reelmine.queries.inputs import HOLDOUT_CTES, resolve_output_path
from reelmine.sources.tables import read_file_lines, read_table

#: Ratings enriched with the user's gender and the movie's genres.
DESCRIBED_CTE = """described AS (
    SELECT * FROM ratings JOIN viewers USING (user_id) JOIN movies USING (movie_id)
    WHERE rating IS NOT NULL AND gender IS NOT NULL AND genres IS NOT NULL)"""


def _read_tables(spark: SparkSession, sf_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, sf_dir, table) for table in tables]


def movie_gender_means_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Read users.dat and ratings.dat and write sorted mean ratings per movie and gender."""
    line_dfs = (
        read_file_lines(spark, sf_dir, name) for name in ("users.dat", "ratings.dat")
    )
    return means.movie_means(spark, *line_dfs, resolve_output_path(spark, output)).table


MOVIE_GENDER_MEANS_JOB_SQL = f"""
WITH {inputs.DAT_RATINGS_CTE}, {inputs.DAT_USERS_CTE}
SELECT movie_id, gender, count(*) AS n_ratings, sum(rating) / count(*) AS mean_rating
FROM dat_ratings JOIN dat_users USING (user_id) GROUP BY ALL"""


def genres_gender_means_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Read the three .dat files and write sorted mean ratings per genres value and gender."""
    file_names = ("users.dat", "ratings.dat", "movies.dat")
    line_dfs = (read_file_lines(spark, sf_dir, name) for name in file_names)
    return means.genres_means(
        spark, *line_dfs, resolve_output_path(spark, output)
    ).table


GENRES_GENDER_MEANS_JOB_SQL = f"""
WITH {inputs.DAT_RATINGS_CTE}, {inputs.DAT_USERS_CTE}, {inputs.DAT_MOVIES_CTE}
SELECT genres, gender, count(*) AS n_ratings, sum(rating) / count(*) AS mean_rating
FROM dat_ratings JOIN dat_users USING (user_id) JOIN dat_movies USING (movie_id) GROUP BY ALL"""


def cohort_ratings(spark: SparkSession, sf_dir: str, gender: str = "F") -> DataFrame:
    """Filter the rating log to users whose gender exactly matches ``gender``."""
    cohort_df = ratings.cohort_ratings(
        *_read_tables(spark, sf_dir, "ratings", "viewers"), gender
    )
    return cohort_df.select("rating_id", *PAIR_KEY, "rating")


COHORT_RATINGS_SQL = """
SELECT rating_id, user_id, movie_id, rating FROM ratings
WHERE user_id IN (SELECT user_id FROM viewers WHERE gender = 'F')"""


def holdout_split(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the current ratings as ``train`` and ``test`` tables and return their union."""
    holdout = inputs.read_holdout(spark, sf_dir)
    output_dir = resolve_output_path(spark, output)
    train_df = write_and_reload(holdout.train, f"{output_dir}/train")
    test_df = write_and_reload(
        holdout.truth.withColumnRenamed("actual", "rating"), f"{output_dir}/test"
    )
    return train_df.selectExpr("*", "'train' AS subset").union(
        test_df.selectExpr("*", "'test'")
    )


HOLDOUT_SPLIT_SQL = f"""
WITH {HOLDOUT_CTES}
SELECT *, 'train' AS subset FROM train
UNION ALL SELECT *, 'test' FROM tests WHERE actual IS NOT NULL"""


def user_training_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each user's mean training rating, the fallback for all predictors."""
    test_pairs_df = read_table(spark, sf_dir, "test_pairs")
    train_df = ratings.training_ratings(
        inputs.read_current_ratings(spark, sf_dir), test_pairs_df
    )
    return ratings.user_means(train_df)


USER_TRAINING_MEANS_SQL = f"""
WITH {HOLDOUT_CTES}
SELECT user_id, count(*) AS n_ratings, sum(rating) / count(*) AS mean_rating
FROM train GROUP BY ALL"""


def movie_gender_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each movie's female and male mean ratings and their difference."""
    return summaries.gender_gap(*_read_tables(spark, sf_dir, "ratings", "viewers"))


MOVIE_GENDER_GAP_SQL = """
SELECT movie_id, count(*) FILTER (gender = 'F') AS n_female, count(*) FILTER (gender = 'M') n_male,
    sum(rating) FILTER (gender = 'F') / n_female AS mean_female,
    sum(rating) FILTER (gender = 'M') / n_male AS mean_male,
    round(mean_female - mean_male, 9) AS gap
FROM ratings JOIN viewers USING (user_id) WHERE movie_id IS NOT NULL AND rating IS NOT NULL
GROUP BY movie_id HAVING n_female > 0 AND n_male > 0"""


def top_movies_by_genres_gender(
    spark: SparkSession, sf_dir: str, count: int = 10, min_ratings: int = 5
) -> DataFrame:
    """Return the top-rated movies per genres value and gender, along with the group mean."""
    table_dfs = _read_tables(spark, sf_dir, "ratings", "viewers", "movies")
    return summaries.top_movies(*table_dfs, count, min_ratings)


TOP_MOVIES_BY_GENRES_GENDER_SQL = f"""
WITH {DESCRIBED_CTE},
totals AS (
    SELECT genres, gender, movie_id, count(*) AS n_ratings, sum(rating) / count(*) AS mean_rating,
        sum(sum(rating)) OVER peers / sum(count(*)) OVER peers AS group_mean
    FROM described GROUP BY genres, gender, movie_id WINDOW peers AS (PARTITION BY genres, gender))
SELECT genres, gender, row_number() OVER (
        PARTITION BY genres, gender ORDER BY round(mean_rating, 9) DESC, movie_id)::INT movie_rank,
    movie_id, n_ratings, mean_rating, group_mean
FROM totals WHERE n_ratings >= 5 QUALIFY movie_rank <= 10"""


def approx_genres_audience(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the approximate distinct user count per genres value and gender."""
    return summaries.genres_audience(
        *_read_tables(spark, sf_dir, "ratings", "viewers", "movies")
    )
