"""Queries that replay a stored log through the incremental jobs in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmine.queries.graphs import CORATING_GRAPH_SQL
from reelmine.queries.inputs import (
    CURRENT_RATINGS_CTE,
    PAIRS_CTE,
    resolve_output_path,
    read_current_ratings,
)
from reelmine.queries.itemsets import FREQUENT_PAIRS_CTE
from reelmine.queries.predictions import ITEM_BASED_CTES
from reelmine.queries.summaries import DESCRIBED_CTE
from reelmine.sources.tables import read_table, table_path
from reelmine.streaming.current import CurrentRatings
from reelmine.streaming.means import MonthlyGenresMeans, MovieGenderMeans, UserMeans
from reelmine.streaming.models import PredictionService
from reelmine.streaming.pairs import CoratingEdges, FrequentMoviePairs


def current_ratings_upsert(
    spark: SparkSession, sf_dir: str, batches: int = 3, output: str | None = None
) -> DataFrame:
    """Upsert the rating log in batches into a table of the latest rating per user and movie."""
    job = CurrentRatings(spark, resolve_output_path(spark, output))
    return job.replay(table_path(sf_dir, "ratings"), batches)


CURRENT_RATINGS_UPSERT_SQL = """
SELECT user_id, movie_id, rating_id, rating, rated_at FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rating_id DESC) = 1"""


def stream_user_means(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each user's mean rating as new ratings replace old ones."""
    job = UserMeans(spark, resolve_output_path(spark, output))
    return job.replay(table_path(sf_dir, "ratings"))


STREAM_USER_MEANS_SQL = f"""
SELECT user_id, count(*) AS n_ratings, sum(rating) / count(*) AS mean_rating,
    max(rating_id) AS last_rating_id
FROM ({CURRENT_RATINGS_UPSERT_SQL}) GROUP BY ALL"""


def stream_movie_gender_means(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the mean rating per movie and gender as ratings arrive."""
    job = MovieGenderMeans(
        spark, resolve_output_path(spark, output), read_table(spark, sf_dir, "viewers")
    )
    return job.replay(table_path(sf_dir, "ratings"))


STREAM_MOVIE_GENDER_MEANS_SQL = """
SELECT movie_id, gender, count(*) AS n_ratings, sum(rating) / count(*) AS mean_rating
FROM ratings JOIN viewers USING (user_id)
WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND gender IS NOT NULL GROUP BY ALL"""


def stream_monthly_genres_means(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Update mean ratings per month, genres value and gender, handling late and duplicate rows."""
    users_df, movies_df = (
        read_table(spark, sf_dir, name) for name in ("viewers", "movies")
    )
    job = MonthlyGenresMeans(
        spark, resolve_output_path(spark, output), users_df, movies_df
    )
    return job.replay(table_path(sf_dir, "ratings"))


STREAM_MONTHLY_GENRES_MEANS_SQL = f"""
WITH {DESCRIBED_CTE}
SELECT strftime(make_timestamp(epoch_us(rated_at)), '%Y-%m') AS rating_month, genres, gender,
    count(*) AS n_ratings, sum(rating) / count(*) AS mean_rating
FROM (SELECT DISTINCT * FROM described WHERE rated_at IS NOT NULL) GROUP BY ALL"""


def stream_frequent_movie_pairs(
    spark: SparkSession, sf_dir: str, support: int = 12, output: str | None = None
) -> DataFrame:
    """Incrementally update the frequent movie pairs as user baskets grow."""
    job = FrequentMoviePairs(spark, resolve_output_path(spark, output), support)
    return job.replay(table_path(sf_dir, "ratings"))


STREAM_FREQUENT_MOVIE_PAIRS_SQL = (
    f"WITH {PAIRS_CTE}, {FREQUENT_PAIRS_CTE} SELECT * FROM frequent_pairs"
)


def stream_corating_edges(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Update the co-rating graph, adding an edge once two users have three movies in common."""
    job = CoratingEdges(spark, resolve_output_path(spark, output))
    return job.replay(table_path(sf_dir, "ratings"))


STREAM_CORATING_EDGES_SQL = f"SELECT src, dst FROM ({CORATING_GRAPH_SQL})"


def stream_prediction_requests(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save an item-based model, then score a stream of user-movie pairs with it."""
    service = PredictionService(spark, resolve_output_path(spark, output))
    service.build(read_current_ratings(spark, sf_dir))
    return service.replay(table_path(sf_dir, "test_pairs"))


STREAM_PREDICTION_REQUESTS_SQL = f"""
WITH {CURRENT_RATINGS_CTE}, train AS (FROM latest),
tests AS (SELECT DISTINCT * FROM test_pairs WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
{ITEM_BASED_CTES}
SELECT * FROM item_based"""
