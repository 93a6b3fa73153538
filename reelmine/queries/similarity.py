"""Queries for user similarity, movie similarity and nearest-neighbor models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.operators.neighbors import nearest_neighbors
from reelmine.operators.ratings import current_ratings
from reelmine.operators.similarity import (
    cosine_similarity,
    jaccard_similarity,
    pearson_similarity,
)
from reelmine.plans.scratch import materialize
from reelmine.queries.inputs import (
    CURRENT_RATINGS_CTE,
    PAIRS_CTE,
    resolve_output_path,
    read_current_ratings,
    read_pairs,
)
from reelmine.sources.tables import read_table
from reelmine.streaming.models import StoredItemModel


def pearson_sql(ratings: str, entity_col: str, key: str) -> str:
    """Build a subquery of ``a, b, n_common, mean_a, mean_b, similarity`` per ordered pair."""
    return f"""(
    SELECT x.{entity_col} AS a, y.{entity_col} AS b, count(*) AS n_common,
        sum(x.rating) / count(*) AS mean_a, sum(y.rating) / count(*) AS mean_b,
        CASE WHEN min(x.rating) = max(x.rating) OR min(y.rating) = max(y.rating) THEN 0
            ELSE round(corr(x.rating, y.rating), 9) + 0 END AS similarity
    FROM {ratings} x JOIN {ratings} y ON x.{key} = y.{key} AND x.{entity_col} != y.{entity_col}
    GROUP BY ALL)"""


def jaccard_sql(pairs: str, entity_col: str, key: str) -> str:
    """Build a subquery of ``a, b, n_a, n_b, n_common, similarity`` per ordered pair."""
    with_counts = (
        f"(SELECT *, count(*) OVER (PARTITION BY {entity_col}) AS n FROM {pairs})"
    )
    return f"""(
    SELECT x.{entity_col} AS a, y.{entity_col} AS b, x.n AS n_a, y.n AS n_b, count(*) AS n_common,
        count(*) / (x.n + y.n - count(*)) AS similarity
    FROM {with_counts} x JOIN {with_counts} y ON x.{key} = y.{key} AND x.{entity_col} != y.{entity_col}
    GROUP BY 1, 2, 3, 4)"""


def cosine_sql(ratings: str, entity_col: str = "movie_id", key: str = "user_id") -> str:
    """Build a subquery of ``a, b, n_common, similarity, similarity_sqrt_sum`` per ordered pair."""
    with_norms = f"""(
    SELECT *, sqrt(sum(rating * rating) OVER own) AS norm, sqrt(sum(rating) OVER own) AS root
    FROM {ratings} WINDOW own AS (PARTITION BY {entity_col}))"""
    return f"""(
    SELECT x.{entity_col} AS a, y.{entity_col} AS b, count(*) AS n_common,
        least(sum(x.rating * y.rating) / max(x.norm * y.norm), 1) AS similarity,
        sum(x.rating * y.rating) / max(x.root * y.root) AS similarity_sqrt_sum
    FROM {with_norms} x JOIN {with_norms} y ON x.{key} = y.{key} AND x.{entity_col} != y.{entity_col}
    GROUP BY ALL)"""


def neighbors_sql(similarity_sql: str, entity_col: str, count: int | None) -> str:
    """Rank a similarity subquery into ``<entity_col>, neighbor_rank, neighbor_id, similarity``."""
    return f"""(
    SELECT a AS {entity_col},
        row_number() OVER (PARTITION BY a ORDER BY score DESC, b DESC)::INT AS neighbor_rank,
        b AS neighbor_id, score AS similarity
    FROM (SELECT a, b, round(similarity, 9) AS score FROM {similarity_sql}) WHERE score != 0
    {f"QUALIFY neighbor_rank <= {count}" if count else ""})"""


def item_model_sql(ratings: str) -> str:
    """Build a subquery of each movie's top three neighbors by Pearson correlation."""
    return neighbors_sql(pearson_sql(ratings, "movie_id", "user_id"), "movie_id", 3)


def user_pearson_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute Pearson correlation over co-rated movies for user pairs that share at least two."""
    return pearson_similarity(read_current_ratings(spark, sf_dir), "user", min_common=2)


USER_PEARSON_SIMILARITY_SQL = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT * RENAME (a AS user_a, b AS user_b) FROM {pearson_sql("latest", "user_id", "movie_id")}
WHERE a < b AND n_common >= 2"""


def movie_pearson_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute Pearson correlation over common users for movie pairs that share at least one."""
    return pearson_similarity(read_current_ratings(spark, sf_dir), "movie")


MOVIE_PEARSON_SIMILARITY_SQL = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT * RENAME (a AS movie_a, b AS movie_b) FROM {pearson_sql("latest", "movie_id", "user_id")}
WHERE a < b"""


def movie_cosine_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute movie cosine similarity, plus a variant normalized by ``sqrt(sum(rating))``."""
    return cosine_similarity(read_current_ratings(spark, sf_dir), "movie")


MOVIE_COSINE_SIMILARITY_SQL = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT * RENAME (a AS movie_a, b AS movie_b) FROM {cosine_sql("latest")} WHERE a < b"""


def similar_movie_pairs(
    spark: SparkSession, sf_dir: str, min_similarity: float = 0.7
) -> DataFrame:
    """Find movie pairs with high cosine similarity, avoiding a full self-join on heavy users."""
    return cosine_similarity(
        read_current_ratings(spark, sf_dir), "movie", min_similarity=min_similarity
    )


SIMILAR_MOVIE_PAIRS_SQL = (
    f"{MOVIE_COSINE_SIMILARITY_SQL} AND round(similarity, 9) >= 0.7"
)


def movie_jaccard_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute Jaccard similarity between movies' sets of users, ignoring rating values."""
    return jaccard_similarity(read_pairs(spark, sf_dir), "movie")


MOVIE_JACCARD_SIMILARITY_SQL = f"""
WITH {PAIRS_CTE}
SELECT * RENAME (a AS movie_a, b AS movie_b) FROM {jaccard_sql("pairs", "movie_id", "user_id")}
WHERE a < b"""


def approx_similar_users(
    spark: SparkSession, sf_dir: str, min_common: int = 3, min_similarity: float = 0.5
) -> DataFrame:
    """Find user pairs with high Jaccard similarity. Prefix and size filtering miss no matches."""
    pairs_df = jaccard_similarity(
        read_pairs(spark, sf_dir), "user", min_common, min_similarity
    )
    return pairs_df.drop("n_a", "n_b")


APPROX_SIMILAR_USERS_SQL = f"""
WITH {PAIRS_CTE}
SELECT a AS user_a, b AS user_b, n_common, similarity
FROM {jaccard_sql("pairs", "user_id", "movie_id")}
WHERE a < b AND n_common >= 3 AND similarity >= 0.5"""


def user_pearson_neighbors(
    spark: SparkSession, sf_dir: str, count: int | None = None
) -> DataFrame:
    """Rank each user's neighbors by Pearson correlation, keeping the top ``count`` if given."""
    neighbors_df = nearest_neighbors(
        read_current_ratings(spark, sf_dir), "user", "pearson", count
    )
    return neighbors_df.select("user_id", "neighbor_id", "similarity", "neighbor_rank")


USER_PEARSON_NEIGHBORS_SQL = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT user_id, neighbor_id, similarity, neighbor_rank
FROM {neighbors_sql(pearson_sql("latest", "user_id", "movie_id"), "user_id", None)}"""


def user_jaccard_neighbors(
    spark: SparkSession, sf_dir: str, count: int = 3
) -> DataFrame:
    """Return each user's nearest neighbors by Jaccard similarity; one common movie is enough."""
    return nearest_neighbors(read_pairs(spark, sf_dir), "user", "jaccard", count)


USER_JACCARD_NEIGHBORS_SQL = f"""
WITH {PAIRS_CTE}
SELECT * FROM {neighbors_sql(jaccard_sql("pairs", "user_id", "movie_id"), "user_id", 3)}"""


def user_cosine_neighbors(
    spark: SparkSession, sf_dir: str, count: int = 3
) -> DataFrame:
    """Return each user's nearest neighbors by cosine, which also handles zero-variance ratings."""
    return nearest_neighbors(
        read_current_ratings(spark, sf_dir), "user", "cosine", count
    )


USER_COSINE_NEIGHBORS_SQL = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT * FROM {neighbors_sql(cosine_sql("latest", "user_id", "movie_id"), "user_id", 3)}"""


def movie_neighbor_model(
    spark: SparkSession,
    sf_dir: str,
    measure: str = "pearson",
    count: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Save the item-based model: each movie's nearest neighbors with normalized weights."""
    model = StoredItemModel(spark, resolve_output_path(spark, output), measure, count)
    model.refresh(read_current_ratings(spark, sf_dir))
    return model.read()


MOVIE_NEIGHBOR_MODEL_SQL = f"""
WITH {CURRENT_RATINGS_CTE},
model AS (
    SELECT *, round(sum(similarity) OVER (PARTITION BY movie_id), 9) AS total
    FROM {item_model_sql("latest")})
SELECT * EXCLUDE (total), if(total > 0, similarity / total, similarity) AS weight FROM model"""


def movie_neighbors_refresh(
    spark: SparkSession,
    sf_dir: str,
    old_before: str = "2023-07-01T00:00:00Z",
    output: str | None = None,
) -> DataFrame:
    """Save a model of the ratings before ``old_before``, refresh it and return the changes."""
    ratings_df = read_table(spark, sf_dir, "ratings")
    is_before_cutoff = F.col("rated_at") < F.to_timestamp(F.lit(old_before))
    old_ratings_df = materialize(current_ratings(ratings_df.where(is_before_cutoff)))
    model = StoredItemModel(spark, resolve_output_path(spark, output))
    model.refresh(old_ratings_df)
    return model.refresh(current_ratings(ratings_df), old_ratings_df)


MOVIE_NEIGHBORS_REFRESH_SQL = f"""
WITH {CURRENT_RATINGS_CTE},
earlier AS (
    SELECT user_id, movie_id, arg_max(rating, rating_id) AS rating FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
        AND epoch_us(rated_at) < epoch_us(TIMESTAMP '2023-07-01')
    GROUP BY ALL),
o AS {item_model_sql("earlier")},
n AS {item_model_sql("latest")}
SELECT movie_id, neighbor_id, o.similarity AS old_similarity, n.similarity AS new_similarity,
    CASE WHEN o.similarity IS NULL THEN 'added' WHEN n.similarity IS NULL THEN 'removed'
        WHEN o.similarity = n.similarity THEN 'kept' ELSE 'updated' END AS change_kind
FROM o FULL JOIN n USING (movie_id, neighbor_id)"""
