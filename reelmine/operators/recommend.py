"""Top-N recommendations of unrated movies, from the item-based model or by popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.numbers import round_half_up
from reelmine.operators.overlap import orient_pairs_by_size, join_shared_keys
from reelmine.operators.predictors import ITEM_BASED_ESTIMATE
from reelmine.operators.ratings import PAIR_KEY
from reelmine.plans.joins import lookup_join, union_all
from reelmine.plans.ranking import numbered, top_n_per_group
from reelmine.plans.scratch import materialize, materialize_split, row_count
from reelmine.plans.shuffles import spread
from reelmine.settings import HOT_KEY_ROWS, require_positive

_RANKING_DECIMALS = 6
# Estimated number of votes per rating. Only used to choose the number of tasks.
_VOTES_PER_RATING = 5
_VOTE_COLUMNS = [*PAIR_KEY, "neighbor_id", "similarity", "rating"]


def recommend_item_based(
    ratings: DataFrame, model: DataFrame, count: int = 5
) -> DataFrame:
    """Return ``user_id, movie_rank, movie_id, prediction`` for each user's top unrated movies.

    A candidate is a movie with a neighbour that the user rated; that rating is a *vote* for it.
    Predictions are rounded to 6 decimals, and ties are broken by the larger movie id.

    A very popular movie is both rated by most users and a neighbour of many movies, so generating
    all its votes would produce O(users * movies) rows. For these *hubs* (hot join keys), votes are
    generated only where they can affect the result.
    """
    require_positive(count=count)
    ratings = materialize(ratings)
    model = materialize(model)
    in_degrees = model.groupBy("neighbor_id").agg(F.expr("count(*) AS n_followers"))
    links = lookup_join(
        model.select("movie_id", "neighbor_id", "similarity"), in_degrees, "neighbor_id"
    )
    hub_links, non_hub_links = materialize_split(
        links, f"n_followers > {HOT_KEY_ROWS.of(model)}"
    )

    neighbor_ratings = ratings.selectExpr(
        "user_id", "movie_id AS neighbor_id", "rating"
    )
    votes = lookup_join(neighbor_ratings, non_hub_links, "neighbor_id").select(
        *_VOTE_COLUMNS
    )
    if row_count(hub_links):
        votes = votes.unionByName(
            _hub_votes(neighbor_ratings, non_hub_links, hub_links, count)
        )
    candidates = (
        spread(votes, _VOTES_PER_RATING * row_count(ratings), PAIR_KEY)
        .groupBy(*PAIR_KEY)
        .agg(round_half_up(ITEM_BASED_ESTIMATE, _RANKING_DECIMALS).alias("prediction"))
        .join(ratings, PAIR_KEY, "left_anti")
    )
    order = [F.desc("prediction"), F.desc("movie_id")]
    return top_n_per_group(candidates, ["user_id"], order, count, "movie_rank").select(
        "user_id", "movie_rank", "movie_id", "prediction"
    )


def recommend_popular(
    ratings: DataFrame, users: DataFrame, count: int = 5
) -> DataFrame:
    """Return ``user_id, movie_rank, movie_id`` for the most rated movies each user has not rated.

    Ties are broken by the larger movie id, and users with no ratings are omitted. For a user with
    n ratings, only the top n + ``count`` movies in the popularity ranking need to be considered.
    """
    require_positive(count=count)
    ratings = materialize(ratings)
    rating_counts = ratings.groupBy("movie_id").count()
    ranked_movies = numbered(
        rating_counts, [], [F.desc("count"), F.desc("movie_id")], "position"
    )
    user_ratings = lookup_join(ratings, users.select("user_id"), "user_id", "left_semi")
    rank_limits = user_ratings.groupBy("user_id").agg(
        F.expr(f"count(*) + {count} AS reach")
    )
    unrated = _join_up_to_position(rank_limits, ranked_movies, []).join(
        user_ratings, PAIR_KEY, "left_anti"
    )
    top_movies = top_n_per_group(
        unrated, ["user_id"], ["position"], count, "movie_rank"
    )
    return top_movies.select("user_id", "movie_rank", "movie_id")


def _join_up_to_position(
    rank_limits: DataFrame, ranked_rows: DataFrame, on: list[str]
) -> DataFrame:
    """Range-join ``rank_limits`` to ``ranked_rows`` on the given keys and ``position <= reach``.

    Positions are bucketed by powers of two, so even a large ``reach`` explodes into few rows.
    """
    exploded_limits = rank_limits.selectExpr(
        "*", "explode(sequence(1, length(bin(reach)))) AS page"
    )
    bucketed_rows = ranked_rows.selectExpr("*", "length(bin(position)) AS page")
    return lookup_join(exploded_limits, bucketed_rows, [*on, "page"]).where(
        "position <= reach"
    )


def _hub_votes(
    neighbor_ratings: DataFrame,
    non_hub_links: DataFrame,
    hub_links: DataFrame,
    count: int,
) -> DataFrame:
    """Return the hub votes that can affect the recommendations.

    All votes are kept for *contested* movies: those that the user already rated or that also get
    another vote. Every other movie linked to a hub is predicted at exactly the user's rating of
    that hub, so only the ``count`` with the largest ids can be recommended. Taking the hub's first
    ``count + n_contested`` linked movies by descending id is guaranteed to include them.
    """
    rating_key = ["user_id", "neighbor_id"]
    linked_movies = materialize(hub_links.select("movie_id").distinct())
    hubs = hub_links.select("neighbor_id").distinct()
    hub_ratings = materialize(
        lookup_join(neighbor_ratings, hubs, "neighbor_id", "left_semi")
    )
    contested_pairs = union_all(
        df.select(*PAIR_KEY)
        for df in (
            lookup_join(
                neighbor_ratings.withColumnRenamed("neighbor_id", "movie_id"),
                linked_movies,
                "movie_id",
            ),
            lookup_join(
                neighbor_ratings,
                non_hub_links.join(linked_movies, "movie_id"),
                "neighbor_id",
            ),
            _find_multi_hub_candidates(hub_ratings, hub_links),
        )
    ).distinct()
    contested_votes = materialize(
        lookup_join(
            lookup_join(contested_pairs, hub_links, "movie_id"), hub_ratings, rating_key
        ).select(*_VOTE_COLUMNS)
    )

    ranked_links = numbered(
        hub_links, ["neighbor_id"], [F.desc("movie_id")], "position"
    )
    contested_counts = contested_votes.groupBy(*rating_key).agg(
        F.expr("count(*) AS n_contested")
    )
    rank_limits = hub_ratings.join(contested_counts, rating_key, "left").selectExpr(
        "*", f"{count} + coalesce(n_contested, 0) AS reach"
    )
    top_ranked_votes = _join_up_to_position(rank_limits, ranked_links, ["neighbor_id"])
    return contested_votes.unionByName(
        top_ranked_votes.select(*_VOTE_COLUMNS)
    ).distinct()


def _find_multi_hub_candidates(
    hub_ratings: DataFrame, hub_links: DataFrame
) -> DataFrame:
    """Return ``user_id, movie_id`` where the user rated at least two of the movie's hub neighbours.

    Each movie has few neighbours, which keeps the self-join small.
    """
    hub_pair_key = ["entity_a", "entity_b"]
    left, right = (
        hub_links.selectExpr("movie_id", f"neighbor_id AS {column}")
        for column in hub_pair_key
    )
    hub_pairs = left.join(right, "movie_id").where("entity_a < entity_b")
    raters = hub_ratings.selectExpr("neighbor_id AS entity", "user_id AS key")
    common_raters = join_shared_keys(
        orient_pairs_by_size(hub_pairs.select(*hub_pair_key).distinct(), raters), raters
    )
    return lookup_join(common_raters, hub_pairs, hub_pair_key).selectExpr(
        "key AS user_id", "movie_id"
    )
