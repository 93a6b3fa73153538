"""Incrementally maintain frequent movie pairs and co-rating edges from a stream of ratings.

Keeping a counter for every observed pair would be quadratic in a popular movie's audience or a
heavy user's basket. Instead, the state is the rating history, stored once by user and once by
movie. After each micro-batch, the pairs it may have affected are recounted with the same exact
algorithm as the batch jobs, using only the relevant ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.operators.graph import MIN_COMMON_MOVIES
from reelmine.operators.itemsets import frequent_pairs
from reelmine.operators.overlap import compute_overlaps
from reelmine.operators.ratings import PAIR_KEY, distinct_pairs
from reelmine.plans.joins import lookup_join
from reelmine.plans.ranking import top_n_per_group
from reelmine.plans.scratch import materialize
from reelmine.streaming.base import StreamJob

# If a batch adds more than this share of all ratings, nearly every rating is a candidate anyway.
_LARGE_BATCH_SHARE = 0.2


class _RatingHistoryJob(StreamJob):
    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        schema = "user_id long, movie_id long"
        self.baskets = self.table("baskets", schema, sorted_by="user_id")
        self.audiences = self.table("audiences", schema, sorted_by="movie_id")

    def record(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's new ``user_id, movie_id`` pairs and return their distinct users."""
        incoming = materialize(distinct_pairs(batch_df))
        existing = self.baskets.read(before=batch_id, keys=incoming)
        new_pairs = self.baskets.commit(
            batch_id, incoming.join(existing, PAIR_KEY, "left_anti")
        )
        self.audiences.commit(batch_id, new_pairs)
        return new_pairs.select("user_id").distinct()

    def nearby(self, users: DataFrame, min_common: int, batch_id: int) -> DataFrame:
        """Return the candidate users' ratings of the movies that ``users`` have rated.

        Candidates are found by prefix filtering: anyone who shares ``min_common`` movies with a
        user has rated one outside that user's ``min_common - 1`` most popular. The audience of a
        very popular movie is therefore counted, but never copied or searched. After a large batch,
        filtering would cost more than it saves, so all ratings are returned instead.
        """
        next_batch_id = batch_id + 1
        n_before, n_after = (
            self.baskets.read(bound).count() for bound in (batch_id, next_batch_id)
        )
        if n_after - n_before > _LARGE_BATCH_SHARE * n_after:
            return self.baskets.read(next_batch_id)
        user_ratings = materialize(self.baskets.read(next_batch_id, keys=users))
        movies = user_ratings.select("movie_id").distinct()
        movie_counts = materialize(
            self.audiences.read(next_batch_id, keys=movies).groupBy("movie_id").count()
        )
        with_counts = lookup_join(user_ratings, movie_counts, "movie_id")
        popularity_order = [F.desc("count"), "movie_id"]
        most_popular = top_n_per_group(
            with_counts, ["user_id"], popularity_order, min_common - 1
        )
        prefix_movies = materialize(
            user_ratings.join(most_popular, PAIR_KEY, "left_anti")
            .select("movie_id")
            .distinct()
        )
        candidates = materialize(
            self.audiences.read(next_batch_id, keys=prefix_movies)
            .select("user_id")
            .distinct()
        )
        return lookup_join(
            self.baskets.read(next_batch_id, keys=candidates),
            movie_counts,
            "movie_id",
            "left_semi",
        )


class FrequentMoviePairs(_RatingHistoryJob):
    """Maintain ``movie_a, movie_b, support`` for pairs co-rated by at least ``support`` users."""

    def __init__(self, spark: SparkSession, state_dir: str, support: int) -> None:
        super().__init__(spark, state_dir)
        self.support = support
        schema = "movie_a long, movie_b long, support long"
        self.pairs = self.table(
            "pairs", schema, "movie_a", "movie_b", sorted_by="movie_a"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Support can only increase for pairs within a basket that this batch updated. Those pairs
        # are fully recounted. Any other count is at most the stored value and is ignored.
        candidate_ratings = self.nearby(self.record(batch_df, batch_id), 2, batch_id)
        frequent = frequent_pairs(
            candidate_ratings.toDF("basket", "item"), self.support
        )
        counts = materialize(
            frequent.selectExpr("items[0] movie_a", "items[1] movie_b", "support")
        )
        join_keys = list(self.pairs.key)
        stored = self.pairs.read(before=batch_id, keys=counts.select(*join_keys)).toDF(
            *join_keys, "stored"
        )
        updates = counts.join(stored, join_keys, "left").where(
            "support > coalesce(stored, 0)"
        )
        self.pairs.commit(batch_id, updates.drop("stored"))

    def result(self) -> DataFrame:
        return self.pairs.read()


class CoratingEdges(_RatingHistoryJob):
    """Maintain ``src, dst`` co-rating edges. Each is written in the batch where it first qualifies."""

    def __init__(
        self, spark: SparkSession, state_dir: str, min_common: int = MIN_COMMON_MOVIES
    ) -> None:
        super().__init__(spark, state_dir)
        self.min_common = min_common
        self.edges = self.table("edges", "src long, dst long", sorted_by="src")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # At least one endpoint of a new edge is a user with a new rating in this batch.
        updated_users = self.record(batch_df, batch_id)
        candidate_ratings = self.nearby(updated_users, self.min_common, batch_id)
        entries = lookup_join(
            candidate_ratings,
            updated_users.selectExpr("*", "1 AS grew"),
            "user_id",
            "left",
        ).selectExpr(
            "user_id AS entity", "movie_id AS key", "grew IS NOT NULL AS wanted"
        )
        overlaps = compute_overlaps(materialize(entries), self.min_common)
        edges = materialize(overlaps.selectExpr("entity_a AS src", "entity_b AS dst"))
        existing = self.edges.read(before=batch_id, keys=edges)
        self.edges.commit(batch_id, edges.join(existing, ["src", "dst"], "left_anti"))

    def result(self) -> DataFrame:
        return self.edges.read()
