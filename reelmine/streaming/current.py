"""Maintain the latest rating for each user-movie pair from the rating log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.operators.ratings import IS_COMPLETE, PAIR_KEY
from reelmine.plans.scratch import materialize
from reelmine.streaming.base import StreamJob

_CURRENT_RATINGS_SCHEMA = (
    "user_id long, movie_id long, rating_id long, rating double, rated_at timestamp"
)


class CurrentRatings(StreamJob):
    """Upserts a rating log, keeping the complete row with the highest ``rating_id`` per pair.

    Upserts are idempotent and independent of batch order and boundaries. Rows missing a user,
    movie or rating are quarantined in ``rejected`` and never overwrite stored ratings.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"{_CURRENT_RATINGS_SCHEMA}, replaced_rating double"
        self.ratings = self.table("ratings", schema, *PAIR_KEY, sorted_by="user_id")
        self.rejected = self.table("rejected", self.input_schema, "rating_id")

    def upsert(self, batch_df: DataFrame) -> None:
        """Merge a batch outside a stream. Do not mix this with streaming into the same folder."""
        self.apply(batch_df, self.ratings.next_batch())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # The rejected table is keyed, so repeated writes are idempotent. It uses its own batch IDs
        # so that rows are recorded even if an interrupted upsert is followed by a different batch.
        incomplete_df = batch_df.where(f"NOT ({IS_COMPLETE})").distinct()
        self.rejected.commit(self.rejected.next_batch(), incomplete_df)
        self.merge(batch_df, batch_id)

    def merge(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert new or more recent ratings and return them with their ``replaced_rating``."""
        latest_df = materialize(
            batch_df.where(IS_COMPLETE)
            .groupBy(*PAIR_KEY)
            .agg(
                F.expr("max(rating_id) AS rating_id"),
                F.expr("max_by(rating, rating_id) AS rating"),
                F.expr("max_by(rated_at, rating_id) AS rated_at"),
            )
        )
        stored_df = self.ratings.read(
            before=batch_id, keys=latest_df.select(*PAIR_KEY)
        ).selectExpr(*PAIR_KEY, "rating_id AS stored_id", "rating AS replaced_rating")
        joined_df = latest_df.join(stored_df, PAIR_KEY, "left")
        upserts = joined_df.where("stored_id IS NULL OR rating_id > stored_id").drop(
            "stored_id"
        )
        return self.ratings.commit(batch_id, upserts)

    def result(self) -> DataFrame:
        return self.ratings.read().drop("replaced_rating")
