"""Track communities across successive snapshots of a graph.

A community's id is its smallest member, so ids are not stable when membership changes. An old
community's *successor* is the new community that contains the largest number of its members, with
ties broken by smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.plans.joins import lookup_join
from reelmine.plans.scratch import materialize, row_count
from reelmine.sources.batch_table import BatchTable


def community_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two ``user_id, community_id`` snapshots, returning one row per user in either.

    The result has ``user_id, community_id, old_community_id, successor_id, change_kind``.
    ``change_kind`` is 'stayed' for a user in the successor of their old community, 'moved' for a
    user in any other community, 'joined' for a new user and 'left' for a removed user.
    """
    joined = new_df.join(
        old_df.withColumnRenamed("community_id", "old_community_id"), "user_id", "full"
    )
    joined = materialize(joined)
    successors = (
        joined.dropna()
        .groupBy("old_community_id", "community_id")
        .count()
        .groupBy("old_community_id")
        .agg(F.expr("min(struct(-count, community_id)).community_id AS successor_id"))
    )
    return lookup_join(joined, successors, "old_community_id", "left").selectExpr(
        "*",
        """CASE WHEN old_community_id IS NULL THEN 'joined'
                WHEN community_id IS NULL THEN 'left'
                WHEN community_id = successor_id THEN 'stayed'
                ELSE 'moved' END AS change_kind""",
    )


class CommunityStore:
    """File-backed store of each user's community. Updates atomically write only changed rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = BatchTable(
            spark, path, "user_id long, community_id long", key=["user_id"]
        )

    def read(self) -> DataFrame:
        """Return a snapshot of ``user_id, community_id`` that is unaffected by later updates."""
        return self._table.read().where("community_id IS NOT NULL")

    def apply(self, changes: DataFrame) -> int:
        """Upsert each user's ``community_id`` and return the number of changed rows.

        A null ``community_id`` deletes the assignment. The operation is idempotent: reapplying the
        same changes writes nothing.
        """
        stored = self.read().withColumnRenamed("community_id", "stored_id")
        changed_rows = materialize(
            changes.select("user_id", "community_id")
            .join(stored, "user_id", "left")
            .where("NOT community_id <=> stored_id")
            .drop("stored_id")
        )
        if row_count(changed_rows):
            self._table.commit(self._table.next_batch(), changed_rows)
        return row_count(changed_rows)
