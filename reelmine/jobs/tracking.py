"""Job that keeps stored user communities in sync with a growing rating log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmine.jobs.common import JobResult
from reelmine.operators.communities import best_communities, with_levels
from reelmine.operators.graph import MIN_COMMON_MOVIES, Graph, corating_edges
from reelmine.operators.paths import edge_betweenness
from reelmine.operators.ratings import distinct_pairs
from reelmine.operators.tracking import CommunityStore, community_changes
from reelmine.plans.scratch import materialize, write_and_reload
from reelmine.sources import files
from reelmine.sources.tables import SCHEMAS


def detect_user_communities(
    ratings: DataFrame, min_common: int = MIN_COMMON_MOVIES
) -> DataFrame:
    """Return materialized ``user_id, community_id`` rows for the co-rating graph.

    Communities come from the highest-modularity betweenness cut.
    """
    graph = Graph.from_edges(corating_edges(distinct_pairs(ratings), min_common))
    membership = best_communities(graph, with_levels(edge_betweenness(graph)))
    return materialize(membership.toDF("user_id", "community_id"))


def track_communities(
    spark: SparkSession,
    communities: str,
    ratings: str,
    output: str,
    min_common: int = MIN_COMMON_MOVIES,
) -> JobResult:
    """Update the community store from a Parquet rating log and write a change log.

    The first run initializes the store. The change log is written before the store is modified, so
    every update is recorded and an interrupted run can be retried with a new output path.
    """
    files.require_absent(spark, output)
    store = CommunityStore(spark, communities)
    membership = detect_user_communities(
        spark.read.schema(SCHEMAS["ratings"]).parquet(ratings), min_common
    )
    changes = write_and_reload(community_changes(store.read(), membership), output)
    change_counts = dict(sorted(changes.groupBy("change_kind").count().collect()))
    report = {
        "outputs": [output, communities],
        "n_updated": store.apply(changes),
        "users": change_counts,
    }
    return JobResult(changes, report)
