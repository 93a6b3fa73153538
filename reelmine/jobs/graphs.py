"""Jobs that compute edge betweenness and communities on the co-rating graph of a ratings CSV.

Only the user and movie fields of each line are read. Users with no edges are excluded.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelmine.jobs.common import FileOptions, Input, JobResult, JobRun, TextInput
from reelmine.operators.communities import best_communities, with_levels
from reelmine.operators.graph import MIN_COMMON_MOVIES, Graph, corating_edges
from reelmine.operators.paths import edge_betweenness
from reelmine.operators.ratings import distinct_pairs
from reelmine.plans.concurrent import run_concurrently
from reelmine.plans.joins import lookup_join
from reelmine.plans.scratch import materialize, row_count
from reelmine.sources.formats import PAIRS_CSV
from reelmine.sources.reports import write_betweenness, write_communities


def _read_graph(run: JobRun, ratings: TextInput, min_common: int) -> Graph:
    [parsed] = run.read(Input("ratings", ratings, PAIRS_CSV))
    return Graph.from_edges(corating_edges(distinct_pairs(parsed.rows), min_common))


def betweenness(
    spark: SparkSession,
    ratings: TextInput,
    output: str,
    min_common: int = MIN_COMMON_MOVIES,
    split: str = "equal",
    options: FileOptions = FileOptions(),
) -> JobResult:
    """Write every edge as ``(src,dst,betweenness)``, at full precision."""
    run = JobRun(spark, options, output)
    scores = edge_betweenness(_read_graph(run, ratings, min_common), split)
    scores = materialize(scores.select("src", "dst", "betweenness"))
    write_betweenness(scores, output, single_file=options.single_file)
    return run.finish(scores, n_edges=row_count(scores))


def communities(
    spark: SparkSession,
    ratings: TextInput,
    output: str,
    min_common: int = MIN_COMMON_MOVIES,
    split: str = "equal",
    options: FileOptions = FileOptions(),
) -> JobResult:
    """Write the communities of the highest-modularity betweenness cut, formatted as ``[1,2,3]``."""
    run = JobRun(spark, options, output)
    graph = _read_graph(run, ratings, min_common)
    membership = materialize(
        best_communities(graph, with_levels(edge_betweenness(graph, split)))
    )
    write_communities(membership, output, single_file=options.single_file)
    return run.finish(membership.withColumnRenamed("vertex", "user_id"))


def betweenness_and_communities(
    spark: SparkSession,
    ratings: TextInput,
    betweenness_output: str,
    communities_output: str,
    min_common: int = MIN_COMMON_MOVIES,
    options: FileOptions = FileOptions(),
) -> JobResult:
    """Write standard edge betweenness truncated to one decimal, and the resulting communities.

    Communities come from the highest-modularity cut on the truncated values. The result has one row
    per edge, with its betweenness and the communities of both endpoints.
    """
    run = JobRun(spark, options, betweenness_output, communities_output)
    graph = _read_graph(run, ratings, min_common)
    scores = with_levels(edge_betweenness(graph), truncate_to=1)
    edges = scores.selectExpr(
        "src", "dst", "CAST(level AS DECIMAL(20, 1)) AS betweenness"
    )

    def write_edges() -> None:
        write_betweenness(
            edges, betweenness_output, decimals=1, single_file=options.single_file
        )

    _, membership = run_concurrently(
        spark, [write_edges, lambda: materialize(best_communities(graph, scores))]
    )
    write_communities(membership, communities_output, ", ", options.single_file)
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges, membership.toDF(endpoint, f"{endpoint}_community"), endpoint
        )
    return run.finish(edges)
