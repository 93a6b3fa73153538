"""Jobs that cluster labelled points and write the named clusters as a report or a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmine.jobs.common import FileOptions, Input, JobResult, JobRun, TextInput
from reelmine.operators.cluster_model import ClusterModel
from reelmine.operators.clusters import name_clusters
from reelmine.operators.linkage import approximate_clusters, cluster_points
from reelmine.plans.scratch import (
    materialize,
    materialize_with_metrics,
    row_count,
    write_and_reload,
)
from reelmine.sources import files
from reelmine.sources.formats import points_format
from reelmine.sources.lines import to_points
from reelmine.sources.reports import write_clusters
from reelmine.sources.tables import SCHEMAS


def _read_points(run: JobRun, points: TextInput, dimensions: int) -> DataFrame:
    [parsed] = run.read(
        Input("points", points, points_format(dimensions), numbered=True)
    )
    return to_points(parsed.rows)


def point_clusters(
    spark: SparkSession,
    points: TextInput,
    k: int,
    output: str,
    dimensions: int = 4,
    approximate: bool = False,
    options: FileOptions = FileOptions(),
) -> JobResult:
    """Find ``k`` centroid-linkage clusters, name them by majority label and count label mismatches.

    Labels are not used for clustering. The result is exact at any input size, unless
    ``approximate`` enables the faster pre-clustering.
    """
    run = JobRun(spark, options, output)
    points_df = _read_points(run, points, dimensions)
    assignments = (approximate_clusters if approximate else cluster_points)(
        points_df, k
    )
    clustered_df = materialize(points_df.join(assignments, "point_id"))
    named_df, metrics = materialize_with_metrics(
        name_clusters(clustered_df), n_wrong="count_if(is_wrong)"
    )
    write_clusters(named_df, output, options.single_file)
    return run.finish(named_df, n_wrong=metrics.n_wrong)


def train_clusters(
    spark: SparkSession,
    points: TextInput,
    k: int,
    output: str,
    dimensions: int = 4,
    options: FileOptions = FileOptions(),
) -> JobResult:
    """Find ``k`` centroid-linkage clusters and save each one's id, name, centroid and radius."""
    run = JobRun(spark, options, output)
    points_df = _read_points(run, points, dimensions)
    clustered_df = points_df.join(cluster_points(points_df, k), "point_id")
    model = ClusterModel.of(clustered_df, dimensions).save(output)
    return run.finish(model.table, n_clusters=row_count(model.table))


def classify_points(
    spark: SparkSession, model: str, points: str, output: str
) -> JobResult:
    """Assign each ``point_id, features, label`` Parquet row to a saved model's nearest cluster."""
    files.require_absent(spark, output)
    points_df = spark.read.schema(SCHEMAS["specimens"]).parquet(points)
    assignments = write_and_reload(
        ClusterModel.load(spark, model).classify(points_df), output
    )
    counts = assignments.selectExpr(
        "count(*) AS n_points",
        "count_if(is_outside) AS n_outside",
        "count_if(is_wrong) AS n_wrong",
    )
    return JobResult(assignments, {"outputs": [output], **counts.first().asDict()})
