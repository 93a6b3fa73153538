"""Distance and centroid-linkage clustering queries over labelled points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmine.functions.numbers import round_half_up
from reelmine.jobs.clustering import classify_points, point_clusters, train_clusters
from reelmine.operators import clusters, linkage
from reelmine.operators.grid import pairs_within
from reelmine.operators.nearest import nearest_points
from reelmine.plans.joins import lookup_join
from reelmine.queries.inputs import resolve_output_path
from reelmine.sources.tables import read_file_lines, read_table, table_path

_DIMENSIONS = 4

_MEASURED_CTES = """measured AS (
    SELECT * FROM specimens
    WHERE len(features) = 4 AND len(list_filter(features, lambda x: isfinite(x))) = 4),
plotted AS (SELECT * FROM measured WHERE plot_id IS NOT NULL)"""

_GAPS = (
    f"(a.features[{axis}] - b.features[{axis}])" for axis in range(1, _DIMENSIONS + 1)
)
_DISTANCE = "sqrt(" + " + ".join(f"{diff} * {diff}" for diff in _GAPS) + ")"


def _read_complete_specimens(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clusters.complete_points(read_table(spark, sf_dir, "specimens"), _DIMENSIONS)


def _read_specimens_with_plot(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _read_complete_specimens(spark, sf_dir).where("plot_id IS NOT NULL")


def point_clustering_job(
    spark: SparkSession, sf_dir: str, k: int = 3, output: str | None = None
) -> DataFrame:
    """Group the points file into ``k`` labelled clusters and report the misassigned points."""
    lines = read_file_lines(spark, sf_dir, "point_lines")
    return point_clusters(
        spark, lines, k, resolve_output_path(spark, output)
    ).table.selectExpr(
        "point_id AS line_id", "label", "cluster_id", "cluster_name", "is_wrong"
    )


def point_classification_job(
    spark: SparkSession, sf_dir: str, k: int = 3, output: str | None = None
) -> DataFrame:
    """Train a cluster model on the points file and assign each specimen to its nearest cluster.

    Writes the clusters to ``model`` and the assignments to ``assigned`` under ``output``.
    """
    output_dir = resolve_output_path(spark, output)
    specimens_path = table_path(sf_dir, "specimens")
    train_clusters(
        spark, read_file_lines(spark, sf_dir, "point_lines"), k, f"{output_dir}/model"
    )
    return classify_points(
        spark, f"{output_dir}/model", specimens_path, f"{output_dir}/assigned"
    ).table


def plot_pairwise_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Euclidean distance between each pair of specimens in the same plot."""
    return clusters.pairwise_distances(
        _read_specimens_with_plot(spark, sf_dir), "plot_id", _DIMENSIONS
    )


PLOT_PAIRWISE_DISTANCES_SQL = f"""
WITH {_MEASURED_CTES}
SELECT a.point_id AS point_a, b.point_id AS point_b, plot_id, {_DISTANCE} AS distance
FROM plotted a JOIN plotted b USING (plot_id) WHERE a.point_id < b.point_id"""


def close_specimen_pairs(
    spark: SparkSession, sf_dir: str, max_distance: float = 0.02
) -> DataFrame:
    """Find near-duplicate specimen pairs, at most ``max_distance`` apart, across all plots."""
    return pairs_within(
        _read_complete_specimens(spark, sf_dir), [], _DIMENSIONS, max_distance
    )


CLOSE_SPECIMEN_PAIRS_SQL = f"""
WITH {_MEASURED_CTES}
SELECT a.point_id AS point_a, b.point_id AS point_b, {_DISTANCE} AS distance
FROM measured a JOIN measured b ON a.point_id < b.point_id WHERE round(distance, 9) <= 0.02"""


def nearest_specimen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each specimen's nearest neighbour in any plot, to spot duplicates and suspect labels."""
    points = _read_complete_specimens(spark, sf_dir)
    nearest = nearest_points(points.select("point_id", "features"))
    labels = points.selectExpr("point_id AS neighbor_id", "label AS neighbor_label")
    return lookup_join(
        nearest.join(points, "point_id"), labels, "neighbor_id"
    ).selectExpr(
        "point_id", "neighbor_id", "distance", "label = neighbor_label AS same_label"
    )


NEAREST_SPECIMEN_SQL = f"""
WITH {_MEASURED_CTES},
nearest AS (
    SELECT a.point_id, a.label, min({{d: round({_DISTANCE}, 9), id: b.point_id}}) AS best
    FROM measured a JOIN measured b ON a.point_id != b.point_id GROUP BY ALL)
SELECT nearest.point_id, best.id AS neighbor_id, best.d AS distance,
    nearest.label = measured.label AS same_label
FROM nearest JOIN measured ON measured.point_id = best.id"""


def label_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the centroid of each label's embeddings, with one row per dimension."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    coordinates = clusters.centroid_coordinates(embeddings, "label", "embedding")
    return coordinates.withColumn("centroid", round_half_up("centroid"))


LABEL_CENTROIDS_SQL = """
SELECT label, position::INT AS dimension_no, count(*) AS n_values,
    round(avg(x::DOUBLE), 9) AS centroid
FROM (
    SELECT label, unnest(embedding) AS x, generate_subscripts(embedding, 1) AS position
    FROM embeddings)
WHERE label IS NOT NULL AND isfinite(x) GROUP BY ALL"""


def merge_closest_plots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Treat each plot as a cluster and merge the two with the closest centroids."""
    merged = clusters.merge_closest(_read_specimens_with_plot(spark, sf_dir), "plot_id")
    return merged.select("point_id", "plot_id", "cluster_id", "merge_distance")


MERGE_CLOSEST_PLOTS_SQL = f"""
WITH {_MEASURED_CTES},
centres AS (
    SELECT plot_id,
        [avg(features[1]), avg(features[2]), avg(features[3]), avg(features[4])] AS features
    FROM plotted GROUP BY ALL),
closest AS (
    SELECT round({_DISTANCE}, 9) AS merge_distance, a.plot_id AS low, b.plot_id AS high
    FROM centres a JOIN centres b ON a.plot_id < b.plot_id ORDER BY ALL LIMIT 1)
SELECT point_id, plot_id, coalesce(low, plot_id) AS cluster_id, merge_distance
FROM plotted LEFT JOIN closest ON plot_id IN (low, high)"""


def plot_clusters(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Compute ``k`` exact centroid-linkage clusters per plot."""
    points = _read_specimens_with_plot(spark, sf_dir).drop("label")
    return linkage.cluster_groups(points, "plot_id", [k]).select(
        "point_id", "plot_id", "cluster_id", "cluster_size"
    )


def plot_cluster_profiles(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Summarize each plot's ``k`` clusters: size, label, misassigned count and centroid."""
    points = _read_specimens_with_plot(spark, sf_dir)
    profiles = clusters.describe_clusters(
        linkage.cluster_groups(points, "plot_id", [k])
    )
    plots = points.selectExpr("point_id AS cluster_id", "plot_id")
    centroid_cols = (
        round_half_up(f"features[{axis}]").alias(f"x{axis + 1}")
        for axis in range(_DIMENSIONS)
    )
    return profiles.join(plots, "cluster_id").select(
        "plot_id", "cluster_id", "n_points", "label", "n_wrong", *centroid_cols
    )


def plot_merge_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each plot's full dendrogram, which ``cut_history`` can cut at any cluster count."""
    return linkage.merge_history(_read_specimens_with_plot(spark, sf_dir), "plot_id")


def plot_majority_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each plot's most frequent label and count the specimens with a different one."""
    specimens = read_table(spark, sf_dir, "specimens").where("plot_id IS NOT NULL")
    return clusters.majority_labels(specimens, ["plot_id"])


PLOT_MAJORITY_LABELS_SQL = """
WITH counts AS (
    SELECT plot_id, label, count(*) AS n FROM specimens
    WHERE plot_id IS NOT NULL AND label IS NOT NULL GROUP BY ALL)
SELECT plot_id, first(label ORDER BY n DESC, length(label), label) AS label,
    sum(n)::BIGINT AS n_points, (sum(n) - max(n))::BIGINT AS n_wrong
FROM counts GROUP BY ALL"""


def misassigned_by_cluster_count(
    spark: SparkSession, sf_dir: str, max_k: int = 6
) -> DataFrame:
    """Count specimens whose label differs from their cluster's, by number of clusters per plot."""
    k_values = range(1, max_k + 1)
    clustered = linkage.cluster_groups(
        _read_specimens_with_plot(spark, sf_dir), "plot_id", k_values
    )
    return clusters.misassigned_totals(clustered, k_values)
