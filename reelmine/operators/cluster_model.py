"""A persistable model of named clusters that classifies new points without reclustering."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.functions.arrays import euclidean_distance
from reelmine.functions.numbers import round_half_up
from reelmine.operators.clusters import complete_points, describe_clusters
from reelmine.operators.nearest import Cells
from reelmine.plans.joins import lookup_join
from reelmine.plans.scratch import materialize, write_and_reload

CLUSTERS_SCHEMA = (
    "cluster_id long, cluster_name string, centroid array<double>, radius double"
)

# Inline up to this many centroid coordinates as plan literals to avoid shuffling the points.
_MAX_INLINED_COORDINATES = 128


@dataclass(frozen=True)
class ClusterModel:
    """A cluster model with one ``CLUSTERS_SCHEMA`` row per cluster.

    A cluster's radius is the distance from its centroid to its farthest member. All distances are
    Euclidean and rounded to 9 decimals.
    """

    table: DataFrame
    dimensions: int

    @classmethod
    def of(cls, points: DataFrame, dimensions: int) -> ClusterModel:
        """Build a model from points with ``features``, ``label`` and ``cluster_id`` columns."""
        points = materialize(points)
        summaries = describe_clusters(points)
        centroids = materialize(
            summaries.selectExpr("cluster_id", "label", "features AS centroid")
        )
        radii = (
            lookup_join(
                points.select("cluster_id", "features"), centroids, "cluster_id"
            )
            .groupBy("cluster_id")
            .agg(
                F.max(euclidean_distance("features", "centroid", dimensions)).alias(
                    "radius"
                )
            )
            .withColumn("radius", round_half_up("radius"))
        )
        table = centroids.join(radii, "cluster_id").withColumnRenamed(
            "label", "cluster_name"
        )
        return cls(table, dimensions)

    def save(self, path: str) -> ClusterModel:
        """Write the clusters to a new Parquet table and return the reloaded model."""
        return ClusterModel(write_and_reload(self.table, path), self.dimensions)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClusterModel:
        """Load a saved model."""
        table = spark.read.schema(CLUSTERS_SCHEMA).parquet(path)
        first_row = table.selectExpr("size(centroid)").first()
        return cls(table, first_row[0] if first_row else 1)

    def classify(self, points: DataFrame) -> DataFrame:
        """Assign each point to its nearest centroid, breaking ties by smallest cluster id.

        Returns ``point_id, cluster_id, cluster_name, distance, is_outside, is_wrong``.
        ``is_outside`` is true if the distance exceeds the cluster's radius. ``is_wrong`` is true if
        ``label`` differs from the cluster name, and null for unlabelled points. Points with
        incomplete features are dropped, and a model with no clusters returns no rows.
        """
        points = complete_points(
            points.select("point_id", "features", "label"), self.dimensions
        )
        cluster_info = self.table.select("cluster_id", "cluster_name", "radius")
        return lookup_join(
            self._with_nearest(points), cluster_info, "cluster_id"
        ).selectExpr(
            "point_id",
            "cluster_id",
            "cluster_name",
            "distance",
            "distance > radius AS is_outside",
            "label != cluster_name AS is_wrong",
        )

    def _with_nearest(self, points: DataFrame) -> DataFrame:
        max_inlined = _MAX_INLINED_COORDINATES // self.dimensions
        centroid_rows = self.table.select("cluster_id", "centroid").take(
            max_inlined + 1
        )
        if len(centroid_rows) > max_inlined:
            by_centroid = self.table.groupBy(F.col("centroid").alias("features"))
            cells = Cells(
                materialize(by_centroid.agg(F.expr("min(cluster_id) AS point_id")))
            )
            nearest = cells.nearest_to(points).withColumnRenamed(
                "neighbor_id", "cluster_id"
            )
            return points.join(nearest, "point_id")
        points = points.selectExpr(
            "*", "CAST(NULL AS STRUCT<distance DOUBLE, id LONG>) AS best"
        )
        for cluster_id, centroid in centroid_rows:
            candidate = F.struct(
                round_half_up("gap").alias("distance"), F.lit(cluster_id).alias("id")
            )
            points = (
                points.withColumn("centroid", F.lit(centroid))
                .withColumn(
                    "gap", euclidean_distance("features", "centroid", self.dimensions)
                )
                .withColumn("best", F.least("best", candidate))
            )
        return points.selectExpr(
            "point_id", "label", "best.distance", "best.id AS cluster_id"
        )
