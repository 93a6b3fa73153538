"""SparkSession setup for the command-line interface."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Recommended Spark settings for this library's jobs. They do not affect results.
RECOMMENDED_SETTINGS = {
    # Joins on hot keys rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative jobs and micro-batches repeat the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column takes longer than query planning itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "reelmine") -> SparkSession:
    """Return the active session or create one. ``spark-submit`` sets the master and resources."""
    builder = SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
    return SparkSession.getActiveSession() or builder.getOrCreate()
