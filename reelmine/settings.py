"""Size limits that control how work is partitioned. They never affect results.

Each limit is an ordinary Spark setting: pass it with ``--conf`` or ``spark.conf.set``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class IntSetting:
    """A positive integer setting with a default."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the setting's value in the SparkSession that ``df`` belongs to."""
        value = int(df.sparkSession.conf.get(self.key, str(self.default)))
        require_positive(**{self.key: value})
        return value


#: Row count above which a key is considered hot and gets skew handling in pair searches.
HOT_KEY_ROWS = IntSetting("spark.reelmine.crowdedKeyRows", 64)
#: Approximate side length, in rows, of the square tiles used to generate pairs within a group.
TILE_SIDE = IntSetting("spark.reelmine.tileSide", 256)
#: Maximum rows per group that a task holds in memory. Larger groups are split across tasks.
TASK_ROWS = IntSetting("spark.reelmine.taskRows", 500_000)
#: Target number of rows per task in high-cardinality aggregations.
SHUFFLE_ROWS = IntSetting("spark.reelmine.shuffleRows", 1_000_000)
#: Maximum partial sums per hot user or movie that a task aggregates during factor training.
PARTIAL_SUMS = IntSetting("spark.reelmine.partialSums", 4_096)
#: Maximum points per group that a task clusters. Larger groups are distributed across tasks.
LINKAGE_POINTS = IntSetting("spark.reelmine.linkagePoints", 20_000)
#: Larger groups are first clustered in cells of this many points, while that makes progress.
LINKAGE_CELL_POINTS = IntSetting("spark.reelmine.linkageCellPoints", 8_000)
#: Per-task memory budget, in bytes, for computing betweenness on a connected component.
SEARCH_BYTES = IntSetting("spark.reelmine.searchBytes", 1 << 30)
#: Before traversal, components with more edges are split at cut vertices and have their twin
#: vertices (those with identical neighbors) collapsed.
HUB_SPLIT_EDGES = IntSetting("spark.reelmine.hubSplitEdges", 50_000)


def get_parallelism(df: DataFrame) -> int:
    """Return the task count for stages that are compute-heavy relative to their input size.

    This is the larger of the shuffle partition count and the default parallelism. In local mode,
    the shuffle partition count is used only if it was set explicitly.
    """
    spark = df.sparkSession
    key = "spark.sql.shuffle.partitions"
    is_local = spark.sparkContext.master.startswith("local")
    shuffle_partitions = spark.conf.get(key, "1") if is_local else spark.conf.get(key)
    return max(int(shuffle_partitions), spark.sparkContext.defaultParallelism)


def require_positive(**arguments: float) -> None:
    """Raise a ``ValueError`` naming the first argument that is not positive, if any."""
    for name, value in arguments.items():
        if not value > 0:
            raise ValueError(f"{name} must be positive, got {value}")
