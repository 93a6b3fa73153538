"""Rankings and running totals that avoid putting a large group in a single window partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmine.plans.scratch import materialize_with_metrics

SortOrder = Sequence[Column | str]


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, **value_exprs: str
) -> DataFrame:
    """Add one column per keyword argument with the per-group running total of that SQL expression.

    Rows are range-partitioned, so a large group spans several partitions. Each partition computes
    local running totals, then adds the group's total from preceding partitions as an offset.
    ``order`` must have no ties, and ``group_cols`` must not contain nulls.
    """
    partitioned, metrics = materialize_with_metrics(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "_range", F.spark_partition_id()
        ),
        has_several_ranges="min(_range) < max(_range)",
    )
    range_key = [*group_cols, "_range"]
    sums = {name: F.expr(f"sum({expr})") for name, expr in value_exprs.items()}
    running_window = (
        Window.partitionBy(*range_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = partitioned.withColumns(
        {name: total.over(running_window) for name, total in sums.items()}
    )
    if not metrics.has_several_ranges:
        return totals.drop("_range")

    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one, so at most one row per partition
    # remains.
    offsets = (
        partitioned.groupBy(*range_key)
        .agg(*(total.alias(name) for name, total in sums.items()))
        .select(
            *range_key,
            *(
                F.sum(name).over(preceding_window).alias(f"_{name}")
                for name in value_exprs
            ),
        )
        .dropna("all", subset=[f"_{name}" for name in value_exprs])
    )
    return totals.join(F.broadcast(offsets), range_key, "left").selectExpr(
        *df.columns,
        *(f"{name} + coalesce(_{name}, 0) AS {name}" for name in value_exprs),
    )


def numbered(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number per group as the long column ``output_col``, for any group size."""
    return with_running_totals(df, group_cols, order, **{output_col: "1"})


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    n: int | None,
    rank_col: str = "rank",
) -> DataFrame:
    """Return each group's top ``n`` rows, or all for ``None``, ranked from 1 in ``rank_col``.

    Up to the window group limit threshold, Spark applies the limit within each input partition
    before the shuffle, so a skewed group contributes only a few rows per partition. Above the
    threshold, range partitioning is used instead.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n is not None and n <= int(threshold):
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order)
        )
        ranked = df.withColumn(rank_col, row_number)
    else:
        ranked = numbered(df, group_cols, order, rank_col).withColumn(
            rank_col, F.expr(f"int({rank_col})")
        )
    return ranked if n is None else ranked.where(f"{rank_col} <= {n}")
