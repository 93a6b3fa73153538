"""Writers for the report formats. See ``text_writer`` for output layout and ``single_file``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.arrays import format_id_list
from reelmine.functions.numbers import format_plain_decimal
from reelmine.plans.joins import union_all
from reelmine.sources.text_writer import ListStyle, write_lines, write_lists

# Labels used in the cluster report.
CLUSTER_HEADING = "cluster:"
CLUSTER_SIZE_LABEL = "Number of points in this cluster:"
MISCLASSIFIED_COUNT_LABEL = "Number of points wrongly assigned:"

_ROUNDING_FUNCTIONS = {"down": "floor", "half_up": "round"}


def write_sorted_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str],
    header: str | None = None,
    single_file: bool = False,
) -> None:
    """Write all columns as sorted, unquoted CSV, e.g. ``2,M,3.5``. Nulls become empty fields."""
    string_cols = (
        format_plain_decimal(name) if dtype == "double" else F.col(name).cast("string")
        for name, dtype in df.dtypes
    )
    line = F.array_join(F.array(*string_cols), ",", null_replacement="")
    write_lines(df, path, line, order_by, header, single_file)


def write_itemsets(
    itemsets: DataFrame, path: str, blank_lines: bool = False, single_file: bool = False
) -> None:
    """Write one line per itemset size, e.g. ``(1, 2), (1, 3)``.

    With ``blank_lines``, each line is followed by a blank line.
    """
    items = itemsets.select(
        F.size("items").alias("line"),
        F.col("items").alias("position"),
        F.concat(F.lit("("), format_id_list("items", ", "), F.lit(")")).alias("text"),
    )
    write_lists(
        items, path, ListStyle(", ", closing="\n" if blank_lines else ""), single_file
    )


def write_communities(
    membership: DataFrame, path: str, separator: str = ",", single_file: bool = False
) -> None:
    """Write one line per ``community_id`` (the smallest member ``vertex``), e.g. ``[1,2,3]``."""
    items = membership.selectExpr(
        "community_id line", "vertex position", "string(vertex) text"
    )
    write_lists(items, path, ListStyle(separator, "[", "]"), single_file)


def write_betweenness(
    scores: DataFrame,
    path: str,
    decimals: int | None = None,
    rounding: str = "down",
    single_file: bool = False,
) -> None:
    """Write betweenness scores sorted by edge, e.g. ``(1,3,12.0)``.

    Scores keep full precision unless ``decimals`` is set. ``rounding`` is 'down' or 'half_up'.
    """
    if rounding not in _ROUNDING_FUNCTIONS:
        raise ValueError(
            f"rounding must be one of {sorted(_ROUNDING_FUNCTIONS)}, got {rounding!r}"
        )
    value = format_plain_decimal("betweenness")
    if decimals is not None:
        # Round to at least 6 decimals first so a sum like 4.99999999999999 is not truncated to 4.9.
        decimal_sql = f"CAST(betweenness AS DECIMAL(38, {max(decimals, 6)}))"
        value = F.expr(
            f"string({_ROUNDING_FUNCTIONS[rounding]}({decimal_sql}, {decimals}))"
        )
    line = F.concat(F.lit("("), F.concat_ws(",", "src", "dst", value), F.lit(")"))
    write_lines(scores, path, line, ["src", "dst"], single_file=single_file)


def write_clusters(points: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the cluster report for the output of ``name_clusters``.

    The report lists each cluster's name, members and size, then the misclassified point count.
    """
    clusters = points.groupBy("cluster_id", "cluster_name").agg(F.expr("count(*) AS n"))
    features_sql = "array_join(CAST(features AS ARRAY<STRING>), ', ')"
    member_sql = f"""concat('[', {features_sql}, ", '", coalesce(label, ''), "']")"""
    heading_sql = f"'{CLUSTER_HEADING}' || coalesce(cluster_name, '')"
    footer_sql = f"'{CLUSTER_SIZE_LABEL}' || n || '\n'"
    total_sql = f"'{MISCLASSIFIED_COUNT_LABEL}' || count_if(is_wrong)"
    sort_cols = ["is_total", "cluster_id", "section", "point_id"]
    sections = [
        clusters.selectExpr("false", "cluster_id", "0", "0L", heading_sql),
        points.selectExpr("false", "cluster_id", "1", "point_id", member_sql),
        clusters.selectExpr("false", "cluster_id", "2", "0L", footer_sql),
        points.selectExpr("true", "0L", "0", "0L", total_sql),
    ]
    lines = union_all(section.toDF(*sort_cols, "text") for section in sections)
    write_lines(lines, path, F.col("text"), sort_cols, single_file=single_file)
