"""Write sorted text output in parallel.

Each output is a folder of ``part-*`` files that form the full text when read in numeric order. With
``single_file``, the parts are written to scratch space and then concatenated into one plain file.
Existing outputs are never overwritten.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.plans.joins import lookup_join
from reelmine.plans.ranking import numbered
from reelmine.plans.scratch import materialize, new_scratch_path, scratch_scope
from reelmine.settings import TASK_ROWS
from reelmine.sources import files


@dataclass(frozen=True)
class ListStyle:
    """The delimiters used to format a list of items as a line."""

    separator: str
    opening: str = ""
    closing: str = ""


@contextmanager
def _part_files_dir(spark: SparkSession, path: str, single_file: bool) -> Iterator[str]:
    files.require_absent(spark, path)
    if not single_file:
        yield path
        return
    with scratch_scope(spark):
        folder = new_scratch_path(spark, "parts")
        yield folder
        parts = [
            name for name in files.list_names(spark, folder) if name.startswith("part-")
        ]
        parts.sort(key=lambda name: int(name.split("-")[1]))
        files.concatenate(spark, [f"{folder}/{name}" for name in parts], path)


def write_lines(
    df: DataFrame,
    path: str,
    line: Column,
    order_by: Sequence[str],
    header: str | None = None,
    single_file: bool = False,
) -> None:
    """Write one ``line`` per row, sorted by the ``order_by`` columns, after an optional header."""
    lines = df.select(F.lit(1).alias("_section"), *order_by, line.alias("_line"))
    if header is not None:
        header_df = df.sparkSession.range(0, 1, 1, 1).select(
            F.lit(0).alias("_section"), F.lit(header).alias("_line")
        )
        lines = lines.unionByName(header_df, allowMissingColumns=True)
    with _part_files_dir(df.sparkSession, path, single_file) as folder:
        lines.orderBy("_section", *order_by).select("_line").write.text(folder)


def write_lists(
    items: DataFrame, path: str, style: ListStyle, single_file: bool = False
) -> None:
    """Write ``line, position, text`` rows as one list per ``line``, sorted by line and position.

    If any line has more than ``TASK_ROWS`` items, lines are chunked and may span part files.
    """
    if (
        items.groupBy("line")
        .count()
        .where(F.col("count") > TASK_ROWS.of(items))
        .isEmpty()
    ):
        lines = _concat_items(items, ["line"], style)
        text = F.concat(F.lit(style.opening), "text", F.lit(style.closing))
        write_lines(lines, path, text, ["line"], single_file=single_file)
    else:
        with _part_files_dir(items.sparkSession, path, single_file) as folder:
            _write_chunked_lists(items, folder, style)


def _concat_items(
    items: DataFrame, group_cols: list[str], style: ListStyle
) -> DataFrame:
    sorted_texts = F.expr("sort_array(collect_list(struct(position, text))).text")
    return items.groupBy(*group_cols).agg(
        F.array_join(sorted_texts, style.separator).alias("text")
    )


def _write_chunked_lists(items: DataFrame, folder: str, style: ListStyle) -> None:
    """Write two part files per chunk: one for lines that end in it, one for a line that continues.

    Spark appends ``lineSep`` to every row, so continued lines use the item separator as ``lineSep``.
    """
    chunk_size = TASK_ROWS.of(items)
    chunked_df = numbered(items, [], ["line", "position"], "item_no").selectExpr(
        "*", f"int((item_no - 1) DIV {chunk_size}) AS chunk"
    )
    fragments = materialize(_concat_items(chunked_df, ["chunk", "line"], style))
    spans = fragments.groupBy("line").agg(
        F.expr("min(chunk) AS first"), F.expr("max(chunk) AS last")
    )
    opening = F.when(F.expr("chunk = first"), style.opening).otherwise("")
    n_partitions = 2 * math.ceil(items.count() / chunk_size)
    write_passes = [
        ("chunk = last", style.closing + "\n"),
        ("chunk < last", style.separator),
    ]
    for offset, (condition, terminator) in enumerate(write_passes):
        (
            lookup_join(fragments, spans, "line")
            .where(condition)
            .repartitionById(n_partitions, F.expr(f"2 * chunk + {offset}"))
            .sortWithinPartitions("line")
            .select(F.concat(opening, "text"))
            .write.mode("append")
            .text(folder, lineSep=terminator)
        )
