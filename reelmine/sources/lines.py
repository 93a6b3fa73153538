"""Parse raw text files into typed rows, tracking the parse status of every line."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelmine.plans.ranking import with_running_totals
from reelmine.plans.scratch import (
    materialize,
    materialize_with_metrics,
    wait_for_observation,
)
from reelmine.sources.formats import HEADER_MARKER, LineFormat

STATUSES = ("ok", "empty", "header", "malformed")

# monotonically_increasing_id() stores the row number within a partition in the lower 33 bits.
_LINE_IDS_PER_PARTITION = 1 << 33


class MalformedInputError(ValueError):
    """Raised in strict mode for a line that is not well-formed, empty or a header."""


@dataclass(frozen=True)
class ParsedFile:
    """All lines of a file with their ``status`` and typed fields, plus line counts by status."""

    lines: DataFrame
    counts: dict[str, int]

    @property
    def rows(self) -> DataFrame:
        """The well-formed lines as typed rows."""
        return self.lines.where("status = 'ok'").drop("status", "line")

    @property
    def malformed(self) -> DataFrame:
        """The raw malformed lines as ``line_id, line``."""
        return self.lines.where("status = 'malformed'").select("line_id", "line")


def read_lines(
    spark: SparkSession, path: str, encoding: str = "UTF-8", numbered: bool = True
) -> DataFrame:
    """Read a text file, folder or glob as ``line_id, line``.

    ``line_id`` is the global line number across all files in path order. Spark reads blocks in
    arbitrary order, so each block is offset by the cumulative line count of the preceding blocks.
    This requires materializing the lines. With ``numbered=False`` that step is skipped, and
    ``line_id`` is instead a struct with the same sort order.
    """
    line = F.col("value")
    if encoding.upper() != "UTF-8":
        line = F.decode(line.cast("binary"), encoding)
    block_cols = ["file_path", "file_block_start"]
    raw_df = spark.read.text(path).select(
        *(f"_metadata.{name}" for name in block_cols),
        F.monotonically_increasing_id().alias("position"),
        line.alias("line"),
    )
    if not numbered:
        return raw_df.select(F.struct(*block_cols, "position").alias("line_id"), "line")
    raw_df = materialize(raw_df)
    blocks = raw_df.groupBy(*block_cols).agg(
        F.expr("count(*) AS n"), F.expr("max(position) AS last")
    )
    offsets = with_running_totals(blocks, [], block_cols, n_so_far="n").selectExpr(
        *block_cols, "n_so_far - last AS shift"
    )
    return raw_df.join(offsets, block_cols).selectExpr(
        "position + shift AS line_id", "line"
    )


def read_rows(
    spark: SparkSession,
    path: str,
    line_format: LineFormat,
    strict: bool = False,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read the well-formed lines of a text file, folder or glob as ``line_id`` and typed fields."""
    return parse_lines(read_lines(spark, path, encoding), line_format, strict).rows


def classify_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Add a ``status`` from ``STATUSES`` and the parsed fields (null unless the status is 'ok')."""
    line = F.col("line")
    status = F.when(line.rlike(line_format.pattern), "ok").when(line == "", "empty")
    if line_format.has_headers:
        status = status.when(line.rlike(f"(?i){HEADER_MARKER}"), "header")
    classified_df = lines.withColumn("status", status.otherwise("malformed"))
    return classified_df.select("*", *_field_values(line_format))


def _field_values(line_format: LineFormat) -> Iterator[Column]:
    """Yield a typed column expression for each field.

    Leading numeric fields use ``substring_index``, which is twice as fast as splitting the line.
    It can miscount separators next to a text field, which may begin with part of a separator, as
    in ``a:::b``, so the remaining fields use ``split_part``.
    """
    separator = line_format.separator
    all_numeric = True
    for position, (name, field_type) in enumerate(line_format.fields.items(), 1):
        all_numeric &= field_type.sql_type != "string"
        if all_numeric:
            text = F.substring_index(
                F.substring_index("line", separator, position), separator, -1
            )
        else:
            text = F.split_part("line", F.lit(separator), F.lit(position))
        yield F.when(F.expr("status = 'ok'"), text.try_cast(field_type.sql_type)).alias(
            name
        )


def parse_lines(
    lines: DataFrame, line_format: LineFormat, strict: bool = False
) -> ParsedFile:
    """Parse ``line_id, line`` rows once into a columnar scratch table for downstream steps.

    With ``strict``, a malformed line raises ``MalformedInputError``.
    """
    malformed_line = F.expr("if(status = 'malformed', line, NULL)")
    parsed_df, counts = materialize_with_metrics(
        classify_lines(lines, line_format).withColumn("line", malformed_line),
        **{status: f"count_if(status = '{status}')" for status in STATUSES},
    )
    parsed = ParsedFile(parsed_df, {status: counts[status] for status in STATUSES})
    if strict and parsed.counts["malformed"]:
        first_malformed = parsed.malformed.orderBy("line_id").first()
        raise MalformedInputError(
            f"{parsed.counts['malformed']} malformed line(s); "
            f"the first is line {first_malformed.line_id}: {first_malformed.line!r}"
        )
    return parsed


class SinglePassParsedFile:
    """An alternative to ``parse_lines`` for when a single action consumes ``rows``.

    Status counts are observed during that action, so the lines are not materialized.
    """

    def __init__(self, lines: DataFrame, line_format: LineFormat) -> None:
        self._classified = classify_lines(lines, line_format)
        self._observation = Observation()
        # Each task emits its partition ID once, on its first row, so that reruns can be detected.
        task_marker = F.when(
            F.monotonically_increasing_id() % _LINE_IDS_PER_PARTITION == 0,
            F.spark_partition_id(),
        )
        marked_df = self._classified.drop("line").withColumn("task", task_marker)
        observed_df = marked_df.observe(
            self._observation,
            F.collect_list("task").alias("tasks"),
            *_status_count_columns(),
        )
        self.rows = observed_df.where("status = 'ok'").drop("status", "task")

    def count_lines(self, was_read: bool) -> dict[str, int]:
        """Return line counts by status. Set ``was_read`` if an action has consumed all ``rows``.

        Otherwise, the counts require a separate scan. The lines are also rescanned if a task ran
        twice, e.g. after executor loss, because Spark then double-counts its observed metrics.
        """
        counts = wait_for_observation(self._observation) if was_read else None
        if not counts or len(set(counts.tasks)) < len(counts.tasks):
            counts = self._classified.agg(*_status_count_columns()).first()
        return {status: counts[status] for status in STATUSES}


def _status_count_columns() -> list[Column]:
    return [F.count_if(F.col("status") == status).alias(status) for status in STATUSES]


def to_points(df: DataFrame) -> DataFrame:
    """Convert ``points_format`` rows to ``point_id, features, label``, using ``line_id`` as ID."""
    feature_cols = [name for name in df.columns if name not in ("line_id", "label")]
    return df.selectExpr(
        "line_id AS point_id", f"array({', '.join(feature_cols)}) AS features", "label"
    )
