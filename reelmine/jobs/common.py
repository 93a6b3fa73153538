"""Shared job utilities for reading inputs and building run reports."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmine.plans.concurrent import run_concurrently
from reelmine.plans.scratch import row_count
from reelmine.sources import files
from reelmine.sources.formats import LineFormat
from reelmine.sources.lines import (
    ParsedFile,
    SinglePassParsedFile,
    parse_lines,
    read_lines,
)

#: The path of a text file, directory or glob, or a DataFrame of ``line_id, line``.
TextInput = str | DataFrame

logger = logging.getLogger("reelmine.jobs")


@dataclass(frozen=True)
class FileOptions:
    """Read and write options for a job."""

    #: Fail on the first malformed line instead of skipping it.
    strict: bool = False
    #: Write each text output as a single file instead of a directory of sorted part files.
    single_file: bool = False
    #: The encoding of the input files: UTF-8, ISO-8859-1 or US-ASCII.
    encoding: str = "UTF-8"


@dataclass(frozen=True)
class Input:
    """A job's input file, identified by ``name`` in the report."""

    name: str
    source: TextInput
    line_format: LineFormat
    #: Whether ``line_id`` must be the line number, which requires an extra pass over a text file.
    numbered: bool = False
    #: Whether the job reads the rows only once, in which case they need not be materialized.
    read_once: bool = False


@dataclass(frozen=True)
class JobResult:
    """A job's result DataFrame and its report of run metrics."""

    table: DataFrame
    report: dict[str, object]


class JobRun:
    """A single job run. Checks that its outputs do not exist and tracks line counts per input."""

    def __init__(
        self, spark: SparkSession, options: FileOptions, *outputs: str
    ) -> None:
        files.require_absent(spark, *outputs)
        self._spark = spark
        self._options = options
        self._outputs = list(outputs)
        self._files: dict[str, ParsedFile | SinglePassParsedFile] = {}

    def read(self, *inputs: Input) -> list[ParsedFile | SinglePassParsedFile]:
        """Parse the inputs concurrently."""
        parsed = run_concurrently(
            self._spark, [partial(self._parse, spec) for spec in inputs]
        )
        self._files |= {spec.name: file for spec, file in zip(inputs, parsed)}
        return parsed

    def finish(self, table: DataFrame, **metrics: object) -> JobResult:
        """Log the report and return it with the result."""
        line_counts = {
            name: _get_line_counts(file, table) for name, file in self._files.items()
        }
        report = {
            "outputs": self._outputs,
            "skipped_lines": sum(
                sum(counts.values()) - counts["ok"] for counts in line_counts.values()
            ),
            "lines": line_counts,
            **metrics,
        }
        logger.info("job finished: %s", report)
        return JobResult(table, report)

    def _parse(self, spec: Input) -> ParsedFile | SinglePassParsedFile:
        lines, strict = spec.source, self._options.strict
        if not isinstance(lines, DataFrame):
            lines = read_lines(
                self._spark, lines, self._options.encoding, spec.numbered or strict
            )
        if spec.read_once and not strict:
            return SinglePassParsedFile(lines, spec.line_format)
        return parse_lines(lines, spec.line_format, strict)


def _get_line_counts(
    file: ParsedFile | SinglePassParsedFile, result: DataFrame
) -> dict[str, int]:
    """Return the file's line counts by status.

    Spark can produce an empty result without scanning all of its inputs, so a single-pass file is
    only assumed to have been read if ``result`` has rows.
    """
    if isinstance(file, ParsedFile):
        return file.counts
    return file.count_lines(was_read=row_count(result) > 0)
