"""A Parquet table with exactly-once batch writes."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.plans.joins import lookup_join
from reelmine.plans.scratch import write_and_reload
from reelmine.sources import files

_BATCH_FOLDER_PATTERN = re.compile(r"(\d+)-(all|new)-\d+")
# Maximum number of lookup values to push down to the Parquet reader as a filter.
_MAX_PUSHDOWN_VALUES = 1000


@dataclass(frozen=True)
class BatchTable:
    """A single-writer table stored as one Parquet subfolder per batch.

    Each batch writes only new or changed rows and never modifies existing files. It is committed
    once Spark writes ``_SUCCESS`` to its subfolder. If a batch is retried, only the first
    successful attempt is read. If ``key`` is set, rows are upserted on that key. Every
    ``max_folders`` batches, the table is compacted into a full snapshot that readers start from.
    Subfolders older than the second most recent snapshot may be expired.

    With ``sorted_by``, each subfolder is range-partitioned and sorted by that column, so selective
    lookups can skip files and pages using Parquet statistics.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    max_folders: int = 32
    sorted_by: str | None = None

    def next_batch(self) -> int:
        """Return the ID following that of the last committed batch."""
        return max(self._folders(), default=-1) + 1

    def commit(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Commit a batch and return the stored rows. ``df`` must have at most one row per key."""
        stored_df = self._write(batch_id, "new", df)
        if len(self._folders()) > self.max_folders:
            self._write(batch_id, "all", self.read(before=batch_id + 1))
        return stored_df

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was ``before`` a batch or filtered to ``keys``."""
        schema = f"{self.schema}, _batch long"
        folders = list(self._folders(before).values())
        if folders:
            df = self.spark.read.schema(schema).parquet(*folders)
        else:
            empty_array_sql = f"CAST(array() AS ARRAY<STRUCT<{schema}>>)"
            df = self.spark.sql(f"SELECT inline({empty_array_sql}) LIMIT 0")
        if keys is not None:
            if folders and self.sorted_by in keys.columns:
                key_rows = (
                    keys.select(self.sorted_by)
                    .distinct()
                    .take(_MAX_PUSHDOWN_VALUES + 1)
                )
                if len(key_rows) <= _MAX_PUSHDOWN_VALUES:
                    df = df.where(
                        F.col(self.sorted_by).isin([row[0] for row in key_rows])
                    )
            df = lookup_join(df, keys, keys.columns, "left_semi")
        output_cols = df.columns[:-1]
        if self.key and len(folders) > 1:
            value_cols = [name for name in df.columns if name not in self.key]
            latest_exprs = (
                F.expr(f"max_by({name}, _batch) AS {name}") for name in value_cols
            )
            df = df.groupBy(*self.key).agg(*latest_exprs)
        return df.select(*output_cols)

    def _write(self, batch_id: int, kind: str, df: DataFrame) -> DataFrame:
        prefix = f"{batch_id:010d}-{kind}-"
        attempt = sum(
            name.startswith(prefix) for name in files.list_names(self.spark, self.path)
        )
        if self.sorted_by:
            sort_cols = [self.sorted_by, *df.drop(self.sorted_by).columns]
            df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        batch_df = df.selectExpr("*", f"{batch_id}L AS _batch")
        return write_and_reload(batch_df, f"{self.path}/{prefix}{attempt:04d}").drop(
            "_batch"
        )

    def _folders(self, before: int | None = None) -> dict[int, str]:
        """Map batch IDs to their committed subfolders, going back to the latest full snapshot."""
        matches = filter(
            None,
            map(
                _BATCH_FOLDER_PATTERN.fullmatch, files.list_names(self.spark, self.path)
            ),
        )
        folders: dict[int, str] = {}
        for match in sorted(matches, key=lambda m: -int(m[1])):
            batch_id = int(match[1])
            folder = f"{self.path}/{match[0]}"
            is_candidate = batch_id not in folders and (
                before is None or batch_id < before
            )
            if is_candidate and files.exists(self.spark, f"{folder}/_SUCCESS"):
                folders[batch_id] = folder
                if match[2] == "all":
                    break
        return folders
