"""Exact deduplication against a persistent index of SHA-256 digests."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.llm.columns import filter_by_row_keys, row_key, text_or_empty
from reelmine.plans.joins import lookup_join
from reelmine.plans.scratch import materialize
from reelmine.settings import get_parallelism, require_positive
from reelmine.sources import files

_INDEX_SCHEMA = "digest BINARY, keep_id BIGINT"
_LAYOUT_PREFIX = "buckets-"


class DigestIndex:
    """Parquet index of ``digest, keep_id`` for all texts seen, bucketed and sorted by digest.

    Each new batch of digests is shuffled to match the index's buckets and sort-merge joined with
    them, so neither the index nor the text is shuffled. All state is stored under ``path``, so the
    index can be reopened in any session. Only one application may write to it at a time.

    ``n_buckets`` only applies to a new index. Plan for about ten million digests per bucket, and
    use ``compact`` to rebucket an index that outgrows that.
    """

    def __init__(
        self, spark: SparkSession, path: str, n_buckets: int | None = None
    ) -> None:
        self._spark = spark
        layout_dirs = [
            name
            for name in files.list_names(spark, path)
            if name.startswith(_LAYOUT_PREFIX)
        ]
        if layout_dirs:
            n_buckets = int(layout_dirs[0].removeprefix(_LAYOUT_PREFIX))
        self.n_buckets = (
            get_parallelism(spark.range(0)) if n_buckets is None else n_buckets
        )
        require_positive(n_buckets=self.n_buckets)
        self._location = (
            f"{files.qualify_path(spark, path)}/{_LAYOUT_PREFIX}{self.n_buckets}"
        )

    def add(self, docs: DataFrame) -> DataFrame:
        """Insert new texts into the index and return a deduplication result for every row.

        The result has ``doc_id``, ``keep_id`` (the id of the row retained for that text),
        ``group_size`` (rows in this batch with that text), ``kept`` and the binary ``digest``.

        Texts must match exactly, and null is treated as empty. Rows from earlier batches take
        precedence. Within a batch, the row with the largest ``doc_id`` is retained (nulls last),
        and only one copy of it if it is duplicated. Adding a batch is idempotent and returns the
        same results each time, so a failed run can safely be retried. Other columns are ignored.
        """
        return self._verdicts(docs).drop("key_id", "key_hash")

    def keep_new(self, docs: DataFrame) -> DataFrame:
        """Add a batch as ``add`` does, and return the retained rows with all their columns."""
        dedup_results = materialize(
            self._verdicts(docs).select("key_id", "key_hash", "kept")
        )
        return filter_by_row_keys(docs, dedup_results, dedup_results.where("kept"))

    def compact(self, path: str, n_buckets: int | None = None) -> DigestIndex:
        """Copy the index to a new path with one sorted file per bucket, optionally rebucketing.

        Every batch adds a file to each bucket, so compact a long-lived index periodically. This
        index is not modified; add subsequent batches to the returned copy.
        """
        files.require_absent(self._spark, path)
        compacted = DigestIndex(
            self._spark, path, self.n_buckets if n_buckets is None else n_buckets
        )
        if files.exists(self._spark, self._location):
            # Read plain Parquet: with a bucketed table, Spark would skip the per-bucket shuffle.
            digests = self._spark.read.schema(_INDEX_SCHEMA).parquet(self._location)
            with compacted.table() as table_name:
                digests.repartition(compacted.n_buckets, "digest").write.insertInto(
                    table_name
                )
        return compacted

    @contextmanager
    def table(self) -> Iterator[str]:
        """Temporarily register the index as a table so Spark knows its bucketing. Yields the name."""
        table_name = f"digest_index_{uuid4().hex}"
        location = self._location.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} ({_INDEX_SCHEMA}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.n_buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            # The table is external, so dropping it leaves the data files in place.
            self._spark.sql(f"DROP TABLE {table_name}")

    def merge(self, df: DataFrame, table_name: str, how: str) -> DataFrame:
        """Sort-merge join ``df``, which must be unique on ``digest``, with the bucketed index."""
        index = self._spark.table(table_name).hint("merge")
        return df.repartition(self.n_buckets, "digest").join(index, "digest", how)

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        digests = materialize(
            docs.select(
                F.col("doc_id").cast("long"),
                F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"),
                F.monotonically_increasing_id().alias("row"),
                *row_key(),
            )
        )
        groups = materialize(
            digests.groupBy("digest").agg(
                F.expr("max(struct(doc_id, row)) AS best"),
                F.expr("count(*) AS group_size"),
            )
        )
        with self.table() as table_name:
            candidates = groups.selectExpr("digest", "best.doc_id AS keep_id")
            self.merge(candidates, table_name, "left_anti").write.insertInto(table_name)
            resolved_groups = materialize(self.merge(groups, table_name, "inner"))
        return lookup_join(digests, resolved_groups, "digest").selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "row = best.row AND doc_id <=> keep_id AS kept",
            "digest",
            "key_id",
            "key_hash",
        )
