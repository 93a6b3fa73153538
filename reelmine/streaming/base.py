"""Base class for streaming jobs that update stored tables from incoming Parquet files."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelmine.plans.scratch import new_scratch_path, scratch_scope
from reelmine.settings import require_positive
from reelmine.sources.batch_table import BatchTable
from reelmine.sources.tables import SCHEMAS

_FILES_PER_BATCH = 4

# State grows with the log, so keep it on disk and checkpoint only each batch's changes.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A job that stores its tables and checkpoint in ``folder``, which must be on shared storage.

    A job recreated with the same folder resumes from the checkpoint. Spark retries an interrupted
    batch with the same batch ID, and ``BatchTable`` commits are idempotent per batch ID.
    """

    input_schema = SCHEMAS["ratings"]
    #: Column used to deduplicate rows across all batches before they reach ``apply``.
    unique_by: str | None = None

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def table(
        self, name: str, schema: str, *key: str, sorted_by: str | None = None
    ) -> BatchTable:
        """Return a ``BatchTable`` stored under the job's folder."""
        return BatchTable(
            self.spark, f"{self.folder}/{name}", schema, key, sorted_by=sorted_by
        )

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process and commit a batch. Must depend only on table state from before the batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    def start(
        self,
        input_path: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start streaming from ``input_path`` with a trigger ``interval`` such as '1 minute'.

        Without an interval, process the available files and stop.
        """
        reader = self.spark.readStream.schema(self.input_schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        stream_df = reader.parquet(input_path)
        if self.unique_by:
            stream_df = _deduplicate_stream(stream_df, self.unique_by)
        with _use_rocksdb_state_store(self.spark) if self.unique_by else nullcontext():
            return (
                stream_df.writeStream.option(
                    "checkpointLocation", f"{self.folder}/checkpoint"
                )
                .foreachBatch(self._apply_and_tidy)
                .trigger(**trigger)
                .start()
            )

    def catch_up(
        self, input_path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process the files that have arrived since the last run, and return the result."""
        self.start(input_path, files_per_batch).awaitTermination()
        return self.result()

    def replay(self, log_path: str, batches: int = 3) -> DataFrame:
        """Replay a Parquet log through a new job in at least ``batches`` batches, given enough rows.

        The log's files are streamed directly. If there are too few, the log is first copied to
        scratch space as a larger number of files.
        """
        require_positive(batches=batches)
        reader = self.spark.read.schema(self.input_schema)
        log_df = reader.parquet(log_path)
        if len(log_df.inputFiles()) <= batches:
            log_path = new_scratch_path(self.spark, "inbox")
            rows_per_file = math.ceil(log_df.count() / (batches * _FILES_PER_BATCH))
            log_df.write.option("maxRecordsPerFile", rows_per_file).parquet(log_path)
        n_files = len(reader.parquet(log_path).inputFiles())
        files_per_batch = math.ceil(n_files / batches)
        if files_per_batch * (batches - 1) >= n_files:
            files_per_batch -= 1
        return self.catch_up(log_path, max(1, files_per_batch))

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            if self.unique_by:
                # Write and reload to break lineage with the stateful plan, where AQE is disabled.
                path = new_scratch_path(self.spark, "batch")
                batch_df.write.parquet(path)
                batch_df = self.spark.read.schema(self.input_schema).parquet(path)
            self.apply(batch_df, batch_id)


def _deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on ``key``.

    Spark shuffles all rows for a key to one task, so each Arrow batch is deduplicated first to
    reduce skew from heavily duplicated keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply any unset ``_STATE_STORE_CONFIG`` options to streams started in this context."""
    unset_keys = [
        key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
