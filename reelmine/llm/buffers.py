"""Conversion between NumPy arrays and Spark binary columns, using size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROW_OVERHEAD_BYTES = 16
_ROWS_PER_COPY = 256
_OUTPUT_BATCH_BYTES = 1 << 20
_INPUT_BATCH_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow input batches to a few megabytes, unless the session already sets a limit.

    Both the JVM and the Python worker hold several off-heap copies of a batch, which can reach
    64 MB by default. Spark reads the setting at execution time, so it is left set on the session.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _INPUT_BATCH_BYTES)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose row i holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * values.itemsize).cast(
        pa.int32()
    )
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a non-null binary or string column. Inverse of ``pack``."""
    array = column.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(memoryview(data)[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def spans_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into index ranges that each total less than ``limit``, excluding the last item."""
    span_ids = lengths_to_offsets(sizes)[:-1] // limit
    return pairwise(
        [*np.flatnonzero(np.diff(span_ids, prepend=-1)).tolist(), len(sizes)]
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch to about ``target_bytes`` of a string or binary column, without splitting rows."""
    pending, pending_bytes = [], 0
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < len(batch):
            end = min(
                int(
                    np.searchsorted(
                        offsets, offsets[start] + target_bytes - pending_bytes
                    )
                ),
                len(batch),
            )
            # Copy rather than slice, so a few leftover rows do not keep their whole batch in memory.
            pending.append(batch.take(np.arange(start, end)))
            pending_bytes = pending_bytes + offsets[end] - offsets[start]
            start = end
            if pending_bytes >= target_bytes:
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, copying them out of Arrow in small slices to bound memory use."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_COPY):
            columns = batch.slice(start, _ROWS_PER_COPY).columns
            yield from zip(*(column.to_pylist() for column in columns))


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields large rows, batching the output by size."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(values) for values in zip(*rows)], schema=arrow_schema
        )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for row in func(batches):
            rows.append(row)
            n_bytes += sum(
                len(v) if isinstance(v, bytes) else _ROW_OVERHEAD_BYTES for v in row
            )
            if n_bytes >= _OUTPUT_BATCH_BYTES:
                yield to_record_batch(rows)
                rows, n_bytes = [], 0
        if rows:
            yield to_record_batch(rows)

    return df.mapInArrow(map_partition, spark_schema)
