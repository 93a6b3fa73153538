"""Utilities for rechunking a task's stream of Arrow batches into tables of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Yield consecutive tables of ``chunk_size`` rows. The last table may be shorter."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        while table.num_rows >= chunk_size:
            yield table.slice(0, chunk_size)
            table = table.slice(chunk_size)
        pending = table.to_batches() if table.num_rows else []
    if pending:
        yield pa.Table.from_batches(pending)


def find_group_starts(table: pa.Table, group_col: str) -> np.ndarray:
    """Return the index of the first row of each run of equal values in ``group_col``."""
    values = table[group_col].to_numpy()
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]])


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch], group_col: str, chunk_size: int
) -> Iterator[pa.Table]:
    """Yield tables of about ``chunk_size`` rows without splitting any group.

    The input must be sorted by ``group_col``.
    """
    remainder = None
    for chunk in iter_chunks(batches, chunk_size):
        table = chunk if remainder is None else pa.concat_tables([remainder, chunk])
        last_group_start = int(find_group_starts(table, group_col)[-1])
        if last_group_start:
            yield table.slice(0, last_group_start)
        remainder = table.slice(last_group_start)
    if remainder is not None:
        yield remainder


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    lists = vectors.combine_chunks()
    if len(np.unique(lists.value_lengths())) > 1:
        raise ValueError("all feature vectors must have the same length")
    return lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
