"""Executor-side steps of n-gram scoring, each operating on one document block or one bucket.

N-grams are shuffled as *runs*: one row per ``block`` and ``bucket``, with the sorted ``ngrams`` and
their counts packed into binary columns. A count table has one such row per bucket. Most counts are
small, so ``counts`` stores one byte each; larger values overflow into ``large_counts``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from xxhash import xxh3_64_intdigest

from reelmine.kernels.batches import find_group_starts
from reelmine.llm.buffers import lengths_to_offsets, pack, rebatch_by_bytes, unpack

BLOCKS = "doc_ids array<long>, lengths array<long>, hashes binary, words binary, n_words long"
MATCHES = "block long, bucket long, counts binary, large_counts binary"
RUNS = f"{MATCHES}, ngrams binary"
COUNTS = "counts binary, large_counts binary, ngrams binary"
SCORES = "doc_id long, n_words long, n_unseen long, n_backoffs long, log10_score double"

#: Bytes of n-grams merged into a bucket's running totals per batch.
STEP_BYTES = 8 << 20

Batches = Iterator[pa.RecordBatch]

_LARGE = 255
# Odd hash multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_MIXER = np.uint64(0x9E3779B97F4A7C15)


def make_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Dictionary-encode documents as one ``BLOCKS`` row: distinct word hashes and an index per word."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(docs["text"]))
    word_lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), None, texts))
    words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    # Byte-shuffle the indices: grouping bytes of equal significance improves compression.
    byte_planes = words.indices.to_numpy().view(np.uint8).reshape(-1, 4).T
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(word_lists)], docs["doc_id"]),
            "lengths": [np.diff(word_lists.offsets).astype(np.int64)],
            "hashes": [
                np.fromiter(map(xxh3_64_intdigest, distinct_words), np.uint64).tobytes()
            ],
            "words": [zstandard.compress(byte_planes.tobytes(), level=1)],
            "n_words": [len(words)],
        }
    )


class Block:
    """A decoded ``BLOCKS`` row with its ``block`` id."""

    def __init__(self, row: pa.Table | pa.RecordBatch) -> None:
        self._row = row
        self._lengths = row["lengths"][0].values.to_numpy()
        byte_planes = np.frombuffer(
            zstandard.decompress(row["words"][0].as_buffer()), np.uint8
        )
        word_idx = (
            np.column_stack(tuple(byte_planes.reshape(4, -1))).view(np.int32).ravel()
        )
        self._words = unpack(row["hashes"], np.uint64)[0][word_idx]
        self._places = np.arange(len(word_idx), dtype=np.int32)
        self._places -= np.repeat(
            lengths_to_offsets(self._lengths)[:-1].astype(np.int32), self._lengths
        )

    def explode(self, n: int, n_buckets: int) -> pa.RecordBatch:
        """Return the distinct n-grams and their counts as ``RUNS``, bucketed by hash range."""
        ngrams, counts = np.unique(self._ngrams(n)[1], return_counts=True)
        return _runs(ngrams, counts, n_buckets, self._row["block"][0].as_py())

    def score(
        self,
        matches: list[pa.Table],
        backoff: float,
        corpus_words: int,
        leave_out: bool,
    ) -> pa.Table:
        """Compute per-document ``SCORES`` from the ``MATCHES`` of each n-gram order."""
        lengths = self._lengths
        doc_idx = np.repeat(np.arange(len(lengths)), lengths)
        context_counts = np.maximum(corpus_words - lengths * leave_out, 1)[doc_idx]
        ratio = 1 / context_counts
        matched_order = np.zeros(len(doc_idx), np.int16)
        for n, runs in enumerate(matches, 1):
            ends_ngram, hashes = self._ngrams(n)
            ngram_idx = np.unique(hashes, return_inverse=True)[1]
            ngram_counts = _unpack_counts(runs.sort_by("bucket"))[ngram_idx]
            if leave_out:
                doc_ngram_keys = doc_idx[ends_ngram] << 32 | ngram_idx
                _, key_idx, in_doc_counts = np.unique(
                    doc_ngram_keys, return_inverse=True, return_counts=True
                )
                ngram_counts -= in_doc_counts[key_idx]
            counts = np.zeros(len(doc_idx), np.int64)
            counts[ends_ngram] = ngram_counts
            is_seen = (counts > 0) & (context_counts > 0)
            np.divide(counts, context_counts, out=ratio, where=is_seen)
            matched_order[is_seen] = n
            context_counts = np.roll(counts, 1)

        def sum_per_doc(values: np.ndarray) -> np.ndarray:
            return np.bincount(doc_idx, values, len(lengths)).astype(np.float64)

        n_backoffs = sum_per_doc(
            np.minimum(self._places + 1, len(matches)) - matched_order
        )
        return pa.table(
            {
                "doc_id": self._row["doc_ids"][0].values,
                "n_words": lengths,
                "n_unseen": sum_per_doc(matched_order == 0).astype(np.int64),
                "n_backoffs": n_backoffs.astype(np.int64),
                "log10_score": sum_per_doc(np.log10(ratio))
                + n_backoffs * math.log10(backoff),
            }
        )

    def _ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the words that end an n-gram within their document, and the n-gram hashes."""
        hashes = self._words
        for offset in range(1, n):
            hashes = hashes[:-1] * _MIXER
            hashes ^= hashes >> 32
            hashes += self._words[offset:]
        ends_ngram = self._places >= n - 1
        return ends_ngram, hashes[ends_ngram[n - 1 :]]


def sum_counts(runs: Batches, min_count: int) -> Batches:
    """Sum one bucket's ``RUNS`` into a ``COUNTS`` row, holding only distinct n-grams in memory."""
    ngrams = np.empty(0, np.uint64)
    totals = np.empty(0, np.int64)
    for batch in rebatch_by_bytes(runs, "ngrams", STEP_BYTES):
        counts = np.r_[totals, _unpack_counts(batch)]
        ngrams, ngram_idx = np.unique(
            np.r_[ngrams, _unpack_ngrams(batch)], return_inverse=True
        )
        totals = np.zeros(len(ngrams), np.int64)
        np.add.at(totals, ngram_idx, counts)
    if len(frequent_idx := np.flatnonzero(totals >= min_count)):
        offsets = np.array([0, len(frequent_idx)])
        yield pa.record_batch(
            {
                **_pack_counts(totals[frequent_idx], offsets),
                "ngrams": pack(ngrams[frequent_idx], offsets),
            }
        )


def merge_runs(runs: pa.Table, n_buckets: int) -> pa.Table:
    """Merge one bucket's ``RUNS`` from several blocks into finer-bucket runs of their ``parent``."""
    ngrams, ngram_idx = np.unique(_unpack_ngrams(runs), return_inverse=True)
    totals = np.zeros(len(ngrams), np.int64)
    np.add.at(totals, ngram_idx, _unpack_counts(runs))
    return pa.table(_runs(ngrams, totals, n_buckets, runs["parent"][0].as_py()))


def share_matches(runs: pa.Table, matches: pa.Table) -> pa.Table:
    """Map the ``MATCHES`` for the output of ``merge_runs`` back to its input runs."""
    ngrams, offsets = unpack(runs["ngrams"], np.uint64)
    counts = _unpack_counts(matches.sort_by("finer"))[
        np.unique(ngrams, return_inverse=True)[1]
    ]
    packed = _pack_counts(counts, offsets)
    return pa.table({"block": runs["block"], "bucket": runs["bucket"], **packed})


def split_counts(count_batches: Batches, n_buckets: int) -> Batches:
    """Rebucket ``COUNTS`` into ``RUNS`` with a null block, regardless of their original bucketing."""
    for row in iter_single_row_batches(count_batches):
        yield _runs(_unpack_ngrams(row), _unpack_counts(row), n_buckets, None)


def join_counts(rows: Batches) -> Batches:
    """Left-join block ``RUNS`` to count table runs, yielding ``MATCHES``; unmatched n-grams get 0.

    Rows must be sorted by bucket, with count table rows first. Only the current bucket's count
    table rows are held in memory; block rows are streamed.
    """
    for _, chunks in groupby(
        _split_by_bucket(rows), lambda chunk: chunk["bucket"][0].as_py()
    ):
        # Use the maximum hash as a sentinel so that searchsorted always returns a valid index.
        keys = np.array([np.iinfo(np.uint64).max], np.uint64)
        totals = np.zeros(1, np.int64)
        for chunk in chunks:
            n_table_rows = chunk["block"].null_count
            if len(table_rows := chunk[:n_table_rows]):
                keys = np.r_[_unpack_ngrams(table_rows), keys]
                sort_idx = np.argsort(keys, kind="stable")
                keys = keys[sort_idx]
                totals = np.r_[_unpack_counts(table_rows), totals][sort_idx]
            if len(runs := chunk[n_table_rows:]):
                ngrams, offsets = unpack(runs["ngrams"], np.uint64)
                key_idx = np.searchsorted(keys, ngrams)
                counts = _pack_counts(
                    totals[key_idx] * (keys[key_idx] == ngrams), offsets
                )
                yield pa.record_batch(
                    {"block": runs["block"], "bucket": runs["bucket"], **counts}
                )


def iter_single_row_batches(batches: Batches) -> Batches:
    """Yield each input row as a single-row batch."""
    return (
        batch.slice(row_idx, 1) for batch in batches for row_idx in range(len(batch))
    )


def _split_by_bucket(rows: Batches) -> Batches:
    for batch in filter(len, rows):
        for start, end in pairwise([*find_group_starts(batch, "bucket"), len(batch)]):
            yield batch[start:end]


def _runs(
    ngrams: np.ndarray, counts: np.ndarray, n_buckets: int, block: int | None
) -> pa.RecordBatch:
    buckets = ((ngrams >> 32) * n_buckets >> 32).view(np.int64)
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    offsets = np.r_[starts, len(ngrams)]
    return pa.record_batch(
        {
            "block": pa.repeat(pa.scalar(block, pa.int64()), len(starts)),
            "bucket": buckets[starts],
            **_pack_counts(counts, offsets),
            "ngrams": pack(ngrams, offsets),
        }
    )


def _unpack_ngrams(runs: pa.RecordBatch) -> np.ndarray:
    return unpack(runs["ngrams"], np.uint64)[0]


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    large_idx = np.flatnonzero(counts >= _LARGE)
    return {
        "counts": pack(np.minimum(counts, _LARGE).astype(np.uint8), offsets),
        "large_counts": pack(
            counts[large_idx].astype(np.int64), np.searchsorted(large_idx, offsets)
        ),
    }


def _unpack_counts(runs: pa.Table | pa.RecordBatch) -> np.ndarray:
    counts = unpack(runs["counts"], np.uint8)[0].astype(np.int64)
    counts[counts == _LARGE] = unpack(runs["large_counts"], np.int64)[0]
    return counts
