"""Pack documents into training sequences using best-fit decreasing bin packing.

Unlike concatenating and chunking the token stream, this never splits a document that fits in one
sequence (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.llm.buffers import (
    lengths_to_offsets,
    pack,
    rebatch_by_bytes,
    unpack,
    configure_arrow_batch_size,
)
from reelmine.llm.columns import select_id_and_text
from reelmine.llm.tokens import TOKEN_ID_DTYPE, TaskEncoder, Vocabulary
from reelmine.settings import require_positive

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SLICE_BYTES = 1 << 20


class BestFitPacker:
    """Best-fit bin packer that indexes open sequences by remaining capacity in a segment tree.

    Leaf r holds r if some sequence has exactly r tokens free, else 0. Each internal node holds the
    maximum of its children, so one descent from the root finds the best fit in O(log capacity).
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self._n_sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """Add a piece to the fullest sequence it fits in; return the sequence index and offset."""
        if self._most_room[1] >= length:
            remaining = self._tightest(length)
            sequence_idx = self._with_room[remaining].pop()
            self._update(remaining)
        else:
            remaining = self._capacity
            sequence_idx = self._n_sequences
            self._n_sequences += 1
        if remaining > length:
            self._with_room[remaining - length].append(sequence_idx)
            self._update(remaining - length)
        return sequence_idx, self._capacity - remaining

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        return node - self._first_leaf

    def _update(self, remaining: int) -> None:
        tree = self._most_room
        node = self._first_leaf + remaining
        tree[node] = remaining if self._with_room[remaining] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_tokens: int = 2048,
    pool_docs: int = 25_000,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most ``max_tokens``.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` within the document,
    ``length``, the checksum ``ids_crc32``, ``sequence_id``, ``offset`` within that sequence (pieces
    are contiguous) and ``token_ids``. If ``with_ids`` is false, ``token_ids`` is dropped before the
    shuffle. Only documents longer than ``max_tokens`` are split: the first piece holds the
    remainder, and the rest are full length.

    Pieces are hash-partitioned into pools of about ``pool_docs`` documents, so each pool has a
    representative length distribution and duplicate texts are spread out. Each task streams one
    pool in descending length order and keeps only the indices of open sequences in memory. The
    result does not depend on the cluster or on input partitioning.

    A null or empty text yields one piece containing only the end token. Duplicate rows are all
    packed, and ties in length are broken by ``doc_id``, nulls first. Other columns are ignored.
    """
    require_positive(max_tokens=max_tokens, pool_docs=pool_docs)
    configure_arrow_batch_size(docs.sparkSession)
    n_pools = max(1, math.ceil(docs.count() / pool_docs))
    encoder = TaskEncoder(docs.sparkSession.sparkContext, vocabulary)
    storage_type = vocabulary.storage_type
    payload_cols = ["token_ids"] if with_ids else []

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in encoder.encode(batches):
            pieces = _pieces(doc_ids, token_ids, offsets, max_tokens)
            yield pieces if with_ids else pieces.drop_columns("token_ids")

    def pack_pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(max_tokens)
        for batch in (
            rebatch_by_bytes(batches, "token_ids", _SLICE_BYTES)
            if with_ids
            else batches
        ):
            placements = [
                packer.place(length) for length in batch["length"].to_pylist()
            ]
            sequence_idx, offset = np.array(placements, np.int64).reshape(-1, 2).T
            pieces = (
                batch.drop_columns([*payload_cols, "pool"])
                .append_column(
                    "sequence_id",
                    pa.array(sequence_idx * n_pools + batch["pool"].to_numpy()),
                )
                .append_column("offset", pa.array(offset))
            )
            if with_ids:
                token_ids, token_offsets = unpack(batch["token_ids"], storage_type)
                pieces = pieces.append_column(
                    "token_ids", pack(token_ids.astype(TOKEN_ID_DTYPE), token_offsets)
                )
            yield pieces

    payload_schema = ", token_ids binary" if with_ids else ""
    return (
        select_id_and_text(docs)
        .mapInArrow(tokenize_and_split, _PIECES_SCHEMA + payload_schema)
        .withColumn(
            "pool", F.expr(f"int(pmod(xxhash64(doc_id, piece, ids_crc32), {n_pools}))")
        )
        .repartitionById(n_pools, "pool")
        .sortWithinPartitions(
            F.desc("length"), "doc_id", "piece", "start", "ids_crc32", *payload_cols
        )
        .mapInArrow(
            pack_pool,
            f"{_PIECES_SCHEMA}, sequence_id long, offset long{payload_schema}",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id, n_tokens, token_ids, doc_ids, offsets``.

    The offsets mark where each document starts, which is needed to build an attention mask.
    """
    sorted_parts = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, token_ids))) AS parts"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.expr("sum(length) AS n_tokens"), sorted_parts)
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "aggregate(parts.token_ids, X'', (head, tail) -> concat(head, tail)) AS token_ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_tokens = np.diff(offsets)
    n_pieces = -(-n_tokens // max_tokens)
    doc_idx = np.repeat(np.arange(len(n_tokens)), n_pieces)
    piece_idx = np.arange(len(doc_idx)) - lengths_to_offsets(n_pieces)[doc_idx]
    end = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * max_tokens
    start = np.maximum(end - max_tokens, 0)
    piece_offsets = lengths_to_offsets(end - start)
    upcast_ids = token_ids.astype(TOKEN_ID_DTYPE)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids_crc32": [
                zlib.crc32(upcast_ids[lo:hi])
                for lo, hi in pairwise(piece_offsets.tolist())
            ],
            "token_ids": pack(token_ids, piece_offsets),
        }
    )
