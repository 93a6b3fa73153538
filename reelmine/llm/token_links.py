"""Corpus-level statistics on how the tokens of two vocabularies align.

A *link* is an occurrence of an A token and a B token whose byte ranges overlap. The ids linked in
the most documents are natural counterparts, useful for example to initialize one model's embeddings
from another's. The DataFrame functions take the output of ``align_documents``.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.llm.buffers import (
    map_rows,
    rebatch_by_bytes,
    iter_rows,
    configure_arrow_batch_size,
)
from reelmine.llm.token_pairs import TokenSizes
from reelmine.plans.joins import lookup_join
from reelmine.plans.scratch import materialize, row_count
from reelmine.settings import IntSetting

#: Maximum number of id pair counts (17 bytes each) to broadcast. Larger tables are joined instead.
BROADCAST_ID_PAIRS = IntSetting("spark.reelmine.broadcastIdPairs", 2_000_000)

_ALIGNMENT_COLUMNS = ["a_ids", "b_ids", "a_ends", "b_ends"]
_SUMMARY_SCHEMA = """row_no long, doc_id long, n_a long, n_b long, n_groups long, n_links long,
    n_best long, count_sum long, groups_sha256 string"""
_SLICE_BYTES = 4 << 20
_UNPACK_PAIR_EXPRS = "shiftright(pair, 32) AS a_id", "pair & 4294967295 AS b_id"


def count_id_pairs(alignments: DataFrame, sizes: TokenSizes) -> DataFrame:
    """Return ``a_id, b_id, n_documents, is_best`` for every linked id pair.

    ``is_best`` flags the pairs with the highest document count per ``a_id``, including ties.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "a_ids", _SLICE_BYTES):
            doc_pairs = [
                count_linked_pairs(a_ids, b_ids, sizes)[0]
                for a_ids, b_ids in iter_rows([batch])
            ]
            pairs, n_documents = np.unique(
                np.concatenate(doc_pairs), return_counts=True
            )
            yield pa.record_batch({"pair": pairs, "n": n_documents})

    configure_arrow_batch_size(alignments.sparkSession)
    counts = materialize(
        alignments.select("a_ids", "b_ids")
        .mapInArrow(count_partition, "pair long, n long")
        .groupBy("pair")
        .agg(F.sum("n").alias("n_documents"))
        .selectExpr(*_UNPACK_PAIR_EXPRS, "n_documents")
    )
    max_counts = counts.groupBy("a_id").agg(F.max("n_documents").alias("highest"))
    is_best = "n_documents = highest AS is_best"
    return lookup_join(counts, max_counts, "a_id").selectExpr(*counts.columns, is_best)


def summarize_alignments(alignments: DataFrame, sizes: TokenSizes) -> DataFrame:
    """Summarize each document's alignment and score it against corpus-wide pair counts.

    The result has ``doc_id``, the counts ``n_a, n_b, n_groups, n_links``, ``n_best`` (links whose
    pair is flagged ``is_best``) and ``count_sum`` (pair document counts summed over all links).
    ``groups_sha256`` is the checksum of the ``GroupFormatter`` output. Documents without tokens get
    zeros and an empty checksum. Duplicate rows count as separate documents.
    """
    indexed_df = alignments.selectExpr(
        "monotonically_increasing_id() AS row_no", "doc_id", *_ALIGNMENT_COLUMNS
    )
    indexed_df = materialize(indexed_df)
    counts = materialize(count_id_pairs(indexed_df, sizes))
    if row_count(counts) <= BROADCAST_ID_PAIRS.of(counts):
        return _summarize_by_broadcast(indexed_df, sizes, counts).drop("row_no")
    unscored_df = _summarize_by_broadcast(indexed_df, sizes, counts.limit(0))
    sums = _compute_sums_by_join(indexed_df, sizes, counts)
    scored_df = unscored_df.drop("n_best", "count_sum").join(sums, "row_no", "left")
    return scored_df.fillna(0, ["n_best", "count_sum"]).select(unscored_df.columns[1:])


def count_linked_pairs(
    a_ids: bytes, b_ids: bytes, sizes: TokenSizes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a document's sorted distinct pairs, packed as ``a_id << 32 | b_id``, and link counts.

    Each offset at which an A or B token ends marks the end of exactly one overlap.
    """
    a = np.frombuffer(a_ids, sizes.id_type)
    b = np.frombuffer(b_ids, sizes.id_type)
    a_end_offsets = sizes.a.take(a).cumsum()
    b_end_offsets = sizes.b.take(b).cumsum()
    end_flags = np.zeros(a_end_offsets[-1] + 1 if len(a) else 0, np.uint8)
    end_flags[a_end_offsets] = 1
    end_flags[b_end_offsets] += 2
    end_flags = end_flags.compress(end_flags != 0)
    a_ends, b_ends = end_flags & 1, end_flags >> 1
    a_indices, b_indices = (
        ends.cumsum(dtype=np.int64) - ends for ends in (a_ends, b_ends)
    )
    return np.unique(
        a.take(a_indices).astype(np.int64) << 32 | b.take(b_indices), return_counts=True
    )


class GroupFormatter:
    """Serializes a document's alignment groups as decimal ids, e.g. ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, sizes: TokenSizes) -> None:
        n_ids = max(len(sizes.a), len(sizes.b))
        self._id_type = sizes.id_type
        # Lookup table of every id followed by every separator, null-padded to a fixed width.
        self._texts = np.array(
            [b"%d%c" % (i, separator) for i in range(n_ids) for separator in b",|;"]
        )

    def __call__(
        self, a_ids: bytes, b_ids: bytes, a_ends: bytes, b_ends: bytes
    ) -> bytes:
        text_indices, group_ids = [], []
        for separator_index, ids, ends in ((1, a_ids, a_ends), (2, b_ids, b_ends)):
            is_last = np.frombuffer(ends, np.uint8).astype(np.int64)
            text_indices.append(
                3 * np.frombuffer(ids, self._id_type).astype(np.int64)
                + separator_index * is_last
            )
            group_ids.append(is_last.cumsum() - is_last)
        ordered_indices = np.concatenate(text_indices).take(
            np.concatenate(group_ids).argsort(kind="stable")
        )
        return self._texts.take(ordered_indices).tobytes().translate(None, b"\0")[:-1]


def _summarize_by_broadcast(
    indexed_df: DataFrame, sizes: TokenSizes, counts: DataFrame
) -> DataFrame:
    """Build summaries by broadcasting a small ``counts`` table. If it is empty, both sums are 0."""
    lookup_df = counts.selectExpr(
        "shiftleft(a_id, 32) + b_id AS pair", "n_documents", "is_best"
    )
    columns = [
        column.to_numpy() for column in lookup_df.toArrow().sort_by("pair").columns
    ]
    broadcast_counts = indexed_df.sparkSession.sparkContext.broadcast(columns)

    def summarize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        (corpus_pairs, n_documents, is_best), formatter = (
            broadcast_counts.value,
            GroupFormatter(sizes),
        )
        for row_no, doc_id, a_ids, b_ids, a_ends, b_ends in iter_rows(batches):
            pairs, n_links = count_linked_pairs(a_ids, b_ids, sizes)
            indices = corpus_pairs.searchsorted(pairs)
            sums = (
                (n_links @ is_best[indices], n_links @ n_documents[indices])
                if len(corpus_pairs)
                else (0, 0)
            )
            checksum = (
                sha256(formatter(a_ids, b_ids, a_ends, b_ends)).hexdigest()
                if a_ids
                else ""
            )
            metrics = len(a_ends), len(b_ends), a_ends.count(1), n_links.sum(), *sums
            yield row_no, doc_id, *map(int, metrics), checksum

    return map_rows(indexed_df, summarize_partition, _SUMMARY_SCHEMA)


def _compute_sums_by_join(
    indexed_df: DataFrame, sizes: TokenSizes, counts: DataFrame
) -> DataFrame:
    """Return ``row_no, n_best, count_sum`` for documents with links, for ``counts`` of any size."""

    def explode_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "a_ids", _SLICE_BYTES):
            pairs, n_links = zip(
                *(count_linked_pairs(a, b, sizes) for _, a, b in iter_rows([batch]))
            )
            row_no = (
                batch["row_no"]
                .to_numpy()
                .repeat([len(doc_pairs) for doc_pairs in pairs])
            )
            columns = [row_no, np.concatenate(pairs), np.concatenate(n_links)]
            yield pa.record_batch(columns, names=["row_no", "pair", "n_links"])

    pairs_df = indexed_df.select("row_no", "a_ids", "b_ids")
    pairs_df = pairs_df.mapInArrow(
        explode_pairs, "row_no long, pair long, n_links long"
    )
    return (
        lookup_join(
            pairs_df.selectExpr("row_no", *_UNPACK_PAIR_EXPRS, "n_links"),
            counts,
            ["a_id", "b_id"],
        )
        .groupBy("row_no")
        .agg(
            F.expr("sum(if(is_best, n_links, 0)) AS n_best"),
            F.expr("sum(n_links * n_documents) AS count_sum"),
        )
    )
