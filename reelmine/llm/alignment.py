"""Token alignment between two tokenizers, used to transfer labels or logits between them.

Short texts are aligned in their input partition. Long texts are split into byte ranges that are
distributed across tasks and aligned into ``fragments``, which are then combined by a tree merge
with one shuffle per level.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.llm.buffers import (
    map_rows,
    lengths_to_offsets,
    rebatch_by_bytes,
    iter_rows,
    unpack,
    configure_arrow_batch_size,
)
from reelmine.llm.columns import select_id_and_text
from reelmine.llm.fragments import FRAGMENT_SCHEMA, Fragment
from reelmine.llm.token_pairs import (
    PairEncoder,
    TokenizerPair,
    TokenSizes,
    find_common_split_offsets,
)
from reelmine.plans.joins import lookup_join, union_all
from reelmine.plans.scratch import materialize_split, releasing_shuffles, row_count
from reelmine.settings import IntSetting, get_parallelism

#: Texts longer than this many bytes are split into ranges of this size.
ALIGNMENT_CHUNK_BYTES = IntSetting("spark.reelmine.alignmentChunkBytes", 1 << 15)

_GROUPS_SCHEMA = "a_ids binary, b_ids binary, a_ends binary, b_ends binary"
_EXPLODED_GROUPS_SCHEMA = "doc_id long, group_no long, start long, end long, a_ids array<long>, b_ids array<long>"
_POSITION_SCHEMA = "digest binary, part int, n_parts int"
_FAN_IN = 16
_SLICE_BYTES = 2 << 20


def align_documents(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Tokenize each text with both tokenizers and split the tokens into aligned groups.

    Returns ``doc_id, a_ids, b_ids, a_ends, b_ends``. Token IDs are packed as
    ``pair.sizes.id_type``. The ``*_ends`` columns hold one byte per token, set to 1 at the end of
    a group. The n-th group of A and the n-th group of B cover the same bytes.

    All four columns are empty if the text is null or empty, or if its tokens do not reproduce its
    bytes. Each input row produces exactly one output row, even with a null or duplicate ``doc_id``.
    """
    configure_arrow_batch_size(docs.sparkSession)
    aligner = _TaskAligner(docs.sparkSession.sparkContext, pair)
    prefixed_text = F.concat(F.lit(" "), "text").cast("binary")
    texts = select_id_and_text(docs).select("doc_id", prefixed_text.alias("window"))
    is_long = F.length("window") > ALIGNMENT_CHUNK_BYTES.of(docs)

    def align_short_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (doc_id,), fragment in aligner.fragments(batches, ["doc_id"]):
            yield doc_id, *fragment.whole().to_row()

    # An empty text gets an empty range, which also excludes the prepended space.
    full_range_exprs = "0 AS start", "if(length(window) > 1, length(window), 0) AS end"
    short_texts = texts.where(~is_long).selectExpr("*", *full_range_exprs)
    long_texts = texts.where(is_long).withColumn(
        "digest", F.unhex(F.sha2("window", 256))
    )
    long_alignments = lookup_join(
        long_texts.select("doc_id", "digest"),
        _align_by_tree_merge(long_texts, aligner),
        "digest",
    )
    return map_rows(
        short_texts, align_short_texts, f"doc_id long, {_GROUPS_SCHEMA}"
    ).union(long_alignments.drop("digest"))


def explode_groups(alignments: DataFrame, sizes: TokenSizes) -> DataFrame:
    """Explode the output of ``align_documents`` into one row per token group.

    Returns ``doc_id, group_no, start, end, a_ids, b_ids``. Groups are numbered from 0, and token
    IDs are arrays. ``start`` and ``end`` are UTF-8 byte offsets into the text with a space
    prepended. Texts without tokens produce no rows.
    """

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "a_ids", _SLICE_BYTES):
            id_columns = {}
            for side in "ab":
                ids = unpack(batch[f"{side}_ids"], sizes.id_type)[0].astype(np.int64)
                boundaries = np.flatnonzero(
                    np.r_[1, unpack(batch[f"{side}_ends"], np.uint8)[0]]
                )
                id_columns[f"{side}_ids"] = pa.ListArray.from_arrays(boundaries, ids)
            boundaries = id_columns["a_ids"].offsets.to_numpy()
            byte_offsets = lengths_to_offsets(
                sizes.a[id_columns["a_ids"].values.to_numpy()]
            )[boundaries]
            first_group = boundaries.searchsorted(unpack(batch["a_ends"], np.uint8)[1])
            row_idx = np.arange(len(batch)).repeat(np.diff(first_group))
            position_columns = {
                "doc_id": batch["doc_id"].take(row_idx),
                "group_no": np.arange(len(row_idx)) - first_group[row_idx],
                "start": byte_offsets[:-1] - byte_offsets[first_group[row_idx]],
                "end": byte_offsets[1:] - byte_offsets[first_group[row_idx]],
            }
            yield pa.record_batch(position_columns | id_columns)

    return alignments.mapInArrow(explode_batches, _EXPLODED_GROUPS_SCHEMA)


def split_byte_ranges(text: bytes, chunk_bytes: int) -> list[tuple[bytes, int, int]]:
    """Split a text into byte ranges, each returned as ``(window, start, end)``.

    The window is the range extended to whole words, and ``start`` and ``end`` are relative to it.
    Range boundaries can fall anywhere, even inside a token. At most one range starts in each word,
    however long the word is, so no byte appears in more than two windows.
    """
    word_offsets = find_common_split_offsets(text)
    starts = np.arange(0, len(text), chunk_bytes)
    word_idx, first_in_word = np.unique(
        word_offsets.searchsorted(starts, "right") - 1, return_index=True
    )
    starts = starts[first_in_word]
    ends = np.r_[starts[1:], len(text)]
    bounds = np.column_stack(
        [
            word_offsets[word_idx],
            starts,
            ends,
            word_offsets[word_offsets.searchsorted(ends)],
        ]
    )
    return [
        (text[low:high], start - low, end - low)
        for low, start, end, high in bounds.tolist()
    ]


class _TaskAligner:
    """Builds fragments on executors. Both tokenizer definitions (a few megabytes) are broadcast."""

    def __init__(self, spark_context: SparkContext, pair: TokenizerPair) -> None:
        self._shared = spark_context.broadcast(
            {"definitions": (pair.byte_level, pair.piece_model)}
        )
        self._sizes = pair.sizes
        self.id_bytes = pair.sizes.id_type.itemsize

    def fragments(
        self, batches: Iterable[pa.RecordBatch], key_cols: list[str]
    ) -> Iterator[tuple[tuple, Fragment]]:
        """Yield the ``key_cols`` values and the fragment for each ``window, start, end`` row."""
        cache = self._shared.value
        if "encoder" not in cache:
            cache["encoder"] = PairEncoder(
                TokenizerPair(*cache["definitions"], self._sizes)
            )
        for batch in rebatch_by_bytes(batches, "window", _SLICE_BYTES):
            encoded = cache["encoder"].encode(batch["window"])
            for row, ids in zip(
                iter_rows([batch.select(["start", "end", *key_cols])]), encoded
            ):
                if ids is None:
                    yield row[2:], Fragment(self.id_bytes, is_intact=False)
                else:
                    yield row[2:], Fragment.of(*ids, self._sizes, *row[:2])


def _align_by_tree_merge(texts: DataFrame, aligner: _TaskAligner) -> DataFrame:
    """Return the token groups for each distinct ``digest``, aligning duplicate texts only once."""
    chunk_bytes = ALIGNMENT_CHUNK_BYTES.of(texts)
    id_bytes = aligner.id_bytes

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for digest, text in iter_rows(batches):
            ranges = split_byte_ranges(text, chunk_bytes)
            yield from (
                (digest, part, len(ranges), *chunk) for part, chunk in enumerate(ranges)
            )

    def align_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, fragment in aligner.fragments(batches, ["digest", "part", "n_parts"]):
            yield *key, *fragment.to_row()

    def merge_siblings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        def get_parent_key(row: tuple) -> tuple[bytes, int, int]:
            digest, part, n_parts = row[:3]
            return digest, part // _FAN_IN, -(-n_parts // _FAN_IN)

        for key, children in groupby(iter_rows(batches), get_parent_key):
            fragments = (Fragment.from_row(id_bytes, row[3:]) for row in children)
            yield *key, *sum(fragments, Fragment(id_bytes)).to_row()

    def finalize_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row in iter_rows(batches):
            yield row[0], *Fragment.from_row(id_bytes, row[3:]).whole().to_row()

    chunk_schema = f"{_POSITION_SCHEMA}, window binary, start int, end int"
    node_schema = f"{_POSITION_SCHEMA}, {FRAGMENT_SCHEMA}"
    pending = map_rows(
        map_rows(
            texts.select("digest", "window"), split_texts, chunk_schema
        ).distinct(),
        align_chunks,
        node_schema,
    )
    roots = []
    while not roots or row_count(pending):
        siblings = pending.repartition(
            get_parallelism(texts), "digest", F.expr(f"part DIV {_FAN_IN}")
        )
        merged = map_rows(
            siblings.sortWithinPartitions("digest", "part"), merge_siblings, node_schema
        )
        with releasing_shuffles(texts.sparkSession):
            completed, pending = materialize_split(merged, "n_parts = 1")
        roots.append(completed)
    return map_rows(
        union_all(roots), finalize_roots, f"digest binary, {_GROUPS_SCHEMA}"
    )
