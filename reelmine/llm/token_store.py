"""Store a tokenized corpus as seekable Zstandard files, sorted by doc id.

A store is a directory with token files under ``tokens/`` and a Parquet ``manifest/`` that lists
them. Each task attempt writes a uniquely named file. The manifest is written last and only includes
attempts that Spark commits, so orphaned files from failed or speculative attempts are never read.

Executors access the store through PyArrow file systems: a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.kernels.batches import iter_chunks, find_group_starts
from reelmine.llm.buffers import lengths_to_offsets, pack, spans_by_size
from reelmine.llm.columns import select_id_and_text
from reelmine.llm.seekable import TokenFile, TokenFileWriter
from reelmine.llm.tokens import TOKEN_ID_DTYPE, TaskEncoder, Vocabulary
from reelmine.plans.joins import lookup_join
from reelmine.plans.ranking import with_running_totals
from reelmine.plans.scratch import materialize, scratch_scope, write_and_reload
from reelmine.settings import TASK_ROWS, get_parallelism
from reelmine.sources import files

_WRITTEN_FILES_SCHEMA = (
    "part int, name string, first_doc_id long, n_docs long, n_tokens long"
)
_MANIFEST_SCHEMA = (
    "file long, name string, first_doc_id long, n_docs long, n_tokens long, start long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"
_BATCH_TOKENS = 1 << 20


def write_tokens(
    docs: DataFrame, vocabulary: Vocabulary, folder: str, n_files: int | None = None
) -> DataFrame:
    """Tokenize all documents into a new store and return its manifest.

    Documents are range-partitioned by doc id, one file per partition; without ``n_files``, Spark
    picks the partition count. A null or empty text is stored as just the end-of-document id. Null
    ids sort first, rows with duplicate ids are all stored, ordered by text, and other columns are
    ignored. Empty input produces a store with no token files. An existing folder is never overwritten.
    """
    spark = docs.sparkSession
    files.require_absent(spark, folder)
    store_uri = files.as_uri(spark, folder)
    encoder = TaskEncoder(spark.sparkContext, vocabulary)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"{partition_id:06d}-{uuid4().hex}.zst"
        file_system, path = _resolve_token_folder(store_uri)
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{file_name}", compression=None
        ) as sink:
            writer = TokenFileWriter(sink, encoder.storage_type)
            for encoded in encoder.encode(chain([first_batch], batches)):
                writer.write(*encoded)
            writer.finish()
        yield pa.record_batch(
            {
                "part": pa.array([partition_id], pa.int32()),
                "name": [file_name],
                "first_doc_id": first_batch["doc_id"][:1],
                "n_docs": [writer.n_docs],
                "n_tokens": [writer.n_tokens],
            }
        )

    partitioned_df = select_id_and_text(docs).repartitionByRange(
        *([n_files] if n_files else []), "doc_id"
    )
    with scratch_scope(spark):
        sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
        written_files = materialize(
            sorted_df.mapInArrow(write_partition, _WRITTEN_FILES_SCHEMA)
        )
        manifest = with_running_totals(
            written_files, [], ["part"], file="1", end="n_tokens"
        ).selectExpr(
            "file",
            "name",
            "first_doc_id",
            "n_docs",
            "n_tokens",
            "end - n_tokens AS start",
        )
        return write_and_reload(manifest, f"{folder}/manifest")


def read_tokens(
    spark: SparkSession, folder: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read ``doc_id, start, n_tokens, token_ids`` for all documents, or only those in ``doc_ids``.

    ``start`` is the document's token offset within the whole store. Only the frames of requested
    documents are fetched and decompressed; null or unknown ids produce no row. A checksum mismatch
    in a frame fails the job.
    """
    store_uri = files.as_uri(spark, folder)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    task_rows = TASK_ROWS.of(manifest)
    is_full_scan = doc_ids is None
    if is_full_scan:
        requests = manifest.repartitionById(
            get_parallelism(manifest), F.expr("int(file)")
        )
    else:
        requests = _assign_ids_to_files(doc_ids, manifest).repartitionByRange(
            "file", "doc_id"
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_token_folder(store_uri)
        for chunk in iter_chunks(batches, task_rows):
            group_starts = find_group_starts(chunk, "file").tolist()
            for start, end in zip(group_starts, [*group_starts[1:], chunk.num_rows]):
                with file_system.open_input_file(
                    f"{path}/{chunk['name'][start]}"
                ) as source:
                    token_file = TokenFile(source)
                    if is_full_scan:
                        frames = np.arange(len(token_file.doc_ids))
                    else:
                        frames = token_file.frames_of(
                            chunk["doc_id"][start:end].to_numpy()
                        )
                    yield from _read_document_batches(
                        token_file, frames, chunk["start"][start].as_py()
                    )

    return requests.sortWithinPartitions("file").mapInArrow(
        read_partition, _DOCUMENTS_SCHEMA
    )


def _assign_ids_to_files(doc_ids: DataFrame, manifest: DataFrame) -> DataFrame:
    """Match each id to the last file that starts at or before it, using a sort-based as-of join."""
    requested_ids = (
        doc_ids.selectExpr("bigint(doc_id) AS doc_id", "0 AS begins_file")
        .dropna()
        .distinct()
    )
    file_starts = manifest.selectExpr("first_doc_id AS doc_id", "1 AS begins_file")
    sort_keys = ["doc_id", F.desc("begins_file")]
    assigned_df = with_running_totals(
        requested_ids.unionByName(file_starts), [], sort_keys, file="begins_file"
    )
    return materialize(
        lookup_join(assigned_df.where("begins_file = 0"), manifest, "file")
    )


def _resolve_token_folder(store_uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path of ``tokens/``, mapping ``s3a``/``s3n`` to ``s3``."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", f"{store_uri}/tokens"))


def _read_document_batches(
    token_file: TokenFile, frames: np.ndarray, file_start: int
) -> Iterator[pa.RecordBatch]:
    n_tokens = np.diff(token_file.starts)[frames]
    for start, end in spans_by_size(n_tokens, _BATCH_TOKENS):
        ids_per_doc = list(token_file.read(frames[start:end]))
        lengths = np.array([len(ids) for ids in ids_per_doc])
        yield pa.record_batch(
            {
                "doc_id": token_file.doc_ids.take(frames[start:end]),
                "start": file_start + token_file.starts[frames[start:end]],
                "n_tokens": lengths,
                "token_ids": pack(
                    np.concatenate(ids_per_doc, dtype=TOKEN_ID_DTYPE),
                    lengths_to_offsets(lengths),
                ),
            }
        )
