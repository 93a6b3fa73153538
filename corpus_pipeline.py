"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and
is written to Parquet for the next one. All stages but the last preserve the document schema,
including extra columns. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.llm import queries
from reelmine.llm.exact_dedup import DigestIndex
from reelmine.llm.mixing import mix_documents
from reelmine.llm.quality import clean_documents
from reelmine.llm.simhash import drop_near_duplicates
from reelmine.plans.scratch import new_scratch_path, scratch_scope, write_and_reload
from reelmine.session import get_session
from reelmine.sources import files


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality lines, and documents that are too short, repetitive or mostly low quality.

    Null and empty texts count as too short. Rows are evaluated independently, so null ids and
    duplicate rows are kept if their text passes. ``n_chars`` is set to the cleaned text's length.
    """
    return clean_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str, index: str | None = None
) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id.

    Null text is treated as empty, null ids have the lowest priority, and duplicate rows collapse to
    one. With an ``index`` directory, texts that an earlier batch kept under a different id are also
    dropped.
    """
    return DigestIndex(spark, index or new_scratch_path(spark, "digests")).keep_new(
        docs
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash, keeping the document with the smallest id in each group.

    All texts with no words, including nulls, form one group. Null ids have the lowest priority,
    ties on id are broken by a hash of the text, and duplicate rows collapse to one.
    """
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share.

    Upsampled copies keep their ``doc_id``. The null source is ordered last, and texts with no words
    are never sampled. Duplicate rows all count and are sampled equally often.
    """
    return mix_documents(docs, queries.build_default_mixture(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return its chunks with their ids and positions in packed sequences.

    A null or empty text yields a chunk containing only the EOS token. Null ids and duplicate rows
    are packed like any other row, and extra columns are dropped.
    """
    return queries.pack_with_defaults(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    index: str | None = None,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    With ``output``, each stage's result is saved to a subdirectory named after the stage, and an
    interrupted run resumes after its last completed stage. With ``index``, text digests are saved
    to that directory, so each crawl batch is deduplicated by exact text against earlier batches.
    """
    base_dir = output or new_scratch_path(spark, "corpus")
    if output:
        _validate_input_manifest(spark, output, sf_dir, index)
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        options = {"index": index} if stage is drop_exact_copies else {}
        docs = _load_or_compute(
            spark, f"{base_dir}/{name}", partial(stage, spark, docs, sf_dir, **options)
        )
    return docs


def _load_or_compute(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the completed table at ``path``, or compute and write it if it does not exist.

    An incomplete write is left in place, and ``path-2``, ``path-3`` and so on are tried instead.
    """
    for attempt in count(1):
        attempt_path = path if attempt == 1 else f"{path}-{attempt}"
        if files.exists(spark, f"{attempt_path}/_SUCCESS"):
            return spark.read.parquet(attempt_path)
        if not files.exists(spark, attempt_path):
            with scratch_scope(spark):
                return write_and_reload(compute(), attempt_path)


def _validate_input_manifest(
    spark: SparkSession, output: str, *inputs: str | None
) -> None:
    """Record the input paths on the first run, and raise if a later run uses different ones.

    This prevents another batch from reusing the completed stages in ``output``.
    """
    paths = [files.qualify_path(spark, path) for path in inputs if path]
    manifest = spark.range(1, numPartitions=1).select(F.lit(paths).alias("paths"))
    if (
        stored_paths := _load_or_compute(spark, f"{output}/inputs", lambda: manifest)
        .first()
        .paths
    ) != paths:
        raise FileExistsError(f"{output} belongs to a run on {stored_paths}")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "sf_dir", metavar="tables", help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "output", help="folder for each stage's result; give it again to resume"
    )
    parser.add_argument(
        "--index", help="folder that remembers the texts of all batches"
    )
    arguments = parser.parse_args()
    run(get_session("corpus pipeline"), **vars(arguments))
