"""Stupid-backoff language model scoring, implemented with distributed joins and aggregations.

A word's score is ``count(n-gram) / count(context)`` for the longest observed n-gram ending in that
word, multiplied by a fixed backoff factor for each context word dropped (Brants et al., "Large
Language Models in Machine Translation", 2007).

1. Documents are batched into blocks of a few megabytes, and their words are hashed.
2. For each order, every block is exploded into its distinct n-grams and their counts. These are
   aggregated by n-gram into a count table, which is hash-partitioned into buckets.
3. The exploded n-grams are merge-joined to the count table within each bucket.
4. The counts are regrouped by block, backoff is applied per word, and scores are summed per document.

All n-grams for a (block, bucket) pair are shuffled as one packed row, which is several times
cheaper than one row per n-gram. Pre-aggregation means a frequent n-gram is emitted only once per
block, and a task holds only one bucket's distinct n-grams in memory while streaming the packed
rows. Nothing is sampled, broadcast or collected. N-grams are identified by 64-bit hashes.

With very many buckets, packed rows would shrink to a single n-gram each. To avoid this, each block
is first partitioned into a bounded number of coarse buckets. Within each, rows from about that many
blocks are merged and repartitioned into finer buckets. The joined counts are propagated back
through the same levels. Two levels are enough for a petabyte.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.llm.buffers import rebatch_by_bytes
from reelmine.llm.columns import select_id_and_text
from reelmine.llm.ngram_blocks import (
    BLOCKS,
    COUNTS,
    MATCHES,
    RUNS,
    SCORES,
    Block,
    join_counts,
    make_block,
    merge_runs,
    share_matches,
    iter_single_row_batches,
    split_counts,
    sum_counts,
)
from reelmine.plans.joins import union_all
from reelmine.plans.scratch import (
    materialize,
    materialize_with_metrics,
    releasing_shuffles,
    row_count,
    new_scratch_path,
    scratch_scope,
    write_and_reload,
)
from reelmine.settings import IntSetting, get_parallelism, require_positive
from reelmine.sources.files import require_absent

#: Bytes of text per block. Larger blocks emit fewer duplicate n-grams but need more memory.
BLOCK_BYTES = IntSetting("spark.reelmine.ngramBlockBytes", 6 << 20)
#: Target number of corpus words per count table bucket.
BUCKET_WORDS = IntSetting("spark.reelmine.ngramBucketWords", 1_000_000)
#: Maximum number of buckets that a block's n-grams are partitioned into at each level.
FAN_OUT = IntSetting("spark.reelmine.ngramFanOut", 16_384)


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Score each row against the n-grams of ``corpus``, or of all *other* rows if it is omitted.

    Leave-one-out scoring stops a low-quality document from inflating its own score. Duplicate rows
    count as separate documents, so deduplicate first if they should not boost each other's scores.

    Returns ``doc_id``, ``n_words``, ``n_unseen`` (out-of-vocabulary words), ``n_backoffs``, the
    summed ``log10_score`` and ``perplexity``. Text is split on ASCII whitespace, and A-Z is
    lowercased. The first words of a text use whatever context is available, and an unseen word
    backs off once more, to a count of 1. Text that is null or has no words gets a score of 0 and a
    null perplexity. Null ids are preserved, and other columns are ignored.
    """
    require_positive(order=order, backoff=backoff)
    if corpus is not None:
        counts_dir = new_scratch_path(docs.sparkSession, "ngrams")
        write_ngram_counts(corpus, counts_dir, order)
        return score_by_stored_counts(docs, counts_dir, backoff)

    blocks, n_words = _blocks(docs)

    def build_counts(ngrams: _NGrams) -> DataFrame:
        # Prune singletons: they occur in no other document, so they cannot affect any score.
        return materialize(ngrams.count_table(min_count=2))

    return _score_blocks(
        blocks, n_words, build_counts, n_words, order, backoff, leave_out=True
    )


def write_ngram_counts(corpus: DataFrame, counts_dir: str, order: int = 3) -> None:
    """Write n-gram counts up to ``order`` to a new directory, for ``score_by_stored_counts``.

    Duplicate rows are counted and null texts are ignored. With an empty corpus, every word scores
    as unseen. The summary is written last, so the output of a failed run cannot be used for scoring.
    """
    require_positive(order=order)
    spark = corpus.sparkSession
    require_absent(spark, counts_dir)
    with scratch_scope(spark), releasing_shuffles(spark):
        blocks, n_words = _blocks(corpus)
        for n in range(1, order + 1):
            counts = _NGrams(blocks, n, n_words).count_table(min_count=1)
            counts.write.parquet(f"{counts_dir}/order-{n}")
    summary = spark.range(1).select(
        F.lit(order).alias("order"), F.lit(n_words).alias("n_words")
    )
    summary.write.parquet(f"{counts_dir}/summary")


def score_by_stored_counts(
    docs: DataFrame, counts_dir: str, backoff: float = 0.4
) -> DataFrame:
    """Score rows like ``score_documents``, using counts saved by ``write_ngram_counts``."""
    require_positive(backoff=backoff)
    spark = docs.sparkSession
    order, corpus_words = spark.read.parquet(f"{counts_dir}/summary").first()

    def read_counts(ngrams: _NGrams) -> DataFrame:
        return spark.read.schema(COUNTS).parquet(f"{counts_dir}/order-{ngrams.n}")

    return _score_blocks(
        *_blocks(docs), read_counts, corpus_words, order, backoff, leave_out=False
    )


def _score_blocks(
    blocks: DataFrame,
    n_words: int,
    get_counts: Callable[[_NGrams], DataFrame],
    corpus_words: int,
    order: int,
    backoff: float,
    leave_out: bool,
) -> DataFrame:
    """Score the blocks, joining the counts one n-gram order at a time to bound disk usage."""
    spark = blocks.sparkSession

    def compute_matches(n: int) -> DataFrame:
        path = new_scratch_path(spark, "matches")
        with scratch_scope(spark), releasing_shuffles(spark):
            ngrams = _NGrams(blocks, n, max(n_words, corpus_words))
            return write_and_reload(
                ngrams.joined_to(get_counts(ngrams)).withColumn("n", F.lit(n)), path
            )

    def score_block(block: pa.Table, runs: pa.Table) -> pa.Table:
        matches_by_order = [
            runs.filter(runs["n"].to_numpy() == n) for n in range(1, order + 1)
        ]
        return Block(block).score(matches_by_order, backoff, corpus_words, leave_out)

    matches = union_all([compute_matches(n) for n in range(1, order + 1)])
    scores = (
        blocks.groupBy("block")
        .cogroup(matches.groupBy("block"))
        .applyInArrow(score_block, SCORES)
    )
    return scores.withColumn(
        "perplexity", F.expr("pow(10, try_divide(-log10_score, n_words))")
    )


def _blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the documents as blocks with unique ids; return them and the total word count."""
    block_bytes = BLOCK_BYTES.of(docs)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(make_block, rebatch_by_bytes(batches, "text", block_bytes))

    block_rows = select_id_and_text(docs).mapInArrow(build_blocks, BLOCKS)
    blocks, metrics = materialize_with_metrics(
        block_rows.withColumn("block", F.monotonically_increasing_id()),
        n_words="coalesce(sum(n_words), 0)",
    )
    return blocks, metrics.n_words


class _NGrams:
    """N-grams of one order from materialized blocks, as runs in buckets sized for ``n_words``."""

    def __init__(self, blocks: DataFrame, n: int, n_words: int) -> None:
        min_buckets = max(
            math.ceil(n_words / BUCKET_WORDS.of(blocks)), get_parallelism(blocks)
        )
        n_levels = max(1, math.ceil(math.log(min_buckets, max(2, FAN_OUT.of(blocks)))))
        fan_out = math.ceil(min_buckets ** (1 / n_levels))

        def explode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                Block(row).explode(n, fan_out)
                for row in iter_single_row_batches(batches)
            )

        self.n = n
        self._fan_out = fan_out
        self._n_buckets = fan_out
        self._runs = blocks.drop("doc_ids").mapInArrow(explode_blocks, RUNS)
        self._coarser = []
        for _ in range(n_levels - 1):
            self._refine(
                n_parents=max(1, math.ceil(row_count(blocks) / self._n_buckets))
            )

    def count_table(self, min_count: int) -> DataFrame:
        """Return the ``COUNTS`` of n-grams that occur at least ``min_count`` times."""

        def aggregate_bucket(
            runs: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return sum_counts(runs, min_count)

        return self._runs.groupBy("bucket").applyInArrow(aggregate_bucket, COUNTS)

    def joined_to(self, counts: DataFrame) -> DataFrame:
        """Join the blocks' n-grams to a count table and return the ``MATCHES``."""
        n_buckets = self._n_buckets
        matches = (
            counts.mapInArrow(lambda batches: split_counts(batches, n_buckets), RUNS)
            .unionByName(self._runs)
            .repartition("bucket")
            .sortWithinPartitions("bucket", F.asc_nulls_first("block"))
            .mapInArrow(join_counts, MATCHES)
        )
        for runs in reversed(self._coarser):
            parent_matches = matches.withColumnsRenamed(
                {"block": "parent", "bucket": "finer"}
            )
            parent_matches = parent_matches.withColumn(
                "bucket", F.expr(f"finer DIV {self._fan_out}")
            )
            cogrouped = runs.groupBy("parent", "bucket").cogroup(
                parent_matches.groupBy("parent", "bucket")
            )
            matches = cogrouped.applyInArrow(share_matches, MATCHES)
        return matches

    def _refine(self, n_parents: int) -> None:
        n_buckets = self._n_buckets = self._n_buckets * self._fan_out
        runs = self._runs.withColumn(
            "parent", F.expr(f"pmod(xxhash64(block), {n_parents})")
        )
        merged = runs.groupBy("parent", "bucket").applyInArrow(
            lambda group: merge_runs(group, n_buckets), RUNS
        )
        self._coarser.append(runs)
        self._runs = materialize(merged)
