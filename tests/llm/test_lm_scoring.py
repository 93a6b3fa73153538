import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from reelmine.llm import ngram_blocks
from reelmine.llm.lm_scoring import (
    BLOCK_BYTES,
    BUCKET_WORDS,
    FAN_OUT,
    score_by_stored_counts,
    score_documents,
    write_ngram_counts,
)
from tests.helpers import assert_rows, configured, rows_written
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

#: Forces many blocks and buckets, with each bucket spanning many Arrow batches.
SMALL_BATCH_CONFIG = {
    BLOCK_BYTES.key: 300,
    BUCKET_WORDS.key: 2000,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
}


def words_of(text):
    return tuple((text or "").encode().lower().split())


def count_ngrams(texts, order):
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(words[i : i + n] for i in range(len(words) - n + 1))
    return counts


def reference_score(text, counts, order):
    words = words_of(text)
    n_unseen = 0
    n_backoffs = 0
    score = 0.0
    for end in range(1, len(words) + 1):
        ngram = words[max(end - order, 0) : end]
        while ngram and not counts[ngram]:
            ngram, n_backoffs = ngram[1:], n_backoffs + 1
        n_unseen += not ngram
        score += math.log10(
            counts[ngram] / counts[ngram[:-1]] if ngram else 1 / max(counts[()], 1)
        )
    return len(words), n_unseen, n_backoffs, score + n_backoffs * math.log10(0.4)


@pytest.mark.parametrize(
    "limits", [{}, SMALL_BATCH_CONFIG, SMALL_BATCH_CONFIG | {FAN_OUT.key: 3}]
)
def test_leave_one_out_scores_match_reference(spark, limits):
    documents = [
        *make_edge_case_documents(),
        *((20 + n, generate_text(n, n, n_distinct=6)) for n in range(1, 20)),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(documents, DOCS_SCHEMA))
    counts = count_ngrams((text for _, text in documents), 3)
    expected = [
        (doc_id, *reference_score(text, counts - count_ngrams([text], 3), 3))
        for doc_id, text in documents
    ]
    with configured(spark, limits):
        assert_rows(score_documents(docs).drop("perplexity"), expected, tolerance=1e-6)


def test_fan_out_caps_rows_per_block_as_bucket_count_grows(spark):
    docs = spark.createDataFrame(
        [(n, generate_text(n, 2_000, n_distinct=9_000)) for n in range(40)], DOCS_SCHEMA
    )
    for bucket_words in (10_000, 1_300):
        limits = {BLOCK_BYTES.key: 300, BUCKET_WORDS.key: bucket_words, FAN_OUT.key: 8}
        with configured(spark, limits), rows_written() as row_counts:
            score_documents(docs, order=1)
        assert max(row_counts) == 40 * 8


def test_counts_above_uint8_range_do_not_overflow(spark):
    documents = [(n, "a " * count) for n, count in enumerate((254, 255, 256, 70_000))]
    counts = count_ngrams((text for _, text in documents), 2)
    expected = [
        (doc_id, *reference_score(text, counts - count_ngrams([text], 2), 2))
        for doc_id, text in documents
    ]
    scores = score_documents(spark.createDataFrame(documents, DOCS_SCHEMA), order=2)
    assert_rows(scores.drop("perplexity"), expected, tolerance=1e-6)


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark):
    rng = random.Random(0)
    sentences = [generate_text(n, 6) for n in range(20)]
    held_out, *texts = (" ".join(rng.sample(sentences, 8)) for _ in range(30))
    shuffled = " ".join(rng.sample(held_out.split(), 48))
    documents = [(1, held_out), (2, shuffled), (3, "never seen"), (4, None)]
    docs, corpus = (
        spark.createDataFrame(list(r), DOCS_SCHEMA)
        for r in (documents, enumerate(texts))
    )

    scores = sorted(score_documents(docs, corpus, order=4).collect())
    counts = count_ngrams(texts, 4)
    expected = [
        (doc_id, *reference_score(text, counts, 4)) for doc_id, text in documents
    ]
    assert_rows([row[:-1] for row in scores], expected)
    assert (
        10 * scores[0].perplexity < scores[1].perplexity
        and scores[3].perplexity is None
    )


@pytest.mark.parametrize(
    ("documents", "expected"),
    [
        ([], []),
        ([(1, "alone"), (2, "")], [(1, 1, 1, 1, math.log10(0.4)), (2, 0, 0, 0, 0.0)]),
    ],
)
def test_handles_input_with_no_training_data(spark, documents, expected):
    scores = score_documents(spark.createDataFrame(documents, DOCS_SCHEMA), order=2)
    assert_rows(scores.drop("perplexity"), expected)


@pytest.mark.parametrize("n_texts", [0, 12])
def test_stored_counts_work_with_different_bucket_config(spark, tmp_path, n_texts):
    texts = [generate_text(n, 60, n_distinct=9) for n in range(n_texts)]
    counts_dir = str(tmp_path / "counts")
    corpus = spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)
    with configured(spark, {BUCKET_WORDS.key: 70}):
        write_ngram_counts(corpus, counts_dir, order=2)
    with pytest.raises(FileExistsError):
        write_ngram_counts(corpus, counts_dir)

    documents = [
        (None, None),
        *((n, generate_text(100 + n, 25, n_distinct=12)) for n in range(6)),
    ]
    counts = count_ngrams(texts, 2)
    expected = [
        (doc_id, *reference_score(text, counts, 2)) for doc_id, text in documents
    ]
    with configured(spark, SMALL_BATCH_CONFIG):
        scores = score_by_stored_counts(
            spark.createDataFrame(documents, DOCS_SCHEMA), counts_dir
        )
        assert_rows(scores.drop("perplexity"), expected, tolerance=1e-6)


def test_hot_key_uses_streaming_aggregation_and_join(monkeypatch):
    monkeypatch.setattr(ngram_blocks, "STEP_BYTES", 100)
    block_row = ngram_blocks.make_block(
        pa.record_batch({"doc_id": [1], "text": ["the the"]})
    )
    ngram_batch = ngram_blocks.Block(
        block_row.append_column("block", pa.array([0]))
    ).explode(1, 1)
    (count_table,) = ngram_blocks.split_counts(
        ngram_blocks.sum_counts(iter([ngram_batch] * 100), 1), 1
    )

    batches = iter([count_table, *[ngram_batch] * 100])
    first_output = next(ngram_blocks.join_counts(batches))
    assert (
        first_output["counts"].to_pylist() == [bytes([200])]
        and len(list(batches)) == 99
    )
