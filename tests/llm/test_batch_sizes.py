"""Operators that process full texts must not receive Arrow batches of tens of megabytes."""

import pyarrow as pa
import pytest

from reelmine.llm.alignment import align_documents
from reelmine.llm.packing import pack_documents
from reelmine.llm.queries import PIECE_MODEL_FILE, TOKENIZER_FILE
from reelmine.llm.token_pairs import TokenizerPair
from tests.helpers import configured

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def docs(spark):
    with configured(spark, {MAX_BATCH_BYTES_KEY: "64m"}):
        spark.conf.unset(MAX_BATCH_BYTES_KEY)
        yield spark.range(0, 1000, 1, 1).selectExpr(
            "id doc_id", "repeat('word ', 2000) AS text"
        )


def _max_batch_size(docs):
    sizes = docs.mapInArrow(
        lambda batches: (pa.record_batch({"n": [b.nbytes]}) for b in batches), "n long"
    )
    return max(row.n for row in sizes.collect())


def test_packing_limits_arrow_batch_size(docs, vocabulary):
    pack_documents(docs, vocabulary)
    assert _max_batch_size(docs) < 3 << 20


def test_explicit_session_batch_size_is_preserved(spark, docs, vocabulary):
    spark.conf.set(MAX_BATCH_BYTES_KEY, "32m")
    pack_documents(docs, vocabulary)
    assert _max_batch_size(docs) > 9 << 20


def test_alignment_limits_arrow_batch_size(docs):
    align_documents(docs, TokenizerPair.load(TOKENIZER_FILE, PIECE_MODEL_FILE))
    assert _max_batch_size(docs) < 3 << 20
