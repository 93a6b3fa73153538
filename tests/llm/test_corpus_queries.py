"""Test the built-in queries and the corpus pipeline on the sample tables."""

import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelmine.llm import queries
from reelmine.llm.simhash import simhash
from tests.helpers import assert_rows
from tests.llm.corpus import token_ids_to_list
from tests.llm.test_alignment import reference_summaries
from tests.llm.test_mixing import targets_by_bisection, sum_by_source
from tests.llm.test_packing import sequences_of
from tests.llm.test_sharding import assert_balanced
from tests.llm.test_simhash import pairs_within_distance, reference_fingerprint, groups


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.license_notices, queries.EXACT_LICENSE_NAMES_SQL),
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (queries.quality_verdicts, queries.TEXT_FIGURES_SQL),
        (queries.backoff_scores, queries.BACKOFF_SCORES_SQL),
        (queries.url_verdicts, queries.FITTING_URL_RULES_SQL),
    ],
    ids=["licenses", "copies", "quality", "scores", "urls"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(sql)
        assert_rows(
            query(spark, sample_dir).select(expected.columns), expected.fetchall(), 1e-4
        )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        text_nodes = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(node).split()) for node in text_nodes if node.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.page_main_texts(spark, sample_dir), expected)


def test_packed_pieces_cover_every_token(spark, sample_dir, texts, encode):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    remaining_by_doc = {}
    for piece in sorted(pieces):
        remaining_ids = remaining_by_doc.setdefault(
            piece.doc_id, [*encode(texts[piece.doc_id]), 0]
        )
        assert piece.length == (len(remaining_ids) % 2048 or 2048)
        assert piece.ids_crc32 == checksum(remaining_ids[: piece.length])
        del remaining_ids[: piece.length]
    assert remaining_by_doc == dict.fromkeys(texts, [])


def test_stored_tokens_round_trip_in_order(spark, sample_dir, texts, encode):
    expected, offset = [], 0
    for doc_id, text in texts.items():
        ids = [*encode(text), 2]
        expected.append((doc_id, offset, len(ids), checksum(ids)))
        offset += len(ids)
    assert_rows(queries.stored_tokens(spark, sample_dir), expected)


def test_default_source_mix_meets_targets(spark, sample_dir):
    mix = queries.source_mix(spark, sample_dir).collect()
    sizes = sum_by_source(mix, lambda row: row.size)
    sampled_sizes = sum_by_source(mix, lambda row: row.taken)
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted(sizes))}
    targets = targets_by_bisection(sizes, weights, 1.5, 2)
    assert {row.source: row.target for row in mix} == pytest.approx(targets)
    assert all(row.taken <= 2 * row.size for row in mix)
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(r.size for r in mix if r.source == source) / 2
        )


def test_shards_are_complete_and_balanced(spark, sample_dir, texts):
    assignments = queries.balanced_shards(spark, sample_dir).collect()
    assert sorted((row.doc_id, row.text_crc32) for row in assignments) == [
        (doc_id, zlib.crc32(text.encode())) for doc_id, text in texts.items()
    ]
    assert_balanced(assignments, 8)


def test_near_duplicates_report_fingerprint_and_min_doc_id(spark, sample_dir, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    group_ids = groups(
        fingerprints.values(), pairs_within_distance(fingerprints.values(), 4)
    )
    min_doc_ids = {
        group_ids[value]: doc_id for doc_id, value in reversed(fingerprints.items())
    }
    assert len(min_doc_ids) < len(texts)
    assert_rows(
        queries.near_duplicates(spark, sample_dir),
        [
            (i, f"{value % 2**64:016x}", min_doc_ids[group_ids[value]])
            for i, value in fingerprints.items()
        ],
    )


def test_token_alignments_match_reference(spark, sample_dir, texts):
    assert_rows(
        queries.token_alignments(spark, sample_dir), reference_summaries(texts.items())
    )


def test_pipeline_applies_every_stage(spark, data_dir, encode, tmp_path):
    pieces = corpus_pipeline.run(spark, f"{data_dir}/sf0.01", str(tmp_path)).collect()
    raw = pq.read_table(f"{data_dir}/sf0.01/documents.parquet")
    stages = [pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(stage.schema.types == raw.schema.types for stage in stages)
    assert all(stage.column_names == raw.column_names for stage in stages)
    cleaned, exact_deduped, near_deduped, mixed = (
        sorted(zip(stage["doc_id"].to_pylist(), stage["text"].to_pylist()))
        for stage in stages
    )

    assert (
        raw.num_rows
        > len(cleaned)
        > len(exact_deduped)
        > len(near_deduped)
        > 0.7 * raw.num_rows
    )
    assert {text: doc_id for doc_id, text in cleaned} == {
        text: doc_id for doc_id, text in exact_deduped
    }
    fingerprints = {
        doc_id: simhash(text.encode()) for doc_id, text in reversed(exact_deduped)
    }
    group_ids = groups(
        fingerprints.values(), pairs_within_distance(fingerprints.values(), 4)
    )
    min_doc_ids = {group_ids[value]: doc_id for doc_id, value in fingerprints.items()}
    assert [doc_id for doc_id, _ in near_deduped] == sorted(min_doc_ids.values())

    def count_words(rows):
        return sum(len(text.split()) for _, text in rows)

    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 2
    assert count_words(mixed) == pytest.approx(
        1.5 * count_words(near_deduped), rel=0.01
    )
    assert max(map(len, sequences_of(pieces).values())) == 2048
    assert Counter(
        token for piece in pieces for token in token_ids_to_list(piece.token_ids)
    ) == Counter(token for _, text in mixed for token in (*encode(text), 0))
