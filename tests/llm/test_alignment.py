"""Test alignments against a reference that tokenizes full texts and compares all byte ranges."""

from collections import Counter, defaultdict
from functools import cache, reduce
from hashlib import sha256
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelmine.llm.alignment import (
    ALIGNMENT_CHUNK_BYTES,
    align_documents,
    split_byte_ranges,
    explode_groups,
)
from reelmine.llm.fragments import Fragment
from reelmine.llm.queries import PIECE_MODEL_FILE, TOKENIZER_FILE
from reelmine.llm.token_links import (
    BROADCAST_ID_PAIRS,
    GroupFormatter,
    count_id_pairs,
    summarize_alignments,
)
from reelmine.llm.token_pairs import PairEncoder, TokenizerPair, TokenSizes
from reelmine.llm.tokens import resolve_tokenizer_path
from tests.helpers import assert_rows, configured, rows_written
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

_TEXT_FRAGMENTS = [
    *" \t\n\r\x00\xa0aZ9é漢😀.,;'",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
    "ﬁ",
]


@cache
def _load_tokenizers():
    byte_level = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER_FILE)))
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL_FILE))
    )


def reference_alignment(text):
    """Return a text's formatted groups and linked ID pairs by mapping each byte to its tokens."""
    byte_level, sp_model = _load_tokenizers()
    a_ids = byte_level.encode(f" {text}", add_special_tokens=False).ids
    b_ids = sp_model.encode(text or "")
    a_bytes = map(byte_level.id_to_token, a_ids)
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_model.is_byte(i)
            else piece.replace("▁", " ").encode()
        )
        for i, piece in zip(b_ids, map(sp_model.id_to_piece, b_ids))
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return "", []
    byte_to_token = (
        [n for n, token in enumerate(side) for _ in token]
        for side in (a_bytes, b_bytes)
    )
    links = sorted(set(zip(*byte_to_token)))
    groups = []
    for (prev_i, prev_j), (i, j) in pairwise([(-1, -1), *links]):
        if i > prev_i and j > prev_j:
            groups.append(({}, {}))
        groups[-1][0][i], groups[-1][1][j] = str(a_ids[i]), str(b_ids[j])
    formatted = ";".join(
        "|".join(",".join(side.values()) for side in group) for group in groups
    )
    return formatted, [(a_ids[i], b_ids[j]) for i, j in links]


def reference_summaries(documents):
    aligned = [(doc_id, *reference_alignment(text)) for doc_id, text in documents]
    counts = Counter(pair for _, _, links in aligned for pair in set(links))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for doc_id, formatted, links in aligned:
        groups = [group.split("|") for group in formatted.split(";") if group]
        n_a, n_b = (
            sum(group[side].count(",") + 1 for group in groups) for side in (0, 1)
        )
        n_best = sum(counts[link] == max_counts[link[0]] for link in links)
        checksum = sha256(formatted.encode()).hexdigest() if links else ""
        count_sum = sum(map(counts.get, links))
        yield doc_id, n_a, n_b, len(groups), len(links), n_best, count_sum, checksum


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair.load(TOKENIZER_FILE, PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def listing_by_ranges(pair):
    encoder = PairEncoder(pair)
    formatter = GroupFormatter(pair.sizes)

    def format_chunked_alignment(text, chunk_bytes):
        windows, starts, ends = zip(
            *split_byte_ranges(f" {text}".encode(), chunk_bytes)
        )
        ranges = zip(encoder.encode(pa.array(windows)), starts, ends)
        fragments = (
            Fragment.of(*ids, pair.sizes, start, end) for ids, start, end in ranges
        )
        return formatter(*reduce(add, fragments).whole().to_row()).decode()

    return format_chunked_alignment


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(_TEXT_FRAGMENTS), min_size=1).map("".join),
    st.integers(1, 40),
)
def test_chunked_alignment_matches_full_text_alignment(
    listing_by_ranges, text, chunk_bytes
):
    assert listing_by_ranges(text, chunk_bytes) == reference_alignment(text)[0]


_OFFSETS = st.sets(st.integers(1, 29)).map(lambda inner: [0, *sorted(inner), 30])


@settings(deadline=None, database=None)
@given(
    _OFFSETS, _OFFSETS, st.lists(st.integers(0, 30), min_size=4, max_size=4).map(sorted)
)
def test_fragments_form_a_monoid(a_offsets, b_offsets, boundaries):
    # In this test, each token ID equals the token's length.
    a, b = (np.diff(offsets).astype("<u2") for offsets in (a_offsets, b_offsets))
    sizes = TokenSizes(np.arange(31), np.arange(31))
    identity = Fragment(id_bytes=2)
    x, y, z = (
        Fragment.of(a, b, sizes, start, end) for start, end in pairwise(boundaries)
    )
    assert (
        (x + y) + z
        == x + (y + z)
        == Fragment.of(a, b, sizes, boundaries[0], boundaries[-1])
    )
    assert identity + y == y + identity == y == Fragment.from_row(2, y.to_row())


def test_text_without_spaces_is_not_copied_into_every_range():
    text = b" a " + b"x" * 100_000 + b" b" * 50
    assert sum(len(window) for window, _, _ in split_byte_ranges(text, 16)) < 2.1 * len(
        text
    )


_DOCUMENTS = make_edge_case_documents() + [
    (20, "a lossy ▁ sign"),
    (21, generate_text(7, 900) + " ▁ " + generate_text(8, 900)),
    (22, "<|endoftext|> and <s> are plain text "),
    (23, "ab" * 3_000),
]


@pytest.mark.parametrize(
    "limits",
    [{}, {ALIGNMENT_CHUNK_BYTES.key: 50, BROADCAST_ID_PAIRS.key: 10}],
    ids=["default limits", "deep tree and join"],
)
def test_edge_case_summaries_match_reference(spark, pair, limits):
    docs = with_conflicting_columns(spark.createDataFrame(_DOCUMENTS, DOCS_SCHEMA))
    with configured(spark, limits), rows_written() as row_counts:
        alignments = align_documents(docs, pair)
        assert len(row_counts) == (4 if limits else 1)
        summaries = summarize_alignments(alignments, pair.sizes)
    assert_rows(summaries, reference_summaries(_DOCUMENTS))


def test_exploded_groups_cover_text_contiguously(spark, pair):
    texts = dict(enumerate(text for _, text in _DOCUMENTS))
    alignments = align_documents(
        spark.createDataFrame([*texts.items()], DOCS_SCHEMA), pair
    )
    groups = sorted(explode_groups(alignments, pair.sizes).collect())
    for doc_id, text in texts.items():
        doc_groups = [group for group in groups if group.doc_id == doc_id]
        formatted = (
            "|".join(",".join(map(str, ids)) for ids in group[-2:])
            for group in doc_groups
        )
        assert ";".join(formatted) == reference_alignment(text)[0]
        ends = np.cumsum(
            [pair.sizes.b[group.b_ids].sum() for group in doc_groups]
        ).tolist()
        assert [group[1:4] for group in doc_groups] == [
            *zip(range(len(doc_groups)), [0, *ends], ends)
        ]


def test_id_pairs_are_counted_once_per_document(spark, pair):
    documents = [(1, "the the"), (2, "the"), (3, "there")]
    [the_ids], [there_ids] = (
        set(reference_alignment(word)[1]) for word in ("the", "there")
    )
    alignments = align_documents(spark.createDataFrame(documents, DOCS_SCHEMA), pair)
    assert_rows(
        count_id_pairs(alignments, pair.sizes),
        [(*the_ids, 2, True), (*there_ids, 1, True)],
    )


def test_empty_input_returns_no_rows(spark, pair):
    alignments = align_documents(spark.createDataFrame([], DOCS_SCHEMA), pair)
    assert summarize_alignments(alignments, pair.sizes).count() == 0


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair.load("word_bpe_49k.json", PIECE_MODEL_FILE)
