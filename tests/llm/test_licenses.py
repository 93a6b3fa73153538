"""Tests for license scanning. The misspelled notices are synthetic."""

import re
from itertools import combinations_with_replacement

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmine.llm.licenses import NOTICES, Notice, NoticeScanner, scan_licenses
from reelmine.llm.queries import license_notices
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def brute_force_matches(text, notice):
    words = list(re.finditer(r"[^ ]+", text))
    spans = [
        (first.start(), last.end())
        for first, last in combinations_with_replacement(words, 2)
    ]
    candidates = sorted(
        (edit_distance(" ".join(text[start:end].split()), notice.words), start, end)
        for start, end in spans
    )
    matches = []
    for edits, start, end in candidates:
        is_disjoint = all(
            end <= match_start or match_end <= start
            for _, match_start, match_end in matches
        )
        if edits == 0 or (edits <= notice.max_edits and is_disjoint):
            matches.append((edits, start, end))
    return matches


@settings(max_examples=400, deadline=None)
@given(
    st.text("abé ", max_size=24),
    st.sampled_from(["ab ab", "a bé ab", "abba"]),
    st.integers(0, 3),
)
def test_scanner_matches_brute_force_search(text, phrase, max_edits):
    notice = Notice("x", phrase, max_edits)
    _, matches = NoticeScanner([notice]).scan(text.encode())
    actual = sorted((match["edits"], match["start"], match["end"]) for match in matches)
    assert actual == brute_force_matches(text, notice)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Ünder the Apache\n * _LICENSE.", [("apache", 0, 2, "Apache\n * _LICENSE")]),
        (
            "😀 GNU Genral Public Licence v2",
            [("gpl", 2, 1, "GNU Genral Public Licence")],
        ),
        ("(ApacheLicense)", [("apache", 1, 0, "ApacheLicense")]),
        ("CC BY-NC", [("cc-by", 0, 0, "CC BY"), ("cc-by-nc", 0, 0, "CC BY-NC")]),
        (
            "MIT license, MIT license",
            [("mit", 0, 0, "MIT license"), ("mit", 0, 2, "MIT license")],
        ),
        ("Submit license fees to acc by noon", []),
    ],
)
def test_matches_report_edit_distance_word_index_and_span(text, expected):
    _, matches = NoticeScanner(NOTICES).scan(text.encode())
    actual = [
        (m["label"], m["edits"], m["word"], text[m["start"] : m["end"]])
        for m in matches
    ]
    assert actual == expected


@settings(max_examples=400, deadline=None)
@given(st.text("ab ", max_size=9), st.integers(0, 3), st.integers(0, 1))
def test_pattern_enforces_name_and_total_edit_limits(
    candidate, max_edits, max_name_edits
):
    split_distances = (
        (
            edit_distance(candidate[:split], "aba"),
            edit_distance(candidate[split:], " bba"),
        )
        for split in range(len(candidate) + 1)
    )
    should_match = any(
        name <= max_name_edits and name + rest <= max_edits
        for name, rest in split_distances
    )
    assert (
        bool(
            Notice("x", "aba bba", 3, max_name_edits)
            .pattern(max_edits)
            .fullmatch(candidate)
        )
        == should_match
    )


def test_labels_identify_stricter_variant_and_avoid_false_positives(spark, tmp_path):
    labels = {
        "Creative Commons Attribution 4.0": "cc-by",
        "Creative Commons Attribution-NonCommercial 4.0": "cc-by-nc",
        "Creative Commons Attribution-NoDerivatives 4.0": "cc-by-nd",
        "Creative Comons Attribution Non-Commercial Share Alike": "cc-by-nc-sa",
        "CC BY-NC-ND": "cc-by,cc-by-nc-nd",
        "Apche Licence or BSD licence": "apache,bsd",
        "It is a bad license. Does it license the cache license?": "",
    }
    spark.createDataFrame([*enumerate(labels)], DOCS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = sorted(license_notices(spark, str(tmp_path)).collect())
    assert [row.labels for row in actual] == [*labels.values()]


def test_rejects_phrase_not_longer_than_max_edits():
    with pytest.raises(ValueError, match="more characters"):
        Notice("x", "ab", 2)


def test_scans_edge_case_and_long_documents_in_full(spark):
    rows = [*make_edge_case_documents(), (9, generate_text(9, 50_000) + " MIT licence")]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    actual = scan_licenses(docs).collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [row.n_words for row in actual[:5]] == [0, 0, 0, 1, 6]
    assert [(m.label, m.word) for row in actual for m in row.matches] == [
        ("mit", 50_000)
    ]
    assert scan_licenses(docs.limit(0)).collect() == []
