"""Tests for the quality rules. The low-quality lines are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from reelmine.llm.quality import QualityRules, assess_quality, clean_documents
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    runs_python,
    with_conflicting_columns,
)

BAD_LINES = {
    "Home | News | Sport | Contact us.": "navigation",
    "Read more...": "navigation",
    "© 2020 Example. All Rights Reserved.": "boilerplate",
    "BUY!! NOW!! CHEAP!!": "overpunctuated",
    "one*** two### three$$$ four.": "overpunctuated",
    "la la la la la la la.": "stuttering",
    "cheap shoes best shoes online": "unpunctuated",
}
GOOD_LINES = [
    "",
    " \r",
    "Ö.",
    'She said: "It is over."\r',
    "Really?! That is more than x > 3 allows.",
    "A sentence that has ended. stray",
    "これは文です。",
    "The privacy policy " + generate_text(1, 29),
]


def reference_base_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    return (
        len(words),
        len("".join(words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_base_metrics_match_reference(spark):
    rng = random.Random(0)
    tokens = ["a ", "a ", "a ", "b\n", "#é\t", "\n"]
    random_documents = [(n, "".join(rng.choices(tokens, k=n))) for n in range(10, 150)]
    documents = [
        *make_edge_case_documents(),
        *random_documents,
        *((n, "a " * n) for n in (7, 8, 9)),
    ]
    actual = assess_quality(
        with_conflicting_columns(spark.createDataFrame(documents, DOCS_SCHEMA))
    ).collect()
    assert [(*row[:6], row.base_failed) for row in actual] == [
        (doc_id, *reference_base_metrics(text or "")) for doc_id, text in documents
    ]
    assert not any(row.kept for row in actual if row.base_failed)


def test_each_rule_removes_only_matching_lines(spark):
    body = generate_text(2, 90)
    lines = [*BAD_LINES, *GOOD_LINES]
    docs = spark.createDataFrame(
        [(0, f"{body}\n{line}") for line in lines], DOCS_SCHEMA
    )
    for line, row in zip(lines, assess_quality(docs).collect(), strict=True):
        expected = (
            ([BAD_LINES[line]], body) if line in BAD_LINES else ([], f"{body}\n{line}")
        )
        assert (row.failed_rules, row.clean_text) == expected and row.kept


def test_kept_flag_matches_reference_character_retention(spark):
    rng = random.Random(1)
    documents = []
    expected = []
    for n in range(300):
        lines = rng.choices(
            [*BAD_LINES, *GOOD_LINES, generate_text(n, 25)], k=rng.randint(1, 12)
        )
        text = "\n".join(lines)
        clean_text = "\n".join(line for line in lines if line not in BAD_LINES)
        _, n_chars, *_, base_failed = reference_base_metrics(text)
        documents.append((n, text))
        within_loss_limit = 100 * reference_base_metrics(clean_text)[1] >= 60 * n_chars
        expected.append((n, within_loss_limit and not base_failed, clean_text))
    assert 50 < sum(kept for _, kept, _ in expected) < 250
    assessed = assess_quality(spark.createDataFrame(documents, DOCS_SCHEMA))
    assert assessed.select("doc_id", "kept", "clean_text").collect() == expected


def test_max_lost_percent_is_inclusive(spark):
    line_rules = {"x": lambda line, _: line.startswith("x")}
    rules = QualityRules(line_rules, max_lost_percent=40, min_words=1)
    docs = spark.createDataFrame(
        [(1, "abc def\nxxxx"), (2, "abc def\nxxxxx")], DOCS_SCHEMA
    )
    assert clean_documents(docs, rules).collect() == [(1, "abc def")]


def test_cleaning_preserves_columns_and_duplicates_without_udf_or_shuffle(spark):
    docs = with_conflicting_columns(
        spark.createDataFrame(make_edge_case_documents(), DOCS_SCHEMA)
    )
    cleaned = clean_documents(docs)
    assert cleaned.collect() == docs.where(F.length("text") > 100).collect()
    assert not runs_python(cleaned) and "Exchange" not in get_physical_plan(cleaned)
    assert clean_documents(docs.limit(0)).collect() == []


def test_kept_flag_agrees_with_quality_labels(spark, data_dir):
    docs, labels = (
        spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet")
        for name in ("documents", "labels")
    )
    assessed = assess_quality(docs).where("NOT base_failed").join(labels, "doc_id")
    pass_rates = dict(
        assessed.groupBy("quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
