"""Group spelling variants in a corpus and normalize them to their canonical forms."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.llm.columns import ascii_lower, row_key, text_or_empty
from reelmine.llm.gram_lists import find_similar_word_pairs
from reelmine.plans.joins import lookup_join
from reelmine.plans.scratch import (
    materialize,
    materialize_with_metrics,
    releasing_shuffles,
)
from reelmine.settings import require_positive

_LETTERS = "A-Za-zÀ-ÿ"


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return one ``doc_id, word`` row per word occurrence, ASCII-lowercased.

    A word is a maximal run of A-Z, a-z and U+00C0 to U+00FF. Null and empty texts produce no rows,
    and duplicate input rows are not deduplicated.
    """
    require_positive(min_length=min_length)
    pattern = F.lit(f"[{_LETTERS}]{{{min_length},}}")
    words = F.regexp_extract_all(ascii_lower(text_or_empty()), pattern, 0)
    return docs.select("doc_id", F.explode(words).alias("word"))


def group_spellings(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2, dominance: int = 10
) -> DataFrame:
    """Map each word that meets ``min_length`` and ``min_count`` to its canonical spelling.

    ``occurrences`` has one ``word`` row per occurrence. The output columns are
    ``word, form, root, n, n_near, form_n``, where ``n`` is the word's frequency and ``n_near`` is
    its number of neighbors: words at Levenshtein distance 1, measured in code points.

    ``form`` is the most frequent neighbor, with ties broken by code-point order, provided its
    frequency ``form_n`` is at least ``dominance`` times ``n``. Otherwise both are null. ``root`` is
    the result of following ``form`` transitively, or the word itself if ``form`` is null.

    Null words and all other columns are ignored. If there are no words, the result is empty.
    """
    require_positive(min_length=min_length, min_count=min_count)
    if dominance <= 1:
        raise ValueError(
            f"dominance must be above 1, or forms could go round; got {dominance}"
        )
    with releasing_shuffles(occurrences.sparkSession):
        word_counts = materialize(
            occurrences.where(F.length("word") >= min_length)
            .groupBy(F.make_valid_utf8("word").alias("word"))
            .agg(F.expr("count(*) AS n"))
            .where(F.col("n") >= min_count)
        )
        pairs = materialize(find_similar_word_pairs(word_counts))
    edges = pairs.selectExpr(
        "stack(2, word_a, n_a, word_b, n_b, word_b, n_b, word_a, n_a) AS (word, n, form, form_n)"
    )
    neighbor_counts = edges.groupBy("word").agg(F.expr("count(*) AS n_near"))
    forms = (
        edges.where(F.col("form_n") >= dominance * F.col("n"))
        .groupBy("word")
        .agg(F.expr("min(struct(-form_n, form, form_n)) AS best"))
        .select("word", "best.form", "best.form_n")
    )
    joined = word_counts.join(neighbor_counts, "word", "left").join(
        _resolve_roots(forms), "word", "left"
    )
    return joined.selectExpr(
        "word",
        "form",
        "nvl(root, word) AS root",
        "n",
        "nvl(n_near, 0) AS n_near",
        "form_n",
    )


def normalize_spellings(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each spelling variant in ``text`` with its root from ``groups``.

    If a variant starts with A-Z, its replacement is capitalized too. Everything else is preserved,
    including other columns, null texts, null ids and duplicate rows. Each document is joined to the
    roots of only the variants it contains, so ``groups`` can be arbitrarily large.
    """
    join_keys = ["key_id", "key_hash"]
    text = F.col("row.text")
    variants = groups.where("root != word").select("word", "root")
    words = F.regexp_extract_all(
        ascii_lower(text_or_empty()), F.lit(f"[{_LETTERS}]+"), 0
    )
    occurrences = docs.select(*row_key(), F.explode(words).alias("word"))
    roots = (
        lookup_join(occurrences, variants, "word")
        .groupBy(*join_keys)
        .agg(F.expr("map_from_entries(collect_set(struct(word, root))) AS roots"))
    )

    def normalize_token(token: Column) -> Column:
        root = F.col("roots")[ascii_lower(token)]
        capital = F.translate(F.left(root, F.lit(1)), ascii_lowercase, ascii_uppercase)
        return F.coalesce(
            F.when(token.rlike("^[A-Z]"), F.overlay(root, capital, 1)), root, token
        )

    tokens = F.regexp_extract_all(text, F.lit(f"[{_LETTERS}]+|[^{_LETTERS}]+"), 0)
    normalized = F.nvl2(
        "roots", F.array_join(F.transform(tokens, normalize_token), ""), text
    )
    joined = lookup_join(
        docs.select(F.struct("*").alias("row"), *row_key()), roots, join_keys, "left"
    )
    return joined.select(
        F.col("row").withField("text", normalized).alias("row")
    ).select("row.*")


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve each word's ``root`` by pointer jumping, doubling the path length each iteration.

    Word frequencies grow geometrically along a chain, so chains are short.
    """
    forms = materialize(forms.withColumn("root", F.col("form")))
    while True:
        next_hops = forms.selectExpr("word AS root", "root AS further")
        joined, metrics = materialize_with_metrics(
            lookup_join(forms, next_hops, "root", "left"), n_moved="count(further)"
        )
        forms = joined.withColumn("root", F.coalesce("further", "root")).drop("further")
        if not metrics.n_moved:
            return forms
