"""Line-level quality filtering, using only native Spark expressions and no shuffle.

Each line is checked against navigation, boilerplate and punctuation rules. Failing lines are
removed, and a document is rejected if too much of its text is removed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.llm.columns import WORD_PATTERN, let, text_or_empty

#: Predicate on a line and its non-empty array of words. True means the line is removed.
LineRule = Callable[[Column, Column], Column]

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SYMBOL_RUN_PATTERN = r"[#*$%&!?]{2,}"
_MENU_SEPARATOR_PATTERN = r"[|>›·•]"
_SENTENCE_END_PATTERN = r"""[.!?…:;]["'”’»)\]]*+(?:\s|$)|[。！？؟।]"""
# Navigation link labels that make up an entire line.
_NAVIGATION_LABEL_PATTERN = (
    r"(?i)^\W*(?:home|menu|search|log ?in|sign (?:in|up)|next(?: page)?|previous(?: page)?"
    r"|read more|click here|back to top|skip to (?:main )?content|share this)[\p{Punct}\s…»]*$"
)
# Phrases found in legal notices, consent banners and placeholder text.
_BOILERPLATE_PHRASE_PATTERN = (
    r"all rights reserved|alle rechte vorbehalten|tous droits réservés"
    r"|todos los derechos reservados|privacy policy|cookie policy|uses? cookies|use of cookies"
    r"|terms of (?:use|service)|enable javascript|subscribe to our|lorem ipsum"
)


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def is_navigation(line: Column, words: Column) -> Column:
    """Match link labels, and menus or breadcrumbs (one separator per five words, at least two)."""
    is_menu = _count_matches(line, _MENU_SEPARATOR_PATTERN) >= F.greatest(
        F.size(words) / 5, F.lit(2)
    )
    return is_menu | ((F.size(words) <= 5) & line.rlike(_NAVIGATION_LABEL_PATTERN))


def is_boilerplate(line: Column, words: Column) -> Column:
    """Match short notices only, as longer text may legitimately discuss cookies or privacy policies."""
    return (F.size(words) <= 25) & F.lower(line).rlike(_BOILERPLATE_PHRASE_PATTERN)


def is_overpunctuated(line: Column, words: Column) -> Column:
    """Match lines with two or more symbol runs (``!!``, ``***``) and at least one per three words."""
    return _count_matches(line, _SYMBOL_RUN_PATTERN) >= F.greatest(
        F.size(words) / 3, F.lit(2)
    )


def is_stuttering(line: Column, words: Column) -> Column:
    """Match lines of six or more words in which over half repeat the previous word."""
    repeats = F.filter(words, lambda word, i: word == F.get(words, i - 1))
    return (F.size(words) >= 6) & (2 * F.size(repeats) > F.size(words))


def is_unpunctuated(line: Column, words: Column) -> Column:
    """Match lines with no sentence terminator in their second half, which tolerates a trailing word."""
    second_half = F.slice(
        words, F.floor(F.size(words) / 2).cast("int") + 1, F.size(words)
    )
    return ~(
        F.element_at(words, -1).rlike(_SENTENCE_END_PATTERN)
        | F.array_join(second_half, " ").rlike(_SENTENCE_END_PATTERN)
    )


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "overpunctuated": is_overpunctuated,
    "stuttering": is_stuttering,
    "unpunctuated": is_unpunctuated,
}


@dataclass(frozen=True)
class QualityRules:
    """Line removal rules and document rejection thresholds. A value equal to a threshold passes."""

    #: Evaluated in order; the name of the first matching rule is reported as the failure reason.
    lines: Mapping[str, LineRule] = field(default_factory=lambda: LINE_RULES)
    #: Maximum percentage of a document's word characters that may be removed.
    max_lost_percent: int = 40
    min_words: int = 20
    #: Maximum percentage of a document's words covered by duplicate n-grams of ``window_words`` words.
    max_repeat_percent: int = 30
    window_words: int = 8


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return quality metrics and a keep/reject decision for each row.

    Columns for the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines
    with words that duplicate an earlier line), ``n_repeat_words`` and ``base_failed`` (too short or
    too repetitive). Columns for the cleaning step: ``clean_text``, ``n_removed_lines``,
    ``removed_chars`` and the sorted ``failed_rules``. ``kept`` is true unless ``base_failed`` is
    true or too much text was removed.

    Text is split on line feeds, and lines without words are never removed. A null or empty text has
    zero counts and is rejected. Rows are evaluated independently, regardless of ``doc_id`` and
    other columns.
    """
    return docs.select("doc_id", F.inline(F.array(_evaluate_document(rules))))


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their columns and the cleaned ``text``."""
    # The inline generator blocks predicate pushdown, so the filter does not repeat the evaluation.
    evaluated = docs.select(
        F.struct("*").alias("row"), F.inline(F.array(_evaluate_document(rules)))
    )
    cleaned_row = F.col("row").withField("text", F.col("clean_text"))
    return evaluated.where("kept").select(cleaned_row.alias("row")).select("row.*")


def _evaluate_document(rules: QualityRules) -> Column:
    def apply_thresholds(metrics: Column) -> Column:
        base_failed = (metrics.n_words < rules.min_words) | (
            100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
        )
        within_removal_limit = (
            100 * metrics.removed_chars <= rules.max_lost_percent * metrics.word_chars
        )
        is_kept = ~base_failed & within_removal_limit
        return metrics.withField("base_failed", base_failed).withField("kept", is_kept)

    lines = F.transform(
        F.split(text_or_empty(), "\n"), lambda line: _evaluate_line(line, rules)
    )
    return let(
        let(lines, lambda line_results: _compute_metrics(line_results, rules)),
        apply_thresholds,
    )


def _evaluate_line(line: Column, rules: QualityRules) -> Column:
    def apply_rules(words: Column) -> Column:
        failure = F.when(F.size(words) == 0, F.lit(None).cast("string"))
        for name, rule in rules.lines.items():
            failure = failure.when(rule(line, words), name)
        return F.struct(
            line.alias("text"),
            words.alias("words"),
            F.length(F.array_join(words, "")).alias("chars"),
            failure.alias("failure"),
        )

    return let(F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0), apply_rules)


def _compute_metrics(lines: Column, rules: QualityRules) -> Column:
    nonblank_lines = F.filter(lines, lambda line: line.chars > 0)["text"]
    passed = F.filter(lines, lambda line: line.failure.isNull())
    removed = F.filter(lines, lambda line: line.failure.isNotNull())
    n_repeat_words = let(
        F.flatten(lines["words"]),
        lambda w: _count_repeated_ngram_words(w, rules.window_words),
    )
    return F.struct(
        _array_sum(F.transform(lines, lambda line: F.size(line.words))).alias(
            "n_words"
        ),
        _array_sum(lines["chars"]).alias("word_chars"),
        _count_matches(text_or_empty(), _SYMBOL_PATTERN)
        .cast("long")
        .alias("n_symbols"),
        (F.size(nonblank_lines) - F.size(F.array_distinct(nonblank_lines)))
        .cast("long")
        .alias("n_dup_lines"),
        n_repeat_words.alias("n_repeat_words"),
        F.array_join(passed["text"], "\n").alias("clean_text"),
        F.size(removed).cast("long").alias("n_removed_lines"),
        _array_sum(removed["chars"]).alias("removed_chars"),
        F.sort_array(F.array_distinct(removed["failure"])).alias("failed_rules"),
    )


def _count_repeated_ngram_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once, comparing 64-bit hashes.

    Sorting makes duplicate n-grams adjacent, so the cost is O(n log n) in the length of the text.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1)
            next_ngram = F.get(sorted_ngrams, i + 1)
            return (ngram["hash"] == prev_ngram["hash"]) | (
                ngram["hash"] == next_ngram["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(ngram_size))

        return _array_sum(F.transform(starts, non_overlapping_length))

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        starts = let(F.sort_array(ngrams), find_duplicate_starts)
        return F.when(all_distinct, 0).otherwise(let(starts, count_covered_words))

    ngram_starts = F.sequence(F.lit(1), F.size(words) - ngram_size + 1)
    hashes = F.transform(
        ngram_starts, lambda start: F.xxhash64(F.slice(words, start, ngram_size))
    )
    return F.when(F.size(words) > ngram_size, let(hashes, count_from_hashes)).otherwise(
        0
    )
