"""Edit-distance-1 self-join of words, using the posting lists of a variable-length gram index.

One edit affects a run of adjacent grams, and a word's *bound* is a lower bound on how many are left
unchanged. Two words one edit apart therefore share their first ``lead`` and last ``trail`` grams,
where ``lead + trail`` is the larger of their bounds. Both appear in the intersection of those
grams' posting lists.

Merging starts from the posting lists of first grams and of last grams, partitioned by word length.
A long list is intersected with the lists of its words' next grams, from either end. Its words
become candidates only when the list is short, or when their bounds are *exhausted* and guarantee no
further shared gram. Candidates are then verified character by character. Merging runs as DataFrame
operations until a list fits in a single task.

To avoid duplicates, a pair is emitted on only one path through the lists: the one that follows all
of its shared leading grams and then the trailing ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.kernels.batches import find_group_starts, iter_group_chunks
from reelmine.llm.buffers import lengths_to_offsets, spans_by_size
from reelmine.llm.grams import GramDictionary, Grams, to_code_points
from reelmine.plans.joins import lookup_join, tiled_self_join, union_all
from reelmine.plans.scratch import materialize, row_count
from reelmine.settings import TASK_ROWS, get_parallelism

_PAIRS_SCHEMA = "word_a string, n_a long, word_b string, n_b long"
_LETTERS_PER_TASK_ROW = 2
_CHUNK_ROWS = 20_000
_LETTERS_PER_COMPARISON_BATCH = 1 << 21


def index_words(words: DataFrame, dictionary: GramDictionary) -> DataFrame:
    """Add ``grams`` to each ``word, n`` row, and ``bound``, the minimum unchanged by one edit."""

    def add_gram_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = dictionary.decompose(batch["word"].to_pylist())
            with_grams = batch.append_column("grams", dictionary.spell(grams))
            yield with_grams.append_column("bound", pa.array(grams.bounds, pa.int32()))

    schema = "word string, n long, grams array<string>, bound int"
    return words.select("word", "n").mapInArrow(add_gram_columns, schema)


def find_similar_word_pairs(
    words: DataFrame, dictionary: GramDictionary | None = None
) -> DataFrame:
    """Return one ``word_a, n_a, word_b, n_b`` row per pair of words that differ by one code point.

    ``words`` must have distinct, non-empty ``word`` values and a numeric column ``n``.
    """
    words = materialize(words)
    dictionary = dictionary or GramDictionary.learn(words)
    # The posting lists for each length also include words that are one character shorter.
    postings = materialize(index_words(words, dictionary)).selectExpr(
        "*",
        "explode(array(length(word), length(word) + 1)) AS size",
        "0 AS lead",
        "0 AS trail",
    )
    max_task_chars = _LETTERS_PER_TASK_ROW * TASK_ROWS.of(words)
    pair_dfs = []
    while True:
        postings = _intersect_posting_lists(postings)
        oversized_lists = materialize(
            postings.groupBy("list", "size")
            .agg(F.expr("count(*) AS n_words"), F.expr("max(bound) AS highest"))
            .where(f"n_words * size > {max_task_chars} AND n_words > size")
            .select("list", "highest")
        )
        pair_dfs.append(
            _merge_in_tasks(
                lookup_join(postings, oversized_lists, "list", "left_anti"), dictionary
            )
        )
        if not row_count(oversized_lists):
            return union_all(pair_dfs)
        postings = materialize(lookup_join(postings, oversized_lists, "list"))
        pair_dfs.append(_verify_exhausted_candidates(postings))
        postings = postings.where("highest > lead + trail").drop("highest")


def _intersect_posting_lists(postings: DataFrame) -> DataFrame:
    """Split each posting list into sublists keyed on one more leading or trailing gram."""
    list_key_sql = "size, slice(grams, 1, lead), lead, slice(grams, size(grams) - trail + 1, trail)"
    return (
        postings.where("size(grams) > lead + trail")
        .withColumn("at_front", F.expr("explode(if(trail = 0, array(1, 0), array(0)))"))
        .withColumns(
            {"lead": F.expr("lead + at_front"), "trail": F.expr("trail + 1 - at_front")}
        )
        .withColumn("list", F.expr(f"xxhash64({list_key_sql})"))
        .drop("at_front")
    )


def _verify_exhausted_candidates(postings: DataFrame) -> DataFrame:
    """Self-join the words with exhausted bounds in oversized lists to find pairs one edit apart."""
    exhausted = postings.where("bound <= lead + trail").selectExpr(
        "list",
        "word",
        "n",
        "length(word) = size AS is_full",
        "bound = lead + trail AS is_due",
        "if(trail = 0, word, grams[lead]) AS fork",
    )
    return (
        tiled_self_join(exhausted, ["list"], "word")
        .where(
            "(is_full_a OR is_full_b) AND (is_due_a OR is_due_b) AND fork_a != fork_b"
        )
        .where("levenshtein(word_a, word_b, 1) = 1")
        .select("word_a", "n_a", "word_b", "n_b")
    )


def _merge_in_tasks(postings: DataFrame, dictionary: GramDictionary) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_group_chunks(batches, "list", _CHUNK_ROWS):
            starts = find_group_starts(chunk, "size")
            for start, n_rows in zip(starts, np.diff(starts, append=len(chunk))):
                rows = chunk.slice(start, n_rows).combine_chunks()
                for pair_indices in _iter_merged_pairs(rows, dictionary):
                    columns = [
                        rows[name].take(indices)
                        for indices in pair_indices
                        for name in ("word", "n")
                    ]
                    yield from pa.table(
                        columns, ["word_a", "n_a", "word_b", "n_b"]
                    ).to_batches()

    return (
        postings.select("size", "list", "lead", "trail", "word", "n")
        .repartition(get_parallelism(postings), "list")
        .sortWithinPartitions("size", "list")
        .mapInArrow(merge_partition, _PAIRS_SCHEMA)
    )


class _PostingLists(NamedTuple):
    """Posting lists in columnar form, with one entry per posting, sorted by list id (``number``)."""

    number: np.ndarray
    member: np.ndarray
    lead: np.ndarray
    trail: np.ndarray

    def where(self, selection: np.ndarray) -> _PostingLists:
        return _PostingLists(*(column[selection] for column in self))

    def intersected(self, grams: Grams) -> _PostingLists:
        prefix_only = self.where(self.trail == 0)
        next_lead_idx = grams.offsets[prefix_only.member] + prefix_only.lead
        gram_idx = np.r_[next_lead_idx, grams.offsets[self.member + 1] - self.trail - 1]
        keys = (
            np.r_[2 * prefix_only.number, 2 * self.number + 1] << 32
            | grams.numbers[gram_idx]
        )
        sublists = _PostingLists(
            keys,
            np.r_[prefix_only.member, self.member],
            np.r_[prefix_only.lead + 1, self.lead],
            np.r_[prefix_only.trail, self.trail + 1],
        ).where(keys.argsort())
        return sublists._replace(number=_assign_run_ids(sublists.number))

    def pairs(self, batch_size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions of all pairs of entries within the same list, in batches."""
        positions = np.arange(len(self.number))
        n_following = self.number.searchsorted(self.number, "right") - positions - 1
        for start, end in spans_by_size(n_following, batch_size):
            counts = n_following[start:end]
            left = positions[start:end].repeat(counts)
            yield left, left + 1 + np.arange(len(left)) - lengths_to_offsets(counts)[
                :-1
            ].repeat(counts)


def _assign_run_ids(values: np.ndarray) -> np.ndarray:
    return (values != np.r_[values[:1], values[:-1]]).cumsum()


def _iter_merged_pairs(
    rows: pa.Table, dictionary: GramDictionary
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of word pairs one edit apart, given complete lists of a single ``size``."""
    words = rows["word"].to_pylist()
    size = rows["size"][0].as_py()
    grams = dictionary.decompose(words)
    aligned_words = _AlignedWords(words, size)
    lead, trail = (rows[name].to_numpy() for name in ("lead", "trail"))
    postings = _PostingLists(
        _assign_run_ids(rows["list"].to_numpy()), np.arange(len(words)), lead, trail
    )
    while len(postings.number):
        n_shared = postings.lead + postings.trail
        n_words = np.bincount(postings.number)[postings.number]
        is_short = n_words <= size
        is_exhausted = grams.bounds[postings.member] <= n_shared
        candidates = postings.where((is_short | is_exhausted) & (n_words > 1))
        is_within_bound = (
            grams.bounds[candidates.member] >= candidates.lead + candidates.trail
        )
        next_lead_idx = grams.offsets[candidates.member] + candidates.lead
        next_gram = grams.numbers.take(next_lead_idx, mode="clip")
        branch_key = np.where(candidates.trail == 0, candidates.member, next_gram)
        for left, right in candidates.pairs(_LETTERS_PER_COMPARISON_BATCH // size + 1):
            is_canonical = (is_within_bound[left] | is_within_bound[right]) & (
                branch_key[left] != branch_key[right]
            )
            yield aligned_words.near(
                candidates.member[left[is_canonical]],
                candidates.member[right[is_canonical]],
            )
        is_list_active = (
            np.bincount(postings.number, ~is_exhausted)[postings.number] > 0
        )
        has_more_grams = np.diff(grams.offsets)[postings.member] > n_shared
        postings = postings.where(
            ~is_short & is_list_active & has_more_grams
        ).intersected(grams)


class _AlignedWords:
    """Forward and reversed code point matrices for words of length ``size`` or ``size - 1``."""

    def __init__(self, words: list[str], size: int) -> None:
        self._size = size
        self._is_full = np.array([len(word) == size for word in words])
        char_mask = np.ones((len(words), size), bool)
        char_mask[:, -1] = self._is_full
        self._layouts = np.full((2, len(words), size), -1, np.int32)
        self._layouts[0, char_mask] = to_code_points("".join(words))
        self._layouts[1, char_mask] = to_code_points("".join(reversed(words)))[::-1]

    def near(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that are one edit apart and include a word of length ``size``.

        Their common prefix and suffix must cover all but at most one character of that word.
        """
        has_full_length = self._is_full[left] | self._is_full[right]
        left, right = left[has_full_length], right[has_full_length]
        n_common = sum(
            (matrix[left] != matrix[right]).argmax(axis=1) for matrix in self._layouts
        )
        return left[n_common >= self._size - 1], right[n_common >= self._size - 1]
