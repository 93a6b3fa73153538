"""Variable-length grams, with bounds on how many one edit can affect (Li, Wang and Yang 2007).

Words are padded as ``^word$``. A dictionary holds the frequent substrings, so longer grams are used
where short ones would not be selective. A word's grams are the longest dictionary matches at each
position, excluding any contained in another match. Single characters always match.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.llm.buffers import lengths_to_offsets

# The id of a single character is its code point. Ids of longer grams start after that range.
_N_CODE_POINTS, _CODE_POINT_BITS = 0x110000, 21


class Grams(NamedTuple):
    """The gram ids of a batch of words, flattened into one array."""

    numbers: np.ndarray
    #: The start offset of each word's grams, followed by the total number of grams.
    offsets: np.ndarray
    #: Per word, a lower bound on the number of grams left unchanged by any single edit.
    bounds: np.ndarray


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


class GramDictionary:
    """A trie of grams. With each gram it must be given all its parts of two or more characters."""

    def __init__(self, grams: Sequence[str]) -> None:
        self._grams = sorted(grams)
        gram_to_id = {gram: _N_CODE_POINTS + i for i, gram in enumerate(self._grams)}

        def to_ids(substrings: list[str]) -> np.ndarray:
            return np.array(
                [gram_to_id[s] if len(s) > 1 else ord(s) for s in substrings], np.int64
            )

        self._heads = to_ids([gram[:-1] for gram in self._grams])
        self._tails = to_ids([gram[1:] for gram in self._grams])
        transitions = self._heads << _CODE_POINT_BITS | to_ids(
            [gram[-1] for gram in self._grams]
        )
        self._steps = np.r_[np.sort(transitions), np.iinfo(np.int64).max]
        self._reached = _N_CODE_POINTS + np.argsort(transitions)

    @classmethod
    def learn(
        cls, words: DataFrame, max_length: int = 4, max_inverse_freq: int = 4096
    ) -> GramDictionary:
        """Build a dictionary by counting the substrings of all ``word`` values and pruning rare ones.

        A gram is retained if it starts at no fewer than one in ``max_inverse_freq`` positions, so
        there are at most that many grams of each length. Gram length is capped so that no single
        edit affects both ends of a word.
        """
        min_padded_length, n_positions = words.selectExpr(
            "coalesce(min(length(word)), 0) + 2", "coalesce(sum(length(word) + 2), 0)"
        ).first()
        max_gram_length = min(max_length, min_padded_length // 2)
        if max_gram_length < 2:
            return cls([])
        # Splitting a word into q-character chunks at each shift enumerates its grams in linear time.
        chunks_sql = (
            "regexp_extract_all(substr(padded, shift), '(?s).{' || q || '}', 0)"
        )
        frequent_grams = (
            words.selectExpr(
                "'^' || word || '$' AS padded",
                f"explode(sequence(2, {max_gram_length})) q",
            )
            .selectExpr("padded", "q", "explode(sequence(1, q)) AS shift")
            .selectExpr(f"explode({chunks_sql}) AS gram")
            .groupBy("gram")
            .count()
            .where(F.col("count") * max_inverse_freq >= n_positions)
        )
        return cls([gram for gram, _ in frequent_grams.collect()])

    def decompose(self, words: Sequence[str]) -> Grams:
        """Split one or more non-empty words into grams."""
        code_points = to_code_points("".join(f"^{word}$" for word in words)).astype(
            np.int64
        )
        padded_lengths = np.array([len(word) + 2 for word in words])
        word_offsets = lengths_to_offsets(padded_lengths)
        gram_ids, ends = self._longest_matches(
            code_points, word_offsets[1:].repeat(padded_lengths)
        )
        starts = np.flatnonzero(np.diff(ends, prepend=0))
        gram_ids = gram_ids[starts]
        ends = ends[starts]
        offsets = starts.searchsorted(word_offsets)

        # An edit affects the grams that contain it, and any adjacent grams that it could extend.
        n_grams = np.diff(offsets)
        unpadded_range = (word_offsets[:-1] + 1).repeat(n_grams), (
            word_offsets[1:] - 1
        ).repeat(n_grams)
        low = np.clip(starts - np.isin(gram_ids, self._tails), *unpadded_range)
        high = np.clip(ends + np.isin(gram_ids, self._heads), *unpadded_range)
        start_counts, end_counts = (
            np.bincount(endpoints, minlength=len(code_points))
            for endpoints in (low, high)
        )
        max_affected = np.maximum.reduceat(
            (start_counts - end_counts).cumsum(), word_offsets[:-1]
        )
        return Grams(gram_ids, offsets, n_grams - max_affected)

    def spell(self, grams: Grams) -> pa.Array:
        """Decode each word's gram ids into a list of strings."""
        unique_ids, inverse = np.unique(grams.numbers, return_inverse=True)
        gram_strings = [
            (
                chr(gram_id)
                if gram_id < _N_CODE_POINTS
                else self._grams[gram_id - _N_CODE_POINTS]
            )
            for gram_id in unique_ids.tolist()
        ]
        return pa.ListArray.from_arrays(
            grams.offsets, pa.array(gram_strings).take(inverse)
        )

    def _longest_matches(
        self, code_points: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the id and end of the longest gram at each position, via a vectorized trie walk."""
        gram_ids = code_points.copy()
        ends = np.arange(1, len(code_points) + 1)
        active = np.flatnonzero(ends < word_ends)
        while len(active):
            transitions = (
                gram_ids[active] << _CODE_POINT_BITS | code_points[ends[active]]
            )
            transition_idx = self._steps.searchsorted(transitions)
            is_match = self._steps[transition_idx] == transitions
            active = active[is_match]
            gram_ids[active] = self._reached[transition_idx[is_match]]
            ends[active] += 1
            active = active[ends[active] < word_ends[active]]
        return gram_ids, ends
