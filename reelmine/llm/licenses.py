"""Detect short license notices in text using fuzzy matching.

A phrase that allows k edits is split into k + 1 seeds, so any match contains at least one exact seed.
A single Aho-Corasick pass finds all seeds, and only the few words around each hit are verified with
the ``regex`` library's bounded-error matching. The scan requires no shuffle.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from reelmine.llm.columns import select_id_and_text

# A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a license, and the maximum edit distance allowed for a match.

    ``max_name_edits`` limits edits within the first word. Short names need this limit to prevent
    false positives, such as "bad license" matching "bsd license".
    """

    label: str
    phrase: str
    max_edits: int = 0
    max_name_edits: int | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < len(self.words):
            raise ValueError(f"a phrase needs more characters than edits: {self}")

    @property
    def words(self) -> str:
        """The normalized phrase: lowercase words joined by single spaces."""
        return b" ".join(_words(self.phrase.encode())).decode()

    def pattern(self, max_edits: int) -> regex.Pattern:
        """Compile a pattern that matches the normalized phrase with at most ``max_edits`` edits."""
        if self.max_name_edits is None:
            return regex.compile(f"(?:{regex.escape(self.words)}){{e<={max_edits}}}")
        name, space, rest = map(regex.escape, self.words.partition(" "))
        name_edit_limits = range(min(max_edits, self.max_name_edits) + 1)
        alternatives = (
            f"(?:{name}){{e<={n}}}(?:{space}{rest}){{e<={max_edits - n}}}"
            for n in name_edit_limits
        )
        return regex.compile("|".join(alternatives))


#: Names of the four most common license families.
LICENSE_NAMES = (
    Notice("gpl", "gnu general public license", 3),
    Notice("apache", "apache license", 2, max_name_edits=1),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license", 1, max_name_edits=0),
)
#: ``LICENSE_NAMES`` plus other license names and standard phrases from license texts.
NOTICES = (
    *LICENSE_NAMES,
    Notice("agpl", "gnu affero general public license", 3),
    Notice("all-rights-reserved", "all rights reserved", 2),
    Notice("bsd", "bsd license", 1, max_name_edits=0),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 4),
    Notice("cc-by-nc-nd", "cc by nc nd"),
    Notice(
        "cc-by-nc-nd", "creative commons attribution noncommercial noderivatives", 5
    ),
    Notice("cc-by-nc-nd", "creative commons attribution noncommercial noderivs", 5),
    Notice("cc-by-nc-sa", "cc by nc sa"),
    Notice("cc-by-nc-sa", "creative commons attribution noncommercial sharealike", 5),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-nd", "creative commons attribution noderivatives", 4),
    Notice("cc-by-nd", "creative commons attribution noderivs", 3),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike", 4),
    Notice("cc0", "cc0 1 0"),
    Notice("epl", "eclipse public license", 2),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 3),
)

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int32(),
        "score": pa.float64(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "is_part": pa.bool_(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)}
)


def scan_licenses(docs_df: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return ``doc_id, n_words, matches`` for every row, with matches ordered by position.

    Text is tokenized into words and A-Z is lowercased, so punctuation and line breaks between words
    do not count as edits. Matches cover whole words. Each has the notice's ``label`` and ``phrase``,
    the edit distance ``edits``, a ``score`` of 1 minus the edits per phrase character, the zero-based
    index of its first ``word``, and its span ``text[start:end]`` in code points. ``is_part`` flags a
    match contained in a longer one, such as a license name within that of a stricter variant.

    All exact matches are reported. A fuzzy match is dropped if it overlaps a better match of the
    same notice; ties go to the earlier, then the shorter match. Null or empty text has no words and
    no matches. Each row is scanned independently, regardless of ``doc_id`` and other columns.
    """
    if not notices:
        raise ValueError("at least one notice is needed")

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = NoticeScanner(notices)
        for batch in batches:
            results = [
                scanner.scan(text.as_py()) for text in batch["text"].cast(pa.binary())
            ]
            columns = [
                batch["doc_id"],
                [n for n, _ in results],
                [matches for _, matches in results],
            ]
            yield pa.record_batch(columns, schema=_RESULT_SCHEMA)

    return select_id_and_text(docs_df).mapInArrow(
        scan_batches, from_arrow_schema(_RESULT_SCHEMA)
    )


class NoticeScanner:
    """A notice matcher whose seed automaton and fuzzy patterns are built once per Spark task."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        self._seeds = ahocorasick.Automaton()
        self._lengths = {notice: len(notice.words) for notice in notices}
        self._patterns = {}
        for notice, length in self._lengths.items():
            n_seeds = notice.max_edits + 1
            self._patterns[notice] = [notice.pattern(edits) for edits in range(n_seeds)]
            for start, end in pairwise(
                length * i // n_seeds for i in range(n_seeds + 1)
            ):
                seed = notice.words[start:end]
                self._seeds.add_word(seed, [*self._seeds.get(seed, []), (notice, end)])
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[dict[str, object]]]:
        """Return the word count and notice matches for a UTF-8 encoded text."""
        words = _words(text)
        normalized = b" ".join([b"", *words, b""]).decode()
        candidates: dict[Notice, set[int]] = {}
        for end_index, seed_entries in self._seeds.iter(normalized):
            for notice, seed_end in seed_entries:
                candidates.setdefault(notice, set()).add(end_index + 1 - seed_end)
        matches = [
            (start, end, edits, notice)
            for notice, starts in candidates.items()
            for start, end, edits in _remove_overlapping_matches(
                self._verify(normalized, notice, starts)
            )
        ]
        return len(words), (
            self._describe(matches, normalized, text.decode()) if matches else []
        )

    def _verify(
        self, normalized: str, notice: Notice, starts: set[int]
    ) -> list[tuple[int, int, int]]:
        """Return ``(edits, start, end)`` for each whole-word match near the candidate start offsets."""
        patterns = self._patterns[notice]
        tolerance = notice.max_edits

        def find_nearby_spaces(offset: int) -> list[int]:
            window = range(
                max(offset - tolerance, 0), min(offset + tolerance + 1, len(normalized))
            )
            return [position for position in window if normalized[position] == " "]

        spans = {
            (left + 1, right)
            for start in starts
            for left in find_nearby_spaces(start - 1)
            for right in find_nearby_spaces(start + self._lengths[notice])
            if left < right
        }
        verified = []
        for start, end in spans:
            candidate = normalized[start:end]
            if patterns[-1].fullmatch(candidate):
                edits = next(
                    n
                    for n, pattern in enumerate(patterns)
                    if pattern.fullmatch(candidate)
                )
                verified.append((edits, start, end))
        return verified

    def _describe(
        self, matches: list[tuple[int, int, int, Notice]], normalized: str, text: str
    ) -> list[dict[str, object]]:
        """Build match records, mapping offsets in the normalized text back to the original."""
        matches.sort(key=lambda match: (*match[:3], match[3].label, match[3].phrase))
        word_spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        nested_spans, max_end = set(), 0
        for start, end in sorted(
            {match[:2] for match in matches}, key=lambda s: (s[0], -s[1])
        ):
            if end <= max_end:
                nested_spans.add((start, end))
            max_end = max(max_end, end)
        records, word_index, prev_start = [], 0, 1
        for start, end, edits, notice in matches:
            word_index = word_index + normalized.count(" ", prev_start, start)
            prev_start = start
            records.append(
                {
                    "label": notice.label,
                    "phrase": notice.phrase,
                    "edits": edits,
                    "score": 1 - edits / self._lengths[notice],
                    "word": word_index,
                    "start": word_spans[word_index][0],
                    "end": word_spans[word_index + normalized.count(" ", start, end)][
                        1
                    ],
                    "is_part": (start, end) in nested_spans,
                }
            )
        return records


def _remove_overlapping_matches(
    matches: list[tuple[int, int, int]],
) -> list[tuple[int, int, int]]:
    """Return ``(start, end, edits)`` for all exact matches and the best non-overlapping fuzzy ones."""
    selected: list[tuple[int, int, int]] = []
    for edits, start, end in sorted(matches):
        index = bisect_left(selected, (start,))
        neighbours = selected[max(index - 1, 0) : index + 1]
        if not edits or all(
            end <= other_start or other_end <= start
            for other_start, other_end, _ in neighbours
        ):
            selected.insert(index, (start, end, edits))
    return selected
