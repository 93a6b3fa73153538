"""Fuzzy matching keys for 64-bit fingerprints, based on the binary Golay code.

The (23, 12, 7) code is perfect: every 23-bit word lies within three bits of exactly one codeword.
A word's fuzzy keys are the 12-bit indices of the codewords to which it and its one-bit neighbours
decode. Each word has either one or six keys. Two words within Hamming distance two have a common
neighbour, so they share a key (Berkovich and El-Qawasmeh, "Reversing the Error-Correction Scheme
for a Fault-Tolerant Indexing", 2000).

A fingerprint is split into three segments. However the differing bits of two close fingerprints
are distributed, some segments are equal or within two bits. Each hash *table* is keyed on one such
combination of segments.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np

#: The largest Hamming distance at which two of the segments are guaranteed to match.
MAX_DISTANCE = 5

#: A table's key segments, as pairs of segment index and number of differing bits tolerated.
TableSpec = tuple[tuple[int, int], ...]

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _CHECK_BITS = 23, 11
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_EXACT, _FUZZY, _IGNORED = 0, 2, 64


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_syndrome_table() -> tuple[np.ndarray, np.ndarray]:
    """Return all error patterns of up to four bits, sorted by syndrome, and per-syndrome offsets."""
    error_positions = (
        bits for weight in range(5) for bits in combinations(range(_WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    patterns = patterns[np.argsort(_compute_syndromes(patterns), kind="stable")]
    return patterns, np.searchsorted(
        _compute_syndromes(patterns), np.arange((1 << _CHECK_BITS) + 1)
    )


_PATTERNS, _FIRST_PATTERN = _build_syndrome_table()


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the fuzzy keys of 23-bit words as parallel arrays of word and codeword indices."""
    syndromes = _compute_syndromes(words)
    starts = _FIRST_PATTERN[syndromes]
    counts = np.diff(_FIRST_PATTERN)[syndromes]
    word_idx = np.repeat(np.arange(len(words)), counts)
    pattern_idx = (
        np.arange(len(word_idx)) + (starts - (np.cumsum(counts) - counts))[word_idx]
    )
    return word_idx, (words[word_idx] ^ _PATTERNS[pattern_idx]) >> _CHECK_BITS


def get_table_specs(max_distance: int) -> list[TableSpec]:
    """Return tables such that any two fingerprints within ``max_distance`` match in at least one.

    A distance of four needs seven tables: all three segments fuzzy, or one exact and another fuzzy.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, got {max_distance}"
        )
    required_tolerances = {
        tuple(
            min(t for t in (_EXACT, _FUZZY, _IGNORED) if t >= n_errors)
            for n_errors in error_counts
        )
        for error_counts in product(range(max_distance + 1), repeat=len(_SEGMENTS))
        if sum(error_counts) == max_distance
    }
    maximal_tolerances = [
        tolerances
        for tolerances in sorted(required_tolerances)
        if not any(
            all(map(int.__le__, tolerances, other))
            for other in required_tolerances - {tolerances}
        )
    ]
    return [
        tuple(
            (segment, t)
            for t in (_EXACT, _FUZZY)
            for segment, tolerance in enumerate(tolerances)
            if tolerance == t
        )
        for tolerances in maximal_tolerances
    ]


def extend_keys(
    keys: np.ndarray, fingerprints: np.ndarray, table_spec: TableSpec
) -> tuple[np.ndarray, np.ndarray]:
    """Append the table's segments to the keys. A fuzzy segment produces one row per fuzzy key."""
    for segment, tolerance in table_spec:
        bit_offset, width = _SEGMENTS[segment]
        values = fingerprints >> bit_offset & (1 << width) - 1
        if tolerance == _FUZZY:
            row_idx, values = find_nearby_codewords(values)
            keys = keys[row_idx]
            fingerprints = fingerprints[row_idx]
            width = _WORD_BITS - _CHECK_BITS
        keys = keys << width | values
    return keys, fingerprints
