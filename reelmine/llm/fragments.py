"""Mergeable partial token alignments for byte ranges of a text.

A *cut* is an offset at which tokens from both tokenizers, A and B, end. Cuts divide the tokens into
*groups*. Each token is assigned to the byte range in which it ends. Tokens up to a range's first
cut may belong to a group that began earlier, and those after its last cut to one that continues.
A range therefore yields an open prefix, complete groups and an open suffix. Adding two fragments
completes the group that spans their boundary. Addition is associative, with the empty fragment as
its identity, so the fragments of a text can be merged in any order-preserving tree reduction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from reelmine.llm.token_pairs import TokenSizes

#: Schema of a serialized fragment, in the column order of ``Fragment.to_row``.
FRAGMENT_SCHEMA = """prefix_a binary, prefix_b binary, a_ids binary, b_ids binary, a_ends binary,
    b_ends binary, suffix_a binary, suffix_b binary, has_cut boolean, is_intact boolean"""


@dataclass(frozen=True)
class PartialGroup:
    """Packed token ids from both tokenizers for part of one group."""

    a: bytes = b""
    b: bytes = b""

    def __add__(self, other: PartialGroup) -> PartialGroup:
        return PartialGroup(self.a + other.a, self.b + other.b)

    def closed(self, id_bytes: int) -> Groups:
        """Return these tokens as a single complete group."""
        end_flags = (
            bytes(len(ids) // id_bytes - 1) + b"\x01" for ids in (self.a, self.b)
        )
        return Groups(self.a, self.b, *end_flags)


@dataclass(frozen=True)
class Groups:
    """Consecutive complete groups: packed ids, plus a flag byte per id that is 1 at a group's end."""

    a_ids: bytes = b""
    b_ids: bytes = b""
    a_ends: bytes = b""
    b_ends: bytes = b""

    def __add__(self, other: Groups) -> Groups:
        return Groups(
            *(left + right for left, right in zip(self.to_row(), other.to_row()))
        )

    def to_row(self) -> tuple[bytes, bytes, bytes, bytes]:
        return self.a_ids, self.b_ids, self.a_ends, self.b_ends


@dataclass(frozen=True)
class Fragment:
    """The partial alignment of one byte range. If it has no cut, all tokens are in the prefix."""

    id_bytes: int
    prefix: PartialGroup = PartialGroup()
    groups: Groups = Groups()
    suffix: PartialGroup = PartialGroup()
    has_cut: bool = False
    #: Whether the tokens decode to the original bytes. One mismatch invalidates the whole text.
    is_intact: bool = True

    @classmethod
    def of(
        cls,
        a_ids: np.ndarray,
        b_ids: np.ndarray,
        sizes: TokenSizes,
        start: int,
        end: int,
    ) -> Fragment:
        """Build the fragment for bytes ``start`` to ``end`` from the token ids covering them."""
        a_ids, a_end_offsets = _tokens_ending_within(a_ids, sizes.a, start, end)
        b_ids, b_end_offsets = _tokens_ending_within(b_ids, sizes.b, start, end)
        end_counts = np.zeros(end + 1, np.uint8)
        end_counts[a_end_offsets] = 1
        end_counts[b_end_offsets] += 1
        a_ends = end_counts[a_end_offsets] == 2
        b_ends = end_counts[b_end_offsets] == 2
        if not a_ends.any():
            return cls(a_ids.itemsize, PartialGroup(a_ids.tobytes(), b_ids.tobytes()))
        prefix, inner, end_flags, suffix = zip(
            _split_at_outer_cuts(a_ids, a_ends), _split_at_outer_cuts(b_ids, b_ends)
        )
        return cls(
            a_ids.itemsize,
            PartialGroup(*prefix),
            Groups(*inner, *end_flags),
            PartialGroup(*suffix),
            has_cut=True,
        )

    @classmethod
    def from_row(cls, id_bytes: int, row: tuple) -> Fragment:
        return cls(
            id_bytes,
            PartialGroup(*row[:2]),
            Groups(*row[2:6]),
            PartialGroup(*row[6:8]),
            *row[8:],
        )

    def to_row(self) -> tuple:
        prefix = (self.prefix.a, self.prefix.b)
        suffix = (self.suffix.a, self.suffix.b)
        return *prefix, *self.groups.to_row(), *suffix, self.has_cut, self.is_intact

    def __add__(self, other: Fragment) -> Fragment:
        id_bytes = self.id_bytes
        if not (self.is_intact and other.is_intact):
            return Fragment(id_bytes, is_intact=False)
        if not self.has_cut:
            prefix = self.prefix + other.prefix
            return Fragment(id_bytes, prefix, other.groups, other.suffix, other.has_cut)
        boundary_group = self.suffix + other.prefix
        if not other.has_cut:
            return Fragment(
                id_bytes, self.prefix, self.groups, boundary_group, has_cut=True
            )
        groups = self.groups + boundary_group.closed(id_bytes) + other.groups
        return Fragment(id_bytes, self.prefix, groups, other.suffix, has_cut=True)

    def whole(self) -> Groups:
        """Return all groups of a fragment that covers a whole text, treating its start as a cut."""
        return (Fragment(self.id_bytes, has_cut=True) + self).groups


def _tokens_ending_within(
    ids: np.ndarray, sizes: np.ndarray, start: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    end_offsets = sizes.take(ids).cumsum()
    first, last = end_offsets.searchsorted((start, end), "right")
    return ids[first:last], end_offsets[first:last]


def _split_at_outer_cuts(ids: np.ndarray, end_flags: np.ndarray) -> list[bytes]:
    """Split at the first and last cut into prefix ids, inner ids, inner end flags and suffix ids."""
    first = end_flags.argmax() + 1
    last = len(end_flags) - end_flags[::-1].argmax()
    return [
        part.tobytes()
        for part in (ids[:first], ids[first:last], end_flags[first:last], ids[last:])
    ]
