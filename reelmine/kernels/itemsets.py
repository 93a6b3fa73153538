"""Frequent itemset mining and support counting on a bounded set of baskets (Eclat; Zaki 2000).

Sets of baskets are stored as bitsets with one bit per basket. A *path* is an itemset listed in the
order its items were added, starting with the least frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

_BATCH_ROWS = 10_000
_WORDS_PER_STEP = 1 << 20
_PATHS = pa.schema({"path": pa.list_(pa.int64()), "support": pa.int64()})


def mine(
    entries: pa.Table, support: int, prefix: list[int], min_added: int = 1
) -> Iterator[pa.RecordBatch]:
    """Yield ``path, support`` batches for the frequent itemsets in the ``basket, item`` rows.

    Each path is ``prefix`` followed by a frequent itemset of at least ``min_added`` items.
    """
    itemsets = (
        (prefix + suffix, count)
        for suffix, count in _extend_itemsets(
            [], _build_item_bitsets(entries, support), support
        )
        if len(suffix) >= min_added
    )
    while batch := list(islice(itemsets, _BATCH_ROWS)):
        paths, counts = zip(*batch)
        yield pa.record_batch([list(paths), list(counts)], schema=_PATHS)


def count_along_trie(entries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Count the baskets in the ``basket, item`` rows that contain each candidate itemset.

    Returns ``path, support``. The paths form a trie in which each node intersects its parent's
    bitset with its item's, so a shared prefix is computed only once. Baskets are processed in
    chunks to bound the memory used per trie level.
    """
    paths = candidates["path"].combine_chunks()
    items, path_items = np.unique(paths.flatten().to_numpy(), return_inverse=True)
    levels = list(
        _iter_trie_levels(path_items, paths.value_lengths().to_numpy(), len(items))
    )
    item_idx = items.searchsorted(entries["item"].to_numpy())
    word, bit = np.divmod(
        np.unique(entries["basket"].to_numpy(), return_inverse=True)[1], 64
    )
    mask = 1 << bit.astype(np.uint64)
    n_words = word.max(initial=-1) + 1
    counts = np.zeros(len(paths), dtype=np.int64)
    chunk_words = max(1, min(n_words, _WORDS_PER_STEP // max(len(items), len(paths))))
    for chunk_idx in range(-(-n_words // chunk_words)):
        in_chunk = word // chunk_words == chunk_idx
        item_bitsets = np.zeros((len(items), chunk_words), dtype=np.uint64)
        np.bitwise_or.at(
            item_bitsets,
            (item_idx[in_chunk], word[in_chunk] % chunk_words),
            mask[in_chunk],
        )
        node_bitsets = ~np.zeros((1, chunk_words), dtype=np.uint64)
        for parents, node_items, ended_paths, end_nodes in levels:
            node_bitsets = node_bitsets[parents] & item_bitsets[node_items]
            counts[ended_paths] += np.bitwise_count(node_bitsets[end_nodes]).sum(
                axis=1, dtype=np.int64
            )
    return pa.table({"path": paths, "support": counts})


def _iter_trie_levels(
    path_items: np.ndarray, lengths: np.ndarray, n_items: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per depth, each node's parent and item, the paths ending there and their end nodes."""
    starts = lengths.cumsum() - lengths
    active = np.arange(len(lengths))
    node = np.zeros(len(lengths), dtype=np.int64)
    for depth in range(lengths.max()):
        edges, node = np.unique(
            node * n_items + path_items[starts[active] + depth], return_inverse=True
        )
        is_last = lengths[active] == depth + 1
        yield *np.divmod(edges, n_items), active[is_last], node[is_last]
        active, node = active[~is_last], node[~is_last]


def _build_item_bitsets(entries: pa.Table, support: int) -> list[tuple[int, int]]:
    """Return ``(item, basket bitset)`` for each frequent item, least frequent first."""
    entries = entries.sort_by("item")
    baskets, basket_idx = np.unique(entries["basket"].to_numpy(), return_inverse=True)
    items, starts, counts = np.unique(
        entries["item"].to_numpy(), return_index=True, return_counts=True
    )
    frequent = np.flatnonzero(counts >= support)
    bitsets = []
    for i in frequent[np.argsort(counts[frequent])]:
        has_item = np.zeros(len(baskets), dtype=bool)
        has_item[basket_idx[starts[i] : starts[i] + counts[i]]] = True
        bitsets.append(
            (int(items[i]), int.from_bytes(np.packbits(has_item).tobytes(), "big"))
        )
    return bitsets


def _extend_itemsets(
    prefix: list[int], extensions: list[tuple[int, int]], support: int
) -> Iterator[tuple[list[int], int]]:
    for i, (item, baskets) in enumerate(extensions):
        itemset = [*prefix, item]
        yield itemset, baskets.bit_count()
        intersections = ((other, baskets & bits) for other, bits in extensions[i + 1 :])
        frequent = [
            (other, bits)
            for other, bits in intersections
            if bits.bit_count() >= support
        ]
        yield from _extend_itemsets(itemset, frequent, support)
