"""Task-local Hamming distance verification of fingerprints that share a bucket key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelmine.kernels.forests import find_component_roots

_SMALL_BUCKET_SIZE = 16
_COMPARISONS_PER_STEP = 1 << 18

EdgeBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def find_spanning_edges(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.Table:
    """Return ``src, dst`` edges that span the connected components of the matching pairs.

    Two fingerprints match if they share a key and are within ``max_distance`` bits. There are
    fewer edges than fingerprints, regardless of how many pairs match.
    """
    order = np.argsort(keys)
    keys = keys[order]
    fingerprints = fingerprints[order]
    _, starts, sizes = np.unique(keys, return_index=True, return_counts=True)
    in_small_bucket = np.repeat(sizes <= _SMALL_BUCKET_SIZE, sizes)
    edges = list(
        _find_close_pairs(
            keys[in_small_bucket], fingerprints[in_small_bucket], max_distance
        )
    )
    for start, size in zip(
        starts[sizes > _SMALL_BUCKET_SIZE], sizes[sizes > _SMALL_BUCKET_SIZE]
    ):
        edges.extend(_find_star_edges(fingerprints[start : start + size], max_distance))
    src, dst = (np.concatenate(endpoints) for endpoints in zip(*edges))
    forest = find_component_roots(pa.table({"src": src, "dst": dst})).rename_columns(
        ["src", "dst"]
    )
    return forest.filter(forest["src"].to_numpy() != forest["dst"].to_numpy())


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _find_close_pairs(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> EdgeBatches:
    """Yield the matching pairs of all small buckets at once, comparing rows at increasing lags."""
    rows = np.arange(len(keys))
    for lag in range(1, _SMALL_BUCKET_SIZE):
        rows = rows[rows + lag < len(keys)]
        rows = rows[keys[rows] == keys[rows + lag]]
        matches = rows[
            _hamming_distances(fingerprints[rows], fingerprints[rows + lag])
            <= max_distance
        ]
        yield fingerprints[matches], fingerprints[matches + lag]


def _find_star_edges(unvisited: np.ndarray, max_distance: int) -> EdgeBatches:
    """Yield edges that link each connected component of a large bucket to one of its members.

    Rows without a neighbour are discarded a block at a time. Members are removed from the bucket as
    they are found, which avoids most pairwise comparisons within a dense component.
    """
    while len(unvisited) > 1:
        block = unvisited[: max(1, _COMPARISONS_PER_STEP // len(unvisited))]
        n_matches = (_hamming_distances(block[:, None], unvisited) <= max_distance).sum(
            axis=1
        )
        seeds = block[n_matches > 1]
        unvisited = np.concatenate([seeds, unvisited[len(block) :]])
        for seed in seeds:
            if len(unvisited) and unvisited[0] == seed:
                component, unvisited = _expand_component(
                    unvisited[:1], unvisited[1:], max_distance
                )
                yield np.full_like(component, seed), component


def _expand_component(
    visited: np.ndarray, unvisited: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Move all reachable fingerprints from ``unvisited`` to ``visited`` by breadth-first search."""
    n_expanded = 0
    while n_expanded < len(visited) and len(unvisited):
        frontier = visited[
            n_expanded : n_expanded + max(1, _COMPARISONS_PER_STEP // len(unvisited))
        ]
        is_match = (
            _hamming_distances(frontier[:, None], unvisited) <= max_distance
        ).any(axis=0)
        visited = np.concatenate([visited, unvisited[is_match]])
        unvisited = unvisited[~is_match]
        n_expanded += len(frontier)
    return visited, unvisited
