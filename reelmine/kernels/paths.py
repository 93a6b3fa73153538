"""Batched shortest paths and edge betweenness within a bounded-size component (Brandes 2001).

The breadth-first searches from all roots in a batch run together. A *state* is a (root, vertex)
pair, encoded as ``root index * number of vertices + vertex index``.

If the edges have ``src_weight`` and ``dst_weight``, each vertex is counted that many times, both as
a root and as a path target. If they have ``src_twins`` and ``dst_twins``, each vertex represents
that many twins (vertices with identical neighbours), which can also be intermediate vertices of a
path. An arc's credit then applies to each individual edge that it represents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelmine.kernels.forests import index_vertices

# Size the batches of roots so that their states fit in the CPU cache.
_BATCH_STATES = 1 << 14


class _BfsLevel(NamedTuple):
    """Shortest-path links into one BFS depth: arc, child state, parent's path count and credit."""

    depth: int
    arc: np.ndarray
    child: np.ndarray
    n_paths: np.ndarray
    credit: np.ndarray


class _AdjacencyList:
    """Stores each edge as two directed arcs, sorted by tail (source) vertex."""

    def __init__(self, edges: pa.Table) -> None:
        self.vertices, src, dst = index_vertices(edges)
        self.weight, self.twins = np.ones((2, len(self.vertices)))
        for name, values in (("weight", self.weight), ("twins", self.twins)):
            if f"src_{name}" in edges.column_names:
                values[src] = edges[f"src_{name}"].to_numpy()
                values[dst] = edges[f"dst_{name}"].to_numpy()
        self._has_twins = (self.twins > 1).any()
        self.order = np.argsort(np.concatenate([src, dst]), kind="stable")
        self.tail = np.concatenate([src, dst])[self.order]
        self.head = np.concatenate([dst, src])[self.order]
        self._reverse = np.roll(np.argsort(self.order), len(src))[self.order]
        self._shift = self.head - self.tail
        self._degree = np.bincount(self.tail)
        self._end = np.cumsum(self._degree)

    def batches(self, roots: pa.Table) -> list[np.ndarray]:
        """Return the vertex indices of the ``root`` column, split into batches."""
        indices = np.searchsorted(self.vertices, roots["root"].to_numpy())
        batch_size = max(1, _BATCH_STATES // len(self.vertices))
        return [
            indices[start : start + batch_size]
            for start in range(0, len(indices), batch_size)
        ]

    def levels(self, roots: np.ndarray, split: str) -> Iterator[_BfsLevel]:
        """Run BFS from the roots, then propagate credit back, yielding the deepest level first."""
        n_paths, links = self._search(roots)
        pair_weight = np.outer(
            self.weight[roots] * self.twins[roots], self.weight
        ).ravel()
        dependency = np.zeros(len(n_paths))
        for depth, (arc, parent, child) in reversed(list(enumerate(links, 1))):
            n_parent_paths = n_paths[parent]
            if split == "equal":
                n_parents = self._for_all_twins(np.ones(len(arc)), self.tail, arc)
                share = 1 / np.bincount(child, n_parents)[child]
            else:
                share = n_parent_paths / n_paths[child]
            base_credit, scale = (
                (1 / depth, 2 * depth - 1) if split == "scaled" else (1, 1)
            )
            credit = share * (base_credit * pair_weight[child] + dependency[child])
            np.add.at(dependency, parent, self._for_all_twins(credit, self.head, arc))
            yield _BfsLevel(depth, arc, child, n_parent_paths, credit * scale)

    def _for_all_twins(
        self, values: np.ndarray, endpoints: np.ndarray, arc: np.ndarray
    ) -> np.ndarray:
        """Multiply each arc's value by the twin count of the given endpoint."""
        return values * self.twins[endpoints[arc]] if self._has_twins else values

    def _search(
        self, roots: np.ndarray
    ) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """Return each state's shortest-path count and the ``arc, parent, child`` links by depth.

        Uses direction-optimising BFS: each step expands either the frontier or the unvisited
        states, whichever set is smaller (Beamer et al. 2012).
        """
        n_paths = np.zeros(len(roots) * len(self.vertices))
        frontier = np.arange(len(roots)) * len(self.vertices) + roots
        n_paths[frontier] = 1.0
        n_unvisited = len(n_paths) - len(frontier)
        links = []
        while len(frontier) and n_unvisited:
            unvisited = n_paths == 0
            if len(frontier) <= n_unvisited:
                arc, parent, child = self._steps(frontier, unvisited)
            else:
                reverse_arc, child, parent = self._steps(
                    np.flatnonzero(unvisited), ~unvisited
                )
                arc = self._reverse[reverse_arc]
            np.add.at(
                n_paths, child, self._for_all_twins(n_paths[parent], self.tail, arc)
            )
            links.append((arc, parent, child))
            frontier = np.flatnonzero(unvisited & (n_paths > 0))
            n_unvisited -= len(frontier)
        return n_paths, links

    def _steps(
        self, states: np.ndarray, is_target: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the arc, start state and end state of each step from ``states`` to a target."""
        vertex = states % len(self.vertices)
        degree = self._degree[vertex]
        arc = np.repeat(self._end[vertex] - np.cumsum(degree), degree)
        arc += np.arange(len(arc))
        end_state = np.repeat(states, degree) + self._shift[arc]
        matches = np.flatnonzero(is_target[end_state])
        arc, end_state = arc[matches], end_state[matches]
        return arc, end_state - self._shift[arc], end_state


def path_links(roots: pa.Table, edges: pa.Table, split: str) -> pa.Table:
    """Return ``root, parent, child, depth, n_paths, credit`` for each shortest-path link."""
    graph = _AdjacencyList(edges)
    ids = graph.vertices
    empty_ids = np.zeros(0, dtype=np.int64)
    chunks = [
        (
            empty_ids,
            empty_ids,
            empty_ids,
            np.zeros(0, dtype=np.int32),
            np.zeros(0),
            np.zeros(0),
        )
    ]
    for batch in graph.batches(roots):
        for level in graph.levels(batch, split):
            root = batch[level.child // len(ids)]
            id_columns = (
                ids[root],
                ids[graph.tail[level.arc]],
                ids[graph.head[level.arc]],
            )
            depth = np.full(len(root), level.depth, dtype=np.int32)
            chunks.append((*id_columns, depth, level.n_paths, level.credit))
    names = ["root", "parent", "child", "depth", "n_paths", "credit"]
    return pa.table([np.concatenate(column) for column in zip(*chunks)], names=names)


def summed_credits(roots: pa.Table, edges: pa.Table, split: str) -> pa.Table:
    """Return each edge's credit per direction (``to_src``, ``to_dst``), summed over the roots."""
    graph = _AdjacencyList(edges)
    credit = np.zeros(len(graph.head))
    for batch in graph.batches(roots):
        for level in graph.levels(batch, split):
            np.add.at(credit, level.arc, level.credit)
    to_src, to_dst = np.bincount(graph.order, credit).reshape(2, -1)
    edges = edges.select(["component_id", "src", "dst"])
    return edges.append_column("to_src", [to_src]).append_column("to_dst", [to_dst])
