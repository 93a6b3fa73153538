"""In-memory connectivity algorithms for a bounded set of edges."""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa


def index_vertices(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted vertex IDs and each edge's ``src`` and ``dst`` as indices into them."""
    endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    vertices, indices = np.unique(endpoints, return_inverse=True)
    return vertices, indices[: edges.num_rows], indices[edges.num_rows :]


def find_component_roots(edges: pa.Table) -> pa.Table:
    """Return ``vertex, root``, where ``root`` is the smallest vertex in the connected component."""
    vertices, src, dst = index_vertices(edges)
    root = np.arange(len(vertices))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        src, dst = root[src], root[dst]
        src, dst = src[src != dst], dst[src != dst]
    return pa.table({"vertex": vertices, "root": vertices[root]})


def find_spanning_forest_rows(edges: pa.Table) -> np.ndarray:
    """Return the row indices of the edges in a spanning forest.

    Each iteration links every tree to its neighbour with the smallest root, if below its own.
    """
    vertices, src, dst = index_vertices(edges)
    root = np.arange(len(vertices))
    rows = np.arange(edges.num_rows)
    forest_rows = []
    while len(rows := rows[root[src[rows]] != root[dst[rows]]]):
        low, high = np.sort([root[src[rows]], root[dst[rows]]], axis=0)
        sort_order = np.argsort(low)
        link_edges = sort_order[np.unique(high[sort_order], return_index=True)[1]]
        root[high[link_edges]] = low[link_edges]
        forest_rows.append(rows[link_edges])
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return np.concatenate([rows, *forest_rows])


def range_extremes(stretches: pa.Table, values: pa.Table) -> pa.Table:
    """Answer range minimum and maximum queries, returning ``vertex, low, high``.

    Each row of ``stretches`` queries the values whose ``place`` is in ``[first, last]``. Empty
    ranges are omitted. A sparse table is built one level at a time, and each range is covered by
    two windows of the same power-of-two size.
    """
    values = values.sort_by("place")
    positions = values["place"].to_numpy()
    start = positions.searchsorted(stretches["first"].to_numpy())
    end = positions.searchsorted(stretches["last"].to_numpy(), "right")
    window_mins = np.stack([values["low"].to_numpy(), -values["high"].to_numpy()])
    range_mins = np.zeros((2, len(start)), np.int64)
    width = 1
    while window_mins.size:
        queries = np.flatnonzero((end - start) // width == 1)
        range_mins[:, queries] = np.minimum(
            window_mins[:, start[queries]], window_mins[:, end[queries] - width]
        )
        window_mins = np.minimum(window_mins[:, :-width], window_mins[:, width:])
        width = 2 * width
    result = pa.table(
        {"vertex": stretches["vertex"], "low": range_mins[0], "high": -range_mins[1]}
    )
    return result.filter(end > start)


def merges_by_level(edges: pa.Table) -> pa.Table:
    """Add edges in ascending ``level`` order (Kruskal) and return one row per vertex set merge.

    Each row has the merge's ``level``, the set weights ``weight_a`` and ``weight_b``, and
    ``n_inner``, the number of edges of any level between the two sets. Edges with a null level are
    counted but cause no merge. A vertex's weight is its ``src_weight`` or ``dst_weight`` if those
    columns exist, otherwise its degree.
    """
    edges = edges.sort_by("level")
    vertices, src, dst = index_vertices(edges)
    weights = np.bincount(np.concatenate([src, dst]))
    if "src_weight" in edges.column_names:
        weights[src], weights[dst] = (
            edges["src_weight"].to_numpy(),
            edges["dst_weight"].to_numpy(),
        )

    # Union by weight keeps the trees shallow without path compression.
    set_weight = weights.tolist()
    parent = list(range(len(vertices)))
    link_time = np.full(len(vertices), len(vertices))
    merges = []
    for row, (a, b) in enumerate(zip(src.tolist(), dst.tolist())):
        while parent[a] != a:
            a = parent[a]
        while parent[b] != b:
            b = parent[b]
        if a != b:
            light, heavy = (a, b) if set_weight[a] < set_weight[b] else (b, a)
            parent[light], link_time[light] = heavy, len(merges)
            merges.append((row, set_weight[light], set_weight[heavy]))
            set_weight[heavy] += set_weight[light]

    rows, weight_a, weight_b = np.array(merges, dtype=np.int64).reshape(-1, 3).T
    merge_idx = _find_first_common_merge(src, dst, np.array(parent), link_time)
    return pa.table(
        {
            "component_id": edges["component_id"].take(rows),
            "level": edges["level"].take(rows),
            "weight_a": weight_a,
            "weight_b": weight_b,
            "n_inner": np.bincount(merge_idx, minlength=len(rows)),
        }
    )


def splits_by_level(edges: pa.Table) -> pa.Table:
    """Add edges in ascending ``level`` order and return one row per vertex set merged into another.

    A set's ID is its smallest vertex. ``community_id`` and ``community_size`` describe the set just
    below ``threshold``, the level at which it merges into ``parent_id`` of size ``parent_size``.
    Sizes are sums of the vertices' ``src_weight`` or ``dst_weight``.
    """
    edges = edges.sort_by("level")
    vertices, src, dst = index_vertices(edges)
    weights = np.zeros(len(vertices), dtype=np.int64)
    weights[src], weights[dst] = (
        edges["src_weight"].to_numpy(),
        edges["dst_weight"].to_numpy(),
    )
    size = weights.tolist()
    parent = list(range(len(vertices)))

    def find(vertex: int) -> int:
        while parent[vertex] != vertex:
            parent[vertex] = parent[parent[vertex]]
            vertex = parent[vertex]
        return vertex

    splits = []
    rows = zip(edges["level"].to_pylist(), src.tolist(), dst.tolist())
    for level, level_edges in groupby(rows, key=lambda row: row[0]):
        merged_roots = []
        for _, a, b in level_edges:
            low, high = sorted((find(a), find(b)))
            if low != high:
                parent[high] = low
                merged_roots.append(high)
        for child in merged_roots:
            size[find(child)] += size[child]
        for child, root in zip(merged_roots, map(find, merged_roots)):
            splits.append(
                (vertices[child], vertices[root], level, size[child], size[root])
            )
    names = ["community_id", "parent_id", "threshold", "community_size", "parent_size"]
    return pa.table([np.array(column) for column in zip(*splits)], names=names)


def _find_first_common_merge(
    a: np.ndarray, b: np.ndarray, parent: np.ndarray, link_time: np.ndarray
) -> np.ndarray:
    """Return the index of the merge that first connected each pair of vertices.

    Repeatedly follows the earlier of the two parent links until both sides reach a common ancestor.
    """
    merge_idx = np.zeros(len(a), dtype=np.int64)
    pending = np.arange(len(a))
    while len(pending):
        a_is_earlier = link_time[a] < link_time[b]
        a, b = np.where(a_is_earlier, a, b), np.where(a_is_earlier, b, a)
        merge_idx[pending] = link_time[a]
        a = parent[a]
        pending, a, b = pending[a != b], a[a != b], b[a != b]
    return merge_idx
