"""Biconnected block decomposition of a bounded-size component (Hopcroft and Tarjan 1973)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from reelmine.kernels.forests import index_vertices


def biconnected_blocks(edges: pa.Table) -> pa.Table:
    """Label one component's weighted edges with their block (``component_id``) and reweight them.

    Within a block, a vertex's weight is its own plus that of all vertices reachable from it without
    using the block's edges. A block's ID is one of its vertices, never the component's heaviest.
    """
    vertices, src, dst = index_vertices(edges)
    weight = np.zeros(len(vertices), dtype=np.int64)
    weight[src], weight[dst] = (
        edges["src_weight"].to_numpy(),
        edges["dst_weight"].to_numpy(),
    )
    preorder, parent, starts_block = _depth_first_search(src, dst, int(weight.argmax()))

    subtree_weight = weight.copy()
    attached_weight = weight.copy()
    for vertex in reversed(preorder[1:]):
        subtree_weight[parent[vertex]] += subtree_weight[vertex]
        if starts_block[vertex]:
            attached_weight[parent[vertex]] += subtree_weight[vertex]
    vertex_block = np.arange(len(vertices))
    for vertex in preorder[1:]:
        if not starts_block[vertex]:
            vertex_block[vertex] = vertex_block[parent[vertex]]

    discovery_time = np.argsort(preorder)
    block = vertex_block[np.where(discovery_time[src] > discovery_time[dst], src, dst)]
    block_root = np.array(parent)[block]
    root_weight = weight.sum() - subtree_weight[block]
    return pa.table(
        {
            "src": edges["src"],
            "dst": edges["dst"],
            "component_id": vertices[block],
            "src_weight": np.where(
                src == block_root, root_weight, attached_weight[src]
            ),
            "dst_weight": np.where(
                dst == block_root, root_weight, attached_weight[dst]
            ),
        }
    )


def _depth_first_search(
    src: np.ndarray, dst: np.ndarray, root: int
) -> tuple[list[int], list[int], list[bool]]:
    """Return the DFS preorder, each vertex's parent, and whether each vertex starts a block.

    A vertex starts a block if its subtree connects to the rest of the graph only via its parent.
    """
    tails = np.concatenate([src, dst])
    heads = memoryview(np.concatenate([dst, src])[np.argsort(tails)])
    offsets = [0, *np.cumsum(np.bincount(tails)).tolist()]
    n_vertices = len(offsets) - 1
    preorder = [root]
    parent = [root] * n_vertices
    depth = [-1] * n_vertices
    lowpoint = [0] * n_vertices
    depth[root] = 0
    stack = [(root, iter(heads[offsets[root] : offsets[root + 1]]))]
    while stack:
        vertex, neighbors = stack[-1]
        for neighbor in neighbors:
            if depth[neighbor] < 0:
                parent[neighbor], depth[neighbor], lowpoint[neighbor] = (
                    vertex,
                    len(stack),
                    len(stack),
                )
                preorder.append(neighbor)
                stack.append(
                    (neighbor, iter(heads[offsets[neighbor] : offsets[neighbor + 1]]))
                )
                break
            if depth[neighbor] < lowpoint[vertex]:
                lowpoint[vertex] = depth[neighbor]
        else:
            stack.pop()
            lowpoint[parent[vertex]] = min(lowpoint[parent[vertex]], lowpoint[vertex])
    return (
        preorder,
        parent,
        [low >= depth[parent_idx] for low, parent_idx in zip(lowpoint, parent)],
    )
