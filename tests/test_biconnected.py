"""Check spanning trees and join-based biconnected components against brute-force vertex removal."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmine.kernels.forests import range_extremes, find_spanning_forest_rows
from reelmine.operators import paths
from reelmine.operators.biconnected import biconnected_components
from reelmine.operators.graph import Graph
from reelmine.settings import SEARCH_BYTES
from tests import brute_force
from tests.helpers import EDGES_SCHEMA, assert_rows, configured


def _shuffled_disjoint_union(subgraphs, seed):
    """Yield the edges of the disjoint union of ``subgraphs``, with random vertex IDs."""
    rng, id_map = random.Random(seed), {}
    new_ids = iter(rng.sample(range(-(2**40), 2**40), 1_000))
    for index, edges in enumerate(subgraphs):
        id_map |= {
            (index, vertex): next(new_ids)
            for vertex in sorted(brute_force.build_adjacency(edges))
        }
        yield from (
            tuple(sorted((id_map[index, a], id_map[index, b]))) for a, b in edges
        )


def _make_random_tree(size):
    rng = random.Random(size)
    return [(rng.randrange(vertex), vertex) for vertex in range(1, size)]


CHAIN_OF_CLIQUES = [
    edge for n in range(14) for edge in combinations(range(3 * n, 3 * n + 4), 2)
]
WINDMILL = [edge for n in range(15) for edge in combinations((-1, 2 * n, 2 * n + 1), 2)]


def test_blocks_and_weights_match_brute_force(spark, tiny_limits):
    sparse = random.Random(3).sample(list(combinations(range(70), 2)), 80)
    cycle_with_tail = [*pairwise(range(60)), (0, 45)]
    edges = list(
        _shuffled_disjoint_union(
            [CHAIN_OF_CLIQUES, WINDMILL, sparse, cycle_with_tail, [(0, 1)]], 0
        )
    )
    actual = defaultdict(dict)
    graph = Graph.from_edges(spark.createDataFrame(edges, EDGES_SCHEMA))
    for src, dst, block, *weights in biconnected_components(graph.edges).collect():
        actual[block][src, dst] = tuple(weights)
    assert sorted(actual.values(), key=min) == sorted(
        brute_force.blocks(edges), key=min
    )


@pytest.mark.parametrize("split", ["paths", "equal"])
def test_trees_and_chains_of_small_blocks_skip_join_based_search(
    spark, monkeypatch, split
):
    edges = list(
        _shuffled_disjoint_union(
            [CHAIN_OF_CLIQUES, _make_random_tree(80), WINDMILL, _make_random_tree(5)], 1
        )
    )
    monkeypatch.delattr(paths, "_credits_by_joins")
    with configured(spark, {SEARCH_BYTES.key: 2_000}):
        graph = Graph.from_edges(spark.createDataFrame(edges, EDGES_SCHEMA))
        assert graph.most_edges > 10 * graph.searchable_edges
        assert_rows(
            paths.edge_betweenness(graph, split).drop("component_id"),
            [
                (*edge, score)
                for edge, score in brute_force.betweenness(edges, split).items()
            ],
        )


def test_betweenness_is_exact_on_very_long_path_graph(spark):
    n = 100_000
    with configured(spark, {SEARCH_BYTES.key: 100_000}):
        path_graph = Graph.from_edges(
            spark.range(1, n).selectExpr("id AS src", "id + 1 AS dst")
        )
        scores = paths.edge_betweenness(path_graph)
        assert scores.where(f"betweenness = src * ({n} - src)").count() == n - 1


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=1, max_size=30)
)
def test_spanning_forest_preserves_components_and_is_acyclic(edges):
    src, dst = zip(*edges)
    forest_edges = [
        edges[row]
        for row in find_spanning_forest_rows(pa.table({"src": src, "dst": dst}))
    ]
    components = brute_force.components(edges)
    assert brute_force.components(forest_edges, components) == components
    assert len(forest_edges) == len(components) - len(set(components.values()))


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(0, 20), st.integers(-5, 50)))
def test_range_extremes_returns_min_and_max_per_range(values):
    ranges = list(combinations(range(-1, 23), 2))
    first, last = zip(*ranges)
    positions, value_array = (
        pa.array(list(column), pa.int64()) for column in (values, values.values())
    )
    actual = range_extremes(
        pa.table({"vertex": range(len(ranges)), "first": first, "last": last}),
        pa.table({"place": positions, "low": value_array, "high": value_array}),
    )
    range_values = (
        [v for position, v in values.items() if a <= position <= b] for a, b in ranges
    )
    expected = [
        (vertex, min(vals), max(vals))
        for vertex, vals in enumerate(range_values)
        if vals
    ]
    assert [tuple(row.values()) for row in actual.to_pylist()] == expected
