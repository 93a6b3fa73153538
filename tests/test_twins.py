"""Test betweenness with merged twin vertices against a brute-force search of the full graph."""

import random
from collections import defaultdict
from itertools import combinations, pairwise, product

import pytest

from reelmine.operators import paths, twins
from reelmine.operators.graph import Graph
from reelmine.settings import HUB_SPLIT_EDGES, SEARCH_BYTES
from tests import brute_force
from tests.helpers import EDGES_SCHEMA, assert_rows, configured


def _expand_to_twin_cliques(base_edges, seed):
    """Replace each vertex with a clique of one to four twin vertices with random IDs."""
    rng = random.Random(seed)
    vertex_ids = iter(rng.sample(range(-(2**40), 2**40), 1_000))
    cliques = {
        vertex: [next(vertex_ids) for _ in range(rng.randint(1, 4))]
        for vertex in sorted(brute_force.build_adjacency(base_edges))
    }
    intra_clique_edges = [
        edge for clique in cliques.values() for edge in combinations(clique, 2)
    ]
    inter_clique_edges = [
        edge for a, b in base_edges for edge in product(cliques[a], cliques[b])
    ]
    return [tuple(sorted(edge)) for edge in intra_clique_edges + inter_clique_edges]


RING_WITH_TAIL = _expand_to_twin_cliques([*pairwise(range(9)), (0, 5)], seed=1)
RANDOM_TWIN_GRAPH = _expand_to_twin_cliques(
    random.Random(2).sample(list(combinations(range(12), 2)), 22), seed=2
)
CLIQUE = list(combinations(range(7), 2))
COMBINED_GRAPH = RING_WITH_TAIL + RANDOM_TWIN_GRAPH + CLIQUE + [(20, 21)]


def _assert_exact_betweenness(spark, edges, split):
    scores_df = paths.edge_betweenness(
        Graph.from_edges(spark.createDataFrame(edges, EDGES_SCHEMA)), split
    )
    component_ids = brute_force.components(edges)
    expected = brute_force.betweenness(edges, split).items()
    assert_rows(
        scores_df, [(*edge, score, component_ids[edge[0]]) for edge, score in expected]
    )


def test_twin_classes_group_vertices_by_closed_neighborhood(spark):
    vertices_by_neighborhood = defaultdict(list)
    for vertex, neighbors in brute_force.build_adjacency(COMBINED_GRAPH).items():
        vertices_by_neighborhood[frozenset({vertex, *neighbors})].append(vertex)
    graph = Graph.from_edges(spark.createDataFrame(COMBINED_GRAPH, EDGES_SCHEMA))
    assert_rows(
        twins.twin_classes(graph.edges).drop("component_id"),
        [
            (vertex, min(members), len(members))
            for members in vertices_by_neighborhood.values()
            if len(members) > 1
            for vertex in members
        ],
    )


@pytest.mark.parametrize("split", ["paths", "equal"])
def test_task_local_betweenness_is_exact_with_merged_twins(spark, split):
    with configured(spark, {HUB_SPLIT_EDGES.key: 5}):
        _assert_exact_betweenness(spark, COMBINED_GRAPH, split)


@pytest.mark.parametrize("split", ["paths", "equal"])
def test_join_based_betweenness_is_exact_with_merged_twins(spark, monkeypatch, split):
    monkeypatch.setattr(Graph, "split_at_cut_vertices", lambda graph: graph)
    with configured(spark, {SEARCH_BYTES.key: 256}):
        _assert_exact_betweenness(
            spark, _expand_to_twin_cliques([*pairwise(range(6)), (0, 5)], seed=3), split
        )


def test_merge_twins_detects_checksum_collision(spark, monkeypatch, caplog):
    monkeypatch.setattr(twins, "_SIGNATURE", "struct(weight, count(*))")
    assert (
        twins.merge_twins(
            Graph.from_edges(spark.createDataFrame(COMBINED_GRAPH, EDGES_SCHEMA))
        )
        is None
    )
    assert "share a checksum" in caplog.text


def test_large_cliques_without_cut_vertex_avoid_join_based_search(spark, monkeypatch):
    # Four cliques in a ring, each fully connected to the two adjacent cliques.
    clique_size = 200
    user_pairs_df = spark.range(4 * clique_size - 1).selectExpr(
        "id AS src", f"explode(sequence(id + 1, {4 * clique_size - 1})) AS dst"
    )
    monkeypatch.delattr(paths, "_credits_by_joins")
    with configured(spark, {SEARCH_BYTES.key: 1 << 20}):
        graph = Graph.from_edges(user_pairs_df.where("(dst - src) % 4 != 2"))
        assert graph.most_edges > 50 * graph.searchable_edges
        scores_df = paths.edge_betweenness(graph).selectExpr(
            "(dst - src) % 4 = 0 AS is_inner", "round(betweenness, 9) AS betweenness"
        )
        assert_rows(
            scores_df.groupBy("is_inner", "betweenness").count(),
            [
                (True, 1.0, 2 * clique_size * (clique_size - 1)),
                (False, 2.0, 4 * clique_size**2),
            ],
        )
