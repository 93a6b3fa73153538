"""Test in-task and join-based connected components, shortest paths and community detection."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmine.kernels.blocks import biconnected_blocks
from reelmine.operators import bridges, communities, paths, sweep
from reelmine.operators.components import connected_components, bipartite_components
from reelmine.operators.graph import Graph
from reelmine.plans.scratch import materialize
from reelmine.settings import HUB_SPLIT_EDGES
from tests import brute_force
from tests.helpers import EDGES_SCHEMA, PAIRS_SCHEMA, assert_rows, configured, rows

GRID = [(1, 2), (1, 3), (2, 4), (3, 4), (3, 5), (4, 6), (5, 6)]


def _make_community_edges():
    """Build three dense communities joined by two bridges, plus the grid and an isolated edge."""
    rng = random.Random(7)
    groups = [range(10, 19), range(20, 28), range(30, 36)]
    internal_edges = [
        edge
        for group in groups
        for edge in combinations(group, 2)
        if rng.random() < 0.6
    ]
    return [*internal_edges, (12, 21), (25, 33), *GRID, (-(2**62), 2**62)]


COMMUNITY_EDGES = _make_community_edges()
EDGE_LEVELS = {
    edge: round(score, 6)
    for edge, score in brute_force.betweenness(COMMUNITY_EDGES).items()
}

# Hub vertex 15 connects two grids, a path and otherwise isolated vertices into one component.
_DISCONNECTED_EDGES = [
    *GRID,
    *((a + 20, b + 20) for a, b in GRID),
    *((v, v + 1) for v in range(30, 45)),
]
_HUB_NEIGHBORS = [1, 4, 5, 21, 26, *range(30, 46, 2), -3, 50, 51]
HUB_GRAPH_EDGES = _DISCONNECTED_EDGES + [
    (min(vertex, 15), max(vertex, 15)) for vertex in _HUB_NEIGHBORS
]


def _make_graph(spark, edges):
    return Graph.from_edges(spark.createDataFrame(edges, EDGES_SCHEMA))


def _make_scored_graph(spark, levels):
    graph = _make_graph(spark, list(levels))
    scores = [(*edge, float(level)) for edge, level in levels.items()]
    scores_df = spark.createDataFrame(scores, f"{EDGES_SCHEMA}, betweenness double")
    return graph, communities.with_levels(graph.edges.join(scores_df, ["src", "dst"]))


def test_components_with_long_paths_hub_and_isolated_vertices(spark, any_limits):
    shuffled = random.Random(0).sample(range(1000, 1400), 400)
    edges = [(i, i + 1) for i in range(300)] + list(zip(shuffled, shuffled[1:]))
    edges += [(9999, leaf) for leaf in range(-200, -100)] + [(5000, 5000), (1, 0)]
    vertices = sorted({7777, *(vertex for edge in edges for vertex in edge)})
    actual = connected_components(
        spark.createDataFrame(edges, EDGES_SCHEMA),
        spark.createDataFrame([(vertex,) for vertex in vertices], "vertex long"),
    )
    assert dict(rows(actual)) == brute_force.components(edges, vertices)


def test_user_and_movie_with_same_id_are_distinct_vertices(spark):
    pairs = spark.createDataFrame([(1, 2), (2, 1), (3, 1)], PAIRS_SCHEMA)
    assert rows(bipartite_components(pairs)) == [
        ("movie", 1, 2, 3),
        ("movie", 2, 1, 2),
        ("user", 1, 1, 2),
        ("user", 2, 2, 3),
        ("user", 3, 2, 3),
    ]


def test_betweenness_on_grid_graph(spark):
    scores = paths.edge_betweenness(_make_graph(spark, GRID)).drop("component_id")
    expected = [8 / 3, 4.0, 4.0, 11 / 3, 4.0, 4.0, 8 / 3]
    assert_rows(scores, [(*edge, score) for edge, score in zip(GRID, expected)])


@pytest.mark.parametrize("split", paths.SPLITS)
def test_betweenness_matches_brute_force_for_each_split_mode(spark, any_limits, split):
    expected = brute_force.betweenness(
        COMMUNITY_EDGES, "equal" if split == "equal" else "paths"
    )
    scores = paths.edge_betweenness(_make_graph(spark, COMMUNITY_EDGES), split).drop(
        "component_id"
    )
    assert_rows(scores, [(*edge, score) for edge, score in expected.items()])


def test_total_betweenness_equals_sum_of_pairwise_distances(spark):
    adjacency = brute_force.build_adjacency(COMMUNITY_EDGES)
    bfs_results = [brute_force.search(adjacency, root) for root in list(adjacency)]
    distance_sum = sum(
        depth for result in bfs_results for depth, _, _ in result.values()
    )
    total = (
        paths.edge_betweenness(_make_graph(spark, COMMUNITY_EDGES))
        .agg({"betweenness": "sum"})
        .first()[0]
    )
    assert total == pytest.approx(distance_sum / 2)


def test_shortest_paths_and_edge_credits_from_given_roots(spark, any_limits):
    graph = _make_graph(spark, COMMUNITY_EDGES)
    adjacency = brute_force.build_adjacency(COMMUNITY_EDGES)
    root_ids = [1, 14, 33]
    roots = spark.createDataFrame([(root,) for root in [*root_ids, 404]], "vertex long")
    assert_rows(
        paths.shortest_path_dag(graph, roots),
        [
            (root, vertex, depth, float(n_paths), parents)
            for root in root_ids
            for vertex, (depth, n_paths, parents) in brute_force.search(
                adjacency, root
            ).items()
        ],
    )
    assert_rows(
        paths.edge_credits(graph, roots),
        [
            (root, *edge, credit)
            for root in root_ids
            for edge, credit in brute_force.edge_credits(adjacency, root).items()
        ],
    )


def test_root_sampling_finds_bridges(spark):
    actual = bridges.bridge_edges(
        _make_graph(spark, COMMUNITY_EDGES), percent=3, n_roots=10
    )
    assert rows(actual.drop("estimate")) == [(12, 21), (25, 33)]


def test_root_sample_grows_on_graph_without_clear_bridges(spark):
    edges = random.Random(2).sample(list(combinations(range(120), 2)), 500)
    scores = brute_force.betweenness(edges)
    exact_top_edges = set(sorted(edges, key=scores.get)[-40:])
    actual = rows(
        bridges.bridge_edges(_make_graph(spark, edges), percent=4, n_roots=8).drop(
            "estimate"
        )
    )
    assert len(actual) == 20
    assert len(exact_top_edges.intersection(actual)) >= 16


@pytest.mark.parametrize("split", ["paths", "equal"])
def test_hub_split_preserves_betweenness(spark, any_limits, split):
    graph = _make_graph(spark, HUB_GRAPH_EDGES)
    expected = brute_force.betweenness(HUB_GRAPH_EDGES, split)
    with configured(spark, {HUB_SPLIT_EDGES.key: 10}):
        scores = paths.edge_betweenness(graph, split)
        assert_rows(scores, [(*edge, score, -3) for edge, score in expected.items()])


@settings(deadline=None, database=None)
@given(
    st.sets(st.sampled_from(list(combinations(range(10), 2))), min_size=1, max_size=14)
)
def test_block_vertex_weight_counts_vertices_reachable_without_block_edges(edges):
    component = brute_force.components(edges)
    src, dst = zip(*(edge for edge in edges if component[edge[0]] == min(component)))
    ones = [1] * len(src)
    table = pa.table({"src": src, "dst": dst, "src_weight": ones, "dst_weight": ones})
    actual = [tuple(row.values()) for row in biconnected_blocks(table).to_pylist()]
    for a, b, block, weight_a, weight_b in actual:
        labels_without_block = brute_force.components(
            [row[:2] for row in actual if row[2] != block], [a, b]
        )
        assert [weight_a, weight_b] == [
            list(labels_without_block.values()).count(labels_without_block[v])
            for v in (a, b)
        ]
        block_edges = [row[:2] for row in actual if row[2] == block]
        other_vertices = {v for edge in block_edges for v in edge} - {a}
        labels_without_a = brute_force.components(
            [edge for edge in block_edges if a not in edge], other_vertices
        )
        assert (
            labels_without_block[a] != labels_without_block[b]
            and len(set(labels_without_a.values())) == 1
        )


def test_large_graph_without_hub_uses_in_task_search(spark, monkeypatch):
    monkeypatch.delattr(paths, "_credits_by_joins")
    n, max_offset = 1100, 460
    ring = spark.range(n).selectExpr(
        "id", f"explode(sequence(id + 1, id + {max_offset})) AS other"
    )
    edges = ring.selectExpr(
        f"least(id, other % {n}) AS src", f"greatest(id, other % {n}) AS dst"
    )
    scores = paths.edge_betweenness(Graph.from_edges(edges))
    distance_sum = float(n * (n - 1) - n * max_offset)
    assert_rows(
        scores.selectExpr("count(*)", "sum(betweenness)"),
        [(506_000, distance_sum)],
        1e-3,
    )


@pytest.mark.parametrize("coarse", [False, True])
def test_split_history_records_every_cut(spark, any_limits, coarse):
    levels = (
        {edge: 1.0 + level // 25 for edge, level in EDGE_LEVELS.items()}
        if coarse
        else EDGE_LEVELS
    )
    assert_rows(
        sweep.split_history(*_make_scored_graph(spark, levels)),
        brute_force.community_splits(levels),
    )


def test_communities_from_history_match_graph_cut_at_every_threshold(spark):
    levels = {edge: float(min(round(level), 6)) for edge, level in EDGE_LEVELS.items()}
    history = materialize(sweep.split_history(*_make_scored_graph(spark, levels)))
    for threshold in range(1, 8):
        remaining_edges = [edge for edge, level in levels.items() if level < threshold]
        expected = brute_force.components(
            remaining_edges, brute_force.build_adjacency(levels)
        )
        assert (
            dict(rows(communities.communities_from_history(history, threshold)))
            == expected
        )


def test_hub_split_estimates_are_exact_when_all_subgraph_vertices_are_roots(spark):
    graph = _make_graph(spark, HUB_GRAPH_EDGES)
    expected = brute_force.betweenness(HUB_GRAPH_EDGES)
    with configured(spark, {HUB_SPLIT_EDGES.key: 10}):
        estimates = bridges.estimate_betweenness(graph, n_roots=17)
        assert_rows(
            estimates, [(*edge, score, 0.0) for edge, score in expected.items()]
        )


@pytest.mark.parametrize("coarse", [False, True])
def test_modularity_sweep_scores_every_distinct_cut(spark, any_limits, coarse):
    levels = (
        {edge: 1 + level // 25 for edge, level in EDGE_LEVELS.items()}
        if coarse
        else EDGE_LEVELS
    )
    graph, scored_edges = _make_scored_graph(spark, levels)
    best_threshold, _, best_labels = brute_force.best_cut(levels)
    assert_rows(
        communities.modularity_sweep(graph, scored_edges),
        [
            (
                len(set(community.values())),
                threshold,
                float(q),
                threshold == best_threshold,
            )
            for threshold, q, community in brute_force.threshold_cuts(levels)
        ],
    )
    cut = communities.cut_edges(scored_edges, best_threshold)
    assert dict(rows(communities.assign_communities(graph, cut))) == best_labels


def test_graph_is_not_split_when_no_cut_improves_modularity(spark):
    # Bisecting a 4-cycle gives modularity 0, which only ties with the uncut graph.
    cycle_levels = {(1, 2): 1, (3, 4): 1, (1, 3): 2, (2, 4): 2}
    actual = communities.best_communities(*_make_scored_graph(spark, cycle_levels))
    assert rows(actual) == [(vertex, 1) for vertex in range(1, 5)]


def test_best_cut_is_selected_per_component(spark):
    component = brute_force.components(COMMUNITY_EDGES)
    expected = []
    for component_id in set(component.values()):
        levels = {
            edge: level
            for edge, level in EDGE_LEVELS.items()
            if component[edge[0]] == component_id
        }
        expected += [
            (vertex, component_id, c)
            for vertex, c in brute_force.best_cut(levels)[2].items()
        ]
    assert_rows(
        communities.best_communities_per_component(
            *_make_scored_graph(spark, EDGE_LEVELS)
        ),
        expected,
    )


@pytest.mark.parametrize("step", [0.02, 1000])
def test_near_best_threshold_meets_quality_target_regardless_of_step(spark, step):
    scores = {
        threshold: q for threshold, q, _ in brute_force.threshold_cuts(EDGE_LEVELS)
    }
    threshold = communities.near_best_threshold(
        *_make_scored_graph(spark, EDGE_LEVELS), quality=0.9, step=step
    )
    assert scores[threshold] - scores[None] >= 0.9 * (
        max(scores.values()) - scores[None]
    )


def test_null_and_missing_labels_form_one_community(spark):
    labels = [(1, "a", 0), (2, "a", 0), (3, "A", 0), (4, "A", 0), (5, None, 0)]
    actual = communities.modularity(
        spark.createDataFrame(GRID, EDGES_SCHEMA),
        spark.createDataFrame(labels, "vertex long, rung string, nearly_all int"),
    )
    assert_rows(actual, [("rung", 3, 4 / 49), ("nearly_all", 2, -2 / 49)])
