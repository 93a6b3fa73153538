"""Tests comparing batched multi-source search with an independent search from each vertex."""

import random
from itertools import combinations

import pytest

from reelmine.operators.graph import Graph
from reelmine.operators.paths import betweenness_from_roots
from reelmine.operators.shared_search import NUM_LANES
from reelmine.settings import SEARCH_BYTES, TASK_ROWS
from tests import brute_force
from tests.helpers import EDGES_SCHEMA, assert_rows, configured, rows_written

# A well-connected component of three batches (the last partial) and a triangle with a pendant edge.
N_VERTICES = 2 * NUM_LANES + 6
RANDOM_EDGES = random.Random(0).sample(list(combinations(range(N_VERTICES), 2)), 500)
KITE_EDGES = [(-4, -3), (-4, -2), (-3, -2), (-2, 2**40)]


@pytest.fixture(scope="module")
def graph(spark):
    edges = [
        (*edge, min(comp)[0], 1, 1)
        for comp in (RANDOM_EDGES, KITE_EDGES)
        for edge in comp
    ]
    schema = f"{EDGES_SCHEMA}, component_id long, src_weight long, dst_weight long"
    return Graph.of_pieces(spark.createDataFrame(edges, schema))


def test_multi_wave_search_is_exact_without_materializing_edges_per_root(
    spark, graph, caplog
):
    limits = configured(spark, {SEARCH_BYTES.key: 256, TASK_ROWS.key: 200})
    with limits, rows_written() as counts, caplog.at_level("INFO", "reelmine"):
        scores = betweenness_from_roots(graph, graph.vertices, "scaled")
    expected = brute_force.betweenness(RANDOM_EDGES + KITE_EDGES, "paths").items()
    assert_rows(
        scores.drop("component_id"), [(*edge, score) for edge, score in expected]
    )
    assert "wave 2 of 2" in caplog.text and max(counts) == 2 * len(
        RANDOM_EDGES + KITE_EDGES
    )


def test_betweenness_is_zero_without_roots(spark, graph):
    with configured(spark, {SEARCH_BYTES.key: 256}):
        scores = betweenness_from_roots(
            graph, graph.vertices.where("weight > 1"), "paths"
        )
    assert_rows(
        scores.drop("component_id"),
        [(*edge, 0.0) for edge in RANDOM_EDGES + KITE_EDGES],
    )
