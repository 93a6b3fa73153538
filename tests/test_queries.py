"""Tests that run every query against sample, edge-case and empty tables.

Each query is checked against the reference SQL in its module, or otherwise against a brute-force
implementation or its stated accuracy bounds.
"""

import inspect
import math
import re
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from decimal import ROUND_DOWN, Decimal
from functools import cache

import duckdb
import numpy as np
import pytest

from reelmine.queries import graphs, inputs, summaries
from reelmine.queries.catalog import all_queries
from reelmine.sources.tables import SCHEMAS
from tests import brute_force
from tests.helpers import assert_rows, watching_tables
from tests.odd_tables import make_edge_case_tables, write_tables

QUERIES = all_queries()
REFERENCE_SQL = {
    name: sql
    for name, function in QUERIES.items()
    if (sql := getattr(inspect.getmodule(function), f"{name.upper()}_SQL", None))
}
_UNSCALABLE_NODE_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


def _to_tuples(table):
    return [tuple(row.values()) for row in table.to_pylist()]


class PlanAudit:
    """Count physical plans and record those containing an operator that would not scale."""

    def __init__(self):
        self.n_seen, self.unwanted = 0, []

    def note(self, df, n_rows=None):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        self.n_seen += 1
        if _UNSCALABLE_NODE_PATTERN.search(plan):
            self.unwanted.append(plan)
        return df


class DataSet:
    """A directory of tables whose queries each run once, concurrently in the background."""

    def __init__(self, spark, folder, pool, plans):
        self.plans = plans
        self._run = cache(
            lambda name: plans.note(QUERIES[name](spark, str(folder))).toArrow()
        )
        self._scheduled = {name: pool.submit(self._run, name) for name in QUERIES}
        self.database = duckdb.connect()
        for table in SCHEMAS:
            self.database.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")

    def table(self, name):
        """Return the query result, running the query immediately if it has not started yet."""
        future = self._scheduled[name]
        return self._run(name) if future.cancel() else future.result()

    def rows(self, name):
        return _to_tuples(self.table(name))

    def sql(self, query):
        return self.database.sql(query).fetchall()

    def levels(self, split="paths", source=graphs.CORATING_GRAPH_SQL):
        edges = self.sql(f"SELECT src, dst FROM ({source})")
        scores = brute_force.betweenness(edges, split)
        return {
            edge: math.floor(score * 1e6 + 0.5) / 1e6 for edge, score in scores.items()
        }

    def plots(self):
        """Return ``{plot: {point: features}}`` for the specimens that are valid for clustering."""
        result = defaultdict(dict)
        for point, plot, features, _ in self.sql(
            "FROM specimens WHERE plot_id IS NOT NULL"
        ):
            if (
                len(features or []) == 4
                and np.isfinite(np.array(features, dtype=float)).all()
            ):
                result[plot][point] = features
        return result


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data(request, spark, data_dir, tmp_path_factory):
    if request.param == "sample":
        folder = data_dir / "sf0.001"
    else:
        tables = make_edge_case_tables() if request.param == "odd" else {}
        folder = write_tables(tmp_path_factory.mktemp(request.param), tables)
    pool = ThreadPoolExecutor(4)
    plan_audit = PlanAudit()
    with watching_tables(plan_audit.note):
        yield DataSet(spark, folder, pool, plan_audit)
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(data, name):
    actual = data.table(name)
    expected = data.database.sql(REFERENCE_SQL[name]).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert_rows(_to_tuples(actual), _to_tuples(expected))


def _best_communities(scores):
    return brute_force.best_cut(scores)[2] if scores else {}


def test_community_sweep(data):
    cuts = list(brute_force.threshold_cuts(scores)) if (scores := data.levels()) else []
    best = max(cuts, key=lambda cut: cut[1], default=None)
    assert_rows(
        data.rows("community_sweep"),
        [
            (len(set(cut[2].values())), cut[0], float(cut[1]), cut is best)
            for cut in cuts
        ],
    )
    near_optimal = [
        c for _, q, c in cuts if q - cuts[0][1] >= 0.8 * (best[1] - cuts[0][1])
    ]
    assert dict(data.rows("approx_best_communities")) in (near_optimal or [{}])


def test_communities_after_cut(data):
    scores = data.levels()
    remaining_edges = [edge for edge, score in scores.items() if score < 100]
    before = brute_force.build_adjacency(scores)
    after = brute_force.build_adjacency(remaining_edges)
    assert_rows(
        data.rows("communities_after_cut"),
        [
            (user, community, len(after[user]), len(before[user]) - len(after[user]))
            for user, community in brute_force.components(
                remaining_edges, before
            ).items()
        ],
    )


def test_community_split_history(data):
    assert_rows(
        data.rows("community_split_history"),
        brute_force.community_splits(data.levels()),
    )


def test_community_tracking_job(data):
    old_source = (
        "FROM (FROM ratings WHERE epoch(rated_at) < epoch(TIMESTAMP '2023-07-01'))"
    )
    old_graph = graphs.CORATING_GRAPH_SQL.replace("FROM ratings", old_source)
    old = _best_communities(data.levels(source=old_graph))
    new = _best_communities(data.levels())
    expected = [
        (user, new[user], None, None, "joined") for user in new.keys() - old.keys()
    ]
    for user, community in old.items():
        overlaps = Counter(new[member] for member in old if old[member] == community)
        successor = min(
            overlaps, key=lambda candidate: (-overlaps[candidate], candidate)
        )
        change_type = "stayed" if new[user] == successor else "moved"
        expected.append((user, new[user], community, successor, change_type))
    assert_rows(data.rows("community_tracking_job"), expected)


def test_communities_per_component(data):
    scores = data.levels()
    components = brute_force.components(scores)
    expected = []
    for comp_id in set(components.values()):
        subgraph = {
            edge: score
            for edge, score in scores.items()
            if components[edge[0]] == comp_id
        }
        expected += [
            (user, comp_id, best) for user, best in _best_communities(subgraph).items()
        ]
    assert_rows(data.rows("communities_per_component"), expected)


def test_community_profiles(data):
    scores, expected = data.levels(), []
    membership = _best_communities(scores)
    for label, size in Counter(membership.values()).items():
        edge_counts = Counter(
            (membership[a] == label) + (membership[b] == label) for a, b in scores
        )
        volume = 2 * edge_counts[2] + edge_counts[1]
        modularity = edge_counts[2] / len(scores) - (volume / (2 * len(scores))) ** 2
        expected.append(
            (
                label,
                size,
                edge_counts[2],
                edge_counts[1],
                edge_counts[1] / volume,
                modularity,
            )
        )
    assert_rows(data.rows("community_profiles"), expected)


def test_community_jobs(data):
    equal_split_scores = data.levels("equal", graphs.BETWEENNESS_FILE_JOB_SQL)
    assert dict(data.rows("communities_file_job")) == _best_communities(
        equal_split_scores
    )
    truncated = {
        edge: Decimal(str(score)).quantize(Decimal("0.1"), ROUND_DOWN)
        for edge, score in data.levels("paths", graphs.BETWEENNESS_FILE_JOB_SQL).items()
    }
    membership = _best_communities(truncated)
    assert_rows(
        data.rows("betweenness_and_communities_job"),
        [
            (a, b, score, membership[a], membership[b])
            for (a, b), score in truncated.items()
        ],
    )


def test_approx_bridge_edges_meet_accuracy_bounds(data):
    scores = data.levels()
    actual = data.rows("approx_bridge_edges")
    assert len(actual) == math.ceil(len(scores) / 100)
    top_scores = sorted(scores.values(), reverse=True)[: math.ceil(len(scores) / 50)]
    assert sum(scores[a, b] >= top_scores[-1] for a, b, _ in actual) >= 0.8 * len(
        actual
    )
    assert sum(
        0.5 <= estimate / scores[a, b] <= 2 for a, b, estimate in actual
    ) >= 0.9 * len(actual)


def test_approx_audience_counts_are_within_tolerance(data):
    exact = data.sql(
        f"""WITH {summaries.DESCRIBED_CTE}
        SELECT genres, gender, count(*), count(DISTINCT user_id) FROM described GROUP BY ALL"""
    )
    assert {
        row[:3]: row[3] for row in data.rows("approx_genres_audience")
    } == pytest.approx({row[:3]: row[3] for row in exact}, rel=0.05, abs=1)


def test_sampled_itemsets_have_exact_relative_support(data):
    [(n_baskets,)] = data.sql(
        f"WITH {inputs.BASKET_PAIRS_CTE} SELECT count(DISTINCT movie_id) FROM basket_pairs"
    )
    exact = data.sql(REFERENCE_SQL["basket_file_user_sets_job"])
    expected = [(ids, size, support / n_baskets) for ids, size, support in exact]
    assert_rows(data.rows("approx_frequent_user_sets"), expected)


def test_plot_dendrograms_and_clusters(data):
    plots = data.plots()
    labels = dict(data.sql("SELECT point_id, label FROM specimens"))
    assert_rows(
        data.rows("plot_merge_history"),
        [
            (plot, step, *merge)
            for plot, points in plots.items()
            for step, merge in enumerate(brute_force.linkage(points)[0], 1)
        ],
    )
    totals = []
    for k in range(1, 7):
        clusters = [
            (plot, members)
            for plot, points in plots.items()
            for members in brute_force.linkage(points, k)[1].values()
        ]
        counts = [
            Counter(labels[i] for i in c if labels[i] is not None) for _, c in clusters
        ]
        n_labelled = sum(count.total() for count in counts)
        n_correct = sum(max(count.values(), default=0) for count in counts)
        totals.append((k, len(clusters), n_labelled, n_labelled - n_correct))
        if k == 3:
            members = [(i, plot, min(c), len(c)) for plot, c in clusters for i in c]
            assert_rows(data.rows("plot_clusters"), members)
    assert_rows(data.rows("misassigned_by_cluster_count"), totals)


def test_plot_cluster_profiles(data):
    labels = dict(data.sql("SELECT point_id, label FROM specimens"))
    expected = []
    for plot, points in data.plots().items():
        for cluster, members in brute_force.linkage(points, 3)[1].items():
            counts = Counter(labels[i] for i in members if labels[i] is not None)
            name = min(
                counts,
                key=lambda label: (-counts[label], len(label), label),
                default=None,
            )
            centroid = np.mean([points[i] for i in members], axis=0).tolist()
            n_misassigned = counts.total() - counts[name]
            expected.append(
                (plot, cluster, len(members), name, n_misassigned, *centroid)
            )
    assert_rows(data.rows("plot_cluster_profiles"), expected)


def _expected_named_clusters(data):
    """Yield the ID, name and ``{line: (*features, label)}`` of each cluster in the points file."""
    points = {
        row[0]: row[1:] for row in data.sql(REFERENCE_SQL["load_labelled_points"])
    }
    _, clusters = brute_force.linkage(
        {line: row[:4] for line, row in points.items()}, 3
    )
    for cluster, members in clusters.items():
        counts = Counter(points[i][4] for i in members)
        name = min((-n, len(label), label) for label, n in counts.items())[2]
        yield cluster, name, {line: points[line] for line in members}


def test_point_clustering_job(data):
    assert_rows(
        data.rows("point_clustering_job"),
        [
            (line, point[4], cluster, name, point[4] != name)
            for cluster, name, members in _expected_named_clusters(data)
            for line, point in members.items()
        ],
    )


def test_point_classification_job(data):
    model, expected = [], []
    for cluster, name, members in _expected_named_clusters(data):
        centroid = np.mean([point[:4] for point in members.values()], axis=0)
        radius = max(
            round(math.dist(point[:4], centroid), 9) for point in members.values()
        )
        model.append((centroid, cluster, name, radius))
    for point, features, label in data.sql(
        "SELECT point_id, features, label FROM specimens"
    ):
        if (
            len(features or []) == 4
            and np.isfinite(np.array(features, dtype=float)).all()
        ):
            candidates = (
                (round(math.dist(features, centroid), 9), *rest)
                for centroid, *rest in model
            )
            distance, cluster, name, radius = min(candidates)
            is_misclassified = None if label is None else label != name
            expected.append(
                (point, cluster, name, distance, distance > radius, is_misclassified)
            )
    assert_rows(data.rows("point_classification_job"), expected)


def _get_current_ratings(data):
    return {
        (u, m): r
        for u, m, r in data.sql(f"WITH {inputs.CURRENT_RATINGS_CTE} FROM latest")
    }


def _rmse_of_user_means(data):
    return data.sql(
        f"""WITH {inputs.HOLDOUT_CTES}
        SELECT count(actual), sqrt(avg((actual - mean) ** 2)) FROM tests
        JOIN (SELECT user_id, avg(rating) AS mean FROM train GROUP BY ALL) USING (user_id)"""
    )[0]


def test_query_plans_have_no_cross_joins_or_row_udfs(data):
    for name in QUERIES:
        data.table(name)
    assert data.plans.n_seen > len(QUERIES) and data.plans.unwanted == []
