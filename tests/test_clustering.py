"""Check nearest neighbours and centroid linkage against brute-force pairwise search."""

import math

import numpy as np
import pytest
from hypothesis import strategies as st
from reelmine.operators.cluster_model import ClusterModel
from reelmine.plans.scratch import materialize
from reelmine.settings import LINKAGE_POINTS
from tests import brute_force
from tests.helpers import POINTS_SCHEMA, assert_rows, configured, rows

GROUPED_POINTS_SCHEMA = f"plot string, {POINTS_SCHEMA}"


def _make_random_points(seed, count, decimals=2, first_id=0):
    rng = np.random.default_rng(seed)
    ids = (first_id + rng.permutation(count)).tolist()
    return dict(zip(ids, rng.normal(0, 1, (count, 3)).round(decimals).tolist()))


def _make_grouped_points_df(spark, groups):
    records = [
        (group, *point) for group, points in groups.items() for point in points.items()
    ]
    return spark.createDataFrame(records, GROUPED_POINTS_SCHEMA)


def _expected_merges(groups):
    return [
        (group, merge_no, *merge)
        for group, points in groups.items()
        for merge_no, merge in enumerate(brute_force.linkage(points)[0], 1)
    ]


def _expected_assignments(groups, k):
    return [
        (point_id, k, cluster, len(members))
        for points in groups.values()
        for cluster, members in brute_force.linkage(points, k)[1].items()
        for point_id in members
    ]


_LATTICE_GROUP = st.lists(
    st.tuples(st.integers(0, 4), st.integers(0, 4)), min_size=1, max_size=25
)


def _run_merge_phase(spark, vectors, merge_fn, max_points):
    points = spark.createDataFrame(list(enumerate(vectors.tolist())), POINTS_SCHEMA)
    points = materialize(points.selectExpr("7 AS plot", "*", "1L AS weight"))
    with configured(spark, {LINKAGE_POINTS.key: max_points}):
        merges = merge_fn(points, "plot", False).orderBy("peak", "merge_no")
        return merges.select("cluster_a", "cluster_b").collect()


@pytest.mark.parametrize("n_clusters", [3, 70])
def test_saved_model_classifies_new_points(spark, tiny_limits, tmp_path, n_clusters):
    train_points = _make_random_points(1, 140, decimals=0)
    new_points = _make_random_points(2, 90, decimals=0)
    members = [
        (n, vector, f"kind {n % n_clusters}", n % n_clusters)
        for n, vector in train_points.items()
    ]
    labelled = spark.createDataFrame(
        members, f"{POINTS_SCHEMA}, label string, cluster_id long"
    )
    ClusterModel.of(labelled, 3).save(str(tmp_path / "model"))

    clusters = [
        [vector for _, vector, _, c in members if c == cluster_id]
        for cluster_id in range(n_clusters)
    ]
    centroids = [np.mean(vectors, axis=0) for vectors in clusters]
    expected = []
    for point_id, vector in new_points.items():
        distance, nearest = min(
            (round(math.dist(vector, c), 9), i) for i, c in enumerate(centroids)
        )
        radius = max(
            round(math.dist(member, centroids[nearest]), 9)
            for member in clusters[nearest]
        )
        is_misclassified = nearest != 1 if point_id % 2 else None
        expected.append(
            (
                point_id,
                nearest,
                f"kind {nearest}",
                distance,
                distance > radius,
                is_misclassified,
            )
        )
    queries = [
        (point_id, vector, "kind 1" if point_id % 2 else None)
        for point_id, vector in new_points.items()
    ]
    queries += [
        (-1, [1.0], None),
        (-2, None, "kind 1"),
        (-3, [0.0, 0.0, math.nan], None),
    ]
    model = ClusterModel.load(spark, str(tmp_path / "model"))
    assert_rows(
        model.classify(
            spark.createDataFrame(queries, f"{POINTS_SCHEMA}, label string")
        ),
        expected,
    )
