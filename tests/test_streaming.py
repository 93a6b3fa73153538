"""Test batch tables and streaming jobs: batch ordering, duplicates and crash recovery."""

import random
from collections import Counter
from datetime import datetime, timezone
from itertools import combinations
from statistics import fmean
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from reelmine.sources.batch_table import BatchTable
from reelmine.sources.tables import SCHEMAS
from reelmine.streaming.current import CurrentRatings
from reelmine.streaming.means import MonthlyGenresMeans, MovieGenderMeans, UserMeans
from reelmine.streaming.models import PredictionService
from reelmine.streaming.pairs import CoratingEdges, FrequentMoviePairs
from tests import brute_force
from tests.helpers import (
    assert_rows,
    get_final_plan,
    make_ratings_df,
    rows,
    rows_written,
    make_skewed_ratings,
)

SAMPLE_RATINGS = make_skewed_ratings(seed=6)
END_OF_MARCH = datetime(2022, 3, 31, 23, 59, tzinfo=timezone.utc)
NEXT_YEAR_TIMESTAMP = datetime(2023, 6, 1, tzinfo=timezone.utc)


def _make_batches():
    """Shuffle ``SAMPLE_RATINGS`` into three batches with stale, duplicate and incomplete rows."""
    events = [
        (1000 + i, *pair, rating, None)
        for i, (pair, rating) in enumerate(SAMPLE_RATINGS.items())
    ]
    events += [
        (i, *pair, 0.5, None) for i, pair in enumerate(SAMPLE_RATINGS) if i % 3 == 0
    ]
    events += [
        *events[::5],
        (5000, *next(iter(SAMPLE_RATINGS)), None, None),
        (5001, None, 1, 1.0, None),
    ]
    random.Random(0).shuffle(events)
    return [events[start::3] for start in range(3)]


def _run_with_crash_recovery(spark, tmp_path, make_job, batches):
    """Run three batches, crashing after the second is written but before Spark commits it."""
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")
    for batch_index, batch in enumerate(batches):
        job = make_job(job_dir)
        spark.createDataFrame(batch, job.input_schema).write.mode("append").parquet(
            input_dir
        )
        if batch_index != 1:
            result_df = job.catch_up(input_dir)
            continue

        def apply_then_fail(*args, original_apply=job.apply):
            original_apply(*args)
            raise RuntimeError("stopped by the test")

        job.apply = apply_then_fail
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job.catch_up(input_dir)
    return result_df


def test_batch_commit_is_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id long")
    assert rows(table.read()) == []
    table.commit(0, spark.range(2))
    table.commit(0, spark.range(2))
    table.commit(1, spark.range(10, 20))
    next(tmp_path.glob("0000000001-*/_SUCCESS")).unlink()
    assert (rows(table.read()), table.next_batch()) == ([(0,), (1,)], 1)
    table.commit(1, spark.range(2, 3))
    assert rows(table.read()) == [(0,), (1,), (2,)]


def test_snapshots_limit_files_read_without_changing_results(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), "id long, version int", ["id"], max_folders=2
    )
    for batch_id in range(6):
        ids_df = spark.range(batch_id, batch_id + 2, 1, 1)
        table.commit(batch_id, ids_df.selectExpr("id", f"{batch_id} AS version"))
    assert rows(table.read()) == [(i, min(i, 5)) for i in range(7)]
    assert rows(table.read(before=2)) == [(0, 0), (1, 1), (2, 1)]
    assert len(table.read().inputFiles()) <= 2


def test_upserts_are_idempotent_and_order_independent(spark, tmp_path):
    table = CurrentRatings(spark, str(tmp_path))
    batches = _make_batches()
    for batch_index in (2, 0, 2, 1, 0):
        table.upsert(spark.createDataFrame(batches[batch_index], SCHEMAS["ratings"]))
    stored_df = table.result().select("user_id", "movie_id", "rating")
    assert rows(stored_df) == rows(make_ratings_df(spark, SAMPLE_RATINGS))
    assert rows(table.rejected.read().select("rating_id")) == [(5000,), (5001,)]


def test_interrupted_upsert_does_not_drop_rows_from_next_batch(spark, tmp_path):
    first_batch_df, second_batch_df = (
        spark.createDataFrame(
            [(n, None, 1, 1.0, None), (-n, n, 1, 1.0, None)], SCHEMAS["ratings"]
        )
        for n in (1, 2)
    )
    failing_table = CurrentRatings(spark, str(tmp_path))
    failing_table.merge = Mock(side_effect=RuntimeError)
    with pytest.raises(RuntimeError):
        failing_table.upsert(first_batch_df)
    table = CurrentRatings(spark, str(tmp_path))
    table.upsert(second_batch_df)
    table.upsert(first_batch_df)
    assert rows(table.rejected.read().select("rating_id")) == [(1,), (2,)]
    assert rows(table.result().select("rating_id")) == [(-2,), (-1,)]


@pytest.mark.parametrize("n_files", [1, 4])
def test_replay_runs_at_least_requested_batch_count(spark, tmp_path, n_files):
    log_df = spark.createDataFrame(sum(_make_batches(), []), SCHEMAS["ratings"])
    log_df.repartition(n_files).write.parquet(str(tmp_path / "log"))
    job = CurrentRatings(spark, str(tmp_path / "job"))
    stored_df = job.replay(str(tmp_path / "log"), batches=3).select(
        "user_id", "movie_id", "rating"
    )
    assert rows(stored_df) == rows(make_ratings_df(spark, SAMPLE_RATINGS))
    assert job.ratings.next_batch() >= 3


def test_user_means_recover_after_restart(spark, tmp_path):
    means_df = _run_with_crash_recovery(
        spark, tmp_path, lambda job_dir: UserMeans(spark, job_dir), _make_batches()
    )
    assert_rows(
        means_df.drop("last_rating_id"),
        [
            (user, len(profile), fmean(profile.values()))
            for user, profile in brute_force.build_profiles(
                SAMPLE_RATINGS, "user"
            ).items()
        ],
    )


def test_frequent_pairs_recover_after_restart(spark, tmp_path, tiny_limits):
    pairs_df = _run_with_crash_recovery(
        spark,
        tmp_path,
        lambda job_dir: FrequentMoviePairs(spark, job_dir, 3),
        _make_batches(),
    )
    baskets = brute_force.build_profiles(SAMPLE_RATINGS, "user").values()
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert_rows(pairs_df, [(*pair, n) for pair, n in pair_counts.items() if n >= 3])


def test_edge_is_written_in_batch_that_reaches_overlap_threshold(
    spark, tmp_path, tiny_limits
):
    batches = _make_batches()
    _run_with_crash_recovery(
        spark, tmp_path, lambda job_dir: CoratingEdges(spark, job_dir), batches
    )
    edges_table = CoratingEdges(spark, str(tmp_path / "job")).edges
    for end in (1, 2, 3):
        ingested_ratings = {
            row[1:3]: 0
            for batch in batches[:end]
            for row in batch
            if row[1] is not None
        }
        profiles = brute_force.build_profiles(ingested_ratings, "user")
        pairs = combinations(sorted(profiles), 2)
        expected_edges = [
            (a, b) for a, b in pairs if len(profiles[a].keys() & profiles[b]) >= 3
        ]
        assert rows(edges_table.read(before=end)) == expected_edges


@pytest.mark.parametrize("job_type", [FrequentMoviePairs, CoratingEdges])
def test_new_rating_for_hot_movie_does_not_materialize_all_raters(
    spark, tmp_path, job_type
):
    job = job_type(spark, str(tmp_path), 2)
    log_df = spark.range(5000).selectExpr(
        "id user_id", "explode(array(-1, id DIV 2)) AS movie_id"
    )
    is_late = "user_id = 7 AND movie_id = -1"
    job.apply(log_df.where(f"NOT ({is_late})"), 0)
    with rows_written() as row_counts:
        job.apply(log_df.where(is_late), 1)
    assert job.result().count() == 2500 and max(row_counts) <= 4


def test_small_key_filter_is_pushed_down_to_sorted_table_scan(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id long", sorted_by="id")
    table.commit(0, spark.range(100))
    result_df = table.read(keys=spark.range(41, 43))
    assert "In(id, [4" in get_final_plan(result_df) and rows(result_df) == [
        (41,),
        (42,),
    ]


def test_running_means_with_late_and_redelivered_rows(spark, tmp_path):
    users_df = spark.createDataFrame(
        [(1, "F"), (2, None)], "user_id long, gender string"
    )
    movies_df = spark.createDataFrame([(7, "")], "movie_id long, genres string")
    first_event = (1, 1, 7, 1.0, END_OF_MARCH)
    late_event = (4, 1, 7, 4.0, END_OF_MARCH)
    batches = [
        [first_event, (2, 2, 7, 5.0, NEXT_YEAR_TIMESTAMP)],
        [first_event, (3, 1, 7, 3.0, NEXT_YEAR_TIMESTAMP)],
        [late_event, (5, 1, 7, 1.0, None)],
    ]
    monthly_means_df = _run_with_crash_recovery(
        spark,
        tmp_path / "a",
        lambda job_dir: MonthlyGenresMeans(spark, job_dir, users_df, movies_df),
        batches,
    )
    assert rows(monthly_means_df) == [
        ("2022-03", "", "F", 2, 2.5),
        ("2023-06", "", "F", 1, 3.0),
    ]
    movie_means_df = _run_with_crash_recovery(
        spark,
        tmp_path / "b",
        lambda job_dir: MovieGenderMeans(spark, job_dir, users_df),
        batches,
    )
    assert rows(movie_means_df) == [(7, "F", 5, 2.0)]


def test_prediction_requests_are_processed_exactly_once(spark, tmp_path):
    PredictionService(spark, str(tmp_path / "job")).build(
        make_ratings_df(spark, SAMPLE_RATINGS)
    )
    known_pairs = list(SAMPLE_RATINGS)[::4]
    batches = [
        known_pairs[:20],
        [*known_pairs[10:], (None, 0)],
        [(-1, 0), (-1, 0), known_pairs[0]],
    ]
    predictions_df = _run_with_crash_recovery(
        spark, tmp_path, lambda job_dir: PredictionService(spark, job_dir), batches
    )
    model = brute_force.top_neighbors(SAMPLE_RATINGS, "movie", "pearson", 3)
    profiles = brute_force.build_profiles(SAMPLE_RATINGS, "user")
    expected = [(-1, 0, -1.0)]
    for user, movie in known_pairs:
        prediction = brute_force.predict_item_based(SAMPLE_RATINGS, model, user, movie)
        user_mean = fmean(profiles[user].values())
        expected.append((user, movie, user_mean if prediction is None else prediction))
    assert_rows(predictions_df, expected)


def test_large_batch_skips_pruning_and_produces_same_edges(
    spark, tmp_path, monkeypatch
):
    log_df = spark.range(600).selectExpr(
        "id % 100 user_id", "pmod(xxhash64(id), 30) movie_id", "id"
    )
    edges_per_run, table_counts = [], []
    for threshold in (0.2, 1):
        monkeypatch.setattr("reelmine.streaming.pairs._LARGE_BATCH_SHARE", threshold)
        job = CoratingEdges(spark, str(tmp_path / str(threshold)))
        with rows_written() as row_counts:
            job.apply(log_df.where("id < 450"), 0)
            job.apply(log_df.where("id >= 450"), 1)
        edges_per_run.append(rows(job.result()))
        table_counts.append(len(row_counts))
    assert (
        edges_per_run[0]
        and edges_per_run[0] == edges_per_run[1]
        and table_counts[0] < table_counts[1]
    )
