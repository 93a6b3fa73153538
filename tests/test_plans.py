"""Tests for scratch tables and for the joins and rankings that must handle skewed keys."""

import time
from itertools import combinations
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from reelmine.functions.numbers import format_plain_decimal, round_half_up
from reelmine.plans.concurrent import run_concurrently
from reelmine.plans.joins import apply_in_shards, lookup_join, tiled_self_join
from reelmine.plans.ranking import numbered, with_running_totals, top_n_per_group
from reelmine.plans.scratch import (
    iterate,
    materialize,
    materialize_with_metrics,
    materialize_split,
    row_count,
    scratch_scope,
    get_shared_folder,
)
from reelmine.settings import TASK_ROWS, get_parallelism
from tests.helpers import configured, get_final_plan, rows


def _get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_materialize_writes_to_checkpoint_dir_once(spark):
    df = materialize(spark.range(5))
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    assert all(shared_dir in path.parents for path in _get_input_files(df))
    assert materialize(df) is df


def test_materialize_split_treats_null_predicate_as_false(spark):
    matched, unmatched = materialize_split(spark.range(5), "nullif(id, 0) < 3")
    assert (rows(matched), rows(unmatched)) == ([(1,), (2,)], [(0,), (3,), (4,)])
    assert (row_count(matched), row_count(unmatched)) == (2, 3)


def test_metrics_are_recomputed_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr("reelmine.plans.scratch._OBSERVATION_TIMEOUT_SECONDS", 0.01)
    monkeypatch.setattr(Observation, "get", property(lambda _: time.sleep(5)))
    _, metrics = materialize_with_metrics(spark.range(5), total="sum(id)")
    assert metrics.asDict() == {"n_rows": 5, "total": 10}


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer = materialize(spark.range(3))
    with scratch_scope(spark):
        inner = run_concurrently(spark, [lambda: materialize(spark.range(3))])[0]
        paths = _get_input_files(inner)
    assert paths and not any(path.exists() for path in paths)
    assert outer.count() == 3


def test_iterate_deletes_intermediate_tables(spark):
    paths = []

    def double_ids(state, _):
        paths.extend(_get_input_files(state))
        return state.selectExpr("2 * id AS id")

    assert rows(iterate(spark.range(1, 2), double_ids, 3)) == [(8,)]
    assert paths and not any(path.exists() for path in paths)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_limits_must_be_positive(spark):
    with configured(spark, {TASK_ROWS.key: 0}), pytest.raises(
        ValueError, match="taskRows"
    ):
        TASK_ROWS.of(spark.range(1))


def test_local_parallelism_uses_core_count_unless_shuffle_partitions_are_set(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": 50}):
        assert get_parallelism(spark.range(1)) == 50
        spark.conf.unset("spark.sql.shuffle.partitions")
        assert get_parallelism(spark.range(1)) == spark.sparkContext.defaultParallelism


def test_lookup_join_handles_skew_between_aggregations_on_join_key(spark):
    skew_config = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    facts = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) key", "xxhash64(id) x"
    )
    with configured(spark, skew_config):
        joined = lookup_join(facts, facts.groupBy("key").count(), "key")
        result = (
            joined.groupBy("key")
            .agg(F.max("x"), F.sum("count").alias("n"))
            .where("n > 1")
        )
        assert "skew=true" in get_final_plan(result)
        assert rows(result.select("key", "n")) == [(0, 30_000**2)]


def test_tiled_self_join_emits_each_pair_once_and_distributes_large_groups(
    spark, tiny_limits
):
    groups = {"large": range(20), "small": range(2), "lone": range(1)}
    entries = [(g, i) for g, ids in groups.items() for i in ids]
    members = spark.createDataFrame(entries, "g string, i long")
    pairs = (
        tiled_self_join(members, ["g"], "i")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    expected = [(g, a, b) for g, ids in groups.items() for a, b in combinations(ids, 2)]
    assert sorted(pair[:3] for pair in pairs) == sorted(expected)
    assert len({pair.task for pair in pairs if pair.g == "large"}) > 1


def test_tiled_self_join_emits_only_pairs_with_active_row(spark, tiny_limits):
    members = spark.range(25).selectExpr("id DIV 22 AS g", "id", "id % 4 = 0 AS asks")
    assert rows(tiled_self_join(members, ["g"], "id", active="asks")) == [
        (a // 22, a, a % 4 == 0, b, b % 4 == 0)
        for a, b in combinations(range(25), 2)
        if a // 22 == b // 22 and 0 in (a % 4, b % 4)
    ]


def test_apply_in_shards_partitions_work_and_replicates_shared_rows(spark):
    work = spark.range(400).selectExpr("id", "if(id < 390, 0, 1) AS key")
    shared = spark.range(6).selectExpr("int(id % 2) AS key")
    shard_sizes = apply_in_shards(
        work,
        shared,
        ["key"],
        work_id="id",
        shard_rows=50,
        task=lambda left, right: pa.table(
            {"n_work": [len(left)], "n_shared": [len(right)]}
        ),
        schema="n_work long, n_shared long",
    ).collect()
    assert sum(row.n_work for row in shard_sizes) == 400
    assert max(row.n_work for row in shard_sizes) < 100
    assert {row.n_shared for row in shard_sizes} == {3}


def test_row_numbers_and_running_totals_continue_across_range_partitions(spark):
    df = spark.range(300).selectExpr("if(id < 250, 1, id % 3) AS g", "id")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = rows(numbered(df, ["g"], [F.desc("id")], "n"))
        totals = rows(with_running_totals(spark.range(100), [], ["id"], total="id"))
    input_rows = rows(df)
    assert result == [
        (g, i, sum(h == g and j >= i for h, j in input_rows)) for g, i in input_rows
    ]
    assert totals == [(i, i * (i + 1) // 2) for i in range(100)]


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(3000).selectExpr("id DIV 3000 AS g", "id")
    assert "Partial" in get_final_plan(top_n_per_group(df, ["g"], ["id"], 2))
    assert rows(top_n_per_group(df, ["g"], ["id"], 1500))[-1] == (0, 1499, 1500)


def test_round_half_up_rounds_ties_away_from_zero(spark):
    df = spark.createDataFrame(
        [(2.0**-10,), (-(2.0**-10),), (-1e-12,), (3.0,)], "x double"
    )
    actual = [str(row[0]) for row in df.select(round_half_up("x")).collect()]
    assert actual == ["0.000976563", "-0.000976563", "0.0", "3.0"]


def test_format_plain_decimal_avoids_scientific_notation(spark):
    expected = ["12345678.9", "20000000.0", "0.00001", "3.5", "0.0", "-1.0", "0.001"]
    df = spark.createDataFrame([(float(text),) for text in expected], "x double")
    assert [
        row[0] for row in df.select(format_plain_decimal("x")).collect()
    ] == expected
