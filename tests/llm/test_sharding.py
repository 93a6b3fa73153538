from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reelmine.llm import sharding
from reelmine.llm.sharding import shard_documents, write_shards
from tests.helpers import rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    runs_python,
    with_conflicting_columns,
)


def assert_balanced(sharded_rows, n_shards, tolerance=0.01):
    target_size = sum(row.size for row in sharded_rows) / n_shards
    max_deviation = max(
        tolerance * target_size, max(row.size for row in sharded_rows) / 2
    )
    for shard in range(n_shards):
        slots = sorted(row.slot for row in sharded_rows if row.shard == shard)
        assert slots == list(range(len(slots)))
        cumulative_size = sum(row.size for row in sharded_rows if row.shard <= shard)
        assert abs(cumulative_size - (shard + 1) * target_size) <= max_deviation


def test_splits_hot_key_across_shards_and_colocates_small_groups(spark):
    documents = [
        (n, f"{n // 6} " * (n // 6 % 30) if n % 3 else "hot " * 15) for n in range(6000)
    ]
    docs = spark.createDataFrame(documents, DOCS_SCHEMA)
    sharded = shard_documents(docs, 8)
    sharded_rows = sharded.withColumn("task", F.spark_partition_id()).collect()

    assert sorted((row.doc_id, row.text) for row in sharded_rows) == documents
    assert_balanced(sharded_rows, 8)
    shards_by_text = defaultdict(set)
    task_sizes = Counter()
    for row in sharded_rows:
        shards_by_text[row.text].add(row.shard)
        task_sizes[row.task] += row.size
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot " * 15
    ]
    assert max(task_sizes.values()) <= task_sizes.total() / 16
    assert rows(shard_documents(docs.repartition(5), 8)) == rows(sharded)
    assert not runs_python(sharded)


def test_shards_match_global_sort_split_at_exact_quantiles(spark):
    documents = [(n, f"{n * 37 % 211:03} " * (1 + n % 13)) for n in range(1_500)]
    sorted_docs = sorted((text, doc_id) for doc_id, text in documents)
    end_offsets = [*accumulate(len(text) + 1 for text, _ in sorted_docs)]
    expected = []
    row_counts = Counter()
    for (text, doc_id), end in zip(sorted_docs, end_offsets):
        shard = int((end - (len(text) + 1) / 2) * 5 / end_offsets[-1])
        expected.append((doc_id, shard, row_counts[shard]))
        row_counts[shard] += 1
    docs = spark.createDataFrame(documents, DOCS_SCHEMA)
    sharded = shard_documents(docs, 5, key=F.col("text"), tolerance=1e-9)
    assert rows(sharded.select("doc_id", "shard", "slot")) == sorted(expected)


def test_partition_size_stays_bounded_for_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_RANGE_SIZE", 1_000)
    sharded = shard_documents(
        spark.range(8_000).selectExpr("id AS doc_id", "string(id) text"), 2
    )
    partition_sizes = sharded.groupBy(F.spark_partition_id()).sum("size").collect()
    assert max(size for _, size in partition_sizes) <= 2_100


def test_written_shards_are_sorted_by_custom_key(spark, tmp_path):
    documents = [(n, f'"{n * 7 % 500}é' if n % 9 else None) for n in range(500)]
    docs = spark.createDataFrame(documents, DOCS_SCHEMA)
    write_shards(
        shard_documents(docs, 3, key=F.col("text"), size=F.lit(1)),
        str(tmp_path / "out"),
    )
    written_shards = [
        pq.read_table(sorted(shard_dir.glob("part-*")))["text"].to_pylist()
        for shard_dir in sorted((tmp_path / "out").glob("shard=*"))
    ]
    texts = [text or "" for shard in written_shards for text in shard]
    assert len(texts) == 500 and texts == sorted(texts)
    assert all(abs(len(shard) - 500 / 3) <= 4 for shard in written_shards)


def test_assigns_slots_to_all_edge_case_documents(spark):
    docs = with_conflicting_columns(
        spark.createDataFrame(make_edge_case_documents(), DOCS_SCHEMA)
    )
    sharded = shard_documents(docs, 4)
    sharded_rows = sharded.collect()
    assert sharded.columns == docs.columns
    assert Counter(
        (row.doc_id, row.text, row.size, row.range) for row in sharded_rows
    ) == Counter(
        (doc_id, text, len((text or "").encode()) + 1, "range")
        for doc_id, text in make_edge_case_documents()
    )
    assert_balanced(sharded_rows, 4)
    assert shard_documents(docs.limit(0), 4).collect() == []
