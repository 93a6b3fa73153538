from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from reelmine.llm.exact_dedup import DigestIndex
from reelmine.plans.scratch import materialize
from tests.helpers import rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    get_physical_plan,
    with_conflicting_columns,
)


def max_doc_id_by_text(documents):
    sorted_by_id = sorted(documents, key=lambda row: (row[0] is not None, row[0] or 0))
    return {text or "": doc_id for doc_id, text in sorted_by_id}


def test_keeps_one_row_per_distinct_text(spark, tmp_path):
    documents = [
        *make_edge_case_documents(),
        (9, "one"),
        (10, "One "),
        (11, "twice"),
        (11, "twice"),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(documents, DOCS_SCHEMA))
    index = DigestIndex(spark, str(tmp_path / "it's an index"))
    results = index.add(docs).collect()

    keep_ids = max_doc_id_by_text(documents)
    group_sizes = Counter(text or "" for _, text in documents)
    assert Counter(
        (r.doc_id, r.keep_id, r.group_size, r.digest) for r in results
    ) == Counter(
        (
            doc_id,
            keep_ids[text or ""],
            group_sizes[text or ""],
            sha256((text or "").encode()).digest(),
        )
        for doc_id, text in documents
    )
    assert Counter(r.doc_id for r in results if r.kept) == Counter(keep_ids.values())

    deduped_df = index.keep_new(docs)
    assert deduped_df.columns == docs.columns
    assert Counter((r.text or "", r.doc_id) for r in deduped_df.collect()) == Counter(
        keep_ids.items()
    )


def test_reopened_index_deduplicates_across_batches_without_index_shuffle(
    spark, tmp_path
):
    first_batch = spark.createDataFrame(
        [(n, f"text {n % 40}") for n in range(80)], DOCS_SCHEMA
    )
    DigestIndex(spark, str(tmp_path), n_buckets=3).add(first_batch)
    new_session = spark.newSession()
    index = DigestIndex(new_session, str(tmp_path), n_buckets=50)
    second_batch = new_session.createDataFrame(
        [(100, "text 1"), (101, "new"), (102, "new")], DOCS_SCHEMA
    )
    result_df = index.add(second_batch)
    assert rows(result_df.drop("digest")) == [
        (100, 41, 1, False),
        (101, 102, 2, False),
        (102, 102, 2, True),
    ]

    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.glob("*/*.parquet")
    ]
    assert (
        index.n_buckets,
        len(digests_per_file),
        sum(map(len, digests_per_file)),
    ) == (3, 4, 41)
    assert all(digests == sorted(digests) for digests in digests_per_file)
    with index.table() as table:
        plan = get_physical_plan(
            index.merge(materialize(result_df.select("digest")), table, "left_anti")
        )
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


@pytest.mark.parametrize("n_buckets", [None, 5])
def test_compaction_writes_one_file_per_bucket_and_preserves_digests(
    spark, tmp_path, n_buckets
):
    index = DigestIndex(spark, str(tmp_path / "old"), n_buckets=2)
    output_dir = tmp_path / "new"
    for ids in (range(30), range(30, 60)):
        index.add(spark.createDataFrame([(n, f"text {n}") for n in ids], DOCS_SCHEMA))
    index.compact(str(output_dir), n_buckets)
    with pytest.raises(FileExistsError):
        index.compact(str(output_dir))

    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in output_dir.glob("*/*.parquet")
    ]
    assert (len(digests_per_file), sum(map(len, digests_per_file))) == (
        n_buckets or 2,
        60,
    )
    assert all(digests == sorted(digests) for digests in digests_per_file)
    next_batch = spark.createDataFrame(
        [(100 + n, f"text {n}") for n in range(61)], DOCS_SCHEMA
    )
    assert rows(DigestIndex(spark, str(output_dir)).keep_new(next_batch)) == [
        (160, "text 60")
    ]


def test_empty_batch_returns_no_rows(spark, tmp_path):
    assert (
        DigestIndex(spark, str(tmp_path))
        .add(spark.createDataFrame([], DOCS_SCHEMA))
        .collect()
        == []
    )
