from collections import Counter

import pytest

from reelmine.llm.mixing import Mixture, assign_cyclic_weights, mix_documents, plan_mix
from tests.helpers import rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    runs_python,
    with_conflicting_columns,
)

SOURCE_DOCS_SCHEMA = f"{DOCS_SCHEMA}, source string"
WEIGHTS_SCHEMA = "source string, weight double"
SOURCE_PROPORTIONS = {"hot": 600, "a": 150, "B": 60, "é": 20, "": 8, None: 40}


def targets_by_bisection(sizes, weights, budget, max_epochs):
    def compute_targets(scale):
        return {
            s: min(max_epochs * size, scale * weights.get(s, 0))
            for s, size in sizes.items()
        }

    low, high = 0.0, 1e12
    for _ in range(200):
        mid = (low + high) / 2
        is_under_budget = sum(compute_targets(mid).values()) < budget * sum(
            sizes.values()
        )
        low, high = (mid, high) if is_under_budget else (low, mid)
    return compute_targets(high)


def sum_by_source(plan, value_fn):
    sources = {row.source for row in plan}
    return {s: sum(value_fn(row) for row in plan if row.source == s) for s in sources}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [
        source for source, n_docs in SOURCE_PROPORTIONS.items() for _ in range(n_docs)
    ]
    return spark.createDataFrame(
        [(n, "w " * (n % 19), s) for n, s in enumerate(sources)], SOURCE_DOCS_SCHEMA
    )


def test_weights_cycle_over_sources_in_code_point_order(docs):
    expected = {"": 3, "B": 1, "a": 2, "hot": 3, "é": 1, None: 2}
    assert dict(assign_cyclic_weights(docs, (3, 1, 2)).collect()) == expected


@pytest.mark.parametrize(("budget", "max_epochs"), [(1.5, 2), (0.3, 2.5), (9, 2)])
def test_source_totals_match_water_filling_targets(spark, docs, budget, max_epochs):
    weights = {"hot": 1.0, "a": 1.0, "B": 3.0, "": 2.0, None: 0.1, "absent": 5.0}
    mixture = Mixture(
        spark.createDataFrame(list(weights.items()), WEIGHTS_SCHEMA), budget, max_epochs
    )
    plan = plan_mix(docs, mixture).collect()

    sizes = sum_by_source(plan, lambda row: row.doc_id % 19)
    targets = targets_by_bisection(sizes, weights, budget, max_epochs)
    assert len(plan) == sum(SOURCE_PROPORTIONS.values())
    for row in plan:
        assert (row.size, row.source_size) == (row.doc_id % 19, sizes[row.source])
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else not row.copies
        )
    assert sum_by_source(plan, lambda row: row.size * row.copies) == pytest.approx(
        targets, abs=9
    )


def test_samples_short_documents_when_long_one_would_exceed_target(spark):
    documents = [
        (n, "w " * (10 if n % 31 else 1_000), f"s{n // 31}") for n in range(12 * 31)
    ]
    docs = spark.createDataFrame(documents, SOURCE_DOCS_SCHEMA)
    plan = plan_mix(
        docs, Mixture(assign_cyclic_weights(docs, (1,)), budget=1.2)
    ).collect()
    assert set(sum_by_source(plan, lambda row: row.size * row.copies).values()) == {
        1_560
    }


def test_sample_depends_on_seed_but_not_partitioning(docs):
    weights = assign_cyclic_weights(docs, (1,))
    baseline = rows(plan_mix(docs, Mixture(weights, seed=1)))
    assert rows(plan_mix(docs.repartition(7), Mixture(weights, seed=1))) == baseline
    assert rows(plan_mix(docs, Mixture(weights, seed=2))) != baseline


def test_edge_case_documents_are_replicated_as_planned(spark):
    documents = [
        (*row, ("x", None)[n % 2])
        for n, row in enumerate(make_edge_case_documents() * 2)
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([*documents, (50, None, "void")], SOURCE_DOCS_SCHEMA)
    )
    mixture = Mixture(assign_cyclic_weights(docs, (3, 1, 2)), budget=1.5, max_epochs=2)
    planned_copies = Counter()
    for row in plan_mix(docs, mixture).collect():
        planned_copies[row.doc_id, row.source] += row.copies
    mixed = mix_documents(docs, mixture)
    mixed_rows = mixed.collect()
    assert Counter((row.doc_id, row.source) for row in mixed_rows) == planned_copies
    assert (
        mixed_rows and set(mixed_rows) <= set(docs.collect()) and not runs_python(mixed)
    )


def test_empty_input_returns_empty_plan(spark):
    docs = spark.createDataFrame([], SOURCE_DOCS_SCHEMA)
    assert plan_mix(docs, Mixture(assign_cyclic_weights(docs, (1,)))).collect() == []
