"""Helpers for building test inputs and inspecting results."""

import random
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from reelmine.plans import scratch

RATINGS_SCHEMA = "user_id long, movie_id long, rating double"
PAIRS_SCHEMA = "user_id long, movie_id long"
EDGES_SCHEMA = "src long, dst long"
POINTS_SCHEMA = "point_id long, features array<double>"


@contextmanager
def configured(spark, options):
    """Temporarily set Spark session options, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def watching_tables(observe):
    """Call ``observe(df, n_rows)`` for every table materialized within the context."""
    original_store = scratch._store_and_measure

    def store_and_observe(df, *args):
        table, stats = original_store(df, *args)
        observe(df, stats.n_rows)
        return table, stats

    with patch.object(scratch, "_store_and_measure", store_and_observe):
        yield


@contextmanager
def rows_written():
    """Collect the row count of every table materialized within the context."""
    counts = []
    with watching_tables(lambda _, n_rows: counts.append(n_rows)):
        yield counts


def _row_sort_key(row):
    """Sort by exact values first, so that floating-point noise cannot reorder rows."""
    values = sorted(row, key=lambda value: value is None or isinstance(value, float))
    return [
        (type(value).__name__, value if value is not None else 0) for value in values
    ]


def rows(df):
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


def assert_rows(result, expected, tolerance=2e-9):
    """Assert that a DataFrame or row list matches in any order, with a tolerance for floats."""
    actual = (
        sorted(map(tuple, result), key=_row_sort_key)
        if isinstance(result, list)
        else rows(result)
    )
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(value, abs=tolerance) if isinstance(value, float) else value
            for value in expected_row
        )


def read_output_text(path):
    """Read text output from a single file or a directory of part files."""
    path = Path(path)
    parts = sorted(path.glob("part-*")) if path.is_dir() else [path]
    return "".join(part.read_text(encoding="utf-8") for part in parts)


def write_file(directory, name, lines):
    """Write lines to a new file and return its path."""
    path = directory / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def get_final_plan(df):
    """Execute a DataFrame and return its final adaptive query execution (AQE) plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def make_skewed_ratings(seed, n_users=30, n_movies=24):
    """Generate skewed ``{(user, movie): rating}`` test data.

    The data has popular movies with overlapping audiences, a heavy user and a user with constant
    ratings. IDs include 0, negative numbers and numbers beyond 32 bits.
    """
    rng = random.Random(seed)
    users = [0, -7, 2**62, *rng.sample(range(1, 999), n_users - 3)]
    movies = [2**40, 0, -3, *rng.sample(range(1, 999), n_movies - 3)]
    popularity = [0.8, 0.5, 0.4, 0.3] + [0.1] * (n_movies - 4)
    return {
        (user, movie): 5.0 if user == users[1] else rng.randint(1, 10) / 2
        for user in users
        for movie, probability in zip(movies, popularity)
        if rng.random() < (0.9 if user == users[0] else probability)
    }


def make_ratings_df(spark, ratings):
    """Create a DataFrame from a ``{(user, movie): rating}`` dictionary."""
    return spark.createDataFrame(
        [(*pair, float(r)) for pair, r in ratings.items()], RATINGS_SCHEMA
    )


@contextmanager
def rows_shuffled():
    """Collect the row count written by each shuffle for tables materialized within the context."""
    counts = []

    def visit(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            visit(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            visit(node.plan())
        elif node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        for index in range(node.children().size()):
            visit(node.children().apply(index))

    def collect_shuffle_metrics(df, _):
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        visit(execution.executedPlan())

    with watching_tables(collect_shuffle_metrics):
        yield counts
