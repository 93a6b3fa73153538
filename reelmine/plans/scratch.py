"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A result that is read more than once, or that feeds the next iteration of a loop, is written as
Parquet and read back. This truncates the lineage, survives executor loss, and gives the optimiser
the actual table size when it chooses between a broadcast and a shuffle. Row counts are collected
during the write, so control flow that depends on them needs no extra scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from queue import Empty, SimpleQueue
from threading import Lock, Thread
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from reelmine.sources.files import ManagedFolder

_OBSERVATION_TIMEOUT_SECONDS = 5
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_local_folder: str | None = None
_application_folders: dict[tuple[str, str], ManagedFolder] = {}
_active_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_stored_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
# Per-session stack of config values saved by open ``releasing_shuffles`` contexts. Threads may exit
# in any order.
_previous_cleanup_settings: WeakKeyDictionary[SparkSession, list[str]] = (
    WeakKeyDictionary()
)
_cleanup_lock = Lock()


def set_local_folder(folder: str | None) -> None:
    """Name the folder for sessions on one machine that have no ``spark.checkpoint.dir``."""
    global _local_folder
    _local_folder = folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else by ``set_local_folder``."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not (_local_folder and context.master.startswith("local")):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    fallback_folder = ManagedFolder(spark, _local_folder)
    fallback_folder.remove_on_exit()
    context.setCheckpointDir(fallback_folder.path)
    return context.getCheckpointDir()


def _get_current_folder(spark: SparkSession) -> str:
    if scope := _active_scope.get():
        return scope
    shared_folder = get_shared_folder(spark)
    app_key = spark.sparkContext.applicationId, shared_folder
    if app_key not in _application_folders:
        folder = ManagedFolder(spark, shared_folder)
        folder.remove_on_exit()
        _application_folders[app_key] = folder
    return _application_folders[app_key].path


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique shared path that is deleted when the application or enclosing scope ends."""
    return f"{_get_current_folder(spark)}/{name}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit. Write any results before then."""
    folder = ManagedFolder(spark, _get_current_folder(spark))
    token = _active_scope.set(folder.path)
    try:
        yield
    finally:
        _active_scope.reset(token)
        folder.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends, not at the next garbage collection."""
    with _cleanup_lock:
        _previous_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP)
        )
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP, _previous_cleanup_settings[spark].pop())


def write_and_reload(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` to a new Parquet table at ``path`` and return that table."""
    return _store_and_measure(frame, path, {})[0]


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch table and return it. A no-op if it is already materialized."""
    if frame in _stored_row_counts:
        return frame
    return write_and_reload(frame, new_scratch_path(frame.sparkSession, "table"))


def materialize_with_metrics(
    frame: DataFrame, **aggregates: str
) -> tuple[DataFrame, Row]:
    """Materialize ``frame`` and return it with a row of ``n_rows`` and the given SQL aggregates."""
    return _store_and_measure(
        frame, new_scratch_path(frame.sparkSession, "table"), aggregates
    )


def materialize_split(frame: DataFrame, condition: str) -> tuple[DataFrame, DataFrame]:
    """Materialize ``frame`` in one pass as two tables: rows matching ``condition`` and the rest."""
    path = new_scratch_path(frame.sparkSession, "table")
    labeled = frame.selectExpr(
        "*", f"if({condition}, 'meeting', 'other') AS split_side"
    )
    partitioned, counts = _store_and_measure(
        labeled, path, {"n_meeting": "count_if(split_side = 'meeting')"}, ["split_side"]
    )

    def read_partition(name: str, n_rows: int) -> DataFrame:
        reader = frame.sparkSession.read.schema(frame.schema)
        empty_df = partitioned.drop("split_side").limit(0)
        table = reader.parquet(f"{path}/split_side={name}") if n_rows else empty_df
        _stored_row_counts[table] = n_rows
        return table

    return read_partition("meeting", counts.n_meeting), read_partition(
        "other", counts.n_rows - counts.n_meeting
    )


def select_materialized(table: DataFrame, *columns: str) -> DataFrame:
    """Select or rename columns of a materialized table, marking the result as materialized too."""
    view = table.selectExpr(*columns)
    _stored_row_counts[view] = _stored_row_counts[table]
    return view


def row_count(frame: DataFrame) -> int:
    """Return the number of rows, using the cached count if ``frame`` is materialized."""
    return _stored_row_counts[frame] if frame in _stored_row_counts else frame.count()


def iterate(
    state: DataFrame, step: Callable[[DataFrame, int], DataFrame], n_iterations: int
) -> DataFrame:
    """Apply ``step(state, iteration)`` repeatedly, keeping only the latest state on disk."""
    spark, previous_folder = state.sparkSession, None
    for iteration in range(n_iterations):
        folder = ManagedFolder(spark, _get_current_folder(spark))
        with scratch_scope(spark):
            state = write_and_reload(step(state, iteration), f"{folder.path}/state")
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return state


def _store_and_measure(
    frame: DataFrame,
    path: str,
    aggregates: dict[str, str],
    partition_by: Sequence[str] = (),
) -> tuple[DataFrame, Row]:
    all_aggregates = {"n_rows": "count(*)", **aggregates}
    metric_cols = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in all_aggregates.items()
    ]
    observation = Observation()
    frame.observe(observation, *metric_cols).write.parquet(
        path, partitionBy=partition_by or None
    )
    table = frame.sparkSession.read.schema(frame.schema).parquet(path)
    metrics = wait_for_observation(observation) or table.agg(*metric_cols).first()
    _stored_row_counts[table] = metrics.n_rows
    return table, metrics


def wait_for_observation(observation: Observation) -> Row | None:
    """Return the observed metrics, or ``None`` on timeout.

    The wait is bounded because metrics arrive as a listener event, which a busy cluster may drop.
    """
    result_queue: SimpleQueue[dict[str, object]] = SimpleQueue()
    Thread(target=lambda: result_queue.put(observation.get), daemon=True).start()
    try:
        return Row(**result_queue.get(timeout=_OBSERVATION_TIMEOUT_SECONDS))
    except Empty:
        return None
