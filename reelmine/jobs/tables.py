"""Jobs that run catalog queries and file-source streams on typed Parquet tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import SparkSession

from reelmine.jobs.common import JobResult
from reelmine.plans.scratch import row_count, write_and_reload
from reelmine.queries.catalog import all_queries
from reelmine.queries.inputs import read_current_ratings
from reelmine.sources import files
from reelmine.sources.tables import read_table
from reelmine.streaming.base import StreamJob
from reelmine.streaming.current import CurrentRatings
from reelmine.streaming.means import MonthlyGenresMeans, MovieGenderMeans, UserMeans
from reelmine.streaming.models import PredictionService
from reelmine.streaming.pairs import CoratingEdges, FrequentMoviePairs

STREAMS = (
    "current-ratings",
    "user-means",
    "movie-gender-means",
    "monthly-genres-means",
    "frequent-movie-pairs",
    "corating-edges",
    "prediction-requests",
)


def run_query(spark: SparkSession, query: str, tables: str, output: str) -> JobResult:
    """Run a catalog query on a directory of tables and write the result as Parquet.

    Any model, history or report that the query saves is written to ``<output>.stored``.
    """
    query_fn, output_kwargs = all_queries()[query], {}
    if "output" in inspect.signature(query_fn).parameters:
        output_kwargs["output"] = f"{output.rstrip('/')}.stored"
    files.require_absent(spark, output, *output_kwargs.values())
    result = write_and_reload(query_fn(spark, tables, **output_kwargs), output)
    return JobResult(
        result,
        {"outputs": [output, *output_kwargs.values()], "n_rows": row_count(result)},
    )


def follow_inbox(
    spark: SparkSession,
    stream: str,
    inbox: str,
    folder: str,
    tables: str = ".",
    interval: str = "",
    support: int = 12,
) -> JobResult:
    """Incrementally update the result in ``folder`` from new Parquet files in ``inbox``.

    Without a trigger ``interval``, the job processes the available files and exits, so it can be
    run on a schedule. Viewers, movies and the ratings used for predictions are read from the
    ``tables`` directory.
    """

    def create_prediction_service() -> PredictionService:
        service = PredictionService(spark, folder)
        if not service.is_built():
            service.build(read_current_ratings(spark, tables))
        return service

    job_factories: dict[str, Callable[[], StreamJob]] = {
        "current-ratings": lambda: CurrentRatings(spark, folder),
        "user-means": lambda: UserMeans(spark, folder),
        "movie-gender-means": lambda: MovieGenderMeans(
            spark, folder, read_table(spark, tables, "viewers")
        ),
        "monthly-genres-means": lambda: MonthlyGenresMeans(
            spark,
            folder,
            read_table(spark, tables, "viewers"),
            read_table(spark, tables, "movies"),
        ),
        "frequent-movie-pairs": lambda: FrequentMoviePairs(spark, folder, support),
        "corating-edges": lambda: CoratingEdges(spark, folder),
        "prediction-requests": create_prediction_service,
    }
    job = job_factories[stream]()
    job.start(inbox, interval=interval or None).awaitTermination()
    return JobResult(job.result(), {"outputs": [folder]})
