"""Jobs that write sorted mean ratings from ``::``-delimited files. Lines are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmine.jobs.common import FileOptions, Input, JobResult, JobRun, TextInput
from reelmine.operators import summaries
from reelmine.plans.scratch import materialize
from reelmine.sources import formats
from reelmine.sources.reports import write_sorted_csv


def _write_means(
    means: DataFrame, group_col: str, output: str, options: FileOptions
) -> DataFrame:
    means = materialize(means)
    sort_cols = [group_col, "gender"]
    output_df = means.select(*sort_cols, "mean_rating")
    write_sorted_csv(output_df, output, sort_cols, single_file=options.single_file)
    return means


def movie_means(
    spark: SparkSession,
    users: TextInput,
    ratings: TextInput,
    output: str,
    options: FileOptions = FileOptions(),
) -> JobResult:
    """Write ``movie,gender,mean`` lines, sorted by numeric movie id and then gender."""
    run = JobRun(spark, options, output)
    inputs = run.read(
        Input("ratings", ratings, formats.RATINGS_DAT, read_once=True),
        Input("users", users, formats.USERS_DAT),
    )
    means = summaries.movie_gender_means(*(parsed.rows for parsed in inputs))
    return run.finish(_write_means(means, "movie_id", output, options))


def genres_means(
    spark: SparkSession,
    users: TextInput,
    ratings: TextInput,
    movies: TextInput,
    output: str,
    options: FileOptions = FileOptions(),
) -> JobResult:
    """Write ``genres,gender,mean`` lines, sorted by the full genres string and then gender."""
    run = JobRun(spark, options, output)
    inputs = run.read(
        Input("ratings", ratings, formats.RATINGS_DAT, read_once=True),
        Input("users", users, formats.USERS_DAT),
        Input("movies", movies, formats.MOVIES_DAT),
    )
    means = summaries.genres_gender_means(*(parsed.rows for parsed in inputs))
    return run.finish(_write_means(means, "genres", output, options))
