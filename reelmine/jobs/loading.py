"""Jobs that load raw files into typed Parquet tables.

Each job writes its tables under ``output``. Malformed lines are written unchanged, with their line
numbers, to ``<output>/quarantine/<table>``. In strict mode, a malformed line fails the job before
anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmine.jobs.common import FileOptions, Input, JobResult, JobRun, TextInput
from reelmine.operators.audits import with_key_count
from reelmine.plans.scratch import write_and_reload
from reelmine.sources import formats
from reelmine.sources.lines import ParsedFile, to_points


def _write_table(
    parsed: ParsedFile, df: DataFrame, output: str, table_name: str
) -> DataFrame:
    parsed.malformed.write.parquet(f"{output}/quarantine/{table_name}")
    return write_and_reload(df, f"{output}/{table_name}")


def load_ratings(
    spark: SparkSession,
    ratings: TextInput,
    output: str,
    options: FileOptions = FileOptions(),
) -> JobResult:
    """Load ``user::movie::rating`` lines. The result lists every line with its parse status."""
    run = JobRun(spark, options, output)
    [parsed] = run.read(Input("ratings", ratings, formats.RATINGS_DAT, numbered=True))
    _write_table(parsed, parsed.rows, output, "ratings")
    return run.finish(parsed.lines.drop("line"))


def load_users(
    spark: SparkSession,
    users: TextInput,
    output: str,
    options: FileOptions = FileOptions(),
) -> JobResult:
    """Load ``user::gender`` lines, adding the number of occurrences of each user id."""
    run = JobRun(spark, options, output)
    [parsed] = run.read(Input("users", users, formats.USERS_DAT, numbered=True))
    return run.finish(
        _write_table(parsed, with_key_count(parsed.rows, "user_id"), output, "users")
    )


def load_movies(
    spark: SparkSession,
    movies: TextInput,
    output: str,
    options: FileOptions = FileOptions(),
) -> JobResult:
    """Load ``movie::title::genres`` lines, preserving the title and genres verbatim."""
    run = JobRun(spark, options, output)
    [parsed] = run.read(Input("movies", movies, formats.MOVIES_DAT, numbered=True))
    return run.finish(_write_table(parsed, parsed.rows, output, "movies"))


def load_ratings_and_tests(
    spark: SparkSession,
    ratings: TextInput,
    tests: TextInput,
    output: str,
    options: FileOptions = FileOptions(),
) -> JobResult:
    """Load ``user,movie,rating`` and ``user,movie`` lines, dropping header lines at any position.

    The result is the union of both tables; test pairs have a null rating.
    """
    run = JobRun(spark, options, output)
    parsed_ratings, parsed_tests = run.read(
        Input("ratings", ratings, formats.RATINGS_CSV, numbered=True),
        Input("tests", tests, formats.PAIRS_CSV, numbered=True),
    )
    ratings_df = _write_table(parsed_ratings, parsed_ratings.rows, output, "ratings")
    tests_df = _write_table(parsed_tests, parsed_tests.rows, output, "test_pairs")
    return run.finish(ratings_df.unionByName(tests_df, allowMissingColumns=True))


def load_points(
    spark: SparkSession,
    points: TextInput,
    output: str,
    dimensions: int = 4,
    options: FileOptions = FileOptions(),
) -> JobResult:
    """Load labelled points as ``point_id, features, label``, using the line number as the id."""
    run = JobRun(spark, options, output)
    [parsed] = run.read(
        Input("points", points, formats.points_format(dimensions), numbered=True)
    )
    return run.finish(_write_table(parsed, to_points(parsed.rows), output, "points"))
