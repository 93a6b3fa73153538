"""Queries that load and audit the input data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmine.jobs import loading
from reelmine.operators.audits import audit_lines, audit_ratings
from reelmine.queries import inputs
from reelmine.queries.inputs import WELL_FORMED_PREDICATES, resolve_output_path
from reelmine.sources import formats
from reelmine.sources.tables import read_file_lines, read_table


def load_ratings_dat(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Load ratings.dat into a typed table and classify every line as ok, empty or malformed."""
    lines_df = read_file_lines(spark, sf_dir, "ratings.dat")
    return loading.load_ratings(
        spark, lines_df, resolve_output_path(spark, output)
    ).table


LOAD_RATINGS_DAT_SQL = f"""
WITH {inputs.DAT_RATINGS_CTE}
SELECT line_id,
    CASE WHEN user_id IS NOT NULL THEN 'ok' WHEN line = '' THEN 'empty' ELSE 'malformed' END status,
    user_id, movie_id, rating
FROM dat_lines LEFT JOIN dat_ratings USING (line_id) WHERE file_name = 'ratings.dat'"""


def load_users_dat(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Load users.dat into a typed table, with a row count per user to identify duplicates."""
    lines_df = read_file_lines(spark, sf_dir, "users.dat")
    return loading.load_users(spark, lines_df, resolve_output_path(spark, output)).table


LOAD_USERS_DAT_SQL = f"""
WITH {inputs.DAT_USERS_CTE}
SELECT *, count(*) OVER (PARTITION BY user_id) AS n_listings FROM dat_users"""


def load_movies_dat(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Load movies.dat into a typed table, preserving titles and genres verbatim."""
    lines_df = read_file_lines(spark, sf_dir, "movies.dat")
    return loading.load_movies(
        spark, lines_df, resolve_output_path(spark, output)
    ).table


LOAD_MOVIES_DAT_SQL = f"WITH {inputs.DAT_MOVIES_CTE} SELECT * FROM dat_movies"


def load_ratings_and_tests_csv(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Load ratings.csv and testing.csv into two typed tables, skipping header rows."""
    line_dfs = (
        read_file_lines(spark, sf_dir, name) for name in ("ratings.csv", "testing.csv")
    )
    loaded_df = loading.load_ratings_and_tests(
        spark, *line_dfs, resolve_output_path(spark, output)
    ).table
    file_name_expr = "if(rating IS NULL, 'testing.csv', 'ratings.csv') AS file_name"
    return loaded_df.selectExpr(
        "line_id", file_name_expr, "user_id", "movie_id", "rating"
    )


LOAD_RATINGS_AND_TESTS_CSV_SQL = f"""
WITH {inputs.CSV_RATINGS_CTE}, {inputs.CSV_TESTS_CTE}
SELECT line_id, 'ratings.csv' AS file_name, user_id, movie_id, rating FROM csv_ratings
UNION ALL SELECT line_id, 'testing.csv', user_id, movie_id, NULL FROM csv_tests"""


def load_labelled_points(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Load lines of four features and a label into a typed table of points."""
    lines_df = read_file_lines(spark, sf_dir, "point_lines")
    points_df = loading.load_points(
        spark, lines_df, resolve_output_path(spark, output)
    ).table
    feature_exprs = (f"features[{axis}] AS x{axis + 1}" for axis in range(4))
    return points_df.selectExpr("point_id AS line_id", *feature_exprs, "label")


LOAD_LABELLED_POINTS_SQL = f"WITH {inputs.POINTS_CTE} SELECT * FROM points"


def input_lines_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the well-formed, empty, header and malformed lines in each raw file."""
    file_formats = {
        "ratings.dat": formats.RATINGS_DAT,
        "users.dat": formats.USERS_DAT,
        "movies.dat": formats.MOVIES_DAT,
        "ratings.csv": formats.RATINGS_CSV,
        "testing.csv": formats.PAIRS_CSV,
        "basket_lines": formats.BASKETS_CSV,
        "point_lines": formats.points_format(),
    }
    return audit_lines(
        {
            name: (read_file_lines(spark, sf_dir, name), fmt)
            for name, fmt in file_formats.items()
        }
    )


INPUT_LINES_AUDIT_SQL = f"""
WITH checked AS (
    SELECT file_name, line, CASE file_name
        WHEN 'ratings.dat' THEN {WELL_FORMED_PREDICATES["ratings.dat"]}
        WHEN 'users.dat' THEN {WELL_FORMED_PREDICATES["users.dat"]}
        WHEN 'movies.dat' THEN {WELL_FORMED_PREDICATES["movies.dat"]} END AS ok, false AS like_header
    FROM dat_lines
    UNION ALL SELECT file_name, line, CASE file_name
        WHEN 'ratings.csv' THEN {WELL_FORMED_PREDICATES["ratings.csv"]}
        WHEN 'testing.csv' THEN {WELL_FORMED_PREDICATES["pairs.csv"]} END,
        regexp_matches(line, '[uU][sS][eE][rR][iI][dD]')
    FROM csv_lines
    UNION ALL SELECT 'basket_lines', line, {WELL_FORMED_PREDICATES["pairs.csv"]}, false FROM basket_lines
    UNION ALL SELECT 'point_lines', line, {WELL_FORMED_PREDICATES["points"]}, false FROM point_lines)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (ok) AS n_well_formed,
    count(*) FILTER (line = '') AS n_empty, count(*) FILTER (like_header AND NOT ok) AS n_header,
    count(*) FILTER (NOT (ok OR line = '' OR like_header)) AS n_malformed
FROM checked WHERE ok IS NOT NULL GROUP BY file_name"""


def ratings_integrity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the rating log's row counts and count ratings with no matching user or movie."""
    return audit_ratings(
        *(read_table(spark, sf_dir, t) for t in ("ratings", "viewers", "movies"))
    )


RATINGS_INTEGRITY_AUDIT_SQL = """
WITH once AS (
    SELECT DISTINCT *, user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AS whole
    FROM ratings)
SELECT (SELECT count(*) FROM ratings) AS n_rows,
    (SELECT count(*) FROM ratings) - count(*) AS n_redelivered,
    count(*) FILTER (NOT whole) AS n_incomplete,
    count(DISTINCT (user_id, movie_id)) FILTER (whole) AS n_pairs,
    count(*) FILTER (whole) - n_pairs AS n_superseded,
    count(*) FILTER (whole AND user_id NOT IN (SELECT user_id FROM viewers)) AS n_unlisted_user,
    count(*) FILTER (whole AND movie_id NOT IN (SELECT movie_id FROM movies)) AS n_unlisted_movie
FROM once"""
