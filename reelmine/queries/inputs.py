"""Input views shared by the queries, each with its equivalent DuckDB SQL definition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmine.operators.ratings import (
    Holdout,
    current_ratings,
    distinct_pairs,
    holdout_from_log,
)
from reelmine.plans.scratch import new_scratch_path
from reelmine.sources.tables import read_file_lines, read_table


def resolve_output_path(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new scratch path."""
    return output or new_scratch_path(spark, "output")


def read_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the distinct (user, movie) pairs from the ratings table."""
    return distinct_pairs(read_table(spark, sf_dir, "ratings"))


PAIRS_CTE = """pairs AS (
    SELECT DISTINCT user_id, movie_id FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)"""


def read_current_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the latest non-null rating for each (user, movie) pair."""
    return current_ratings(read_table(spark, sf_dir, "ratings"))


CURRENT_RATINGS_CTE = """latest AS (
    SELECT user_id, movie_id, arg_max(rating, rating_id) AS rating FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY ALL)"""


def read_prediction_files(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    """Read the lines of ratings.csv and testing.csv."""
    return [
        read_file_lines(spark, sf_dir, name) for name in ("ratings.csv", "testing.csv")
    ]


def read_holdout(spark: SparkSession, sf_dir: str) -> Holdout:
    """Read the current ratings with the ``test_pairs`` held out."""
    rating_log, test_pairs = (
        read_table(spark, sf_dir, name) for name in ("ratings", "test_pairs")
    )
    return holdout_from_log(rating_log, test_pairs)


def _split_ctes(test_pairs: str) -> str:
    return f"""tests AS (
        SELECT DISTINCT user_id, movie_id, rating AS actual
        FROM {test_pairs} LEFT JOIN latest USING (user_id, movie_id)
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
    train AS (SELECT * FROM latest ANTI JOIN tests USING (user_id, movie_id))"""


HOLDOUT_CTES = f"{CURRENT_RATINGS_CTE}, {_split_ctes('test_pairs')}"

_ID_PATTERN = " *[0-9]{1,18} *"
_NUMBER_PATTERN = " *-?[0-9]{1,9}([.][0-9]+)? *"

#: SQL predicates that check whether a ``line`` is well-formed, keyed by file type.
WELL_FORMED_PREDICATES = {
    "ratings.dat": f"regexp_full_match(line, '{_ID_PATTERN}::{_ID_PATTERN}::{_NUMBER_PATTERN}(::.*)?')",
    "pairs.dat": f"regexp_full_match(line, '{_ID_PATTERN}::{_ID_PATTERN}(::.*)?')",
    "users.dat": f"regexp_matches(line, '^{_ID_PATTERN}::') AND split_part(line, '::', 2) != ''",
    "movies.dat": f"regexp_matches(line, '^{_ID_PATTERN}::') AND split_part(line, '::', 3) != ''",
    "ratings.csv": f"regexp_full_match(line, '{_ID_PATTERN},{_ID_PATTERN},{_NUMBER_PATTERN}(,.*)?')",
    "pairs.csv": f"regexp_full_match(line, '{_ID_PATTERN},{_ID_PATTERN}(,.*)?')",
    "points": f"regexp_full_match(line, '({_NUMBER_PATTERN},){{4}}[^,]+')",
}


def _parsed_cte(name: str, lines: str, kind: str, separator: str, **fields: str) -> str:
    select_list = ", ".join(
        f"split_part(line, '{separator}', {position})::{sql_type} AS {field}"
        for position, (field, sql_type) in enumerate(fields.items(), 1)
    )
    return f"""{name} AS MATERIALIZED (
        SELECT line_id, {select_list} FROM (FROM {lines}) WHERE {WELL_FORMED_PREDICATES[kind]})"""


_PAIR_FIELDS = {"user_id": "BIGINT", "movie_id": "BIGINT"}
_RATINGS_DAT = "dat_lines WHERE file_name = 'ratings.dat'"
_USERS_DAT = "dat_lines WHERE file_name = 'users.dat'"
_MOVIES_DAT = "dat_lines WHERE file_name = 'movies.dat'"
_RATINGS_CSV = "csv_lines WHERE file_name = 'ratings.csv'"
_TESTING_CSV = "csv_lines WHERE file_name = 'testing.csv'"

DAT_RATINGS_CTE = _parsed_cte(
    "dat_ratings", _RATINGS_DAT, "ratings.dat", "::", **_PAIR_FIELDS, rating="DOUBLE"
)
DAT_PAIRS_CTE = _parsed_cte(
    "dat_pairs", _RATINGS_DAT, "pairs.dat", "::", **_PAIR_FIELDS
)
DAT_USERS_CTE = _parsed_cte(
    "dat_users", _USERS_DAT, "users.dat", "::", user_id="BIGINT", gender="TEXT"
)
DAT_MOVIES_CTE = _parsed_cte(
    "dat_movies",
    _MOVIES_DAT,
    "movies.dat",
    "::",
    movie_id="BIGINT",
    title="TEXT",
    genres="TEXT",
)
CSV_RATINGS_CTE = _parsed_cte(
    "csv_ratings", _RATINGS_CSV, "ratings.csv", ",", **_PAIR_FIELDS, rating="DOUBLE"
)
CSV_PAIRS_CTE = _parsed_cte("csv_pairs", _RATINGS_CSV, "pairs.csv", ",", **_PAIR_FIELDS)
CSV_TESTS_CTE = _parsed_cte("csv_tests", _TESTING_CSV, "pairs.csv", ",", **_PAIR_FIELDS)
BASKET_PAIRS_CTE = _parsed_cte(
    "basket_pairs", "basket_lines", "pairs.csv", ",", **_PAIR_FIELDS
)
POINTS_CTE = _parsed_cte(
    "points",
    "point_lines",
    "points",
    ",",
    **{f"x{i}": "DOUBLE" for i in range(1, 5)},
    label="TEXT",
)

CSV_HOLDOUT_CTES = f"""{CSV_RATINGS_CTE}, {CSV_TESTS_CTE},
    latest AS (
        SELECT user_id, movie_id, arg_max(rating, line_id) AS rating FROM csv_ratings GROUP BY ALL),
    {_split_ctes("csv_tests")}"""
