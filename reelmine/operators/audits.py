"""Data quality checks to run before the jobs: how much input is usable and what joins will drop."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.ratings import IS_COMPLETE, PAIR_KEY
from reelmine.plans.joins import lookup_join, union_all
from reelmine.sources.formats import LineFormat
from reelmine.sources.lines import classify_lines


def audit_lines(inputs: Mapping[str, tuple[DataFrame, LineFormat]]) -> DataFrame:
    """Count the well-formed, empty, header and malformed lines of each named file."""
    statuses = union_all(
        classify_lines(lines, line_format).select(
            F.lit(name).alias("file_name"), "status"
        )
        for name, (lines, line_format) in inputs.items()
    )
    return statuses.groupBy("file_name").agg(
        F.expr("count(*) AS n_lines"),
        F.expr("count_if(status = 'ok') AS n_well_formed"),
        F.expr("count_if(status = 'empty') AS n_empty"),
        F.expr("count_if(status = 'header') AS n_header"),
        F.expr("count_if(status = 'malformed') AS n_malformed"),
    )


def audit_ratings(
    rating_log: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return a single row of reconciliation counts for a rating log.

    Each row is a duplicate delivery, incomplete, the latest rating of its user-movie pair, or
    superseded; these four counts sum to ``n_rows``. Two more count complete ratings whose user or
    movie is missing from the dimension tables. Ids must be unique in ``users`` and ``movies``.
    """
    ratings = (
        rating_log.selectExpr("rating_id", *PAIR_KEY, f"{IS_COMPLETE} AS complete")
        .groupBy("rating_id", *PAIR_KEY, "complete")
        .agg(F.expr("count(*) AS deliveries"))
    )
    pairs = ratings.groupBy(*PAIR_KEY, "complete").agg(
        F.expr("sum(deliveries) AS deliveries"), F.expr("count(*) AS ratings")
    )
    pairs = lookup_join(
        pairs, users.selectExpr("user_id", "true AS user_listed"), "user_id", "left"
    )
    pairs = lookup_join(
        pairs, movies.selectExpr("movie_id", "true AS movie_listed"), "movie_id", "left"
    )
    metric_exprs = {
        "n_rows": "deliveries",
        "n_redelivered": "deliveries - ratings",
        "n_incomplete": "if(complete, 0, ratings)",
        "n_pairs": "if(complete, 1, 0)",
        "n_superseded": "if(complete, ratings - 1, 0)",
        "n_unlisted_user": "if(complete AND user_listed IS NULL, ratings, 0)",
        "n_unlisted_movie": "if(complete AND movie_listed IS NULL, ratings, 0)",
    }
    return pairs.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metric_exprs.items())
    )


def with_key_count(df: DataFrame, key: str) -> DataFrame:
    """Add ``n_listings``, the row count per ``key``, to detect duplicates that would fan out a join."""
    return lookup_join(df, df.groupBy(key).agg(F.expr("count(*) AS n_listings")), key)
