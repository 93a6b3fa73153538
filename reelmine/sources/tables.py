"""Parquet source tables for the queries, each stored as ``<name>.parquet`` in a shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "ratings": "rating_id long, user_id long, movie_id long, rating double, rated_at timestamp",
    "viewers": "user_id long, gender string, age_band int, occupation int, postcode string",
    "movies": "movie_id long, title string, genres string",
    "test_pairs": "user_id long, movie_id long",
    "bundles": "bundle_id long, movie_id long",
    "specimens": "point_id long, plot_id long, features array<double>, label string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "dat_lines": "line_id long, file_name string, line string",
    "csv_lines": "line_id long, file_name string, line string",
    "basket_lines": "line_id long, line string",
    "point_lines": "line_id long, line string",
}

#: Maps each raw input file to its landing table, which has one row per line.
LINE_TABLES = {
    "ratings.dat": "dat_lines",
    "users.dat": "dat_lines",
    "movies.dat": "dat_lines",
    "ratings.csv": "csv_lines",
    "testing.csv": "csv_lines",
    "basket_lines": "basket_lines",
    "point_lines": "point_lines",
}


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_file_lines(spark: SparkSession, folder: str, file_name: str) -> DataFrame:
    """Read a raw file from its landing table as ``line_id, line``, matching ``read_lines``."""
    lines = read_table(spark, folder, LINE_TABLES[file_name])
    if "file_name" in lines.columns:
        lines = lines.where(F.col("file_name") == file_name)
    return lines.select("line_id", "line")
