"""Column expressions for id arrays and feature vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_id_list(ids: str, separator: str = ",") -> Column:
    """Format an array of ids as a delimited string in ascending numeric order."""
    return F.array_join(F.expr(f"CAST(sort_array({ids}) AS ARRAY<STRING>)"), separator)


def is_finite(value: str) -> Column:
    """Check that a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.expr(f"abs({value}) < double('Infinity')")


def is_complete_vector(vector: str, dimensions: int) -> Column:
    """Check that an array contains exactly ``dimensions`` numbers, all finite."""
    condition = F.expr(f"size({vector}) = {dimensions}")
    for axis in range(dimensions):
        condition &= is_finite(f"get({vector}, {axis})")
    return condition


def euclidean_distance(left: str, right: str, dimensions: int) -> Column:
    """Compute the Euclidean distance between two vectors, unrolled so that it supports codegen."""
    diffs = (f"({left}[{axis}] - {right}[{axis}])" for axis in range(dimensions))
    return F.expr("sqrt(" + " + ".join(f"{diff} * {diff}" for diff in diffs) + ")")


def dot_product(left: str, right: str, dimensions: int) -> Column:
    """Compute the dot product of two vectors in double precision."""
    terms = (
        f"double({left}[{axis}]) * double({right}[{axis}])"
        for axis in range(dimensions)
    )
    return F.expr(" + ".join(terms))
