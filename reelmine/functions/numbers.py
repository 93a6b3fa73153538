"""Column expressions for rounding and formatting doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Decimal places used to compare scores and distances, so summation order does not affect ties.
DECIMALS = 9
#: Scores that differ by more than this cannot be equal after rounding.
TIE_MARGIN = 2 * 10.0**-DECIMALS
#: Scaling by this moves an exact half just past the midpoint, so that it rounds away from zero.
HALF_UP_FACTOR = 1 + 2.0**-51
#: Sums of half-star ratings are exact. For other ratings, a variance this small relative to the
#: sums is floating-point error.
VARIANCE_TOLERANCE = 1e-13


def round_half_up(expression: str, decimals: int = DECIMALS) -> Column:
    """Round half away from zero, avoiding the per-row decimal allocation of ``round``."""
    scale = 10.0**decimals
    return F.expr(
        f"rint(({expression}) * {scale * HALF_UP_FACTOR!r}D) / {scale!r}D + 0D"
    )


def format_plain_decimal(column: str) -> Column:
    """Format a double at full precision without an exponent, such as ``12345678.9`` or ``5.0``."""
    return F.expr(
        f"""CASE WHEN abs({column}) BETWEEN 1E7 AND 9E17 OR abs({column}) BETWEEN 1E-19 AND 1E-3
            THEN regexp_replace(string(CAST({column} AS DECIMAL(38, 20))), '(?<=[0-9])0+$', '')
            ELSE string({column}) END"""
    )
