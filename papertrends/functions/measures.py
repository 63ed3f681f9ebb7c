"""Exact arithmetic for counts and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact(count_col: str) -> Column:
    """Cast a count to decimal so that multiplying counts doesn't overflow or lose precision."""
    return F.col(count_col).cast("decimal(19, 0)")


def percentage(count_col: str, total_col: str) -> Column:
    """Compute 100 * count / total, rounded half up to five decimal places.

    Rounding uses integer arithmetic, so 1 out of 256 gives 0.39063 on every platform.
    """
    scaled = f"(20000000 * CAST({count_col} AS decimal(19, 0)) + {total_col}) div (2 * {total_col})"
    return F.expr(f"({scaled}) / 100000D")
