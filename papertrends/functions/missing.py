"""Null handling. A legacy loader stored missing strings as 'NaN', and those rows still exist."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LEGACY_NULL = "NaN"


def is_present(column: str) -> Column:
    """Check that a string is neither null nor 'NaN'. Empty strings count as present."""
    return F.expr(f"{column} IS NOT NULL AND {column} != '{LEGACY_NULL}'")


def is_non_empty(column: str) -> Column:
    """Check that a string is not null, 'NaN' or empty."""
    return F.expr(f"{column} IS NOT NULL AND {column} NOT IN ('', '{LEGACY_NULL}')")


def is_finite(column: str) -> Column:
    """Check that a number is not null, NaN or infinite."""
    return F.expr(f"{column} IS NOT NULL AND abs({column}) < double('Infinity')")


def legacy_nan_to_null(column: str) -> Column:
    """Replace the exact string 'NaN' with null."""
    return F.nullif(column, F.lit(LEGACY_NULL))


def length_or_zero(items: Column | str) -> Column:
    """Return the length of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(items), F.lit(0))
