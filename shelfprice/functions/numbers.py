"""Helpers for parsing, comparing and rounding numeric columns.

Spark sorts NaN above every number and, in ANSI mode, fails on an invalid cast. Retail feeds contain
both NaN and malformed values, so these helpers convert them to null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    rint,
    signum,
    when,
)
from pyspark.sql.types import StringType

# Spark's cast alone would also accept "7d", "Infinity" and hexadecimal.
_DECIMAL_PATTERN = r"^\s*+[+-]?+[\d.]++(?:[eE][+-]?\d++)?+\s*+$"

# At or above this magnitude, amount * 100 has no fractional part in double precision.
_LARGEST_ROUNDED_AMOUNT = 2.0**52 / 100


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null in a numeric column."""
    return expr(f"nanvl({col_name}, NULL)")


def is_positive(col_name: str) -> Column:
    """Check that a column is positive and not NaN, allowing Parquet predicate pushdown."""
    return expr(f"{col_name} > 0 AND NOT isnan({col_name})")


def parse_double(df: DataFrame, col_name: str, default: float | None = None) -> Column:
    """Cast a column of any type to double, using ``default`` where it is missing or invalid.

    A string is valid if it is a decimal number with optional sign, exponent and whitespace padding.
    """
    dtype = next(
        (field.dataType for field in df.schema if field.name.lower() == col_name), None
    )
    if dtype is None:
        sql_expr = "CAST(NULL AS DOUBLE)"
    elif isinstance(dtype, StringType):
        sql_expr = f"if({col_name} RLIKE r'{_DECIMAL_PATTERN}', try_cast({col_name} AS DOUBLE), NULL)"
    else:
        sql_expr = f"nanvl(CAST({col_name} AS DOUBLE), NULL)"
    return expr(
        sql_expr if default is None else f"coalesce({sql_expr}, {float(default)}D)"
    )


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def or_false(condition: Column | str) -> Column:
    """Replace null with false."""
    return coalesce(condition, lit(False))


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Replace near-zero values with exactly 0, so floating-point noise has no sign."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def clip(value: Column | str, lower: Column | str, upper: Column | str) -> Column:
    """Clamp a value to the range ``[lower, upper]``."""
    return least(greatest(value, lower), upper)


def round_score(score: Column) -> Column:
    """Round a score to two decimals: scale by 100, round half to even and scale back."""
    return rint(score * 100) / 100


def round_money(amount: Column) -> Column:
    """Round an amount to two decimals using its exact binary value, like Python's ``round``.

    46.625 is an exact tie and rounds to the even 46.62, while 11.425 is stored just above a tie and
    rounds to 11.43. Multiplying by 100 only affects the result when the product is a tie. In that
    case, splitting the amount into two parts with exact products recovers the rounding error.
    """
    cents = amount * 100
    high_part = amount.cast("float").cast("double")
    rounding_error = (high_part * 100 - cents) + (amount - high_part) * 100
    is_tie = F.abs(cents - rint(cents)) == 0.5
    rounded_cents = rint(
        when(is_tie, cents + signum(rounding_error) * 0.5).otherwise(cents)
    )
    return when(F.abs(amount) >= _LARGEST_ROUNDED_AMOUNT, amount).otherwise(
        rounded_cents / 100
    )


def _floor(value: Column) -> Column:
    """Return the floor as a double to avoid overflowing a long."""
    return when(F.abs(value) < 2.0**52, floor(value).cast("double")).otherwise(value)


def floor_cents(cents: Column) -> Column:
    """Round down to whole cents, with a 1e-6 cent tolerance for floating-point error."""
    return _floor(cents + 0.000001)


def nearest_cents(amount: Column) -> Column:
    """Convert an amount to whole cents, rounding half up with a floating-point tolerance."""
    return _floor(100 * amount + 0.500001)


def magnitude_bucket(value: Column | str, finer: int = 1) -> Column:
    """Return a non-decreasing, log-scale bucket ID that changes about every 3%.

    The buckets split sorted values into ranges for separate tasks. All doubles map to fewer than
    50,000 buckets, so the state kept across buckets is bounded. ``finer`` splits each bucket into
    that many sub-buckets.
    """
    return rint(signum(value) * log1p(F.abs(value) * 100.0) * (32 * finer))


def safe_log1p(value: Column | str) -> Column:
    """Compute ``ln(1 + x)`` for long-tailed counts and amounts, or 0 if null or negative."""
    return log1p(greatest(value, lit(0.0)))
