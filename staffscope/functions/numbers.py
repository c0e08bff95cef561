"""Lenient numeric parsing: invalid values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffscope.functions.text import extract_trimmed_match

_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_LONG = r"[+-]?[0-9]{1,18}"

# Fast path: common formats that can be cast directly.
_PLAIN_DECIMAL = r"\A-?[0-9]{1,99}+(?:\.[0-9]++)?+\z"
_PLAIN_INTEGER = r"\A[0-9]{1,9}\z"

# Ordered from narrowest to widest. A column's inferred type is the widest type among its values.
CELL_TYPES = ("empty", "bigint", "double", "string")


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinite values, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def _parse_decimal(col: Column) -> Column:
    return extract_trimmed_match(col, _DECIMAL).try_cast("double")


def to_number(col: Column) -> Column:
    """Parse a string as a finite double. Unlike a cast, this returns null for "12d", "NaN" and "inf"."""
    return F.when(col.rlike(_PLAIN_DECIMAL), col.try_cast("double")).otherwise(
        finite_or_null(_parse_decimal(col))
    )


def to_number_or_zero(col: Column) -> Column:
    """Parse a string as a double, defaulting to 0 for blank or invalid values."""
    return F.coalesce(to_number(col), F.lit(0.0))


def to_exact_int(number: Column) -> Column:
    """Cast to a 32-bit integer, returning null if the value is fractional or out of range."""
    return F.when(number == F.rint(number), number.try_cast("int"))


def to_period(col: Column) -> Column:
    """Parse a string as an integer period: "2020.0" becomes 2020, while "2020.5" and "2019/2020" become null."""
    return F.when(col.rlike(_PLAIN_INTEGER), col.try_cast("int")).otherwise(
        to_exact_int(_parse_decimal(col))
    )


def round_estimate(number: Column, digits: int = 2) -> Column:
    """Round to `digits` decimal places using half-even rounding, so that sums of estimates aren't biased upward."""
    return F.bround(number, digits)


def ratio(numerator: Column, divisor: Column) -> Column:
    """Divide `numerator` by `divisor`, returning null unless the divisor is positive."""
    return F.when(divisor > 0, numerator / divisor)


def cell_type_rank(col: Column) -> Column:
    """Return the index in `CELL_TYPES` of the narrowest type that can represent a string value."""
    return (
        F.when(col.isNull(), CELL_TYPES.index("empty"))
        .when(extract_trimmed_match(col, _LONG).isNotNull(), CELL_TYPES.index("bigint"))
        .when(to_number(col).isNotNull(), CELL_TYPES.index("double"))
        .otherwise(CELL_TYPES.index("string"))
    )
