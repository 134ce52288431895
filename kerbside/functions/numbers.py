"""Validation, parsing, rounding and summation of measured values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    expr,
    lit,
    log,
    trim,
    try_divide,
    try_sum,
    when,
)

from kerbside.functions.names import quoted

# Possessive quantifiers prevent backtracking, keeping match time linear in the cell length.
_NUMBER = (
    r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity)\z"
)


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < math.inf


def is_positive(value: Column) -> Column:
    """Check that a value is finite and greater than zero."""
    return (value > 0) & (value < math.inf)


def is_non_negative(value: Column) -> Column:
    """Check that a value is a valid emission amount: finite and non-negative."""
    return (value >= 0) & (value < math.inf)


def finite_log(value: Column) -> Column:
    """Return the natural logarithm if it is finite, otherwise null."""
    return when(is_positive(value), log(value))


def parse_number(text: Column | str) -> Column:
    """Parse an ASCII decimal, ``NaN`` or ``[-]Infinity`` as a double; null for any other text.

    Spark's built-in cast is too lenient for manually entered cells: it parses ``3d`` as 3.
    """
    trimmed = trim(text)
    return when(trimmed.rlike(_NUMBER), trimmed.try_cast("double"))


def round_half_up(value: Column | str, scale: int | None = 2) -> Column:
    """Round the decimal form of a double, ties away from zero. ``scale=None`` disables rounding."""
    column = col(value) if isinstance(value, str) else value
    return column if scale is None else F.round(column, scale)


def sum_rounded(column: str) -> Column:
    """Sum a column of two-decimal values as decimals to avoid accumulating floating-point error.

    Groups with a value that cannot be cast to decimal, such as infinity, are summed as doubles.
    """
    decimal_col = col(column).try_cast("decimal(38,2)")
    all_castable = count(decimal_col) == count(column)
    return coalesce(
        when(all_castable, try_sum(decimal_col).cast("double")), F.sum(column)
    )


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return 100 * try_divide(part, total)


def row_total(columns: Sequence[str]) -> Column:
    """Sum columns row-wise. Like SQL ``sum``, skip nulls and return null if all values are null."""
    names = [quoted(column) for column in columns]
    sum_expr = " + ".join(f"coalesce({name}, 0D)" for name in names)
    return expr(
        f"CASE WHEN coalesce({', '.join(names)}) IS NOT NULL THEN {sum_expr} END"
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact for counts beyond double precision."""
    return call_function("div", dividend, lit(divisor))
