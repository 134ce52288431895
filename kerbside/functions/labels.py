"""Locale-independent number formatting for reports and charts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    format_string,
    lit,
    regexp_replace,
    replace,
    rint,
    rpad,
    substring_index,
    when,
)

from kerbside.functions.numbers import is_finite

# Doubles this large are all integers, and the JVM does not always print their shortest form.
_LARGE_VALUE_THRESHOLD = 2.0**53


def _format_large_number(value: Column, pattern: str) -> Column:
    """Format a value using its shortest round-trip digits, right-padded with zeros."""
    magnitude = F.abs(value)
    candidates = (
        format_string(f"%.{precision}e", magnitude) for precision in (14, 15, 16)
    )
    shortest = coalesce(
        *(when(s.try_cast("double") == magnitude, s) for s in candidates)
    )
    mantissa, exponent = (substring_index(shortest, "e", side) for side in (1, -1))
    digits = rpad(replace(mantissa, lit(".")), exponent.try_cast("int") + 1, "0")
    if "," in pattern:
        digits = regexp_replace(digits, r"\B(?=(\d{3})+$)", ",")
    decimal_suffix = "".join(pattern.partition(".")[1:])
    return concat(when(value < 0, "-").otherwise(""), digits, lit(decimal_suffix))


def _format_number(value: Column, pattern: str, any_size: bool = False) -> Column:
    """Format a number using ``pattern``.

    ``any_size`` also corrects the trailing digits of very large values, but makes query planning
    much slower.
    """
    # Adding zero turns -0.0 into 0.0, which would otherwise be shown with a minus sign.
    formatted = call_function("format_number", value + 0.0, lit(pattern))
    if not any_size:
        return formatted
    is_large = (F.abs(value) >= _LARGE_VALUE_THRESHOLD) & is_finite(value)
    return when(is_large, _format_large_number(value, pattern)).otherwise(formatted)


def total_label(value: Column, any_size: bool = False) -> Column:
    """Format a total with thousands separators and two decimal places, e.g. ``1,234.50``."""
    return _format_number(value, "#,##0.00", any_size)


def format_decimal(value: Column) -> Column:
    """Format a table value with two decimal places, e.g. ``1234.50``."""
    return _format_number(value, "0.00")


def cell_label(value: Column, any_size: bool = False) -> Column:
    """Format a heat map cell as an integer without separators, rounding half to even."""
    return _format_number(rint(value), "0", any_size)


def share_label(value: Column) -> Column:
    """Format a percentage with one decimal place, e.g. ``7.0%``."""
    return concat(_format_number(value, "0.0"), lit("%"))
