"""Arithmetic on arrays of doubles, where null represents a missing value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    get,
    lit,
    size,
    sort_array,
    zip_with,
)


def array_count_non_null(array: Column | str) -> Column:
    return size(array_compact(array))


def array_sum_non_null(array: Column | str) -> Column:
    return aggregate(array, lit(0.0), lambda acc, x: coalesce(acc + x, acc))


def array_median_non_null(array: Column | str) -> Column:
    """Return the median of the non-null values, using the lower median for an even count."""
    return get(
        sort_array(array, asc=False), (array_count_non_null(array) / 2).cast("int")
    )


def subtract_arrays(left: Column | str, right: Column | str) -> Column:
    """Subtract element-wise, returning null where either element is null."""
    return zip_with(left, right, lambda a, b: a - b)
