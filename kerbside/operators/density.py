"""Gaussian kernel density estimation (KDE) for violin plots."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from kerbside.functions.numbers import is_positive
from kerbside.operators.cleaning import drop_missing
from kerbside.operators.joins import join_null_safe, join_broadcast_or_salted
from kerbside.operators.statistics import describe_groups
from kerbside.workspace import materialize

GRID_POINTS = 100

# The grid extends this many bandwidths beyond the minimum and maximum values.
GRID_MARGIN = 2.0

# Kernel cutoff radius in bandwidths. At this distance the kernel is below 1e-31 of its peak.
KERNEL_REACH = 12.0


def _build_grids(
    moments: DataFrame, keys: Sequence[str], points: int, margin: float
) -> DataFrame:
    """Compute the bandwidth (Scott's rule) and grid start and step for each non-constant group."""
    bandwidth = col("std") * F.pow("count", -0.2)
    start = col("min") - margin * bandwidth
    end = col("max") + margin * bandwidth
    return moments.filter("min < max").select(
        *keys,
        col("count").alias("_n"),
        bandwidth.alias("_bandwidth"),
        start.alias("_start"),
        ((end - start) / (points - 1)).alias("_step"),
    )


def _grid_x() -> Column:
    return col("_start") + col("grid_index") * col("_step")


def kernel_density(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "emissions",
    points: int = GRID_POINTS,
    margin: float = GRID_MARGIN,
    bins_per_bandwidth: int | None = None,
    moments: DataFrame | None = None,
) -> DataFrame:
    """Estimate each group's ``density`` at ``points`` evenly spaced positions ``x``.

    Grid points are numbered by ``grid_index``. A value contributes only to the points within its
    kernel's cutoff radius, which covers fewer points as the group grows. With
    ``bins_per_bandwidth``, values are binned first and one kernel is evaluated at each bin's mean;
    32 keeps the error well under 1%.

    Groups with fewer than two distinct values produce no rows, and groups with an infinite value
    produce NaN. Passing ``moments`` from ``describe_groups(..., extremes=True)`` saves one of the
    two scans.
    """
    values = drop_missing(df.select(*keys, value), value)
    moments = (
        describe_groups(values, keys, value, extremes=True)
        if moments is None
        else moments
    )
    grid_params = materialize(_build_grids(moments, keys, points, margin))
    centre, bandwidth, start, step = map(col, (value, "_bandwidth", "_start", "_step"))
    is_valid_grid = is_positive(bandwidth) & is_positive(step)

    kernels = join_broadcast_or_salted(
        values, grid_params.filter(is_valid_grid), keys
    ).withColumn("_weight", lit(1))
    if bins_per_bandwidth:
        bin_index = floor((centre - start) / bandwidth * bins_per_bandwidth)
        kernels = kernels.groupBy(*keys, bin_index.alias("_bin")).agg(
            avg(value).alias(value),
            count("*").alias("_weight"),
            *(F.first(name).alias(name) for name in ("_bandwidth", "_start", "_step")),
        )

    first = greatest(ceil((centre - start - KERNEL_REACH * bandwidth) / step), lit(0))
    last = least(
        floor((centre - start + KERNEL_REACH * bandwidth) / step), lit(points - 1)
    )
    grid_indices = when(first <= last, sequence(first.cast("int"), last.cast("int")))
    distance = (_grid_x() - centre) / bandwidth
    kernel_sums = (
        kernels.withColumn("grid_index", explode(grid_indices))
        .groupBy(*keys, "grid_index")
        .agg(F.sum(col("_weight") * exp(-0.5 * distance * distance)).alias("_height"))
    )

    grid = grid_params.withColumn(
        "grid_index", explode(sequence(lit(0), lit(points - 1)))
    )
    density = coalesce("_height", lit(0.0)) / (
        col("_n") * bandwidth * math.sqrt(math.tau)
    )
    return join_null_safe(grid, kernel_sums, [*keys, "grid_index"], "left").select(
        *keys,
        "grid_index",
        _grid_x().alias("x"),
        when(is_valid_grid, density).otherwise(math.nan).alias("density"),
    )
