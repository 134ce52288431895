"""Box plot statistics for groups of any size."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    greatest,
    least,
    percentile_approx,
    when,
)

from kerbside.functions.numbers import integer_divide
from kerbside.operators.cleaning import TRIM_QUANTILES, TrimBounds, drop_missing
from kerbside.operators.joins import join_broadcast_or_salted
from kerbside.operators.quantiles import (
    Quantile,
    group_order_statistics,
    trimmed_order_statistics,
)
from kerbside.workspace import materialize

QUARTILE_INDICES = {"q1": 1, "median": 2, "q3": 3}

# Tukey's fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5

# Callable that completes a deferred quartile computation whose input scans have already run.
QuartilesProvider = Callable[[], DataFrame]


def _adjacent_rank(quarters: int, above: bool, n: Column) -> Column:
    """Return the rank just below or above the zero-based position ``quarters / 4 * (n - 1)``."""
    return integer_divide((n - 1) * quarters + (3 if above else 0), 4) + 1


_QUARTILE_RANK_RULES = {
    f"{name}_{side}": partial(_adjacent_rank, quarters, side == "above")
    for name, quarters in QUARTILE_INDICES.items()
    for side in ("below", "above")
}


def _interpolate_quartiles(order_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    quartile_cols = []
    for name, quarters in QUARTILE_INDICES.items():
        below = col(f"{name}_below")
        above = col(f"{name}_above")
        weight = (col("n") - 1) * quarters % 4 / 4
        interpolated = below * (1 - weight) + above * weight
        quartile_cols.append(
            when(below == above, below).otherwise(interpolated).alias(name)
        )
    return order_stats.select(*keys, "n", *quartile_cols)


def compute_quartiles(
    df: DataFrame, keys: Sequence[str], value: str = "emissions"
) -> DataFrame:
    """Compute each group's size ``n`` and exact, interpolated ``q1``, ``median`` and ``q3``."""
    return _interpolate_quartiles(
        group_order_statistics(df, keys, value, _QUARTILE_RANK_RULES), keys
    )


def compute_bounds_and_quartiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "emissions",
    relative_error: float = 0.0,
) -> tuple[TrimBounds, QuartilesProvider]:
    """Return global trim bounds and a provider of the trimmed groups' quartiles, in two scans."""
    trim_quantiles = [
        Quantile(probability, relative_error) for probability in TRIM_QUANTILES
    ]
    brackets, get_order_stats = trimmed_order_statistics(
        df, keys, value, _QUARTILE_RANK_RULES, trim_quantiles
    )
    return TrimBounds.between(brackets), lambda: _interpolate_quartiles(
        get_order_stats(), keys
    )


def _with_box_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    iqr_multiplier: float,
    boxes: QuartilesProvider | None,
) -> DataFrame:
    """Add each row's group quartiles and its outlier ``side`` (null within the fences)."""
    valid_df = drop_missing(df, value)
    margin = iqr_multiplier * (col("q3") - col("q1"))
    side = when(col(value) < col("q1") - margin, "low").when(
        col(value) > col("q3") + margin, "high"
    )
    boxes = materialize(
        compute_quartiles(valid_df, keys, value) if boxes is None else boxes()
    )
    return join_broadcast_or_salted(valid_df, boxes, keys).withColumn("side", side)


def box_plot_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "emissions",
    iqr_multiplier: float = IQR_MULTIPLIER,
    boxes: QuartilesProvider | None = None,
) -> DataFrame:
    """Compute each group's row count (``facts``), exact quartiles, whiskers and ``n_outliers``.

    A whisker ends at the most extreme value within its fence, and never inside the box. Passing
    the provider from :func:`compute_bounds_and_quartiles` as ``boxes`` saves two of three scans.
    """
    inlier_value = when(col("side").isNull(), col(value))
    return (
        _with_box_stats(df.select(*keys, value), keys, value, iqr_multiplier, boxes)
        .groupBy(*keys)
        .agg(
            count("*").alias("facts"),
            *(first(name).alias(name) for name in QUARTILE_INDICES),
            least(F.min(inlier_value), first("q1")).alias("whisker_lo"),
            greatest(F.max(inlier_value), first("q3")).alias("whisker_hi"),
            count("side").alias("n_outliers"),
        )
    )


def find_iqr_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "emissions",
    iqr_multiplier: float = IQR_MULTIPLIER,
    boxes: QuartilesProvider | None = None,
) -> DataFrame:
    """Return the rows outside Tukey's fences, with ``side`` set to ``low`` or ``high``."""
    flagged_df = _with_box_stats(df, keys, value, iqr_multiplier, boxes)
    return flagged_df.dropna(subset="side").select(*df.columns, "side")


def approx_box_plot_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "emissions",
    relative_error: float = 0.001,
) -> DataFrame:
    """Compute approximate quartiles and exact ``n``, ``lowest`` and ``highest`` in one pass.

    The rank error of the quartiles is bounded by ``relative_error``.
    """
    # Reserve half of the error budget for merging sketches across tasks.
    approx_quartiles = percentile_approx(
        value, [0.25, 0.5, 0.75], math.ceil(2 / relative_error)
    )
    return df.groupBy(*keys).agg(
        count(value).alias("n"),
        F.min(value).alias("lowest"),
        *(
            approx_quartiles[index].alias(name)
            for index, name in enumerate(QUARTILE_INDICES)
        ),
        F.max(value).alias("highest"),
    )
