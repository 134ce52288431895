"""Compute descriptive statistics per group and roll them up to a coarser grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, sqrt, stddev_samp, try_divide

_MIN_MAX_AGGREGATES = {"min": F.min, "max": F.max}


def describe_groups(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str = "emissions",
    extremes: bool = False,
) -> DataFrame:
    """Compute ``count``, ``sum``, ``mean`` and sample ``std`` (null for one value) per group.

    Set ``extremes`` to include ``min`` and ``max``.
    """
    return df.groupBy(*keys).agg(
        F.count(value_column).alias("count"),
        F.sum(value_column).alias("sum"),
        avg(value_column).alias("mean"),
        stddev_samp(value_column).alias("std"),
        *(
            agg_fn(value_column).alias(name)
            for name, agg_fn in _MIN_MAX_AGGREGATES.items()
            if extremes
        ),
    )


def merge_group_stats(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up finer-grained :func:`describe_groups` output to the grain of ``keys``.

    Adds the within-group and between-group sums of squares, which stays numerically stable
    when the mean is large relative to the standard deviation.
    """
    count = col("count")
    window = Window.partitionBy(*keys)
    pooled_mean = try_divide(F.sum("sum").over(window), F.sum(count).over(window))
    ss_within = coalesce(col("std") ** 2 * (count - 1), lit(0.0))
    ss_between = (col("mean") - pooled_mean) ** 2 * count
    return (
        stats.withColumn("_squares", ss_within + ss_between)
        .groupBy(*keys)
        .agg(
            F.sum(count).alias("count"),
            F.sum("sum").alias("sum"),
            try_divide(F.sum("sum"), F.sum(count)).alias("mean"),
            sqrt(try_divide(F.sum("_squares"), F.sum(count) - 1)).alias("std"),
            *(
                _MIN_MAX_AGGREGATES[name](name).alias(name)
                for name in stats.columns
                if name in _MIN_MAX_AGGREGATES
            ),
        )
    )
