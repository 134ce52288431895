"""Versioned records: deduplication, latest record per key and version history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, row_number, struct

from kerbside.operators.joins import estimate_salt_count
from kerbside.operators.ordering import number_rows, with_lag_lead
from kerbside.operators.sizing import estimate_sort_partitions


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicates, assuming that distinct rows have distinct ids.

    Duplicates are combined map-side, before the shuffle. Double columns are excluded from the
    grouping key, where Spark would normalise -0.0 to 0.0.
    """
    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    if not double_columns:
        return df.distinct()
    group_columns = [name for name in df.columns if name not in double_columns]
    deduplicated = df.groupBy(*group_columns).agg(
        *(first(name).alias(name) for name in double_columns)
    )
    return deduplicated.select(*df.columns)


def latest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extras: Column
) -> DataFrame:
    """Return the latest row per key by ``order`` (nulls first), plus any aggregates in ``extras``.

    Uses an aggregation rather than a window, so each task shuffles at most one row per key and
    streaming DataFrames are supported.
    """
    payload = [name for name in df.columns if name not in (*keys, *order)]
    latest_rows = df.groupBy(*keys).agg(
        F.max(struct(*order, *payload)).alias("_last"), *extras
    )
    return latest_rows.select("*", "_last.*").drop("_last")


def build_version_history(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lag_lead_exprs: Mapping[str, Column],
) -> DataFrame:
    """Deduplicate, add a per-key ``position`` sorted by ``order``, and add ``lag_lead_exprs``.

    The ``lag`` and ``lead`` expressions must use an offset of one. Non-skewed keys need a single
    shuffle and a window. Skewed keys are range-partitioned and numbered across many tasks. The
    partition count scales with the row count to keep per-task memory bounded.
    """
    num_partitions = estimate_sort_partitions(df)
    salt_count = estimate_salt_count(df, keys, num_partitions)
    non_skewed = df if salt_count is None else df.filter(salt_count == 1)
    window = Window.partitionBy(*keys).orderBy(*order)
    window_exprs = {"position": row_number(), **lag_lead_exprs}
    result = (
        deduplicate_rows(non_skewed.repartition(num_partitions, *keys))
        .withColumns({name: expr.over(window) for name, expr in window_exprs.items()})
        .withColumn("position", col("position").cast("long"))
    )
    if salt_count is None:
        return result
    skewed = deduplicate_rows(
        df.filter(salt_count > 1).repartition(num_partitions, *keys, *order)
    )
    numbered = number_rows(skewed, order, keys, num_partitions).drop("group_size")
    return result.unionByName(
        with_lag_lead(numbered, keys, lag_lead_exprs, num_partitions)
    )
