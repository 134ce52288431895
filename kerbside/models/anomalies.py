"""Anomaly detection for links whose emission pattern differs from others in their road class."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    posexplode,
    signum,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from kerbside.functions.arrays import (
    subtract_arrays,
    array_count_non_null,
    array_sum_non_null,
)
from kerbside.functions.names import measure_array, measure_labels
from kerbside.functions.numbers import finite_log
from kerbside.operators.joins import broadcast_if_small, join_broadcast_or_salted
from kerbside.operators.reshape import collect_sorted_arrays
from kerbside.plans.network.tonnes import InventoryTonnes
from kerbside.sources.tables import read_table
from kerbside.workspace import materialize

# Floor on the spread, so a difference of about 10% never exceeds one standard deviation.
MIN_SPREAD = 0.1

# Cap on each cell's contribution to the spread, so extreme outliers cannot mask one another.
MAX_INFLUENCE = 1.5

# A cell is expected to be zero if at most this share of peers, or only one of several, is positive.
RARE_SHARE = 0.05

_PEER_GROUP_KEYS = ("road_class", "pollutant")


def _with_peer_stats(links: DataFrame, array: str, **aggs: Column) -> DataFrame:
    """Add an array column per aggregate, computed over each cell's ``value`` in the peer group."""
    cells = links.select(*_PEER_GROUP_KEYS, posexplode(array).alias("cell", "value"))
    cell_stats = cells.groupBy(*_PEER_GROUP_KEYS, "cell").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    peer_stats = collect_sorted_arrays(
        cell_stats, _PEER_GROUP_KEYS, "cell", *aggs
    ).drop("cell")
    return join_broadcast_or_salted(links, materialize(peer_stats), _PEER_GROUP_KEYS)


def _compute_residuals(tonnes: InventoryTonnes, register: DataFrame) -> DataFrame:
    """Compute two residual arrays for each link and pollutant.

    ``pattern`` is the log of each positive cell, minus the peer mean log and the link's size
    effect. A cell that is expected to be zero uses the smallest peer mean of the other cells as its
    baseline. ``surprise`` is the squared standardised deviation of the cell's non-zero indicator.
    """
    road_classes = broadcast_if_small(register.select("toid", "road_class"))
    means = tonnes.wide(function="avg").join(road_classes, "toid", "left")
    cells = measure_array(tonnes.measures).alias("cells")
    links = materialize(means.select("toid", *_PEER_GROUP_KEYS, cells))
    value = col("value")
    link_window = Window.partitionBy("toid")
    n_positive = count_if(value > 0)
    n_observed = count(value)
    is_rare = (n_positive < n_observed) & (
        n_positive <= greatest(RARE_SHARE * n_observed, lit(1))
    )
    aggs = {
        "typical": when(~is_rare, avg(finite_log(value))),
        "emitting": try_divide(n_positive, n_observed),
    }
    size_effect = try_divide(
        F.sum(array_sum_non_null("excess")).over(link_window),
        F.sum(array_count_non_null("excess")).over(link_window),
    )

    def log_residual(log_value: Column, mean_log: Column) -> Column:
        return log_value - coalesce(mean_log, array_min("typical")) - col("size")

    def squared_indicator_deviation(cell: Column, share: Column) -> Column:
        return (signum(cell) - share) ** 2 / (share * (1 - share) + MIN_SPREAD**2)

    return (
        _with_peer_stats(links, "cells", **aggs)
        .withColumn("logs", transform("cells", finite_log))
        .withColumn("excess", subtract_arrays("logs", "typical"))
        .withColumn("size", coalesce(size_effect, lit(0.0)))
        .withColumn("pattern", zip_with("logs", "typical", log_residual))
        .withColumn(
            "surprise", zip_with("cells", "emitting", squared_indicator_deviation)
        )
        .select("toid", *_PEER_GROUP_KEYS, "typical", "pattern", "surprise")
    )


def compute_anomaly_scores(tonnes: InventoryTonnes, register: DataFrame) -> DataFrame:
    """Score each emitting link and identify its most anomalous cell.

    The ``score`` is the root mean square of the link's residuals, in peer group standard
    deviations. It is about 1 for a typical link, regardless of length or traffic. Links with an
    unknown road class form their own peer group. Unexpected zero and non-zero values also count.
    """
    abs_residual = F.abs("value")
    mean_abs_residual = avg(
        when(abs_residual > MAX_INFLUENCE, MAX_INFLUENCE).otherwise(abs_residual)
    )
    spread = greatest(mean_abs_residual * math.sqrt(math.pi / 2), lit(MIN_SPREAD))
    links = _with_peer_stats(
        materialize(_compute_residuals(tonnes, register)), "pattern", spread=spread
    )

    def squared_deviation(cell: Column) -> Column:
        scale = when(cell["typical"].isNull(), MIN_SPREAD).otherwise(cell["spread"])
        return cell["surprise"] + coalesce((cell["pattern"] / scale) ** 2, lit(0.0))

    squared_deviations = transform(
        arrays_zip("typical", "pattern", "spread", "surprise"), squared_deviation
    )
    max_squared_deviation = array_max("squares")
    cell_index = array_position("squares", max_squared_deviation).cast("int") - 1
    labels = measure_labels(tonnes.measures, cell_index)
    top_anomaly = struct(
        max_squared_deviation.alias("square"),
        col("pollutant").alias("oddest_pollutant"),
        labels["vehicle_type"].alias("oddest_vehicle_type"),
        labels["year"].alias("oddest_year"),
        coalesce(exp(col("pattern")[cell_index]), lit(0.0)).alias("times_expected"),
    )
    n_cells = F.sum(array_count_non_null("squares"))
    return (
        links.withColumn("squares", squared_deviations)
        .groupBy("toid", "road_class")
        .agg(
            n_cells.alias("cells"),
            sqrt(try_divide(F.sum(array_sum_non_null("squares")), n_cells)).alias(
                "score"
            ),
            F.max(top_anomaly).alias("oddest"),
        )
        .filter("cells > 0")
        .select("*", "oddest.*")
        .drop("oddest", "square")
    )


def link_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each link deviates from its road class, to prioritise links for review."""
    tonnes = InventoryTonnes.read(spark, data_dir).tidied()
    return compute_anomaly_scores(tonnes, read_table(spark, data_dir, "road_links"))
