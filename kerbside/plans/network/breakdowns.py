"""Inventory totals and breakdowns by vehicle class, fuel and district."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    posexplode,
    try_divide,
    when,
)

from kerbside.functions.names import (
    label_at,
    normalise_pollutant,
    quoted,
    trim_and_lower,
)
from kerbside.functions.numbers import is_positive, is_non_negative, percent, row_total
from kerbside.operators.joins import broadcast_if_small
from kerbside.plans.analysis.facts import read_facts
from kerbside.plans.network.tonnes import LINK_KEYS, InventoryTonnes
from kerbside.sources.tables import read_table

ALL = "ALL"


def unit_normalised_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum untrimmed tonnes per pollutant and year, after normalising pollutant and unit names."""
    # Pre-aggregate so that names are normalised on a few rows rather than on every fact row.
    raw_totals = (
        read_facts(spark, data_dir)
        .filter(is_non_negative(col("emissions")))
        .groupBy("pollutant", "emissions_units", "year")
        .agg(F.sum("emissions").alias("amount"), count("*").alias("facts"))
    )
    factors = broadcast_if_small(read_table(spark, data_dir, "unit_factors"))
    has_factor = col("factor").isNotNull()
    return (
        raw_totals.withColumn("emissions_units", trim_and_lower(col("emissions_units")))
        .join(factors, "emissions_units", "left")
        .groupBy(normalise_pollutant(col("pollutant")).alias("pollutant"), "year")
        .agg(
            F.sum(col("amount") * col("factor")).alias("tonnes"),
            F.sum(when(has_factor, col("facts")).otherwise(0)).alias("converted"),
            F.sum(when(~has_factor, col("facts")).otherwise(0)).alias("unconverted"),
        )
    )


def dominant_vehicle_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top-emitting vehicle class per link, pollutant and year, breaking ties by name."""
    inventory = InventoryTonnes.read(spark, data_dir)
    vehicle_types = sorted(inventory.vehicle_types)
    amounts = array(*map(quoted, vehicle_types))
    max_tonnes = col("tonnes")
    total = col("link_tonnes")
    max_position = array_position(amounts, max_tonnes).cast("int")
    return (
        inventory.class_columns()
        .withColumns(
            {"tonnes": array_max(amounts), "link_tonnes": row_total(vehicle_types)}
        )
        .filter(total > 0)
        .select(
            *LINK_KEYS,
            "year",
            label_at(vehicle_types, max_position - 1, "string").alias("vehicle_type"),
            max_tonnes,
            total,
            percent(max_tonnes, total).alias("share_pct"),
        )
    )


def _vehicle_types_by_segment(
    classes: DataFrame, types: list[str]
) -> dict[tuple[str, str], list[str]]:
    """Map each (vehicle group, fuel) segment, including ``ALL`` rollups, to its vehicle types."""
    segments = defaultdict(list)
    # The lookup has one row per type, so the collect is bounded by the inventory's column count.
    for row in sorted(classes.filter(col("vehicle_type").isin(types)).collect()):
        for segment in product({row.vehicle_group, ALL}, {row.fuel, ALL}):
            segments[segment].append(row.vehicle_type)
    return segments


def fuel_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum yearly tonnes by pollutant, vehicle group and fuel, with subtotals, link counts and shares.

    Subtotals are computed within each link's row, so counting links needs no distinct aggregation.
    """
    inventory = InventoryTonnes.read(spark, data_dir)
    segments = _vehicle_types_by_segment(
        read_table(spark, data_dir, "vehicle_classes"), inventory.vehicle_types
    )
    subtotals = array(*map(row_total, segments.values())).cast("array<double>")
    segment = col("segment")
    tonnes = col("tonnes")
    segment_totals = (
        inventory.class_columns()
        .select("pollutant", "year", posexplode(subtotals).alias("segment", "tonnes"))
        .filter(tonnes.isNotNull())
        .groupBy("pollutant", "year", segment)
        .agg(
            label_at([group for group, _ in segments], segment, "string").alias(
                "vehicle_group"
            ),
            label_at([fuel for _, fuel in segments], segment, "string").alias("fuel"),
            F.sum(tonnes).alias("tonnes"),
            count_if(tonnes > 0).alias("links"),
        )
    )
    is_grand_total = (col("vehicle_group") == ALL) & (col("fuel") == ALL)
    grand_total = F.max(when(is_grand_total, tonnes)).over(
        Window.partitionBy("pollutant", "year")
    )
    return segment_totals.drop("segment").withColumn(
        "share_pct", percent(tonnes, grand_total)
    )


def district_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total tonnes and tonnes per kilometre of road by district, pollutant and year."""
    length = col("length_m")
    road_links = read_table(spark, data_dir, "road_links").select(
        "toid", "district", when(is_positive(length), length / 1000).alias("km")
    )
    tonnes_with_length = F.sum(when(col("km").isNotNull(), col("tonnes")))
    return (
        InventoryTonnes.read(spark, data_dir)
        .year_rows()
        .join(broadcast_if_small(road_links), "toid", "left")
        .groupBy("district", "pollutant", "year")
        .agg(
            count("*").alias("links"),
            F.sum("tonnes").alias("tonnes"),
            F.sum("km").alias("length_km"),
            try_divide(tonnes_with_length, F.sum("km")).alias("tonnes_per_km"),
        )
    )
