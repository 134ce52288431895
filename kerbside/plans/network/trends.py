"""Emission trends across the unevenly spaced inventory years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    explode,
    lag,
    lead,
    lit,
    log,
    regr_intercept,
    regr_slope,
    sequence,
    try_divide,
    when,
)

from kerbside.functions.numbers import percent, round_half_up
from kerbside.operators.joins import broadcast_if_small
from kerbside.operators.reshape import unpivot_measures, unpivot_types
from kerbside.plans.network.tonnes import LINK_KEYS, InventoryTonnes
from kerbside.sources.tables import read_table

FORECAST_YEAR = 2035


def vehicle_trend_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle class's total and annualised change since the last inventory year."""
    inventory = InventoryTonnes.read(spark, data_dir)
    totals = unpivot_measures(
        inventory.wide(["pollutant"]), inventory.measures, ["pollutant"], "tonnes"
    )
    series_window = Window.partitionBy("pollutant", "vehicle_type").orderBy("year")
    previous_year = lag("year").over(series_window)
    ratio = try_divide("tonnes", lag("tonnes").over(series_window))
    annual_ratio = F.pow(ratio, try_divide(lit(1), col("year") - previous_year))
    return totals.filter("tonnes IS NOT NULL").select(
        "pollutant",
        "vehicle_type",
        "year",
        "tonnes",
        previous_year.alias("previous_year"),
        (100 * (ratio - 1)).alias("change_pct"),
        (100 * (annual_ratio - 1)).alias("annual_pct"),
    )


def change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each district's first-to-last-year change to vehicle classes, in percentage points.

    A district's contributions sum to its percentage change. A link's class is included only if it
    has a value in both years, so that missing data is not mistaken for a decrease.
    """
    inventory = InventoryTonnes.read(spark, data_dir)
    first_year = inventory.years[0]
    last_year = inventory.years[-1]
    endpoints = inventory.in_years(first_year, last_year)
    districts = read_table(spark, data_dir, "road_links").select("toid", "district")
    links = endpoints.wide().join(broadcast_if_small(districts), "toid", "left")
    group_keys = ["district", "pollutant"]
    first_tonnes = col(f"tonnes_{first_year}")
    last_tonnes = col(f"tonnes_{last_year}")
    district_baseline = F.sum(first_tonnes).over(Window.partitionBy(*group_keys))
    return (
        unpivot_types(links, endpoints.measures, group_keys)
        .dropna(subset=[str(year) for year in endpoints.years])
        .groupBy(*group_keys, "vehicle_type")
        .agg(*(F.sum(str(year)).alias(f"tonnes_{year}") for year in endpoints.years))
        .withColumn(
            "change_points", percent(last_tonnes - first_tonnes, district_baseline)
        )
    )


def link_trend_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's yearly tonnes as columns, with the first-to-last-year change and trend."""
    inventory = InventoryTonnes.read(spark, data_dir)
    first_tonnes = col(f"tonnes_{inventory.years[0]}")
    last_tonnes = col(f"tonnes_{inventory.years[-1]}")
    change = col("change_pct")
    trend = (
        when(change > 0, "rising")
        .when(change < 0, "falling")
        .when(change == 0, "flat")
        .otherwise("unknown")
    )
    return (
        inventory.year_columns()
        .dropna(how="all", subset=[f"tonnes_{year}" for year in inventory.years])
        .withColumn(
            "change_pct",
            round_half_up(try_divide(100 * (last_tonnes - first_tonnes), first_tonnes)),
        )
        .withColumn("trend", trend)
    )


def annual_link_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate each link's tonnes between inventory years, with a running total."""
    series_window = Window.partitionBy(*LINK_KEYS).orderBy("year")
    start_tonnes, years, slope, offset = map(
        col, ("tonnes", "years", "slope", "offset")
    )

    def sum_first_years(num_years: Column) -> Column:
        """Sum the tonnes of an interval's first ``num_years`` years as an arithmetic series."""
        return num_years * (start_tonnes + slope * (num_years - 1) / 2)

    # An interval runs from a known year up to, but excluding, the next. The last covers one year.
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    intervals = (
        InventoryTonnes.read(spark, data_dir)
        .year_rows()
        .withColumn(
            "years", coalesce(lead("year").over(series_window) - col("year"), lit(1))
        )
        .withColumn(
            "slope",
            (
                coalesce(lead(start_tonnes).over(series_window), start_tonnes)
                - start_tonnes
            )
            / years,
        )
        .withColumn(
            "before",
            coalesce(F.sum(sum_first_years(years)).over(preceding_window), lit(0.0)),
        )
    )
    return intervals.withColumn("offset", explode(sequence(lit(0), years - 1))).select(
        *LINK_KEYS,
        (col("year") + offset).alias("year"),
        (start_tonnes + slope * offset).alias("tonnes"),
        (offset > 0).alias("interpolated"),
        (col("before") + sum_first_years(offset + 1)).alias("cumulative_tonnes"),
    )


def link_trend_forecast(
    spark: SparkSession, data_dir: str, year: int = FORECAST_YEAR
) -> DataFrame:
    """Fit a log-linear trend to each link and pollutant, and extrapolate it to ``year``."""
    log_tonnes = log("tonnes")
    year_offset = col("year") - year
    return (
        InventoryTonnes.read(spark, data_dir)
        .year_rows()
        .filter("tonnes > 0")
        .groupBy(*LINK_KEYS)
        .agg(
            count("*").cast("int").alias("points"),
            exp(regr_slope(log_tonnes, year_offset)).alias("annual_factor"),
            exp(regr_intercept(log_tonnes, year_offset)).alias(f"tonnes_{year}"),
        )
        .filter("points > 1")
    )
