"""Data quality checks on the staged wide-format inventory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    size,
    when,
)

from kerbside.functions.names import quoted
from kerbside.functions.numbers import is_finite
from kerbside.operators.reshape import unpivot_measures, unpivot_years
from kerbside.schema import (
    ID_COLUMNS,
    POLLUTANTS,
    TOTAL,
    class_measures,
    find_measures,
    vehicle_types,
)
from kerbside.sources.tables import read_table

# Relative tolerance between a stated total and the sum of its classes, to allow for rounding.
TOTAL_TOLERANCE = 0.001


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, invalid, zero and positive values per pollutant and measure."""
    inventory = read_table(spark, data_dir, "link_inventory")
    measures = find_measures(inventory.columns)
    value = col("emissions")
    finite_value = when(is_finite(value), value)
    return (
        unpivot_measures(inventory, measures, ["pollutant"], name="measure")
        .groupBy("pollutant", "measure")
        .agg(
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("n_null"),
            count_if(value.isNaN()).alias("n_nan"),
            count_if(F.abs(value) == math.inf).alias("n_infinite"),
            count_if(finite_value < 0).alias("n_negative"),
            count_if(finite_value == 0).alias("n_zero"),
            count_if(finite_value > 0).alias("n_positive"),
            F.min(finite_value).alias("lowest"),
            F.max(finite_value).alias("highest"),
        )
    )


def total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows and years whose stated total does not match the sum of their vehicle classes.

    Years with a null, NaN or infinite value cannot be reconciled and are skipped.
    """
    inventory = read_table(spark, data_dir, "link_inventory")
    classes = vehicle_types(class_measures(inventory.columns))
    stated_total = col(TOTAL)
    class_sum = expr(" + ".join(map(quoted, classes)))
    comparison = unpivot_years(
        inventory, find_measures(inventory.columns), ID_COLUMNS
    ).select(
        *ID_COLUMNS,
        "year",
        stated_total.alias("stated_total"),
        class_sum.alias("class_sum"),
        (stated_total - class_sum).alias("gap"),
    )
    exceeds_tolerance = F.abs("gap") > TOTAL_TOLERANCE * F.abs("stated_total")
    return comparison.filter(is_finite("gap") & exceeds_tolerance)


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (link, pollutant) keys and classify them as exact duplicates or conflicts."""
    inventory = read_table(spark, data_dir, "link_inventory").dropna(
        subset=["toid", "pollutant"]
    )
    value_columns = [
        quoted(measure.column) for measure in find_measures(inventory.columns)
    ]
    # Group by the values first to combine duplicates map-side and spread skewed links across tasks.
    versions = inventory.groupBy(*ID_COLUMNS, *value_columns).count()
    return (
        versions.groupBy("toid", "pollutant")
        .agg(F.sum("count").alias("row_count"), count("*").alias("versions"))
        .filter("row_count > 1")
        .withColumn("kind", when(col("versions") == 1, "copy").otherwise("conflict"))
    )


def link_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links that are missing from the register or the inventory, or lack a main pollutant."""
    inventory_links = (
        read_table(spark, data_dir, "link_inventory")
        .filter("toid IS NOT NULL")
        .groupBy("toid")
        .agg(
            count("*").alias("inventory_rows"),
            *(bool_or(col("pollutant") == name).alias(name) for name in POLLUTANTS),
        )
    )
    registered_links = read_table(spark, data_dir, "road_links").selectExpr(
        "toid", "true AS registered"
    )
    missing_pollutants = array_compact(
        array(*(when(~col(name).eqNullSafe(True), name) for name in POLLUTANTS))
    )
    status = (
        when(col("registered").isNull(), "unregistered")
        .when(col("inventory_rows").isNull(), "unreported")
        .when(size(missing_pollutants) > 0, "incomplete")
    )
    return (
        inventory_links.join(registered_links, "toid", "full")
        .select(
            "toid",
            status.alias("status"),
            coalesce("inventory_rows", lit(0)).alias("inventory_rows"),
            missing_pollutants.alias("missing_pollutants"),
        )
        .dropna(subset="status")
    )
