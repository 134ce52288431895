"""Individual analysis steps for inspecting intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from kerbside.functions.names import quoted
from kerbside.operators.cleaning import drop_missing
from kerbside.operators.reshape import conform_to_schema
from kerbside.plans.analysis.charts import (
    class_totals,
    top_classes,
    trend_points,
    trend_series,
)
from kerbside.plans.analysis.facts import clean_facts, read_facts
from kerbside.plans.analysis.report import PREVIEW_ROWS
from kerbside.plans.analysis.summaries import (
    STACKED_COLUMNS,
    TEMPORAL,
    VEHICLE,
    union_with_label,
    summarize,
)
from kerbside.schema import COLUMN_PREFIX, DECLARED_SCHEMA, column_name, find_measures
from kerbside.sources.tables import read_table
from kerbside.sources.workbooks import select_declared_rows, decode_workbooks


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed rows directly from all sheets of the archived workbooks, without staging."""
    files = read_table(spark, data_dir, "inventory_workbooks").select(
        "workbook_id", "file_bytes"
    )
    return select_declared_rows(
        decode_workbooks(files, all_sheets=True), ["workbook_id", "sheet_no"]
    )


def declared_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the inventory to the declared schema so it can be unioned with ingested workbooks."""
    schema = StructType(
        [StructField(column_name(f.name), f.dataType) for f in DECLARED_SCHEMA]
    )
    return conform_to_schema(read_table(spark, data_dir, "link_inventory"), schema)


def measure_columns(
    spark: SparkSession, data_dir: str, prefix: str = COLUMN_PREFIX
) -> DataFrame:
    """Select the inventory's measure columns. A longer ``prefix`` narrows the vehicle classes."""
    inventory = read_table(spark, data_dir, "link_inventory")
    measures = find_measures(inventory.columns, prefix)
    return inventory.selectExpr([quoted(measure.column) for measure in measures])


def present_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts with non-missing values, before outlier trimming."""
    return drop_missing(read_facts(spark, data_dir))


def plotted_values(
    spark: SparkSession, data_dir: str, key: str = "pollutant"
) -> DataFrame:
    """Return the cleaned emissions and the grouping key for a box or violin plot."""
    return clean_facts(spark, data_dir).select(key, "emissions")


def pollutant_points(
    spark: SparkSession, data_dir: str, pollutant: str | None = None
) -> DataFrame:
    """Return trend points sorted by pollutant and year, optionally filtered to ``pollutant``."""
    points = trend_points(TEMPORAL.of(clean_facts(spark, data_dir)))
    return points if pollutant is None else points.filter(col("pollutant") == pollutant)


def pollutant_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct pollutant spelling in the cleaned facts with its legend position."""
    series = trend_series(TEMPORAL.of(clean_facts(spark, data_dir)))
    return series.select("pollutant", "legend_position")


def vehicle_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total cleaned emissions per vehicle class across all years."""
    return class_totals(VEHICLE.of(clean_facts(spark, data_dir)))


def top_vehicle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five vehicle classes by cleaned emissions across all years."""
    return top_classes(vehicle_totals(spark, data_dir))


def summary_previews(
    spark: SparkSession, data_dir: str, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``limit`` rows of each summary as typed columns rather than report text."""
    combined = union_with_label(summarize(clean_facts(spark, data_dir)))
    return combined.filter(col("position") <= limit).select(
        "analysis", "position", *STACKED_COLUMNS
    )
