"""Current values, revision history and monthly snapshots of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lag,
    lead,
    struct,
    when,
)

from kerbside.functions.dates import month_start
from kerbside.functions.names import measure_index
from kerbside.functions.numbers import is_non_negative
from kerbside.operators.joins import broadcast_if_small
from kerbside.operators.reshape import spread
from kerbside.operators.versions import build_version_history, latest
from kerbside.schema import (
    DECLARED_SCHEMA,
    FACT_COLUMNS,
    ID_COLUMNS,
    REVISION_ORDER,
    VALUE_KEY,
    column_name,
    find_measures,
)
from kerbside.sources.tables import read_table


def filter_complete_keys(records: DataFrame) -> DataFrame:
    """Drop records with a null in any key column."""
    return records.dropna(subset=VALUE_KEY)


def records_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each cell's latest record to the declared wide schema, with separate rows per unit."""
    measures = find_measures(map(column_name, DECLARED_SCHEMA.names))
    cell_key = [*ID_COLUMNS, "measure"]
    records = (
        read_table(spark, data_dir, "emission_records")
        .withColumn("measure", measure_index(measures))
        .select(*cell_key, *REVISION_ORDER, "emissions")
        .dropna(subset=cell_key)
    )
    columns = {index: measure.column for index, measure in enumerate(measures)}
    latest_records = latest(records, cell_key, REVISION_ORDER)
    return spread(latest_records, ID_COLUMNS, "measure", "emissions", columns)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reported version of each value with its validity period (SCD Type 2)."""
    records = filter_complete_keys(
        read_table(spark, data_dir, "emission_records")
    ).drop("received_at")
    window_exprs = {
        "previous_emissions": lag("emissions"),
        "valid_to": lead("reported_at"),
        "next_record": lead("record_id"),
    }
    return build_version_history(
        records, VALUE_KEY, REVISION_ORDER, window_exprs
    ).select(
        "record_id",
        *FACT_COLUMNS,
        col("position").alias("version"),
        "previous_emissions",
        col("reported_at").alias("valid_from"),
        "valid_to",
        col("next_record").isNull().alias("is_current"),
    )


def monthly_restated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's total tonnes per pollutant and year as of each month end.

    Each value is assigned a validity period in months. Values with the same period are
    pre-aggregated, so only a small number of subtotals are exploded across months.
    """
    factors = broadcast_if_small(read_table(spark, data_dir, "unit_factors"))
    value = col("emissions")
    records = filter_complete_keys(
        read_table(spark, data_dir, "emission_records")
    ).withColumn("since", month_start("received_at"))
    converted = records.join(factors, "emissions_units", "left").select(
        *VALUE_KEY,
        "since",
        *REVISION_ORDER,
        when(is_non_negative(value), value * col("factor")).alias("tonnes"),
    )

    # Each window partition has at most one row per month, however many records the key has.
    key_window = Window.partitionBy(*VALUE_KEY).orderBy("since")
    effective_values = latest(
        converted, [*VALUE_KEY, "since"], REVISION_ORDER
    ).withColumns(
        {
            "standing": F.max(struct(*REVISION_ORDER, "tonnes")).over(key_window)[
                "tonnes"
            ],
            "until": lead("since").over(key_window),
        }
    )
    period_totals = (
        effective_values.filter("standing IS NOT NULL")
        .groupBy("pollutant", "year", "since", "until")
        .agg(count("*").alias("facts"), F.sum("standing").alias("tonnes"))
    )
    all_months = records.select("since").distinct().agg(collect_list("since")).scalar()
    return (
        period_totals.withColumn("months", all_months)
        .withColumn("month_start", explode("months"))
        .filter("since <= month_start AND (until IS NULL OR month_start < until)")
        .groupBy("month_start", "pollutant", "year")
        .agg(F.sum("facts").alias("facts"), F.sum("tonnes").alias("tonnes"))
    )
