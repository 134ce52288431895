"""Format and export feed values for external consumers."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from kerbside.functions.labels import cell_label, total_label
from kerbside.functions.numbers import is_finite, round_half_up
from kerbside.operators.cleaning import drop_missing
from kerbside.operators.matrices import pivot_to_matrix, unpivot_matrix
from kerbside.operators.ordering import number_rows
from kerbside.operators.statistics import merge_group_stats
from kerbside.operators.versions import deduplicate_rows
from kerbside.plans.analysis.summaries import compute_base_moments
from kerbside.plans.feed.statistics import trimmed_records
from kerbside.schema import FACT_COLUMNS
from kerbside.sources.sinks import write_csv, write_parquet
from kerbside.sources.tables import read_table
from kerbside.workspace import new_shared_path, run_concurrently

EXPORT_FOLDER = "sorted_facts.csv"

# Chart number -> (name, row key, pivot column, statistic).
MATRICES = {
    2: ("vehicle_emissions", "vehicle_type", "year", "sum"),
    4: ("emissions_heatmap", "vehicle_type", "pollutant", "sum"),
    8: ("yearly_pollutant_comparison", "year", "pollutant", "mean"),
}


def format_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each reported value and format it as a report total and a heat map cell label."""
    records = read_table(spark, data_dir, "emission_records").select(
        "record_id", "emissions"
    )
    rounded = col("rounded")
    return (
        deduplicate_rows(records)
        .withColumn("rounded", when(is_finite("emissions"), round_half_up("emissions")))
        .withColumn("total_label", total_label(rounded, any_size=True))
        .withColumn("cell_label", cell_label(rounded, any_size=True))
    )


def sorted_facts_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all reported values as CSV, numbered globally by pollutant, year and record ID."""
    columns = ["record_id", *FACT_COLUMNS]
    records = drop_missing(read_table(spark, data_dir, "emission_records")).select(
        *columns
    )
    numbered = number_rows(
        deduplicate_rows(records), ["pollutant", "year", "record_id"]
    )
    export = numbered.select("position", *columns)
    write_csv(
        export, f"{output_dir or new_shared_path(spark, 'export')}/{EXPORT_FOLDER}"
    )
    return export


def chart_matrices_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot the trimmed feed by year or pollutant and write the three chart matrices.

    Each matrix overwrites ``<chart_no>_<name>``, then is read back and returned unpivoted.
    Labels that are not safe column names are preserved verbatim in column metadata.
    """
    output_dir = output_dir or new_shared_path(spark, "matrices")
    moments = compute_base_moments(trimmed_records(spark, data_dir))

    def write_matrix(
        chart_no: int, name: str, row_key: str, pivot_col: str, stat: str
    ) -> DataFrame:
        summary = merge_group_stats(moments, [row_key, pivot_col]).withColumn(
            stat, round_half_up(stat)
        )
        path = f"{output_dir}/{chart_no}_{name}"
        write_parquet(pivot_to_matrix(summary, row_key, pivot_col, stat), path)
        return unpivot_matrix(spark.read.parquet(path)).select(
            lit(chart_no).alias("chart_no"), "*"
        )

    jobs = (
        partial(write_matrix, chart_no, *spec) for chart_no, spec in MATRICES.items()
    )
    return reduce(DataFrame.union, run_concurrently(spark, jobs))
