"""Ingest and validate delivered workbooks."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    col,
    count_if,
    lit,
    nullif,
    sha2,
    size,
    when,
)
from pyspark.sql.types import StructType

from kerbside.operators.joins import join_broadcast_or_salted
from kerbside.schema import (
    DECLARED_SCHEMA,
    FACT_COLUMNS,
    HEADER_PREFIX,
    find_measures,
    workbook_schema,
)
from kerbside.sources.archive import restore_workbooks, restored_workbook_id
from kerbside.sources.sinks import write_csv, write_parquet
from kerbside.sources.tables import read_table
from kerbside.sources.workbooks import (
    validate_files,
    select_declared_rows,
    decode_workbooks,
    read_workbook_files,
    extract_undeclared_facts,
)
from kerbside.workspace import new_shared_path, materialize, run_concurrently

log = logging.getLogger(__name__)

UNREADABLE_REPORT = "unreadable_workbooks.csv"
QUARANTINE_REPORT = "quarantined_workbooks.csv"
WIDE_TABLE = "wide_inventory.parquet"
FACT_TABLE = "workbook_facts.parquet"


def list_unreadable(checked: DataFrame, origin: Sequence[str], output_dir: str) -> None:
    """Write a CSV report of unreadable workbooks with their ``origin`` columns and reason."""
    unreadable = checked.dropna(subset="problem").selectExpr(
        *origin, "problem AS reason"
    )
    report_path = f"{output_dir}/{UNREADABLE_REPORT}"
    if skipped := write_csv(unreadable, report_path).count():
        log.warning(
            "Skipped %d unreadable workbooks; they are listed in %s",
            skipped,
            report_path,
        )


def _lineage_columns(files: DataFrame) -> list[str]:
    return [column for column in files.columns if column != "file_bytes"]


def _write_staging_table(
    files: DataFrame, df: DataFrame, output_dir: str, table: str
) -> DataFrame:
    """Write ``df`` directly to its staging table, alongside a report of unreadable files."""
    jobs = [
        partial(write_parquet, df, f"{output_dir}/{table}"),
        partial(
            list_unreadable, validate_files(files), _lineage_columns(files), output_dir
        ),
    ]
    return run_concurrently(files.sparkSession, jobs)[0]


def ingest_wide(
    files: DataFrame, output_dir: str, schema: StructType = DECLARED_SCHEMA
) -> DataFrame:
    """Stage the first sheet of each workbook in one typed, wide-format Parquet table."""
    wide_df = select_declared_rows(
        decode_workbooks(files, schema), _lineage_columns(files), schema
    )
    return _write_staging_table(files, wide_df, output_dir, WIDE_TABLE)


def extract_all_sheet_facts(files: DataFrame) -> DataFrame:
    """Extract one fact per numeric measure cell across all sheets, with lineage columns."""
    decoded = decode_workbooks(files, workbook_schema(classes=()), all_sheets=True)
    lineage = [*_lineage_columns(files), "sheet_no", "row_no"]
    return extract_undeclared_facts(decoded, lineage).select(
        *lineage, "header_text", *FACT_COLUMNS
    )


def ingest_long(files: DataFrame, output_dir: str) -> DataFrame:
    """Stage all measures from all workbook sheets in one long-format Parquet table."""
    return _write_staging_table(
        files, extract_all_sheet_facts(files), output_dir, FACT_TABLE
    )


def validate_workbooks(
    workbooks: DataFrame, schema: StructType = DECLARED_SCHEMA
) -> DataFrame:
    """Validate each workbook's first sheet against the schema and detect duplicate files."""
    expected_headers = lit(schema.names)
    measures = lit(
        [measure.column for measure in find_measures(schema.names, HEADER_PREFIX)]
    )
    non_numeric_cols = col("not_numbers")
    is_header = col("row_no") == 1
    is_data = col("row_no") > 1

    def sum_sizes(condition: Column, headers: Column) -> Column:
        return F.sum(when(condition, size(headers)).otherwise(0))

    counts = {
        "data_rows": count_if(is_data),
        "missing_headers": (
            len(schema)
            - sum_sizes(is_header, array_intersect(non_numeric_cols, expected_headers))
        ).cast("int"),
        "extra_headers": sum_sizes(
            is_header, array_except(non_numeric_cols, expected_headers)
        ).cast("int"),
        "bad_cells": sum_sizes(is_data, array_intersect(non_numeric_cols, measures)),
    }
    sheet_count = F.max("sheets")
    files = workbooks.withColumn("digest", sha2("file_bytes", 256))
    workbook_stats = materialize(
        decode_workbooks(
            files.select("workbook_id", "file_name", "digest", "file_bytes"), schema
        )
        .groupBy("workbook_id", "file_name", "digest")
        .agg(
            sheet_count.alias("sheets"),
            *(
                when(sheet_count.isNotNull(), count).alias(name)
                for name, count in counts.items()
            ),
        )
    )
    duplicate_groups = materialize(
        workbook_stats.groupBy("digest")
        .agg(F.min("workbook_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    status = (
        when(col("sheets").isNull(), "unreadable")
        .when(col("missing_headers") > 0, "missing_columns")
        .when(col("data_rows") == 0, "empty")
        .otherwise("ok")
    )
    return join_broadcast_or_salted(
        workbook_stats, duplicate_groups, ["digest"], "left"
    ).select(
        "workbook_id",
        "file_name",
        status.alias("status"),
        "sheets",
        *counts,
        nullif("original", "workbook_id").alias("copy_of"),
    )


def workbook_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the archived workbooks as files, and stage their first sheets as one wide table."""
    files = read_workbook_files(spark, restore_workbooks(spark, data_dir))
    files_with_ids = files.select(restored_workbook_id(), "file_bytes")
    return ingest_wide(files_with_ids, output_dir or new_shared_path(spark, "ingest"))


def workbook_facts_all_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load long-format facts from all sheets and measures, so no pollutant or class is dropped."""
    files = read_table(spark, data_dir, "inventory_workbooks").drop("received_at")
    return ingest_long(files, output_dir or new_shared_path(spark, "ingest")).drop(
        "file_name"
    )


def workbook_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all archived workbooks before loading and write a quarantine report."""
    validated = validate_workbooks(read_table(spark, data_dir, "inventory_workbooks"))
    invalid = validated.filter("status <> 'ok'").select(
        "workbook_id", "file_name", "status"
    )
    write_csv(
        invalid,
        f"{output_dir or new_shared_path(spark, 'validation')}/{QUARANTINE_REPORT}",
    )
    return validated.drop("file_name")
