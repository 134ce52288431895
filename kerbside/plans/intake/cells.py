"""Parse manually maintained spreadsheets, supplied as one untyped row per cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, trim

from kerbside.functions.names import header_vehicle_type, header_year, header_year_text
from kerbside.functions.numbers import parse_number
from kerbside.schema import HEADER_PREFIX, ID_COLUMNS
from kerbside.sources.tables import read_table


def _read_measure_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = read_table(spark, data_dir, "sheet_cells")
    return cells.filter(col("header_text").startswith(HEADER_PREFIX))


def parse_measure_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct measure headers with their parsed vehicle class and year, and cell count."""
    header = col("header_text")
    headers = (
        _read_measure_cells(spark, data_dir)
        .groupBy(header)
        .agg(count("*").alias("cells"))
    )
    return headers.select(
        header,
        header_vehicle_type(header).alias("vehicle_type"),
        header_year_text(header).alias("year_text"),
        header_year(header).alias("year"),
        "cells",
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast cells to long-format facts. Non-numeric text becomes null and sets ``bad_value``."""
    header = col("header_text")
    facts = _read_measure_cells(spark, data_dir).withColumn(
        "emissions", parse_number("cell_text")
    )
    is_non_blank = coalesce(trim("cell_text") != "", lit(False))
    return facts.select(
        "cell_id",
        *ID_COLUMNS,
        header_year(header).alias("year"),
        header_vehicle_type(header).alias("vehicle_type"),
        "emissions",
        (col("emissions").isNull() & is_non_blank).alias("bad_value"),
    )
