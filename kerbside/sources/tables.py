"""Input table readers. Each table is a file or folder at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from kerbside.operators.sizing import full_parallelism_bytes

# The wide inventory is omitted because its columns depend on the classes and years reported.
SCHEMAS = {
    "inventory_workbooks": (
        "workbook_id bigint, file_name string, received_at timestamp_ntz, file_bytes binary"
    ),
    "emission_records": (
        "record_id bigint, toid string, pollutant string, emissions_units string, year int, "
        "vehicle_type string, emissions double, "
        "reported_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "sheet_cells": (
        "cell_id bigint, toid string, pollutant string, emissions_units string, "
        "header_text string, cell_text string"
    ),
    "road_links": (
        "toid string, road_name string, district string, road_class string, length_m double, "
        "start_node bigint, end_node bigint"
    ),
    "vehicle_classes": (
        "vehicle_type string, header_label string, vehicle_group string, fuel string"
    ),
    "unit_factors": "emissions_units string, factor double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def file_stream(spark: SparkSession, **options: str | int) -> DataStreamReader:
    """Create a streaming file reader, passing ``options`` to Spark's file source.

    By default no file is skipped for its age, and a backlog is read in micro-batches of one split
    per core.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if "maxFilesPerTrigger" not in options:
        reader = reader.option("maxBytesPerTrigger", full_parallelism_bytes(spark))
    return reader.options(**options)


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, **options: str | int
) -> DataFrame:
    """Read an input table as a file stream, using its declared schema."""
    reader = file_stream(spark, **options).schema(SCHEMAS[name])
    # A streaming source path must be a folder or a glob. This glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def local_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, without starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
