"""Write results as Parquet or CSV and read them back. Writes overwrite existing output."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbside import filesystem
from kerbside.sources.tables import local_table
from kerbside.workspace import parquet_writer, scratch_path

COMPLETION_MARKER = "_COMPLETE"

# RFC 4180 quoting, with whitespace preserved. Null is an empty field, and an empty string is "".
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    parquet_writer(df).mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_with_marker(df: DataFrame, path: str, marker_text: str = "") -> DataFrame:
    """Write a Parquet table, then a completion marker file containing ``marker_text``."""
    stored_df = write_parquet(df, path)
    filesystem.write_text_atomic(
        df.sparkSession, f"{path}/{COMPLETION_MARKER}", marker_text
    )
    return stored_df


def read_or_build_table(
    spark: SparkSession, path: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``path`` if it has a completion marker; otherwise build and write it."""
    if filesystem.exists(spark, f"{path}/{COMPLETION_MARKER}"):
        return spark.read.parquet(path)
    return write_with_marker(build_fn(), path)


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read an output table, or return an empty DataFrame if it does not exist yet."""
    if not filesystem.exists(spark, path):
        return local_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a folder of CSV files with headers and return a DataFrame that reads it back.

    Reading the files in name order preserves the row order of ``df``.
    """
    df.write.mode("overwrite").options(**_CSV_DIALECT).csv(path)
    return read_csv(df.sparkSession, path, df.schema)


def write_csv_file(summary: DataFrame, path: str) -> DataFrame:
    """Write a summary as a single CSV file that a spreadsheet can open, and read it back."""
    spark = summary.sparkSession
    temp_path = scratch_path(spark)
    summary.coalesce(1).write.options(**_CSV_DIALECT).csv(temp_path)
    filesystem.copy_single_file(spark, f"{temp_path}/part-*", path)
    return read_csv(spark, path, summary.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by this module, preserving line breaks, empty strings and nulls."""
    # Empty fields are null regardless of nullValue, but the default would also read "" as null.
    null_sentinel = uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_DIALECT)
    return reader.csv(path, multiLine=True, nullValue=null_sentinel, mode="FAILFAST")
