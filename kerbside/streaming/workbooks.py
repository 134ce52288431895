"""Streaming summary of the workbooks arriving in a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.numbers import round_half_up
from kerbside.operators.statistics import describe_groups
from kerbside.sources.archive import restore_workbooks
from kerbside.sources.workbooks import (
    declared_facts,
    decode_workbooks,
    watch_workbook_files,
)
from kerbside.streaming.job import StreamJob, overwrite_job
from kerbside.workspace import new_shared_path


def workbook_summary_job(files: DataFrame, folder: str) -> StreamJob:
    """Aggregate each file once. Unreadable files are skipped without failing the stream."""
    keys = ["vehicle_type", "year"]
    summary = describe_groups(declared_facts(decode_workbooks(files)), keys)
    rounded_columns = (round_half_up(name).alias(name) for name in ("sum", "mean"))
    return overwrite_job(summary.select(*keys, *rounded_columns, "count"), folder)


def stream_workbook_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain the sum, mean and count per vehicle class and year as workbooks arrive."""
    folder = output_dir or new_shared_path(spark, "workbook-summary")
    landing_dir = restore_workbooks(spark, data_dir, f"{folder}/inbox")
    job = workbook_summary_job(watch_workbook_files(spark, landing_dir), folder)
    return job.catch_up(state_partitions)
