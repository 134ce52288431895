"""Daily ingestion metrics for monitoring the health of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_dt_interval

from kerbside.sources.change_table import ChangeTable
from kerbside.sources.tables import read_table_stream
from kerbside.streaming.job import TABLE_FOLDER, StreamJob, apply_batch
from kerbside.streaming.records import deduplicate_records, deduplicate_stream
from kerbside.workspace import new_shared_path

LATE_AFTER_HOURS = 24

_DAILY_KEYS = ("report_day", "pollutant")
_COUNT_COLUMNS = ("records", "links", "missing", "late")
_METRICS_SCHEMA = "report_day date, pollutant string, records bigint, links bigint, missing bigint, late bigint"


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    totals = (coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS)
    return counts.groupBy(*_DAILY_KEYS).agg(*totals)


def _count_increments(records: DataFrame) -> DataFrame:
    """Emit count increments for each new record and for each new link per day and pollutant."""
    value = col("emissions")
    deadline = col("reported_at") + make_dt_interval(hours=lit(LATE_AFTER_HOURS))
    flagged = records.filter("reported_at IS NOT NULL").withColumns(
        {
            "report_day": col("reported_at").cast("date"),
            "missing": (value.isNull() | value.isNaN()).cast("int"),
            "late": (col("received_at") > deadline).cast("int"),
        }
    )
    new_records = deduplicate_records(
        flagged, *_DAILY_KEYS, "missing", "late"
    ).withColumn("records", lit(1))
    links = flagged.filter("toid IS NOT NULL").select(*_DAILY_KEYS, "toid")
    new_links = deduplicate_stream(links, links.columns).select(
        *_DAILY_KEYS, lit(1).alias("links")
    )
    return new_records.unionByName(new_links, allowMissingColumns=True)


def daily_intake_job(records: DataFrame, folder: str) -> StreamJob:
    """Track seen records and links in state, so each micro-batch writes only daily increments."""
    spark = records.sparkSession
    metrics = ChangeTable(
        spark, f"{folder}/{TABLE_FOLDER}", _METRICS_SCHEMA, _sum_daily_counts
    )

    def write_batch(increments: DataFrame, batch_id: int) -> None:
        apply_batch(metrics, _sum_daily_counts(increments), batch_id)

    writer = _count_increments(records).writeStream.foreachBatch(write_batch)
    return StreamJob(spark, folder, writer, metrics.read)


def stream_daily_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Count records, links, missing values and late arrivals per reporting day and pollutant."""
    records = read_table_stream(spark, data_dir, "emission_records")
    job = daily_intake_job(records, output_dir or new_shared_path(spark, "intake"))
    return job.catch_up(state_partitions)
