"""Streaming alerts for incoming values that deviate from the inventory baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from kerbside.functions.names import measure_index, quoted
from kerbside.functions.numbers import is_finite
from kerbside.operators.joins import join_broadcast_or_salted
from kerbside.schema import FACT_COLUMNS, ID_COLUMNS, class_measures
from kerbside.sources.change_table import ChangeTable
from kerbside.sources.keyed_table import KeyedTable, estimate_bucket_count
from kerbside.sources.tables import read_table, read_table_stream
from kerbside.streaming.job import TABLE_FOLDER, StreamJob, apply_batch
from kerbside.streaming.records import deduplicate_records
from kerbside.workspace import cached, new_shared_path

ALERT_FACTOR = 2

_ALERT_SCHEMA = (
    "record_id bigint, toid string, pollutant string, emissions_units string, year int, "
    "vehicle_type string, emissions double, lowest double, highest double, side string"
)


def build_baseline(inventory: DataFrame) -> DataFrame:
    """Compute arrays of each measure's ``lowest`` and ``highest`` per link, pollutant and unit.

    Only finite, positive values are included. Measure names are stored in the column metadata, so
    a persisted baseline stays readable when columns are added to the inventory.
    """
    columns = [measure.column for measure in class_measures(inventory.columns)]
    valid_exprs = [
        f"if({c} > 0 AND {c} < double('Infinity'), {c}, NULL)"
        for c in map(quoted, columns)
    ]

    def aggregate_measures(agg_func: str, name: str) -> Column:
        array = F.expr(
            f"array({', '.join(f'{agg_func}({expr})' for expr in valid_exprs)})"
        )
        return array.alias(name, metadata={"measures": columns})

    grouped = inventory.dropna(subset=ID_COLUMNS).groupBy(*ID_COLUMNS)
    return grouped.agg(
        aggregate_measures("min", "lowest"), aggregate_measures("max", "highest")
    )


def find_deviations(records: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return records above twice their baseline maximum or below half their baseline minimum."""
    measure_idx = measure_index(
        class_measures(baseline.schema["lowest"].metadata["measures"])
    )
    value = col("emissions")
    side = when(value > ALERT_FACTOR * col("highest"), "high").when(
        value < col("lowest") / ALERT_FACTOR, "low"
    )
    finite_records = records.filter(is_finite(value)).withColumn("measure", measure_idx)
    return (
        join_broadcast_or_salted(finite_records, baseline, ID_COLUMNS)
        .withColumns(
            {name: col(name)[col("measure")] for name in ("lowest", "highest")}
        )
        .select("record_id", *FACT_COLUMNS, "lowest", "highest", side.alias("side"))
        .dropna(subset="side")
    )


def alerts_job(records: DataFrame, inventory: DataFrame, folder: str) -> StreamJob:
    """Append an alert for each deviating record. The baseline is persisted on the first run.

    Records are deduplicated in streaming state, and each micro-batch looks up only its own links in
    the baseline, so its cost does not grow with the inventory or the number of past alerts.
    """
    spark = records.sparkSession
    baseline = KeyedTable(spark, f"{folder}/baseline", ID_COLUMNS)
    baseline.create(build_baseline(inventory), estimate_bucket_count(inventory))
    alerts = ChangeTable(spark, f"{folder}/{TABLE_FOLDER}", _ALERT_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as cached_batch:
            batch_keys = cached_batch.select(*ID_COLUMNS).distinct()
            batch_baseline = join_broadcast_or_salted(
                baseline.read_near(cached_batch), batch_keys, ID_COLUMNS, "left_semi"
            )
            with cached(batch_baseline) as cached_baseline:
                apply_batch(
                    alerts, find_deviations(cached_batch, cached_baseline), batch_id
                )

    deduplicated = deduplicate_records(
        records.filter(is_finite("emissions")), *FACT_COLUMNS
    )
    return StreamJob(
        spark, folder, deduplicated.writeStream.foreachBatch(write_batch), alerts.read
    )


def stream_revision_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Flag incoming values that are more than double or less than half the inventory baseline."""
    records = read_table_stream(spark, data_dir, "emission_records")
    inventory = read_table(spark, data_dir, "link_inventory")
    job = alerts_job(records, inventory, output_dir or new_shared_path(spark, "alerts"))
    return job.catch_up(state_partitions)
