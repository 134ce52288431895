"""Streaming jobs over the feed. Redelivered records are deduplicated however late they arrive."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from kerbside.functions.numbers import is_finite
from kerbside.operators.cleaning import TrimBounds, trim, compute_trim_bounds
from kerbside.operators.statistics import describe_groups
from kerbside.operators.versions import latest
from kerbside.plans.analysis.facts import read_facts
from kerbside.plans.feed.revisions import filter_complete_keys
from kerbside.schema import FACT_COLUMNS, REVISION_ORDER, VALUE_KEY
from kerbside.sources.change_table import ChangeTable
from kerbside.sources.sinks import read_or_build_table
from kerbside.sources.tables import local_table, read_table_stream
from kerbside.streaming.job import (
    TABLE_FOLDER,
    StreamJob,
    append_job,
    apply_batch,
    overwrite_job,
)
from kerbside.workspace import new_shared_path

_BOUNDS_SCHEMA = "lo double, hi double, loaded bigint, present bigint, kept bigint"


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed_keys = pa.table(batch.select(keys)).append_column(
            "_row", [np.arange(len(batch))]
        )
        first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_row", "min")]
        )
        yield batch.take(first_rows["_row_min"].combine_chunks())


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, emitting one row per previously unseen key.

    Streaming ``dropDuplicates`` does no map-side aggregation, so all rows for a hot key would be
    shuffled to one task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """
    deduplicate_batches = partial(_deduplicate_within_batches, keys=list(keys))
    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(keys))


def deduplicate_records(records: DataFrame, *columns: str) -> DataFrame:
    """Select ``record_id`` and ``columns``, deduplicated on ``record_id``."""
    return deduplicate_stream(records.select("record_id", *columns), ["record_id"])


def cleaning_job(
    records: DataFrame, inventory_facts: DataFrame, folder: str
) -> StreamJob:
    """Trim records to bounds persisted on the first run, unaffected by later inventory changes."""
    spark = records.sparkSession
    stored_bounds = read_or_build_table(
        spark,
        f"{folder}/bounds",
        lambda: local_table(
            spark, [astuple(compute_trim_bounds(inventory_facts))], _BOUNDS_SCHEMA
        ),
    )
    trimmed = trim(records, TrimBounds(*stored_bounds.first()))
    return append_job(deduplicate_records(trimmed, *FACT_COLUMNS), folder)


def temporal_summary_job(records: DataFrame, folder: str) -> StreamJob:
    keys = ["year", "pollutant"]
    deduplicated = deduplicate_records(
        records.filter(is_finite("emissions")), *keys, "emissions"
    )
    return overwrite_job(describe_groups(deduplicated, keys), folder)


def latest_values_job(records: DataFrame, folder: str) -> StreamJob:
    """Upsert each batch's changed keys. A key's row with the highest ``versions`` is current."""
    spark = records.sparkSession
    value_columns = ["emissions_units", "emissions", "reported_at"]
    columns = [*VALUE_KEY, "record_id", *value_columns, "versions"]
    deduplicated = deduplicate_records(
        filter_complete_keys(records), *VALUE_KEY, *value_columns
    )
    updates = latest(
        deduplicated, VALUE_KEY, REVISION_ORDER, count("*").alias("versions")
    )
    select_latest = partial(latest, keys=VALUE_KEY, order=["versions"])
    table = ChangeTable(
        spark, f"{folder}/{TABLE_FOLDER}", updates.schema, select_latest
    )
    writer = updates.writeStream.outputMode("update").foreachBatch(
        partial(apply_batch, table)
    )
    return StreamJob(
        spark,
        folder,
        writer,
        lambda: table.read().filter("emissions IS NOT NULL").select(*columns),
    )


def stream_clean_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Append incoming records within the inventory's trim bounds to a fact table."""
    records = read_table_stream(spark, data_dir, "emission_records")
    folder = output_dir or new_shared_path(spark, "clean-facts")
    job = cleaning_job(records, read_facts(spark, data_dir), folder)
    return job.catch_up(state_partitions)


def stream_temporal_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain the count, sum, mean and spread of reported values per year and pollutant."""
    records = read_table_stream(spark, data_dir, "emission_records")
    job = temporal_summary_job(
        records, output_dir or new_shared_path(spark, "temporal")
    )
    return job.catch_up(state_partitions)


def stream_latest_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Track the latest value per link, pollutant, class and year, regardless of arrival order."""
    records = read_table_stream(spark, data_dir, "emission_records")
    job = latest_values_job(records, output_dir or new_shared_path(spark, "latest"))
    return job.catch_up(state_partitions)
