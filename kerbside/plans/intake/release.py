"""Publish a consolidated inventory in tonnes from all delivered workbooks."""

from __future__ import annotations

import json
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, lit, when

from kerbside import filesystem
from kerbside.functions.names import trim_and_lower
from kerbside.functions.numbers import is_non_negative
from kerbside.operators.joins import join_broadcast_or_salted
from kerbside.operators.versions import latest
from kerbside.plans.intake.workbooks import extract_all_sheet_facts, list_unreadable
from kerbside.schema import HEADER_PREFIX, ID_COLUMNS, POLLUTANTS, VALUE_KEY
from kerbside.sources.sinks import write_parquet
from kerbside.sources.tables import read_table
from kerbside.sources.workbooks import validate_files
from kerbside.workspace import new_shared_path, materialize, run_concurrently

log = logging.getLogger(__name__)

RELEASE_TABLE = "inventory.parquet"
QUARANTINE_TABLE = "quarantined_facts.parquet"
COUNTS_FILE = "release_counts.json"

_ARRIVAL_ORDER = ("received_at", "workbook_id")


def _get_latest_workbooks(workbooks: DataFrame, output_dir: str) -> DataFrame:
    """Return the latest readable workbook per file name and write a report of unreadable ones."""
    checked = materialize(
        validate_files(workbooks).select("file_name", *_ARRIVAL_ORDER, "problem")
    )
    list_unreadable(checked, ["workbook_id", "file_name"], output_dir)
    latest_files = latest(
        checked.filter("problem IS NULL"), ["file_name"], _ARRIVAL_ORDER
    )
    return join_broadcast_or_salted(
        workbooks,
        materialize(latest_files.select("workbook_id")),
        ["workbook_id"],
        "left_semi",
    )


def validate_facts(
    facts: DataFrame, links: DataFrame, classes: DataFrame, units: DataFrame
) -> DataFrame:
    """Return facts for known vehicle classes, adding ``tonnes`` and any failure ``reasons``."""
    header_pattern = rf"(?s)\A{HEADER_PREFIX}(.*)_[0-9]{{4}}\z"
    normalised = (
        facts.filter(col("header_text").rlike(header_pattern))
        .withColumnRenamed("vehicle_type", "header_label")
        .withColumns({name: trim_and_lower(col(name)) for name in ID_COLUMNS})
    )
    vehicle_types = classes.select("header_label", "vehicle_type")
    with_types = join_broadcast_or_salted(normalised, vehicle_types, ["header_label"])
    with_factors = join_broadcast_or_salted(
        with_types, units, ["emissions_units"], "left"
    )
    known_links = links.select("toid", lit(True).alias("registered"))
    checks = {
        "unknown_link": col("registered"),
        "unknown_pollutant": col("pollutant").isin(*POLLUTANTS),
        "unknown_unit": col("factor").isNotNull(),
        "impossible_value": is_non_negative(col("emissions")),
    }
    reasons = (
        when(~passed.eqNullSafe(True), reason) for reason, passed in checks.items()
    )
    return (
        join_broadcast_or_salted(with_factors, known_links, ["toid"], "left")
        .withColumn("tonnes", col("emissions") * col("factor"))
        .withColumn("reasons", array_compact(array(*reasons)))
        .drop("header_label", "factor", "registered")
    )


def release(accepted: DataFrame) -> DataFrame:
    """Sum each key's facts from the latest workbook with that key; count others as superseded."""
    per_workbook = accepted.groupBy(*VALUE_KEY, *_ARRIVAL_ORDER).agg(
        count("*").alias("facts"), F.sum("tonnes").alias("tonnes")
    )
    latest_totals = latest(
        per_workbook, VALUE_KEY, _ARRIVAL_ORDER, F.sum("facts").alias("offered")
    )
    superseded = (col("offered") - col("facts")).alias("superseded")
    return latest_totals.select(
        *VALUE_KEY, "workbook_id", "facts", "tonnes", superseded
    )


def inventory_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one value in tonnes per link, pollutant, class and year from the current workbooks.

    Identifiers are trimmed and lowercased. Facts with an unknown link, pollutant or unit, or an
    invalid value, are quarantined with their lineage columns. The counts file reconciles every
    fact read. All outputs overwrite those of an earlier run.
    """
    output_dir = output_dir or new_shared_path(spark, "release")
    load_table = partial(read_table, spark, data_dir)
    workbooks = _get_latest_workbooks(load_table("inventory_workbooks"), output_dir)
    facts = materialize(
        extract_all_sheet_facts(workbooks.select(*_ARRIVAL_ORDER, "file_bytes"))
    )
    validated = validate_facts(
        facts, *map(load_table, ("road_links", "vehicle_classes", "unit_factors"))
    )
    rejected = validated.filter("size(reasons) > 0").drop("received_at", "tonnes")
    accepted = validated.filter("size(reasons) = 0")
    released, quarantined, read_count = run_concurrently(
        spark,
        [
            partial(write_parquet, release(accepted), f"{output_dir}/{RELEASE_TABLE}"),
            partial(write_parquet, rejected, f"{output_dir}/{QUARANTINE_TABLE}"),
            validated.count,
        ],
    )
    totals = released.selectExpr(
        "sum(superseded) AS superseded", "sum(facts) AS released"
    )
    counts = {"read": read_count, "quarantined": quarantined.count()} | totals.fillna(
        0
    ).first().asDict()
    log.info("Facts of the release: %s", counts)
    filesystem.write_text(
        spark, f"{output_dir}/{COUNTS_FILE}", json.dumps(counts) + "\n"
    )
    return released
