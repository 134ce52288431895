"""Validate feed records and split them into accepted and quarantine tables."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, lit, when

from kerbside.functions.numbers import is_non_negative
from kerbside.operators.joins import broadcast_if_small, join_broadcast_or_salted
from kerbside.operators.versions import deduplicate_rows
from kerbside.schema import POLLUTANTS, YEARS
from kerbside.sources.sinks import write_parquet
from kerbside.sources.tables import read_table
from kerbside.workspace import new_shared_path

ACCEPTED_TABLE = "accepted_records.parquet"
QUARANTINE_TABLE = "quarantined_records.parquet"


def find_invalid_records(
    records: DataFrame, links: DataFrame, classes: DataFrame, units: DataFrame
) -> DataFrame:
    """Return invalid records with their ``reasons``. Null emissions are valid withdrawals."""
    joined = records
    for key, lookup in {
        "toid": links,
        "emissions_units": units,
        "vehicle_type": classes,
    }.items():
        known_keys = lookup.select(key, lit(True).alias(f"known_{key}"))
        joined = join_broadcast_or_salted(joined, known_keys, [key], "left")
    checks = {
        "toid": col("known_toid"),
        "pollutant": col("pollutant").isin(*POLLUTANTS),
        "units": col("known_emissions_units"),
        "year": col("year").isin(*YEARS),
        "vehicle_type": col("known_vehicle_type"),
        "emissions": col("emissions").isNull() | is_non_negative(col("emissions")),
    }
    failures = {name: ~passed.eqNullSafe(True) for name, passed in checks.items()}
    reasons = array_compact(
        array(*(when(failed, name) for name, failed in failures.items()))
    )
    invalid = joined.filter(reduce(or_, failures.values()))
    return invalid.select(*records.columns, reasons.alias("reasons"))


def record_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each feed record to the accepted or quarantine table and return failure reasons."""
    output_dir = output_dir or new_shared_path(spark, "records")
    records, links, classes, units = (
        read_table(spark, data_dir, name)
        for name in (
            "emission_records",
            "road_links",
            "vehicle_classes",
            "unit_factors",
        )
    )
    invalid = find_invalid_records(records, links, classes, units)
    quarantined = write_parquet(
        deduplicate_rows(invalid), f"{output_dir}/{QUARANTINE_TABLE}"
    )
    rejected_ids = broadcast_if_small(quarantined.select("record_id"))
    accepted = deduplicate_rows(records).join(rejected_ids, "record_id", "left_anti")
    write_parquet(accepted, f"{output_dir}/{ACCEPTED_TABLE}")
    return quarantined.select("record_id", "reasons")
