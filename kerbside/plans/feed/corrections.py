"""Upsert feed corrections into a stored long-format inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, struct

from kerbside.functions.dates import month_start
from kerbside.operators.versions import latest
from kerbside.plans.analysis.facts import read_facts
from kerbside.plans.feed.revisions import filter_complete_keys
from kerbside.schema import FACT_COLUMNS, REVISION_ORDER, VALUE_KEY
from kerbside.sources.keyed_table import MIN_BUCKETS, KeyedTable, estimate_bucket_count
from kerbside.sources.tables import read_table
from kerbside.workspace import new_shared_path, materialize

_COLUMNS = (*FACT_COLUMNS, *REVISION_ORDER)
_PRECEDENCE_COLUMNS = (*REVISION_ORDER, "emissions_units", "emissions")


def _upsert_records(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Keep the latest record per key, replacing that key's older records and initial facts.

    ``records`` must have one row per key. Both joins use the full key, so they are bucket-local.
    """
    old = stored.alias("old")
    new = records.alias("new")
    key_conditions = [col(f"old.{key}") == col(f"new.{key}") for key in VALUE_KEY]
    old_version, new_version = (
        struct(*(f"{side}.{name}" for name in _PRECEDENCE_COLUMNS))
        for side in ("old", "new")
    )
    keep_old = col("old.record_id").isNotNull() & (old_version >= new_version)
    retained = old.join(new, [*key_conditions, ~keep_old], "left_anti")
    return retained.unionByName(
        new.join(old.hint("merge"), [*key_conditions, keep_old], "left_anti")
    )


class CorrectedInventory:
    """A long-format fact table maintained by inserts, updates and deletes from the feed.

    Each batch rewrites the buckets containing its keys, so the stored table is always current.
    Withdrawals are kept as tombstones (rows with null emissions), so a late-arriving older record
    cannot restore a deleted key. The result does not depend on how records are batched.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, VALUE_KEY)

    def start_from(self, facts: DataFrame, num_buckets: int = MIN_BUCKETS) -> None:
        """Initialise the table with ``facts``, unless an earlier run has already done so."""
        initial_facts = facts.filter("emissions IS NOT NULL").selectExpr(
            *FACT_COLUMNS,
            "CAST(NULL AS timestamp_ntz) AS reported_at",
            "CAST(NULL AS bigint) AS record_id",
        )
        self.table.create(initial_facts, num_buckets)

    def apply(self, batch_id: str, records: DataFrame) -> None:
        """Merge a batch of records, skipping it if ``batch_id`` has already been applied."""
        if batch_id not in self.table.version().batches:
            updates = latest(
                filter_complete_keys(records).select(*_COLUMNS),
                VALUE_KEY,
                REVISION_ORDER,
            )
            self.table.merge(batch_id, updates, _upsert_records)

    def apply_by_month(self, records: DataFrame) -> None:
        """Merge records in one batch per calendar month of ``received_at``.

        Batch IDs are derived from batch contents, so a month with new records since the last run
        is merged again while the others are skipped.
        """
        with_month = records.withColumn("month", month_start("received_at"))
        batch_id_expr = concat_ws("-", "month", count("*"), F.max("record_id"))
        applied_batches = self.table.version().batches
        pending_batches = {
            month: batch_id
            for month, batch_id in sorted(
                with_month.groupBy("month").agg(batch_id_expr).collect()
            )
            if batch_id not in applied_batches
        }
        if pending_batches:
            pending_records = materialize(
                with_month.filter(col("month").isin(*pending_batches)),
                partition_by="month",
            )
            for month, batch_id in pending_batches.items():
                self.apply(batch_id, pending_records.filter(col("month") == month))

    def facts(self) -> DataFrame:
        """Return the current facts. ``record_id`` is null for unrevised initial facts."""
        return (
            self.table.read()
            .filter("emissions IS NOT NULL")
            .select(*FACT_COLUMNS, "record_id")
        )


def corrections_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed's new values, corrections and withdrawals into the long-format inventory."""
    inventory = CorrectedInventory(
        spark, output_dir or new_shared_path(spark, "inventory")
    )
    records = read_table(spark, data_dir, "emission_records")
    num_buckets = estimate_bucket_count(
        read_table(spark, data_dir, "link_inventory"), records
    )
    inventory.start_from(read_facts(spark, data_dir), num_buckets)
    inventory.apply_by_month(records)
    return inventory.facts()
