"""Incrementally load new and resent workbooks into a stored fact table."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from kerbside.functions.dates import month_start
from kerbside.operators.joins import broadcast_if_small, join_broadcast_or_salted
from kerbside.schema import FACT_COLUMNS
from kerbside.sources.change_table import ChangeTable
from kerbside.sources.tables import read_table
from kerbside.sources.workbooks import declared_facts, decode_workbooks
from kerbside.workspace import new_shared_path, materialize

_LEDGER_SCHEMA = (
    "load_id string, workbook_id bigint, file_name string, received_at timestamp_ntz, "
    "problem string"
)
_FACT_SCHEMA = (
    "load_id string, workbook_id bigint, file_name string, row_no int, toid string, "
    "pollutant string, emissions_units string, year int, vehicle_type string, emissions double"
)
_LINEAGE_COLUMNS = ("load_id", "workbook_id", "file_name")


class WorkbookStore:
    """Stores facts from the latest readable workbook per file name, and a ledger of all workbooks.

    A load writes its facts first, then commits by writing its ledger entries. Only facts referenced
    by the ledger are current, so an interrupted load has no visible effect and is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.ledger = ChangeTable(spark, f"{path}/ledger", _LEDGER_SCHEMA)
        self.facts = ChangeTable(
            spark, f"{path}/facts", _FACT_SCHEMA, self._of_current_files
        )

    def current_files(self) -> DataFrame:
        """Return the latest readable workbook and count of readable ``versions`` per file name."""
        latest = F.max(struct("received_at", "workbook_id", "load_id"))
        return (
            self.ledger.read()
            .filter("problem IS NULL")
            .groupBy("file_name")
            .agg(latest.alias("latest"), count("*").alias("versions"))
            .select("file_name", "latest.workbook_id", "latest.load_id", "versions")
        )

    def _of_current_files(self, facts: DataFrame) -> DataFrame:
        join_keys = ["workbook_id", "load_id"]
        return join_broadcast_or_salted(
            facts, self.current_files().select(join_keys), join_keys, "left_semi"
        )

    def not_loaded(self, workbooks: DataFrame) -> DataFrame:
        loaded_ids = broadcast_if_small(self.ledger.read().select("workbook_id"))
        return workbooks.join(loaded_ids, "workbook_id", "left_anti")

    def load(self, workbooks: DataFrame) -> None:
        """Decode and store workbooks, skipping any that are already loaded."""
        load_id = uuid4().hex
        files = self.not_loaded(workbooks).withColumn("load_id", lit(load_id))
        decoded = decode_workbooks(
            files.select(*_LINEAGE_COLUMNS, "received_at", "file_bytes")
        ).persist()
        try:
            facts = declared_facts(decoded, [*_LINEAGE_COLUMNS, "row_no"])
            self.facts.apply(
                load_id, facts.select(*_LINEAGE_COLUMNS, "row_no", *FACT_COLUMNS)
            )
            entries = decoded.filter("row_no IS NULL").select(
                *_LINEAGE_COLUMNS, "received_at", "problem"
            )
            self.ledger.apply(load_id, entries.hint("rebalance"))
        finally:
            decoded.unpersist()

    def load_by_month(self, workbooks: DataFrame) -> None:
        """Load all new workbooks in one batch per calendar month of ``received_at``."""
        new_workbooks = self.not_loaded(workbooks).withColumn(
            "month", month_start("received_at")
        )
        pending = materialize(new_workbooks, partition_by="month")
        for (month,) in sorted(pending.select("month").distinct().collect()):
            self.load(pending.filter(col("month") == month))
        self.facts.compact_if_due()
        self.ledger.compact_if_due()

    def contents(self) -> DataFrame:
        """Return the version count, fact count and total emissions for each current file."""
        workbook_totals = (
            self.facts.read()
            .groupBy("workbook_id")
            .agg(count("*").alias("facts"), F.sum("emissions").alias("total"))
        )
        return (
            self.current_files()
            .join(workbook_totals, "workbook_id", "left")
            .fillna({"facts": 0})
            .select("file_name", "workbook_id", "versions", "facts", "total")
        )


def workbook_incremental_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load archived workbooks into the fact table and return a per-file summary.

    A resent file replaces the facts from its previous version only if it is readable.
    """
    store = WorkbookStore(spark, output_dir or new_shared_path(spark, "workbook-store"))
    store.load_by_month(read_table(spark, data_dir, "inventory_workbooks"))
    return store.contents()
