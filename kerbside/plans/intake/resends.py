"""Detect changes between resent workbooks and their previous versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lag, lead, least, posexplode, when

from kerbside.operators.joins import join_broadcast_or_salted
from kerbside.operators.versions import build_version_history
from kerbside.schema import ID_COLUMNS
from kerbside.sources.tables import read_table
from kerbside.sources.workbooks import declared_facts, decode_workbooks
from kerbside.workspace import materialize


def _workbook_versions(decoded: DataFrame) -> DataFrame:
    """Return each readable workbook with the previous and next workbook IDs for its file name."""
    order_by = ["received_at", "workbook_id"]
    readable = decoded.filter("sheets IS NOT NULL").select("file_name", *order_by)
    window_exprs = {"replaces": lag("workbook_id"), "replaced_by": lead("workbook_id")}
    return materialize(
        build_version_history(readable, ["file_name"], order_by, window_exprs)
    )


def _count_matched_values(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Count values per resend and key in the old version, the new version and both."""
    resend_id = when(col("replaces").isNotNull(), col("workbook_id"))
    diff_sides = posexplode(array("replaced_by", resend_id)).alias("is_new", "resend")
    group_keys = ["resend", *ID_COLUMNS, "vehicle_type", "year"]
    return (
        join_broadcast_or_salted(facts, versions, ["workbook_id"])
        .select("*", diff_sides)
        .dropna(subset="resend")
        .groupBy(*group_keys, "emissions")
        .agg(F.sum(1 - col("is_new")).alias("before"), F.sum("is_new").alias("after"))
        .withColumn("both", least("before", "after"))
        .groupBy(*group_keys)
        .agg(*(F.sum(name).alias(name) for name in ("before", "after", "both")))
    )


def compare_resends(workbooks: DataFrame) -> DataFrame:
    """Diff each readable workbook against its previous version. Files sent once are not decoded.

    A key can have multiple rows. Equal values are matched first and counted as unchanged. The rest
    are paired and counted as changed, and any unpaired values count as added or removed.
    """
    resent_files = materialize(
        workbooks.groupBy("file_name").count().filter("count > 1")
    )
    candidates = join_broadcast_or_salted(
        workbooks, resent_files, ["file_name"], "left_semi"
    )
    decoded = materialize(decode_workbooks(candidates))
    versions = _workbook_versions(decoded)

    before = col("before")
    after = col("after")
    both = col("both")
    paired = least(before, after)
    change_exprs = {
        "added": after - paired,
        "removed": before - paired,
        "changed": paired - both,
        "unchanged": both,
    }
    counts = (
        _count_matched_values(declared_facts(decoded, ["workbook_id"]), versions)
        .groupBy(col("resend").alias("workbook_id"))
        .agg(
            *(
                F.sum(expr).alias(change_type)
                for change_type, expr in change_exprs.items()
            )
        )
    )
    return (
        versions.dropna(subset="replaces")
        .join(counts, "workbook_id", "left")
        .fillna(dict.fromkeys(change_exprs, 0))
        .select("file_name", "workbook_id", "replaces", *change_exprs)
    )


def workbook_resend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added, removed, changed and unchanged values for each resent workbook."""
    return compare_resends(read_table(spark, data_dir, "inventory_workbooks"))
