"""Run the analysis pipeline end to end, from a directory of workbooks to all outputs."""

from __future__ import annotations

import json
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbside import filesystem
from kerbside.operators.boxes import compute_bounds_and_quartiles
from kerbside.plans.analysis.charts import write_chart_tables
from kerbside.plans.analysis.facts import trim_and_report
from kerbside.plans.analysis.report import write_report
from kerbside.plans.analysis.summaries import (
    STACKED_COLUMNS,
    compute_base_moments,
    roll_up_summaries,
    save_summaries,
    union_with_label,
)
from kerbside.plans.intake.workbooks import list_unreadable
from kerbside.schema import DECLARED_SCHEMA
from kerbside.sources.archive import restore_workbooks
from kerbside.sources.workbooks import (
    declared_facts,
    decode_workbooks,
    read_workbook_files,
)
from kerbside.workspace import new_shared_path, materialize, run_concurrently

COUNTS_FILE = "fact_counts.json"


def run_analysis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    schema: StructType = DECLARED_SCHEMA,
    all_sheets: bool = False,
    relative_error: float = 0.0,
) -> dict[str, DataFrame]:
    """Analyse the .xlsx files under ``input_dir`` and return the four summaries keyed by name.

    Writes the summaries (CSV and Parquet), eight chart tables, text report, fact counts and a list
    of unreadable files to ``output_dir``, overwriting output from earlier complete or partial
    runs. The workbooks are decoded once, and all outputs use the same trim bounds.
    """
    files = read_workbook_files(spark, input_dir)
    decoded = materialize(decode_workbooks(files, schema, all_sheets))
    raw_facts = declared_facts(decoded, schema=schema)
    bounds, quartiles = compute_bounds_and_quartiles(
        raw_facts, ["pollutant"], relative_error=relative_error
    )
    filesystem.write_text(
        spark, f"{output_dir}/{COUNTS_FILE}", json.dumps(asdict(bounds)) + "\n"
    )
    facts = trim_and_report(raw_facts, bounds)
    moments = compute_base_moments(facts)
    summaries = roll_up_summaries(moments)
    run_concurrently(
        spark,
        [
            partial(write_chart_tables, facts, quartiles, moments, output_dir),
            partial(list_unreadable, decoded, ["file_name"], output_dir),
            partial(save_summaries, spark, summaries, output_dir),
            partial(write_report, spark, summaries, output_dir),
        ],
    )
    return summaries


def emissions_analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full analysis on the archived workbooks and return the union of its summaries."""
    output_dir = output_dir or new_shared_path(spark, "analysis")
    summaries = run_analysis(spark, restore_workbooks(spark, data_dir), output_dir)
    return union_with_label(summaries).select("analysis", "position", *STACKED_COLUMNS)
