"""Generate the text report with a title, preview rows and total for each summary."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    inline,
    lit,
    struct,
    when,
)

from kerbside import filesystem
from kerbside.functions.labels import format_decimal, total_label
from kerbside.plans.analysis.facts import clean_facts
from kerbside.plans.analysis.summaries import grand_total, union_with_label, summarize
from kerbside.sources.tables import local_table
from kerbside.workspace import new_shared_path

REPORT_FILE = "analysis_report.txt"
TITLE = "Road Emissions Analysis Report"
PREVIEW_ROWS = 5


def _report_line(line_no: Column | int, text: Column | str) -> Column:
    return struct(lit(line_no).alias("line_no"), lit(text).alias("text"))


def _build_section(name: str, summary: DataFrame) -> DataFrame:
    fields = [
        (
            format_decimal(col(column))
            if data_type == "double"
            else col(column).cast("string")
        )
        for column, data_type in summary.drop("position").dtypes
    ]
    position = col("position")
    preview = _report_line(
        position, array_join(array(*fields), "|", null_replacement="")
    )
    line_arrays = [
        array(_report_line(0, f"{name.upper()} ANALYSIS")),
        collect_list(when(position <= PREVIEW_ROWS, preview)),
    ]
    if "sum" in summary.columns:
        total_text = concat(lit("Total emissions: "), total_label(grand_total()))
        line_arrays.append(array(_report_line(PREVIEW_ROWS + 1, total_text)))
    return summary.agg(concat(*line_arrays).alias("lines")).select(inline("lines"))


def build_report_lines(summaries: Mapping[str, DataFrame]) -> DataFrame:
    """Build report rows of ``section``, ``line_no`` and ``text``, at most seven per section."""
    sections = {
        name.upper(): _build_section(name, summary)
        for name, summary in summaries.items()
    }
    return union_with_label(sections, "section")


def write_report(
    spark: SparkSession,
    summaries: Mapping[str, DataFrame],
    output_dir: str,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Write ``analysis_report.txt`` and return the lines of its sections."""
    report = build_report_lines(summaries)
    lines = sorted(report.collect(), key=lambda line: line.line_no)
    blocks = [
        f"{TITLE}\nGenerated on: {generated_at or datetime.now():%Y-%m-%d %H:%M:%S}"
    ]
    for name in summaries:
        blocks.append(
            "\n".join(line.text for line in lines if line.section == name.upper())
        )
    filesystem.write_text(
        spark, f"{output_dir}/{REPORT_FILE}", "\n\n".join(blocks) + "\n"
    )
    return local_table(spark, lines, report.schema)


def summary_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the inventory text report with each summary's title, first five rows and total."""
    summaries = summarize(clean_facts(spark, data_dir))
    return write_report(
        spark, summaries, output_dir or new_shared_path(spark, "report")
    )
