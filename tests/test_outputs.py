import csv
import logging
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from kerbside.operators import joins
from kerbside.operators.matrices import get_column_labels, pivot_to_matrix
from kerbside.plans.analysis import charts
from kerbside.plans.analysis.facts import (
    clean_facts,
    fact_counts,
    read_facts,
    sql_view,
    unpivot_long,
)
from kerbside.plans.analysis.report import summary_report, write_report
from kerbside.plans.analysis.summaries import (
    POLLUTANT,
    VEHICLE,
    save_results,
    summarize,
)
from kerbside.plans.audits.records import record_validation
from kerbside.plans.feed.publishing import chart_matrices_export, sorted_facts_export
from kerbside.sources.sinks import write_csv
from kerbside.sources.tables import local_table
from tests.support.compare import assert_matches_sql, assert_rows, sql_rows
from tests.support.work import with_row_counter

FACT_SCHEMA = "pollutant string, vehicle_type string, year int, emissions double"


def read_csv_rows(output_path):
    rows = []
    for path in (
        sorted(output_path.glob("*.csv")) if output_path.is_dir() else [output_path]
    ):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    values = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        'a"b',
        "a\\",
        '\\"',
        "#a",
        "null",
        "CO₂",
    ]
    values += ["a\nb", "a\r\nb", "a\rb", "\t", "a\r", "\n"]
    rows = list(enumerate(values))
    stored_df = write_csv(
        local_table(spark, rows, "id int, text string"), str(tmp_path / "out")
    )
    assert_rows(stored_df, rows)
    assert [row["text"] for row in read_csv_rows(tmp_path / "out")] == [
        text or "" for text in values
    ]


def test_saved_summaries_are_sorted_and_overwrite_previous_output(
    spark, sample_dir, awkward_dir, tmp_path
):
    save_results(spark, sample_dir, str(tmp_path))
    save_results(spark, awkward_dir, str(tmp_path))
    for name, query_name in {
        "temporal": "temporal_summary",
        "vehicle": "vehicle_summary",
        "pollutant": "pollutant_summary",
        "top_contributors": "top_contributors",
    }.items():
        expected = sorted(
            sql_rows(query_name, awkward_dir), key=lambda row: row.pop("position")
        )
        assert (tmp_path / f"{name}_analysis.csv").is_file()
        actual = read_csv_rows(tmp_path / f"{name}_analysis.csv")
        assert list(actual[0]) == list(expected[0])
        for column in list(expected[0])[:2]:
            assert [row[column] for row in actual] == [
                str(row[column] or "") for row in expected
            ]
        assert (
            pq.read_table(tmp_path / f"{name}_analysis.parquet").to_pylist() == expected
        )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_sorted_export_preserves_global_order_across_part_files(
    spark, awkward_dir, tmp_path, many_tasks, settings, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    row_count = sorted_facts_export(spark, awkward_dir, str(tmp_path)).count()
    csv_dir = tmp_path / "sorted_facts.csv"
    assert len(list(csv_dir.glob("*.csv"))) > 4
    assert [int(row["position"]) for row in read_csv_rows(csv_dir)] == list(
        range(1, row_count + 1)
    )


def test_report_totals_rounded_sums_and_renders_null_as_empty(spark, tmp_path):
    rows = [("nox", "taxi", year, 0.004) for year in (2019, 2025)] + [
        (None, "bus", 2019, 1234.5)
    ]
    summaries = summarize(local_table(spark, rows, FACT_SCHEMA))
    write_report(spark, summaries, str(tmp_path), datetime(2024, 7, 1, 9, 5))
    sections = (tmp_path / "analysis_report.txt").read_text().split("\n\n")
    assert sections[0].endswith("\nGenerated on: 2024-07-01 09:05:00")
    assert sections[1].splitlines() == [
        "TEMPORAL ANALYSIS",
        "2019||1234.50|1234.50|",
        "2019|nox|0.00|0.00|",
        "2025|nox|0.00|0.00|",
        "Total emissions: 1,234.50",
    ]
    titles = [section.split()[0] for section in sections[2:]]
    assert titles == ["VEHICLE", "POLLUTANT", "TOP_CONTRIBUTORS"]


def test_summary_report_overwrites_previous_report(
    spark, sample_dir, empty_dir, tmp_path
):
    summary_report(spark, sample_dir, str(tmp_path))
    summary_report(spark, empty_dir, str(tmp_path))
    report = (tmp_path / "analysis_report.txt").read_text()
    assert re.search(
        r"^Generated on: \d{4}-\d\d-\d\d \d\d:\d\d:\d\d$", report, re.MULTILINE
    )
    assert "|" not in report


def test_chart_tables_use_null_for_missing_values(spark):
    vehicle_df = VEHICLE.of(
        local_table(spark, [("nox", "taxi", 2019, 0.0)], FACT_SCHEMA)
    )
    assert_rows(charts.vehicle_year_matrix(vehicle_df), [("taxi", 0.0, None, None, [])])
    assert_rows(charts.class_shares(vehicle_df), [("taxi", 0.0, None, None)])


def test_matrix_lists_pollutants_without_a_pivot_column(spark):
    rows = [(name, "taxi", 2019, 1.0) for name in ("nox", "NOx", None)]
    matrix = charts.year_pollutant_matrix(
        POLLUTANT.of(local_table(spark, rows, FACT_SCHEMA)), ["nox"]
    )
    assert_rows(matrix, [(2019, 1.0, [(None, 1.0), ("NOx", 1.0)])])


def test_pivot_labels_get_unique_columns_and_round_trip_through_parquet(
    spark, tmp_path
):
    labels = [None, "", "NOx", "None", "Year", "a.`b", "co2", "column_1", "nox"]
    rows = [(label, "taxi", 2019, float(i)) for i, label in enumerate(labels)]
    wide_df = pivot_to_matrix(
        local_table(spark, rows[::-1], FACT_SCHEMA), "year", "pollutant", "emissions"
    )
    wide_df.write.parquet(str(tmp_path / "wide"))
    stored_df = spark.read.parquet(str(tmp_path / "wide"))
    assert (
        list(get_column_labels(stored_df).values()) == labels
        and "co2" in stored_df.columns
    )
    assert_rows(stored_df, [(2019, *(row[3] for row in rows))])


def test_matrix_export_overwrites_previous_schema(
    spark, sample_dir, awkward_dir, tmp_path
):
    chart_matrices_export(spark, awkward_dir, str(tmp_path))
    cells_df = chart_matrices_export(spark, sample_dir, str(tmp_path))
    assert_matches_sql(cells_df, "chart_matrix_cells", sample_dir)


@pytest.mark.parametrize(
    "job, scans",
    [
        (charts.box_stats, 3),
        (charts.box_outliers, 3),
        (charts.violin_inner_box, 3),
        (charts.chart_tables_export, 5),
    ],
)
def test_charts_share_fact_table_scans(spark, sample_dir, monkeypatch, job, scans):
    facts_df = read_facts(spark, sample_dir)
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        charts, "read_facts", lambda *_: with_row_counter(facts_df, rows_read)
    )
    job(spark, sample_dir).collect()
    assert rows_read.value == scans * facts_df.count()


def test_class_shares_round_half_up(spark):
    vehicle_df = local_table(
        spark, [("a", 0.29), ("b", 19.71)], "vehicle_type string, sum double"
    )
    shares_df = charts.class_shares(vehicle_df)
    assert_rows(shares_df, [("a", 0.29, 1.5, "1.5%"), ("b", 19.71, 98.6, "98.6%")])


def test_sql_view_runs_ad_hoc_query(spark, sample_dir, awkward_dir):
    query = "SELECT count(*) FROM emissions_data"
    for data_dir in (sample_dir, awkward_dir):
        expected_count = len(sql_rows("clean_facts", data_dir))
        assert_rows(sql_view(spark, data_dir, query), [(expected_count,)])


def test_fact_counts_are_logged_and_attached(spark, awkward_dir, caplog):
    with caplog.at_level(logging.INFO, "kerbside"):
        loaded_df = unpivot_long(spark, awkward_dir)
        cleaned_df = clean_facts(spark, awkward_dir)
    assert f"Loaded {loaded_df.count()} facts" in caplog.text
    assert f"Kept {cleaned_df.count()} facts" in caplog.text
    assert fact_counts(loaded_df)["loaded"] == loaded_df.count()
    assert fact_counts(cleaned_df)["kept"] == cleaned_df.count()


def test_every_record_is_accepted_or_quarantined_unmodified(
    spark, awkward_dir, tmp_path
):
    record_validation(spark, awkward_dir, str(tmp_path))
    accepted_df = spark.read.parquet(str(tmp_path / "accepted_records.parquet"))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantined_records.parquet"))
    expected = [
        tuple(row.values()) for row in sql_rows("distinct_records", awkward_dir)
    ]
    assert_rows(accepted_df.unionByName(quarantined_df.drop("reasons")), expected)
