import json
import logging
import math
import re
import statistics
import time
from collections import defaultdict
from datetime import datetime
from unittest import mock

import pytest

from kerbside import filesystem
from kerbside.plans.analysis import run
from kerbside.plans.analysis.run import emissions_analysis_run, run_analysis
from kerbside.plans.analysis.steps import scan_workbooks
from kerbside.plans.intake.incremental import WorkbookStore, workbook_incremental_load
from kerbside.plans.intake.release import inventory_release
from kerbside.plans.intake.resends import workbook_resend_changes
from kerbside.plans.intake.workbooks import (
    ingest_wide,
    workbook_facts_all_sheets,
    workbook_ingest,
    workbook_validation,
)
from kerbside.schema import DECLARED_SCHEMA, workbook_schema
from kerbside.sources import archive, xlsx
from kerbside.sources import workbooks as workbook_source
from kerbside.sources.change_table import ChangeTable
from kerbside.sources.tables import read_table
from kerbside.sources.workbooks import read_workbook_files, watch_workbook_files
from kerbside.sources.xlsx import READ_ERRORS, Workbook
from kerbside.streaming.job import append_job
from kerbside.streaming.workbooks import stream_workbook_summary, workbook_summary_job
from tests.support.compare import assert_rows, group_values, round_half_up
from tests.support.tables import read_rows, write_tables
from tests.support.work import with_row_counter
from tests.support.workbooks import (
    reference_read_workbook,
    build_sheet_xml,
    build_workbook,
)

DECLARED_HEADERS = DECLARED_SCHEMA.names
IDS = DECLARED_HEADERS[:3]
MEASURES = DECLARED_HEADERS[3:]


def build_taxi_workbook(*values):
    return build_workbook(
        build_sheet_xml(["pollutant", "Road_Taxi_2019"], *(["nox", v] for v in values))
    )


def make_workbook_row(workbook_id, content, file_name="a.xlsx", month=1):
    return {
        "workbook_id": workbook_id,
        "file_name": file_name,
        "received_at": datetime(2024, month, 1),
        "file_bytes": content,
    }


@pytest.fixture(scope="module")
def sample_dir(data_root):
    """Return the path to the largest sample, the only one with every kind of invalid workbook."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def samples(sample_dir):
    files = read_rows(sample_dir, "inventory_workbooks")
    return [
        file | {"tabs": reference_read_workbook(file["file_bytes"])} for file in files
    ]


def data_rows(files, tabs=1):
    for file in files:
        for sheet_no, sheet in enumerate((file["tabs"] or [])[:tabs], start=1):
            for row_no, row in sheet.items():
                if row_no > 1:
                    yield file["workbook_id"], sheet_no, row_no, row


def typed(row):
    measures = (
        row.get(name) if isinstance(row.get(name), float) else None for name in MEASURES
    )
    return (*map(row.get, IDS), *measures)


def declared_facts(files):
    return [
        {
            "pollutant": row.get("pollutant"),
            "vehicle_type": name[5:-5],
            "year": int(name[-4:]),
            "value": row[name],
        }
        for *_, row in data_rows(files)
        for name in MEASURES
        if isinstance(row.get(name), float)
    ]


def rounded(*values):
    return [None if value is None else float(round_half_up(value)) for value in values]


def test_ingest_reads_first_sheet_of_sample_workbooks(spark, sample_dir, samples):
    rows = [
        (workbook_id, row_no, *typed(row))
        for workbook_id, _, row_no, row in data_rows(samples)
    ]
    assert_rows(
        workbook_ingest(spark, sample_dir), [r for r in rows if set(r[2:]) != {None}]
    )


def test_scan_reads_all_sheets_of_sample_workbooks(spark, sample_dir, samples):
    rows = [(*row_key, *typed(row)) for *row_key, row in data_rows(samples, tabs=None)]
    assert_rows(
        scan_workbooks(spark, sample_dir), [r for r in rows if set(r[3:]) != {None}]
    )


def test_sample_facts_include_all_sheets_and_measures(spark, sample_dir, samples):
    expected = []
    for *row_key, row in data_rows(samples, tabs=None):
        for header, value in row.items():
            if header.startswith("Road_") and isinstance(value, float):
                _, *vehicle_parts, suffix = header.split("_")
                year = int(suffix) if suffix.strip().isdigit() else None
                ids = map(row.get, IDS)
                expected.append(
                    (*row_key, header, *ids, year, "_".join(vehicle_parts), value)
                )
    assert_rows(workbook_facts_all_sheets(spark, sample_dir), expected)


def test_sample_streaming_summary_matches_reference(spark, sample_dir, samples):
    groups = group_values(declared_facts(samples), ["vehicle_type", "year"], "value")
    expected = [
        (*key, *rounded(sum(v), sum(v) / len(v)), len(v)) for key, v in groups.items()
    ]
    assert_rows(stream_workbook_summary(spark, sample_dir), expected)


def test_sample_resends_replace_earlier_versions(spark, sample_dir, samples):
    expected = []
    for name in {file["file_name"] for file in samples if file["tabs"]}:
        versions = [
            file for file in samples if file["tabs"] and file["file_name"] == name
        ]
        latest = max(
            versions, key=lambda file: (file["received_at"], file["workbook_id"])
        )
        values = [fact["value"] for fact in declared_facts([latest])]
        total = sum(values) if values else None
        expected.append(
            (name, latest["workbook_id"], len(versions), len(values), total)
        )
    assert_rows(workbook_incremental_load(spark, sample_dir), expected)


def test_sample_validation_matches_reference(spark, sample_dir, samples):
    expected = []
    for file in samples:
        identical_files = [
            other for other in samples if other["file_bytes"] == file["file_bytes"]
        ]
        original_id = min(other["workbook_id"] for other in identical_files)
        validation_result = ["unreadable"] + [None] * 5
        if file["tabs"]:
            headers, rows = set(file["tabs"][0].get(1, ())), [
                row for *_, row in data_rows([file])
            ]
            missing = len(set(DECLARED_HEADERS) - headers)
            extra = len(headers - set(DECLARED_HEADERS))
            non_numeric = sum(
                isinstance(row.get(name), str) for row in rows for name in MEASURES
            )
            status = "missing_columns" if missing else "ok" if rows else "empty"
            validation_result = [
                status,
                len(file["tabs"]),
                len(rows),
                missing,
                extra,
                non_numeric,
            ]
        duplicate_of = None if original_id == file["workbook_id"] else original_id
        expected.append((file["workbook_id"], *validation_result, duplicate_of))
    assert_rows(workbook_validation(spark, sample_dir), expected)


def test_sample_analysis_matches_reference(spark, sample_dir, samples):
    facts = declared_facts(samples)
    sorted_values = sorted(fact["value"] for fact in facts)
    n = len(facts)
    p01 = sorted_values[(n + 99) // 100 - 1]
    p99 = sorted_values[(99 * n + 99) // 100 - 1]
    facts = [fact for fact in facts if p01 <= fact["value"] <= p99]
    result_df = emissions_analysis_run(spark, sample_dir)
    expected = []
    for analysis, columns in {
        "temporal": ["year", "pollutant", "sum", "mean", "std"],
        "vehicle": ["vehicle_type", "year", "sum", "mean", "count"],
        "pollutant": ["pollutant", "year", "sum", "mean", "std"],
        "top_contributors": ["vehicle_type", "pollutant", "emissions"],
    }.items():
        rows = []
        for key, values in group_values(facts, columns[:2], "value").items():
            std = statistics.stdev(values) if len(values) > 1 else None
            total, mean, std = rounded(sum(values), statistics.fmean(values), std)
            row = {
                "sum": total,
                "mean": mean,
                "std": std,
                "count": len(values),
                "emissions": total,
            }
            row = {name: (row | dict(zip(columns, key)))[name] for name in columns}
            rows.append(
                (
                    -row.get("emissions", 0),
                    [(part is not None, part) for part in key],
                    row,
                )
            )
        for position, (*_, row) in enumerate(sorted(rows), start=1):
            expected.append((analysis, position, *map(row.get, result_df.columns[2:])))
    assert_rows(result_df, expected)


def test_ingest_parses_all_cell_encodings(spark, tmp_path):
    shared_strings = (
        "<si><t>TOID</t></si><si><t/></si>"
        "<si><r><t> n</t></r><r><rPr/><t>ox_x000D_</t></r><rPh><t>hint</t></rPh></si>"
    )
    headers = ["Road_Taxi_2019", "pollutant", "Road_Taxi_2019", "Notes"]
    sheet_xml = build_sheet_xml([None, *headers]).replace(
        ">", '><c r="A1" t="s"><v>0</v></c>', 1
    ) + (
        '<row r="2"><c r="A2"><v>007</v></c><c r="B2"><f>1+1</f><v>2</v></c>'
        '<c r="C2" t="s"><v>2</v></c><c r="D2"><v>99</v></c></row>'
        '<row r="5"><c t="str"><f>A1</f><v>x</v></c><c t="inlineStr"><is><t>12</t></is></c></row>'
        '<row><c r="A6" t="s"><v>1</v></c><c r="B6" t="n"><v>-1.5E-3</v></c><c r="C6"/></row>'
        '<row r="7"><c r="B7" t="b"><v>1</v></c></row>'
        '<row r="8"><c r="B8" t="e"><v>#DIV/0!</v></c><c r="E8"><v>4</v></c></row>'
        '<row r="9"><c r="B9"><f>A1</f></c></row>'
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a b%.XLSX").write_bytes(
        build_workbook(sheet_xml, build_sheet_xml(["x"]), shared=shared_strings)
    )
    files_df = read_workbook_files(spark, str(tmp_path / "in"))
    schema = workbook_schema(["Taxi"], [2019, 2025])
    assert_rows(
        ingest_wide(files_df, str(tmp_path / "out"), schema),
        [
            ("a b%.XLSX", 2, "007", " nox\r", None, 2.0, None),
            ("a b%.XLSX", 5, "x", None, None, None, None),
            ("a b%.XLSX", 6, None, None, None, -0.0015, None),
        ],
    )
    assert spark.read.csv(
        str(tmp_path / "out/unreadable_workbooks.csv"), header=True
    ).isEmpty()


@pytest.mark.parametrize(
    "first_row", ['<row r="1">{}</row>', '<row r="2">{}</row>', "<row/>", ""]
)
def test_sheet_splits_contain_each_data_row_exactly_once(first_row, monkeypatch):
    monkeypatch.setattr(xlsx, "BLOCK_BYTES", 64)
    cell = '<c t="str"><v><![CDATA[</row><row r="9">]]></v></c>'
    numbered_rows = (
        f'<row r="{10 * n}">{cell}</row><row/><row>{cell}</row>' for n in range(1, 12)
    )
    workbook = Workbook(
        build_workbook(
            first_row.format(cell) + f"<row>{cell}</row>" + "".join(numbered_rows)
        )
    )
    all_rows = list(workbook.rows(workbook.sheets[0]))
    assert [row_no for row_no, _ in all_rows[-3:]] == [102, 110, 112]
    for num_splits in (2, 5, 40):
        splits = [
            list(workbook.rows(workbook.sheets[0], i, num_splits))
            for i in range(num_splits)
        ]
        assert [r for rows in splits for r in rows if r[0] > 1] == [
            r for r in all_rows if r[0] > 1
        ]
        for rows in splits:
            assert [r for r in rows if r[0] == 1] == [r for r in all_rows if r[0] == 1]


def test_decoded_rows_are_independent_of_split_size(spark, sample_dir, monkeypatch):
    files_df = read_table(spark, sample_dir, "inventory_workbooks")
    monkeypatch.setattr(workbook_source, "PIECE_BYTES", 1000)
    split_df = workbook_source.decode_workbooks(files_df, all_sheets=True)
    monkeypatch.setattr(workbook_source, "PIECE_BYTES", 10**9)
    assert_rows(
        split_df, workbook_source.decode_workbooks(files_df, all_sheets=True).collect()
    )


def test_streaming_and_batch_decoding_use_same_plan(spark, tmp_path):
    for reader in (read_workbook_files, watch_workbook_files):
        decoded_df = workbook_source.decode_workbooks(reader(spark, str(tmp_path)))
        plan = decoded_df._jdf.queryExecution().analyzed().toString()
        assert "Repartition" in plan and "SQRT" in plan


def test_recursive_read_ingests_or_reports_every_workbook(spark, tmp_path):
    input_dir = tmp_path / "in, 1"
    output_dir = tmp_path / "out"
    readable = ["a.xlsx", "sub/a.xlsx", "sub/k=v/c.XLSX"]
    empty = ["e.xlsx", "sub/e.xlsx"]
    hidden = ["_b.xlsx", "sub/.d.xlsx", "_old/f.xlsx", "x/y/z/_g.xlsx"]
    for name in readable + empty + hidden:
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(
            b"" if name in empty else build_taxi_workbook(1.0)
        )
    files_df = read_workbook_files(spark, str(input_dir))
    assert "a.xlsx" not in files_df._jdf.queryExecution().analyzed().toJSON()
    assert_rows(
        ingest_wide(files_df, str(output_dir)).select("file_name"), zip(readable)
    )
    unreadable_rows = spark.read.csv(
        str(output_dir / "unreadable_workbooks.csv"), header=True
    ).collect()
    assert {name: reason.split()[0] for name, reason in unreadable_rows} == (
        dict.fromkeys(empty, "an") | dict.fromkeys(hidden, "hidden")
    )


def test_large_directory_listing_is_fast_and_distributed(spark, tmp_path):
    for i in range(5000):
        (tmp_path / f"{i}.xlsx").touch()
    start_time = time.monotonic()
    paths_df = filesystem.list_files_recursive(spark, str(tmp_path), "*.xlsx")
    rows = paths_df.selectExpr("path", "spark_partition_id() AS task").collect()
    assert time.monotonic() - start_time < 60
    assert sorted(row.path for row in rows) == sorted(
        f"file:{f}" for f in tmp_path.iterdir()
    )
    assert len({row.task for row in rows}) > 2


def test_analysis_writes_report_of_many_empty_files_in_multiple_partitions(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    empty_files = [f"{i}.xlsx" for i in range(2100)]
    input_dir.mkdir()
    for name in empty_files:
        (input_dir / name).touch()
    (input_dir / "full.xlsx").write_bytes(build_taxi_workbook(1.0))
    run_analysis(spark, str(input_dir), str(tmp_path / "out"))
    unreadable_df = spark.read.csv(
        str(tmp_path / "out/unreadable_workbooks.csv"), header=True
    )
    assert_rows(unreadable_df.select("file_name"), zip(empty_files))
    assert unreadable_df.select("_metadata.file_path").distinct().count() > 1


def small_workbooks(directory, num_files):
    names = [f"{i}.xlsx" for i in range(num_files)]
    directory.mkdir()
    for name in names:
        (directory / name).write_bytes(build_taxi_workbook(1.0))
    return names


def test_small_workbooks_are_packed_into_partitions_by_size(
    spark, tmp_path, settings, monkeypatch
):
    names = small_workbooks(tmp_path / "in", 400)
    input_dir = str(tmp_path / "in")
    settings({"spark.sql.files.minPartitionNum": 2})
    original_conf = spark.conf.getAll
    files_df = read_workbook_files(spark, input_dir)
    rows = files_df.selectExpr("file_name", "spark_partition_id() AS task").collect()
    assert sorted(row.file_name for row in rows) == sorted(names)
    assert 2 <= len({row.task for row in rows}) <= 3
    assert spark.conf.getAll == original_conf

    monkeypatch.setattr(
        workbook_source, "TASK_BYTES", 40 * workbook_source.OPEN_COST_BYTES
    )
    partition_ids_df = (
        read_workbook_files(spark, input_dir)
        .selectExpr("spark_partition_id()")
        .distinct()
    )
    assert 10 <= partition_ids_df.count() <= 12


def test_stream_packs_backlog_of_small_workbooks_into_few_partitions(
    spark, tmp_path, settings
):
    names = small_workbooks(tmp_path / "in", 400)
    settings({"spark.sql.files.minPartitionNum": 2})
    files_df = watch_workbook_files(spark, str(tmp_path / "in"))
    file_partitions_df = files_df.selectExpr(
        "file_name", "spark_partition_id() AS task"
    )
    job = append_job(file_partitions_df, str(tmp_path / "job"))
    query = job.start()
    try:
        query.processAllAvailable()
        assert query.id in [active.id for active in spark.streams.active]
    finally:
        query.stop()
    assert_rows(job.table().select("file_name"), zip(names))
    assert 2 <= job.table().select("task").distinct().count() <= 3


def test_restore_path_without_scheme_resolves_to_default_filesystem(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.shared.link./data", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://shared/")
    try:
        with mock.patch.object(archive.fs, "FileSystem") as mock_filesystem:
            archive._resolve_filesystem(spark, "/data/inbox")
    finally:
        hadoop_conf.set("fs.defaultFS", "file:///")
    mock_filesystem.from_uri.assert_called_once_with("viewfs://shared/data/inbox")


def build_corrupt_files():
    """Return synthetic file contents keyed by file name, each corrupted in a different way."""
    valid_sheet = build_sheet_xml(["Road_Taxi_2019"], [1.0])
    return {
        "empty.xlsx": b"",
        "text.xlsx": b"TOID,pollutant\n",
        "cut off.xlsx": build_workbook(valid_sheet)[:-40],
        "sheet lost.xlsx": build_workbook(
            valid_sheet, valid_sheet, without="xl/worksheets/sheet1.xml"
        ),
        "second sheet broken.xlsx": build_workbook(valid_sheet, "<row>"),
        "no tabs.xlsx": build_workbook(),
    }


def test_single_byte_corruption_is_harmless_or_detected_on_open():
    content = build_taxi_workbook(1.0, 2.0)
    valid_workbook = Workbook(content)
    expected = list(valid_workbook.rows(valid_workbook.sheets[0]))
    for offset in range(len(content)):
        for bit_mask in (0x01, 0x06, 0xFF):
            corrupted = bytearray(content)
            corrupted[offset] ^= bit_mask
            try:
                workbook = Workbook(bytes(corrupted))
            except READ_ERRORS:
                continue
            assert list(workbook.rows(workbook.sheets[0])) == expected


def test_analysis_reports_corrupt_files_and_overwrites_outputs(spark, tmp_path, caplog):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    for name, content in (
        build_corrupt_files() | {"good.xlsx": build_taxi_workbook(*range(1, 201))}
    ).items():
        (input_dir / name).write_bytes(content)
    stale_dirs = [
        output_dir / "temporal_analysis.parquet",
        output_dir / "visualizations/1_temporal_trends",
    ]
    for directory in stale_dirs:
        directory.mkdir(parents=True)
        (directory / "part-from-a-stopped-run").write_text("half")

    with caplog.at_level(logging.INFO, "kerbside"):
        summaries = run_analysis(spark, str(input_dir), str(output_dir))

    assert_rows(summaries["vehicle"], [("Taxi", 2019, 19700.0, 100.0, 197, 1)])
    for message in ("Skipped 6 unreadable", "Loaded 200 facts", "Kept 197 facts"):
        assert message in caplog.text
    counts = json.loads((output_dir / "fact_counts.json").read_text())
    assert counts == {
        "lo": 2.0,
        "hi": 198.0,
        "loaded": 200,
        "present": 200,
        "kept": 197,
    }
    reasons = dict(
        spark.read.csv(
            str(output_dir / "unreadable_workbooks.csv"), header=True
        ).collect()
    )
    assert reasons.keys() == build_corrupt_files().keys() and all(reasons.values())
    assert not any(
        (directory / "part-from-a-stopped-run").exists() for directory in stale_dirs
    )
    expected_outputs = {
        f"{name}_analysis.{ext}" for name in summaries for ext in ("csv", "parquet")
    }
    assert len(expected_outputs) == 8
    assert {
        path.name for path in output_dir.glob("[a-z]*_analysis.*")
    } == expected_outputs
    assert len(list(output_dir.glob("visualizations/[1-8]_*"))) == 8
    assert (
        "Total emissions: 19,700.00" in (output_dir / "analysis_report.txt").read_text()
    )


def test_analysis_scans_facts_five_times_and_derives_charts_from_data(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    rows_read = spark.sparkContext.accumulator(0)
    input_dir.mkdir()
    sheet_xml = build_sheet_xml(
        ["pollutant", "Road_Tram_2022"], *(["NOx", 1 + n / 1024] for n in range(9))
    )
    (input_dir / "a.xlsx").write_bytes(build_workbook(sheet_xml))

    def extract_facts_with_counter(decoded_df, schema):
        return with_row_counter(
            workbook_source.declared_facts(decoded_df, schema=schema), rows_read
        )

    monkeypatch.setattr(run, "declared_facts", extract_facts_with_counter)
    run_analysis(
        spark, str(input_dir), str(output_dir), workbook_schema(["Tram"], [2022])
    )
    assert rows_read.value == 5 * 9
    for chart_no, expected in {
        2: {"vehicle_type": "Tram", "sum_2022": 9.04},
        4: {"vehicle_type": "Tram", "NOx": 9.04, "NOx_label": "9"},
        8: {"year": 2022, "NOx": 1.0},
    }.items():
        assert (
            spark.read.parquet(f"{output_dir}/visualizations/{chart_no}_*")
            .first()
            .asDict()
            == expected
        )


def test_sample_release_matches_reference_and_fact_counts_reconcile(
    spark, sample_dir, samples, tmp_path
):
    link_toids = {row["toid"] for row in read_rows(sample_dir, "road_links")}
    vehicle_types = {
        r["header_label"]: r["vehicle_type"]
        for r in read_rows(sample_dir, "vehicle_classes")
    }
    unit_factors = {
        r["emissions_units"]: r["factor"] for r in read_rows(sample_dir, "unit_factors")
    }
    sorted_files = sorted(
        samples, key=lambda file: (file["received_at"], file["workbook_id"])
    )
    latest_ids = {
        file["file_name"]: file["workbook_id"] for file in sorted_files if file["tabs"]
    }
    values_by_key = defaultdict(lambda: defaultdict(list))
    expected_quarantined = []
    latest_files = [
        file for file in sorted_files if file["workbook_id"] in latest_ids.values()
    ]
    for *row_key, row in data_rows(latest_files, tabs=None):
        toid, pollutant, unit = (str(row.get(name)).strip(" ").lower() for name in IDS)
        has_valid_ids = (
            toid in link_toids
            and pollutant in ("nox", "pm10", "pm25", "co2")
            and unit in unit_factors
        )
        for header, value in row.items():
            header_match = re.fullmatch("Road_(.*)_([0-9]{4})", header)
            if (
                header_match
                and header_match[1] in vehicle_types
                and isinstance(value, float)
            ):
                if has_valid_ids and 0 <= value < math.inf:
                    key = (
                        toid,
                        pollutant,
                        vehicle_types[header_match[1]],
                        int(header_match[2]),
                    )
                    values_by_key[key][row_key[0]].append(value * unit_factors[unit])
                else:
                    expected_quarantined.append((*row_key, header))
    expected = []
    for key, by_workbook in values_by_key.items():
        latest_id, values = by_workbook.popitem()
        expected.append(
            (
                *key,
                latest_id,
                len(values),
                sum(values),
                sum(map(len, by_workbook.values())),
            )
        )

    inventory_release(spark, write_tables(tmp_path / "nothing"), str(tmp_path))
    assert_rows(inventory_release(spark, sample_dir, str(tmp_path)), expected)
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantined_facts.parquet"))
    assert_rows(
        quarantined_df.select("workbook_id", "sheet_no", "row_no", "header_text"),
        expected_quarantined,
    )
    read_count, *outcome_counts = json.loads(
        (tmp_path / "release_counts.json").read_text()
    ).values()
    assert outcome_counts == [
        len(expected_quarantined),
        *(sum(row[i] for row in expected) for i in (7, 5)),
    ]
    assert read_count == sum(outcome_counts)


def test_validation_counts_errors_and_quarantines_invalid_workbooks(spark, tmp_path):
    dirty_sheet = build_sheet_xml(
        [*DECLARED_HEADERS, "Notes", "Notes", "toid", MEASURES[0]],
        ["a", "nox", "t", "12", 1.0, " "],
        [],
        [None] * 39 + ["below a repeated header"],
    )
    files = [
        make_workbook_row(5, build_workbook(dirty_sheet, "")),
        make_workbook_row(1, build_workbook(build_sheet_xml(DECLARED_HEADERS))),
        make_workbook_row(
            2, build_workbook(build_sheet_xml([], DECLARED_HEADERS), dirty_sheet)
        ),
        make_workbook_row(4, b""),
        make_workbook_row(3, b""),
    ]
    files.append(files[0] | {"workbook_id": 6})
    data_dir = write_tables(tmp_path / "in", inventory_workbooks=files)
    assert_rows(
        workbook_validation(spark, data_dir, str(tmp_path)),
        [
            (1, "empty", 1, 0, 0, 0, 0, None),
            (2, "missing_columns", 2, 1, 36, 0, 0, None),
            (3, "unreadable", None, None, None, None, None, None),
            (4, "unreadable", None, None, None, None, None, 3),
            (5, "ok", 2, 2, 0, 2, 2, None),
            (6, "ok", 2, 2, 0, 2, 2, 5),
        ],
    )
    quarantined_df = spark.read.csv(
        str(tmp_path / "quarantined_workbooks.csv"), header=True
    )
    assert sorted(row.workbook_id for row in quarantined_df.collect()) == [
        "1",
        "2",
        "3",
        "4",
    ]


def test_incremental_load_handles_late_replayed_and_interrupted_batches(
    spark, tmp_path, monkeypatch
):
    files = [
        make_workbook_row(9, build_taxi_workbook(1.0), month=1),
        make_workbook_row(2, build_taxi_workbook(2.0, 2.0), month=2),
        make_workbook_row(3, b"made-up text in place of a workbook", month=3),
        make_workbook_row(4, build_taxi_workbook(8.0), "b.xlsx"),
        make_workbook_row(5, build_taxi_workbook(), "b.xlsx"),
    ]
    data_dir = write_tables(tmp_path / "in", inventory_workbooks=files)
    workbooks_df = read_table(spark, data_dir, "inventory_workbooks")
    store = WorkbookStore(spark, str(tmp_path / "store"))
    store.load(workbooks_df.filter("workbook_id IN (4, 9)"))

    original_apply = ChangeTable.apply

    def fail_on_ledger_write(table, batch, changes):
        if table is store.ledger:
            raise InterruptedError
        return original_apply(table, batch, changes)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ChangeTable, "apply", fail_on_ledger_write)
        store.load(workbooks_df)
    assert_rows(store.contents(), [("a.xlsx", 9, 1, 1, 1.0), ("b.xlsx", 4, 1, 1, 8.0)])

    store.load(workbooks_df)
    store.load(workbooks_df)
    assert_rows(store.contents(), [("a.xlsx", 2, 2, 2, 4.0), ("b.xlsx", 5, 2, 0, None)])
    store.facts.compact()
    assert_rows(
        store.facts.read().select("workbook_id", "emissions"), [(2, 2.0), (2, 2.0)]
    )


def test_resend_is_compared_with_previous_readable_version(spark, tmp_path):
    def build_link_workbook(*rows):
        return build_workbook(build_sheet_xml(["TOID", "Road_Taxi_2019"], *rows))

    sections = [["ring", 0.1], ["ring", 0.2], ["ring", 0.3]]
    files = [
        make_workbook_row(
            7,
            build_link_workbook(*sections, [None, 0.0], ["gone", 1.0], ["fixed", 0.0]),
            month=1,
        ),
        make_workbook_row(2, b"", month=2),
        make_workbook_row(
            3,
            build_link_workbook(
                *sections[::-1], [None, 0.0], ["new", 1.0], ["fixed", 2.0]
            ),
            month=3,
        ),
        make_workbook_row(4, build_link_workbook(), month=3),
        make_workbook_row(5, build_link_workbook(), month=4),
        make_workbook_row(6, build_link_workbook(["once", 1.0]), "b.xlsx"),
    ]
    assert_rows(
        workbook_resend_changes(
            spark, write_tables(tmp_path, inventory_workbooks=files)
        ),
        [
            ("a.xlsx", 3, 7, 1, 1, 1, 4),
            ("a.xlsx", 4, 3, 0, 6, 0, 0),
            ("a.xlsx", 5, 4, 0, 0, 0, 0),
        ],
    )


def test_resend_matches_duplicate_key_values_one_to_one(spark, tmp_path):
    versions = [
        build_taxi_workbook(1.0, 5.0),
        build_taxi_workbook(2.0, 4.0),
        build_taxi_workbook(4.0, 2.0, 2.0),
        build_taxi_workbook(2.0, 9.0),
    ]
    files = [
        make_workbook_row(workbook_id, content)
        for workbook_id, content in enumerate(versions)
    ]
    changes_df = workbook_resend_changes(
        spark, write_tables(tmp_path, inventory_workbooks=files)
    )
    assert_rows(
        changes_df.select("workbook_id", "added", "removed", "changed", "unchanged"),
        [(1, 0, 0, 2, 0), (2, 1, 0, 0, 2), (3, 0, 1, 1, 1)],
    )


def test_sample_resend_changes_reconcile_with_old_and_new_fact_counts(
    spark, sample_dir, samples
):
    fact_counts = {file["workbook_id"]: len(declared_facts([file])) for file in samples}
    changes = workbook_resend_changes(spark, sample_dir).collect()
    assert changes
    for row in changes:
        assert row.added + row.changed + row.unchanged == fact_counts[row.workbook_id]
        assert row.removed + row.changed + row.unchanged == fact_counts[row.replaces]


def test_stream_counts_each_file_exactly_once_across_restarts(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()

    def process_available_files():
        files_df = watch_workbook_files(spark, str(input_dir), maxFilesPerTrigger=4)
        return workbook_summary_job(files_df, str(tmp_path / "job")).catch_up()

    for name, content in (
        build_corrupt_files() | {"first.xlsx": build_taxi_workbook(1.0)}
    ).items():
        (input_dir / name).write_bytes(content)
    assert_rows(process_available_files(), [("Taxi", 2019, 1.0, 1.0, 1)])
    (input_dir / "second.xlsx").write_bytes(build_taxi_workbook(2.0, 4.0))
    assert_rows(process_available_files(), [("Taxi", 2019, 7.0, 2.33, 3)])
