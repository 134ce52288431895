import pyarrow.parquet as pq
import pytest

from kerbside.catalog import get_all_jobs
from kerbside.cli import main
from tests.support.workbooks import build_sheet_xml, build_workbook


def test_list_prints_all_jobs_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert lines[::2] == list(get_all_jobs())
    assert all(line.strip().endswith(".") for line in lines[1::2])


def test_run_saves_result_as_parquet(spark, sample_dir, tmp_path):
    query = "SELECT DISTINCT year FROM emissions_data"
    main(
        [
            "run",
            "sql_view",
            sample_dir,
            "--sql",
            query,
            "--save",
            str(tmp_path / "years"),
        ]
    )
    assert sorted(pq.read_table(tmp_path / "years")["year"].to_pylist()) == [
        2019,
        2025,
        2030,
    ]


def test_analyse_with_all_sheets_reads_every_sheet(spark, tmp_path):
    sheets = (
        build_sheet_xml(["pollutant", "Road_Taxi_2019"], [name, 2.0])
        for name in ("nox", "so2")
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "inventory.xlsx").write_bytes(build_workbook(*sheets))
    main(["analyse", str(tmp_path / "in"), str(tmp_path / "out"), "--all-sheets"])
    assert (
        "2019|so2|2.00|2.00|" in (tmp_path / "out" / "analysis_report.txt").read_text()
    )


def test_run_rejects_unsupported_job_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "box_stats", "anywhere", "--sql", "SELECT 1"])
    assert "does not take --sql" in capsys.readouterr().err
