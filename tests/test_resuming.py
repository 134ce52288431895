"""Test that stateful jobs produce the same results regardless of input batching or restarts."""

import json
import math
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from kerbside.operators import joins
from kerbside.plans.analysis.facts import read_facts
from kerbside.plans.feed.corrections import CorrectedInventory, corrections_upsert
from kerbside.schema import VALUE_KEY
from kerbside.sources import change_table, keyed_table
from kerbside.sources.change_table import ChangeTable
from kerbside.sources.tables import local_table, read_table
from kerbside.streaming.alerts import stream_revision_alerts
from kerbside.streaming.intake import stream_daily_intake
from kerbside.streaming.job import default_state_partitions
from kerbside.streaming.records import (
    stream_clean_facts,
)
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.tables import add_file, record, write_tables
from tests.support.work import rows_moved


def remove_last_commit(job_dir):
    """Simulate a stream failing after writing a batch but before its checkpoint commit."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_stream_reuses_initial_trim_bounds_after_restart(spark, tmp_path):
    inventory = [{"road_taxi_2019": 1.0, "road_taxi_2025": 3.0}]
    data_dir = write_tables(
        tmp_path, link_inventory=inventory, emission_records=[record(1, 3.0)]
    )
    stream_clean_facts(spark, data_dir, str(tmp_path / "job"))
    add_file(data_dir, "link_inventory", [{"road_taxi_2019": 100.0}])
    add_file(data_dir, "emission_records", [record(2, 50.0), record(3, 1.0)])
    facts_df = stream_clean_facts(spark, data_dir, str(tmp_path / "job"))
    assert_rows(facts_df.select("record_id"), [(1,), (3,)])


def test_corrections_do_not_depend_on_batching_or_restarts(
    spark, awkward_dir, tmp_path
):
    records_df = read_table(spark, awkward_dir, "emission_records")
    inventory = CorrectedInventory(spark, str(tmp_path))
    inventory.start_from(read_facts(spark, awkward_dir))
    inventory.apply("newest first", records_df.filter("record_id >= 900"))
    inventory = CorrectedInventory(spark, str(tmp_path))
    inventory.apply("overlapping", records_df.filter("record_id BETWEEN 300 AND 1000"))
    inventory.apply("oldest", records_df.filter("record_id < 300"))
    inventory.apply("oldest again", records_df.filter("record_id < 300"))
    assert_matches_sql(inventory.facts(), "corrected_inventory", awkward_dir)


def test_upsert_reprocesses_month_with_late_records_without_restoring_deleted_rows(
    spark, tmp_path
):
    row = {
        "toid": "a",
        "pollutant": "nox",
        "road_taxi_2019": 1.0,
        "road_taxi_2025": math.nan,
    }
    tombstone = record(1, None, reported=3, received=3)
    data_dir = write_tables(
        tmp_path, link_inventory=[row, row], emission_records=[tombstone]
    )

    def run_upsert():
        facts_df = corrections_upsert(spark, data_dir, str(tmp_path / "store"))
        return facts_df.select("year", "emissions", "record_id")

    unchanged_rows = [(2025, math.nan, None)] * 2
    assert_rows(run_upsert(), unchanged_rows)
    late_records = [
        record(2, 5.0, reported=2, received=3),
        record(3, 6.0, received=3, year=2030),
    ]
    add_file(data_dir, "emission_records", late_records)
    assert_rows(run_upsert(), [*unchanged_rows, (2030, 6.0, 3)])


def test_change_table_ignores_uncommitted_batch(spark, tmp_path):
    table = ChangeTable(spark, str(tmp_path), "id bigint")
    assert table.apply("first", spark.range(2))
    spark.range(50).write.parquet(str(tmp_path / "00000002-second"))
    assert table.read().count() == 2
    assert table.apply("second", spark.range(2, 3))
    assert not table.apply("second", spark.range(2, 3))
    assert_rows(table.read(), [(0,), (1,), (2,)])


def test_small_batches_are_compacted_without_rewriting_large_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_table, "MAX_PENDING_BATCHES", 2)
    table = ChangeTable(spark, str(tmp_path), "id bigint", lambda df: df.distinct())
    table.apply("large", spark.range(50_000))
    for i, batch_name in enumerate("abcd"):
        table.apply(batch_name, local_table(spark, [(-i,)], "id bigint"))
        table.compact_if_due()
    active_batches = {
        path.split("/")[-2].split("-")[1] for path in table.read().inputFiles()
    }
    assert active_batches == {"large", "snapshot"}
    assert table.read().count() == 50_003
    assert table.applied() == {"large", *"abcd"}
    assert len(table.superseded()) == 2


def test_replace_is_atomic_and_deletes_only_old_versions_from_current_process(
    spark, tmp_path
):
    previous_run_dir = tmp_path / "00000001-snapshot-0"
    spark.range(1).write.parquet(str(previous_run_dir))
    (previous_run_dir / "_COMPLETE").write_text("[]")
    table = ChangeTable(spark, str(tmp_path), "id bigint")
    for row_count in (2, 3, 4):
        previous_df = table.read()
        table.replace(spark.range(row_count))
        assert (previous_df.count(), table.read().count()) == (row_count - 1, row_count)
    with pytest.raises(Exception, match="stopped"):
        table.replace(spark.range(1).selectExpr("bigint(raise_error('stopped')) AS id"))
    assert table.read().count() == 4
    assert [path.parent.name[7] for path in sorted(tmp_path.glob("*/_COMPLETE"))] == [
        *"134"
    ]


def test_correction_rewrites_only_its_bucket_and_is_visible_to_external_readers(
    spark, tmp_path
):
    links = [
        {"toid": f"link{n}", "pollutant": "nox", "road_taxi_2019": 1.0}
        for n in range(200)
    ]
    records = [
        record(n, value, toid="link0") for n, value in enumerate([5.0, 6.0, None])
    ]
    data_dir = write_tables(tmp_path, link_inventory=links, emission_records=records)
    inventory = CorrectedInventory(spark, str(tmp_path / "store"))
    store_dir = tmp_path / "store"
    inventory.start_from(read_facts(spark, data_dir))
    for update in records:
        predicate = f"record_id = {update['record_id']}"
        inventory.apply(
            predicate, read_table(spark, data_dir, "emission_records").filter(predicate)
        )
        paths = json.loads(max(store_dir.glob("*/_COMPLETE")).read_text())["paths"]
        rows = [
            row for path in paths for row in pq.read_table(store_dir / path).to_pylist()
        ]
        assert [row["emissions"] for row in rows if row["toid"] == "link0"] == [
            update["emissions"]
        ]
        assert (
            len(rows) == 200
            and sum(not path.startswith("00000001") for path in paths) == 1
        )
        assert len(list(store_dir.glob("*/bucket=*"))) == len(paths) + 1
    plan = inventory.facts()._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("bucket_bytes", [1, 2**24])
def test_corrections_to_all_buckets_do_not_shuffle_stored_facts(
    spark, tmp_path, monkeypatch, bucket_bytes
):
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", bucket_bytes)
    links = [
        {"toid": f"link{n}", "pollutant": "nox", "road_taxi_2019": 1.0}
        for n in range(5000)
    ]
    records = [record(n, 2.0, toid=f"link{n}") for n in range(200)]
    data_dir = write_tables(tmp_path, link_inventory=links, emission_records=records)
    inventory = CorrectedInventory(spark, str(tmp_path / "the year's 100% store"))
    inventory.start_from(read_facts(spark, data_dir))
    with rows_moved(spark, tmp_path / "log") as metrics:
        inventory.apply("all", read_table(spark, data_dir, "emission_records"))
    assert metrics["shuffled"] < 1000
    assert_rows(
        inventory.facts().groupBy("emissions").count(), [(1.0, 4800), (2.0, 200)]
    )
    assert spark.sql("SHOW TABLES LIKE 'kerbside_*'").isEmpty()


def test_table_with_legacy_commit_marker_accepts_corrections(spark, tmp_path):
    records = [record(n, float(n // 40), toid=f"link{n % 40}") for n in range(43)]
    df = read_table(
        spark, write_tables(tmp_path, emission_records=records), "emission_records"
    )
    base_df = df.filter("record_id < 40").drop("received_at")
    base_dir = tmp_path / "store/00000001"
    bucket_expr = f"pmod(xxhash64({', '.join(VALUE_KEY)}), 2) AS bucket"
    base_df.selectExpr("*", bucket_expr).write.parquet(
        str(base_dir), partitionBy="bucket"
    )
    paths = [f"00000001/bucket={n}" for n in range(2)]
    marker = {
        "number": 1,
        "schema": base_df.schema.jsonValue(),
        "batches": ["start"],
        "paths": paths,
    }
    (base_dir / "_COMPLETE").write_text(json.dumps(marker))
    inventory = CorrectedInventory(spark, str(base_dir.parent))
    inventory.apply("later", df.filter("record_id >= 40"))
    assert_rows(inventory.facts().groupBy("emissions").count(), [(0.0, 37), (1.0, 3)])


@pytest.mark.parametrize("job", [stream_daily_intake, stream_revision_alerts])
def test_incremental_batch_shuffle_does_not_grow_with_history(
    spark, tmp_path, job, settings, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 4000)
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    shuffle_row_counts = []
    for history_size in (400, 4000):
        run_dir = tmp_path / str(history_size)
        records = [record(n, 9.0, toid=f"link{n}") for n in range(history_size)]
        inventory = [row | {"road_taxi_2019": 1.0} for row in records]
        data_dir = write_tables(
            run_dir, link_inventory=inventory, emission_records=records[10:]
        )
        job(spark, data_dir, str(run_dir / "job"), state_partitions=2)
        add_file(data_dir, "emission_records", records[:20])
        with rows_moved(spark, run_dir / "log") as metrics:
            job(spark, data_dir, str(run_dir / "job"))
        shuffle_row_counts.append(metrics["shuffled"])
        assert {
            path.name for path in run_dir.glob("job/checkpoint/state/0/[0-9]*")
        } == {"0", "1"}
    assert 20 <= shuffle_row_counts[1] <= 1.2 * shuffle_row_counts[0] < 200


def test_default_state_partitions_ignores_initial_cluster_size():
    def make_mock_session(master, conf):
        spark_context = SimpleNamespace(master=master, defaultParallelism=8)
        return SimpleNamespace(sparkContext=spark_context, conf=conf)

    assert default_state_partitions(make_mock_session("yarn", {})) == 200
    assert (
        default_state_partitions(
            make_mock_session("yarn", {"spark.sql.shuffle.partitions": "64"})
        )
        == 64
    )
    assert default_state_partitions(make_mock_session("local[8]", {})) == 8
