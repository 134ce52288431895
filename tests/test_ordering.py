import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    count,
    desc,
    lag,
    lead,
    rank,
    row_number,
    spark_partition_id,
)

from kerbside.operators import ordering, sizing
from kerbside.operators.ordering import top_k, number_rows, with_tie_range
from kerbside.operators.versions import deduplicate_rows, build_version_history, latest
from kerbside.sources.tables import local_table
from tests.support.compare import assert_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def skewed(spark):
    rng = random.Random(5)
    keys = ["busy"] * 400 + [None] * 100 + [f"key{i}" for i in range(700)]
    values = [0] * 10 + [None, *range(20)]
    rows = [(i, rng.choice(keys), rng.choice(values)) for i in range(3000)]
    return local_table(spark, rows, "id bigint, key string, value int")


@pytest.mark.parametrize("within", [[], ["key"]])
def test_row_numbers_and_tie_ranges_match_window_functions(skewed, within):
    window = Window.partitionBy(*within)
    expected_df = skewed.select(
        "id",
        row_number().over(window.orderBy(desc("value"), "id")),
        count("*").over(window),
        rank().over(window.orderBy(desc("value"))),
        count("*").over(window.orderBy(desc("value"))),
    )
    numbered_df = number_rows(skewed, [desc("value"), "id"], within)
    tie_ranges_df = with_tie_range(numbered_df, [*within, "value"])
    columns = ["id", "position", "group_size", "first_tied", "last_tied"]
    assert_rows(tie_ranges_df.select(*columns), expected_df.collect())


def test_number_rows_splits_skewed_key_across_partitions(skewed):
    numbered_df = number_rows(skewed, ["value", "id"], ["key"])
    partition_counts = numbered_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 3000 / 4


def test_version_history_spans_block_and_partition_boundaries(skewed, monkeypatch):
    monkeypatch.setattr(ordering, "NEIGHBOUR_BLOCK_ROWS", 7)
    offset_exprs = {"before": lag("id"), "after": lead("id")}
    window = Window.partitionBy("key").orderBy("value", "id")
    expected_df = skewed.select(
        "id",
        *(column.over(window) for column in (row_number(), *offset_exprs.values())),
    )
    history_df = build_version_history(
        skewed.union(skewed), ["key"], ["value", "id"], offset_exprs
    )
    assert_rows(
        history_df.select("id", "position", "before", "after"), expected_df.collect()
    )


@pytest.mark.parametrize("key", ["id % 1000", "IF(id < 3000, -1, id)"])
def test_version_history_scales_partition_count_with_input(
    spark, settings, monkeypatch, key
):
    settings({"spark.sql.shuffle.partitions": 2})
    monkeypatch.setattr(sizing, "SORT_ROWS", 200)
    monkeypatch.setattr(ordering, "NEIGHBOUR_BLOCK_ROWS", 7)
    input_df = spark.range(4000).selectExpr("id", f"{key} AS key")
    df = build_version_history(input_df, ["key"], ["id"], {"before": lag("id")})
    sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    assert sizes.total() == 4000 and max(sizes.values()) < 400


def test_latest_treats_null_time_as_oldest_and_preserves_null_values(spark):
    rows = [
        ("a", None, 9, 1.0),
        ("a", 5, 1, 2.0),
        ("a", 5, 2, None),
        (None, None, 3, 4.0),
    ]
    df = local_table(spark, rows, "key string, time int, id int, value double")
    actual = latest(df, ["key"], ["time", "id"], count("*").alias("rows"))
    assert_rows(
        actual.select("key", "id", "value", "rows"),
        [("a", 2, None, 3), (None, 3, 4.0, 1)],
    )


def test_deduplicate_rows_preserves_negative_zero(spark):
    df = local_table(spark, [(1, -0.0), (1, -0.0)], "id int, value double")
    assert [str(row.value) for row in deduplicate_rows(df).collect()] == ["-0.0"]


def test_top_k_breaks_ties_by_name(spark):
    df = local_table(
        spark, [(name, 1.0) for name in "fedcba"], "name string, total double"
    )
    top_df = top_k(df, [desc("total"), "name"], 5)
    assert [(row.position, row.name) for row in top_df.collect()] == list(
        enumerate("abcde", 1)
    )
