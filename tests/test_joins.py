import pytest
from pyspark.sql.functions import expr, spark_partition_id

from kerbside.operators import joins
from kerbside.operators.joins import join_broadcast_or_salted, estimate_salt_count
from kerbside.workspace import materialize
from tests.support.compare import assert_rows

ROWS = 24_000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the rows share a hot key and a sixth have null keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 <> 1 THEN id END AS key"
    return spark.range(ROWS, numPartitions=16).selectExpr("id", key_expr)


@pytest.fixture
def groups(spark):
    return materialize(
        spark.range(ROWS // 2).selectExpr("nullif(id, 0) AS key", "-id AS label")
    )


@pytest.fixture
def too_large_to_broadcast(settings, many_tasks, monkeypatch):
    settings(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 16}
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_table_is_broadcast(rows, groups):
    assert "BroadcastHashJoin" in physical_plan(
        join_broadcast_or_salted(rows, groups, ["key"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, groups, too_large_to_broadcast, how):
    joined_df = join_broadcast_or_salted(rows, groups, ["key"], how)
    assert "Broadcast" not in physical_plan(joined_df)
    expected_df = rows.join(
        groups.toDF("other", "label"), expr("key <=> other"), how
    ).drop("other")
    assert_rows(joined_df, expected_df.collect())


def test_salting_spreads_hot_key_across_partitions(
    rows, groups, too_large_to_broadcast
):
    joined_df = join_broadcast_or_salted(rows, groups, ["key"], "left").select(
        "*", spark_partition_id()
    )
    partition_ids = {row[-1] for row in joined_df.collect() if row.key == 7}
    assert len(partition_ids) > 5


def test_uniform_keys_are_not_salted(spark, many_tasks):
    assert estimate_salt_count(spark.range(ROWS), ["id"]) is None
