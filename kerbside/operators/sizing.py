"""Choose partition counts and input split sizes based on table size."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

SINGLE_PARTITION_MAX_BYTES = 1024 * 1024

# Spark's default input split size (spark.sql.files.maxPartitionBytes).
SPLIT_BYTES = 128 * 1024 * 1024

# One task can group and sort this many narrow rows in a few hundred megabytes.
SORT_ROWS = 250_000


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for stored data, otherwise erring high."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_parallelism(spark: SparkSession) -> int:
    """Return the task count for compute-heavy work: max(cores, configured shuffle partitions)."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(int(configured or 0), spark.sparkContext.defaultParallelism)


def estimate_sort_partitions(df: DataFrame) -> int:
    """Estimate the partitions needed to sort or group ``df`` in memory. Triggers a count."""
    return max(math.ceil(df.count() / SORT_ROWS), compute_parallelism(df.sparkSession))


def full_parallelism_bytes(spark: SparkSession) -> int:
    """Return the input size in bytes that yields one split per core."""
    return spark.sparkContext.defaultParallelism * SPLIT_BYTES


def read_with_split_size(
    spark: SparkSession,
    read: Callable[[SparkSession], DataFrame],
    split_bytes: int,
    open_cost: int,
) -> DataFrame:
    """Call ``read`` with splits of up to ``split_bytes`` and a per-file ``open_cost`` in bytes.

    A scan takes both settings from the session that defined it. It is therefore defined in a
    cloned session and then rebound to ``spark``, so other reads are unaffected.
    """
    read_session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    read_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    read_session.conf.set("spark.sql.files.openCostInBytes", open_cost)
    dataset_class = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_class.ofRows(
            spark._jsparkSession, read(read_session)._jdf.logicalPlan()
        ),
        spark,
    )


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small table to one partition so that grouping and sorting need no shuffle."""
    return df.coalesce(1) if estimated_bytes(df) <= SINGLE_PARTITION_MAX_BYTES else df
