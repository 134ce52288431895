"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from kerbside.filesystem import create_temp_dir

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

# Limit the row group size so that several tasks can read one file in parallel.
ROW_GROUP_CELLS = 1_000_000

T = TypeVar("T")


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="kerbside-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid4().hex}"


def scratch_path(spark: SparkSession) -> str:
    """Return a new shared path for temporary data that need not outlive the application."""
    return f"{create_temp_dir(spark, shared_folder(spark))}/table"


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that skips dictionary encoding for doubles, whose values rarely repeat."""
    double_columns = (name for name, data_type in df.dtypes if data_type == "double")
    options = {f"parquet.enable.dictionary#{name}": False for name in double_columns}
    rows_per_group = ROW_GROUP_CELLS // len(df.columns)
    return df.write.option("parquet.block.row.count.limit", rows_per_group).options(
        **options
    )


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``df`` as a Parquet table for the lifetime of the application.

    This avoids recomputation and gives the planner accurate size statistics for ``df``.
    """
    spark = df.sparkSession
    path = scratch_path(spark)
    parquet_writer(df).parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, preserving its partitioning and ordering."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a small batch until the context exits. This also gives the planner its size."""
    try:
        df.persist().count()
        yield df.select("*")
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
