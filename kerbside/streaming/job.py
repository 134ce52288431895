"""Shared streaming job utilities: checkpointing and disk-backed state store configuration."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbside.sources.change_table import ChangeTable
from kerbside.sources.sinks import read_parquet_or_empty
from kerbside.workspace import is_local

TABLE_FOLDER = "table"

# A cluster may start with few executors and scale up, but streaming state is never repartitioned.
MIN_CLUSTER_PARTITIONS = 200

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Arbitrarily late records are accepted, so state never expires and must be kept off the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def default_state_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count if set, otherwise at least one per core."""
    cores = spark.sparkContext.defaultParallelism
    fallback = cores if is_local(spark) else max(cores, MIN_CLUSTER_PARTITIONS)
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) or fallback)


@contextmanager
def _state_settings(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily set partitions and any unset state store configs, for a query to inherit."""
    original_conf = {
        name: spark.conf.get(name, None)
        for name in (*_STATE_SETTINGS, _SHUFFLE_PARTITIONS_KEY)
    }
    for name, value in _STATE_SETTINGS.items():
        spark.conf.set(name, original_conf[name] or value)
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, partitions)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that maintains a table and resumes from the checkpoint in ``folder``."""

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    table: Callable[[], DataFrame]

    def start(
        self, state_partitions: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start the query with a Spark trigger, such as ``processingTime="5 minutes"``.

        ``state_partitions`` cannot change after the first run, so size it for the whole feed.
        """
        partitions = state_partitions or default_state_partitions(self.spark)
        writer = self.writer.trigger(**trigger) if trigger else self.writer
        with _state_settings(self.spark, partitions):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available data, stop the query, and return the output table."""
        query = self.start(state_partitions, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.table()


def append_job(df: DataFrame, folder: str) -> StreamJob:
    """Append a stream's rows to a Parquet table with exactly-once semantics."""
    spark = df.sparkSession
    path = f"{folder}/{TABLE_FOLDER}"
    writer = df.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark, folder, writer, lambda: read_parquet_or_empty(spark, path, df.schema)
    )


def overwrite_job(summary: DataFrame, folder: str) -> StreamJob:
    """Write a small streaming aggregate as a new table version on every micro-batch."""
    table = ChangeTable(
        summary.sparkSession, f"{folder}/{TABLE_FOLDER}", summary.schema
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.replace(batch)

    writer = summary.writeStream.outputMode("complete").foreachBatch(write_batch)
    return StreamJob(summary.sparkSession, folder, writer, table.read)


def apply_batch(table: ChangeTable, changes: DataFrame, batch_id: int) -> None:
    """Write a micro-batch idempotently. A replayed batch is still computed to rebuild its state."""
    if not table.apply(f"batch-{batch_id}", changes):
        changes.write.format("noop").mode("append").save()
    table.compact_if_due()
