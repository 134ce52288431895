"""Helpers for measuring how many rows Spark reads and shuffles."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession


def with_row_counter(df: DataFrame, rows_read: Accumulator) -> DataFrame:
    """Wrap ``df`` so that every evaluation adds the number of rows produced to ``rows_read``."""

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


@contextmanager
def rows_moved(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter of the rows ``read`` and ``shuffled`` within the block.

    The counter is populated on exit from a Spark event log written to ``folder``.
    """
    folder.mkdir()
    jvm = spark._jvm
    sc = spark._jsc.sc()
    row_counts = Counter()
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield row_counts
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_bytes().splitlines()):
        if metrics := event.get("Task Metrics"):
            row_counts["read"] += metrics["Input Metrics"]["Records Read"]
            row_counts["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
