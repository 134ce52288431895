"""Restore delivered workbook files from the archive table."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from kerbside import filesystem
from kerbside.sources.tables import read_table
from kerbside.workspace import scratch_path


def _resolve_filesystem(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``folder`` as Spark does, to a PyArrow filesystem and path that tasks can write to."""
    uri = filesystem.qualify_path(spark, folder)
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_files(
    storage: fs.FileSystem, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for workbook_id, content in zip(batch["workbook_id"], batch["file_bytes"]):
            target_path = f"{folder}/{workbook_id}.xlsx"
            if storage.get_file_info(target_path).is_file:
                continue
            # Spark ignores hidden files, so a failed task never exposes a partial file to readers.
            temp_path = f"{folder}/.{uuid4().hex}"
            with storage.open_output_stream(temp_path) as stream:
                stream.write(content.as_buffer())
            storage.move(temp_path, target_path)
        yield batch.select(["workbook_id"])


def write_workbook_files(workbooks: DataFrame, folder: str) -> None:
    """Write each workbook to ``<workbook_id>.xlsx`` on the executors, skipping existing files."""
    storage, path = _resolve_filesystem(workbooks.sparkSession, folder)
    storage.create_dir(path)
    files = workbooks.select("workbook_id", "file_bytes")
    workbook_ids = files.mapInArrow(
        partial(_write_files, storage, path), "workbook_id bigint"
    )
    workbook_ids.write.format("noop").mode("append").save()


def restore_workbooks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> str:
    """Restore all ``inventory_workbooks`` to a folder (temporary by default) and return its path."""
    folder = folder or scratch_path(spark)
    write_workbook_files(read_table(spark, data_dir, "inventory_workbooks"), folder)
    return folder


def restored_workbook_id() -> Column:
    """Parse the ``workbook_id`` from a restored file's ``file_name``."""
    return substring_index("file_name", ".", 1).cast("long").alias("workbook_id")
