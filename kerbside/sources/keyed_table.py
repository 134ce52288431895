"""A Parquet table hash-bucketed by key, so that a batch touches only the buckets of its keys."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, lit, pmod
from pyspark.sql.types import StructType

from kerbside import filesystem
from kerbside.functions.names import quoted
from kerbside.operators.sizing import estimated_bytes
from kerbside.sources.sinks import COMPLETION_MARKER
from kerbside.sources.tables import local_table
from kerbside.workspace import cached, parquet_writer

MIN_BUCKETS = 16

# A single task rewrites each bucket, and its rows take about 20x their on-disk size in memory.
BUCKET_BYTES = 16 * 1024 * 1024

# The hash function that Spark uses for bucketing and shuffle partitioning.
_SPARK_HASH = "hash"


def estimate_bucket_count(*sources: DataFrame) -> int:
    """Estimate the bucket count for a table about as large as the stored ``sources`` combined."""
    return max(
        math.ceil(sum(map(estimated_bytes, sources)) / BUCKET_BYTES), MIN_BUCKETS
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table, and drop the table on exit.

    Spark can only read and write bucketed data through a catalog table.
    """
    name = f"kerbside_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass(frozen=True)
class VersionManifest:
    """The contents of a version's marker file. ``paths`` has each bucket's folder, or None if empty.

    ``hashed_by`` names the hash function used for bucketing. Older markers omit it.
    """

    number: int
    schema: dict
    batches: list[str]
    paths: list[str | None]
    hashed_by: str = "xxhash64"


@dataclass(frozen=True)
class KeyedTable:
    """A copy-on-write table: each batch rewrites the affected buckets into a new version folder.

    The latest version's manifest lists the folders that hold exactly the current rows, so any
    Parquet reader can read them directly. An interrupted write leaves the last committed version
    intact. Concurrent writers are not supported. Folders written by this process are deleted once
    neither the current nor the previous version references them.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]

    def version(self) -> VersionManifest | None:
        """Return the current version's manifest, or None if the table has not been created."""
        for folder in filesystem.list_dirs_containing(
            self.spark, self.path, COMPLETION_MARKER
        )[-1:]:
            marker_text = filesystem.read_text(
                self.spark, f"{self.path}/{folder}/{COMPLETION_MARKER}"
            )
            return VersionManifest(**json.loads(marker_text))
        return None

    def create(self, rows: DataFrame, num_buckets: int) -> None:
        """Create the table from ``rows`` if it does not already exist."""
        if self.version() is None:
            self._deal_out(
                VersionManifest(
                    0, rows.schema.jsonValue(), ["start"], [None] * num_buckets
                ),
                rows,
            )

    def read(self) -> DataFrame:
        """Read the current rows with a plain Parquet scan."""
        version = self.version()
        return self._read(version, range(len(version.paths)))

    def read_near(self, batch: DataFrame) -> DataFrame:
        """Read the current rows from only the buckets that the keys in ``batch`` hash to."""
        version = self.version()
        return self._read(version, self._touched(version, batch))

    def merge(
        self,
        name: str,
        batch: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the buckets affected by ``batch`` with ``merge_fn(existing_rows, batch)``.

        The inputs are co-partitioned, so an equi-join on the keys does not shuffle existing rows.
        """
        if self.version().hashed_by != _SPARK_HASH:
            self._deal_out(self.version(), self.read())
        version = self.version()
        partitioned_batch = batch.repartition(len(version.paths), *self.keys)
        with cached(partitioned_batch) as changes, _temporary_table_name(
            self.spark
        ) as table_name:
            affected_buckets = self._touched(version, changes)
            # A shuffle hash join avoids sorting the existing rows, but only a sort-merge join can
            # spill to disk.
            fits_in_memory = (
                estimated_bytes(changes) <= len(affected_buckets) * BUCKET_BYTES
            )
            hinted_changes = changes.hint("shuffle_hash" if fits_in_memory else "merge")
            rows = merge_fn(
                self._read_bucketed(version, affected_buckets, table_name),
                hinted_changes,
            )
            self._commit(
                replace(version, batches=[*version.batches, name]),
                rows,
                affected_buckets,
            )

    def _bucket(self, version: VersionManifest) -> Column:
        key_hash = call_function(version.hashed_by, *map(col, self.keys))
        return pmod(key_hash, lit(len(version.paths))).alias("bucket")

    def _touched(self, version: VersionManifest, batch: DataFrame) -> set[int]:
        return {
            bucket
            for (bucket,) in batch.select(self._bucket(version)).distinct().collect()
        }

    def _read(self, version: VersionManifest, buckets: Collection[int]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if paths := [
            f"{self.path}/{version.paths[n]}" for n in buckets if version.paths[n]
        ]:
            return self.spark.read.schema(schema).parquet(*paths)
        return local_table(self.spark, [], schema)

    def _location(self, folder: str) -> str:
        uri = filesystem.qualify_path(self.spark, f"{self.path}/{folder}")
        return "LOCATION '{}'".format(uri.replace("\\", "\\\\").replace("'", "\\'"))

    def _read_bucketed(
        self, version: VersionManifest, buckets: Collection[int], table_name: str
    ) -> DataFrame:
        """Like ``_read``, but register a catalog table so that Spark is aware of the bucketing."""
        schema = StructType.fromJson(version.schema)
        paths = version.paths
        self.spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}, bucket int) USING parquet "
            f"PARTITIONED BY (bucket) CLUSTERED BY ({', '.join(map(quoted, self.keys))}) "
            f"INTO {len(paths)} BUCKETS {self._location(f'{version.number:08d}')}"
        )
        partition_specs = [
            f"PARTITION (bucket={n}) {self._location(paths[n])}"
            for n in buckets
            if paths[n]
        ]
        if partition_specs:
            self.spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")
        return self.spark.table(table_name).drop("bucket")

    def _deal_out(self, base_version: VersionManifest, rows: DataFrame) -> None:
        """Bucket ``rows`` and overwrite the table. This is the only step that shuffles its rows."""
        base_version = replace(base_version, hashed_by=_SPARK_HASH)
        # Rebalancing keeps the file count per bucket low while still splitting skewed buckets.
        rebalanced = (
            rows.select("*", self._bucket(base_version))
            .hint("rebalance", "bucket")
            .drop("bucket")
        )
        self._commit(base_version, rebalanced, replaced=range(len(base_version.paths)))

    def _commit(
        self, base_version: VersionManifest, rows: DataFrame, replaced: Collection[int]
    ) -> None:
        spark = self.spark
        folder = f"{base_version.number + 1:08d}"
        filesystem.create_owned_dir(spark, f"{self.path}/{folder}")
        target_path = filesystem.qualify_path(spark, f"{self.path}/{folder}")
        writer = parquet_writer(rows.select("*", self._bucket(base_version)))
        with _temporary_table_name(spark) as table_name:
            writer.bucketBy(len(base_version.paths), *self.keys).saveAsTable(
                table_name,
                "parquet",
                "overwrite",
                "bucket",
                path=target_path,
                compression="zstd",
            )

        paths = [
            None if bucket in replaced else path
            for bucket, path in enumerate(base_version.paths)
        ]
        for bucket_folder in filesystem.list_dirs_containing(
            spark, f"{self.path}/{folder}", "*.parquet"
        ):
            paths[int(bucket_folder.removeprefix("bucket="))] = (
                f"{folder}/{bucket_folder}"
            )
        new_version = replace(base_version, number=base_version.number + 1, paths=paths)
        filesystem.write_text_atomic(
            spark,
            f"{self.path}/{folder}/{COMPLETION_MARKER}",
            json.dumps(asdict(new_version)),
        )
        markers = [
            f"{version.number:08d}/{COMPLETION_MARKER}"
            for version in (base_version, new_version)
        ]
        filesystem.delete_owned_dirs(
            spark,
            self.path,
            filter(None, (*markers, *base_version.paths, *new_version.paths)),
        )
