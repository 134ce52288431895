"""A merge-on-read Parquet table that supports inserts, updates and deletes in small batches."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbside import filesystem
from kerbside.sources.sinks import COMPLETION_MARKER, write_with_marker
from kerbside.sources.tables import local_table

MAX_PENDING_BATCHES = 64

_SNAPSHOT = "snapshot"


def _folder_number(folder: str) -> int:
    return int(folder.partition("-")[0])


def _first_covered_number(folder: str) -> int:
    """Return the first folder number that a snapshot supersedes, or a batch folder's own number."""
    number, name, *suffix = folder.split("-", 2)
    return int(suffix[0] if name == _SNAPSHOT else number)


@dataclass(frozen=True)
class ChangeTable:
    """A log of change batches in numbered folders, with snapshots that replace consecutive batches.

    The cost of a write depends on the batch size, not the table size. ``resolve`` reduces the rows
    of any consecutive folders to the current ones by dropping superseded rows; without it, the
    table is append-only. A folder is committed once its marker file exists, so an interrupted write
    leaves the table at the last complete batch. Concurrent writers are not supported.

    Superseded folders are retained until the next snapshot for in-flight readers. They are then
    deleted if this process wrote them, and otherwise listed by :meth:`superseded`.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    resolve: Callable[[DataFrame], DataFrame] | None = None

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self._read(self._live_folders())

    def applied(self) -> set[str]:
        """Return the names of all batches included in the current table state."""
        return self._batches_in(self._live_folders())

    def apply(self, batch_name: str, changes: DataFrame) -> bool:
        """Write a batch idempotently. Return False if ``batch_name`` was already applied."""
        is_new = batch_name not in self.applied()
        if is_new:
            self._write(batch_name, changes)
        return is_new

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table with ``rows``."""
        self._write_snapshot(0, rows, batches=())

    def compact(self, keep_oldest: int = 0) -> None:
        """Compact the live folders, except the first ``keep_oldest``, into one snapshot."""
        if to_compact := self._live_folders()[keep_oldest:]:
            rows = self._read(to_compact)
            self._write_snapshot(
                _first_covered_number(to_compact[0]), rows, self._batches_in(to_compact)
            )

    def compact_if_due(self) -> None:
        """Compact the whole table if its oldest live folder is smaller than all later ones combined.

        Above ``MAX_PENDING_BATCHES`` folders, compact from the oldest folder that meets this size
        condition, or else the last two. A rewritten row thus moves to a folder about twice the
        size, which keeps write amplification logarithmic.
        """
        sizes = [
            filesystem.size_in_bytes(self.spark, f"{self.path}/{folder}")
            for folder in self._live_folders()
        ]
        candidates = [
            index for index, size in enumerate(sizes) if sum(sizes[index + 1 :]) > size
        ]
        if 0 in candidates or len(sizes) > MAX_PENDING_BATCHES:
            self.compact(keep_oldest=min(candidates, default=len(sizes) - 2))

    def superseded(self) -> list[str]:
        """Return the paths of folders that are no longer read and that the owner may expire."""
        live_folders = self._live_folders()
        return [
            f"{self.path}/{folder}"
            for folder in self._folders()
            if folder not in live_folders
        ]

    def _folders(self) -> list[str]:
        return filesystem.list_dirs_containing(self.spark, self.path, COMPLETION_MARKER)

    def _live_folders(self) -> list[str]:
        live_folders: list[str] = []
        for folder in reversed(self._folders()):
            if not live_folders or _folder_number(folder) < _first_covered_number(
                live_folders[0]
            ):
                live_folders.insert(0, folder)
        return live_folders

    def _batches_in(self, folders: Iterable[str]) -> set[str]:
        batch_names = set()
        for folder in folders:
            if _first_covered_number(folder) == _folder_number(folder):
                batch_names.add(folder.partition("-")[2])
            else:
                marker_text = filesystem.read_text(
                    self.spark, f"{self.path}/{folder}/{COMPLETION_MARKER}"
                )
                batch_names.update(json.loads(marker_text))
        return batch_names

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return local_table(self.spark, [], self.schema)
        # The oldest folder holds most of the data. Scan it separately so that it is not packed
        # into the same partitions as the small files.
        base_path, *delta_paths = (f"{self.path}/{folder}" for folder in folders)
        rows = self.spark.read.schema(self.schema).parquet(base_path)
        if delta_paths:
            rows = rows.union(self.spark.read.schema(self.schema).parquet(*delta_paths))
        is_resolved = not delta_paths and _first_covered_number(
            folders[0]
        ) < _folder_number(folders[0])
        return self.resolve(rows) if self.resolve and not is_resolved else rows

    def _write(self, name: str, rows: DataFrame, marker_text: str = "") -> str:
        folder = (
            f"{max(map(_folder_number, self._folders()), default=0) + 1:08d}-{name}"
        )
        filesystem.create_owned_dir(self.spark, f"{self.path}/{folder}")
        write_with_marker(rows, f"{self.path}/{folder}", marker_text)
        return folder

    def _write_snapshot(
        self, first_number: int, rows: DataFrame, batches: Iterable[str]
    ) -> None:
        previous_folders = self._live_folders()
        folder = self._write(
            f"{_SNAPSHOT}-{first_number}", rows, json.dumps(sorted(batches))
        )
        filesystem.delete_owned_dirs(
            self.spark, self.path, keep=[*previous_folders, folder]
        )
