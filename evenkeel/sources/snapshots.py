"""Crash-safe tables for read-modify-write updates.

A plain Parquet table cannot be overwritten by a query that reads it. Both classes stage the new rows first,
then commit atomically by creating an empty marker file. Each assumes a single writer at a time.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from evenkeel.sources import storage
from evenkeel.sources.sinks import (
    collect_distinct_dates,
    build_date_filter,
    overwrite_table,
    replace_partitions,
    list_partition_dates,
)
from evenkeel.sources.tables import create_empty_table, read_trusted_table

_NUM_SLOTS = 3
_VERSION_MARKER_PREFIX = "_VERSION-"


class Snapshot(NamedTuple):
    """A committed table version and its directory."""

    version: int
    slot: int
    folder: str


@dataclass(frozen=True)
class SnapshotTable:
    """A table whose snapshots rotate through three directories; the latest committed one is current.

    Storage stays bounded, and a reader's files remain available during the next two commits.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def latest(self) -> Snapshot | None:
        """Return the current snapshot, or None before the first commit."""
        snapshots = (
            Snapshot(
                int(marker.removeprefix(_VERSION_MARKER_PREFIX)),
                slot,
                self.slot_folder(slot),
            )
            for slot in range(_NUM_SLOTS)
            for marker in storage.list_child_names(
                self.spark, self.slot_folder(slot), f"{_VERSION_MARKER_PREFIX}*"
            )
        )
        return max(snapshots, default=None)

    def has_version(self, version: int) -> bool:
        """Return whether `version`, or a later one, has been committed."""
        latest = self.latest()
        return latest is not None and latest.version >= version

    def read(self) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame before the first commit."""
        latest = self.latest()
        if latest is None:
            return create_empty_table(self.spark, self.schema)
        return read_trusted_table(self.spark, latest.folder, self.schema)

    def note(self) -> str:
        """Return the note committed with the current snapshot."""
        latest = self.latest()
        return (
            storage.read_text(self.spark, storage.join(latest.folder, "_NOTE"))
            if latest
            else ""
        )

    def commit(
        self, rows: DataFrame, version: int | None = None, note: str = ""
    ) -> None:
        """Commit `rows` as the next version, or as the given later `version`. They may be derived from `read()`."""
        latest = self.latest()
        next_version, slot = (
            (latest.version + 1, (latest.slot + 1) % _NUM_SLOTS) if latest else (0, 0)
        )
        version = next_version if version is None else version
        if version < next_version:
            raise ValueError(f"{self.path} is already past version {version}")
        slot_path = self.slot_folder(slot)
        overwrite_table(rows.select(*self.schema.names), slot_path)
        storage.write_text(self.spark, storage.join(slot_path, "_NOTE"), note)
        storage.write_text(
            self.spark, storage.join(slot_path, f"{_VERSION_MARKER_PREFIX}{version}")
        )

    def slot_folder(self, slot: int) -> str:
        """Return the directory path for `slot`."""
        return storage.join(self.path, f"slot-{slot}")


@dataclass(frozen=True)
class JournaledTable:
    """A plain date-partitioned table with exactly-once updates.

    An update holds the full new contents of the affected partitions. It is committed to a write-ahead journal
    before any partition is overwritten. Replaying it is idempotent, so `recover` can complete an interrupted
    update. The journal is hidden from readers of `path`.
    """

    spark: SparkSession
    path: str
    schema: StructType
    date_column: str

    @property
    def journal(self) -> SnapshotTable:
        """The most recent updates, with their versions and notes."""
        return SnapshotTable(
            self.spark, storage.join(self.path, "_journal"), self.schema
        )

    def read(self) -> DataFrame:
        """Read the published rows, or return an empty DataFrame before the first update."""
        if not storage.exists(self.spark, self.path):
            return create_empty_table(self.spark, self.schema)
        return read_trusted_table(self.spark, self.path, self.schema)

    def read_dates_of(self, rows: DataFrame) -> DataFrame:
        """Read the published rows for the dates present in `rows`, pruning all other partitions."""
        return self.read().filter(
            build_date_filter(
                self.date_column, collect_distinct_dates(rows, self.date_column)
            )
        )

    def replace_dates(
        self, rows: DataFrame, version: int | None = None, note: str = ""
    ) -> None:
        """Overwrite the date partitions present in `rows`. Call `recover` before deriving `rows` from the table."""
        self.journal.commit(rows, version, note)
        self.recover()

    def start_journal(self, note: str) -> None:
        """Initialize the journal with a no-op entry after a full load of the table."""
        slot_path = self.journal.slot_folder(0)
        for name, text in (
            ("_NOTE", note),
            ("_PUBLISHED", ""),
            (f"{_VERSION_MARKER_PREFIX}0", ""),
        ):
            storage.write_text(self.spark, storage.join(slot_path, name), text)

    def recover(self) -> None:
        """Publish the latest journal entry if it is pending. Raise if the table has partitions but no journal."""
        latest = self.journal.latest()
        if latest is None:
            if list_partition_dates(self.spark, self.path, self.date_column):
                raise ValueError(
                    f"{self.path} holds rows but no journal of the changes behind them"
                )
            return
        marker_path = storage.join(latest.folder, "_PUBLISHED")
        if not storage.exists(self.spark, marker_path):
            replace_partitions(
                read_trusted_table(self.spark, latest.folder, self.schema),
                self.path,
                self.date_column,
            )
            storage.write_text(self.spark, marker_path)
