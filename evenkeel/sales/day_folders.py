"""Finding the transactions of some event dates without opening every day folder.

A row may arrive any time before or after its date, and Spark skips nothing for a filter on the time itself. So a
record inside the table lists the event dates that each folder holds.
"""

from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    count_if,
    substring_index,
    xxhash64,
)

from evenkeel.sales.rollup import event_date
from evenkeel.sources import sinks, storage
from evenkeel.sources.listing import list_table_files
from evenkeel.sources.schemas import DATE, TEXT, TRANSACTIONS_SCHEMA, build_schema
from evenkeel.sources.snapshots import SnapshotTable
from evenkeel.sources.tables import read_trusted_table

_INDEX_SCHEMA = build_schema(day=DATE, files=TEXT, event_date=DATE)


@dataclass(frozen=True)
class DayPartitionIndex:
    """The transactions at `path`, with their record of event dates.

    Each entry carries a digest of its folder's files and counts only while they are the same. A folder that was
    replaced or added behind the record's back, or just before a stop, is therefore opened rather than missed.
    """

    spark: SparkSession
    path: str

    def update_record(self) -> None:
        """Update the index, scanning only new or changed partitions."""
        digests = self._folders()
        unindexed_days = self._unrecorded(digests)
        new_entries = self._dates_in(unindexed_days).join(
            broadcast(self._as_table(digests)), "day"
        )
        self._record.commit(self._recorded(digests).unionByName(new_entries))

    def dates_held(self, days: set[date | None]) -> set[date | None]:
        """Return the distinct event dates, including null, in the partitions for `days`."""
        digests = {
            day: digest for day, digest in self._folders().items() if day in days
        }
        if not digests:
            return set()
        event_dates = (
            self._recorded(digests)
            .drop("files")
            .unionByName(self._dates_in(self._unrecorded(digests)))
        )
        return sinks.collect_distinct_dates(event_dates, "event_date")

    def days_without(self, predicate: Column) -> set[date | None]:
        """Return the partitions known to contain no row whose `event_date` satisfies `predicate`."""
        match_counts = (
            self._recorded(self._folders())
            .groupBy("day")
            .agg(count_if(predicate).alias("dates"))
        )
        return sinks.collect_distinct_dates(
            match_counts.filter(col("dates") == 0), "day"
        )

    def fetch(self, transactions: DataFrame, predicate: Column) -> DataFrame:
        """Filter a scan of the table by an `event_date` predicate, pruning partitions known to have no matches."""
        pruned_scan = transactions.filter(
            ~sinks.build_date_filter("day", self.days_without(predicate)).eqNullSafe(
                True
            )
        )
        return (
            pruned_scan.withColumn("event_date", event_date())
            .filter(predicate)
            .drop("event_date")
        )

    @property
    def _record(self) -> SnapshotTable:
        return SnapshotTable(
            self.spark, storage.join(self.path, "_event_dates"), _INDEX_SCHEMA
        )

    def _folders(self) -> dict[date, str]:
        """Return a digest of each partition's file names, sizes and modification times.

        There is only one entry per day, so the result is small enough to collect to the driver.
        """
        if not sinks.list_partition_dates(self.spark, self.path, "day"):
            return {}
        path_suffix = substring_index("path", "/day=", -1)
        day = substring_index(path_suffix, "/", 1).try_cast("date").alias("day")
        digest = bit_xor(xxhash64(path_suffix, "size_bytes", "modified_ts")).cast(
            "string"
        )
        return dict(
            list_table_files(self.spark, self.path)
            .groupBy(day)
            .agg(digest)
            .dropna()
            .collect()
        )

    def _recorded(self, digests: dict[date, str]) -> DataFrame:
        return self._record.read().filter(col("files").isin(list(digests.values())))

    def _unrecorded(self, digests: dict[date, str]) -> set[date | None]:
        return digests.keys() - sinks.collect_distinct_dates(
            self._recorded(digests), "day"
        )

    def _dates_in(self, days: set[date | None]) -> DataFrame:
        transactions = read_trusted_table(
            self.spark, self.path, TRANSACTIONS_SCHEMA
        ).filter(sinks.build_date_filter("day", days))
        return transactions.select("day", event_date().alias("event_date")).distinct()

    def _as_table(self, digests: dict[date, str]) -> DataFrame:
        day_array = pa.array(list(digests), pa.date32())
        digest_array = pa.array(list(digests.values()), pa.string())
        return self.spark.createDataFrame(
            pa.table({"day": day_array, "files": digest_array})
        )
