"""Publish the rollup and update it incrementally by rebuilding event dates or merging new day partitions."""

import json
from dataclasses import dataclass, field
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_sub,
    greatest,
    isnull,
    lit,
    struct,
)

from evenkeel.functions.buckets import STANDARD_BUCKETS, BucketRule
from evenkeel.operators.profiling import diff_rows
from evenkeel.plans.materialize import materialize, scratch_scope
from evenkeel.quality.parity import require_control_totals
from evenkeel.sales.rollup import (
    JoinStrategy,
    aggregate_totals,
    event_date,
    sales_totals,
)
from evenkeel.sources import sinks
from evenkeel.sources.schemas import DAILY_SALES_SCHEMA
from evenkeel.sources.snapshots import JournaledTable


def find_affected_date_ranges(
    transactions: DataFrame, delivery: DataFrame
) -> DataFrame:
    """Return the ranges of consecutive event dates to reprocess after `delivery` overwrites its day partitions.

    Late-arriving rows can affect dates far from their partition's day. Only values used by the rollup are compared.
    Changed rows with a null timestamp require a full rebuild and are reported as one range with null dates.
    """
    replaced_rows = transactions.filter(
        sinks.build_date_filter("day", sinks.collect_distinct_dates(delivery, "day"))
    )
    before, after = (
        df.select("customer_id", "amount", event_date().alias("date"))
        for df in (replaced_rows, delivery)
    )
    count_delta = col("right_copies") - col("left_copies")
    changes_by_date = (
        diff_rows(before, after)
        .groupBy("date")
        .agg(
            F.sum(greatest(-count_delta, lit(0))).alias("removed"),
            F.sum(greatest(count_delta, lit(0))).alias("added"),
        )
    )
    # There is only one row per date, so the window partitions stay small.
    row_number = F.row_number().over(Window.partitionBy(isnull("date")).orderBy("date"))
    return (
        changes_by_date.withColumn("range", date_sub("date", row_number))
        .groupBy("range")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("removed").alias("rows_removed"),
            F.sum("added").alias("rows_added"),
        )
        .drop("range")
    )


@dataclass(frozen=True)
class Coverage:
    """The transactions that a rollup has counted: all of the folders `days`, and some event dates of others.

    A folder is counted `partly` when a reprocess picks up its rows before it has been merged.
    """

    days: set[date | None] = field(default_factory=set)
    partly: dict[date | None, set[date | None]] = field(default_factory=dict)

    @classmethod
    def of(cls, table: JournaledTable) -> "Coverage":
        """Load the coverage from the journal of `table`, or return empty coverage if it has no note."""
        note = json.loads(table.journal.note() or '{"days": [], "partly": {}}')
        partial_days = {
            date.fromisoformat(day): sinks.parse_partition_dates(dates)
            for day, dates in note["partly"].items()
        }
        return cls(sinks.parse_partition_dates(note["days"]), partial_days)

    def as_note(self) -> str:
        """Serialize the coverage as a JSON note to commit with the rollup data."""
        partial_days = {
            str(day): sinks.format_partition_dates(dates)
            for day, dates in self.partly.items()
            if day not in self.days
        }
        return json.dumps(
            {"days": sinks.format_partition_dates(self.days), "partly": partial_days}
        )

    def with_rows(self, transactions: DataFrame) -> "Coverage":
        """The coverage once the event dates of `transactions` have been rebuilt from them."""
        unmerged_days = (
            transactions.filter(~sinks.build_date_filter("day", self.days))
            .groupBy("day")
            .agg(collect_set(struct(event_date())))
        )
        partial_updates = {
            day: self.partly.get(day, set()) | {value for (value,) in dates}
            for day, dates in unmerged_days.collect()
        }
        return Coverage(self.days, self.partly | partial_updates)

    def uncounted(self, transactions: DataFrame) -> DataFrame:
        """The `transactions` that the rollup still lacks."""
        is_processed = sinks.build_date_filter("day", self.days)
        for day, dates in self.partly.items():
            is_processed |= sinks.build_date_filter(
                "day", {day}
            ) & sinks.build_date_filter(event_date(), dates).eqNullSafe(True)
        return transactions.filter(~is_processed)


def publish_rollup(rollup: DataFrame, transactions: DataFrame, path: str) -> None:
    """Publish the full `rollup` of `transactions` by date, noting their day folders so that merges can go on."""
    spark = rollup.sparkSession
    coverage = Coverage(sinks.collect_distinct_dates(transactions, "day"))
    with sinks.replacing(spark, path) as staging_path:
        sinks.overwrite_partitioned(rollup, staging_path, "event_date")
        _rollup_table(spark, staging_path).start_journal(coverage.as_note())


def reprocess(
    transactions: DataFrame,
    customers: DataFrame,
    path: str,
    first: date,
    last: date,
    rule: BucketRule = STANDARD_BUCKETS,
) -> None:
    """Rebuild the event dates `first` to `last` of the rollup at `path` and leave all others untouched."""
    rebuild_date_partitions(
        transactions, customers, path, event_date_between(first, last), rule
    )


def event_date_between(first: date, last: date) -> Column:
    """Return a filter for `event_date` between `first` and `last`, inclusive."""
    if first > last:
        raise ValueError(f"the range starts on {first}, after its end on {last}")
    return col("event_date").between(str(first), str(last))


def rebuild_date_partitions(
    transactions: DataFrame,
    customers: DataFrame,
    path: str,
    date_filter: Column,
    rule: BucketRule = STANDARD_BUCKETS,
) -> None:
    """Rebuild the rollup partitions at `path` whose `event_date` matches `date_filter`.

    The transactions are read once; use `DayPartitionIndex.fetch` to prune that scan to the relevant partitions.
    The rebuilt rows are published only if they match independently computed control totals. The result does not
    depend on the partitions' previous contents, so an interrupted run is safe to retry.
    """
    spark = transactions.sparkSession
    table = _rollup_table(spark, path)
    with scratch_scope(spark):
        source_rows = materialize(
            transactions.drop("id")
            .withColumn("event_date", event_date())
            .filter(date_filter)
        )
        rebuilt_totals = materialize(sales_totals(source_rows, customers, rule=rule))
        control_totals = sales_totals(
            source_rows,
            customers,
            ["event_date", "segment"],
            strategy=JoinStrategy.PREAGGREGATED,
        )
        require_control_totals(rebuilt_totals, control_totals)

        if table.journal.note():
            table.recover()
            table.replace_dates(
                rebuilt_totals, note=Coverage.of(table).with_rows(source_rows).as_note()
            )
        else:
            sinks.replace_partitions(rebuilt_totals, path, "event_date")
        partition_dates = pa.table(
            {
                "event_date": pa.array(
                    sinks.list_partition_dates(spark, path, "event_date"), pa.date32()
                )
            }
        )
        dates_to_truncate = (
            spark.createDataFrame(partition_dates)
            .filter(date_filter)
            .subtract(rebuilt_totals.select("event_date"))
        )
        sinks.truncate_partitions(
            spark,
            path,
            DAILY_SALES_SCHEMA,
            "event_date",
            sinks.collect_distinct_dates(dates_to_truncate, "event_date"),
        )


def merge_new_days(
    transactions: DataFrame,
    customers: DataFrame,
    path: str,
    rule: BucketRule = STANDARD_BUCKETS,
) -> set[date]:
    """Merge unprocessed day partitions into the rollup at `path` and return their dates.

    Only the affected event dates are rewritten. The list of processed partitions is committed together with
    the new totals, so a replayed or interrupted load is counted exactly once.
    """
    table = _rollup_table(transactions.sparkSession, path)
    table.recover()
    is_new_table = not table.journal.latest()
    if not is_new_table and not table.journal.note():
        raise ValueError(
            f"{path} holds figures but no record of the day folders behind them"
        )
    coverage = Coverage.of(table)

    new_days = sinks.collect_distinct_dates(
        transactions.filter(~sinks.build_date_filter("day", coverage.days)), "day"
    )
    if new_days or is_new_table:
        new_totals = materialize(
            sales_totals(coverage.uncounted(transactions), customers, rule=rule)
        )
        merged_totals = aggregate_totals(
            table.read_dates_of(new_totals).unionByName(new_totals)
        )
        table.replace_dates(
            merged_totals,
            note=Coverage(coverage.days | new_days, coverage.partly).as_note(),
        )
    return new_days


def _rollup_table(spark: SparkSession, path: str) -> JournaledTable:
    return JournaledTable(spark, path, DAILY_SALES_SCHEMA, "event_date")
