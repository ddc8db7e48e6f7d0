"""Jobs that load the lake and maintain its daily sales rollup.

Each job logs its run, inputs, outputs and data quality metrics. If a job fails, the published tables remain
readable and rerunning it is enough to recover.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from evenkeel.functions.buckets import STANDARD_BUCKETS, BucketRule
from evenkeel.functions.runs import HOURLY_RATE_EUR
from evenkeel.lake import Lake, RawZone
from evenkeel.layout.compaction import compact_in_place
from evenkeel.operators.joins import Salting
from evenkeel.plans.settings import TARGET_FILE_BYTES
from evenkeel.quality.audit import JobAudit, audited
from evenkeel.sales import landing, maintenance
from evenkeel.sales.day_folders import DayPartitionIndex
from evenkeel.sales.rollup import (
    ROLLUP_KEY,
    WALK_IN_SALTING,
    JoinStrategy,
    event_date,
    sales_totals,
)
from evenkeel.sources import sinks, storage
from evenkeel.sources.schemas import (
    CUSTOMERS_SCHEMA,
    DAILY_SALES_SCHEMA,
    TRANSACTION_KEY,
    TRANSACTIONS_SCHEMA,
)
from evenkeel.sources.tables import read_validated_table, read_trusted_table

BASELINE_MODEL = "transactions_baseline"
OPTIMIZED_MODEL = "transactions_optimized"

# Number of output files for the baseline job, regardless of data volume.
BASELINE_FILES = 120


def run_land(
    spark: SparkSession, lake: Lake, source: RawZone, before: date | None = None
) -> None:
    """Overwrite the raw zone with the `source` tables. If `before` is set, load only earlier day partitions."""
    with audited(spark, lake, "transactions_land") as audit:
        transactions, customers = _read_inputs(audit, source)
        landing.land(
            transactions.filter(col("day") < str(before)) if before else transactions,
            customers,
            lake.raw,
        )
        audit.wrote(
            lake.raw.customers,
            read_trusted_table(spark, lake.raw.customers, CUSTOMERS_SCHEMA),
            ["customer_id"],
        )
        _audit_transactions_write(audit)


def run_baseline(
    spark: SparkSession,
    lake: Lake,
    raw: RawZone | None = None,
    *,
    files: int = BASELINE_FILES,
    rule: BucketRule = STANDARD_BUCKETS,
    hourly_rate: float = HOURLY_RATE_EUR,
) -> None:
    """Run the baseline job: shuffle join per-customer totals and write many unpartitioned files to the bronze zone.

    `raw` defaults to the lake's raw zone.
    """
    with audited(spark, lake, BASELINE_MODEL, hourly_rate) as audit:
        rollup = sales_totals(
            *_read_inputs(audit, raw or lake.raw),
            rule=rule,
            strategy=JoinStrategy.PREAGGREGATED,
        )
        sinks.publish(rollup, lake.bronze_sales, files)
        _audit_rollup_write(audit, lake.bronze_sales)


def run_optimized(
    spark: SparkSession,
    lake: Lake,
    raw: RawZone | None = None,
    *,
    salting: Salting = WALK_IN_SALTING,
    rule: BucketRule = STANDARD_BUCKETS,
    hourly_rate: float = HOURLY_RATE_EUR,
) -> None:
    """Run the optimized job: broadcast join if possible and write compact date partitions to the silver zone."""
    with audited(spark, lake, OPTIMIZED_MODEL, hourly_rate) as audit:
        transactions, customers = _read_inputs(audit, raw or lake.raw)
        rollup = sales_totals(transactions, customers, rule=rule, salting=salting)
        maintenance.publish_rollup(rollup, transactions, lake.silver_sales)
        storage.write_text(spark, lake.stale_dates)
        _audit_rollup_write(audit, lake.silver_sales)


def run_merge(
    spark: SparkSession,
    lake: Lake,
    delivery_path: str | None = None,
    *,
    table: str | None = None,
    rule: BucketRule = STANDARD_BUCKETS,
) -> set[date]:
    """Merge unprocessed raw day partitions into `table` (the silver rollup by default) and return their dates.

    If `delivery_path` is given, any of its days missing from the raw zone are written there first.
    """
    with audited(spark, lake, "transactions_merge") as audit:
        if delivery_path:
            is_existing_day = sinks.build_date_filter(
                "day", sinks.list_partition_dates(spark, lake.raw.transactions, "day")
            )
            _write_day_partitions(
                audit, _read_delivery(audit, delivery_path).filter(~is_existing_day)
            )
        table = table or lake.silver_sales
        merged_days = maintenance.merge_new_days(
            *_read_inputs(audit, lake.raw), table, rule
        )
        _audit_rollup_write(audit, table)
        return merged_days


def run_redeliver(spark: SparkSession, lake: Lake, delivery_path: str) -> set[date]:
    """Overwrite or add the raw day partitions found at `delivery_path` and return their dates.

    Before any partition changes, all event dates in its old and new rows are marked stale for `run_reprocess`.
    """
    with audited(spark, lake, "transactions_redeliver") as audit:
        delivery = _read_delivery(audit, delivery_path)
        stale = DayPartitionIndex(spark, lake.raw.transactions).dates_held(
            sinks.collect_distinct_dates(delivery, "day")
        )
        stale |= sinks.collect_distinct_dates(
            delivery.select(event_date().alias("date")), "date"
        ) | stale_dates(spark, lake)
        storage.write_text(
            spark, lake.stale_dates, "\n".join(sinks.format_partition_dates(stale))
        )
        return _write_day_partitions(audit, delivery)


def run_reprocess(
    spark: SparkSession,
    lake: Lake,
    date_filter: Column | None = None,
    *,
    rule: BucketRule = STANDARD_BUCKETS,
) -> None:
    """Rebuild the silver rollup for `date_filter` (default: `stale_dates`), reading only the relevant partitions."""
    with audited(spark, lake, "transactions_reprocess") as audit:
        rebuild_filter = (
            sinks.build_date_filter("event_date", stale_dates(spark, lake))
            if date_filter is None
            else date_filter
        )
        transactions, customers = _read_inputs(audit, lake.raw)
        pruned_transactions = DayPartitionIndex(spark, lake.raw.transactions).fetch(
            transactions, rebuild_filter
        )
        maintenance.rebuild_date_partitions(
            pruned_transactions, customers, lake.silver_sales, rebuild_filter, rule
        )
        if date_filter is None:
            storage.write_text(spark, lake.stale_dates)
        _audit_rollup_write(audit, lake.silver_sales)


def run_compact(
    spark: SparkSession, lake: Lake, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite the raw transactions into files of about `target_bytes`, and return the files per day."""
    with audited(spark, lake, "transactions_compact") as audit:
        audit.read(lake.raw.transactions)
        file_counts = compact_in_place(
            spark, lake.raw.transactions, target_bytes=target_bytes
        )
        DayPartitionIndex(spark, lake.raw.transactions).update_record()
        _audit_transactions_write(audit)
        return file_counts


def stale_dates(spark: SparkSession, lake: Lake) -> set[date | None]:
    """The event dates whose transactions were delivered again since the rollup was last brought up to date."""
    dates_text = (
        storage.read_text(spark, lake.stale_dates)
        if storage.exists(spark, lake.stale_dates)
        else ""
    )
    return sinks.parse_partition_dates(dates_text.split())


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Read a partitioned or unpartitioned daily sales rollup."""
    return read_trusted_table(spark, path, DAILY_SALES_SCHEMA)


def _read_inputs(audit: JobAudit, raw: RawZone) -> tuple[DataFrame, DataFrame]:
    tables = raw.read(audit.tracker.spark)
    audit.read(raw.customers, raw.transactions)
    return tables


def _read_delivery(audit: JobAudit, delivery_path: str) -> DataFrame:
    delivery = read_validated_table(
        audit.tracker.spark, delivery_path, TRANSACTIONS_SCHEMA
    )
    audit.read(delivery_path)
    return delivery


def _write_day_partitions(audit: JobAudit, delivery: DataFrame) -> set[date]:
    days = landing.apply_redelivery(delivery, audit.tracker.lake.raw.transactions)
    _audit_transactions_write(audit, sinks.build_date_filter("day", days))
    return days


def _audit_transactions_write(
    audit: JobAudit, partition_filter: Column | bool = True
) -> None:
    path = audit.tracker.lake.raw.transactions
    audit.wrote(
        path,
        read_trusted_table(audit.tracker.spark, path, TRANSACTIONS_SCHEMA).filter(
            lit(partition_filter)
        ),
        TRANSACTION_KEY,
    )


def _audit_rollup_write(audit: JobAudit, path: str) -> None:
    audit.wrote(path, read_rollup(audit.tracker.spark, path), ROLLUP_KEY)
