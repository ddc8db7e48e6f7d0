"""Load deliveries into the raw tables and overwrite redelivered day partitions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import StructField, StructType

from evenkeel.lake import RawZone
from evenkeel.operators.profiling import union_all
from evenkeel.plans.materialize import materialize
from evenkeel.sales.day_folders import DayPartitionIndex
from evenkeel.sales.rollup import event_date
from evenkeel.sources import sinks
from evenkeel.sources.schemas import (
    CUSTOMERS_SCHEMA,
    DATE,
    TRANSACTIONS_SCHEMA,
    conform_to_schema,
)
from evenkeel.sources.tables import read_trusted_table

_DATED_TRANSACTIONS_SCHEMA = StructType(
    [*TRANSACTIONS_SCHEMA, StructField("event_date", DATE)]
)


def land(
    transactions: DataFrame,
    customers: DataFrame,
    raw: RawZone,
    files_per_day: int | None = None,
) -> None:
    """Overwrite the raw zone with the input rows as is. Existing data is kept unless both writes succeed.

    Files are about 128 MB each, unless `files_per_day` sets a fixed file count.
    """
    transactions = conform_to_schema(transactions, TRANSACTIONS_SCHEMA, "transactions")
    customers = conform_to_schema(customers, CUSTOMERS_SCHEMA, "customers")
    spark = transactions.sparkSession
    with sinks.replacing(spark, raw.customers) as customers_path, sinks.replacing(
        spark, raw.transactions
    ) as transactions_path:
        sinks.overwrite_table(customers, customers_path)
        if files_per_day is None:
            sinks.overwrite_partitioned(transactions, transactions_path, "day")
        else:
            sinks.write_fragmented_partitions(
                transactions, transactions_path, "day", files_per_day
            )
    DayPartitionIndex(spark, raw.transactions).update_record()


def compute_daily_totals(transactions: DataFrame) -> DataFrame:
    """Return the row count, distinct customer count and total amount per day partition."""
    return transactions.groupBy("day").agg(
        count("*").alias("row_count"),
        count_distinct("customer_id").alias("distinct_customers"),
        F.sum("amount").alias("amount_sum"),
    )


def describe_raw_zone(spark: SparkSession, raw: RawZone) -> DataFrame:
    """Control totals of what is stored: one row per day of transactions and one for the customers."""
    transactions = read_trusted_table(spark, raw.transactions, TRANSACTIONS_SCHEMA)
    customers = read_trusted_table(spark, raw.customers, CUSTOMERS_SCHEMA)
    daily_totals = compute_daily_totals(transactions).select(
        lit("transactions").alias("table_name"), "*"
    )
    customer_counts = customers.agg(
        lit("customers").alias("table_name"),
        count("*").alias("row_count"),
        count_distinct("customer_id").alias("distinct_customers"),
    )
    return union_all([daily_totals, customer_counts])


def apply_redelivery(delivery: DataFrame, path: str) -> set[date]:
    """Overwrite the day partitions present in `delivery` and return their dates."""
    days = sinks.replace_partitions(
        conform_to_schema(delivery, TRANSACTIONS_SCHEMA, "delivery"), path, "day"
    )
    DayPartitionIndex(delivery.sparkSession, path).update_record()
    return days


def with_redelivery(transactions: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return the transactions as they would be after `apply_redelivery`, without writing anything."""
    is_redelivered = sinks.build_date_filter(
        "day", sinks.collect_distinct_dates(delivery, "day")
    )
    return transactions.filter(~is_redelivered).unionByName(delivery)


def describe_partition_pruning(
    spark: SparkSession, path: str, date_filter: Column
) -> DataFrame:
    """Eagerly apply `date_filter` and report, per day partition, whether it was scanned and its matching totals."""
    partition_index = DayPartitionIndex(spark, path)
    transactions = read_trusted_table(spark, path, TRANSACTIONS_SCHEMA)
    matches_by_day = partition_index.fetch(transactions, date_filter).groupBy("day")
    match_totals = matches_by_day.agg(
        count("*").alias("range_rows"),
        count_distinct(event_date()).alias("range_dates"),
        F.sum("amount").alias("amount_sum"),
    )
    row_counts = transactions.groupBy("day").agg(count("*").alias("folder_rows"))
    is_scanned = ~sinks.build_date_filter(
        "day", partition_index.days_without(date_filter)
    )
    return materialize(
        row_counts.withColumn("opened", is_scanned)
        .join(match_totals, "day", "left")
        .fillna(0, ["range_rows", "range_dates"])
    )


def write_by_event_date(transactions: DataFrame, path: str) -> None:
    """Store transactions under the date on which they happened instead of the day they arrived."""
    sinks.overwrite_partitioned(
        transactions.withColumn("event_date", event_date()), path, "event_date"
    )


def read_event_date(spark: SparkSession, path: str, target_date: date) -> DataFrame:
    """The transactions of one date from such a table. Only that date's files are opened."""
    return read_trusted_table(spark, path, _DATED_TRANSACTIONS_SCHEMA).filter(
        col("event_date") == target_date
    )
