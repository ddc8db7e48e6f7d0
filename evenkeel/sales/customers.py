"""Customer-level views of the sales data."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    struct,
    when,
    year,
)

from evenkeel.lake import RawZone
from evenkeel.operators.joins import Salting, lookup_join
from evenkeel.operators.profiling import union_all
from evenkeel.plans.materialize import materialize
from evenkeel.sales.rollup import aggregate_totals
from evenkeel.sources import storage
from evenkeel.sources.listing import compute_files_digest
from evenkeel.sources.schemas import DATE, DOUBLE, LONG, TEXT, build_schema
from evenkeel.sources.sinks import overwrite_table
from evenkeel.sources.tables import read_trusted_table

_TOTAL_COLUMNS = (
    "customer_tx_count",
    "customer_revenue",
    "day_tx_count",
    "day_revenue",
)
_JOINED_SCHEMA = build_schema(
    customer_id=LONG, amount=DOUBLE, segment=TEXT, signup_date=DATE
)


def default_segment(customer_id: Column) -> Column:
    """Return the fallback segment for a customer without one: `VIP` for two in ten ids, otherwise `STD`."""
    return when(customer_id % 10 < 2, "VIP").otherwise("STD")


def build_customer_dimension(
    customers: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Build a dimension with one row per non-null customer id, so joins never duplicate or drop a transaction.

    Deduplication keeps the latest signup, breaking ties by ascending segment. Ids that appear only in
    transactions are marked `inferred`.
    """
    # The preferred record sorts first in ascending order, with nulls last for both signup date and segment.
    sort_key = struct(
        col("signup_date").isNull().alias("undated"),
        datediff(lit(as_of), "signup_date").alias("tenure_days"),
        col("segment").isNull().alias("unsegmented"),
        "segment",
        "signup_date",
    )
    deduplicated = (
        customers.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(F.min(sort_key).alias("best"))
    )
    tx_customer_ids = transactions.select("customer_id").dropna().distinct()
    return deduplicated.join(tx_customer_ids, "customer_id", "full").select(
        "customer_id",
        coalesce("best.segment", default_segment(col("customer_id"))).alias("segment"),
        "best.signup_date",
        "best.tenure_days",
        col("best").isNull().alias("inferred"),
    )


def with_customer_totals(
    transactions: DataFrame, salting: Salting | None = None
) -> DataFrame:
    """Add the customer's transaction count and revenue to each transaction, overall and for its `day` partition.

    Non-skewed keys need one shuffle and no join. Hot keys are detected unless `salting` specifies them. Their
    totals are aggregated separately and joined back, so no single task processes all rows of a hot key.
    """
    salting = salting or Salting.detect(transactions, "customer_id")
    is_hot = salting.is_hot("customer_id")
    has_customer_id = col("customer_id").isNotNull()
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    overall_window = customer_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day_window = customer_window.rangeBetween(Window.currentRow, Window.currentRow)

    window_aggs = [
        agg.over(window)
        for window in (overall_window, day_window)
        for agg in (count("*"), F.sum("amount"))
    ]
    non_skewed_rows = transactions.filter(has_customer_id & ~is_hot).withColumns(
        dict(zip(_TOTAL_COLUMNS, window_aggs))
    )

    hot_totals = materialize(
        transactions.filter(is_hot)
        .groupBy("customer_id", "day")
        .agg(count("*").alias("day_tx_count"), F.sum("amount").alias("day_revenue"))
        .withColumn("customer_tx_count", F.sum("day_tx_count").over(overall_window))
        .withColumn("customer_revenue", F.sum("day_revenue").over(overall_window))
    )
    hot_or_null_rows = lookup_join(
        transactions.filter(is_hot | ~has_customer_id),
        hot_totals,
        ["customer_id", "day"],
        salting=salting,
    )
    return non_skewed_rows.unionByName(hot_or_null_rows)


def checkpoint_customer_join(spark: SparkSession, raw: RawZone, path: str) -> DataFrame:
    """Join transactions to customers and checkpoint the result at `path`.

    A complete checkpoint of the same input files is reused without rereading them, for example after a restart.
    """
    marker_path = storage.join(path, "_MATCHED")
    input_digest = compute_files_digest(spark, raw.transactions, raw.customers)
    if (
        not storage.exists(spark, marker_path)
        or storage.read_text(spark, marker_path) != input_digest
    ):
        transactions, customers = raw.read(spark)
        sales = transactions.select("customer_id", "amount")
        overwrite_table(lookup_join(sales, customers, "customer_id", "inner"), path)
        storage.write_text(spark, marker_path, input_digest)
    return read_trusted_table(spark, path, _JOINED_SCHEMA)


def summarize_customer_join(joined: DataFrame) -> DataFrame:
    """Compute transaction count, distinct customers and revenue overall, per segment and per signup year."""
    per_customer = joined.groupBy(
        "customer_id", "segment", year("signup_date").alias("signup_year")
    ).agg(count("*").alias("tx_count"), F.sum("amount").alias("revenue"))

    def build_summary(name: str, *group_keys: str) -> DataFrame:
        return (
            aggregate_totals(per_customer, ["customer_id", *group_keys])
            .groupBy(*group_keys)
            .agg(
                lit(name).alias("summary"),
                coalesce(F.sum("tx_count"), lit(0)).alias("tx_count"),
                count("*").alias("customers"),
                F.sum("revenue").alias("revenue"),
            )
        )

    summaries = [
        build_summary("total"),
        build_summary("segment", "segment"),
        build_summary("signup_year", "signup_year"),
    ]
    return union_all(summaries).select(
        "summary", "segment", "signup_year", "tx_count", "customers", "revenue"
    )
