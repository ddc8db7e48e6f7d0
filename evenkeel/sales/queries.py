"""Entry points that run the sales jobs on a data directory. Output goes to `lake`, by default a new scratch lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from evenkeel.functions.buckets import STANDARD_BUCKETS, BucketRule
from evenkeel.lake import Lake, RawZone
from evenkeel.lineage.tracking import events_with_row_counts
from evenkeel.operators.joins import Salting
from evenkeel.sales import customers as customer_views
from evenkeel.sales import jobs, landing, maintenance, synthetic, workflow
from evenkeel.sales.ablation import measure_tuning_steps
from evenkeel.sales.day_folders import DayPartitionIndex
from evenkeel.sales.rollup import (
    ROLLUP_KEY,
    WALK_IN_SALTING,
    JoinStrategy,
    join_customer_attributes,
    sales_totals,
)
from evenkeel.sources.data_folder import load, table_path
from evenkeel.sources.schemas import TRANSACTIONS_SCHEMA
from evenkeel.sources.sinks import (
    build_date_filter,
    publish_by_date,
    overwrite_and_read,
)
from evenkeel.sources.tables import read_trusted_table


def raw_zone_landing(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Land customers and day folders of transactions, and return control totals of what is read back."""
    lake = lake or Lake.scratch(spark)
    landing.land(*_read_star_schema(spark, data_dir), lake.raw)
    return landing.describe_raw_zone(spark, lake.raw)


def resent_days_overwrite(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Store the transactions, replace the days that were delivered again, and describe every stored day."""
    lake = lake or Lake.scratch(spark)
    path = lake.raw.transactions
    publish_by_date(load(spark, data_dir, "raw_transactions"), path, "day")
    is_redelivered = build_date_filter(
        "day",
        landing.apply_redelivery(load(spark, data_dir, "resent_transactions"), path),
    )
    return landing.compute_daily_totals(
        read_trusted_table(spark, path, TRANSACTIONS_SCHEMA)
    ).select(
        "day",
        when(is_redelivered, "resent").otherwise("original").alias("source"),
        "row_count",
        "distinct_customers",
        "amount_sum",
    )


def pruned_day_scan(
    spark: SparkSession,
    data_dir: str,
    event_date: date = date(2025, 2, 14),
    lake: Lake | None = None,
) -> DataFrame:
    """Store the transactions by event date and fetch one date without opening the others."""
    lake = lake or Lake.scratch(spark)
    path = lake.path("bronze/transactions_by_date")
    landing.write_by_event_date(load(spark, data_dir, "raw_transactions"), path)
    return landing.read_event_date(spark, path, event_date)


def daily_sales_baseline(
    spark: SparkSession,
    data_dir: str,
    files: int = jobs.BASELINE_FILES,
    rule: BucketRule = STANDARD_BUCKETS,
    lake: Lake | None = None,
) -> DataFrame:
    """Run the baseline daily sales job and return its unpartitioned bronze table."""
    lake = lake or Lake.scratch(spark)
    jobs.run_baseline(
        spark, lake, RawZone.of_data_folder(data_dir), files=files, rule=rule
    )
    return jobs.read_rollup(spark, lake.bronze_sales)


def daily_sales_optimized(
    spark: SparkSession,
    data_dir: str,
    salting: Salting = WALK_IN_SALTING,
    lake: Lake | None = None,
) -> DataFrame:
    """Run the optimized daily sales job and return its date-partitioned silver table."""
    lake = lake or Lake.scratch(spark)
    jobs.run_optimized(spark, lake, RawZone.of_data_folder(data_dir), salting=salting)
    return jobs.read_rollup(spark, lake.silver_sales)


def daily_rollup_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily sales figures without shuffling transactions, for a dimension that passes the size check."""
    return sales_totals(
        *_read_star_schema(spark, data_dir), strategy=JoinStrategy.BROADCAST
    )


def daily_rollup_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rollup with a shuffle join, salting the detected hot customer keys."""
    transactions, customers = _read_star_schema(spark, data_dir)
    salting = Salting.detect(transactions, "customer_id")
    return sales_totals(
        transactions, customers, strategy=JoinStrategy.SALTED, salting=salting
    )


def daily_rollup_preagg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rollup by pre-aggregating per customer, for dimensions too large to broadcast."""
    return sales_totals(
        *_read_star_schema(spark, data_dir), strategy=JoinStrategy.PREAGGREGATED
    )


def reprocess_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event date ranges that need reprocessing because of redelivered day partitions."""
    delivery = load(spark, data_dir, "resent_transactions")
    return maintenance.find_affected_date_ranges(
        load(spark, data_dir, "raw_transactions"), delivery
    )


def reprocess_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 2, 10),
    last: date = date(2025, 2, 16),
    lake: Lake | None = None,
) -> DataFrame:
    """Publish the rollup, rebuild a range of dates from the corrected deliveries, and return the table."""
    lake = lake or Lake.scratch(spark)
    jobs.run_optimized(spark, lake, RawZone.of_data_folder(data_dir))
    transactions, customers = _read_star_schema(spark, data_dir)
    partition_index = DayPartitionIndex(spark, table_path(data_dir, "raw_transactions"))
    pruned_transactions = partition_index.fetch(
        transactions, maintenance.event_date_between(first, last)
    )
    corrected_transactions = landing.with_redelivery(
        pruned_transactions, load(spark, data_dir, "resent_transactions")
    )
    maintenance.reprocess(
        corrected_transactions, customers, lake.silver_sales, first, last
    )
    return jobs.read_rollup(spark, lake.silver_sales)


def reprocess_input_selection(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 2, 10),
    last: date = date(2025, 2, 16),
    lake: Lake | None = None,
) -> DataFrame:
    """Report which day partitions are scanned to reprocess an event date range, before and after redelivery."""
    lake = lake or Lake.scratch(spark)
    path = lake.raw.transactions
    date_filter = maintenance.event_date_between(first, last)
    landing.land(*_read_star_schema(spark, data_dir), lake.raw)
    initial_report = landing.describe_partition_pruning(
        spark, path, date_filter
    ).select(lit("landed").alias("state"), "*")
    landing.apply_redelivery(load(spark, data_dir, "resent_transactions"), path)
    return initial_report.union(
        landing.describe_partition_pruning(spark, path, date_filter).select(
            lit("corrected"), "*"
        )
    )


def audited_lake_lifecycle(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 2, 24)
) -> DataFrame:
    """Land, publish, merge, redeliver, reprocess and compact on one lake, and return its totals after each job."""
    source = RawZone.of_data_folder(data_dir)
    redelivery_path = table_path(data_dir, "resent_transactions")
    return workflow.run_lifecycle(
        spark, Lake.scratch(spark), source, redelivery_path, cutoff
    )


def incremental_rollup_merge(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 2, 24),
    last: date = date(2025, 2, 27),
    lake: Lake | None = None,
) -> DataFrame:
    """Build the rollup from three batches of day partitions, replaying the batch from `first` to `last`."""
    lake = lake or Lake.scratch(spark)
    path = lake.path("silver/transactions_incremental")
    transactions, customers = _read_star_schema(spark, data_dir)
    day = col("day")
    for batch_filter in (
        day < first,
        day.between(first, last),
        day.between(first, last),
        day > last,
    ):
        maintenance.merge_new_days(transactions.filter(batch_filter), customers, path)
    return jobs.read_rollup(spark, path)


def before_after_workflow(
    spark: SparkSession, data_dir: str, repeats: int = 2, lake: Lake | None = None
) -> DataFrame:
    """Land the data, run both jobs repeatedly, confirm parity, and report runtime and cost per job."""
    lake = lake or Lake.scratch(spark)
    landing.land(*_read_star_schema(spark, data_dir), lake.raw)
    return workflow.compare_jobs(spark, lake, repeats)


def failed_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure and restart of the optimized job to show that the published table stays intact."""
    return workflow.run_restart_drill(
        spark, Lake.scratch(spark), RawZone.of_data_folder(data_dir)
    )


def tracked_rollup_lineage(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Run the silver and gold models with lineage tracking and return the logged events."""
    lake = lake or Lake.scratch(spark)
    landing.land(*_read_star_schema(spark, data_dir), lake.raw)
    workflow.run_tracked_models(spark, lake)
    return events_with_row_counts(spark, lake, workflow.TRACKED_TABLES)


def tuning_ablation(spark: SparkSession, data_dir: str, repeats: int = 3) -> DataFrame:
    """Benchmark the daily rollup one tuning step at a time, after confirming that its output is unchanged."""
    return measure_tuning_steps(
        spark, RawZone.of_data_folder(data_dir), Lake.scratch(spark), repeats=repeats
    )


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its event date, amount bucket, segment and signup date."""
    return join_customer_attributes(*_read_star_schema(spark, data_dir))


def transactions_with_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its customer's daily and overall totals."""
    return customer_views.with_customer_totals(
        load(spark, data_dir, "raw_transactions")
    )


def customer_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per customer, date, segment and bucket, which sum to the daily rollup."""
    return sales_totals(
        *_read_star_schema(spark, data_dir),
        ["customer_id", *ROLLUP_KEY],
        strategy=JoinStrategy.PREAGGREGATED
    )


def customer_dimension_build(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2025, 3, 4),
    lake: Lake | None = None,
) -> DataFrame:
    """Write and return a dimension in which every known customer has exactly one row and a segment."""
    lake = lake or Lake.scratch(spark)
    path = lake.path("silver/customers")
    transactions, customers = _read_star_schema(spark, data_dir)
    return overwrite_and_read(
        customer_views.build_customer_dimension(customers, transactions, as_of), path
    )


def matched_join_summaries(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Match transactions to known customers once, save that, and summarise it three ways."""
    lake = lake or Lake.scratch(spark)
    joined = customer_views.checkpoint_customer_join(
        spark, RawZone.of_data_folder(data_dir), lake.path("bronze/matches")
    )
    return customer_views.summarize_customer_join(joined)


def synthetic_stand_in(
    spark: SparkSession, data_dir: str, seed: int = synthetic.StarSchemaSpec.seed
) -> DataFrame:
    """Synthetic transactions with each real day's volume and hot-key share, for use where real ones may not go."""
    return synthetic.synthesize_transactions(*_read_star_schema(spark, data_dir), seed)


def _read_star_schema(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return RawZone.of_data_folder(data_dir).read(spark)
