"""Entry points for running data quality checks on a data directory."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from evenkeel.functions.buckets import (
    STANDARD_BUCKETS,
    AmountBuckets,
    BucketRule,
    per_batch,
)
from evenkeel.lake import Lake, RawZone
from evenkeel.operators.profiling import duplicate_keys, diff_rows, union_all
from evenkeel.plans.materialize import materialize
from evenkeel.quality import health, parity, validation
from evenkeel.sales.landing import with_redelivery
from evenkeel.sales.rollup import JoinStrategy, sales_totals
from evenkeel.sources.data_folder import load
from evenkeel.sources.schemas import TRANSACTION_KEY
from evenkeel.sources.sinks import collect_distinct_dates, build_date_filter

# Column combinations that are expected to be unique in each table.
CANDIDATE_KEYS = {
    "raw_customers": [("customer_id",)],
    "raw_transactions": [("id",), TRANSACTION_KEY],
    "job_runs": [("run_id",), ("model_name", "start_ts")],
    "models_registry": [("model_name",)],
}

# The timestamp column used to measure each table's freshness.
FRESHNESS_COLUMNS = {
    "raw_transactions": "event_ts",
    "resent_transactions": "event_ts",
    "job_runs": "end_ts",
    "model_lineage": "logged_ts",
    "storage_files": "modified_ts",
}

# Simulates a faulty native rewrite with no null handling: nulls fall through to the last bucket.
NULLS_HIGH_RULE = AmountBuckets(missing="high")


def quality_snapshot(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Log row counts and per-column null counts for the inputs and output of the daily sales job."""
    lake = lake or Lake.scratch(spark)
    transactions, customers = RawZone.of_data_folder(data_dir).read(spark)
    tables = {
        "raw_transactions": transactions,
        "raw_customers": customers,
        "daily_sales": sales_totals(transactions, customers),
    }
    return health.record_snapshot(tables, lake.path("ops/quality_snapshots"))


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the candidate keys of the platform's tables are unique."""
    tables = {name: load(spark, data_dir, name) for name in CANDIDATE_KEYS}
    return health.check_keys(
        (name, tables[name], key)
        for name, keys in CANDIDATE_KEYS.items()
        for key in keys
    )


def duplicate_transaction_keys(
    spark: SparkSession, data_dir: str, key: Sequence[str] = TRANSACTION_KEY
) -> DataFrame:
    """Find duplicate transaction keys, distinguishing exact duplicates from conflicting versions."""
    return duplicate_keys(load(spark, data_dir, "raw_transactions"), key)


def data_contract_validation(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Pass valid transactions on, quarantine the rest, and count both per day and verdict."""
    lake = lake or Lake.scratch(spark)
    validated_df = validation.validate_transactions(
        *RawZone.of_data_folder(data_dir).read(spark)
    )
    written_df = validation.write_with_quarantine(
        validated_df, lake.path("bronze/transactions_checked")
    )
    return validation.summarize_verdicts(written_df)


def rollup_parity_gate(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compare two candidate rollups with the baseline per date, publishing each only if it passes."""
    lake = lake or Lake.scratch(spark)
    transactions, customers = RawZone.of_data_folder(data_dir).read(spark)
    baseline = materialize(
        sales_totals(transactions, customers, strategy=JoinStrategy.PREAGGREGATED)
    )
    comparisons = []
    for name, rule in (
        ("optimized", STANDARD_BUCKETS),
        ("nulls_high", NULLS_HIGH_RULE),
    ):
        candidate = materialize(sales_totals(transactions, customers, rule=rule))
        comparison = parity.publish_if_equal(
            baseline, candidate, lake.path(f"silver/transactions_{name}")
        )
        comparisons.append(comparison.select(lit(name).alias("candidate"), "*"))
    return union_all(comparisons)


def control_total_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counts and revenue before and after applying redelivered partitions, per (date, segment) and per date."""
    transactions, customers = RawZone.of_data_folder(data_dir).read(spark)
    # Keeping `day` in the grain lets partitions be replaced after aggregation, so the fact table is read only once.
    grain = ["day", "event_date", "segment"]
    original_totals = materialize(sales_totals(transactions, customers, grain))
    resent_totals = materialize(
        sales_totals(load(spark, data_dir, "resent_transactions"), customers, grain)
    )
    return parity.compare_control_totals(
        original_totals, with_redelivery(original_totals, resent_totals)
    )


def resent_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose occurrence counts differ between the original and redelivered day partitions."""
    resent_df = load(spark, data_dir, "resent_transactions")
    original_df = load(spark, data_dir, "raw_transactions").filter(
        build_date_filter("day", collect_distinct_dates(resent_df, "day"))
    )
    return diff_rows(original_df, resent_df, "raw_copies", "resent_copies")


def bucket_rule_migration_check(
    spark: SparkSession,
    data_dir: str,
    old_rule: BucketRule | None = None,
    new_rule: BucketRule = NULLS_HIGH_RULE,
) -> DataFrame:
    """Compare the Python amount bucketing rule with its proposed native replacement to find mismatches."""
    old_rule = old_rule or per_batch(STANDARD_BUCKETS.as_batch_function())
    return parity.compare_bucket_rules(
        load(spark, data_dir, "raw_transactions"), old_rule, new_rule
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late transactions reach their day folder, which tells how many dates a reprocess must cover."""
    return health.compute_arrival_lags(load(spark, data_dir, "raw_transactions"))


def day_folder_anomalies(
    spark: SparkSession, data_dir: str, min_sigmas: float = 6.0
) -> DataFrame:
    """Find day partitions with anomalous row counts or quality issue rates, which may need redelivery."""
    return health.detect_anomalous_days(
        load(spark, data_dir, "raw_transactions"), min_sigmas
    )


def table_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 3, 4)
) -> DataFrame:
    """Check the age of each table's latest data against the freshness SLO."""
    timestamp_dfs = {
        name: load(spark, data_dir, name).select(column)
        for name, column in FRESHNESS_COLUMNS.items()
    }
    return health.check_freshness(timestamp_dfs, as_of)
