"""Skew diagnostic queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.lake import Lake
from evenkeel.operators.frequencies import find_heavy_hitters
from evenkeel.operators.joins import Salting, build_salted_key
from evenkeel.sales.rollup import WALK_IN_CUSTOMER, WALK_IN_SALTING
from evenkeel.skew import analysis, inspection
from evenkeel.sources.data_folder import load


def inspect_customers(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return a deterministic preview of the customer dimension."""
    return inspection.preview(load(spark, data_dir, "raw_customers"), limit)


def inspect_transactions(
    spark: SparkSession, data_dir: str, hot_key: int = WALK_IN_CUSTOMER
) -> DataFrame:
    """Return the total row count, the hot key's share, the top ten customers and rows per day partition."""
    return inspection.summarize_fact_table(
        load(spark, data_dir, "raw_transactions"), hot_key
    )


def top_keys_report(
    spark: SparkSession, data_dir: str, limit: int = 10, lake: Lake | None = None
) -> DataFrame:
    """The most frequent customers with their share of all transactions, saved as CSV and as a summary."""
    lake = lake or Lake.scratch(spark)
    transactions = load(spark, data_dir, "raw_transactions")
    return inspection.save_top_keys(
        transactions, "customer_id", lake.diagnostics, limit
    )


def hot_key_detection(
    spark: SparkSession, data_dir: str, min_pct: float = 1.0
) -> DataFrame:
    """Return the hot customer keys with a recommended salt count for each."""
    return analysis.hot_keys(
        load(spark, data_dir, "raw_transactions"), "customer_id", min_pct
    )


def hottest_key_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day partition's most frequent customer alongside the median rows per customer."""
    return analysis.find_hottest_key_per_day(load(spark, data_dir, "raw_transactions"))


def salt_hot_transactions(
    spark: SparkSession, data_dir: str, salting: Salting = WALK_IN_SALTING
) -> DataFrame:
    """The transactions with the hot customer's rows spread evenly over virtual keys."""
    salted = salting.scatter(load(spark, data_dir, "raw_transactions"), "customer_id")
    return salted.withColumn("customer_salted", build_salted_key("customer_id"))


def salted_customer_dimension(
    spark: SparkSession, data_dir: str, salting: Salting = WALK_IN_SALTING
) -> DataFrame:
    """Return the customer dimension with only the hot customer's rows replicated, once per salt."""
    salted = salting.replicate(load(spark, data_dir, "raw_customers"), "customer_id")
    return salted.withColumn("customer_salted", build_salted_key("customer_id"))


def partition_skew_profile(
    spark: SparkSession, data_dir: str, slots: int = analysis.SHUFFLE_TASKS
) -> DataFrame:
    """Count rows per partition under modulo partitioning by customer, before and after salting."""
    return analysis.simulate_modulo_partition_load(
        load(spark, data_dir, "raw_transactions"), slots=slots
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many transactions would find no customer, one or several, and how large the join would be."""
    return analysis.profile_join_fanout(
        load(spark, data_dir, "raw_transactions"),
        load(spark, data_dir, "raw_customers"),
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find heavy-hitter customers without shuffling a count for every customer."""
    return find_heavy_hitters(
        load(spark, data_dir, "raw_transactions"), "customer_id", min_share, error
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per day partition and per trailing week."""
    return analysis.estimate_distinct_customers(
        load(spark, data_dir, "raw_transactions")
    )


def skew_preserving_sample(
    spark: SparkSession,
    data_dir: str,
    hot_key: int = WALK_IN_CUSTOMER,
    one_in: int = 10,
    seed: int = 42,
) -> DataFrame:
    """A tenth of the transactions that keeps every day and the hot key's share."""
    return analysis.sample_preserving_skew(
        load(spark, data_dir, "raw_transactions"), hot_key, one_in, seed
    )
