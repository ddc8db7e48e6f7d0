"""Tests that skew-safe joins match a plain join and use the expected physical plan."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, date_add, lit, pmod, when, xxhash64

from evenkeel.functions.buckets import STANDARD_BUCKETS, per_value
from evenkeel.operators.joins import Salting, fanout_join, lookup_join, salted_join
from evenkeel.plans.explain import summarize_plan, get_physical_plan
from evenkeel.plans.settings import BROADCAST_BYTES, TASK_ROWS, overridden
from evenkeel.plans.sizing import measure_table_bytes
from evenkeel.sales.queries import customer_day_totals
from evenkeel.sales.rollup import JoinStrategy, sales_totals
from evenkeel.sales.sql import CUSTOMER_DAY_TOTALS, DAILY_SALES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    frame,
    largest_task_share,
    get_shuffle_write_bytes,
    write_data_folder,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with a third of the rows on key 7 and some null keys."""
    row_id = col("id")
    return spark.range(60_000).withColumn(
        "key", when(row_id % 3 == 0, 7).when(row_id % 10 != 1, row_id)
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    "salting",
    [Salting((), 4), Salting((0,), 1), Salting((0, 1, 6, 99, 12345), 7)],
    ids=str,
)
def test_salted_join_matches_plain_join(transactions, customers, salting, how):
    expected_df = transactions.join(customers, "customer_id", how)
    assert_same_rows(
        salted_join(transactions, customers, "customer_id", salting, how), expected_df
    )


def test_salted_join_rejects_invalid_arguments(transactions, customers):
    with pytest.raises(ValueError, match="cannot be 'full'"):
        salted_join(transactions, customers, "customer_id", Salting((0,)), "full")
    with pytest.raises(ValueError, match="at least 1"):
        Salting((0,), 0)


def test_lookup_join_broadcasts_only_within_size_threshold(
    spark, transactions, customers, large_data_plans
):
    size_bytes = measure_table_bytes(customers)
    for threshold, expected_join in (
        (size_bytes, "BroadcastHashJoin"),
        (size_bytes - 1, "SortMergeJoin"),
    ):
        with overridden(spark, {BROADCAST_BYTES: threshold}):
            assert summarize_plan(
                lookup_join(transactions, customers, "customer_id")
            ).joins == (expected_join,)


def test_table_size_uses_uncompressed_string_size(spark):
    assert (
        measure_table_bytes(spark.range(1000).select(lit("x" * 500).alias("text")))
        > 500_000
    )


def test_more_shuffle_partitions_lower_hot_key_threshold(spark):
    row_id = col("id")
    key = when(row_id % 3 == 0, -1).when(row_id % 300 == 1, -2).otherwise(row_id)
    df = spark.range(4_000_000).select(key.alias("key"))
    assert Salting.detect(df, "key") == Salting((-1,), 8)
    with overridden(spark, {"spark.sql.shuffle.partitions": 1000}):
        assert Salting.detect(df, "key") == Salting((-2, -1), 1000)


def test_lookup_join_detects_and_distributes_hot_key(spark, skewed, large_data_plans):
    dimension_df = spark.range(60_000).select(
        col("id").alias("key"), lit("x").alias("label")
    )
    with overridden(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 32},
    ):
        assert largest_task_share(skewed.join(dimension_df, "key", "left")) > 1 / 3
        assert largest_task_share(lookup_join(skewed, dimension_df, "key")) < 1 / 10


def test_salted_join_distributes_duplicate_rows(spark, large_data_plans):
    duplicates_df = spark.range(0, 6400, numPartitions=32).select(lit(7).alias("key"))
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            largest_task_share(
                salted_join(
                    duplicates_df, spark.range(9).toDF("key"), "key", Salting((7,), 64)
                )
            )
            < 1 / 3
        )


def test_aqe_splits_skewed_partition_in_plain_join(spark, skewed, large_data_plans):
    small_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
        "spark.sql.shuffle.partitions": 64,
    }
    with overridden(spark, small_thresholds):
        joined_df = skewed.join(spark.range(100).toDF("key"), "key", "left")
        joined_df.collect()
        assert summarize_plan(joined_df).splits_skew


def test_fanout_join_distributes_many_to_many_output(spark, large_data_plans):
    left_df = frame(
        spark,
        [("hub", n) for n in range(200)] + [("a", 0), (None, 0)],
        "key string, left int",
    )
    right_df = frame(
        spark,
        [("hub", n) for n in range(20)] + [("a", 0), (None, 0)],
        "key string, right int",
    )
    joined_df = fanout_join(left_df, right_df, "key")
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert largest_task_share(joined_df) < 0.6


@pytest.mark.parametrize("strategy", JoinStrategy, ids=lambda strategy: strategy.name)
def test_join_strategies_produce_same_rollup_without_python_udfs(
    transactions, customers, awkward_dir, strategy
):
    rollup_df = sales_totals(transactions, customers, strategy=strategy)
    assert_matches_sql(rollup_df, DAILY_SALES, awkward_dir)
    assert not summarize_plan(rollup_df).runs_python


@pytest.mark.parametrize("buyers", [10_000, 30_000])
def test_task_size_stays_bounded_as_customer_count_grows(spark, tmp_path, buyers):
    keys = [*range(buyers), *[7, None] * 2000]
    sales_rows = [
        (1, key, 5.0 * (i % 30), datetime(2025, 2, 1), date(2025, 2, 1))
        for i, key in enumerate(keys)
    ]
    customer_rows = [
        (key, segment, None)
        for key in (0, 7, 8, None)
        for segment in ("VIP", "VIP", "STD", None)
    ]
    input_dir = write_data_folder(
        tmp_path, {"raw_transactions": sales_rows, "raw_customers": customer_rows}
    )
    with overridden(spark, {TASK_ROWS: 1000}):
        totals_df = customer_day_totals(spark, input_dir)
    assert largest_task_share(totals_df) * totals_df.count() < 1500
    assert_matches_sql(totals_df, CUSTOMER_DAY_TOTALS, input_dir)


@pytest.mark.parametrize("strategy", ["PREAGGREGATED", "BROADCAST"])
def test_aggregates_are_not_reshuffled_for_large_dimension_join(
    transactions, customers, awkward_dir, large_data_plans, strategy
):
    rollup_df = sales_totals(transactions, customers, strategy=JoinStrategy[strategy])
    join_subplan = get_physical_plan(rollup_df).partition("Join")[2]
    assert re.findall("HashAggregate|Exchange", join_subplan)[:3] == [
        "HashAggregate",
        "HashAggregate",
        "Exchange",
    ]
    assert_matches_sql(rollup_df, DAILY_SALES, awkward_dir)


@pytest.mark.parametrize(
    ("sold", "listed", "allowed"), [(400_000, 100, 1.15), (100, 400_000, 2.6)]
)
def test_rollup_shuffle_bytes_are_bounded_relative_to_input(
    spark, large_data_plans, sold, listed, allowed
):
    def pseudorandom_int(seed, upper_bound):
        return pmod(xxhash64("id", lit(seed)), lit(upper_bound))

    sales_df = spark.range(sold, numPartitions=2).select(
        date_add(lit(date(2025, 2, 1)), (col("id") / 100_000).cast("int")).alias(
            "event_ts"
        ),
        (pseudorandom_int(1, 15_000) / 100).alias("amount"),
        pseudorandom_int(2, 10**6).alias("customer_id"),
    )
    customers_df = spark.range(listed, numPartitions=2).select(
        pseudorandom_int(2, 10**9).alias("customer_id"), lit("STD").alias("segment")
    )
    initial_bytes = get_shuffle_write_bytes(spark)
    for df in (sales_df, customers_df):
        df.repartition("customer_id").write.save(format="noop", mode="overwrite")
    baseline_bytes = get_shuffle_write_bytes(spark) - initial_bytes
    assert (
        sum(row.tx_count for row in sales_totals(sales_df, customers_df).collect())
        == sold
    )
    assert (
        get_shuffle_write_bytes(spark) - initial_bytes - baseline_bytes
        < allowed * baseline_bytes
    )


@pytest.mark.parametrize(
    "rule",
    [
        lambda amount: when(amount >= 100, 1),
        lambda amount: per_value(STANDARD_BUCKETS.as_value_function())(amount),
    ],
    ids=["with_gaps", "in_python"],
)
def test_amount_buckets_are_assigned_before_aggregation(spark, rule):
    rows = [
        (key, amount, datetime(2025, 2, 1))
        for key in (0, 1, None)
        for amount in (15.0, 60.0, 100.0, None) * 3
    ]
    sales_df = frame(
        spark, rows, "customer_id bigint, amount double, event_ts timestamp_ntz"
    )
    customers_df = frame(
        spark,
        [(0, "STD"), (1, "VIP"), (1, "VIP")],
        "customer_id bigint, segment string",
    )
    rollup_df = sales_totals(
        sales_df, customers_df, rule=rule, strategy=JoinStrategy.PREAGGREGATED
    )
    assert_same_rows(
        rollup_df,
        sales_totals(sales_df, customers_df, rule=rule, strategy=JoinStrategy.SHUFFLE),
    )
