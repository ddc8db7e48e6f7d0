"""Partition key selection for the fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull, lit, when

from evenkeel.functions.numbers import percent
from evenkeel.functions.times import epoch_seconds, floor_to_hours
from evenkeel.operators.frequencies import count_rows_per_key
from evenkeel.operators.profiling import union_all
from evenkeel.sales.rollup import WALK_IN_CUSTOMER


def compare_partition_keys(df: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Return the partition count, row count statistics and skew for each candidate partition column.

    Each candidate is counted in a separate scan that reads only that column.
    """
    row_count = col("row_count")
    partition_sizes = union_all(
        count_rows_per_key(df, name).select(
            lit(name).alias("candidate"), isnull(name).alias("is_null"), row_count
        )
        for name in candidates
    )
    return partition_sizes.groupBy("candidate").agg(
        count("*").alias("partition_count"),
        F.sum(when(col("is_null"), row_count).otherwise(0)).alias("null_rows"),
        F.min(row_count).alias("min_rows"),
        F.max(row_count).alias("max_rows"),
        avg(row_count).alias("mean_rows"),
        (F.max(row_count) / avg(row_count)).alias("skew"),
    )


def hourly_row_counts(
    transactions: DataFrame, hot_key: int = WALK_IN_CUSTOMER
) -> DataFrame:
    """Return the row count and the hot key's share per hour. Rows with a null `event_ts` are excluded."""
    hourly_counts = (
        transactions.filter(col("event_ts").isNotNull())
        .groupBy(floor_to_hours(col("event_ts")).alias("hour_start"))
        .agg(
            count("*").alias("row_count"),
            count_if(col("customer_id") == hot_key).alias("hot_rows"),
        )
    )
    return hourly_counts.select(
        "hour_start",
        epoch_seconds(col("hour_start")).alias("epoch_seconds"),
        col("hour_start").cast("string").alias("hour_text"),
        "row_count",
        "hot_rows",
        percent("hot_rows", "row_count").alias("hot_pct"),
    )
