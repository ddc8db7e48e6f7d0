"""Data skew metrics. Rows are pre-aggregated per key, so a hot key does not skew the shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    explode,
    greatest,
    least,
    lit,
    max_by,
    percentile,
    pmod,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
)

from evenkeel.functions.numbers import ceil_div, percent
from evenkeel.operators.frequencies import count_rows_per_key, total_rows
from evenkeel.operators.joins import Salting, count_join_rows_per_key
from evenkeel.operators.sampling import stratified_sample
from evenkeel.sales.rollup import WALK_IN_CUSTOMER, WALK_IN_SALTING

# Spark's default number of shuffle partitions, and the useful range of salt counts per key.
SHUFFLE_TASKS = 200
MIN_SALTS, MAX_SALTS = 8, 32

# A theta sketch with 2 ** 14 entries is exact up to that many keys, with about 0.8% error above that.
_SKETCH_BITS = 14


def hot_keys(
    df: DataFrame, key: str, min_pct: float = 1, num_tasks: int = SHUFFLE_TASKS
) -> DataFrame:
    """Return the non-null keys with at least `min_pct` percent of all rows, with a recommended salt count.

    `salts` is the number of tasks the key would fill if all rows were spread evenly over `num_tasks`,
    clamped between `MIN_SALTS` and `MAX_SALTS`.
    """
    key_counts = count_rows_per_key(df.filter(col(key).isNotNull()), key)
    row_count = col("row_count")
    total = col("total")
    tasks_needed = ceil_div(row_count * num_tasks, total)
    return (
        key_counts.withColumn("total", total_rows(df))
        .filter(row_count * 100 >= total * min_pct)
        .select(
            key,
            "row_count",
            percent(row_count, total).alias("pct"),
            (row_count / key_counts.agg(avg(row_count)).scalar()).alias("times_mean"),
            least(greatest(tasks_needed, lit(MIN_SALTS)), lit(MAX_SALTS))
            .cast("int")
            .alias("salts"),
        )
    )


def find_hottest_key_per_day(transactions: DataFrame) -> DataFrame:
    """Return each day partition's most frequent customer, total row count and median rows per customer."""
    # Group keys by row count. A day with n rows has fewer than sqrt(2n) distinct counts, which
    # bounds the memory needed for the exact median.
    count_histogram = (
        count_rows_per_key(transactions, "day", "customer_id")
        .groupBy("day", "row_count")
        .agg(count("*").alias("keys"), F.min("customer_id").alias("customer_id"))
    )
    day_rows = F.sum(col("row_count") * col("keys"))
    return count_histogram.groupBy("day").agg(
        max_by("customer_id", "row_count").alias("customer_id"),
        F.max("row_count").alias("row_count"),
        day_rows.alias("day_rows"),
        percent(F.max("row_count"), day_rows).alias("pct"),
        F.sum("keys").alias("day_keys"),
        percentile("row_count", 0.5, col("keys")).alias("median_key_rows"),
    )


def simulate_modulo_partition_load(
    transactions: DataFrame,
    salting: Salting = WALK_IN_SALTING,
    slots: int = SHUFFLE_TASKS,
) -> DataFrame:
    """Count rows per partition (`customer_id` modulo `slots`), with and without salting hot keys by row id."""
    plain = coalesce(pmod("customer_id", lit(slots)), lit(0))
    salted = when(
        salting.is_hot("customer_id"), pmod("id", lit(salting.salts)) % slots
    ).otherwise(plain)
    return _count_rows_per_partition(transactions, slots, plain=plain, salted=salted)


def profile_join_fanout(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Count the keys and rows with zero, one or multiple customer matches, and the left join's output rows."""
    tx_rows = col("left_rows")
    customer_rows = col("right_rows")
    match_type = (
        when(col("customer_id").isNull(), "null_key")
        .when(tx_rows == 0, "unused")
        .when(customer_rows == 0, "unmatched")
        .when(customer_rows == 1, "single")
        .otherwise("multiple")
    )
    return (
        count_join_rows_per_key(transactions, customers, "customer_id")
        .groupBy(match_type.alias("kind"))
        .agg(
            count("*").alias("key_count"),
            F.sum(tx_rows).alias("tx_rows"),
            F.sum(customer_rows).alias("customer_rows"),
            F.sum(greatest("joined_rows", tx_rows)).alias("joined_rows"),
        )
    )


def estimate_distinct_customers(
    transactions: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate distinct customers per day partition and over a trailing window of `window_days` days.

    One scan builds a theta sketch per day, and each window is a union of daily sketches. A theta union
    keeps the smallest hashes regardless of input order, so duplicates and row order do not affect estimates.
    """
    daily_sketches = transactions.groupBy("day").agg(
        count("*").alias("row_count"),
        theta_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
    )
    is_same_day = col("age") == 0

    def estimate_distinct(sketch: Column) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketch, _SKETCH_BITS))

    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("day", "age").alias("day"))
        .agg(
            F.sum(when(is_same_day, col("row_count"))).alias("row_count"),
            estimate_distinct(when(is_same_day, col("sketch"))).alias("day_customers"),
            estimate_distinct(col("sketch")).alias("week_customers"),
        )
        .dropna(subset="row_count")
    )


def sample_preserving_skew(
    transactions: DataFrame,
    hot_key: int = WALK_IN_CUSTOMER,
    one_in: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Return a weighted stratified sample that preserves each day's share and the hot key's share within it."""
    tagged = transactions.withColumn("is_hot", col("customer_id").eqNullSafe(hot_key))
    return stratified_sample(tagged, ["day", "is_hot"], one_in, seed).drop("is_hot")


def _count_rows_per_partition(
    df: DataFrame, slots: int, **schemes: Column
) -> DataFrame:
    """Count rows per partitioning scheme and partition in a single scan, including empty partitions."""
    counts = count_rows_per_key(
        df,
        *[
            partition_id.cast("int").alias(name)
            for name, partition_id in schemes.items()
        ]
    )
    zero_counts = df.sparkSession.range(slots).select(
        *[col("id").cast("int") for _ in schemes], lit(0)
    )
    scheme_window = Window.partitionBy("scheme")
    return (
        counts.union(zero_counts)
        .unpivot("row_count", list(schemes), "scheme", "slot")
        .groupBy("scheme", "slot")
        .agg(F.sum("row_count").alias("row_count"))
        .withColumn(
            "times_mean",
            try_divide("row_count", F.sum("row_count").over(scheme_window) / slots),
        )
        .withColumn(
            "heaviest", col("row_count") == F.max("row_count").over(scheme_window)
        )
    )
