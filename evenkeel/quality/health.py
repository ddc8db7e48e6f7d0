"""Table-level health metrics: completeness, key uniqueness, freshness, late arrivals and anomalous partitions."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    isnull,
    lit,
    median,
    sequence,
    sqrt,
    when,
    zeroifnull,
)

from evenkeel.functions.numbers import nan_to_null, percent
from evenkeel.functions.times import timestamp_ntz_literal, minutes_between
from evenkeel.operators.profiling import count_nulls, union_all, profile_key_uniqueness
from evenkeel.plans.materialize import materialize
from evenkeel.reliability.goals import FRESHNESS_SLO_MINUTES
from evenkeel.sales.rollup import event_date
from evenkeel.sources.tables import read_trusted_table

# Scale factor from median absolute deviation (MAD) to standard deviation, assuming a normal distribution.
_SIGMA_PER_MAD = 1.4826


def record_snapshot(tables: Mapping[str, DataFrame], log_path: str) -> DataFrame:
    """Append row counts and per-column null counts of `tables` to the quality log, and return the new entries."""
    snapshot_id = str(uuid.uuid4())
    profile = union_all(
        _with_table_name(name, count_nulls(df)) for name, df in tables.items()
    )
    entries = profile.withColumns(
        {
            "snapshot_id": lit(snapshot_id),
            "taken_ts": timestamp_ntz_literal(datetime.now(timezone.utc)),
        }
    )
    entries.write.mode("append").parquet(log_path)
    log_df = read_trusted_table(entries.sparkSession, log_path, entries.schema)
    return log_df.filter(col("snapshot_id") == snapshot_id).select(*profile.columns)


def check_keys(checks: Iterable[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Check key uniqueness for each (table name, DataFrame, candidate key) tuple."""
    return union_all(
        _with_table_name(
            name,
            profile_key_uniqueness(df, key_cols).select(
                lit(",".join(key_cols)).alias("key_columns"), "*"
            ),
        )
        for name, df, key_cols in checks
    )


def check_freshness(
    timestamp_dfs: Mapping[str, DataFrame],
    as_of: datetime,
    slo_minutes: float = FRESHNESS_SLO_MINUTES,
) -> DataFrame:
    """Check the age of each table's latest timestamp at `as_of` against the freshness SLO.

    Each DataFrame holds a single timestamp column. A table with no timestamps is considered stale.
    """
    latest_df = union_all(
        _with_table_name(name, df.agg(F.max(df[0]).alias("latest_ts")))
        for name, df in timestamp_dfs.items()
    )
    return latest_df.withColumn(
        "age_minutes", minutes_between(col("latest_ts"), timestamp_ntz_literal(as_of))
    ).withColumn("fresh", coalesce(col("age_minutes") <= slo_minutes, lit(False)))


def compute_arrival_lags(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions by the lag in days from event date to partition date, with a cumulative row percentage."""
    lags = transactions.groupBy(datediff("day", event_date()).alias("lag_days")).agg(
        count("*").alias("row_count"),
        F.sum("amount").alias("amount_sum"),
        count_distinct("day").alias("folders"),
    )
    # There is one row per lag, so the window size is bounded by the date range.
    has_lag = col("lag_days").isNotNull()
    lag_window = Window.partitionBy(has_lag)
    cumulative_pct = percent(
        F.sum("row_count").over(lag_window.orderBy("lag_days")),
        F.sum("row_count").over(lag_window),
    )
    return lags.withColumn("cumulative_pct", when(has_lag, cumulative_pct))


def detect_anomalous_days(
    transactions: DataFrame, min_sigmas: float = 6.0
) -> DataFrame:
    """Return the day partitions whose total `rows`, or count of any one quality issue, is far from `expected`.

    Expected counts are based on the median partition size and the median rate of each issue. `sigmas` is a robust
    z-score based on the MAD, with Poisson noise as a floor on the spread to avoid false positives on small
    partitions. Missing dates between the first and last partition are always reported, with `found` set to 0.
    """
    issue_conditions = {
        "missing_customer": isnull("customer_id"),
        "missing_amount": nan_to_null("amount").isNull(),
        "missing_time": isnull("event_ts"),
        "other_date": event_date() != col("day"),
    }
    daily_counts = materialize(
        transactions.groupBy("day").agg(
            count("*").alias("rows"),
            *[
                count_if(condition).alias(name)
                for name, condition in issue_conditions.items()
            ]
        )
    )
    missing_days = daily_counts.agg(
        explode(sequence(F.min("day"), F.max("day"))).alias("day")
    ).subtract(daily_counts.select("day"))
    # There is one row per day and measure, so the window size is bounded by the date range.
    measure_window = Window.partitionBy("measure")
    observed, denominator, median_rate, expected = map(
        col, ("found", "base", "usual", "expected")
    )
    robust_stddev = (
        median(F.abs(observed / denominator - median_rate)).over(measure_window)
        * denominator
        * _SIGMA_PER_MAD
    )
    return (
        daily_counts.unpivot(
            ["day", col("rows").alias("base")],
            ["rows", *issue_conditions],
            "measure",
            "found",
        )
        .unionByName(
            missing_days.withColumn("measure", lit("rows")), allowMissingColumns=True
        )
        .withColumn("base", when(col("measure") == "rows", 1).otherwise(denominator))
        .withColumn("usual", median(observed / denominator).over(measure_window))
        .withColumn("expected", median_rate * denominator)
        .withColumn(
            "sigmas",
            (zeroifnull(observed) - expected)
            / greatest(robust_stddev, sqrt(expected + 1)),
        )
        .filter(observed.isNull() | (F.abs("sigmas") >= min_sigmas))
        .select(
            "day", "measure", zeroifnull(observed).alias("found"), "expected", "sigmas"
        )
    )


def _with_table_name(table_name: str, metrics_df: DataFrame) -> DataFrame:
    return metrics_df.select(lit(table_name).alias("table_name"), "*")
