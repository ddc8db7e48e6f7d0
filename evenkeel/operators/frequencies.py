"""Key frequency counts and hot key detection."""

import math
from collections.abc import Hashable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    collect_list,
    count,
    desc,
    lit,
    spark_partition_id,
    when,
)

# The error of a sketch with `n` counters is at most 3.5 / n of the row count.
_COUNTERS_PER_ERROR = 8
_MERGE_TASKS = 256


def total_rows(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery, usable in any expression without a join."""
    return df.agg(count("*")).scalar()


def count_rows_per_key(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return `row_count` per key, including null. Partial aggregation keeps hot keys from causing skew."""
    return df.groupBy(*keys).agg(count("*").alias("row_count"))


def top_keys(df: DataFrame, key: str, limit: int = 10) -> DataFrame:
    """Return the top `limit` keys by descending row count. Ties are broken by ascending key, nulls last."""
    return (
        count_rows_per_key(df, key)
        .orderBy(desc("row_count"), asc_nulls_last(key))
        .limit(limit)
    )


def estimate_hot_keys(
    df: DataFrame, key: str, one_in: int, fraction: float = 0.01
) -> tuple[Hashable, ...]:
    """Return the keys (at most `one_in`) that each make up at least 1 / `one_in` of the sampled non-null rows.

    Intended for query planning, where misclassifying a key near the threshold is acceptable.
    """
    counts = count_rows_per_key(df.select(key).dropna().sample(fraction, seed=0), key)
    sample_size = counts.agg(F.sum("row_count")).scalar()
    return tuple(
        sorted(
            row[key]
            for row in counts.filter(col("row_count") * one_in >= sample_size).collect()
        )
    )


def estimate_row_count_and_hot_keys(
    df: DataFrame, key: str, min_rows: int, fraction: float = 0.01
) -> tuple[int, list[Hashable]]:
    """Estimate the row count and the non-null keys with at least `min_rows` rows from a single sample.

    Like `estimate_hot_keys`, this is intended for query planning.
    """
    counts = count_rows_per_key(df.select(key).sample(fraction, seed=0), key)
    hot_key = when(col("row_count") >= min_rows * fraction, col(key))
    sample_size, hot_keys = counts.agg(
        F.sum("row_count"), collect_list(hot_key)
    ).first()
    return round((sample_size or 0) / fraction), sorted(hot_keys)


def find_heavy_hitters(
    df: DataFrame, key: str, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the non-null keys with at least `min_share` of the rows, without counting every key.

    Per-task frequent-items sketches identify the candidates and a second scan counts only those, so
    `estimated_rows` is exact and meets the `error * total_rows` bound. Sketches are merged in two levels.
    """
    if not 1e-4 <= error <= min_share:
        raise ValueError(f"error must lie between 0.0001 and min_share, got {error}")
    num_counters = lit(math.ceil(_COUNTERS_PER_ERROR / error))
    sketches = (
        df.select(key)
        .dropna()
        .groupBy(spark_partition_id() % _MERGE_TASKS)
        .agg(
            call_function("approx_top_k_accumulate", col(key), num_counters).alias(
                "sketch"
            )
        )
    )
    merged = call_function("approx_top_k_combine", col("sketch"), num_counters)
    top_k = call_function(
        "approx_top_k_estimate", merged, lit(math.ceil(2 / min_share))
    ).alias("heaviest")
    # Group by a constant so that no row is returned when there are no sketches to merge.
    candidates = [
        entry.item
        for row in sketches.groupBy(lit(True)).agg(top_k).collect()
        for entry in row.heaviest
    ]
    return (
        count_rows_per_key(df.filter(col(key).isin(candidates)), key)
        .select(
            key,
            col("row_count").alias("estimated_rows"),
            total_rows(df).alias("total_rows"),
        )
        .filter(col("estimated_rows") / col("total_rows") >= min_share)
    )
