"""Generic data profiling: null counts, key uniqueness and row-level diffs."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_nulls(df: DataFrame) -> DataFrame:
    """Return `column_name`, `row_count` and `null_count` for every column, computed in a single scan."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_count"),
        )
        for name in df.columns
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def profile_key_uniqueness(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a one-row summary of whether `key_cols` form a unique key. A null in any key column fails the check."""
    has_null = reduce(or_, [col(name).isNull() for name in key_cols])
    key_counts = df.groupBy(*key_cols).agg(count("*").alias("_copies"))
    return key_counts.agg(
        coalesce(F.sum("_copies"), lit(0)).alias("row_count"),
        coalesce(F.sum(when(has_null, col("_copies"))), lit(0)).alias("null_key_rows"),
        count_if(~has_null).alias("distinct_keys"),
    ).withColumn("is_unique", col("distinct_keys") == col("row_count"))


def duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its row count (`copies`) and distinct row count (`versions`)."""
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*key_cols)
        .agg(F.sum("copies").alias("copies"), count("*").alias("versions"))
        .filter(col("copies") > 1)
        .withColumn("conflicting", col("versions") > 1)
    )


def diff_rows(
    left: DataFrame,
    right: DataFrame,
    left_count_col: str = "left_copies",
    right_count_col: str = "right_copies",
) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two DataFrames, with both counts.

    A single aggregation replaces `exceptAll` in both directions. Null equals null and NaN equals NaN.
    """
    combined_df = left.withColumn("_is_left", lit(True)).unionByName(
        right.withColumn("_is_left", lit(False))
    )
    return (
        combined_df.groupBy(*left.columns)
        .agg(
            count_if("_is_left").alias(left_count_col),
            count_if(~col("_is_left")).alias(right_count_col),
        )
        .filter(col(left_count_col) != col(right_count_col))
    )
