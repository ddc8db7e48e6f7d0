"""Exact percentiles for groups of any size.

Spark's `percentile` holds all values of a group in one task's memory. Here the values are ranked in
slices, and a regular aggregation interpolates between the two values adjacent to each percentile:

    rank_values(runs, ["model"], "seconds", "run_id").groupBy("model").agg(percentile("seconds", 0.95))

Other aggregates can be computed in the same `agg` call.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when, xxhash64

from evenkeel.operators.ordered import Frame, OrderedGroups, running_count


def rank_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, row_id_col: str
) -> DataFrame:
    """Add the per-group rank and count that `percentile` needs. Null values are kept but not ranked.

    `row_id_col` is a tiebreaker that allows long runs of equal values to be split across slices. Only its
    hash is shuffled, and the column itself is dropped.
    """
    is_not_null = col(value_col).isNotNull()
    hashed_df = df.withColumn("_tie", xxhash64(row_id_col)).drop(row_id_col)
    return OrderedGroups(hashed_df, group_cols, [value_col, "_tie"]).scan(
        _rank=running_count(is_not_null),
        _ranked=running_count(is_not_null, Frame.GROUP),
    )


def percentile(value_col: str, quantile: float) -> Column:
    """Return an aggregate that interpolates linearly at zero-based position `quantile * (n - 1)`.

    The result is null if the group has no non-null values.
    """
    if not 0 <= quantile <= 1:
        raise ValueError(f"share must lie between 0 and 1, got {quantile}")
    position = (col("_ranked") - 1) * float(quantile)
    index = col("_rank") - 1
    lower = F.max(when(index == floor(position), col(value_col)))
    upper = F.max(when(index == ceil(position), col(value_col)))
    weight = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)
