"""Bucket assignment by binary search over sorted boundaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, when

from evenkeel.functions.arrays import pushdown_barrier


def with_bucket_index(
    df: DataFrame,
    output_col: str,
    value_col: str,
    boundaries: Column,
    num_boundaries: int,
) -> DataFrame:
    """Add `output_col` with the number of ascending `boundaries` less than or equal to `value_col`, or 0 for null.

    This works like `Bucketizer` but supports any orderable type. Each binary search step is a separate
    projection that Spark compiles; a higher-order function would be interpreted and run ten times slower.
    """
    bucket_index = col(output_col)
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(num_boundaries.bit_length())):
        probe = bucket_index + (1 << bit)
        df = df.withColumn(
            output_col,
            when(get(boundaries, probe - 1) <= col(value_col), probe).otherwise(
                bucket_index
            ),
        )
    return df.withColumn(output_col, pushdown_barrier(bucket_index))
