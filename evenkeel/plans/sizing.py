"""Size estimation for broadcast decisions and shuffle partition counts."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from evenkeel.plans.settings import (
    get_broadcast_bytes,
    get_shuffle_partitions,
    get_task_rows,
)

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
_FIELD_BYTES = 8
_ROW_OVERHEAD_BYTES = 24


def measure_table_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size of `df` as a hash table, using a single scan.

    File size is not an upper bound: a dictionary-encoded column can be a hundred times larger in memory.
    """
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an expression for each row's estimated size in bytes, as summed by `measure_table_bytes`."""
    row_bytes = lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return row_bytes


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast."""
    return measure_table_bytes(df) <= get_broadcast_bytes(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough. Otherwise it is shuffled, and AQE splits skewed partitions."""
    return broadcast(df) if fits_broadcast(df) else df


def choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the session's shuffle partition count, increased if partitions would exceed `get_task_rows` rows."""
    return max(
        get_shuffle_partitions(spark), math.ceil(row_count / get_task_rows(spark))
    )
