"""Session settings that select between execution strategies for small and large data.

They affect how a result is computed, never the result itself.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.evenkeel.broadcastBytes"
SLICE_ROWS = "spark.evenkeel.sliceRows"
TASK_ROWS = "spark.evenkeel.taskRows"
STREAM_TASK_BYTES = "spark.evenkeel.streamTaskBytes"
FILE_BYTES = "spark.evenkeel.fileBytes"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

TARGET_FILE_BYTES = 128 * 1024 * 1024


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in uncompressed bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(50 * 1024 * 1024)))


def get_slice_rows(spark: SparkSession) -> int:
    """Return the target number of rows per slice when splitting a group that is too large for one task."""
    return int(spark.conf.get(SLICE_ROWS, "25000"))


def get_task_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task for in-memory aggregations and joins."""
    return int(spark.conf.get(TASK_ROWS, "500000"))


def get_stream_task_bytes(spark: SparkSession) -> int:
    """Return the target input file bytes per task in each micro-batch, for streams that keep state for most rows."""
    return int(spark.conf.get(STREAM_TASK_BYTES, str(8 * 1024 * 1024)))


def get_file_bytes(spark: SparkSession) -> int:
    """Return the target file size in bytes, above which a table partition is split into multiple files."""
    return int(spark.conf.get(FILE_BYTES, str(TARGET_FILE_BYTES)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Apply `settings` to the actions inside the block, then restore the previous session config."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
