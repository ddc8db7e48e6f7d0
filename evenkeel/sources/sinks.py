"""Table writers that control the number and size of output files.

Date literals and observed dates are passed as strings. Date objects would be converted through Java's legacy
calendar, which lacks or shifts the sentinel dates found in dirty data, such as 0001-01-01.
"""

import posixpath
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from evenkeel.plans.settings import get_file_bytes, overridden, get_shuffle_partitions
from evenkeel.sources import storage
from evenkeel.sources.tables import create_empty_table, read_trusted_table

# The partition value Spark uses for rows whose partition column is null.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Rows are about twice as large in shuffle files as in Parquet.
_SHUFFLE_BYTES_PER_FILE_BYTE = 2

# Hashing dates into only a few partitions causes skew. With this many, AQE can coalesce them into balanced tasks.
_REBALANCE_PIECES = 200

# RFC 4180 quoting, with whitespace preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def overwrite_table(rows: DataFrame, path: str, files: int | None = None) -> None:
    """Overwrite an unpartitioned table. If `files` is set, repartition to write at most that many files."""
    (rows.repartition(files) if files else rows).write.mode("overwrite").parquet(path)


def overwrite_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned table and read it back."""
    publish(rows, path)
    return read_trusted_table(rows.sparkSession, path, rows.schema)


def overwrite_partitioned(rows: DataFrame, path: str, *columns: str) -> None:
    """Overwrite a whole table, partitioned by `columns`. All existing partitions are removed."""
    with _rebalance_for_write(rows, columns) as rebalanced_df:
        _write_folders(rebalanced_df, path, columns, "static")


def replace_partitions(rows: DataFrame, path: str, column: str) -> set[date | None]:
    """Overwrite only the date partitions present in `rows` and return their dates.

    New files are staged first, so a job that fails before committing leaves the table unchanged.
    """
    observation = Observation()
    dates = collect_set(
        coalesce(col(column).cast("string"), lit(NULL_PARTITION_VALUE))
    ).alias("dates")
    with _rebalance_for_write(rows, [column]) as rebalanced_df:
        _write_folders(
            rebalanced_df.observe(observation, dates), path, [column], "dynamic"
        )
    return parse_partition_dates(observation.get["dates"])


def write_fragmented_partitions(
    rows: DataFrame, path: str, column: str, files: int
) -> None:
    """Overwrite a table with `files` files per date regardless of size, simulating an untuned producer."""
    files_per_date = dict.fromkeys(collect_distinct_dates(rows, column), files)
    overwrite_in_files(rows, path, column, files_per_date, xxhash64(*rows.columns))


def overwrite_in_files(
    rows: DataFrame,
    path: str,
    column: str,
    files: Mapping[date | None, int],
    row_hash: Column,
) -> None:
    """Overwrite a table with the given number of files per date partition, using one task per file.

    `row_hash` distributes a partition's rows across its files. Empty files are not written.
    """
    task_offsets = list(accumulate(files.values(), initial=0))
    file_layout = pa.table(
        {
            "_date": pa.array(list(files), pa.date32()),
            "_files": pa.array(list(files.values()), pa.int32()),
            "_first_task": pa.array(task_offsets[:-1], pa.int32()),
        }
    )
    # Safe to broadcast: there is only one row per date.
    layout_df = broadcast(rows.sparkSession.createDataFrame(file_layout))
    task_id = col("_first_task") + pmod("_hash", "_files").cast("int")
    repartitioned_df = (
        rows.withColumn("_hash", row_hash)
        .join(layout_df, col(column).eqNullSafe(col("_date")), "left")
        .select(*rows.columns, task_id.alias("_task"))
        .repartitionById(max(1, task_offsets[-1]), "_task")
        .drop("_task")
    )
    _write_folders(repartitioned_df, path, [column], "static")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the output directory for the next version of a table, and publish it if the block succeeds.

    An existing table stays unchanged and readable until it is swapped with that directory. The old version is kept
    in a hidden sibling directory until the next write. Any interrupted swap is completed first.
    """
    parent, name = posixpath.split(path.rstrip("/"))
    standby_path, outgoing_path = (
        storage.join(parent, f"_{name}.{suffix}") for suffix in ("standby", "outgoing")
    )

    def complete_swap() -> None:
        if not storage.exists(spark, path):
            storage.move(spark, standby_path, path)
        storage.move(spark, outgoing_path, standby_path)

    if storage.exists(spark, outgoing_path):
        complete_swap()
    if not storage.exists(spark, path):
        yield path
        return
    yield standby_path
    storage.move(spark, path, outgoing_path)
    complete_swap()


def publish(rows: DataFrame, path: str, files: int | None = None) -> None:
    """Like `overwrite_table`, but a failure leaves the table unchanged, and `rows` may be derived from it."""
    with replacing(rows.sparkSession, path) as output_path:
        overwrite_table(rows, output_path, files)


def publish_by_date(rows: DataFrame, path: str, column: str) -> None:
    """Like `publish`, but partitioned by date. All existing partitions are removed."""
    with replacing(rows.sparkSession, path) as output_path:
        overwrite_partitioned(rows, output_path, column)


def append_batch_once(rows: DataFrame, path: str, column: str, batch_id: int) -> None:
    """Idempotently append a batch to a date-partitioned table, writing one file per small partition.

    All files are staged before being moved into place, so retrying the latest call completes an interrupted
    append and is otherwise a no-op.
    """
    spark = rows.sparkSession
    staging_path = storage.join(path, "_staging")
    marker_path = storage.join(staging_path, f"_BATCH-{batch_id}")
    if not storage.exists(spark, marker_path):
        overwrite_partitioned(rows, staging_path, column)
        storage.write_text(spark, marker_path)
    for partition in storage.list_child_names(spark, staging_path, f"{column}=*"):
        for file in storage.list_child_names(
            spark, storage.join(staging_path, partition), "*.parquet"
        ):
            storage.move(
                spark,
                storage.join(staging_path, partition, file),
                storage.join(path, partition, file),
            )


def truncate_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    column: str,
    dates: Iterable[date | None],
) -> None:
    """Empty the partitions for `dates`, which `replace_partitions` cannot do."""
    empty_df = create_empty_table(spark, schema).drop(column)
    for value in dates:
        overwrite_table(
            empty_df, storage.join(path, f"{column}={value or NULL_PARTITION_VALUE}")
        )


def export_csv(rows: DataFrame, path: str) -> None:
    """Overwrite `path` with CSV files that have a header and preserve embedded commas, quotes and line breaks."""
    rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def list_partition_dates(
    spark: SparkSession, path: str, column: str
) -> set[date | None]:
    """Return the dates that have a partition directory under `path`."""
    return parse_partition_dates(
        name.partition("=")[2]
        for name in storage.list_child_names(spark, path, f"{column}=*")
    )


def collect_distinct_dates(rows: DataFrame, column: str) -> set[date | None]:
    """Collect the distinct values of a date column. Their cardinality is bounded regardless of row count."""
    return {value for (value,) in rows.select(column).distinct().collect()}


def build_date_filter(column: Column | str, dates: set[date | None]) -> Column:
    """Build a null-safe predicate that matches `dates` and allows partition pruning."""
    column = col(column) if isinstance(column, str) else column
    predicate = column.isin(
        [lit(str(value)).cast("date") for value in sorted(dates - {None})]
    )
    return predicate | column.isNull() if None in dates else predicate


def format_partition_dates(dates: Iterable[date | None]) -> list[str]:
    """Format dates as a sorted list of partition values."""
    return sorted(str(value or NULL_PARTITION_VALUE) for value in dates)


def parse_partition_dates(values: Iterable[str]) -> set[date | None]:
    """Parse partition values into dates. The inverse of `format_partition_dates`."""
    return {
        None if value == NULL_PARTITION_VALUE else date.fromisoformat(value)
        for value in values
    }


@contextmanager
def _rebalance_for_write(
    rows: DataFrame, columns: Sequence[str]
) -> Iterator[DataFrame]:
    """Rebalance `rows` so a write inside the block produces one file per small partition and splits large ones."""
    spark = rows.sparkSession
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": get_file_bytes(spark)
        * _SHUFFLE_BYTES_PER_FILE_BYTE,
        # File creation has a fixed cost, so keep writes parallel even when the partitions are tiny.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    }
    with overridden(spark, settings):
        yield rows.hint(
            "rebalance", max(_REBALANCE_PIECES, get_shuffle_partitions(spark)), *columns
        )


def _write_folders(
    rows: DataFrame, path: str, columns: Sequence[str], overwrite_mode: str
) -> None:
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    ).partitionBy(*columns).parquet(path)
