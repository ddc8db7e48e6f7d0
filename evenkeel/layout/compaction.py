"""Compaction of date-partitioned tables into files of a target size."""

import logging
import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, regexp_extract, xxhash64
from pyspark.sql.types import StructType

from evenkeel.functions.times import parse_date
from evenkeel.layout.audits import HUGE_BYTES, TINY_BYTES
from evenkeel.operators.profiling import diff_rows
from evenkeel.plans.materialize import materialize
from evenkeel.plans.settings import TARGET_FILE_BYTES
from evenkeel.sources import storage
from evenkeel.sources.listing import list_table_files
from evenkeel.sources.schemas import DATE, LONG, conform_to_schema, build_schema
from evenkeel.sources.sinks import overwrite_in_files, replacing, list_partition_dates
from evenkeel.sources.tables import create_empty_table

log = logging.getLogger(__name__)


class CompactionError(RuntimeError):
    """Raised when the compacted table's per-partition row counts do not match the source."""


def compact(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    column: str = "day",
    target_bytes: int = TARGET_FILE_BYTES,
    schema: StructType | None = None,
) -> DataFrame:
    """Compact `source` into the new location `target`, using as few files per date as `target_bytes` allows.

    The source is not modified, so readers can use it until cutover. If `schema` is omitted, the schemas of
    all source files are merged. Validates the row counts per date, then returns `files_before`,
    `bytes_before` and `files_after` for each date.
    """
    if storage.exists(spark, target) or f"{target}/".startswith(
        f"{source.rstrip('/')}/"
    ):
        raise ValueError(f"{target} must be a new location outside {source}")
    return _copy(spark, source, target, column, target_bytes, schema)


def compact_in_place(
    spark: SparkSession,
    path: str,
    *,
    column: str = "day",
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Like `compact`, but replace the table with the validated copy. No-op if it has no date partitions."""
    if not list_partition_dates(spark, path, column):
        return create_empty_table(
            spark,
            build_schema(
                **{column: DATE}, files_before=LONG, bytes_before=LONG, files_after=LONG
            ),
        )
    with replacing(spark, path) as staging_path:
        return _copy(spark, path, staging_path, column, target_bytes, None)


def _copy(
    spark: SparkSession,
    source: str,
    target: str,
    column: str,
    target_bytes: int,
    schema: StructType | None,
) -> DataFrame:
    source_df = spark.read.load(
        source, format="parquet", schema=schema, mergeSchema=True
    )
    conform_to_schema(source_df, build_schema(**{column: DATE}), source)
    source_stats = _files_per_date(spark, source, column)
    target_file_counts = {
        row[column]: math.ceil(row.bytes / target_bytes)
        for row in source_stats.collect()
    }
    # Hashing the file path and row index distributes duplicate rows too, and is deterministic across task retries.
    row_position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    overwrite_in_files(source_df, target, column, target_file_counts, row_position_hash)

    target_df = spark.read.schema(source_df.schema).parquet(target)
    mismatches = diff_rows(
        source_df.select(column), target_df.select(column), "source_rows", "copied_rows"
    ).take(5)
    if mismatches:
        raise CompactionError(f"{target} differs from {source}: {mismatches}")

    target_stats = _files_per_date(spark, target, column)
    tiny_count, huge_count = target_stats.agg(
        F.sum("tiny_files"), F.sum("huge_files")
    ).first()
    if tiny_count or huge_count:
        log.warning(
            "%s still has %d files below 8 MB and %d above 1 GB",
            target,
            tiny_count,
            huge_count,
        )
    return source_stats.join(
        target_stats, source_stats[column].eqNullSafe(target_stats[column])
    ).select(
        source_stats[column],
        source_stats["files"].alias("files_before"),
        source_stats["bytes"].alias("bytes_before"),
        target_stats["files"].alias("files_after"),
    )


def _files_per_date(spark: SparkSession, path: str, column: str) -> DataFrame:
    partition_value = regexp_extract("path", rf".*/{re.escape(column)}=([^/]*)/", 1)
    size = col("size_bytes")
    return materialize(
        list_table_files(spark, path)
        .groupBy(parse_date(partition_value).alias(column))
        .agg(
            count("*").alias("files"),
            F.sum(size).alias("bytes"),
            count_if(size < TINY_BYTES).alias("tiny_files"),
            count_if(size > HUGE_BYTES).alias("huge_files"),
        )
    )
