"""File listings as DataFrames of `path`, `size_bytes` and `modified_ts`. No files are opened."""

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, substr, xxhash64

from evenkeel.functions.times import to_utc_ntz
from evenkeel.operators.profiling import union_all
from evenkeel.plans.materialize import materialize_and_count
from evenkeel.sources import storage
from evenkeel.sources.schemas import STORAGE_FILES_SCHEMA
from evenkeel.sources.tables import create_empty_table


def list_table_files(spark: SparkSession, path: str) -> DataFrame:
    """List the Parquet files that a scan of the table at `path` would read, with their full URIs."""
    if not storage.exists(spark, path):
        return create_empty_table(spark, STORAGE_FILES_SCHEMA)
    files = spark.read.load(
        path, format="binaryFile", pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
    return files.select(
        "path",
        col("length").alias("size_bytes"),
        to_utc_ntz(col("modificationTime")).alias("modified_ts"),
    )


def compute_files_digest(spark: SparkSession, *paths: str) -> str:
    """Return a digest that changes when any of the tables' Parquet files is added, removed or rewritten."""
    files = union_all(list_table_files(spark, path) for path in paths)
    count, digest = files.agg(F.count("*"), bit_xor(xxhash64(*files.columns))).first()
    return f"{count} files, digest {digest}"


def list_files_recursively(spark: SparkSession, root: str) -> DataFrame:
    """List all files under `root`, including the empty, hidden and leftover files that a scan skips.

    Paths start with the basename of `root`. The traversal is breadth-first, with each level's directories
    distributed across executors, so no single process holds the full listing. A missing root yields no rows.
    """
    filesystem, root_path = storage.resolve_arrow_path(spark, root)
    files = create_empty_table(spark, STORAGE_FILES_SCHEMA)
    folders = spark.range(1).select(lit(root_path).alias("path"))
    num_pending = 1
    while num_pending:
        num_tasks = min(num_pending, spark.sparkContext.defaultParallelism)
        entries, num_pending = materialize_and_count(
            _list_folder_entries(folders.repartition(num_tasks, "path"), filesystem),
            col("is_folder"),
        )
        files = files.unionByName(entries.filter(~col("is_folder")).drop("is_folder"))
        folders = entries.filter("is_folder").select("path")
    prefix_length = len(root_path) - len(posixpath.basename(root_path))
    return files.withColumn("path", substr("path", lit(prefix_length + 1)))


def _list_folder_entries(folders: DataFrame, filesystem: FileSystem) -> DataFrame:
    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch["path"].to_pylist():
                entries = filesystem.get_file_info(
                    FileSelector(folder, allow_not_found=True)
                )
                yield pa.record_batch(
                    {
                        "path": pa.array(
                            [entry.path for entry in entries], pa.string()
                        ),
                        "size_bytes": pa.array(
                            [entry.size for entry in entries], pa.int64()
                        ),
                        "modified_ts": pa.array(
                            [entry.mtime for entry in entries], pa.timestamp("us")
                        ),
                        "is_folder": pa.array(
                            [entry.type == FileType.Directory for entry in entries],
                            pa.bool_(),
                        ),
                    }
                )

    return folders.mapInArrow(
        list_folders,
        "path string, size_bytes bigint, modified_ts timestamp_ntz, is_folder boolean",
    )
