"""Audits of a file listing with `path` and `size_bytes`, from an inventory table or `list_files_recursively`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    instr,
    lit,
    substr,
    substring_index,
    when,
)

from evenkeel.functions.numbers import ceil_div, floor_div
from evenkeel.functions.paths import (
    dataset_root,
    file_format,
    is_data_file,
    parent_folder,
    partition_folders,
)
from evenkeel.functions.text import size_text
from evenkeel.lineage.datasets import filter_valid_events
from evenkeel.operators.ordered import Frame, OrderedGroups, running_count, running_sum
from evenkeel.plans.settings import TARGET_FILE_BYTES

MB = 1024 * 1024

# Files below TINY_BYTES cost more to open than to read; files above HUGE_BYTES limit parallelism.
TINY_BYTES = 8 * MB
HUGE_BYTES = 1024 * MB

# Recommended file size range per format (inclusive).
IDEAL_BYTES = {
    "parquet": (128 * MB, 512 * MB),
    "orc": (128 * MB, 512 * MB),
    "csv": (32 * MB, 128 * MB),
    "json": (32 * MB, 128 * MB),
}


def day_folder_sizes(
    files: DataFrame, column: str = "day", tiny_bytes: int = TINY_BYTES
) -> DataFrame:
    """Return the Parquet file count, total size and average size per dataset and `day=` partition.

    `tiny` flags partitions with a small-file problem. All Parquet files under the partition directory count,
    including leftover temporary files. The partition value is kept as a string and need not be a valid date.
    """
    partition_prefix = f"/{column}="
    rooted_path = concat(lit("/"), "path")
    path_suffix = substr(
        rooted_path, instr(rooted_path, partition_prefix) + len(partition_prefix)
    )
    return (
        files.filter(
            col("path").endswith(".parquet")
            & rooted_path.contains(partition_prefix)
            & path_suffix.contains("/")
        )
        .groupBy(
            substr(substring_index(rooted_path, partition_prefix, 1), lit(2)).alias(
                "dataset"
            ),
            substring_index(path_suffix, "/", 1).alias(column),
        )
        .agg(*_file_stats_aggs())
        .withColumn("avg_bytes", col("total_bytes") / col("files"))
        .withColumns(
            {
                "tiny": col("avg_bytes") < tiny_bytes,
                "total_text": size_text(col("total_bytes")),
                "avg_text": size_text(col("avg_bytes")),
            }
        )
    )


def recommend_folder_actions(
    files: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Recommend an action (`split`, `merge` or `keep`) and a target file count for each Parquet folder."""
    file_count = col("files")
    total_bytes = col("total_bytes")
    action = (
        when(col("largest_bytes") > HUGE_BYTES, "split")
        .when((file_count > 1) & (total_bytes < file_count * TINY_BYTES), "merge")
        .otherwise("keep")
    )
    return (
        _parquet_files(files)
        .groupBy("folder")
        .agg(*_file_stats_aggs(), F.max("size_bytes").alias("largest_bytes"))
        .withColumns(
            {
                "target_files": greatest(ceil_div(total_bytes, target_bytes), lit(1)),
                "advice": action,
            }
        )
    )


def estimate_compaction_savings(files: DataFrame, lineage: DataFrame) -> DataFrame:
    """Estimate the file opens that compaction would save for each dataset with folders to merge.

    `opens_saved` is the number of files compaction would remove (`surplus_files`) times the number of logged
    reads, assuming every read is a full scan.
    """
    surplus_counts = (
        recommend_folder_actions(files)
        .filter(col("advice") == "merge")
        .groupBy(dataset_root(concat("folder", lit("/"))).alias("dataset"))
        .agg(
            count("*").alias("folders"),
            F.sum(col("files") - col("target_files")).alias("surplus_files"),
        )
    )
    read_counts = (
        filter_valid_events(lineage)
        .filter(col("action") == "read")
        .groupBy(col("path").alias("dataset"))
        .agg(count_distinct("model_name", "logged_ts").alias("reads"))
    )
    return (
        surplus_counts.join(read_counts, "dataset", "left")
        .fillna(0, "reads")
        .withColumn("opens_saved", col("surplus_files") * col("reads"))
    )


def plan_compaction_groups(
    files: DataFrame,
    target_bytes: int = TARGET_FILE_BYTES,
    tiny_bytes: int = TINY_BYTES,
) -> DataFrame:
    """Bin-pack tiny Parquet files into groups of at most `target_bytes`, in each folder that has more than one.

    Files are sorted by path and binned by their cumulative start offset. The bin width is the target minus
    `tiny_bytes`, so no group exceeds the target and all but the last in each folder are nearly full.
    """
    bin_width = target_bytes - tiny_bytes
    if bin_width < tiny_bytes:
        raise ValueError("the target must hold at least two tiny files")
    size = col("size_bytes")
    tiny_files = _parquet_files(files).filter(size < tiny_bytes)
    return (
        OrderedGroups(tiny_files, ["folder"], ["path"])
        .scan(ends_at=running_sum(size), tiny_files=running_count(frame=Frame.GROUP))
        .filter(col("tiny_files") > 1)
        .select(
            *tiny_files.columns,
            (floor_div(col("ends_at") - size, bin_width) + 1)
            .cast("int")
            .alias("group_no"),
        )
    )


def file_size_distribution(files: DataFrame) -> DataFrame:
    """Count empty, tiny, ideally sized and huge data files per dataset and format."""
    path, size = col("path"), col("size_bytes")
    is_ideal_size = coalesce(
        *[
            when(col("format") == name, size.between(*bounds))
            for name, bounds in IDEAL_BYTES.items()
        ]
    )
    return (
        files.filter(is_data_file(path))
        .select(
            dataset_root(path).alias("dataset"), file_format(path).alias("format"), size
        )
        .groupBy("dataset", "format")
        .agg(
            *_file_stats_aggs(),
            count_if(size == 0).alias("empty_files"),
            count_if(size < TINY_BYTES).alias("tiny_files"),
            count_if(is_ideal_size).alias("ideal_files"),
            count_if(size > HUGE_BYTES).alias("huge_files"),
        )
    )


def partition_cardinality(files: DataFrame) -> DataFrame:
    """Count distinct values per dataset and partition column, flagging columns with too little data per value."""
    path, folders = col("path"), col("folders")
    # Files in the same folder share partition values, so parse only one path per folder.
    folder_stats = (
        files.filter(is_data_file(path) & path.contains("="))
        .groupBy(concat(parent_folder(path), lit("/")).alias("path"))
        .agg(*_file_stats_aggs())
    )
    # If a partition column appears more than once in a path, keep the outermost occurrence.
    deduplicated_folders = F.filter(
        folders,
        lambda folder, index: array_position(folders.column, folder.column)
        == index + 1,
    )
    sum_aggs = [F.sum(name).alias(name) for name in ("files", "total_bytes")]
    partition_stats = (
        folder_stats.withColumns(
            {"dataset": dataset_root(path), "folders": partition_folders(path)}
        )
        .select("dataset", inline(deduplicated_folders), "files", "total_bytes")
        .groupBy("dataset", col("column").alias("partition_column"), "value")
        .agg(*sum_aggs)
    )
    return (
        partition_stats.groupBy("dataset", "partition_column")
        .agg(count("*").alias("distinct_values"), *sum_aggs)
        .withColumn("bytes_per_value", col("total_bytes") / col("distinct_values"))
        .withColumn(
            "over_partitioned",
            (col("distinct_values") > 1) & (col("bytes_per_value") < TINY_BYTES),
        )
    )


def _parquet_files(files: DataFrame) -> DataFrame:
    path = col("path")
    return files.filter(is_data_file(path, ("parquet",))).select(
        path, parent_folder(path).alias("folder"), "size_bytes"
    )


def _file_stats_aggs() -> tuple[Column, Column]:
    return count("*").alias("files"), F.sum("size_bytes").alias("total_bytes")
