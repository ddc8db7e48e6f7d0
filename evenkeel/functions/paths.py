"""Column expressions for parsing Hive-style partitioned paths: `dataset/column=value/.../file`."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    instr,
    left,
    length,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

DATA_FORMATS = ("parquet", "orc", "csv", "json")


def file_format(path: Column) -> Column:
    """Return the file extension (the text after the last dot), or null if the path has no dot."""
    return when(path.contains("."), substring_index(path, ".", -1))


def is_data_file(path: Column, formats: tuple[str, ...] = DATA_FORMATS) -> Column:
    """Check whether the path is a data file: a known extension and no hidden segment starting with `_` or `.`."""
    extension_checks = [path.endswith(f".{extension}") for extension in formats]
    hidden_checks = [
        path.startswith(prefix) | path.contains(f"/{prefix}") for prefix in "_."
    ]
    return reduce(or_, extension_checks) & ~reduce(or_, hidden_checks)


def parent_folder(path: Column) -> Column:
    """Return the parent directory, or an empty string if the path has no slash."""
    return left(path, length(path) - length(substring_index(path, "/", -1)) - 1)


def dataset_root(path: Column) -> Column:
    """Return the path before the first `column=value` partition, or the parent directory if unpartitioned."""
    return parent_folder(substring_index(path, "=", 1))


def first_partition(path: Column) -> tuple[Column, Column]:
    """Return a file's top-level partition column and value; both are null if it is unpartitioned."""
    after_equals = substr(path, instr(path, "=") + 1)
    is_partitioned = path.contains("=") & after_equals.contains("/")
    partition_column = substring_index(substring_index(path, "=", 1), "/", -1)
    return when(is_partitioned, partition_column), when(
        is_partitioned, substring_index(after_equals, "/", 1)
    )


def partition_folders(path: Column) -> Column:
    """Return a file's partition directories, outermost first, as structs of `column` and `value`."""
    partition_segments = F.filter(
        split(parent_folder(path), "/"), lambda segment: segment.contains("=")
    )
    return transform(
        partition_segments,
        lambda segment: struct(
            substring_index(segment, "=", 1).alias("column"),
            substr(segment, instr(segment, "=") + 1).alias("value"),
        ),
    )
