"""Helpers for small control files (markers, log lines, summaries) on any file system accessible to Spark."""

import posixpath
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject, is_instance_of
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

join = posixpath.join

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_arrow_path(spark: SparkSession, path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path that Python tasks use to access `path`."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    uri = urlsplit(hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString())
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(uri.scheme, uri.scheme)}://{uri.netloc}{uri.path}"
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to `target`, which must not exist, creating parent directories as needed."""
    filesystem, target_path = resolve_hadoop_path(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path) or not filesystem.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.isFile(hadoop_path)


def list_child_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names directly in `folder` that match the glob `pattern`, or [] if it does not exist."""
    filesystem, glob_path = resolve_hadoop_path(spark, join(folder, pattern))
    return sorted(
        status.getPath().getName() for status in filesystem.globStatus(glob_path) or []
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read the full contents of a small UTF-8 file."""
    filesystem, hadoop_path = _resolve_without_checksums(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(
    spark: SparkSession, path: str, text: str = "", *, overwrite: bool = True
) -> None:
    """Write a small UTF-8 file, creating parent directories as needed."""
    filesystem, hadoop_path = _resolve_without_checksums(spark, path)
    _write_and_close(filesystem.create(hadoop_path, overwrite), text)


def append_text(spark: SparkSession, path: str, text: str) -> None:
    """Append `text` to an existing file. Raise if the file system does not support appends."""
    filesystem, hadoop_path = _resolve_without_checksums(spark, path)
    _write_and_close(filesystem.append(hadoop_path), text)


def _resolve_without_checksums(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    # The local file system keeps a .crc sidecar for each file, which prevents appends.
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if is_instance_of(
        spark.sparkContext._gateway,
        filesystem,
        "org.apache.hadoop.fs.ChecksumFileSystem",
    ):
        filesystem = filesystem.getRawFileSystem()
    return filesystem, hadoop_path


def _write_and_close(stream: JavaObject, text: str) -> None:
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
