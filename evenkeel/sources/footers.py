"""Per-file Parquet schema validation. Spark inspects only one file and reads missing columns as null."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from evenkeel.sources import storage
from evenkeel.sources.schemas import SchemaError, describe_type_mismatch


def validate_file_schemas(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise `SchemaError`, naming an offending file, if any file at `path` is incompatible with `schema`.

    Footers are read on the executors, and only one example file per column and type is collected to the
    driver. If Arrow cannot access the file system, Spark has to read whole files to get their footers.
    """
    try:
        filesystem, _ = storage.resolve_arrow_path(spark, path)
    except (pa.ArrowException, OSError):
        filesystem = None
    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    files = (
        files.select("path").coalesce(spark.sparkContext.defaultParallelism)
        if filesystem
        else files
    )
    column_types = (
        _read_footer_types(files, filesystem, schema.names)
        .groupBy("column", "type")
        .agg(F.min("path"))
    )
    results = [
        (file, describe_type_mismatch(schema[column], dtype))
        for column, dtype, file in column_types.collect()
    ]
    if errors := sorted(f"{file}: {error}" for file, error in results if error):
        raise SchemaError("; ".join(errors))


def _read_footer_types(
    files: DataFrame, filesystem: FileSystem | None, columns: list[str]
) -> DataFrame:
    """Return the `type` of each non-partition `column` in each file, or null if the column is missing."""

    def open_file(file: dict) -> pa.NativeFile:
        if not filesystem:
            return pa.BufferReader(file["content"])
        scheme, _, location = file["path"].partition(":")
        if scheme == "hdfs":
            location = "/" + location.removeprefix("//").partition("/")[2]
        return filesystem.open_input_file(location.removeprefix("//"))

    def read_column_types(file: dict) -> Iterator[tuple[str, str, str | None]]:
        with open_file(file) as source:
            arrow_types = {field.name: field.type for field in pq.read_schema(source)}
        for column in columns:
            if f"/{column}=" not in file["path"]:
                dtype = (
                    from_arrow_type(arrow_types[column], True).simpleString()
                    if column in arrow_types
                    else None
                )
                yield file["path"], column, dtype

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_type = pa.struct(dict.fromkeys(("path", "column", "type"), pa.string()))
        for batch in batches:
            records = [
                record
                for file in batch.to_pylist()
                for record in read_column_types(file)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(records, record_type))

    return files.mapInArrow(read_footers, "path string, column string, type string")
