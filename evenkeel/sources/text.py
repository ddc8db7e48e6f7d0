"""Readers for CSV and plain text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from evenkeel.operators.ordered import OrderedGroups, running_count
from evenkeel.plans.materialize import materialize
from evenkeel.sources.schemas import (
    RUN_LOG_LINES_SCHEMA,
    TEXT,
    conform_to_schema,
    build_schema,
)
from evenkeel.sources.sinks import CSV_OPTIONS


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with a header, as written by `export_csv`. Fields may contain commas, quotes and line breaks.

    Columns are matched by name, and a missing column raises `SchemaError`.
    """
    # With a non-empty `nullValue`, an unquoted empty field stays null and a quoted one stays an empty string.
    raw_df = spark.read.options(**CSV_OPTIONS).csv(path, multiLine=True, nullValue="\0")
    string_df = conform_to_schema(
        raw_df, build_schema(**dict.fromkeys(schema.names, TEXT)), path
    )
    return string_df.select(*[col(field.name).cast(field.dataType) for field in schema])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the files at `path` as `log_file`, `line_no` (1-based) and `line_text`.

    Large files are read and numbered in parallel.
    """
    # The ID only reflects line order within a task. Materialize it to keep it stable across later steps and retries.
    lines_df = materialize(
        spark.read.text(path, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("log_file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line_text"),
        )
    )
    numbered_df = OrderedGroups(lines_df, ["log_file"], ["split", "place"]).scan(
        line_no=running_count()
    )
    return numbered_df.select(*RUN_LOG_LINES_SCHEMA.names)
