"""An append-only CSV log that jobs write individual records to."""

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import UnsupportedOperationException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from evenkeel.functions.times import parse_logged_time
from evenkeel.sources import storage
from evenkeel.sources.documents import format_csv
from evenkeel.sources.schemas import TEXT, TIME, build_schema
from evenkeel.sources.sinks import CSV_OPTIONS
from evenkeel.sources.tables import create_empty_table


@dataclass(frozen=True)
class CsvLog:
    """A log stored as a directory of CSV files with headers, or as a single existing file.

    Records are appended to one shared file with a single header and ISO-8601 timestamps with an offset.
    If appending fails (on an object store, or when another job holds the file), they are written to a new
    file with its own header, so none are lost. Writes do not trigger a Spark job, so a failure can be
    logged even when the cluster can no longer run tasks.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, **fields: object) -> None:
        """Append one record. Every schema column is required; None is written as an empty field."""
        self.extend([fields])

    def extend(self, records: Iterable[Mapping[str, object]]) -> None:
        """Append multiple records in a single write."""
        header = format_csv([self.schema.names])
        lines = format_csv(
            [record[name] for name in self.schema.names] for record in records
        )
        log_path = (
            self.path
            if storage.is_file(self.spark, self.path)
            else storage.join(self.path, "log.csv")
        )
        try:
            if storage.exists(self.spark, log_path):
                storage.append_text(self.spark, log_path, lines)
            else:
                storage.write_text(
                    self.spark, log_path, header + lines, overwrite=False
                )
        except (Py4JJavaError, UnsupportedOperationException):
            fallback_path = storage.join(self.path, f"log-{uuid.uuid4().hex}.csv")
            storage.write_text(
                self.spark, fallback_path, header + lines, overwrite=False
            )

    def read(self) -> DataFrame:
        """Read the log as a typed DataFrame, which is empty if the log does not exist.

        Rows with missing or invalid timestamps, such as repeated headers and partial writes, are dropped.
        """
        if not storage.exists(self.spark, self.path):
            return create_empty_table(self.spark, self.schema)
        ts_columns = [field.name for field in self.schema if field.dataType == TIME]
        raw_schema = build_schema(
            **{
                f.name: TEXT if f.name in ts_columns else f.dataType
                for f in self.schema
            }
        )
        df = self.spark.read.schema(raw_schema).options(**CSV_OPTIONS).csv(self.path)
        return df.withColumns(
            {name: parse_logged_time(col(name)) for name in ts_columns}
        ).dropna(subset=ts_columns)
