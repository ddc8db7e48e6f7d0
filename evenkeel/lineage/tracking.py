"""Read and write tables, recording each access in the lake's lineage log."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from evenkeel.lake import Lake
from evenkeel.operators.frequencies import count_rows_per_key
from evenkeel.operators.profiling import union_all
from evenkeel.sources.csv_log import CsvLog
from evenkeel.sources.schemas import LINEAGE_SCHEMA
from evenkeel.sources.sinks import publish, publish_by_date
from evenkeel.sources.tables import read_validated_table


@dataclass(frozen=True)
class LineageTracker:
    """Tracks one model's table reads and writes. Paths are passed and logged relative to the lake root."""

    spark: SparkSession
    lake: Lake
    model_name: str
    version: str | None = None

    def read(self, path: str, schema: StructType | None = None) -> DataFrame:
        """Read a Parquet table, validate it against `schema` if provided, and log the read."""
        location = self.lake.path(path)
        df = (
            read_validated_table(self.spark, location, schema)
            if schema
            else self.spark.read.parquet(location)
        )
        self.log("read", location)
        return df

    def write(self, df: DataFrame, path: str, by_date: str | None = None) -> None:
        """Overwrite a Parquet table, optionally partitioned by a date column, and log the write on success.

        A failed write leaves the table unchanged.
        """
        if by_date:
            publish_by_date(df, self.lake.path(path), by_date)
        else:
            publish(df, self.lake.path(path))
        self.log("write", self.lake.path(path))

    def log(self, action: str, location: str) -> None:
        """Log a `read` or completed `write`, given the table's full path. Call directly for I/O outside the tracker."""
        CsvLog(self.spark, self.lake.lineage_log, LINEAGE_SCHEMA).append(
            logged_ts=datetime.now(timezone.utc),
            action=action,
            model_name=self.model_name,
            path=self.lake.relative(location),
            version=self.version,
        )


def read_lineage_log(spark: SparkSession, lake: Lake) -> DataFrame:
    """Load all of the lake's tracked reads and writes, in the schema that the lineage analyses expect."""
    return CsvLog(spark, lake.lineage_log, LINEAGE_SCHEMA).read()


def events_with_row_counts(
    spark: SparkSession, lake: Lake, paths: Sequence[str]
) -> DataFrame:
    """Return the lineage events for the tables in `paths`, joined with each table's current row count."""
    row_counts = union_all(
        count_rows_per_key(
            spark.read.schema(StructType()).parquet(lake.path(path))
        ).withColumn("path", lit(path))
        for path in paths
    )
    events = read_lineage_log(spark, lake).join(row_counts, "path")
    return events.select("model_name", "action", "path", "row_count", "logged_ts")
