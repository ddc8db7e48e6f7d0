"""Job auditing: records a run log entry, lineage and a quality snapshot of the output for each run."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

from evenkeel.functions.runs import HOURLY_RATE_EUR
from evenkeel.lake import Lake
from evenkeel.lineage.tracking import LineageTracker
from evenkeel.runs.log import logged_run
from evenkeel.sources.csv_log import CsvLog
from evenkeel.sources.schemas import LONG, TEXT, TIME, build_schema

# One entry per column. The key is unique if `distinct_keys`, which treats nulls as equal, equals `row_count`.
QUALITY_LOG_SCHEMA = build_schema(
    logged_ts=TIME,
    model_name=TEXT,
    run_id=TEXT,
    path=TEXT,
    column_name=TEXT,
    row_count=LONG,
    null_count=LONG,
    key_columns=TEXT,
    distinct_keys=LONG,
)


@dataclass(frozen=True)
class JobAudit:
    """Records lineage and quality metrics in the lake for one job run. Tables are identified by their full paths."""

    tracker: LineageTracker
    run_id: str

    def read(self, *paths: str) -> None:
        """Log a read event for each path."""
        for path in paths:
            self.tracker.log("read", path)

    def wrote(self, path: str, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Log a completed write of `df` and its quality metrics, computed in a single scan."""
        tracker = self.tracker
        tracker.log("write", path)
        null_count_exprs = [
            count_if(isnull(name)).alias(f"_nulls_{name}") for name in df.columns
        ]
        key_stats = (
            df.groupBy(*key_cols)
            .agg(count("*").alias("_rows"), *null_count_exprs)
            .drop(*key_cols)
        )
        key_count, row_count, *null_counts = (
            key_stats.agg(count("*"), *map(F.sum, key_stats.columns)).fillna(0).first()
        )
        entry = {
            "logged_ts": datetime.now(timezone.utc),
            "model_name": tracker.model_name,
            "run_id": self.run_id,
            "path": tracker.lake.relative(path),
            "row_count": row_count,
            "key_columns": " ".join(key_cols),
            "distinct_keys": key_count,
        }
        CsvLog(tracker.spark, tracker.lake.quality_log, QUALITY_LOG_SCHEMA).extend(
            entry | {"column_name": name, "null_count": null_count}
            for name, null_count in zip(df.columns, null_counts)
        )


@contextmanager
def audited(
    spark: SparkSession,
    lake: Lake,
    model_name: str,
    hourly_rate: float = HOURLY_RATE_EUR,
) -> Iterator[JobAudit]:
    """Log the block as one run of `model_name`, whether it succeeds or fails."""
    with logged_run(spark, lake.run_log, model_name, hourly_rate) as run_id:
        yield JobAudit(LineageTracker(spark, lake, model_name), run_id)


def read_quality_log(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read all quality snapshots recorded by the lake's jobs."""
    return CsvLog(spark, lake.quality_log, QUALITY_LOG_SCHEMA).read()
