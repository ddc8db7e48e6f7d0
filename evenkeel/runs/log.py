"""Log every job execution, whether it succeeds or fails."""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from evenkeel.functions.runs import HOURLY_RATE_EUR, estimated_cost
from evenkeel.sources.csv_log import CsvLog
from evenkeel.sources.schemas import RUNS


@contextmanager
def logged_run(
    spark: SparkSession,
    log_path: str,
    model_name: str,
    hourly_rate: float = HOURLY_RATE_EUR,
) -> Iterator[str]:
    """Time the block and append exactly one line for it to the run log. Yields the new run id.

    Exceptions, including interrupts, are logged as `FAIL:<exception class>` and re-raised.
    """
    run_id = str(uuid.uuid4())
    start_ts = datetime.now(timezone.utc)
    timer_start = time.perf_counter()

    def append_log_entry(status: str) -> None:
        seconds = time.perf_counter() - timer_start
        CsvLog(spark, log_path, RUNS).append(
            model_name=model_name,
            run_id=run_id,
            start_ts=start_ts,
            end_ts=start_ts + timedelta(seconds=seconds),
            duration_seconds=seconds,
            status=status,
            cost_eur=estimated_cost(seconds, hourly_rate),
        )

    try:
        yield run_id
    except BaseException as error:
        append_log_entry(f"FAIL:{type(error).__name__}")
        raise
    append_log_entry("SUCCESS")


def read_run_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Read runs from a CSV file with a header, or a directory of such files. A missing path returns no rows."""
    return CsvLog(spark, log_path, RUNS).read()
