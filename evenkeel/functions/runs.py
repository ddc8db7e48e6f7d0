"""Column expressions for the run log. Each expression references the log's columns by name."""

from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, isnan, lit, replace, when

from evenkeel.functions.numbers import nan_to_null
from evenkeel.functions.times import exact_seconds_between

Figure = TypeVar("Figure", Column, float)

# Price of one cluster hour, in euros.
HOURLY_RATE_EUR = 2.50

# Name suffixes that identify the two versions of a model.
BASELINE_SUFFIX = "_baseline"
OPTIMIZED_SUFFIX = "_optimized"

# Sort keys for a model's runs; run_id breaks ties between equal start times.
RUN_ORDER = ("start_ts", "run_id")


def succeeded() -> Column:
    """Return whether the status starts with SUCCESS (case-sensitive)."""
    return col("status").startswith("SUCCESS")


def failed() -> Column:
    """Return whether the status starts with FAIL. A run can be neither a success nor a failure."""
    return col("status").startswith("FAIL")


def successful_duration_seconds() -> Column:
    """Return the logged duration of a successful run, or null for other runs and NaN durations."""
    return when(succeeded(), nan_to_null("duration_seconds"))


def has_successful_duration() -> Column:
    """Return whether the run succeeded and its duration is neither null nor NaN."""
    return (
        succeeded() & col("duration_seconds").isNotNull() & ~isnan("duration_seconds")
    )


def has_positive_duration() -> Column:
    """Return whether the run succeeded with a finite, positive duration, which is safe to log-transform."""
    seconds = col("duration_seconds")
    return succeeded() & (seconds > 0) & (seconds < float("inf"))


def cluster_seconds() -> Column:
    """Return the exact seconds between start and end, clamping negative durations to zero."""
    return greatest(exact_seconds_between(col("start_ts"), col("end_ts")), lit(0))


def estimated_cost(seconds: Figure, hourly_rate: float = HOURLY_RATE_EUR) -> Figure:
    """Return the cost of running the cluster for `seconds`."""
    return seconds / 3600 * hourly_rate


def model_family() -> Column:
    """Return the model name with version suffixes removed, wherever they occur in the name."""
    return replace(replace("model_name", lit(OPTIMIZED_SUFFIX)), lit(BASELINE_SUFFIX))


def model_type() -> Column:
    """Return `optimized` if the model name ends with that suffix, otherwise `baseline`."""
    return when(col("model_name").endswith(OPTIMIZED_SUFFIX), "optimized").otherwise(
        "baseline"
    )
