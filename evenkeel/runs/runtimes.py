"""Model runtime statistics: mean, median and p95, before and after tuning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, min_by, percentile_approx, when

from evenkeel.functions.numbers import reduction_pct
from evenkeel.functions.runs import (
    has_successful_duration,
    model_family,
    model_type,
    succeeded,
    successful_duration_seconds,
)
from evenkeel.operators.percentiles import percentile, rank_values


def summarize_runtimes(runs: DataFrame) -> DataFrame:
    """Compute the count, mean, median and exact p95 of successful run durations per model."""
    successful_runs = runs.filter(succeeded()).select(
        "model_name", "run_id", successful_duration_seconds().alias("seconds")
    )
    return (
        rank_values(successful_runs, ["model_name"], "seconds", "run_id")
        .groupBy("model_name")
        .agg(
            count("seconds").alias("runs"),
            avg("seconds").alias("avg_s"),
            percentile("seconds", 0.5).alias("p50_s"),
            percentile("seconds", 0.95).alias("p95_s"),
        )
        .withColumns({"family": model_family(), "type": model_type()})
    )


def compare_p95_before_after(summary: DataFrame) -> DataFrame:
    """Return baseline p95, optimized p95 and the improvement per family, given `summarize_runtimes` output.

    If a family has several models of one type, the first by name is used. A slowdown is reported as 0% improvement.
    """
    timed_models = summary.filter(col("runs") > 0)
    p95_aggs = [
        min_by("p95_s", when(col("type") == version, col("model_name"))).alias(version)
        for version in ("baseline", "optimized")
    ]
    gain = reduction_pct(col("baseline"), col("optimized"))
    return (
        timed_models.groupBy(col("family").alias("model"))
        .agg(*p95_aggs)
        .withColumn("improvement_pct", when(gain < 0, 0.0).otherwise(gain))
    )


def estimate_percentiles(runs: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate median and p95 per model and overall (null `model_name`) using mergeable sketches.

    Each estimate is an observed duration with a relative rank error of at most `rank_error`. Only the
    sketches are shuffled, not the input rows.
    """
    estimates = percentile_approx("duration_seconds", [0.5, 0.95], int(1 / rank_error))
    return (
        runs.filter(has_successful_duration())
        .rollup("model_name")
        .agg(
            count("*").alias("runs"),
            estimates[0].alias("p50_s"),
            estimates[1].alias("p95_s"),
        )
    )
