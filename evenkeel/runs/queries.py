"""Entry points for running the run-log jobs and analyses on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from evenkeel.functions.runs import HOURLY_RATE_EUR
from evenkeel.lake import Lake
from evenkeel.runs import costs, forecast, ingest, runtimes, trends
from evenkeel.runs.report import list_report_entries, write_report
from evenkeel.sources.data_folder import load
from evenkeel.sources.sinks import overwrite_and_read


def run_log_ingest(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the CSV run logs into a typed table, quarantine malformed lines, and return each line's outcome."""
    lake = lake or Lake.scratch(spark)
    lines = load(spark, data_dir, "run_log_lines")
    return ingest.ingest_log_lines(
        lines, lake.path("ops/loaded_runs"), lake.path("ops/rejected_run_lines")
    )


def run_log_unify_layouts(
    spark: SparkSession, data_dir: str, hourly_rate: float = HOURLY_RATE_EUR
) -> DataFrame:
    """Combine runs logged in the current and old CSV layouts into one table."""
    return ingest.unify_layouts(load(spark, data_dir, "run_log_lines"), hourly_rate)


def run_history_merge(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert newly logged runs into the run history, so replayed or corrected lines never create duplicates."""
    lake = lake or Lake.scratch(spark)
    path = lake.path("ops/run_history")
    return ingest.merge_into_history(
        load(spark, data_dir, "run_log_lines"), path, load(spark, data_dir, "job_runs")
    )


def runtime_report(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the runtime report and return its summary: run count, mean, median and p95 per model."""
    lake = lake or Lake.scratch(spark)
    return write_report(
        load(spark, data_dir, "job_runs"), lake.report, runtimes_only=True
    ).summary


def before_after_p95(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the runtime report and return its comparison of baseline and optimized p95 per family."""
    lake = lake or Lake.scratch(spark)
    return write_report(
        load(spark, data_dir, "job_runs"), lake.report, runtimes_only=True
    ).before_after


def summary_report(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the report and return all runs and each family's cost reduction, numbered in report order."""
    lake = lake or Lake.scratch(spark)
    return list_report_entries(
        write_report(load(spark, data_dir, "job_runs"), lake.report)
    )


def approx_runtime_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and p95 runtime per model and across all models, without sorting the history."""
    return runtimes.estimate_percentiles(load(spark, data_dir, "job_runs"))


def run_cost_backfill(
    spark: SparkSession,
    data_dir: str,
    hourly_rate: float = HOURLY_RATE_EUR,
    lake: Lake | None = None,
) -> DataFrame:
    """Backfill missing durations and costs, write the runs, and return them with flags for the imputed values."""
    lake = lake or Lake.scratch(spark)
    backfilled = costs.impute_costs(load(spark, data_dir, "job_runs"), hourly_rate)
    return overwrite_and_read(backfilled, lake.path("ops/completed_runs")).select(
        "run_id",
        "model_name",
        "duration_seconds",
        "estimated_cost_eur",
        "cost_eur",
        "duration_filled",
        "cost_filled",
    )


def cost_per_model(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write and return each model's average, total and wasted compute cost."""
    lake = lake or Lake.scratch(spark)
    return overwrite_and_read(
        costs.summarize_model_costs(load(spark, data_dir, "job_runs")),
        lake.path("ops/cost_summary"),
    )


def cost_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean cost per run before and after tuning for each model family."""
    return costs.compare_costs_before_after(load(spark, data_dir, "job_runs"))


def speedup_confidence_range(
    spark: SparkSession, data_dir: str, min_runs: int = 5
) -> DataFrame:
    """Return 95% confidence intervals for each family's runtime and cost gains, and whether it has enough runs."""
    return costs.compute_gain_confidence_intervals(
        load(spark, data_dir, "job_runs"), min_runs
    )


def weekly_run_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly runtime, cost and success rate per model."""
    return trends.compute_weekly_trend(load(spark, data_dir, "job_runs"))


def slow_run_outliers(
    spark: SparkSession,
    data_dir: str,
    history: int = 20,
    min_history: int = 5,
    factor: float = 2.0,
) -> DataFrame:
    """Find runs that took much longer than their model's recent runs."""
    return trends.detect_slow_runs(
        load(spark, data_dir, "job_runs"), history, min_history, factor
    )


def runtime_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's strongest runtime change point, to date regressions and confirm tuning gains."""
    return trends.detect_change_points(load(spark, data_dir, "job_runs"))


def runtime_forecast(
    spark: SparkSession, data_dir: str, split_date: date = date(2025, 2, 24)
) -> DataFrame:
    """Train on runs before `split_date` and return predicted and actual durations for runs on or after it."""
    return forecast.backtest_runtimes(load(spark, data_dir, "job_runs"), split_date)
