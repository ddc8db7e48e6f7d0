"""Runtime analysis over time: weekly trends, slow-run outliers and change points."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    ln,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from evenkeel.functions.arrays import sorted_median
from evenkeel.functions.numbers import nan_to_null, percent
from evenkeel.functions.runs import (
    RUN_ORDER,
    has_positive_duration,
    has_successful_duration,
    succeeded,
    successful_duration_seconds,
)
from evenkeel.functions.times import week_start
from evenkeel.operators.ordered import (
    Frame,
    OrderedGroups,
    running_count,
    running_max,
    running_sum,
)
from evenkeel.operators.percentiles import percentile, rank_values

# Splits whose squared errors differ by no more than this are treated as ties.
_SPLIT_TOLERANCE = 1e-9


def compute_weekly_trend(runs: DataFrame) -> DataFrame:
    """Compute run count, success rate, runtime percentiles, cost and week-over-week p95 ratio per model and week."""
    runs_with_week = runs.select(
        "model_name",
        "run_id",
        week_start(col("start_ts")).alias("week_start"),
        succeeded().alias("succeeded"),
        successful_duration_seconds().alias("seconds"),
        nan_to_null("cost_eur").alias("cost_eur"),
    )
    # Each window partition has only one row per week, so it stays small.
    previous_week = (
        Window.partitionBy("model_name")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    previous_p95 = F.max("p95_s").over(previous_week)
    return (
        rank_values(runs_with_week, ["model_name", "week_start"], "seconds", "run_id")
        .groupBy("model_name", "week_start")
        .agg(
            count("*").alias("runs"),
            percent(count_if("succeeded"), count("*")).alias("success_pct"),
            percentile("seconds", 0.5).alias("p50_s"),
            percentile("seconds", 0.95).alias("p95_s"),
            F.sum("cost_eur").alias("cost_eur"),
        )
        .withColumn("p95_ratio", when(previous_p95 > 0, col("p95_s") / previous_p95))
    )


def detect_slow_runs(
    runs: DataFrame, window_size: int = 20, min_history: int = 5, factor: float = 2.0
) -> DataFrame:
    """Find successful runs that took over `factor` times the median of the model's previous `window_size` such runs."""
    timed_runs = runs.filter(has_successful_duration()).select(
        "run_id", "model_name", "start_ts", "duration_seconds"
    )
    seconds = col("duration_seconds")
    rolling_median = col("usual_s")
    return (
        OrderedGroups(timed_runs, ["model_name"], RUN_ORDER)
        .with_preceding("recent", "duration_seconds", window_size)
        .filter(size("recent") >= min_history)
        .select(
            *timed_runs.columns, sorted_median(sort_array("recent")).alias("usual_s")
        )
        .filter((rolling_median > 0) & (seconds > factor * rolling_median))
        .withColumn("slowdown", seconds / rolling_median)
    )


def detect_change_points(
    runs: DataFrame, min_runs: int = 20, min_segment_size: int = 5
) -> DataFrame:
    """Find each model's strongest runtime change point, with the geometric mean runtime before and after it.

    The history is split where a two-segment piecewise constant model best fits the log durations. A split's
    reduction in squared error can be derived from the running sum, so all splits are scored in one pass.
    """
    log_durations = runs.filter(has_positive_duration()).select(
        "model_name", *RUN_ORDER, ln("duration_seconds").alias("log")
    )
    runs_by_model = OrderedGroups(log_durations, ["model_name"], RUN_ORDER)
    running_totals = runs_by_model.scan(
        earlier=running_count(frame=Frame.BEFORE),
        earlier_sum=running_sum(col("log"), Frame.BEFORE),
        runs=running_count(frame=Frame.GROUP),
        total=running_sum(col("log"), Frame.GROUP),
    )
    n_before = col("earlier")
    n_after = col("runs") - col("earlier")
    mean_before = col("earlier_sum") / n_before
    mean_after = (col("total") - col("earlier_sum")) / n_after
    splits = running_totals.filter(
        (col("runs") >= min_runs)
        & (n_before >= min_segment_size)
        & (n_after >= min_segment_size)
    ).select(
        "model_name",
        "runs",
        *RUN_ORDER,
        exp(mean_before).alias("before_s"),
        exp(mean_after).alias("after_s"),
        ((mean_after - mean_before) ** 2 * n_before * n_after / col("runs")).alias(
            "saving"
        ),
    )
    return (
        runs_by_model.with_rows(splits)
        .scan(best_saving=running_max(col("saving"), Frame.GROUP))
        .filter(col("saving") >= col("best_saving") - _SPLIT_TOLERANCE)
        .groupBy("model_name", "runs")
        .agg(F.min(struct(*RUN_ORDER, "before_s", "after_s")).alias("split"))
        .select(
            "model_name",
            "runs",
            col("split.run_id").alias("change_run_id"),
            col("split.start_ts").alias("change_ts"),
            "split.before_s",
            "split.after_s",
            (col("split.after_s") / col("split.before_s")).alias("ratio"),
        )
    )
