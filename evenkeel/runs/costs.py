"""Job run costs and savings from optimization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    get,
    least,
    lit,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from evenkeel.functions.numbers import nan_to_null, reduction_pct
from evenkeel.functions.runs import (
    HOURLY_RATE_EUR,
    estimated_cost,
    model_family,
    model_type,
    succeeded,
)
from evenkeel.functions.times import seconds_between

# The 97.5th percentile of Student's t for 1 to 9 degrees of freedom, and of the normal distribution.
_T_975 = (12.706, 4.303, 3.182, 2.776, 2.571, 2.447, 2.365, 2.306, 2.262)
_Z_975 = 1.96


def impute_costs(runs: DataFrame, hourly_rate: float = HOURLY_RATE_EUR) -> DataFrame:
    """Impute missing durations from timestamps and missing costs from durations, flagging imputed values."""
    logged_seconds = nan_to_null("duration_seconds")
    logged_cost = nan_to_null("cost_eur")
    duration_seconds = coalesce(
        logged_seconds, seconds_between(col("start_ts"), col("end_ts"))
    )
    cost_estimate = estimated_cost(duration_seconds, hourly_rate)
    return runs.withColumns(
        {
            "duration_seconds": duration_seconds,
            "estimated_cost_eur": cost_estimate,
            "cost_eur": coalesce(logged_cost, cost_estimate),
            "duration_filled": logged_seconds.isNull(),
            "cost_filled": logged_cost.isNull(),
        }
    )


def summarize_model_costs(runs: DataFrame) -> DataFrame:
    """Return each model's mean and total logged cost, and the cost of its unsuccessful runs."""
    cost = nan_to_null("cost_eur")
    return runs.groupBy("model_name").agg(
        count("*").alias("runs"),
        count(cost).alias("priced_runs"),
        avg(cost).alias("avg_cost_eur"),
        F.sum(cost).alias("total_cost_eur"),
        coalesce(F.sum(when(~succeeded(), cost)), lit(0.0)).alias("wasted_cost_eur"),
    )


def compare_costs_before_after(runs: DataFrame) -> DataFrame:
    """Return the mean cost of successful baseline and optimized runs per model family, and the percent reduction."""
    baseline, optimized = _split_by_model_type(col("cost_eur"))
    return (
        runs.filter(succeeded() & nan_to_null("cost_eur").isNotNull())
        .groupBy(model_family().alias("family"))
        .agg(
            count(baseline).alias("baseline_runs"),
            count(optimized).alias("optimized_runs"),
            avg(baseline).alias("baseline_cost_eur"),
            avg(optimized).alias("optimized_cost_eur"),
            reduction_pct(avg(baseline), avg(optimized)).alias("reduction_pct"),
        )
    )


def summarize_family_costs(runs: DataFrame) -> DataFrame:
    """Return every family's mean cost of successful runs before and after tuning, or null where there are none."""
    baseline_mean, optimized_mean = (
        avg(cost)
        for cost in _split_by_model_type(when(succeeded(), nan_to_null("cost_eur")))
    )
    return runs.groupBy(model_family().alias("family")).agg(
        baseline_mean.alias("before_eur"),
        optimized_mean.alias("after_eur"),
        reduction_pct(baseline_mean, optimized_mean).alias("reduction_pct"),
    )


def compute_gain_confidence_intervals(runs: DataFrame, min_runs: int = 5) -> DataFrame:
    """Estimate each family's reduction in mean `runtime` and `cost`, with a 95% confidence interval per `metric`.

    Only successful runs with a finite, positive value are used. The interval is a t interval for the log
    ratio of the two means, using the smaller sample's degrees of freedom; it requires two runs per sample.
    `verdict` is `too_few_runs` if either sample has fewer than `min_runs` runs. Otherwise it is `improved`
    if the interval is above zero, `worse` if it is below zero, or `unclear` if it includes zero.
    Families with an empty baseline or optimized sample are included with a null gain.
    """
    value = col("value")
    baseline, optimized = _split_by_model_type(
        when(succeeded() & (value > 0) & (value < float("inf")), value)
    )
    metric_stats = (
        runs.withColumnsRenamed({"duration_seconds": "runtime", "cost_eur": "cost"})
        .unpivot(["model_name", "status"], ["runtime", "cost"], "metric", "value")
        .groupBy(model_family().alias("family"), "metric")
        .agg(
            count(baseline).alias("baseline_runs"),
            count(optimized).alias("optimized_runs"),
            avg(baseline).alias("baseline_mean"),
            avg(optimized).alias("optimized_mean"),
            sqrt(
                _variance_of_log_mean(baseline) + _variance_of_log_mean(optimized)
            ).alias("log_error"),
        )
    )
    smaller_sample_size = least("baseline_runs", "optimized_runs")
    ratio = col("optimized_mean") / col("baseline_mean")
    error_factor = exp(_t_critical_value(smaller_sample_size - 1) * col("log_error"))
    ci_lower = (1 - ratio * error_factor) * 100
    ci_upper = (1 - ratio / error_factor) * 100
    verdict = (
        when(smaller_sample_size < min_runs, "too_few_runs")
        .when(ci_lower > 0, "improved")
        .when(ci_upper < 0, "worse")
    )
    result_columns = {
        "gain_pct": (1 - ratio) * 100,
        "gain_low_pct": ci_lower,
        "gain_high_pct": ci_upper,
        "enough_runs": smaller_sample_size >= min_runs,
        "verdict": verdict.otherwise("unclear"),
    }
    return metric_stats.withColumns(result_columns).drop("log_error")


def _split_by_model_type(value: Column) -> tuple[Column, Column]:
    return when(model_type() == "baseline", value), when(
        model_type() == "optimized", value
    )


def _variance_of_log_mean(value: Column) -> Column:
    return try_divide(var_samp(value), count(value) * avg(value) ** 2)


def _t_critical_value(degrees_of_freedom: Column) -> Column:
    # Beyond the lookup table, a two-term Cornish-Fisher expansion is accurate to two decimal places.
    z = _Z_975
    inverse_dof = try_divide(lit(1.0), degrees_of_freedom)
    expansion = (
        z
        + (z**3 + z) / 4 * inverse_dof
        + (5 * z**5 + 16 * z**3 + 3 * z) / 96 * inverse_dof**2
    )
    lookup_value = get(lit(list(_T_975)), (degrees_of_freedom - 1).cast("int"))
    return when(degrees_of_freedom <= len(_T_975), lookup_value).otherwise(expansion)
