"""SLO compliance metrics for models, tiers and datasets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    try_divide,
    when,
)

from evenkeel.catalog.registry import model_tiers
from evenkeel.functions.numbers import percent
from evenkeel.functions.paths import dataset_root, first_partition, is_data_file
from evenkeel.functions.runs import (
    BASELINE_SUFFIX,
    has_successful_duration,
    succeeded,
    successful_duration_seconds,
)
from evenkeel.functions.times import (
    exact_seconds_between,
    parse_date,
    seconds_after_midnight,
    seconds_between,
)
from evenkeel.reliability.goals import DEFAULT_SLOS, ServiceLevelObjectives
from evenkeel.reliability.incidents import find_incidents, find_outages

# Partition columns that hold the data's logical date.
DATE_COLUMNS = ("day", "event_date")


def compute_success_rates(
    runs: DataFrame, goals: ServiceLevelObjectives = DEFAULT_SLOS
) -> DataFrame:
    """Compute each model's run success rate and check it against the SLO."""
    run_count = count("*")
    success_count = count_if(succeeded())
    return runs.groupBy("model_name").agg(
        run_count.alias("runs"),
        success_count.alias("successes"),
        percent(success_count, run_count).alias("success_pct"),
        _meets_target(success_count, run_count, goals).alias("meets_slo"),
    )


def compute_runtime_compliance(
    runs: DataFrame, goals: ServiceLevelObjectives = DEFAULT_SLOS
) -> DataFrame:
    """Compute each model's runtime SLO compliance over successful runs with a recorded duration.

    `meets_slo` is null for baseline models.
    """
    is_breach = col("duration_seconds") > goals.runtime_seconds
    run_count = count("*")
    breach_count = count_if(is_breach)
    has_target = ~col("model_name").endswith(BASELINE_SUFFIX)
    return (
        runs.filter(has_successful_duration())
        .groupBy("model_name")
        .agg(
            run_count.alias("runs"),
            breach_count.alias("breaches"),
            percent(run_count - breach_count, run_count).alias("compliance_pct"),
            F.max("duration_seconds").alias("worst_s"),
            F.max(when(is_breach, col("start_ts"))).alias("last_breach_ts"),
            when(
                has_target, _meets_target(run_count - breach_count, run_count, goals)
            ).alias("meets_slo"),
        )
    )


def compute_repair_times(
    runs: DataFrame, goals: ServiceLevelObjectives = DEFAULT_SLOS
) -> DataFrame:
    """Compute each model's incident count, downtime and mean time to repair (MTTR).

    Open incidents are counted but excluded from downtime and MTTR.
    """
    downtime_minutes = coalesce(col("downtime_seconds").cast("double") / 60, lit(0.0))
    mttr_minutes = try_divide(downtime_minutes, "repaired")
    return (
        runs.select("model_name")
        .distinct()
        .join(_summarize_incidents(runs), "model_name", "left")
        .fillna(0, ["incidents", "repaired"])
        .select(
            "model_name",
            "incidents",
            "repaired",
            (col("incidents") - col("repaired")).alias("still_open"),
            downtime_minutes.alias("downtime_minutes"),
            mttr_minutes.alias("mttr_minutes"),
            (mttr_minutes < goals.repair_minutes).alias("meets_slo"),
        )
    )


def compute_uptime(runs: DataFrame) -> DataFrame:
    """Compute each model's uptime: the percentage of time its latest run was not a failure.

    The observation period spans from the end of the model's first run to the latest `end_ts` across all models.
    """
    observation_end = runs.agg(F.max("end_ts")).scalar()
    outage_seconds = exact_seconds_between(
        col("end_ts"), coalesce("until", observation_end)
    )
    outages = (
        find_outages(runs)
        .withColumn("seconds", outage_seconds)
        .groupBy("model_name")
        .agg(
            F.sum("seconds").alias("seconds"),
            bool_or(isnull("until")).alias("broken_now"),
        )
    )
    observed_hours = col("observed_hours")
    downtime_hours = col("broken_hours")
    return (
        runs.groupBy("model_name")
        .agg(F.min("end_ts").alias("first_ts"))
        .join(outages, "model_name", "left")
        .select(
            "model_name",
            coalesce("broken_now", lit(False)).alias("broken_now"),
            (seconds_between(col("first_ts"), observation_end) / 3600).alias(
                "observed_hours"
            ),
            coalesce(col("seconds").cast("double") / 3600, lit(0.0)).alias(
                "broken_hours"
            ),
        )
        .withColumn(
            "uptime_pct", percent(observed_hours - downtime_hours, observed_hours)
        )
    )


def build_tier_scorecard(
    runs: DataFrame, registry: DataFrame, goals: ServiceLevelObjectives = DEFAULT_SLOS
) -> DataFrame:
    """Aggregate success rate, runtime compliance and MTTR by tier. Models without a tier are grouped together."""
    count_exprs = {
        "runs": count("*"),
        "successes": count_if(succeeded()),
        "timed": count(successful_duration_seconds()),
        "in_time": count_if(successful_duration_seconds() <= goals.runtime_seconds),
    }
    per_model = runs.groupBy("model_name").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    run_count, success_count, timed_count, compliant_count = map(F.sum, count_exprs)
    mttr_minutes = try_divide(
        F.sum("downtime_seconds").cast("double") / 60, F.sum("repaired")
    )
    return (
        per_model.join(_summarize_incidents(runs), "model_name", "left")
        .join(model_tiers(registry), "model_name", "left")
        .groupBy("tier")
        .agg(
            count("*").alias("models"),
            run_count.alias("runs"),
            percent(success_count, run_count).alias("success_pct"),
            percent(compliant_count, timed_count).alias("runtime_pct"),
            mttr_minutes.alias("mttr_minutes"),
            _meets_target(success_count, run_count, goals).alias("success_met"),
            _meets_target(compliant_count, timed_count, goals).alias("runtime_met"),
            (mttr_minutes < goals.repair_minutes).alias("mttr_met"),
        )
    )


def compute_partition_timeliness(
    files: DataFrame, goals: ServiceLevelObjectives = DEFAULT_SLOS
) -> DataFrame:
    """Count each dataset's on-time, late and missing date partitions against the next-day deadline."""
    path = col("path")
    partition_column, partition_value = first_partition(path)
    partition_date = when(
        partition_column.isin(*DATE_COLUMNS), parse_date(partition_value)
    )
    per_date = (
        files.filter(is_data_file(path))
        .groupBy(dataset_root(path).alias("dataset"), partition_date.alias("date"))
        .agg(F.max("modified_ts").alias("ready_ts"))
    )
    is_on_time = col("ready_ts") <= seconds_after_midnight(
        col("date"), (24 + goals.ready_by_hour) * 3600
    )
    expected_days = (datediff(F.max("date"), F.min("date")) + 1).cast("bigint")
    on_time_days = count_if(is_on_time)
    return (
        per_date.groupBy("dataset")
        .agg(
            expected_days.alias("expected_days"),
            on_time_days.alias("on_time_days"),
            count_if(~is_on_time).alias("late_days"),
            (expected_days - count("date")).alias("missing_days"),
            percent(on_time_days, expected_days).alias("on_time_pct"),
            _meets_target(on_time_days, expected_days, goals).alias("meets_slo"),
        )
        .dropna(subset="expected_days")
    )


def _summarize_incidents(runs: DataFrame) -> DataFrame:
    return (
        find_incidents(runs)
        .groupBy("model_name")
        .agg(
            count("*").alias("incidents"),
            count("closed_ts").alias("repaired"),
            F.sum(exact_seconds_between(col("opened_ts"), col("closed_ts"))).alias(
                "downtime_seconds"
            ),
        )
    )


def _meets_target(
    good_count: Column, total_count: Column, goals: ServiceLevelObjectives
) -> Column:
    """Return whether the rate meets the SLO target, or null if `total_count` is zero.

    Avoids division so that rounding cannot fail a rate exactly on the target.
    """
    return when(total_count > 0, good_count * 100 >= total_count * goals.target_pct)
