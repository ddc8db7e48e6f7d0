"""Entry points for running reliability queries against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from evenkeel.lineage.dependencies import ModelGraph
from evenkeel.reliability import incidents, risk, service_levels
from evenkeel.reliability.goals import DEFAULT_SLOS, ServiceLevelObjectives
from evenkeel.sources.data_folder import load


def success_rate(
    spark: SparkSession, data_dir: str, goals: ServiceLevelObjectives = DEFAULT_SLOS
) -> DataFrame:
    """Return each model's run success rate and whether it meets the SLO."""
    return service_levels.compute_success_rates(
        load(spark, data_dir, "job_runs"), goals
    )


def runtime_slo_compliance(
    spark: SparkSession, data_dir: str, goals: ServiceLevelObjectives = DEFAULT_SLOS
) -> DataFrame:
    """Return the percentage of each model's successful runs that finished within the runtime SLO."""
    return service_levels.compute_runtime_compliance(
        load(spark, data_dir, "job_runs"), goals
    )


def mttr(
    spark: SparkSession, data_dir: str, goals: ServiceLevelObjectives = DEFAULT_SLOS
) -> DataFrame:
    """Return each model's downtime, mean time to repair (MTTR) and whether it meets the SLO."""
    return service_levels.compute_repair_times(load(spark, data_dir, "job_runs"), goals)


def model_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's uptime percentage. Unlike MTTR, this accounts for ongoing outages."""
    return service_levels.compute_uptime(load(spark, data_dir, "job_runs"))


def tier_slo_scorecard(
    spark: SparkSession, data_dir: str, goals: ServiceLevelObjectives = DEFAULT_SLOS
) -> DataFrame:
    """Return an SLO scorecard per tier: success rate, runtime compliance and MTTR."""
    registry = load(spark, data_dir, "models_registry")
    return service_levels.build_tier_scorecard(
        load(spark, data_dir, "job_runs"), registry, goals
    )


def partition_freshness_slo(
    spark: SparkSession, data_dir: str, goals: ServiceLevelObjectives = DEFAULT_SLOS
) -> DataFrame:
    """Return how often each dataset's daily partitions were ready by the next-day deadline."""
    return service_levels.compute_partition_timeliness(
        load(spark, data_dir, "storage_files"), goals
    )


def incident_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per incident, from its first failed run to the run that resolved it."""
    return incidents.find_incidents(load(spark, data_dir, "job_runs"))


def failure_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts and wasted cluster time per error class."""
    return incidents.summarize_error_classes(load(spark, data_dir, "job_runs"))


def missed_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a model on a daily schedule had no successful run."""
    return incidents.missed_days(
        load(spark, data_dir, "job_runs"), load(spark, data_dir, "models_registry")
    )


def upstream_failure_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a direct upstream model was in an outage when each failed run started."""
    graph = ModelGraph(load(spark, data_dir, "model_lineage"))
    return incidents.attribute_upstream_failures(
        load(spark, data_dir, "job_runs"), graph
    )


def run_failure_risk(
    spark: SparkSession, data_dir: str, split_date: date = date(2025, 2, 24)
) -> DataFrame:
    """Predict the failure probability of each run from `split_date` onward, training on earlier runs."""
    return risk.backtest_risk(load(spark, data_dir, "job_runs"), split_date)
