"""Compare the registry with observed model activity. Each table is aggregated to one row per model before joining."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, explode, lit, when

from evenkeel.catalog.registry import consolidate_registry, model_tiers
from evenkeel.functions.numbers import nan_to_null, percent
from evenkeel.functions.runs import (
    cluster_seconds,
    succeeded,
    successful_duration_seconds,
)
from evenkeel.operators.ordered import Frame, OrderedGroups, running_count, running_sum
from evenkeel.operators.percentiles import percentile, rank_values
from evenkeel.operators.profiling import union_all
from evenkeel.plans.materialize import materialize


def build_catalog(registry: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the owner, tier, declared paths, runtime, cost and failure rate of each registered or executed model."""
    run_metrics = runs.select(
        "model_name",
        "run_id",
        successful_duration_seconds().alias("seconds"),
        nan_to_null("cost_eur").alias("cost_eur"),
        when(succeeded(), col("end_ts")).alias("success_ts"),
    )
    model_stats = (
        rank_values(run_metrics, ["model_name"], "seconds", "run_id")
        .groupBy("model_name")
        .agg(
            count("*").alias("runs"),
            percent(count("*") - count("success_ts"), count("*")).alias("fail_pct"),
            percentile("seconds", 0.95).alias("p95_s"),
            avg("cost_eur").alias("avg_cost_eur"),
            F.max("success_ts").alias("last_success_ts"),
        )
    )
    return (
        consolidate_registry(registry)
        .join(model_stats, "model_name", "full")
        .fillna(0, "runs")
        .withColumn("registered", col("registry_rows").isNotNull())
        .select(
            "model_name",
            "registered",
            "owner",
            "tier",
            "inputs",
            "outputs",
            *model_stats.columns[1:]
        )
    )


def find_orphans(registry: DataFrame, runs: DataFrame, lineage: DataFrame) -> DataFrame:
    """Return one row per model and `finding`: `unregistered`, `unowned`, `never_run` or `untracked`."""
    registered_models = model_tiers(registry).select(
        "model_name", "owner", lit(True).alias("registered")
    )
    run_stats = runs.groupBy("model_name").agg(
        count("*").alias("runs"), F.max("start_ts").alias("last_start_ts")
    )
    tracked_models = (
        lineage.select("model_name", lit(True).alias("tracked")).dropna().distinct()
    )
    is_registered = col("registered").isNotNull()
    has_run = col("runs") > 0
    finding_conditions = {
        "unregistered": ~is_registered,
        "unowned": is_registered & col("owner").isNull(),
        "never_run": is_registered & ~has_run,
        "untracked": has_run & col("tracked").isNull(),
    }
    findings = array(
        *[when(condition, name) for name, condition in finding_conditions.items()]
    )
    return (
        union_all([registered_models, run_stats, tracked_models])
        .groupBy("model_name")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("owner", "registered", "runs", "last_start_ts", "tracked")
            ]
        )
        .fillna(0, "runs")
        .select(
            "model_name", explode(findings).alias("finding"), "runs", "last_start_ts"
        )
        .dropna(subset="finding")
    )


def rank_by_cluster_time(
    registry: DataFrame,
    runs: DataFrame,
    tiers: Sequence[str] = ("T1", "T2"),
    share_pct: int = 80,
) -> DataFrame:
    """Rank models in `tiers` by cluster time. `offender` flags the top models that make up `share_pct` of the total."""
    usage = materialize(
        runs.groupBy("model_name")
        .agg(F.sum(cluster_seconds()).alias("seconds"))
        .join(model_tiers(registry).filter(col("tier").isin(*tiers)), "model_name")
        .select("model_name", "tier", "seconds", (-col("seconds")).alias("most_first"))
    )
    seconds = col("seconds")
    cumulative_seconds = col("through")
    total_seconds = col("total")
    return (
        OrderedGroups(usage, [], ["most_first", "model_name"])
        .scan(
            position=running_count(),
            through=running_sum(seconds),
            total=running_sum(seconds, Frame.GROUP),
        )
        .select(
            "model_name",
            "tier",
            seconds.cast("double").alias("total_seconds"),
            "position",
            percent(seconds.cast("double"), total_seconds).alias("share_pct"),
            percent(cumulative_seconds.cast("double"), total_seconds).alias(
                "cumulative_pct"
            ),
            ((cumulative_seconds - seconds) * 100 < total_seconds * share_pct).alias(
                "offender"
            ),
        )
    )
