"""Incident analysis: consecutive failures, their causes, and missed daily runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    get,
    lead,
    lower,
    min_by,
    split,
    struct,
    trim,
    when,
)

from evenkeel.functions.runs import RUN_ORDER, cluster_seconds, failed, succeeded
from evenkeel.functions.times import descending_time_key, minutes_between
from evenkeel.lineage.dependencies import ModelGraph
from evenkeel.operators.joins import lookup_join
from evenkeel.operators.ordered import Frame, OrderedGroups, running_min
from evenkeel.operators.temporal import join_covering_intervals
from evenkeel.plans.materialize import materialize


def find_incidents(runs: DataFrame) -> DataFrame:
    """Group each model's consecutive failures into incidents.

    An incident lasts from the start of its first failure to the end of the next successful run.
    Runs that neither succeeded nor failed are ignored. Open incidents have null repair columns.
    """
    completed_runs = runs.filter(succeeded() | failed()).select(
        "model_name", *RUN_ORDER, "end_ts", "status"
    )
    next_success = running_min(
        when(succeeded(), struct(*RUN_ORDER, "end_ts")), Frame.AFTER
    )
    return (
        OrderedGroups(completed_runs, ["model_name"], RUN_ORDER)
        .scan(repair=next_success)
        .filter(failed())
        .groupBy("model_name", "repair")
        .agg(
            F.min(struct(*RUN_ORDER, "status")).alias("first"),
            count("*").alias("failed_runs"),
        )
        .select(
            col("first.run_id").alias("first_run_id"),
            "model_name",
            col("first.status").alias("first_status"),
            col("first.start_ts").alias("opened_ts"),
            "failed_runs",
            col("repair.run_id").alias("repair_run_id"),
            col("repair.end_ts").alias("closed_ts"),
            minutes_between(col("first.start_ts"), col("repair.end_ts")).alias(
                "repair_minutes"
            ),
        )
    )


def find_outages(runs: DataFrame) -> DataFrame:
    """Return one outage interval per failed run, from `end_ts` to `until`.

    `until` is the end time of the model's next run to finish, or null if there is none.
    """
    run_outcomes = runs.select(
        "model_name", "run_id", "start_ts", "end_ts", failed().alias("failed")
    )
    return (
        OrderedGroups(run_outcomes, ["model_name"], ["end_ts", "run_id"])
        .scan(until=running_min(col("end_ts"), Frame.AFTER))
        .filter("failed")
        .drop("failed")
    )


def summarize_error_classes(runs: DataFrame) -> DataFrame:
    """Summarize failures, affected models, first and last occurrence, and wasted cluster time per error class."""
    per_model = (
        runs.filter(failed())
        .groupBy(get(split("status", ":", 2), 1).alias("error_class"), "model_name")
        .agg(
            count("*").alias("failures"),
            F.sum(cluster_seconds()).alias("lost_seconds"),
            F.min("start_ts").alias("first_ts"),
            F.max("start_ts").alias("last_ts"),
        )
    )
    return per_model.groupBy("error_class").agg(
        F.sum("failures").alias("failures"),
        count("*").alias("models"),
        F.sum("lost_seconds").cast("double").alias("lost_seconds"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        min_by("model_name", struct(-col("failures"), "model_name")).alias("top_model"),
    )


def missed_days(runs: DataFrame, registry: DataFrame) -> DataFrame:
    """Find date ranges with no successful run between each daily model's first and last run.

    Gaps are derived from the dates of successful runs, which avoids generating a date spine.
    """
    daily_models = (
        registry.filter(lower(trim("schedule")) == "daily")
        .select("model_name")
        .distinct()
    )
    # Aggregate to one row per model and date, so window partition size is bounded by the number of days.
    daily_status = (
        runs.groupBy("model_name", col("start_ts").cast("date").alias("date"))
        .agg(count("*").alias("attempts"), bool_or(succeeded()).alias("delivered"))
        .join(daily_models, "model_name", "semi")
    )
    model_window = Window.partitionBy("model_name").orderBy("date")
    run_date = col("date")
    has_success = col("delivered")
    # Each candidate gap covers the run date (unless it had a success) and the following dates with no runs.
    candidate_gaps = daily_status.select(
        "model_name",
        F.max(when(has_success, run_date)).over(model_window).alias("last_delivery"),
        when(has_success, date_add(run_date, 1)).otherwise(run_date).alias("gap_start"),
        coalesce(date_sub(lead(run_date).over(model_window), 1), run_date).alias(
            "gap_end"
        ),
        when(has_success, 0).otherwise(col("attempts")).alias("attempts"),
    )
    return (
        candidate_gaps.filter(col("gap_start") <= col("gap_end"))
        .groupBy("model_name", "last_delivery")
        .agg(
            F.min("gap_start").alias("gap_start"),
            F.max("gap_end").alias("gap_end"),
            (datediff(F.max("gap_end"), F.min("gap_start")) + 1).alias("missed_days"),
            F.sum("attempts").alias("attempts"),
        )
        .drop("last_delivery")
    )


def attribute_upstream_failures(runs: DataFrame, graph: ModelGraph) -> DataFrame:
    """Count the direct upstream models that were in an outage when each failed run started.

    `suspect_model` is the one that failed most recently. Start times are matched to outage intervals per
    graph channel, which avoids fanning out each run to every upstream model or upstream outage.
    """
    failures = materialize(find_outages(runs))
    channels = graph.channels(
        failures.groupBy("model_name").agg(count("*").alias("load"))
    )
    suspect_sort_key = struct(
        descending_time_key(col("end_ts")).alias("age"), "model_name"
    )
    outages = failures.select(
        col("model_name").alias("upstream"),
        "end_ts",
        "until",
        suspect_sort_key.alias("suspect"),
    )
    per_channel = join_covering_intervals(
        failures.join(channels.subscriptions, "model_name").select(
            "channel", "run_id", "start_ts"
        ),
        outages.join(channels.publications, "upstream"),
        "channel",
        at="start_ts",
        start="end_ts",
        end="until",
        value="suspect",
    )
    attributions = per_channel.groupBy("run_id").agg(
        F.sum("covering").alias("broken_upstreams"),
        F.min("suspect")["model_name"].alias("suspect_model"),
    )
    return (
        lookup_join(
            failures.select("run_id", "model_name"),
            materialize(graph.upstream_counts()),
            "model_name",
        )
        .join(attributions, "run_id", "left")
        .fillna(0, ["upstream_models", "broken_upstreams"])
        .select(
            "run_id",
            "model_name",
            "upstream_models",
            "broken_upstreams",
            "suspect_model",
        )
    )
