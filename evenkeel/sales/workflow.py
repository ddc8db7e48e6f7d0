"""End-to-end sales workflows: job comparison, restart drill and full lake lifecycle."""

from dataclasses import replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    isnull,
    lit,
    row_number,
    struct,
    substring_index,
)

from evenkeel.functions.runs import HOURLY_RATE_EUR
from evenkeel.lake import (
    GOLD_REVENUE,
    RAW_CUSTOMERS,
    RAW_TRANSACTIONS,
    SILVER_SALES,
    Lake,
    RawZone,
)
from evenkeel.lineage.tracking import read_lineage_log
from evenkeel.operators.profiling import union_all
from evenkeel.plans.materialize import materialize
from evenkeel.quality.audit import audited
from evenkeel.quality.parity import compare_rollups, require_parity
from evenkeel.runs.costs import summarize_model_costs
from evenkeel.runs.log import read_run_log
from evenkeel.runs.report import write_report
from evenkeel.sales import jobs
from evenkeel.sales.jobs import (
    BASELINE_MODEL,
    OPTIMIZED_MODEL,
    read_rollup,
    run_baseline,
    run_optimized,
)
from evenkeel.sales.rollup import aggregate_totals
from evenkeel.sources import storage
from evenkeel.sources.schemas import DAILY_SALES_SCHEMA, TRANSACTIONS_SCHEMA
from evenkeel.sources.tables import read_trusted_table

TRACKED_TABLES = (RAW_CUSTOMERS, RAW_TRANSACTIONS, SILVER_SALES, GOLD_REVENUE)


def compare_jobs(
    spark: SparkSession,
    lake: Lake,
    repeats: int = 2,
    hourly_rate: float = HOURLY_RATE_EUR,
) -> DataFrame:
    """Run the baseline and optimized jobs on the landed data, check parity and write the runtime report.

    Returns one row per job with its output totals, plus its runtime and cost from the run log.
    """
    for _ in range(repeats):
        run_baseline(spark, lake, hourly_rate=hourly_rate)
        run_optimized(spark, lake, hourly_rate=hourly_rate)
    bronze = read_rollup(spark, lake.bronze_sales)
    silver = read_rollup(spark, lake.silver_sales)
    require_parity(compare_rollups(bronze, silver))

    runs = read_run_log(spark, lake.run_log)
    runtimes = write_report(runs, lake.report).summary
    output_totals = union_all(
        _compute_grand_totals(rollup).withColumn("model_name", lit(model))
        for model, rollup in ((BASELINE_MODEL, bronze), (OPTIMIZED_MODEL, silver))
    )
    return (
        output_totals.join(runtimes, "model_name")
        .join(
            summarize_model_costs(runs).select("model_name", "avg_cost_eur"),
            "model_name",
        )
        .select(
            "model_name",
            "runs",
            "rollup_rows",
            "tx_count",
            "revenue",
            "p50_s",
            "p95_s",
            "avg_cost_eur",
        )
    )


def run_restart_drill(spark: SparkSession, lake: Lake, raw: RawZone) -> DataFrame:
    """Simulate an outage in an empty lake: run the optimized job, rerun it with customers missing, then retry.

    Returns one row per logged attempt with the totals of the published table after that attempt.
    """
    outage_inputs = replace(raw, customers=lake.path("unavailable/customers"))
    published_totals = []
    for attempt, inputs in enumerate((raw, outage_inputs, raw), start=1):
        try:
            run_optimized(spark, lake, inputs)
        except AnalysisException:
            if inputs is not outage_inputs:
                raise
        totals = _compute_grand_totals(read_rollup(spark, lake.silver_sales))
        published_totals.append(materialize(totals.withColumn("attempt", lit(attempt))))

    attempt_window = Window.partitionBy("model_name").orderBy("start_ts")
    attempts = read_run_log(spark, lake.run_log).withColumn(
        "attempt", row_number().over(attempt_window)
    )
    return attempts.join(union_all(published_totals), "attempt").select(
        "attempt",
        substring_index("status", ":", 1).alias("outcome"),
        "tx_count",
        "revenue",
        "run_id",
        "duration_seconds",
        "cost_eur",
    )


def run_tracked_models(spark: SparkSession, lake: Lake) -> None:
    """Build the silver rollup and the gold daily revenue from the landed data, recording their lineage."""
    run_optimized(spark, lake)
    with audited(spark, lake, "daily_revenue") as audit:
        daily_sales = audit.tracker.read(SILVER_SALES, DAILY_SALES_SCHEMA)
        audit.tracker.write(aggregate_totals(daily_sales, ["event_date"]), GOLD_REVENUE)


def run_lifecycle(
    spark: SparkSession, lake: Lake, delivered: RawZone, redelivery: str, cutoff: date
) -> DataFrame:
    """Run the full job sequence on an empty lake, landing the days before `cutoff` and merging in the rest.

    Returns one row per job with its logged status, its lineage event count and the table totals after it ran.
    """
    steps = {
        "land": lambda: jobs.run_land(spark, lake, delivered, cutoff),
        "optimized": lambda: run_optimized(spark, lake),
        "merge": lambda: jobs.run_merge(spark, lake, delivered.transactions),
        "redeliver": lambda: jobs.run_redeliver(spark, lake, redelivery),
        "reprocess": lambda: jobs.run_reprocess(spark, lake),
        "compact": lambda: jobs.run_compact(spark, lake),
    }
    snapshots = []
    for job_name, run_job in steps.items():
        run_job()
        snapshot = read_trusted_table(
            spark, lake.raw.transactions, TRANSACTIONS_SCHEMA
        ).agg(
            lit(job_name).alias("job"),
            lit(f"transactions_{job_name}").alias("model_name"),
            count("*").alias("stored_rows"),
            count_if(isnull("amount")).alias("null_amounts"),
        )
        if storage.exists(spark, lake.silver_sales):
            totals = _compute_grand_totals(
                read_rollup(spark, lake.silver_sales)
            ).select(struct("*"))
            snapshot = snapshot.withColumn("rollup", totals.scalar())
        snapshots.append(materialize(snapshot))

    event_counts = (
        read_lineage_log(spark, lake)
        .groupBy("model_name")
        .agg(count("*").alias("lineage_events"))
    )
    return (
        union_all(snapshots)
        .join(
            read_run_log(spark, lake.run_log).join(event_counts, "model_name"),
            "model_name",
        )
        .select(
            "job", "status", "stored_rows", "null_amounts", "rollup.*", "lineage_events"
        )
    )


def _compute_grand_totals(rollup: DataFrame) -> DataFrame:
    return rollup.agg(
        count("*").alias("rollup_rows"),
        coalesce(F.sum("tx_count"), lit(0)).alias("tx_count"),
        F.sum("revenue").alias("revenue"),
    )
