"""CLI commands that write tables."""

from argparse import Namespace
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from evenkeel.cli.command import LAKE_OPTION, command, option, show_all
from evenkeel.functions.buckets import STANDARD_BUCKETS, AmountBuckets
from evenkeel.functions.runs import HOURLY_RATE_EUR
from evenkeel.lake import RawZone
from evenkeel.layout import compaction
from evenkeel.operators.joins import Salting
from evenkeel.plans.settings import TARGET_FILE_BYTES
from evenkeel.quality.parity import compare_rollups, publish_if_equal, require_parity
from evenkeel.runs.log import read_run_log
from evenkeel.runs.report import write_report
from evenkeel.sales import jobs, landing, maintenance
from evenkeel.sales.rollup import WALK_IN_SALTING
from evenkeel.sales.synthetic import StarSchemaSpec, generate_star_schema
from evenkeel.sales.workflow import compare_jobs
from evenkeel.sources.schemas import (
    CUSTOMERS_SCHEMA,
    DAILY_SALES_SCHEMA,
    LINEAGE_SCHEMA,
    RUNS,
    TRANSACTIONS_SCHEMA,
)
from evenkeel.sources.tables import read_validated_table
from evenkeel.streaming import boards, transactions
from evenkeel.streaming.runner import read_parquet_stream, paced_files

_DATA_OPTION = option(
    "data", "folder with raw_transactions.parquet and raw_customers.parquet"
)
_HOURLY_RATE_OPTION = option(
    "--hourly-rate", "price of a cluster hour in euros", default=HOURLY_RATE_EUR
)
_TARGET_BYTES_OPTION = option(
    "--target-bytes", "size to aim for per file", default=TARGET_FILE_BYTES
)
_CUTOFF_OPTIONS = (
    option(
        "--low-below", "amounts below this are low", default=STANDARD_BUCKETS.low_below
    ),
    option(
        "--mid-below",
        "other amounts below this are mid",
        default=STANDARD_BUCKETS.mid_below,
    ),
)

# Maps each streaming job name to its start function and source schema.
_STREAMS = {
    "daily-sales": (transactions.start_daily_sales, TRANSACTIONS_SCHEMA),
    "unique-landing": (transactions.start_unique_landing, TRANSACTIONS_SCHEMA),
    "hot-key-alerts": (transactions.start_hot_key_alerts, TRANSACTIONS_SCHEMA),
    "model-health": (boards.start_model_health, RUNS),
    "dataset-freshness": (boards.start_dataset_freshness, LINEAGE_SCHEMA),
}


@command(
    LAKE_OPTION,
    option("--customers", "number of customers", default=StarSchemaSpec.customers),
    option(
        "--transactions", "number of transactions", default=StarSchemaSpec.transactions
    ),
    option("--days", "number of day folders", default=StarSchemaSpec.days),
    option(
        "--hot-share",
        "share of the rows on customer 0",
        default=StarSchemaSpec.hot_share,
    ),
    option(
        "--first-day",
        "date of the first day folder",
        type=date.fromisoformat,
        default=StarSchemaSpec.first_day,
    ),
    option("--seed", "the same seed gives the same rows", default=StarSchemaSpec.seed),
    option(
        "--files-per-day",
        "write this many files per day, to provoke a small-file storm",
        type=int,
    ),
)
def generate(spark: SparkSession, options: Namespace) -> None:
    """Fill the raw zone with synthetic customers and skewed transactions."""
    spec = StarSchemaSpec(
        **{field.name: getattr(options, field.name) for field in fields(StarSchemaSpec)}
    )
    landing.land(
        *generate_star_schema(spark, spec), options.lake.raw, options.files_per_day
    )


@command(_DATA_OPTION, LAKE_OPTION)
def land(spark: SparkSession, options: Namespace) -> None:
    """Replace the raw zone with the delivered customers and transactions."""
    jobs.run_land(spark, options.lake, RawZone.of_data_folder(options.data))


@command(option("delivery", "Parquet table of whole day folders"), LAKE_OPTION)
def redeliver(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the raw day partitions that were redelivered."""
    print(
        "Replaced days:",
        *sorted(jobs.run_redeliver(spark, options.lake, options.delivery)),
    )


@command(
    LAKE_OPTION,
    option("--files", "most output files", default=jobs.BASELINE_FILES),
    *_CUTOFF_OPTIONS,
    _HOURLY_RATE_OPTION,
)
def baseline(spark: SparkSession, options: Namespace) -> None:
    """Run the untuned daily sales job."""
    jobs.run_baseline(
        spark,
        options.lake,
        files=options.files,
        rule=_build_bucket_rule(options),
        hourly_rate=options.hourly_rate,
    )


@command(
    LAKE_OPTION,
    option(
        "--hot-keys",
        "customers to split",
        type=int,
        nargs="*",
        default=list(WALK_IN_SALTING.hot_keys),
    ),
    option("--salts", "ways to split each of them", default=WALK_IN_SALTING.salts),
    *_CUTOFF_OPTIONS,
    _HOURLY_RATE_OPTION,
)
def optimized(spark: SparkSession, options: Namespace) -> None:
    """Run the tuned daily sales job."""
    salting = Salting(tuple(options.hot_keys), options.salts)
    jobs.run_optimized(
        spark,
        options.lake,
        salting=salting,
        rule=_build_bucket_rule(options),
        hourly_rate=options.hourly_rate,
    )


@command(
    option("baseline", "the rollup to match"),
    option("candidate", "the rollup to check"),
    option("--publish", "where to publish the candidate if it passes"),
)
def parity(spark: SparkSession, options: Namespace) -> None:
    """Compare two stored rollups date by date, and fail if they differ."""
    rollups = [
        read_validated_table(spark, path, DAILY_SALES_SCHEMA)
        for path in (options.baseline, options.candidate)
    ]
    require_parity(
        publish_if_equal(*rollups, options.publish)
        if options.publish
        else compare_rollups(*rollups)
    )
    print("The rollups agree on every date.")


@command(
    LAKE_OPTION,
    option(
        "--log",
        "headed CSV run log, or a folder of them, to use instead of the lake's own",
    ),
)
def report(spark: SparkSession, options: Namespace) -> None:
    """Write the runtime and cost report for all runs, and show its summary."""
    run_report = write_report(
        read_run_log(spark, options.log or options.lake.run_log), options.lake.report
    )
    show_all("Seconds of the successful runs", run_report.summary.orderBy("model_name"))
    print("The whole report:", *run_report.files)


@command(
    _DATA_OPTION,
    LAKE_OPTION,
    option("--repeats", "runs of each job", default=2),
    _HOURLY_RATE_OPTION,
)
def workflow(spark: SparkSession, options: Namespace) -> None:
    """Land the data, run both jobs repeatedly, confirm parity and write the report."""
    land.run(spark, options)
    compare_jobs(spark, options.lake, options.repeats, options.hourly_rate).show(
        truncate=False
    )


@command(
    LAKE_OPTION,
    option("first", "first event date", type=date.fromisoformat, nargs="?"),
    option(
        "last",
        "last event date, included; by default the first",
        type=date.fromisoformat,
        nargs="?",
    ),
    *_CUTOFF_OPTIONS,
)
def reprocess(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the silver rollup for a date range, defaulting to all dates affected by redeliveries."""
    date_filter = (
        maintenance.event_date_between(options.first, options.last or options.first)
        if options.first
        else None
    )
    jobs.run_reprocess(
        spark, options.lake, date_filter, rule=_build_bucket_rule(options)
    )


@command(
    LAKE_OPTION,
    option(
        "table",
        "a rollup to keep instead of the silver one; the first merge creates it",
        nargs="?",
    ),
    option(
        "--delivery",
        "Parquet table whose new day folders to store in the raw zone first",
    ),
    *_CUTOFF_OPTIONS,
)
def merge(spark: SparkSession, options: Namespace) -> None:
    """Incrementally merge unprocessed raw day partitions into the silver rollup."""
    merged_days = jobs.run_merge(
        spark,
        options.lake,
        options.delivery,
        table=options.table,
        rule=_build_bucket_rule(options),
    )
    print("Merged days:", *sorted(merged_days))


@command(
    option("source", "table with one folder per date"),
    option("target", "new location for the compacted copy"),
    option("--column", "the date column that names the folders", default="day"),
    _TARGET_BYTES_OPTION,
)
def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a table's small files into larger ones at a new location."""
    partition_stats = compaction.compact(
        spark,
        options.source,
        options.target,
        column=options.column,
        target_bytes=options.target_bytes,
    )
    show_all("Files per date", partition_stats.orderBy(options.column))


@command(LAKE_OPTION, _TARGET_BYTES_OPTION)
def compact_raw(spark: SparkSession, options: Namespace) -> None:
    """Rewrite the raw transactions of a lake into few large files."""
    show_all(
        "Files per day",
        jobs.run_compact(spark, options.lake, options.target_bytes).orderBy("day"),
    )


@command(
    option("job", "the streaming job", choices=_STREAMS),
    option("source", "folder in which Parquet files arrive"),
    option("target", "the table to keep current"),
    option("--customers", "the customer table, for daily-sales"),
    option(
        "--every",
        "look for files at this interval, such as '1 minute', instead of ending once caught up",
    ),
    *_CUTOFF_OPTIONS,
)
def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    start_query, schema = _STREAMS[options.job]
    if options.job in ("unique-landing", "hot-key-alerts"):
        with paced_files(spark, options.source, schema) as source_stream:
            query = start_query(source_stream, options.target, options.every)
    elif options.job != "daily-sales":
        query = start_query(
            read_parquet_stream(spark, options.source, schema),
            options.target,
            options.every,
        )
    elif options.customers:
        source_stream = read_parquet_stream(spark, options.source, schema)
        customers = read_validated_table(spark, options.customers, CUSTOMERS_SCHEMA)
        query = start_query(
            source_stream,
            customers,
            options.target,
            options.every,
            _build_bucket_rule(options),
        )
    else:
        raise SystemExit("daily-sales needs --customers")
    query.awaitTermination()


def _build_bucket_rule(options: Namespace) -> AmountBuckets:
    return AmountBuckets(options.low_below, options.mid_below)


COMMANDS = (
    *(generate, land, redeliver, compact_raw),
    *(baseline, optimized, reprocess, merge, stream),
    *(parity, report, workflow, compact),
)
