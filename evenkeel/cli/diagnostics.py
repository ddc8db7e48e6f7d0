"""CLI commands for inspecting tables."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from evenkeel.cli.command import LAKE_OPTION, command, option, show, show_all
from evenkeel.layout.audits import day_folder_sizes
from evenkeel.plans.materialize import materialize
from evenkeel.sales.rollup import WALK_IN_CUSTOMER
from evenkeel.skew.inspection import summarize_fact_table, preview, save_top_keys
from evenkeel.sources import storage
from evenkeel.sources.listing import list_files_recursively
from evenkeel.sources.schemas import (
    STORAGE_FILES_SCHEMA,
    TRANSACTIONS_SCHEMA,
    conform_to_schema,
    describe_schema,
)
from evenkeel.sources.sinks import export_csv
from evenkeel.sources.tables import read_validated_table


@command(LAKE_OPTION)
def inspect_customers(spark: SparkSession, options: Namespace) -> None:
    """Show the schema and five rows of the raw customers."""
    _show_table_summary(spark.read.parquet(options.lake.raw.customers), preview_rows=5)


@command(
    LAKE_OPTION,
    option("--hot-key", "the customer whose share to show", default=WALK_IN_CUSTOMER),
)
def inspect_transactions(spark: SparkSession, options: Namespace) -> None:
    """Show the schema, ten rows, the skew and the day folders of the raw transactions."""
    path = options.lake.raw.transactions
    transactions = spark.read.parquet(path)
    _show_table_summary(transactions, preview_rows=10)
    summary = materialize(
        summarize_fact_table(
            conform_to_schema(transactions, TRANSACTIONS_SCHEMA, path), options.hot_key
        )
    )
    key_counts = (
        summary.filter("section != 'day'")
        .drop("day")
        .orderBy(desc("row_count"), "section", "customer_id")
    )
    show_all("Rows in all and of the heaviest customers", key_counts)
    rows_per_day = (
        summary.filter("section = 'day'")
        .select("day", "row_count", "pct")
        .orderBy("day")
    )
    show_all("Rows per day folder", rows_per_day)
    files_per_day = (
        day_folder_sizes(list_files_recursively(spark, path))
        .select("day", "files")
        .orderBy("day")
    )
    show_all("Parquet files per day folder", files_per_day)


@command(
    LAKE_OPTION,
    option("--key", "the join key", default="customer_id"),
    option("--limit", "keys to list", default=10),
)
def top_keys(spark: SparkSession, options: Namespace) -> None:
    """Save the most frequent keys of the raw transactions as diagnostics."""
    transactions = read_validated_table(
        spark, options.lake.raw.transactions, TRANSACTIONS_SCHEMA
    )
    top_keys_df = save_top_keys(
        transactions, options.key, options.lake.diagnostics, options.limit
    )
    show(f"Saved in {options.lake.diagnostics}", top_keys_df, options.limit)


@command(
    option("path", "folder tree to examine"),
    option(
        "--listing",
        "the path is a Parquet table of path, size_bytes and modified_ts",
        action="store_true",
    ),
    option(
        "--output",
        "write both tables as CSV below this folder and print only their totals",
    ),
)
def small_files(spark: SparkSession, options: Namespace) -> None:
    """Show file counts and sizes per day partition, and flag partitions with small files."""
    files = (
        read_validated_table(spark, options.path, STORAGE_FILES_SCHEMA)
        if options.listing
        else list_files_recursively(spark, options.path)
    )
    partition_stats = materialize(day_folder_sizes(files)).orderBy("dataset", "day")
    reports = {
        "day_folders": (
            "Day folders",
            partition_stats.select("dataset", "day", "files", "total_text", "avg_text"),
        ),
        "tiny_folders": (
            "Folders whose files average below 8 MB",
            partition_stats.filter("tiny").select("dataset", "day"),
        ),
    }
    for name, (title, df) in reports.items():
        if options.output:
            export_csv(df, storage.join(options.output, name))
            print(f"{title}: {df.count():,}, in {storage.join(options.output, name)}")
        else:
            show_all(title, df)


def _show_table_summary(df: DataFrame, preview_rows: int) -> None:
    print("Columns", *describe_schema(df), sep="\n  ")
    show("Preview", preview(df, preview_rows), preview_rows)


COMMANDS = (inspect_customers, inspect_transactions, top_keys, small_files)
