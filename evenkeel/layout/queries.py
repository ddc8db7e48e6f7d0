"""Entry points for running storage audits and table rewrites on a data folder."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from evenkeel.functions.times import floor_to_hours
from evenkeel.lake import Lake
from evenkeel.layout import advice, audits, clustering, compaction, partitioning
from evenkeel.plans.settings import TARGET_FILE_BYTES
from evenkeel.sales.rollup import WALK_IN_CUSTOMER, with_date_and_bucket, event_date
from evenkeel.sources import sinks
from evenkeel.sources.data_folder import load, table_path
from evenkeel.sources.listing import list_table_files
from evenkeel.sources.schemas import TRANSACTIONS_SCHEMA
from evenkeel.sources.tables import read_trusted_table


def small_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Parquet file count, total size and average size per day partition, flagging averages below 8 MB."""
    return audits.day_folder_sizes(load(spark, data_dir, "storage_files"))


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend whether to merge, split or keep the files in each Parquet folder."""
    return audits.recommend_folder_actions(load(spark, data_dir, "storage_files"))


def compaction_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score datasets by the number of files compaction would remove, weighted by read count."""
    return audits.estimate_compaction_savings(
        load(spark, data_dir, "storage_files"), load(spark, data_dir, "model_lineage")
    )


def compaction_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack each folder's tiny Parquet files into groups that each compact to one file of about 128 MB."""
    return audits.plan_compaction_groups(load(spark, data_dir, "storage_files"))


def file_size_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dataset's file sizes with the recommended range for their format."""
    return audits.file_size_distribution(load(spark, data_dir, "storage_files"))


def partition_cardinality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cardinality of each dataset's partition columns, flagging over-partitioning."""
    return audits.partition_cardinality(load(spark, data_dir, "storage_files"))


def partition_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fact table's candidate partition keys by partition count and skew."""
    transactions = with_date_and_bucket(load(spark, data_dir, "raw_transactions"))
    return partitioning.compare_partition_keys(
        transactions.withColumn("event_hour", floor_to_hours(col("event_ts"))),
        ["day", "event_date", "event_hour", "customer_id", "bucket"],
    )


def hourly_load_profile(
    spark: SparkSession, data_dir: str, hot_key: int = WALK_IN_CUSTOMER
) -> DataFrame:
    """Report the row count and the hot key's share for each hourly partition."""
    return partitioning.hourly_row_counts(
        load(spark, data_dir, "raw_transactions"), hot_key
    )


def tuning_playbook_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's broadcast candidates, datasets with small-file problems and unpartitioned outputs."""
    return advice.recommend_model_optimizations(
        load(spark, data_dir, "model_lineage"), load(spark, data_dir, "storage_files")
    )


def compact_day_partitions(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Store the transactions in several small files per day, compact them, and describe both copies."""
    lake = Lake.scratch(spark)
    fragmented_path = lake.raw.transactions
    compacted_path = lake.path("bronze/transactions_compacted")
    # Simulate an untuned writer, which produces one file per input split in every day partition.
    (total_bytes,) = (
        list_table_files(spark, table_path(data_dir, "raw_transactions"))
        .agg(F.sum("size_bytes"))
        .first()
    )
    files_per_day = min(max(math.ceil((total_bytes or 0) / TARGET_FILE_BYTES), 4), 120)
    sinks.write_fragmented_partitions(
        load(spark, data_dir, "raw_transactions"), fragmented_path, "day", files_per_day
    )

    file_counts = compaction.compact(
        spark,
        fragmented_path,
        compacted_path,
        target_bytes=target_bytes,
        schema=TRANSACTIONS_SCHEMA,
    )
    grouped_by_day = read_trusted_table(
        spark, compacted_path, TRANSACTIONS_SCHEMA
    ).groupBy("day")
    return grouped_by_day.agg(
        count("*").alias("row_count"), F.sum("amount").alias("amount_sum")
    ).join(file_counts, "day")


def clustered_rewrite(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Cluster the fact table by customer and event date, and compare file skipping with partitioning by day.

    Spark cannot skip files for a filter on the timestamp itself, so both layouts store `event_date` to filter on.
    Both use the same number of files, so any difference comes from row ordering alone.
    """
    lake = lake or Lake.scratch(spark)
    partitioned_path = lake.path("bronze/transactions_by_day")
    clustered_path = lake.path("bronze/transactions_clustered")
    cluster_columns = ["customer_id", "event_date"]
    transactions = load(spark, data_dir, "raw_transactions").withColumn(
        "event_date", event_date()
    )
    sinks.publish_by_date(transactions, partitioned_path, "day")
    num_files = max(1, list_table_files(spark, partitioned_path).count())
    layouts = {
        "by_day": read_trusted_table(spark, partitioned_path, transactions.schema),
        "clustered": sinks.overwrite_and_read(
            clustering.cluster(transactions, cluster_columns, num_files), clustered_path
        ),
    }
    return clustering.estimate_file_skipping(layouts, cluster_columns)
