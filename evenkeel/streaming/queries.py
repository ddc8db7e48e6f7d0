"""Entry points that run each streaming job over all available files in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.lake import Lake
from evenkeel.reliability.goals import FRESHNESS_SLO_MINUTES
from evenkeel.sales.jobs import read_rollup
from evenkeel.sources.data_folder import load, table_path
from evenkeel.sources.schemas import TABLE_SCHEMAS, TRANSACTIONS_SCHEMA
from evenkeel.sources.tables import read_trusted_table
from evenkeel.streaming import boards, transactions
from evenkeel.streaming.runner import read_parquet_stream, paced_files


def stream_daily_sales(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """The daily sales rollup as the stream of transactions publishes it."""
    lake = lake or Lake.scratch(spark)
    path = lake.path("silver/transactions_streamed")
    stream_df = _read_table_stream(spark, data_dir, "raw_transactions")
    customers_df = load(spark, data_dir, "raw_customers")
    transactions.start_daily_sales(stream_df, customers_df, path).awaitTermination()
    return read_rollup(spark, path)


def stream_dedup_landing(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """The transactions landed exactly once each, although files are replayed within and across days."""
    lake = lake or Lake.scratch(spark)
    path = lake.path("bronze/transactions_unique")
    with paced_files(
        spark, table_path(data_dir, "raw_transactions"), TRANSACTIONS_SCHEMA
    ) as stream_df:
        query = transactions.start_unique_landing(stream_df, path)
    query.awaitTermination()
    return read_trusted_table(spark, path, TRANSACTIONS_SCHEMA)


def stream_hot_key_alerts(
    spark: SparkSession,
    data_dir: str,
    min_rows: int = 5,
    min_pct: float = 5.0,
    lake: Lake | None = None,
) -> DataFrame:
    """Return the active alerts for customers that are hot keys within a six-hour window."""
    lake = lake or Lake.scratch(spark)
    path = lake.path("ops/hot_key_alerts")
    with paced_files(
        spark, table_path(data_dir, "raw_transactions"), TRANSACTIONS_SCHEMA
    ) as stream_df:
        query = transactions.start_hot_key_alerts(
            stream_df, path, min_rows=min_rows, min_pct=min_pct
        )
    query.awaitTermination()
    return transactions.get_alert_table(spark, path).read()


def stream_model_health(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return per-model health metrics built from the stream of completed runs."""
    lake = lake or Lake.scratch(spark)
    path = lake.path("ops/model_health")
    boards.start_model_health(
        _read_table_stream(spark, data_dir, "job_runs"), path
    ).awaitTermination()
    return boards.read_model_health(spark, path)


def stream_dataset_freshness(
    spark: SparkSession,
    data_dir: str,
    goal_minutes: float = FRESHNESS_SLO_MINUTES,
    lake: Lake | None = None,
) -> DataFrame:
    """Return each dataset's last write, last read and freshness, built from the stream of lineage events."""
    lake = lake or Lake.scratch(spark)
    path = lake.path("ops/dataset_freshness")
    boards.start_dataset_freshness(
        _read_table_stream(spark, data_dir, "model_lineage"), path
    ).awaitTermination()
    return boards.read_dataset_freshness(spark, path, goal_minutes)


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )
