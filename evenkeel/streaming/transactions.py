"""Jobs on the stream of transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    lit,
    min_by,
    nanvl,
)
from pyspark.sql.streaming import StreamingQuery

from evenkeel.functions.buckets import STANDARD_BUCKETS, BucketRule
from evenkeel.functions.numbers import percent
from evenkeel.functions.times import floor_to_hours
from evenkeel.operators.joins import lookup_join
from evenkeel.plans.materialize import materialize, scratch_scope
from evenkeel.sales.rollup import aggregate_totals, sales_totals, choose_join_strategy
from evenkeel.sources import storage
from evenkeel.sources.schemas import (
    DAILY_SALES_SCHEMA,
    DOUBLE,
    LONG,
    TIME,
    build_schema,
)
from evenkeel.sources.sinks import append_batch_once
from evenkeel.sources.snapshots import JournaledTable, SnapshotTable
from evenkeel.streaming.runner import get_checkpoint_path, start, start_snapshot_merge

ALERT_SCHEMA = build_schema(
    window_start=TIME, customer_id=LONG, row_count=LONG, window_rows=LONG, pct=DOUBLE
)


def start_daily_sales(
    transactions: DataFrame,
    customers: DataFrame,
    path: str,
    every: str | None = None,
    rule: BucketRule = STANDARD_BUCKETS,
) -> StreamingQuery:
    """Incrementally update the date-partitioned rollup at `path` to match the batch rollup of all input so far.

    Each micro-batch is aggregated with the batch job's skew-safe plan and merged into the affected partitions.
    The table is the only state, so rows may arrive arbitrarily late.
    """
    spark = transactions.sparkSession
    table = JournaledTable(spark, path, DAILY_SALES_SCHEMA, "event_date")
    strategy = choose_join_strategy(customers)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.recover()
        if table.journal.has_version(batch_id):
            return
        with scratch_scope(spark):
            totals_df = materialize(
                sales_totals(
                    batch_df, customers, rule=rule, strategy=strategy, measured=True
                )
            )
            table.replace_dates(
                aggregate_totals(table.read_dates_of(totals_df).unionByName(totals_df)),
                version=batch_id,
            )

    return start(
        transactions.writeStream.foreachBatch(process_batch),
        spark,
        get_checkpoint_path(table.journal),
        every,
    )


def start_unique_landing(
    transactions: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate transactions and append them to the day-partitioned table at `path`.

    Rows that match on every column except `day` are duplicates, however far apart they arrive, so one state key
    per transaction is kept indefinitely. Each batch appends one file per small partition, exactly once.
    """
    spark = transactions.sparkSession
    # State keys are compared bitwise, so normalize NaNs and signed zeros.
    normalized_amount = nanvl(col("amount") + 0.0, lit(float("nan")))
    # Unlike `dropDuplicates`, an aggregation deduplicates map-side before the shuffle. `current_timestamp` is fixed
    # per batch, even on replay, so a transaction is new if all its rows have the same batch timestamp.
    timestamped_df = transactions.withColumn("seen", current_timestamp())
    deduped_df = timestamped_df.groupBy(
        "id", "customer_id", normalized_amount.alias("comparable"), "event_ts"
    ).agg(
        min_by("amount", "day").alias("amount"),
        F.min("day").alias("day"),
        (F.min("seen") == F.max("seen")).alias("is_new"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Even a replayed batch must be evaluated so that its state is committed to the state store.
            new_df = materialize(
                batch_df.filter("is_new").select(*transactions.columns)
            )
            append_batch_once(new_df, path, "day", batch_id)

    writer = deduped_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(writer, spark, storage.join(path, "_checkpoint"), every)


def get_alert_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table of active alerts that `start_hot_key_alerts` maintains at `path`."""
    return SnapshotTable(spark, path, ALERT_SCHEMA)


def start_hot_key_alerts(
    transactions: DataFrame,
    path: str,
    every: str | None = None,
    *,
    window_hours: int = 6,
    min_rows: int = 5,
    min_pct: float = 5.0,
) -> StreamingQuery:
    """Maintain alerts for customers with at least `min_rows` rows and `min_pct` percent of a time window's rows.

    The stream counts rows per window and customer, tracks window totals under a null customer ID, and emits
    the counts that changed. Totals only grow, so only a changed count can trigger a new alert. Active alerts are
    re-evaluated against the new totals and removed if they fall below the threshold.
    """
    customer_id = col("customer_id")
    row_count = col("row_count")
    window_rows = col("window_rows")
    counts_df = (
        transactions.filter(col("event_ts").isNotNull())
        .select(
            floor_to_hours(col("event_ts"), window_hours).alias("window_start"),
            explode(array_distinct(array(customer_id, lit(None)))).alias("customer_id"),
        )
        .groupBy("window_start", "customer_id")
        .agg(count("*").alias("row_count"))
    )

    def update_alerts(alerts_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        totals_df = updates_df.filter(customer_id.isNull()).select(
            "window_start", row_count.alias("new_total")
        )
        candidates_df = alerts_df.unionByName(
            updates_df.filter(customer_id.isNotNull()), allowMissingColumns=True
        )
        return (
            lookup_join(
                candidates_df.filter(row_count >= min_rows), totals_df, "window_start"
            )
            .withColumn("window_rows", coalesce("new_total", window_rows))
            .filter(row_count * 100 >= window_rows * min_pct)
            .groupBy("window_start", "customer_id", "window_rows")
            .agg(F.max(row_count).alias("row_count"))
            .withColumn("pct", percent(row_count, window_rows))
        )

    return start_snapshot_merge(
        counts_df,
        get_alert_table(transactions.sparkSession, path),
        update_alerts,
        every,
    )
