"""Live platform dashboards, built from streams of completed runs and lineage events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, min_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from evenkeel.functions.runs import failed, succeeded
from evenkeel.functions.times import descending_time_key, minutes_between
from evenkeel.operators.joins import lookup_join
from evenkeel.plans.materialize import materialize
from evenkeel.reliability.goals import FRESHNESS_SLO_MINUTES
from evenkeel.sources.schemas import LONG, TEXT, TIME, build_schema
from evenkeel.sources.snapshots import SnapshotTable
from evenkeel.streaming.runner import start_snapshot_merge

_RUN_SCHEMA = build_schema(end_ts=TIME, run_id=TEXT, status=TEXT)

# One row of totals per model, plus one row with only `open_failure` set for each failure since its last success.
_MODEL_STATE_SCHEMA = build_schema(
    model_name=TEXT,
    runs=LONG,
    failures=LONG,
    last_run=_RUN_SCHEMA,
    last_success=_RUN_SCHEMA,
    open_failure=_RUN_SCHEMA,
)
_DATASET_STATE_SCHEMA = build_schema(
    path=TEXT, last_write_ts=TIME, last_writer=TEXT, last_read_ts=TIME
)


def start_model_health(
    runs: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains per-model health at `path`. Query it with `read_model_health`.

    A late-arriving success can fall anywhere within a failure streak, so all failures since the last known
    success are retained. They are stored as rows rather than an array because a streak is unbounded.
    """

    def upsert(state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        run = struct(*_RUN_SCHEMA.names)
        updates_df = batch_df.select(
            "model_name",
            lit(1).alias("runs"),
            failed().cast("int").alias("failures"),
            run.alias("last_run"),
            when(succeeded(), run).alias("last_success"),
            when(failed(), run).alias("open_failure"),
        )
        combined_df = state_df.unionByName(updates_df)
        totals_df = materialize(
            combined_df.groupBy("model_name").agg(
                *[F.sum(name).alias(name) for name in ("runs", "failures")],
                *[F.max(name).alias(name) for name in ("last_run", "last_success")],
            )
        )
        failure = col("open_failure")
        last_success = col("last_success")
        failures_df = combined_df.filter(failure.isNotNull()).select(
            "model_name", failure
        )
        open_failures_df = (
            lookup_join(
                failures_df, totals_df.select("model_name", last_success), "model_name"
            )
            .filter(last_success.isNull() | (failure > last_success))
            .drop("last_success")
        )
        return totals_df.unionByName(open_failures_df, allowMissingColumns=True)

    runs_df = runs.select("model_name", *_RUN_SCHEMA.names)
    return start_snapshot_merge(
        runs_df,
        SnapshotTable(runs.sparkSession, path, _MODEL_STATE_SCHEMA),
        upsert,
        every,
    )


def read_model_health(spark: SparkSession, path: str) -> DataFrame:
    """Return each model's run and failure counts, last run, last success and current failure streak."""
    state_df = SnapshotTable(spark, path, _MODEL_STATE_SCHEMA).read()
    return state_df.groupBy("model_name").agg(
        F.sum("runs").alias("runs"),
        F.sum("failures").alias("failures"),
        F.max("last_run.status").alias("last_status"),
        F.max("last_run.end_ts").alias("last_end_ts"),
        F.max("last_success.end_ts").alias("last_success_ts"),
        count("open_failure").alias("failure_streak"),
    )


def start_dataset_freshness(
    lineage: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Start tracking each dataset's last write and last read at `path`. Query them with `read_dataset_freshness`."""
    action = col("action")
    logged_ts = col("logged_ts")
    events_df = lineage.filter(action.isin("read", "write")).select(
        "path",
        when(action == "write", logged_ts).alias("last_write_ts"),
        col("model_name").alias("last_writer"),
        when(action == "read", logged_ts).alias("last_read_ts"),
    )

    def upsert(state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        write_ts = col("last_write_ts")
        writer = col("last_writer")
        sort_key = when(
            write_ts.isNotNull(),
            struct(descending_time_key(write_ts), writer.isNull(), writer),
        )
        return (
            state_df.unionByName(batch_df)
            .groupBy("path")
            .agg(
                F.max(write_ts).alias("last_write_ts"),
                min_by(writer, sort_key).alias("last_writer"),
                F.max("last_read_ts").alias("last_read_ts"),
            )
        )

    return start_snapshot_merge(
        events_df,
        SnapshotTable(lineage.sparkSession, path, _DATASET_STATE_SCHEMA),
        upsert,
        every,
    )


def read_dataset_freshness(
    spark: SparkSession, path: str, goal_minutes: float = FRESHNESS_SLO_MINUTES
) -> DataFrame:
    """Return the age and freshness of every written dataset, relative to the latest event time in the stream."""
    state_df = SnapshotTable(spark, path, _DATASET_STATE_SCHEMA).read()
    latest_event_ts = state_df.agg(
        F.max(greatest("last_write_ts", "last_read_ts"))
    ).scalar()
    return (
        state_df.filter(col("last_write_ts").isNotNull())
        .withColumn(
            "age_minutes", minutes_between(col("last_write_ts"), latest_event_ts)
        )
        .withColumn("fresh", col("age_minutes") <= goal_minutes)
    )
