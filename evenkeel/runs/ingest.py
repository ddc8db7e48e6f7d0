"""Ingest raw run-log lines (`log_file`, `line_no`, `line_text`) into the typed run history.

Teams append to these files without quoting or locking, so lines are split on every comma and any line
that does not match a layout exactly is rejected. Malformed lines never fail the job.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    max_by,
    size,
    split,
    struct,
    upper,
    when,
)

from evenkeel.functions.arrays import pushdown_barrier
from evenkeel.functions.numbers import parse_number
from evenkeel.functions.runs import HOURLY_RATE_EUR, estimated_cost
from evenkeel.functions.times import parse_timestamp_ntz, parse_offset_timestamp
from evenkeel.plans.materialize import materialize
from evenkeel.plans.sizing import broadcast_if_small
from evenkeel.sources.schemas import RUN_LOG_LINES_SCHEMA, RUNS, TEXT, build_schema
from evenkeel.sources.sinks import publish
from evenkeel.sources.snapshots import SnapshotTable

HISTORY_SCHEMA = build_schema(
    **{"run_id": TEXT, **{field.name: field.dataType for field in RUNS}, "origin": TEXT}
)


def validate_log_lines(lines: DataFrame) -> DataFrame:
    """Return each line with its `outcome` and, for `loaded` lines, the parsed run columns.

    Headers and empty lines are `skipped`; any other line that does not match the current layout is `rejected`.
    """
    text = col("line_text")
    outcome = (
        when(col("run").isNotNull(), "loaded")
        .when(text.isNull() | (text == "") | text.startswith("model_name,"), "skipped")
        .otherwise("rejected")
    )
    return _with_parsed_run(lines, _parse_current_layout()).select(
        *lines.columns,
        outcome.alias("outcome"),
        *[f"run.{name}" for name in RUNS.names],
    )


def ingest_log_lines(
    lines: DataFrame, runs_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid runs to a typed table, quarantine rejected lines unchanged, and return each line's outcome."""
    outcome = col("outcome")
    validated = materialize(
        validate_log_lines(lines).withColumn(
            "line_text", when(outcome == "rejected", col("line_text"))
        )
    )
    publish(validated.filter(outcome == "loaded").select(*RUNS.names), runs_path)
    publish(
        validated.filter(outcome == "rejected").select(*RUN_LOG_LINES_SCHEMA.names),
        quarantine_path,
    )
    return validated.drop("line_text")


def unify_layouts(lines: DataFrame, hourly_rate: float = HOURLY_RATE_EUR) -> DataFrame:
    """Parse valid lines in the `current` and `old` layouts into one table, estimating the cost for old lines."""
    parsed = _with_parsed_run(
        lines, coalesce(_parse_current_layout(), _parse_old_layout(hourly_rate))
    )
    return parsed.dropna(subset="run").select("log_file", "line_no", "run.*")


def upsert_runs(history: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert logged runs into the history by `run_id`, replacing entire rows and tagging each with its `origin`.

    Runs are deduplicated by keeping the last line of the last file. The history is not shuffled as long as
    the incoming ids are small enough to broadcast, as they are for a daily batch.
    """
    latest_runs = materialize(
        _with_parsed_run(lines, _parse_current_layout())
        .dropna(subset="run")
        .groupBy("run.run_id")
        .agg(max_by("run", struct("log_file", "line_no")).alias("run"))
        .select("run.*")
    )
    incoming_ids = broadcast_if_small(latest_runs.select("run_id"))
    unchanged = history.join(incoming_ids, "run_id", "anti").withColumn(
        "origin", lit("kept")
    )
    replaced = history.join(incoming_ids, "run_id", "semi").select(
        "run_id", lit("replaced").alias("origin")
    )
    upserts = latest_runs.join(replaced, "run_id", "left").fillna("inserted", "origin")
    return unchanged.select(*HISTORY_SCHEMA.names).union(
        upserts.select(*HISTORY_SCHEMA.names)
    )


def merge_into_history(
    lines: DataFrame, path: str, initial: DataFrame | None = None
) -> DataFrame:
    """Upsert `lines` into the history at `path`, seeded from `initial` if new, and return the committed snapshot.

    The previous snapshot stays readable until the new one is complete.
    """
    table = SnapshotTable(lines.sparkSession, path, HISTORY_SCHEMA)
    history = (
        initial if initial is not None and table.latest() is None else table.read()
    )
    table.commit(upsert_runs(history, lines))
    return table.read()


def _with_parsed_run(lines: DataFrame, parse_expr: Column) -> DataFrame:
    """Add a `run` struct parsed from `fields` by `parse_expr`; null if a required field is missing or invalid."""
    with_fields = lines.withColumn("fields", split("line_text", ",", len(RUNS) + 1))
    run = col("run")
    has_required_fields = reduce(
        and_,
        [
            run[name].isNotNull()
            for name in RUNS.names
            if name not in ("run_id", "cost_eur")
        ],
    )
    candidates = with_fields.select(
        *lines.columns, pushdown_barrier(parse_expr).alias("run")
    )
    return candidates.withColumn("run", when(has_required_fields, run))


def _parse_current_layout() -> Column:
    model_name, run_id, start, end, seconds, status, cost = map(_get_field, range(7))
    run = struct(
        lit("current").alias("layout"),
        model_name.alias("model_name"),
        run_id.alias("run_id"),
        parse_offset_timestamp(start).alias("start_ts"),
        parse_offset_timestamp(end).alias("end_ts"),
        parse_number(seconds).alias("duration_seconds"),
        status.alias("status"),
        parse_number(cost).alias("cost_eur"),
    )
    is_cost_valid = cost.isNull() | parse_number(cost).isNotNull()
    return when((size("fields") == 7) & run_id.isNotNull() & is_cost_valid, run)


def _parse_old_layout(hourly_rate: float) -> Column:
    model_name, start, end, seconds, status = map(_get_field, range(5))
    run = struct(
        lit("old").alias("layout"),
        model_name.alias("model_name"),
        lit(None).cast("string").alias("run_id"),
        parse_timestamp_ntz(start).alias("start_ts"),
        parse_timestamp_ntz(end).alias("end_ts"),
        parse_number(seconds).alias("duration_seconds"),
        upper(status).alias("status"),
        estimated_cost(parse_number(seconds), hourly_rate).alias("cost_eur"),
    )
    return when(size("fields") == 5, run)


def _get_field(index: int) -> Column:
    """Return the field at `index`, or null if it is missing or empty."""
    text = get("fields", index)
    return when(text != "", text)
