"""Data freshness: latency from an upstream load to the outputs of the models that read it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit, zeroifnull

from evenkeel.functions.times import descending_time_key, minutes_between
from evenkeel.lineage.datasets import filter_valid_events, is_written, path_usage
from evenkeel.operators.joins import lookup_join
from evenkeel.operators.ordered import Frame, OrderedGroups, running_count, running_max
from evenkeel.operators.temporal import asof_join
from evenkeel.plans.materialize import materialize

_USAGE_KEYS = ["model_name", "path"]


def load_delivery_slo(
    lineage: DataFrame, slo_minutes: float = 60.0, target_pct: float = 99.0
) -> DataFrame:
    """Count on-time, late and undelivered loads for each read-only input of each model that writes output.

    A load is a distinct write timestamp for a path; loads less than `slo_minutes` before the end of the log are
    excluded. A model consumes a load on its next read of the path and delivers it on its next write after that.

    Loads are numbered sequentially so that each read consumes a range of sequence numbers. This avoids
    exploding a frequently written path with many readers into one row per (load, reader) pair.
    """
    events = filter_valid_events(lineage)
    usage = path_usage(lineage)
    logged_ts = col("logged_ts")
    slo_interval = expr("INTERVAL 1 MINUTE") * slo_minutes
    reads, writes = (
        events.filter(col("action") == action) for action in ("read", "write")
    )
    due_loads = writes.filter(
        logged_ts + slo_interval <= events.agg(F.max(logged_ts)).scalar()
    ).select("path", logged_ts.alias("load_ts"))
    loads = materialize(
        OrderedGroups(due_loads.distinct(), ["path"], ["load_ts"]).scan(
            number=running_count()
        )
    )

    deliveries = _join_next_write(
        _match_reads_to_loads(reads, loads), writes
    ).withColumn("deadline", col("write_ts") - slo_interval)
    overdue_candidates = loads.withColumnsRenamed(
        {"load_ts": "overdue_ts", "number": "last_overdue"}
    )
    consumed_count = col("last") - col("first") + 1
    on_time_count = least(
        consumed_count, greatest(col("last") - zeroifnull("last_overdue"), lit(0))
    )
    delivery_stats = (
        asof_join(
            deliveries,
            overdue_candidates,
            "path",
            "deadline",
            "overdue_ts",
            strict=True,
        )
        .groupBy(*_USAGE_KEYS)
        .agg(
            F.sum(on_time_count).alias("on_time"),
            F.sum(consumed_count - on_time_count).alias("late"),
            F.max(minutes_between(col("load_ts"), col("write_ts"))).alias(
                "worst_minutes"
            ),
        )
    )

    writers = usage.filter(is_written()).select("model_name").distinct()
    inputs = lookup_join(
        usage.filter(~is_written()).select(*_USAGE_KEYS), writers, "model_name", "inner"
    )
    return (
        lookup_join(
            inputs,
            loads.groupBy("path").agg(count("*").alias("loads")),
            "path",
            "inner",
        )
        .join(delivery_stats, _USAGE_KEYS, "left")
        .fillna(0, ["on_time", "late"])
        .select(
            *_USAGE_KEYS,
            "loads",
            "on_time",
            "late",
            (col("loads") - col("on_time") - col("late")).alias("undelivered"),
            "worst_minutes",
            (col("on_time") * 100 >= col("loads") * target_pct).alias("meets_slo"),
        )
    )


def _match_reads_to_loads(reads: DataFrame, loads: DataFrame) -> DataFrame:
    """Return reads that consumed new loads, with the load range (`first` to `last`) and its earliest `load_ts`."""
    earliest_reads = materialize(
        asof_join(
            reads.select(*_USAGE_KEYS, "logged_ts"),
            loads,
            "path",
            "logged_ts",
            "load_ts",
        )
        .dropna(subset="number")
        .groupBy(*_USAGE_KEYS, col("number").alias("last"))
        .agg(F.min("logged_ts").alias("read_ts"))
    )
    load_ranges = OrderedGroups(earliest_reads, _USAGE_KEYS, ["last"]).scan(
        first=running_max(col("last") + 1, Frame.BEFORE)
    )
    return lookup_join(
        load_ranges.fillna(1, ["first"]),
        loads.withColumnRenamed("number", "first"),
        ["path", "first"],
    )


def _join_next_write(matched_reads: DataFrame, writes: DataFrame) -> DataFrame:
    """Join each read to its model's next write (`write_ts`), dropping reads that have none.

    This is a forward as-of join, implemented as a backward as-of join on a descending time key.
    """
    keyed_reads = materialize(
        matched_reads.withColumn("reversed", descending_time_key(col("read_ts")))
    )
    logged_ts = col("logged_ts")
    keyed_writes = writes.select(
        "model_name",
        descending_time_key(logged_ts).alias("since"),
        logged_ts.alias("write_ts"),
    ).distinct()
    joined = asof_join(keyed_reads, keyed_writes, "model_name", "reversed", "since")
    return materialize(joined.dropna(subset="write_ts").drop("reversed", "since"))
