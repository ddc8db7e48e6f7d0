"""Dataset-level lineage. Only events with a model name and an action of exactly `read` or `write` are used."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from evenkeel.catalog.registry import declared_paths
from evenkeel.functions.times import descending_time_key, minutes_between
from evenkeel.operators.graphs import shortest_path_lengths
from evenkeel.operators.joins import fanout_join, lookup_join
from evenkeel.operators.ordered import OrderedGroups, running_count, running_max
from evenkeel.operators.temporal import asof_join
from evenkeel.plans.materialize import materialize


def filter_valid_events(lineage: DataFrame) -> DataFrame:
    """Return the read and write events that have a non-null model name."""
    return lineage.filter(
        col("action").isin("read", "write") & col("model_name").isNotNull()
    )


def path_usage(lineage: DataFrame) -> DataFrame:
    """Return `last_read_ts` and `last_write_ts` per model and path, null if that action never occurred.

    The log repeats the same accesses on every run, so the result is much smaller. It is materialized for reuse.
    """

    def latest_ts(action: str) -> Column:
        return F.max(when(col("action") == action, col("logged_ts"))).alias(
            f"last_{action}_ts"
        )

    return materialize(
        filter_valid_events(lineage)
        .groupBy("model_name", "path")
        .agg(latest_ts("read"), latest_ts("write"))
    )


def is_read() -> Column:
    """Return a predicate for `path_usage` rows whose model has read the path."""
    return col("last_read_ts").isNotNull()


def is_written() -> Column:
    """Return a predicate for `path_usage` rows whose model has written the path."""
    return col("last_write_ts").isNotNull()


def dataset_edges(lineage: DataFrame) -> DataFrame:
    """Return an edge from each path a model has read to each path it has written."""
    usage = path_usage(lineage)
    sources = usage.filter(is_read()).select(
        "model_name", col("path").alias("source_path"), "last_read_ts"
    )
    targets = usage.filter(is_written()).select(
        "model_name", col("path").alias("target_path"), "last_write_ts"
    )
    return fanout_join(sources, targets, "model_name").select(
        "model_name", "source_path", "target_path", "last_read_ts", "last_write_ts"
    )


def affected_datasets(lineage: DataFrame) -> DataFrame:
    """Pair each dataset with every other dataset downstream of it, with the shortest path length in `hops`."""
    edges = dataset_edges(lineage).select(
        col("source_path").alias("src"), col("target_path").alias("dst")
    )
    return shortest_path_lengths(edges).toDF("source_path", "affected_path", "hops")


def reconcile_declared_paths(lineage: DataFrame, registry: DataFrame) -> DataFrame:
    """Classify each path access as `confirmed`, `declared_only` (stale entry) or `observed_only` (undeclared)."""
    join_keys = ["model_name", "action", "path"]
    observed = (
        filter_valid_events(lineage)
        .groupBy(*join_keys)
        .agg(F.max("logged_ts").alias("last_seen_ts"))
    )
    declared = declared_paths(registry).withColumn("declared", lit(True))
    verdict = (
        when(col("last_seen_ts").isNull(), "declared_only")
        .when(col("declared").isNull(), "observed_only")
        .otherwise("confirmed")
    )
    return observed.join(declared, join_keys, "full").select(
        *join_keys, verdict.alias("verdict"), "last_seen_ts"
    )


def trace_read_provenance(lineage: DataFrame) -> DataFrame:
    """Match each read to the latest write of its path at or before it, and compute the data's age at read time.

    Ties between simultaneous writes are broken by model name and then version, ascending with nulls last.
    """
    events = filter_valid_events(lineage)
    reads = events.filter(col("action") == "read").select(
        "model_name", "path", col("logged_ts").alias("read_ts")
    )
    writer = F.min(
        struct("model_name", col("version").isNull().alias("unversioned"), "version")
    )
    writes = (
        events.filter(col("action") == "write")
        .groupBy("path", col("logged_ts").alias("write_ts"))
        .agg(
            writer["model_name"].alias("writer_model"),
            writer["version"].alias("writer_version"),
        )
    )
    provenance = asof_join(
        reads.distinct(), writes, "path", at="read_ts", since="write_ts"
    )
    return provenance.withColumn(
        "age_minutes", minutes_between(col("write_ts"), col("read_ts"))
    )


def find_stale_outputs(lineage: DataFrame) -> DataFrame:
    """Find outputs that are older than the latest write to one of their model's inputs, and compute the lag.

    Each model's inputs and outputs are unioned and scanned in descending time order to avoid a pairwise join.
    """
    usage = path_usage(lineage)
    writes = usage.filter(is_written())
    latest_writes = materialize(
        writes.groupBy("path").agg(F.max("last_write_ts").alias("moment"))
    )
    inputs = lookup_join(
        usage.filter(~is_written()).select("model_name", "path"),
        latest_writes,
        "path",
        "inner",
    )
    outputs = writes.select("model_name", "path", col("last_write_ts").alias("moment"))
    is_input = col("is_input")
    write_ts = col("moment")
    timeline = (
        outputs.withColumn("is_input", lit(False))
        .unionByName(inputs.withColumn("is_input", lit(True)))
        .withColumn("age", descending_time_key(write_ts))
    )
    return (
        OrderedGroups(timeline, ["model_name"], ["age", "is_input", "path"])
        .scan(
            newer_inputs=running_count(is_input),
            newest_input_ts=running_max(when(is_input, write_ts)),
        )
        .filter(~is_input & (col("newer_inputs") > 0))
        .select(
            "model_name",
            "path",
            write_ts.alias("built_ts"),
            "newer_inputs",
            "newest_input_ts",
            minutes_between(write_ts, col("newest_input_ts")).alias("behind_minutes"),
        )
    )
