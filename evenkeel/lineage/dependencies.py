"""Model dependency graph. A model depends on another if it has ever read a path that the other has ever written."""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    struct,
    substr,
    when,
    xxhash64,
)

from evenkeel.functions.blocks import blocks_containing, blocks_covering_range
from evenkeel.lineage.datasets import is_read, is_written, path_usage
from evenkeel.operators.joins import fanout_join, lookup_join
from evenkeel.operators.ordered import Frame, OrderedGroups, running_count
from evenkeel.operators.profiling import union_all
from evenkeel.plans.materialize import materialize, materialize_and_count
from evenkeel.plans.settings import get_slice_rows

# Node IDs are prefixed with their type. Models sort first, so a component's minimum node is always a model.
_MODEL, _PATH = "m", "p"


class DependencyChannels(NamedTuple):
    """Dependencies grouped by channel: each subscriber of a channel depends on every upstream that publishes to it.

    Every dependency belongs to exactly one channel, so per-channel aggregates sum to per-model totals.
    """

    publications: DataFrame
    subscriptions: DataFrame


def model_node(name: Column | str = "model_name") -> Column:
    """Return the graph node ID for a model."""
    return concat(lit(_MODEL), name)


def select_model_nodes(nodes: DataFrame) -> DataFrame:
    """Filter to model nodes and replace the `node` column with `model_name`."""
    models = nodes.filter(col("node").startswith(_MODEL))
    return models.select(node_name("node").alias("model_name"), "*").drop("node")


def node_name(node: Column | str) -> Column:
    """Strip the type prefix from a node ID to get the model name or path."""
    return substr(node, lit(2))


class ModelGraph:
    """Dependency graph of a lineage log, with size linear in the number of distinct reads and writes.

    A path with w writers and r readers implies w * r dependencies. These are stored as direct edges if
    either count is at most `max_direct`. Otherwise the path is high-fanout (flagged `crowded`) and is kept
    as a junction node between its writers and readers. Results are exact in both cases.
    """

    def __init__(self, lineage: DataFrame, max_direct: int = 8) -> None:
        if max_direct < 1:
            raise ValueError(f"max_direct must be at least 1, got {max_direct}")
        usage = path_usage(lineage)
        read_write_model = when(is_read() & is_written(), col("model_name"))
        reader_count = count_if(is_read())
        writer_count = count_if(is_written())
        hot_paths, hot_path_count = materialize_and_count(
            usage.groupBy("path")
            .agg(
                (least(reader_count, writer_count) > max_direct).alias("crowded"),
                (
                    reader_count * writer_count > get_slice_rows(lineage.sparkSession)
                ).alias("fills_task"),
                when(count(read_write_model) == 1, F.max(read_write_model)).alias(
                    "sole_rereader"
                ),
            )
            .filter(col("crowded") | col("fills_task"))
            .drop("fills_task")
        )
        high_fanout_paths = hot_paths.filter("crowded")
        self._crowd = None
        direct_usage = usage
        if hot_path_count and not high_fanout_paths.isEmpty():
            flagged = materialize(lookup_join(usage, high_fanout_paths, "path"))
            direct_usage = flagged.filter(col("crowded").isNull())
            self._crowd = _HighFanoutDependencies(flagged.filter("crowded"))

        self.models = usage.select("model_name").distinct()
        join = fanout_join if hot_path_count else DataFrame.join
        self._direct = materialize(
            join(_readers(direct_usage), _writers(direct_usage), "path")
            .filter(col("upstream") != col("model_name"))
            .select("upstream", "model_name")
            .distinct()
        )

    def nodes(self, weights: DataFrame) -> DataFrame:
        """Convert (`model_name`, `weight`) rows to (`node`, `weight`) and add the junction nodes with zero weight."""
        models = weights.select(model_node().alias("node"), "weight")
        return (
            models.union(self._crowd.junctions().withColumn("weight", lit(0)))
            if self._crowd
            else models
        )

    def edges(self) -> DataFrame:
        """Return (`src`, `dst`) edges in which one model reaches another if and only if the latter depends on it."""
        direct = self._direct.select(
            model_node("upstream").alias("src"), model_node().alias("dst")
        )
        return direct.union(self._crowd.edges()) if self._crowd else direct

    def upstream_counts(self) -> DataFrame:
        """Count each model's direct dependencies as `upstream_models`."""
        parts = [
            self.models.select("model_name", lit(0)),
            self._single_links().select("model_name", lit(1)),
        ]
        if self._crowd:
            parts.append(
                self._crowd.upstream_ranges().select(
                    "model_name", col("stop") - col("start")
                )
            )
        partial_counts = union_all(part.toDF("model_name", "count") for part in parts)
        return partial_counts.groupBy("model_name").agg(
            F.sum("count").alias("upstream_models")
        )

    def channels(self, model_loads: DataFrame) -> DependencyChannels:
        """Build channels for the models in `model_loads`, where `load` is the row count each sends to its channels.

        Each direct edge is grouped by its higher-load endpoint, so a hot model has two channels regardless
        of how many neighbours it has.
        """
        edges = (
            self._single_links()
            .join(
                model_loads.select(
                    col("model_name").alias("upstream"),
                    col("load").alias("upstream_load"),
                ),
                "upstream",
            )
            .join(model_loads, "model_name")
        )
        outgoing = concat(lit("from "), "upstream")
        incoming = concat(lit("to "), "model_name")
        channel = when(col("upstream_load") >= col("load"), outgoing).otherwise(
            incoming
        )
        edges = materialize(
            edges.select("upstream", "model_name", channel.alias("channel"))
        )
        direct_channels = DependencyChannels(
            *(
                edges.select(endpoint, "channel").distinct()
                for endpoint in ("upstream", "model_name")
            )
        )
        if not self._crowd:
            return direct_channels
        return DependencyChannels(
            *(
                direct.union(high_fanout)
                for direct, high_fanout in zip(direct_channels, self._crowd.channels())
            )
        )

    def _single_links(self) -> DataFrame:
        """Return the dependencies that do not pass through any high-fanout path."""
        return (
            self._crowd.without_implied(self._direct) if self._crowd else self._direct
        )


class _HighFanoutDependencies:
    """Dependencies through high-fanout paths, represented without enumerating writer-reader pairs.

    Models that write the same set of high-fanout paths form a *cohort* and are indexed within it. A reader
    depends either on no member of a cohort or on every member other than itself.
    """

    def __init__(self, usage: DataFrame) -> None:
        self._usage = usage

    def junctions(self) -> DataFrame:
        """Return one junction node per high-fanout path."""
        return self._usage.select(_path_node().alias("node")).distinct()

    def edges(self) -> DataFrame:
        """Return edges from writers to junction nodes and from junction nodes to readers."""
        # A model that reads its own output would form a false cycle through the junction. If several models
        # do so, the cycle is real. If only one does, bypass the junction and link it to the other readers.
        other_usage = self._usage.filter(
            ~col("model_name").eqNullSafe(col("sole_rereader"))
        )
        bypass_reads = other_usage.filter(is_read() & col("sole_rereader").isNotNull())
        parts = [
            other_usage.filter(is_written()).select(model_node(), _path_node()),
            self._usage.filter(is_read()).select(_path_node(), model_node()),
            bypass_reads.select(model_node("sole_rereader"), model_node()),
        ]
        return union_all(part.toDF("src", "dst") for part in parts)

    def upstream_ranges(self) -> DataFrame:
        """Return the index ranges [`start`, `stop`) of the `cohort` members that each `model_name` depends on."""
        memberships = self._members.select(
            col("upstream").alias("model_name"), "cohort", "number"
        )
        member_index = col("number")
        size = col("size")
        range_before = struct(
            lit(0).cast("bigint").alias("start"),
            coalesce(member_index, size).alias("stop"),
        )
        range_after = struct((member_index + 1).alias("start"), size.alias("stop"))
        return (
            self._reached.join(memberships, ["model_name", "cohort"], "left")
            .select("model_name", "cohort", inline(array(range_before, range_after)))
            .filter(col("start") < col("stop"))
        )

    def channels(self) -> DependencyChannels:
        """Build one channel per block of consecutive cohort members."""
        member_blocks = self._members.withColumn(
            "block", explode(blocks_containing(col("number"), col("size")))
        )
        range_blocks = self.upstream_ranges().withColumn(
            "block", explode(blocks_covering_range(col("start"), col("stop")))
        )
        channel = concat_ws(" ", "cohort", "block.level", "block.index").alias(
            "channel"
        )
        return DependencyChannels(
            member_blocks.select("upstream", channel),
            range_blocks.select("model_name", channel),
        )

    def without_implied(self, edges: DataFrame) -> DataFrame:
        """Drop the (`upstream`, `model_name`) pairs already implied by a high-fanout path."""
        with_cohorts = edges.join(self._members, "upstream", "left")
        return with_cohorts.join(
            self._reached, ["model_name", "cohort"], "anti"
        ).select(*edges.columns)

    @cached_property
    def _members(self) -> DataFrame:
        # Identify each set of paths by two independent 64-bit digests to avoid collecting the set.
        digests = [bit_xor(xxhash64(lit(seed), "path")) for seed in (1, 2)]
        cohorts = (
            _writers(self._usage)
            .groupBy("upstream")
            .agg(concat_ws(":", *digests).alias("cohort"))
        )
        numbered = OrderedGroups(cohorts, ["cohort"], ["upstream"]).scan(
            number=running_count(), size=running_count(frame=Frame.GROUP)
        )
        return materialize(numbered.withColumn("number", col("number") - 1))

    @cached_property
    def _reached(self) -> DataFrame:
        cohort_paths = _writers(self._usage).join(
            self._members.filter(col("number") == 0), "upstream"
        )
        reads = fanout_join(
            _readers(self._usage), cohort_paths.select("path", "cohort", "size"), "path"
        )
        return materialize(reads.select("model_name", "cohort", "size").distinct())


def _path_node() -> Column:
    return concat(lit(_PATH), "path")


def _writers(usage: DataFrame) -> DataFrame:
    return usage.filter(is_written()).select(
        "path", col("model_name").alias("upstream")
    )


def _readers(usage: DataFrame) -> DataFrame:
    return usage.filter(is_read()).select("path", "model_name")
