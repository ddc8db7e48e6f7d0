"""Graph algorithms on a table of `src`, `dst` edges, implemented as iterative joins.

There is no depth limit: each loop runs to convergence and uses pointer jumping, so it usually takes a
logarithmic number of iterations. Every iteration is materialized to shared storage, which truncates lineage
and tolerates executor loss. Per-node state is joined with `lookup_join`, which spreads a high-degree node,
or the label of a giant component, over many tasks.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    struct,
    when,
)

from evenkeel.operators.joins import fanout_join, count_join_rows_per_key, lookup_join
from evenkeel.plans.materialize import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
)
from evenkeel.plans.settings import get_slice_rows
from evenkeel.plans.sizing import broadcast_if_small

# Use path doubling only while its join yields at most this many rows per known pair.
_MAX_GROWTH_FACTOR = 8
# Keep trimming while an iteration retains at most this fraction of the edges. Label propagation handles long chains.
_TRIM_RATIO_THRESHOLD = 0.9
_MIN_CYCLE_LENGTH = 2


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return the minimum number of `hops` from each node `src` to every other reachable node `dst`.

    Once all distances up to `depth` are known, any longer shortest path has a prefix of exactly `depth` hops.
    Extending those prefixes by every known path doubles the depth. If that join would be too large, e.g. around
    high-degree nodes, they are extended by a single edge instead. New paths are compared only with the known
    paths of sources that are still in the frontier.
    """
    one_hop, frontier_size, can_broadcast = materialize_and_measure(
        _drop_self_loops(edges).distinct().withColumn("hops", lit(1))
    )
    paths, frontier, depth = one_hop, one_hop, 1
    while frontier_size:
        prefixes = frontier.select("src", col("dst").alias("via"))
        step = depth
        suffixes = paths.withColumnRenamed("src", "via")
        join_sizes = count_join_rows_per_key(prefixes, suffixes, "via")
        joined_rows, path_count = join_sizes.agg(
            F.sum("joined_rows"), F.sum("right_rows")
        ).first()
        if not joined_rows:
            break
        if joined_rows > path_count * _MAX_GROWTH_FACTOR:
            step = 1
            suffixes = one_hop.withColumnRenamed("src", "via")
        join = (
            fanout_join
            if joined_rows > get_slice_rows(edges.sparkSession)
            else DataFrame.join
        )
        extended = join(prefixes, suffixes, "via").select(
            "src", "dst", (col("hops") + depth).alias("hops")
        )
        sources = (
            broadcast(prefixes.select("src"))
            if can_broadcast
            else broadcast_if_small(prefixes.select("src").distinct())
        )
        candidates = extended.filter(col("src") != col("dst")).union(
            paths.join(sources, "src", "semi")
        )
        shortest = candidates.groupBy("src", "dst").agg(F.min("hops").alias("hops"))
        is_frontier = col("hops") == depth + step
        new_paths, frontier_size, can_broadcast = materialize_and_measure(
            shortest.filter(col("hops") > depth), is_frontier
        )
        paths = paths.union(new_paths)
        frontier = new_paths.filter(is_frontier)
        depth = depth + step
    return paths


def longest_paths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` with the maximum `total` of non-negative `weight` over the paths that end at it.

    The total is null for a node on a cycle or downstream of one.

    A node's total is the maximum of its `settled` value and its pending dependencies, each worth `length` plus
    the total of `via`. Each iteration resolves dependencies on finished nodes and shortcuts those on a node that
    itself depends on only one other, so the number of dependencies never grows. If paths branch at every step,
    no shortcuts apply and each level takes one iteration.

    A dependency that points back to its own node, or spans more `hops` than there are nodes, indicates a cycle.
    It becomes a zero-length self-dependency that never resolves or grows, and blocks every dependency redirected to it.
    """
    hop_limit = nodes.count() + 1
    weights = nodes.select("node", col("weight").alias("length"))
    deps = edges.select(
        col("dst").alias("node"),
        col("src").alias("via"),
        lit(1).cast("bigint").alias("hops"),
    )
    deps = deps.join(weights, "node")
    updates = deps.unionByName(
        weights.withColumnRenamed("length", "settled"), allowMissingColumns=True
    )
    is_dependency = col("is_wait")
    via = col("via")
    is_cyclic = (via == col("node")) | (col("hops") >= hop_limit)
    sentinel = {"via": col("node"), "length": 0, "hops": hop_limit, "settled": None}
    prev_unresolved_count = None
    while True:
        summaries = updates.groupBy("node").agg(
            F.max(via).alias("via"),
            F.max(when(via.isNotNull(), col("length"))).alias("length"),
            F.max(when(via.isNotNull(), col("hops"))).alias("hops"),
            F.max("settled").alias("settled"),
            F.min(via).eqNullSafe(F.max(via)).alias("forwards"),
            lit(False).alias("is_wait"),
        )
        deps = updates.filter(via.isNotNull()).select(
            "node", "via", "length", "hops", lit(True).alias("is_wait")
        )
        state, unresolved_count, can_broadcast = materialize_and_measure(
            summaries.unionByName(deps, allowMissingColumns=True),
            ~is_dependency & via.isNotNull(),
        )
        summaries = state.filter(~is_dependency)
        if unresolved_count in (0, prev_unresolved_count):
            return summaries.select(
                "node", when(via.isNull(), col("settled")).alias("total")
            )
        prev_unresolved_count = unresolved_count

        upstream = summaries.filter("forwards").select(
            col("node").alias("via"),
            struct("via", "length", "hops", "settled").alias("awaited"),
        )
        updates = (
            lookup_join(
                state.filter(is_dependency), upstream, "via", fits=can_broadcast
            )
            .select(
                "node",
                when(col("awaited").isNull(), via)
                .otherwise(col("awaited.via"))
                .alias("via"),
                (col("length") + coalesce("awaited.length", lit(0))).alias("length"),
                (col("hops") + coalesce("awaited.hops", lit(0))).alias("hops"),
                (col("length") + col("awaited.settled")).alias("settled"),
            )
            .withColumns(
                {
                    name: when(is_cyclic, value).otherwise(col(name))
                    for name, value in sentinel.items()
                }
            )
            .unionByName(summaries.select("node", "settled"), allowMissingColumns=True)
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` with its `component`: the smallest node connected to it, ignoring direction.

    Each node propagates its label to its neighbours and to the nodes their labels point to, and takes the label of
    the node its own label points to (Zhang, Azad and Hu, "FastSV", 2020).
    """
    arcs = _add_reverse_edges(materialize(edges.select("src", "dst")))
    labels, changed_count, can_broadcast = materialize_and_measure(
        arcs.groupBy(col("dst").alias("node")).agg(
            F.min(least("src", "dst")).alias("label")
        )
    )
    while changed_count:
        labels = labels.select("node", "label")
        join = partial(lookup_join, how="inner", fits=can_broadcast)
        messages = (
            join(
                join(arcs, labels.toDF("src", "label"), "src"),
                labels.toDF("dst", "rival"),
                "dst",
            )
            .filter(col("label") < col("rival"))
            .select(explode(array("dst", "rival")).alias("node"), "label")
        )
        shortcuts = join(
            labels.toDF("node", "earlier"), labels.toDF("earlier", "label"), "earlier"
        )
        labels, changed_count, can_broadcast = materialize_and_measure(
            shortcuts.unionByName(messages, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("label").alias("label"), F.min("earlier").alias("earlier")),
            col("label") < col("earlier"),
        )
    return labels.select("node", col("label").alias("component"))


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`: the smallest node in its strongly connected component.

    Every node on a cycle is included. Other nodes are either omitted or returned as their own component.
    `edges` is read more than once, so it should be materialized.

    Trimming sources and sinks removes most edges before label propagation starts.
    Nodes on the same cycle share their minimum ancestor and minimum descendant. If those two are the same node,
    it identifies a component. Edges whose endpoints have different labels are on no cycle; the rest are reprocessed.
    """
    edges, edge_count = _trim_sources_and_sinks(_drop_self_loops(edges))
    components = edges.toDF("node", "component").limit(0)
    is_resolved = col("ancestor") == col("descendant")
    while edge_count:
        min_labels, unresolved_count = materialize_and_count(
            _find_min_ancestors(_add_reverse_edges(edges))
            .groupBy("node")
            .agg(
                F.min(when(col("forward"), col("label"))).alias("ancestor"),
                F.min(when(~col("forward"), col("label"))).alias("descendant"),
            ),
            ~is_resolved,
        )
        components = components.union(
            min_labels.filter(is_resolved).select("node", "ancestor")
        )
        if unresolved_count < _MIN_CYCLE_LENGTH:
            break
        unresolved = min_labels.filter(~is_resolved)
        edges, edge_count = materialize_and_count(
            edges.join(unresolved.withColumnRenamed("node", "src"), "src")
            .join(
                unresolved.withColumnRenamed("node", "dst"),
                ["dst", "ancestor", "descendant"],
            )
            .select("src", "dst")
        )
    return components


def _find_min_ancestors(arcs: DataFrame) -> DataFrame:
    """For each direction and node with a predecessor, return the minimum of the node and its ancestors as `label`.

    Each node receives labels from its direct predecessors and from one `far` ancestor, whose distance doubles
    every iteration.
    """
    labels, changed_count, can_broadcast = materialize_and_measure(
        arcs.groupBy("forward", col("dst").alias("node")).agg(
            F.min(least("src", "dst")).alias("label"), F.min("src").alias("far")
        )
    )
    while changed_count:
        shortcuts = labels.select(
            "forward",
            col("far").alias("src"),
            col("node").alias("dst"),
            col("label").alias("earlier"),
        )
        src_labels = labels.select("forward", col("node").alias("src"), "label", "far")
        augmented_arcs = shortcuts.unionByName(arcs, allowMissingColumns=True)
        labels, changed_count, can_broadcast = materialize_and_measure(
            lookup_join(
                augmented_arcs, src_labels, ["src", "forward"], fits=can_broadcast
            )
            .groupBy("forward", col("dst").alias("node"))
            .agg(
                F.min(least("label", "earlier")).alias("label"),
                F.min(when(col("earlier").isNotNull(), coalesce("far", "src"))).alias(
                    "far"
                ),
                F.min("earlier").alias("earlier"),
            ),
            col("label") < col("earlier"),
        )
    return labels


def _trim_sources_and_sinks(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop edges from sources or to sinks until an iteration removes too few. Return the rest and their count."""
    edge_count = math.inf
    while edge_count:
        prev_edge_count = edge_count
        has_incoming, has_outgoing = (
            edges.select(col(name).alias(alias))
            for name, alias in (("dst", "src"), ("src", "dst"))
        )
        edges, edge_count = materialize_and_count(
            edges.join(has_incoming, "src", "semi")
            .join(has_outgoing, "dst", "semi")
            .select("src", "dst")
        )
        if edge_count > prev_edge_count * _TRIM_RATIO_THRESHOLD:
            break
    return edges, edge_count


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").filter(col("src") != col("dst"))


def _add_reverse_edges(edges: DataFrame) -> DataFrame:
    forward_edge = struct(lit(True).alias("forward"), "src", "dst")
    reverse_edge = struct(
        lit(False).alias("forward"), col("dst").alias("src"), col("src").alias("dst")
    )
    return edges.select(inline(array(forward_edge, reverse_edge)))
