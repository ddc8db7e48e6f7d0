"""Dependency analysis for reprocessing: rebuild order, finish times, cycles and connected components."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, isnull, lit

from evenkeel.lineage.dependencies import (
    ModelGraph,
    model_node,
    select_model_nodes,
    node_name,
)
from evenkeel.operators.graphs import (
    connected_components,
    longest_paths,
    strongly_connected_components,
)
from evenkeel.operators.joins import lookup_join
from evenkeel.plans.materialize import materialize, materialize_and_measure
from evenkeel.runs.runtimes import summarize_runtimes


def compute_rebuild_waves(graph: ModelGraph) -> DataFrame:
    """Compute each model's topological level as `wave`. Models in or downstream of a cycle are marked `blocked`."""
    depths = longest_paths(
        graph.nodes(graph.models.withColumn("weight", lit(1))), graph.edges()
    )
    return (
        graph.upstream_counts()
        .join(select_model_nodes(depths), "model_name")
        .select(
            "model_name",
            "upstream_models",
            (col("total") - 1).alias("wave"),
            isnull("total").alias("blocked"),
        )
    )


def estimate_p95_finish_times(graph: ModelGraph, runs: DataFrame) -> DataFrame:
    """Estimate finish times, assuming every model starts as early as possible and takes its p95 runtime.

    `own_s` is 0 for models without timed runs; `finish_s` is null for models blocked by a cycle.
    """
    runtimes = materialize(
        graph.models.join(summarize_runtimes(runs), "model_name", "left").select(
            "model_name", greatest("p95_s", lit(0.0)).alias("weight")
        )
    )
    finish_times = select_model_nodes(
        longest_paths(graph.nodes(runtimes), graph.edges())
    )
    return runtimes.join(finish_times, "model_name").toDF(
        "model_name", "own_s", "finish_s"
    )


def find_model_components(graph: ModelGraph) -> DataFrame:
    """Assign each model to its weakly connected component, labelled with the component's minimum model name."""
    components = select_model_nodes(connected_components(graph.edges()))
    members = graph.models.join(components, "model_name", "left").withColumn(
        "component", coalesce("component", model_node())
    )
    return _with_component_sizes(members).toDF("model_name", "group_name", "group_size")


def find_cycles(graph: ModelGraph) -> DataFrame:
    """Find models in dependency cycles, labelling each strongly connected component with its minimum model name."""
    members = _with_component_sizes(
        select_model_nodes(strongly_connected_components(graph.edges()))
    )
    return members.toDF("model_name", "cycle_name", "cycle_size").filter(
        col("cycle_size") > 1
    )


def _with_component_sizes(members: DataFrame) -> DataFrame:
    members, _, fits = materialize_and_measure(members)
    with_sizes = lookup_join(
        members, members.groupBy("component").count(), "component", fits=fits
    )
    return with_sizes.select("model_name", node_name("component"), "count")
