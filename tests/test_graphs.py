"""Tests for graph algorithms and model dependencies against pure-Python reference implementations."""

import random
from collections import Counter
from datetime import datetime
from functools import cache

import pytest
from pyspark.sql import functions as F

from evenkeel.lineage.dependencies import ModelGraph
from evenkeel.lineage.ordering import (
    find_cycles,
    find_model_components,
    compute_rebuild_waves,
    estimate_p95_finish_times,
)
from evenkeel.operators import graphs
from evenkeel.sources.schemas import LINEAGE_SCHEMA, RUNS
from tests.support import assert_same_rows, frame, collect_rows


def distances(edges, source):
    """Return the minimum hop count from `source` to each node reachable in one or more hops."""
    hops_by_node, frontier, hops = {}, {source}, 0
    while frontier:
        hops += 1
        frontier = {dst for src, dst in edges if src in frontier} - hops_by_node.keys()
        hops_by_node |= dict.fromkeys(frontier, hops)
    return hops_by_node


def weakly_connected_component(edges, node):
    return {node, *distances([*edges, *((dst, src) for src, dst in edges)], node)}


def find_cycle_members(edges, node):
    return {
        other for other in distances(edges, node) if node in distances(edges, other)
    }


def longest(edges, weights):
    blocked_by_cycle = {
        other
        for node in weights
        if find_cycle_members(edges, node)
        for other in distances(edges, node)
    }

    @cache
    def get_max_path_weight(node):
        return weights[node] + max(
            (get_max_path_weight(src) for src, dst in edges if dst == node), default=0
        )

    return {
        node: None if node in blocked_by_cycle else get_max_path_weight(node)
        for node in weights
    }


@pytest.fixture(scope="module")
def edges():
    """Build a graph with a long chain, a hub, connected cycles and random edges, using shuffled node IDs."""
    rng = random.Random(5)
    pairs = (
        [(n, n + 1) for n in range(40)]
        + [(41, n) for n in range(42, 55)]
        + [(n, 55) for n in range(42, 55)]
    )
    pairs += [
        (start + n, start + (n + 1) % 4) for start in (60, 64, 68) for n in range(4)
    ] + [(60, 64), (65, 69)]
    pairs += [(rng.randrange(72, 100), rng.randrange(72, 100)) for _ in range(35)] + [
        (55, 20),
        (70, 56),
        (0, 1),
    ]
    node_ids = rng.sample(range(100), 100)
    return [(node_ids[src], node_ids[dst]) for src, dst in pairs]


@pytest.fixture
def table(spark, edges):
    return frame(spark, edges, "src int, dst int")


@pytest.fixture
def nodes(edges):
    return {node for edge in edges for node in edge}


def test_shortest_path_lengths(table, edges, nodes):
    expected = [
        (src, dst, hops)
        for src in nodes
        for dst, hops in distances(edges, src).items()
        if src != dst
    ]
    assert_same_rows(graphs.shortest_path_lengths(table), expected)


def test_longest_paths(spark, table, edges, nodes):
    weights = {node: node % 7 for node in nodes | {100}}
    result_df = graphs.longest_paths(
        frame(spark, weights.items(), "node int, weight int"), table
    )
    assert_same_rows(result_df, longest(edges, weights).items())


def test_connected_components(table, edges, nodes):
    assert_same_rows(
        graphs.connected_components(table),
        [(node, min(weakly_connected_component(edges, node))) for node in nodes],
    )


def test_strongly_connected_components(table, edges, nodes):
    component_ids = dict(collect_rows(graphs.strongly_connected_components(table)))
    for node in nodes:
        assert component_ids.get(node, node) == min(
            find_cycle_members(edges, node), default=node
        )


@pytest.mark.parametrize(
    "links",
    ["", "aa", "ab bc", "ab ba bc cd dc", "ab ba bz zc cd dc", "yz zy zm ma ab ba"],
)
def test_strongly_connected_components_with_few_remaining_nodes(spark, links):
    edges = [tuple(edge) for edge in links.split()]
    component_ids = dict(
        collect_rows(
            graphs.strongly_connected_components(
                frame(spark, edges, "src string, dst string")
            )
        )
    )
    for node in set(links) - {" "}:
        assert component_ids.get(node, node) == min(
            find_cycle_members(edges, node), default=node
        )


def test_upstream_counts_with_one_writer_and_many_readers(spark, large_data_plans):
    timestamp = datetime(2025, 1, 1)
    readers = [f"reader{i}" for i in range(40)]
    events = [
        (timestamp, "write", "hub", "shared", None),
        *((timestamp, "read", model, "shared", None) for model in readers),
    ]
    graph = ModelGraph(frame(spark, events, LINEAGE_SCHEMA))
    assert_same_rows(
        graph.upstream_counts(), [("hub", 0), *((model, 1) for model in readers)]
    )


def test_cycles_block_only_downstream_models_in_deep_branching_graph(spark):
    layered_edges = [
        (f"{src}{level}", f"{dst}{level + 1}")
        for level in range(70)
        for src in "ab"
        for dst in "ab"
    ]
    edges = (
        layered_edges
        + [tuple(edge) for edge in ("pq", "qp", "xy", "yz", "zx", "zu", "uv")]
        + [("a70", "v")]
    )
    weights = {model: 1 + len(model) % 2 for edge in edges for model in edge}
    timestamp = datetime(2025, 1, 1)
    events = [(timestamp, "write", model, model, None) for model in weights]
    events += [(timestamp, "read", dst, src, None) for src, dst in edges]
    graph = ModelGraph(frame(spark, events, LINEAGE_SCHEMA))

    expected_waves = {model: int(model[1:]) if model[1:] else None for model in weights}
    assert_same_rows(
        compute_rebuild_waves(graph).select("model_name", "wave"),
        expected_waves.items(),
    )
    runs = [
        (model, model, timestamp, timestamp, float(seconds), "SUCCESS", None)
        for model, seconds in weights.items()
    ]
    finish_times_df = estimate_p95_finish_times(graph, frame(spark, runs, RUNS))
    assert_same_rows(
        finish_times_df.select("model_name", "finish_s"),
        longest(edges, weights).items(),
    )


class TestHighFanOutPaths:
    """Results must be exact even though high-fan-out paths are never expanded into writer-reader pairs."""

    USES = {
        "first": ("abcde", "efgh"),
        "second": ("cdei", "ghj"),
        "shared": ("klm", "lmn"),
        "narrow": ("a", "fi"),
        "own": ("o", "o"),
        "unread": ("op", ""),
    }
    MODELS = {
        model for writers, readers in USES.values() for model in writers + readers
    }
    LINKS = {
        (src, dst)
        for writers, readers in USES.values()
        for src in writers
        for dst in readers
        if src != dst
    }

    @pytest.fixture(scope="class")
    @classmethod
    def graph(cls, spark):
        events = [
            (datetime(2025, 1, 1), action, model, path, None)
            for path, writers_and_readers in cls.USES.items()
            for action, models in zip(("write", "read"), writers_and_readers)
            for model in models
        ]
        return ModelGraph(frame(spark, events, LINEAGE_SCHEMA), max_direct=1)

    def test_each_dependency_maps_to_exactly_one_channel(self, graph):
        channels = graph.channels(
            graph.models.withColumn("load", F.ascii("model_name") % 3)
        )
        assert_same_rows(
            channels.publications.join(channels.subscriptions, "channel").drop(
                "channel"
            ),
            self.LINKS,
        )

    def test_compute_rebuild_waves(self, graph):
        upstream_counts = Counter(dst for _, dst in self.LINKS)
        depths = longest(self.LINKS, dict.fromkeys(self.MODELS, 1))
        expected = [
            (model, upstream_counts[model], depth and depth - 1, depth is None)
            for model, depth in depths.items()
        ]
        assert_same_rows(compute_rebuild_waves(graph), expected)

    def test_find_cycles(self, graph):
        assert_same_rows(find_cycles(graph), [("l", "l", 2), ("m", "l", 2)])

    def test_find_model_components(self, graph):
        components = {
            model: weakly_connected_component(self.LINKS, model)
            for model in self.MODELS
        }
        assert_same_rows(
            find_model_components(graph),
            [
                (name, min(members), len(members))
                for name, members in components.items()
            ],
        )
