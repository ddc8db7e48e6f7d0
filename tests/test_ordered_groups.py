"""Tests comparing ordered-group operators with brute-force results, with and without group slicing."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, spark_partition_id

from evenkeel.operators.ordered import (
    Frame,
    OrderedGroups,
    running_count,
    running_max,
    running_min,
    running_sum,
)
from evenkeel.operators.percentiles import percentile, rank_values
from evenkeel.operators.temporal import asof_join, join_covering_intervals
from evenkeel.plans.explain import summarize_plan
from evenkeel.plans.settings import SLICE_ROWS, overridden
from tests.support import assert_same_rows, frame, collect_rows

KEYS = ["hot"] * 6 + ["a", "b", None]


@pytest.fixture(params=[250_000, 16], ids=["whole", "sliced"])
def slicing(spark, request):
    with overridden(
        spark, {SLICE_ROWS: request.param, "spark.sql.shuffle.partitions": 32}
    ):
        yield


@pytest.fixture
def measurements():
    rng = random.Random(0)
    return [
        (rng.choice(KEYS), row_id, rng.choice([None, 5, 5, rng.randrange(-9, 9)]))
        for row_id in range(300)
    ]


def create_measurements_df(spark, measurements):
    return frame(spark, measurements, "key string, id int, value bigint")


def test_running_aggregates_match_native_window_functions(spark, measurements, slicing):
    df = create_measurements_df(spark, measurements)
    value = col("value")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    frame_bounds = {
        Frame.THROUGH: (start, 0),
        Frame.BEFORE: (start, -1),
        Frame.AFTER: (1, end),
        Frame.GROUP: (start, end),
    }
    running_aggs, native_aggs = {}, {}
    for window_frame, bounds in frame_bounds.items():
        for running_fn, native_fn in (
            (running_sum, F.sum),
            (running_min, F.min),
            (running_max, F.max),
        ):
            name = f"{native_fn.__name__}_{window_frame.name}"
            running_aggs[name] = running_fn(value, window_frame)
            native_aggs[name] = native_fn(value).over(
                Window.partitionBy("key").orderBy("id").rowsBetween(*bounds)
            )
    assert_same_rows(
        OrderedGroups(df, ["key"], ["id"]).scan(**running_aggs),
        df.withColumns(native_aggs),
    )


def test_running_count_without_group_keys_assigns_global_row_numbers(spark, slicing):
    numbered_df = OrderedGroups(spark.range(200), [], ["id"]).scan(
        number=running_count()
    )
    assert_same_rows(numbered_df, [(n, n + 1) for n in range(200)])


def test_skewed_group_is_distributed_across_partitions(spark):
    df = spark.range(100_000).withColumn("key", least(col("id") % 3, lit(1)))
    with overridden(spark, {SLICE_ROWS: 1000, "spark.sql.adaptive.enabled": "false"}):
        numbered_df = OrderedGroups(df, ["key"], ["id"]).scan(number=running_count())
        rows_per_partition = Counter(
            partition_id
            for partition_id, _ in collect_rows(
                numbered_df.select(spark_partition_id(), "number")
            )
        )
    assert max(rows_per_partition.values()) < 30_000


def test_small_groups_use_native_window(spark):
    df = spark.range(10_000).withColumn("key", col("id") % 100)
    with overridden(spark, {SLICE_ROWS: 16}):
        plan = summarize_plan(
            OrderedGroups(df, ["key"], ["id"]).scan(number=running_count())
        )
    assert (plan.joins, plan.shuffles) == ((), 1)


def test_with_preceding_spans_slice_boundaries(spark, measurements, slicing):
    expected = []
    for key, row_id, value in measurements:
        preceding = [
            v
            for other_key, other_id, v in measurements
            if other_key == key and other_id < row_id
        ][-20:]
        expected.append((key, row_id, value, [v for v in preceding if v is not None]))
    groups = OrderedGroups(create_measurements_df(spark, measurements), ["key"], ["id"])
    assert_same_rows(groups.with_preceding("recent", "value", 20), expected)


def test_percentiles_match_numpy(spark, measurements, slicing):
    quantiles = [0, 0.5, 0.95, 1]
    df = create_measurements_df(
        spark, [*measurements, ("single", 300, 4), ("blank", 301, None)]
    )
    actual_df = (
        rank_values(df, ["key"], "value", "id")
        .groupBy("key")
        .agg(*[percentile("value", q) for q in quantiles])
    )
    expected = [("single", 4.0, 4.0, 4.0, 4.0), ("blank", None, None, None, None)]
    for key in set(KEYS):
        values = [
            value
            for row_key, _, value in measurements
            if row_key == key and value is not None
        ]
        expected.append((key, *np.quantile(values, quantiles).tolist()))
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_matches_latest_event(spark, slicing, strict):
    rng = random.Random(1)
    times = [None, *range(25)]
    points = [(rng.choice(KEYS), rng.choice(times)) for _ in range(150)]
    events = [
        (rng.choice(KEYS), rng.choice(times), rng.randrange(5)) for _ in range(40)
    ]
    expected = []
    for key, ts in points:
        key_events = [
            event[1:]
            for event in events
            if event[0] == key and None not in (key, ts, event[1])
        ]
        expected.append(
            (
                key,
                ts,
                *max(
                    (event for event in key_events if event[0] + strict <= ts),
                    default=(None, None),
                ),
            )
        )
    input_dfs = frame(spark, points, "key string, at int"), frame(
        spark, events, "key string, since int, detail int"
    )
    assert_same_rows(
        asof_join(*input_dfs, "key", "at", "since", strict=strict), expected
    )


def test_interval_join_matches_brute_force(spark, slicing):
    rng = random.Random(2)
    times = [None, *range(30)]
    points = [(rng.choice(KEYS), rng.choice(times)) for _ in range(200)]
    intervals = [
        (rng.choice(KEYS), rng.choice(times), rng.choice(times), rng.randrange(99))
        for _ in range(70)
    ]
    intervals += intervals[:15]
    expected = []
    for key, ts in points:
        key_intervals = [
            interval[1:]
            for interval in intervals
            if interval[0] == key and None not in (key, ts, interval[1])
        ]
        values = [
            value
            for start, end, value in key_intervals
            if start <= ts and (end is None or ts < end)
        ]
        if values:
            expected.append((key, ts, len(values), min(values)))
    input_dfs = frame(spark, points, "key string, at int"), frame(
        spark, intervals, "key string, a int, b int, v int"
    )
    assert_same_rows(
        join_covering_intervals(*input_dfs, "key", "at", "a", "b", "v"), expected
    )
