"""Edge-case tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, explode, lit

from evenkeel.functions import numbers, paths, text, times
from evenkeel.functions.blocks import blocks_containing, blocks_covering_range
from evenkeel.functions.buckets import (
    STANDARD_BUCKETS,
    AmountBuckets,
    per_batch,
    per_value,
)
from tests.awkward import NAN, DST_GAP_TIMESTAMP
from tests.support import evaluate_expression, frame, collect_rows

INF = float("inf")


def assert_expression_results(spark, expression, dtype, cases):
    assert evaluate_expression(
        spark, expression, [value for value, _ in cases], dtype
    ) == [expected for _, expected in cases]


@pytest.mark.parametrize(
    "make_rule",
    [
        lambda: STANDARD_BUCKETS,
        lambda: per_value(STANDARD_BUCKETS.as_value_function()),
        lambda: per_batch(STANDARD_BUCKETS.as_batch_function()),
    ],
    ids=["native", "per_value", "per_batch"],
)
def test_native_and_udf_bucket_rules_match(spark, make_rule):
    cases = [
        (None, "unknown"),
        (NAN, "high"),
        (-1.0, "low"),
        (19.99, "low"),
        (20.0, "mid"),
        (100.0, "high"),
    ]
    assert_expression_results(spark, make_rule(), "double", cases)


def test_bucket_thresholds_are_configurable_and_must_be_ascending(spark):
    assert_expression_results(
        spark,
        AmountBuckets(1, 2),
        "double",
        [(0.5, "low"), (1.0, "mid"), (2.0, "high")],
    )
    with pytest.raises(ValueError, match="must rise"):
        AmountBuckets(2, 1)


def test_size_text_rounds_half_even_and_caps_unit_at_petabytes(spark):
    cases = [
        (0, "0.0 B"),
        (1023, "1023.0 B"),
        (1536, "1.5 KB"),
        (47_360, "46.2 KB"),
        (1024**6, "1024.0 PB"),
    ]
    assert_expression_results(spark, text.size_text, "bigint", cases)


def test_list_entries_are_trimmed_and_never_empty(spark):
    assert_expression_results(
        spark,
        text.list_entries,
        "string",
        [(None, []), (" ; ", []), (" a b ;;c", ["a b", "c"])],
    )


def test_percentages_round_half_up(spark):
    cases = [(0, 0.0), (1, 0.01), (201, 1.01), (20_000, 100.0)]
    assert_expression_results(
        spark,
        lambda numerator: numbers.rounded_percent(numerator, lit(20_000)),
        "bigint",
        cases,
    )


def test_totals_agree_handles_null_nan_and_infinity(spark):
    equal = [(None, None), (NAN, NAN), (INF, INF), (1e9, 1e9 + 0.5)]
    unequal = [(None, 0.0), (NAN, 1.0), (INF, 1.0), (1.0, 1.1)]
    pairs_df = frame(spark, equal + unequal, "a double, b double")
    actual = collect_rows(
        pairs_df.select(numbers.totals_agree(pairs_df.a, pairs_df.b, relative=1e-9))
    )
    assert actual == [(True,)] * 4 + [(False,)] * 4


def test_parse_logged_time_normalizes_to_utc(spark):
    noon = datetime(2025, 3, 1, 12)
    valid = [
        "2025-03-01T14:00:00+02:00",
        "2025-03-01T12:00:00Z",
        "2025-03-01 12:00:00.000",
        "2025-03-01T12:00:00",
    ]
    invalid = ["start_ts", "2025-02-30T12:00:00Z", "2025-03-01T12:0", "", None]
    cases = [(timestamp, noon) for timestamp in valid] + [
        (timestamp, None) for timestamp in invalid
    ]
    assert_expression_results(spark, times.parse_logged_time, "string", cases)


def test_timestamp_arithmetic_ignores_session_time_zone(spark, large_data_plans):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    assert_expression_results(
        spark,
        times.floor_to_hours,
        "timestamp_ntz",
        [(DST_GAP_TIMESTAMP, datetime(2025, 3, 9, 2))],
    )
    assert_expression_results(
        spark,
        times.epoch_seconds,
        "timestamp_ntz",
        [(DST_GAP_TIMESTAMP, 1_741_487_400), (before_epoch, -1)],
    )
    assert_expression_results(
        spark,
        times.week_start,
        "timestamp_ntz",
        [(DST_GAP_TIMESTAMP, date(2025, 3, 3))],
    )


def test_identifies_data_files_and_dataset_roots(spark):
    non_data_paths = [
        "_a.csv",
        "t/_temporary/a.orc",
        "t/.a.json",
        "t/a.PARQUET",
        "parquet",
    ]
    assert_expression_results(
        spark,
        paths.is_data_file,
        "string",
        [("t/a_.csv", True), *((path, False) for path in non_data_paths)],
    )
    assert_expression_results(
        spark,
        paths.dataset_root,
        "string",
        [("a/b/day=1/c/f", "a/b"), ("a/k=v.csv", "a"), ("f", "")],
    )


def test_block_join_matches_each_point_in_range_exactly_once(spark):
    count = 19
    ranges_df = frame(
        spark,
        [(a, b) for a in range(count + 1) for b in range(count + 1)],
        "start bigint, stop bigint",
    )
    range_blocks_df = ranges_df.withColumn(
        "block", explode(blocks_covering_range(ranges_df.start, ranges_df.stop))
    )
    point_blocks_df = spark.range(count).withColumn(
        "block", explode(blocks_containing(col("id"), lit(count)))
    )
    matches = collect_rows(range_blocks_df.join(point_blocks_df, "block").drop("block"))
    assert sorted(matches) == [
        (a, b, n)
        for a in range(count + 1)
        for b in range(count + 1)
        for n in range(a, b)
    ]


def test_block_count_is_logarithmic_in_range_length(spark):
    (blocks,) = evaluate_expression(
        spark, lambda stop: blocks_covering_range(lit(1), stop), [2**40 - 1], "bigint"
    )
    assert len(blocks) < 80
    assert sum(2 ** block["level"] for block in blocks) == 2**40 - 2
