"""Tests for data quality checks: parity gates, validation, snapshots and anomaly detection."""

from datetime import date
from pathlib import Path

import pytest

from evenkeel.functions.buckets import STANDARD_BUCKETS, per_value
from evenkeel.quality import health, parity, validation
from evenkeel.sales.jobs import read_rollup
from evenkeel.sources.schemas import DAILY_SALES_SCHEMA, SchemaError
from tests.awkward import NAN
from tests.support import assert_same_rows, frame, collect_rows

DAY = date(2025, 2, 1)
BASELINE = [
    (DAY, "VIP", "low", 2, 10.0),
    (DAY, None, "unknown", 1, None),
    (None, "VIP", "high", 1, NAN),
]


@pytest.mark.parametrize(
    "candidate, duplicate_keys, differing_keys",
    [
        pytest.param(
            [(DAY, "VIP", "low", 32, 10.0), *BASELINE[1:]], 0, 1, id="multiplied count"
        ),
        pytest.param(
            [(DAY, "VIP", "low", 2, 10.001), *BASELINE[1:]], 0, 0, id="other revenue"
        ),
        pytest.param(
            [(DAY, "VIP", "low", 1, 5.0)] * 2 + BASELINE[1:], 1, 0, id="repeated key"
        ),
        pytest.param(
            [(DAY, "STD", "low", 2, 10.0), *BASELINE[1:]], 0, 2, id="moved group"
        ),
        pytest.param(BASELINE[2:], 0, 2, id="missing date"),
    ],
)
def test_mismatched_rollup_is_not_published(
    spark, path, candidate, duplicate_keys, differing_keys
):
    parity_df = parity.publish_if_equal(
        frame(spark, BASELINE, DAILY_SALES_SCHEMA),
        frame(spark, candidate, DAILY_SALES_SCHEMA),
        path,
    )
    failures_df = parity_df.filter("NOT passed").select(
        "event_date", "duplicate_keys", "differing_keys"
    )
    assert collect_rows(failures_df) == [(DAY, duplicate_keys, differing_keys)]
    assert not Path(path).exists()


def test_matching_rollup_is_published(spark, path):
    rollup_df = frame(spark, BASELINE, DAILY_SALES_SCHEMA)
    parity.require_parity(parity.publish_if_equal(rollup_df, rollup_df, path))
    assert_same_rows(read_rollup(spark, path), BASELINE)


def test_quarantine_split_preserves_all_input_rows(
    spark, transactions, customers, path
):
    validation.write_with_quarantine(
        validation.validate_transactions(transactions, customers), path
    )
    valid_df, quarantined_df = (
        spark.read.parquet(f"{path}/zone={zone}") for zone in ("valid", "quarantine")
    )
    assert_same_rows(
        valid_df.union(quarantined_df).select(*transactions.columns), transactions
    )
    assert valid_df.filter("verdict != 'valid'").isEmpty()
    assert quarantined_df.filter("verdict = 'valid'").isEmpty()


def test_validation_rejects_wrong_column_type(transactions, customers):
    with pytest.raises(SchemaError, match="amount is string"):
        validation.validate_transactions(
            transactions.withColumn("amount", transactions.amount.cast("string")),
            customers,
        )


def test_quality_log_retains_previous_snapshots(spark, path):
    for row_count in (1, 2):
        assert collect_rows(
            health.record_snapshot({"numbers": spark.range(row_count)}, path)
        ) == [("numbers", "id", row_count, 0)]
    assert collect_rows(
        spark.read.parquet(path).orderBy("taken_ts").select("row_count")
    ) == [(1,), (2,)]


def test_bucket_rule_comparison_supports_arbitrary_python_rule(spark):
    amounts_df = frame(spark, [(-5.0,), (-5.0,), (5.0,), (None,)], "amount double")
    old_rule = per_value(
        lambda amount: None if amount is None else "refund" if amount < 0 else "low"
    )
    assert_same_rows(
        parity.compare_bucket_rules(amounts_df, old_rule, STANDARD_BUCKETS),
        [
            ("refund", "low", 2, -5.0, -5.0, False),
            ("low", "low", 1, 5.0, 5.0, True),
            (None, "unknown", 1, None, None, False),
        ],
    )


def test_flags_only_partitions_with_anomalous_row_or_null_counts(spark):
    sales_df = spark.range(20_000).selectExpr(
        "id", "date_add(DATE '2025-02-01', int(id % 20)) AS day"
    )
    with_anomalies_df = sales_df.filter("day != '2025-02-05' OR id < 2000").selectExpr(
        "day",
        "if(id % 97 = 0, NULL, id) AS customer_id",
        "if(day = '2025-02-11' AND id % 3 = 0, NULL, 1.0D) AS amount",
        "CAST(day AS timestamp_ntz) AS event_ts",
    )
    assert_same_rows(
        health.detect_anomalous_days(with_anomalies_df).drop("sigmas"),
        [
            (date(2025, 2, 5), "rows", 100, 1000.0),
            (date(2025, 2, 11), "missing_amount", 333, 0.0),
        ],
    )


def test_flags_missing_day_even_at_low_volume(spark):
    rows = [(None, 1.0, None, date(2025, 2, day)) for day in (3, 4, 6, 7)] * 2
    sales_df = frame(
        spark,
        rows,
        "customer_id bigint, amount double, event_ts timestamp_ntz, day date",
    )
    assert_same_rows(
        health.detect_anomalous_days(sales_df).drop("sigmas"),
        [(date(2025, 2, 5), "rows", 0, 2.0)],
    )
