"""Integration tests for lake jobs, covering the job lifecycle, partition pruning and failure recovery."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error, udf

from evenkeel.functions.buckets import AmountBuckets
from evenkeel.lake import RawZone
from evenkeel.lineage.tracking import LineageTracker, read_lineage_log
from evenkeel.quality.audit import read_quality_log
from evenkeel.sales import jobs, landing, sql, workflow
from evenkeel.sales.day_folders import DayPartitionIndex
from evenkeel.sales.maintenance import event_date_between
from evenkeel.sales.rollup import sales_totals
from evenkeel.sources import sinks
from evenkeel.sources.schemas import TRANSACTIONS_SCHEMA
from evenkeel.sources.tables import read_trusted_table
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    corrupt_parquet_files,
    frame,
    parquet_files,
    collect_rows,
    run_sql,
    count_scanned_rows,
    stop,
    write_parquet_file,
)


def january(day):
    return date(2025, 1, day)


def make_sale(event_day, arrival_day, amount=10.0):
    return (
        1,
        7,
        amount,
        event_day and datetime(2025, 1, event_day, 12),
        january(arrival_day),
    )


# One January 2 event arrives 29 days late. The January 3 partition has events before and after January 2, but none on it.
SALES = [
    make_sale(1, 1),
    make_sale(2, 2),
    make_sale(1, 3),
    make_sale(3, 3),
    make_sale(None, 3),
    make_sale(2, 31),
    make_sale(31, 31),
]
JANUARY_2_RANGE = (january(2), january(2))


@pytest.fixture
def landed(spark, lake, customers):
    landing.land(frame(spark, SALES, TRANSACTIONS_SCHEMA), customers, lake.raw)
    return lake.raw.transactions


def fetch(spark, path, start_date, end_date):
    return DayPartitionIndex(spark, path).fetch(
        read_trusted_table(spark, path, TRANSACTIONS_SCHEMA),
        event_date_between(start_date, end_date),
    )


class TestFetch:
    def test_scans_only_partitions_with_events_in_range(self, spark, landed):
        fetched_df = fetch(spark, landed, *JANUARY_2_RANGE)
        assert_same_rows(fetched_df, [make_sale(2, 2), make_sale(2, 31)])
        assert count_scanned_rows(fetch(spark, landed, *JANUARY_2_RANGE)) == 3
        assert (
            count_scanned_rows(fetch(spark, landed, date(2030, 1, 1), date(2030, 1, 7)))
            == 0
        )

    def test_redelivery_updates_index_without_reading_other_partitions(
        self, spark, landed
    ):
        corrupt_parquet_files(f"{landed}/day=2025-01-01")
        landing.apply_redelivery(
            frame(spark, [make_sale(2, 3), make_sale(31, 31)], TRANSACTIONS_SCHEMA),
            landed,
        )
        assert count_scanned_rows(fetch(spark, landed, *JANUARY_2_RANGE)) == 2
        assert_same_rows(
            fetch(spark, landed, *JANUARY_2_RANGE), [make_sale(2, 2), make_sale(2, 3)]
        )

    def test_returns_all_rows_after_crash_before_index_update(
        self, spark, landed, monkeypatch
    ):
        monkeypatch.setattr(DayPartitionIndex, "update_record", stop)
        late_sale = (*make_sale(2, 3)[:4], date(2025, 6, 1))
        with pytest.raises(SimulatedCrash):
            landing.apply_redelivery(
                frame(spark, [make_sale(2, 3), late_sale], TRANSACTIONS_SCHEMA), landed
            )
        assert_same_rows(
            fetch(spark, landed, *JANUARY_2_RANGE),
            [make_sale(2, 2), make_sale(2, 3), make_sale(2, 31), late_sale],
        )

    def test_reprocess_and_quality_checks_scan_partitions_once(
        self, spark, lake, landed, customers, monkeypatch
    ):
        jobs.run_optimized(spark, lake)
        rows_read = spark.sparkContext.accumulator(0)
        counting_udf = udf(lambda amount: rows_read.add(1) or amount, "double")
        instrumented_df = read_trusted_table(
            spark, landed, TRANSACTIONS_SCHEMA
        ).withColumn("amount", counting_udf("amount"))
        monkeypatch.setattr(RawZone, "read", lambda *_: (instrumented_df, customers))
        for day in (1, 3):
            corrupt_parquet_files(f"{landed}/day={january(day)}")
        jobs.run_reprocess(spark, lake, event_date_between(*JANUARY_2_RANGE))
        assert rows_read.value == 2


def test_merge_does_not_double_count_partially_reprocessed_partition(
    spark, lake, landed, tmp_path
):
    rule = AmountBuckets(5, 50)

    def assert_matches_full_rebuild():
        assert_same_rows(
            jobs.read_rollup(spark, lake.silver_sales),
            sales_totals(*lake.raw.read(spark), rule=rule),
        )

    def redeliver(*sales):
        write_parquet_file(tmp_path / "delivery.parquet", sales, TRANSACTIONS_SCHEMA)
        jobs.run_redeliver(spark, lake, str(tmp_path / "delivery.parquet"))

    jobs.run_optimized(spark, lake, rule=rule)
    redeliver(make_sale(2, 9), make_sale(9, 9), make_sale(None, 9))
    jobs.run_reprocess(spark, lake, event_date_between(*JANUARY_2_RANGE), rule=rule)
    assert jobs.run_merge(spark, lake, rule=rule) == {january(9)}
    assert_matches_full_rebuild()

    redeliver(make_sale(4, 3), make_sale(9, 9))
    assert jobs.stale_dates(spark, lake) == {None, *map(january, (1, 2, 3, 4, 9))}
    jobs.run_reprocess(spark, lake, rule=rule)
    assert jobs.stale_dates(spark, lake) == set()
    assert_matches_full_rebuild()


def test_failed_writes_leave_tables_unchanged(spark, lake, awkward_dir, monkeypatch):
    tracker = LineageTracker(spark, lake, "model")
    writers = {
        lake.raw.transactions: lambda: jobs.run_land(
            spark, lake, RawZone.of_data_folder(awkward_dir)
        ),
        lake.bronze_sales: lambda: jobs.run_baseline(spark, lake, files=2),
        lake.silver_sales: lambda: jobs.run_optimized(spark, lake),
        lake.path("gold/tracked"): lambda: tracker.write(
            spark.range(9), "gold/tracked"
        ),
    }
    for write in writers.values():
        write()
    files_before = [*map(parquet_files, writers)]
    writes_before = read_lineage_log(spark, lake).filter("action = 'write'").count()

    def inject_task_failure(write):
        return lambda df, *args: write(
            df.filter(raise_error("made to fail").isNull()), *args
        )

    for name in ("overwrite_table", "_write_folders"):
        monkeypatch.setattr(sinks, name, inject_task_failure(getattr(sinks, name)))
    for write in (*writers.values(), lambda: jobs.run_compact(spark, lake)):
        with pytest.raises(PySparkException, match="made to fail"):
            write()
    assert [*map(parquet_files, writers)] == files_before
    assert (
        read_lineage_log(spark, lake).filter("action = 'write'").count()
        == writes_before
    )


def test_lifecycle_jobs_write_expected_tables_and_logs(spark, lake, any_dir):
    def query_raw_counts(transactions_sql):
        return run_sql(
            f"SELECT count(*), count(*) - count(amount) FROM {transactions_sql}",
            any_dir,
        ).fetchone()

    def query_rollup_totals(transactions_sql):
        rollup_sql = sql.ROLLUP_TEMPLATE.format(
            transactions=transactions_sql, bucket=sql.AMOUNT_BUCKET
        )
        return run_sql(
            f"SELECT count(*), coalesce(sum(tx_count), 0), sum(revenue) FROM ({rollup_sql})",
            any_dir,
        ).fetchone()

    initial_sql = "(FROM raw_transactions WHERE day < '2025-02-24')"
    full_sql = "raw_transactions"
    corrected_sql = f"({sql.CORRECTED_TRANSACTIONS})"
    expected = {
        "land": (*query_raw_counts(initial_sql), None, None, None),
        "optimized": (
            *query_raw_counts(initial_sql),
            *query_rollup_totals(initial_sql),
        ),
        "merge": (*query_raw_counts(full_sql), *query_rollup_totals(full_sql)),
        "redeliver": (*query_raw_counts(corrected_sql), *query_rollup_totals(full_sql)),
        "reprocess": (
            *query_raw_counts(corrected_sql),
            *query_rollup_totals(corrected_sql),
        ),
        "compact": (
            *query_raw_counts(corrected_sql),
            *query_rollup_totals(corrected_sql),
        ),
    }
    redelivery_path = str(Path(any_dir, "resent_transactions.parquet"))
    states_df = workflow.run_lifecycle(
        spark, lake, RawZone.of_data_folder(any_dir), redelivery_path, date(2025, 2, 24)
    )
    assert_same_rows(
        states_df.drop("lineage_events"),
        [(job, "SUCCESS", *totals) for job, totals in expected.items()],
    )
    assert states_df.filter("lineage_events < 2").isEmpty()

    quality_log_df = read_quality_log(spark, lake)
    assert {
        model for (model,) in collect_rows(quality_log_df.select("model_name"))
    } == {f"transactions_{job}" for job in expected}
    compaction_metrics_df = quality_log_df.filter(
        "model_name = 'transactions_compact' AND column_name = 'amount'"
    )
    key_count_row = run_sql(
        f"SELECT count(DISTINCT (day, customer_id, id)) FROM {corrected_sql}", any_dir
    ).fetchone()
    assert collect_rows(
        compaction_metrics_df.select("row_count", "null_count", "distinct_keys")
    ) == [(*query_raw_counts(corrected_sql), *key_count_row)]
