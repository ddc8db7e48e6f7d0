"""Tests for the sales jobs: outputs, run logging and preservation of unaffected data."""

import csv
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from uuid import UUID

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, count, count_if

from evenkeel.lake import RawZone
from evenkeel.lineage.tracking import LineageTracker, read_lineage_log
from evenkeel.plans.explain import summarize_plan, get_physical_plan
from evenkeel.plans.settings import TASK_ROWS, overridden, get_shuffle_partitions
from evenkeel.quality.parity import ParityError
from evenkeel.sales import ablation, jobs, landing, maintenance, queries
from evenkeel.sales.customers import checkpoint_customer_join
from evenkeel.sales.rollup import JoinStrategy, sales_totals
from evenkeel.sales.sql import DAILY_SALES
from evenkeel.sales.synthetic import StarSchemaSpec, generate_star_schema
from evenkeel.sources import sinks, snapshots
from evenkeel.sources.schemas import CUSTOMERS_SCHEMA, TRANSACTIONS_SCHEMA, SchemaError
from evenkeel.sources.tables import read_trusted_table
from tests import awkward
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    frame,
    parquet_files,
    find_rewritten_folders,
    collect_rows,
    run_sql,
    stop,
    write_data_folder,
    write_parquet_file,
)


def february(day):
    return date(2025, 2, day)


def make_sale(event_day, arrival_day, amount=10.0):
    return 1, 7, amount, datetime(2025, 2, event_day, 12), february(arrival_day)


def query_rollup_totals(data_dir):
    sql = f"SELECT count(*), sum(tx_count), sum(revenue), count(DISTINCT [event_date]) FROM ({DAILY_SALES})"
    return run_sql(sql, data_dir).fetchone()


class TestLanding:
    def test_preserves_rows_and_removes_stale_partitions(
        self, spark, lake, transactions, customers
    ):
        landing.land(
            frame(spark, [make_sale(1, 1)], TRANSACTIONS_SCHEMA), customers, lake.raw
        )
        landing.land(transactions, customers, lake.raw)
        for landed_df, source_df in zip(
            lake.raw.read(spark), (transactions, customers)
        ):
            assert_same_rows(landed_df, source_df)
        assert february(1) not in sinks.list_partition_dates(
            spark, lake.raw.transactions, "day"
        )

    def test_writes_nothing_on_schema_mismatch(self, lake, transactions, customers):
        with pytest.raises(SchemaError):
            landing.land(transactions.drop("amount"), customers, lake.raw)
        assert not Path(lake.root).exists()

    def test_redelivery_overwrites_only_affected_partitions(self, spark, path):
        sinks.overwrite_partitioned(
            frame(spark, [make_sale(1, 1), make_sale(2, 2)], TRANSACTIONS_SCHEMA),
            path,
            "day",
        )
        files_before = parquet_files(path)
        redelivery = [make_sale(2, 2, 5.0), make_sale(2, 2, 5.0), make_sale(3, 3)]
        for rows in (redelivery, redelivery, []):
            landing.apply_redelivery(frame(spark, rows, TRANSACTIONS_SCHEMA), path)
        assert find_rewritten_folders(files_before, parquet_files(path)) == {
            "day=2025-02-02",
            "day=2025-02-03",
        }
        assert_same_rows(
            read_trusted_table(spark, path, TRANSACTIONS_SCHEMA),
            [make_sale(1, 1), *redelivery],
        )

    def test_read_event_date_prunes_other_partitions(self, spark, path):
        landing.write_by_event_date(
            frame(spark, [make_sale(1, 2), make_sale(2, 2)], TRANSACTIONS_SCHEMA), path
        )
        for file in Path(path, "event_date=2025-02-02").glob("*.parquet"):
            file.write_bytes(b"damaged on purpose by the test")
        pruned_df = landing.read_event_date(spark, path, february(1))
        assert collect_rows(pruned_df) == [(*make_sale(1, 2), february(1))]
        assert summarize_plan(pruned_df).partition_filters


@pytest.mark.parametrize(
    "job, model, table",
    [
        (jobs.run_baseline, "transactions_baseline", "bronze_sales"),
        (jobs.run_optimized, "transactions_optimized", "silver_sales"),
    ],
)
def test_job_logs_every_run_and_preserves_output_on_failure(
    spark, lake, awkward_dir, job, model, table
):
    raw = RawZone.of_data_folder(awkward_dir)
    output_path = getattr(lake, table)
    job(spark, lake, raw, hourly_rate=36)
    published_files = parquet_files(output_path)
    with pytest.raises(SchemaError):
        job(spark, lake, replace(raw, customers=raw.transactions), hourly_rate=36)
    assert parquet_files(output_path) == published_files
    job(spark, lake, raw, hourly_rate=36)
    assert_matches_sql(jobs.read_rollup(spark, output_path), DAILY_SALES, awkward_dir)

    (log_file,) = Path(lake.run_log).iterdir()
    runs = list(csv.DictReader(log_file.read_text().splitlines()))
    assert [run["status"] for run in runs] == ["SUCCESS", "FAIL:SchemaError", "SUCCESS"]
    assert len({UUID(run["run_id"]) for run in runs}) == 3
    for run in runs:
        seconds = float(run["duration_seconds"])
        elapsed = datetime.fromisoformat(run["end_ts"]) - datetime.fromisoformat(
            run["start_ts"]
        )
        assert run["model_name"] == model
        assert elapsed.total_seconds() == pytest.approx(seconds, abs=1e-6)
        assert float(run["cost_eur"]) == pytest.approx(seconds / 100)


def test_baseline_and_optimized_jobs_write_different_file_layouts(
    spark, lake, awkward_dir
):
    queries.daily_sales_baseline(spark, awkward_dir, files=3, lake=lake)
    date_count = (
        queries.daily_sales_optimized(spark, awkward_dir, lake=lake)
        .select("event_date")
        .distinct()
        .count()
    )
    assert [Path(file).parent for file in parquet_files(lake.bronze_sales)] == [
        Path()
    ] * 3
    assert len(parquet_files(lake.silver_sales)) == date_count


class TestReprocess:
    @pytest.fixture
    def published(self, spark, customers, path):
        initial_df = frame(
            spark, [make_sale(day, day) for day in (1, 2, 3, 4)], TRANSACTIONS_SCHEMA
        )
        sinks.publish_by_date(sales_totals(initial_df, customers), path, "event_date")
        return parquet_files(path)

    def test_rewrites_only_date_range_and_drops_empty_partitions(
        self, spark, customers, path, published
    ):
        corrected_df = frame(
            spark,
            [make_sale(1, 1, 50.0), make_sale(2, 20, 50.0), make_sale(4, 2, 50.0)],
            TRANSACTIONS_SCHEMA,
        )
        unchanged_rows = [(february(day), "STD", "low", 1, 10.0) for day in (1, 4)]
        for _ in range(2):
            maintenance.reprocess(
                corrected_df, customers, path, february(2), february(3)
            )
            assert_same_rows(
                jobs.read_rollup(spark, path),
                [*unchanged_rows, (february(2), "STD", "mid", 1, 50.0)],
            )
        assert find_rewritten_folders(published, parquet_files(path)) == {
            "event_date=2025-02-02",
            "event_date=2025-02-03",
        }

    def test_does_not_publish_on_control_total_mismatch(
        self, spark, customers, path, published, monkeypatch
    ):
        def inflate_totals(df, dimension_df, *grain, **kwargs):
            return sales_totals(
                df,
                dimension_df if grain else dimension_df.union(dimension_df),
                *grain,
                **kwargs,
            )

        monkeypatch.setattr(maintenance, "sales_totals", inflate_totals)
        with pytest.raises(ParityError):
            maintenance.reprocess(
                frame(spark, [make_sale(2, 2)], TRANSACTIONS_SCHEMA),
                customers,
                path,
                february(2),
                february(3),
            )
        assert parquet_files(path) == published

    def test_merge_rejects_rollup_without_journal(
        self, transactions, customers, path, published
    ):
        with pytest.raises(ValueError, match="no journal"):
            maintenance.merge_new_days(transactions, customers, path)


@pytest.mark.parametrize("stopped_in", ["overwrite_table", "replace_partitions"])
def test_merge_applies_load_exactly_once_after_crash(
    spark, customers, path, monkeypatch, stopped_in
):
    initial_df = frame(spark, [make_sale(1, 1), make_sale(2, 2)], TRANSACTIONS_SCHEMA)
    assert maintenance.merge_new_days(initial_df, customers, path) == {
        february(1),
        february(2),
    }
    files_before = parquet_files(path)
    combined_df = initial_df.union(frame(spark, [make_sale(1, 9)], TRANSACTIONS_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(snapshots, stopped_in, stop)
        maintenance.merge_new_days(combined_df, customers, path)
    maintenance.merge_new_days(combined_df, customers, path)
    assert_same_rows(
        jobs.read_rollup(spark, path), sales_totals(combined_df, customers)
    )
    assert find_rewritten_folders(files_before, parquet_files(path)) == {
        "event_date=2025-02-01"
    }


def test_join_checkpoint_is_reused_until_input_changes(spark, tmp_path, path):
    tables = {
        "raw_transactions": [make_sale(1, 1)],
        "raw_customers": awkward.customers(),
    }
    raw = RawZone.of_data_folder(write_data_folder(tmp_path / "data", tables))
    checkpoint_customer_join(spark, raw, path)
    checkpoint_files = parquet_files(path)
    assert checkpoint_customer_join(spark, raw, path).first().segment == "STD"
    assert parquet_files(path) == checkpoint_files
    write_parquet_file(Path(raw.customers), [(7, "VIP", None)], CUSTOMERS_SCHEMA)
    assert checkpoint_customer_join(spark, raw, path).first().segment == "VIP"


def test_workflow_reports_both_jobs_with_matching_totals(spark, small_dir, lake):
    group_count, tx_count, revenue, _ = query_rollup_totals(small_dir)
    results = queries.before_after_workflow(spark, small_dir, lake=lake).collect()
    expected = [
        (model, 2, group_count, tx_count, revenue)
        for model in (jobs.BASELINE_MODEL, jobs.OPTIMIZED_MODEL)
    ]
    assert_same_rows([result[:5] for result in results], expected)
    for result in results:
        assert 0 < result.p50_s <= result.p95_s
        assert result.avg_cost_eur == pytest.approx(result.p50_s / 3600 * 2.5)
        assert result.model_name in Path(lake.report, "markdown/report.md").read_text()


def test_failed_run_restart_leaves_table_intact_after_each_attempt(spark, small_dir):
    _, tx_count, revenue, _ = query_rollup_totals(small_dir)
    attempts = queries.failed_run_restart(spark, small_dir).collect()
    expected = [
        (*attempt, tx_count, revenue)
        for attempt in enumerate(["SUCCESS", "FAIL", "SUCCESS"], start=1)
    ]
    assert_same_rows([attempt[:4] for attempt in attempts], expected)


class TestTracking:
    def test_logs_every_source_and_target_in_order(self, spark, awkward_dir):
        group_count, _, _, date_count = query_rollup_totals(awkward_dir)
        assert collect_rows(
            queries.tracked_rollup_lineage(spark, awkward_dir)
            .orderBy("logged_ts")
            .drop("logged_ts")
        ) == [
            (
                "transactions_optimized",
                "read",
                "raw/customers",
                len(awkward.customers()),
            ),
            (
                "transactions_optimized",
                "read",
                "raw/transactions",
                len(awkward.transactions()),
            ),
            (
                "transactions_optimized",
                "write",
                "silver/transactions_optimized",
                group_count,
            ),
            ("daily_revenue", "read", "silver/transactions_optimized", group_count),
            ("daily_revenue", "write", "gold/daily_revenue", date_count),
        ]

    def test_failed_write_is_not_logged(self, spark, lake):
        tracker = LineageTracker(spark, lake, "model", version="1.2")
        tracker.write(spark.range(1), "good")
        with pytest.raises(AnalysisException):
            tracker.write(spark.range(1), "bad", by_date="absent")
        assert collect_rows(read_lineage_log(spark, lake).drop("logged_ts")) == [
            ("write", "model", "good", "1.2")
        ]


class TestAblation:
    def test_tuning_steps_are_reflected_in_plan_or_output_files(self, spark, small_dir):
        results = sorted(queries.tuning_ablation(spark, small_dir).collect())
        results_by_step = {row.step: row for row in results}
        assert list(results_by_step) == ["untuned", *ablation.TUNING_STEPS]
        assert [row.runs_python for row in results] == [True] + [False] * 4
        assert [row.join_operator for row in results] == ["SortMergeJoin"] * 4 + [
            "BroadcastHashJoin"
        ]
        assert (
            results_by_step["compact_output"].output_files
            < results_by_step["untuned"].output_files
        )
        for before, after in zip(results, results[1:]):
            assert after.step_gain_pct == pytest.approx(
                (1 - after.seconds / before.seconds) * 100
            )

    @pytest.mark.parametrize("strategy", ["SHUFFLE", "SALTED"])
    def test_bucket_column_is_computed_after_join(self, spark, awkward_dir, strategy):
        rollup_df = ablation.RollupVariant(JoinStrategy[strategy]).rollup(
            spark, RawZone.of_data_folder(awkward_dir)
        )
        _, join_subplan = get_physical_plan(rollup_df).split("SortMergeJoin")
        assert "bucket#" not in join_subplan
        assert_matches_sql(rollup_df, DAILY_SALES, awkward_dir)

    def test_timed_runs_scale_shuffle_partitions_to_input(
        self, spark, small_dir, lake, monkeypatch
    ):
        def overwrite_table_spy(*args):
            partition_counts.append(get_shuffle_partitions(spark))
            sinks.overwrite_table(*args)

        raw = RawZone.of_data_folder(small_dir)
        partition_counts = []
        monkeypatch.setattr(ablation, "overwrite_table", overwrite_table_spy)
        with overridden(spark, {TASK_ROWS: raw.read(spark)[0].count() // 20}):
            ablation.measure_tuning_steps(spark, raw, lake, steps={}, repeats=1)
        assert min(partition_counts) >= 20 > get_shuffle_partitions(spark)

    def test_rejects_step_that_changes_results(
        self, spark, awkward_dir, lake, monkeypatch
    ):
        def compute_lossy_totals(df, dimension_df, rule, strategy):
            return sales_totals(
                df.filter("id > 0") if strategy is JoinStrategy.SALTED else df,
                dimension_df,
                rule=rule,
            )

        monkeypatch.setattr(ablation, "sales_totals", compute_lossy_totals)
        steps = {"salt": {"strategy": JoinStrategy.SALTED, "adaptive": False}}
        with pytest.raises(ParityError):
            ablation.measure_tuning_steps(
                spark, RawZone.of_data_folder(awkward_dir), lake, steps
            )


class TestSyntheticData:
    def test_default_spec_generates_expected_distribution(self, spark):
        sales_df, customers_df = generate_star_schema(spark, StarSchemaSpec())
        daily_counts_df = sales_df.groupBy("day").agg(
            count("*"), count_if(col("customer_id") == 0)
        )
        assert collect_rows(daily_counts_df.drop("day")) == [(8571, 1714)] * 14
        assert_same_rows(
            customers_df.groupBy("segment").count(), [("VIP", 2000), ("STD", 8000)]
        )
        in_bounds = "amount >= 0 AND amount < 200 AND customer_id BETWEEN 0 AND 9999 AND date(event_ts) = day"
        assert sales_df.filter(
            f"NOT ({in_bounds}) OR customer_id = 0 AND hour(event_ts) < 12"
        ).isEmpty()

    def test_generation_is_deterministic_per_seed(self, spark):
        first_rows, same_seed_rows, other_seed_rows = (
            sorted(
                collect_rows(
                    generate_star_schema(
                        spark, StarSchemaSpec(transactions=50, seed=seed)
                    )[0]
                )
            )
            for seed in (1, 1, 2)
        )
        assert first_rows == same_seed_rows != other_seed_rows

    def test_matches_daily_volume_and_skew_of_source(
        self, spark, any_dir, large_data_plans
    ):
        def count_by_day(df):
            return df.groupBy("day").agg(count("*"), count_if(col("customer_id") == 0))

        source_df, _ = RawZone.of_data_folder(any_dir).read(spark)
        synthetic_df = queries.synthetic_stand_in(spark, any_dir)
        assert synthetic_df.dtypes == source_df.dtypes
        assert_same_rows(count_by_day(synthetic_df), count_by_day(source_df))
