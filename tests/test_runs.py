"""Tests for run log ingestion, reporting, statistical estimates and predictive models."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path
from statistics import mean, median

import pytest
from pyspark.sql.functions import col, to_date, when

from evenkeel.plans.settings import FILE_BYTES, overridden
from evenkeel.reliability.queries import run_failure_risk
from evenkeel.reliability.risk import backtest_risk, with_run_history
from evenkeel.runs import costs, ingest, queries
from evenkeel.runs.forecast import backtest_runtimes
from evenkeel.runs.log import read_run_log
from evenkeel.runs.report import write_report
from evenkeel.sources.data_folder import load
from evenkeel.sources.schemas import RUNS
from tests import awkward
from tests.support import assert_same_rows, frame, collect_rows, get_test_data_dir

SPLIT_TS = datetime(2025, 2, 24)

parametrize_scales = pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])


def run(model, start, seconds, status="SUCCESS"):
    return (
        model,
        f"{model}@{start}",
        start,
        start + timedelta(seconds=seconds),
        seconds,
        status,
        seconds / 1440,
    )


class TestReport:
    def test_builds_report_from_csv_log(self, spark, tmp_path, path):
        durations = {
            "sales_baseline": [26.5218, 26.8266, 26.9560],
            "sales_optimized": [6.0700, 5.8797, 5.6461],
        }
        timestamps = "2025-01-06T10:00:00.5+00:00,2025-01-06T10:00:30+00:00"
        lines = [
            f"{model},id,{timestamps},{seconds},SUCCESS,"
            for model in durations
            for seconds in durations[model]
        ]
        # Synthetic lines: a failed run, a duplicate header and a truncated record.
        noise_lines = [
            f"sales_optimized,id,{timestamps},99,FAIL:OSError,",
            ",".join(RUNS.names),
            "sales_optimized,id,2025-0",
        ]
        log_path = tmp_path / "runs.csv"
        log_path.write_text("\n".join([",".join(RUNS.names), *lines, *noise_lines]))

        write_report(read_run_log(spark, str(log_path)), path)
        markdown = Path(path, "markdown/report.md").read_text()
        assert (
            "| sales_baseline | 3 | 26.7681 | 26.8266 | 26.9431 | sales | baseline |"
            in markdown
        )
        assert (
            "| sales_optimized | 3 | 5.8653 | 5.8797 | 6.0510 | sales | optimized |"
            in markdown
        )
        assert "| sales | 26.9431 | 6.0510 | 77.54" in markdown

    def test_csv_exports_contain_all_rows(self, spark, awkward_dir, path):
        report = write_report(load(spark, awkward_dir, "job_runs"), path)
        for name in ("summary", "before_after"):
            assert (
                spark.read.csv(f"{path}/{name}", header=True).count()
                == getattr(report, name).count()
                > 2
            )

    def test_preserves_rows_and_order_across_files(self, spark, path):
        families = [f"f{i:04}" for i in range(1500)]
        models = [
            f"{family}_{version}"
            for family in families
            for version in ("baseline", "optimized")
        ]
        with overridden(spark, {FILE_BYTES: 50_000}):
            files = write_report(
                frame(
                    spark, [run(model, SPLIT_TS, 1.0) for model in models[::-1]], RUNS
                ),
                path,
            ).files
        _, *sections = "".join(Path(file).read_text() for file in files).split("\n## ")
        names = [
            [line.split()[1] for line in section.splitlines()[4:]]
            for section in sections
        ]
        assert names == [models, models, families, families]
        assert len(files) > 1

        (file,) = write_report(
            frame(spark, [run("only", SPLIT_TS, 1.0)], RUNS), path
        ).files
        assert list(Path(path, "markdown").glob("*.md")) == [Path(file)]

    def test_formats_runs_and_costs_and_escapes_model_names(
        self, spark, path, large_data_plans
    ):
        # This timestamp falls in a daylight saving time gap in the session time zone.
        start = datetime(2025, 3, 9, 2, 30)
        runs = [
            (
                f"a|b\nc_{version}",
                "id",
                start,
                start + timedelta(seconds=1.5),
                None,
                "SUCCESS",
                cost,
            )
            for version, cost in (("baseline", 0.02), ("optimized", 0.005))
        ]
        report_lines = (
            Path(*write_report(frame(spark, runs, RUNS), path).files)
            .read_text()
            .splitlines()
        )
        timestamps = "2025-03-09T02:30:00+00:00 | 2025-03-09T02:30:01.5+00:00"
        assert (
            rf"| a\|b c_baseline | id | {timestamps} |  | SUCCESS | 0.0200 |"
            in report_lines
        )
        assert report_lines[-1] == r"| a\|b c | 0.0200 | 0.0050 | 75.0000 |"

    def test_runtime_report_lists_all_models_and_families(self, spark, data_dir, lake):
        model_count = queries.runtime_report(spark, data_dir, lake).count()
        family_count = queries.before_after_p95(spark, data_dir, lake).count()
        _, *sections = (
            Path(lake.report, "runtimes/report.md").read_text().split("\n## ")
        )
        assert [len(section.splitlines()[4:]) for section in sections] == [
            model_count,
            family_count,
        ]
        assert family_count > 100

    def test_missing_log_produces_empty_summary(self, spark, path):
        assert write_report(
            read_run_log(spark, f"{path}/missing"), path
        ).summary.isEmpty()


def test_ingest_writes_loaded_runs_and_rejected_lines(spark, awkward_dir, path):
    lines_df = load(spark, awkward_dir, "run_log_lines")
    outcomes_df = ingest.ingest_log_lines(lines_df, f"{path}/runs", f"{path}/rejected")
    assert_same_rows(
        spark.read.parquet(f"{path}/runs"),
        outcomes_df.filter("outcome = 'loaded'").select(*RUNS.names),
    )
    rejected_df = lines_df.join(
        outcomes_df.filter("outcome = 'rejected'"), ["log_file", "line_no"], "semi"
    )
    assert_same_rows(spark.read.parquet(f"{path}/rejected"), rejected_df)


def test_run_history_merge_is_idempotent(spark, awkward_dir, lake):
    first_df, second_df = (
        queries.run_history_merge(spark, awkward_dir, lake) for _ in range(2)
    )
    assert_same_rows(second_df.drop("origin"), first_df.drop("origin"))
    assert second_df.filter("origin = 'inserted'").isEmpty()


def test_approx_percentiles_are_within_one_percent_rank_error(spark, any_dir):
    durations = defaultdict(list)
    for model, *_, seconds, status, _ in collect_rows(load(spark, any_dir, "job_runs")):
        if (
            status.startswith("SUCCESS")
            and seconds is not None
            and not math.isnan(seconds)
        ):
            durations[model].append(seconds)
            durations[None].append(seconds)
    estimates = collect_rows(queries.approx_runtime_percentiles(spark, any_dir))
    assert_same_rows(
        [row[:2] for row in estimates],
        [(model, len(values)) for model, values in durations.items()],
    )
    for model, count, *percentiles in estimates:
        sorted_durations = sorted(durations[model])
        for quantile, estimate in zip((0.5, 0.95), percentiles):
            min_rank = max(1, math.floor((quantile - 0.01) * count))
            max_rank = min(count, math.ceil((quantile + 0.01) * count) + 1)
            assert (
                sorted_durations[min_rank - 1]
                <= estimate
                <= sorted_durations[max_rank - 1]
            )


class TestGainRanges:
    def test_confidence_interval_coverage_is_about_95_percent(self, spark):
        rng = random.Random(0)
        runs = [
            run(
                f"f{family}_{version}",
                SPLIT_TS + timedelta(day),
                median_seconds * rng.lognormvariate(0, 0.3),
            )
            for family in range(400)
            for version, median_seconds, count in (
                ("baseline", 100, 6 + family % 20),
                ("optimized", 60, 30),
            )
            for day in range(count)
        ]
        intervals = (
            costs.compute_gain_confidence_intervals(frame(spark, runs, RUNS))
            .filter("metric = 'runtime'")
            .collect()
        )
        assert len(intervals) == 400
        assert (
            0.93
            <= mean(row.gain_low_pct <= 40 <= row.gain_high_pct for row in intervals)
            <= 0.99
        )

    def test_assigns_expected_verdicts(self, spark):
        baseline_durations = [90.0, 95.0, 100.0, 105.0, 110.0]
        optimized_durations = {
            "improved": [seconds / 2 for seconds in baseline_durations],
            "worse": [seconds * 2 for seconds in baseline_durations],
            "unclear": [seconds - 1 for seconds in baseline_durations],
            "too_few_runs": [1.0],
            "never_tuned": [],
        }
        runs = [
            run(f"{family}_{version}", SPLIT_TS, seconds)
            for family in optimized_durations
            for version, durations in (
                ("baseline", baseline_durations),
                ("optimized", optimized_durations[family]),
            )
            for seconds in durations
        ]
        verdicts_df = (
            costs.compute_gain_confidence_intervals(frame(spark, runs, RUNS))
            .select("family", "verdict")
            .distinct()
        )
        assert_same_rows(
            verdicts_df,
            [
                (family, family if optimized_durations[family] else "too_few_runs")
                for family in optimized_durations
            ],
        )

    def test_reports_insufficient_runs_when_all_optimized_runs_fail(self, spark):
        runs = [
            run("a_baseline", SPLIT_TS, 9.0),
            run("a_optimized", SPLIT_TS, 1.0, "FAIL"),
            run("b", SPLIT_TS, 1.0, "FAIL"),
        ]
        intervals_df = costs.compute_gain_confidence_intervals(
            frame(spark, runs, RUNS)
        ).filter("metric = 'runtime'")
        actual_df = intervals_df.select(
            "family", "baseline_runs", "optimized_runs", "gain_pct", "enough_runs"
        )
        assert_same_rows(
            actual_df, [("a", 1, 0, None, False), ("b", 0, 0, None, False)]
        )

    def test_confidence_interval_contains_point_estimate(self, spark, any_dir):
        for row in queries.speedup_confidence_range(spark, any_dir).collect():
            assert (
                not row.enough_runs
                or row.gain_low_pct <= row.gain_pct <= row.gain_high_pct
            )


class TestForecast:
    @parametrize_scales
    def test_outperforms_per_model_median_on_holdout(self, spark, scale):
        input_dir = get_test_data_dir(scale)
        train_durations = defaultdict(list)
        holdout_run_ids = set()
        for model, run_id, start, _, seconds, status, _ in collect_rows(
            load(spark, input_dir, "job_runs")
        ):
            if (
                status.startswith("SUCCESS")
                and seconds is not None
                and 0 < seconds < math.inf
            ):
                if start < SPLIT_TS:
                    train_durations[model].append(seconds)
                else:
                    holdout_run_ids.add(run_id)
        medians = {model: median(values) for model, values in train_durations.items()}
        global_median = median(
            seconds for values in train_durations.values() for seconds in values
        )
        predictions = queries.runtime_forecast(spark, input_dir).collect()
        forecast_error = mean(
            abs(math.log(row.predicted_s / row.actual_s)) for row in predictions
        )
        baseline_error = mean(
            abs(math.log(medians.get(row.model_name, global_median) / row.actual_s))
            for row in predictions
        )
        assert sorted(row.run_id for row in predictions) == sorted(holdout_run_ids)
        assert forecast_error < baseline_error * (
            1 if len(holdout_run_ids) >= 500 else 1.25
        )

    def test_holdout_durations_do_not_leak_into_predictions(
        self, spark, large_data_plans
    ):
        runs_df = frame(spark, awkward.job_runs(), RUNS)
        factor = when(to_date("start_ts") >= SPLIT_TS.date(), 9).otherwise(1)
        predictions, perturbed_predictions = (
            backtest_runtimes(df, SPLIT_TS.date()).drop("actual_s").collect()
            for df in (
                runs_df,
                runs_df.withColumn(
                    "duration_seconds", col("duration_seconds") * factor
                ),
            )
        )
        assert_same_rows(predictions, perturbed_predictions)
        assert "steady" in {row.model_name for row in predictions}
        assert all(0 < row.predicted_s < math.inf for row in predictions)

    def test_returns_no_predictions_without_training_data(self, spark):
        assert backtest_runtimes(
            frame(spark, [run("new", SPLIT_TS, 1.0)], RUNS), SPLIT_TS.date()
        ).isEmpty()


class TestFailureRisk:
    @parametrize_scales
    def test_outperforms_base_failure_rate_on_holdout(self, spark, scale):
        input_dir = get_test_data_dir(scale)
        runs = [
            row
            for row in load(spark, input_dir, "job_runs").collect()
            if row.status.startswith(("SUCCESS", "FAIL"))
        ]
        base_rate = mean(
            row.status.startswith("FAIL")
            for row in runs
            if max(row.start_ts, row.end_ts) < SPLIT_TS
        )
        predictions = run_failure_risk(spark, input_dir).collect()
        assert sorted(row.run_id for row in predictions) == sorted(
            row.run_id for row in runs if row.start_ts >= SPLIT_TS
        )
        assert all(0 <= row.risk <= 1 for row in predictions)
        if sum(row.failed for row in predictions) >= 20:
            assert mean((row.risk - row.failed) ** 2 for row in predictions) < mean(
                (base_rate - r.failed) ** 2 for r in predictions
            )

    def test_history_includes_only_runs_completed_before_start(
        self, spark, large_data_plans
    ):
        runs_df = frame(spark, awkward.job_runs(), RUNS)
        completed_runs = [
            row
            for row in runs_df.collect()
            if row.status.startswith(("SUCCESS", "FAIL"))
        ]
        expected = []
        for row in completed_runs:
            prior_runs = [
                r
                for r in completed_runs
                if r.model_name == row.model_name
                and max(r.start_ts, r.end_ts) < row.start_ts
            ]
            expected.append(
                (
                    row.run_id,
                    len(prior_runs),
                    sum(r.status.startswith("FAIL") for r in prior_runs),
                )
            )
        assert_same_rows(
            with_run_history(runs_df).select("run_id", "past_runs", "past_failures"),
            expected,
        )

    def test_handles_failure_free_or_empty_history(self, spark):
        runs_df = frame(
            spark,
            [run("calm", SPLIT_TS + timedelta(day), 1.0) for day in range(-30, 1)],
            RUNS,
        )
        (prediction,) = backtest_risk(runs_df, SPLIT_TS.date()).collect()
        assert 0 < prediction.risk < 0.05
        assert backtest_risk(runs_df, date(2020, 1, 1)).isEmpty()
