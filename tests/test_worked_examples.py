"""Query tests on small synthetic datasets with hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from evenkeel.catalog import queries as catalog
from evenkeel.layout import queries as layout
from evenkeel.lineage import queries as lineage
from evenkeel.reliability import queries as reliability
from evenkeel.runs import queries as runs
from evenkeel.sales import queries as sales
from tests.awkward import MB, NAN
from tests.support import assert_same_rows, write_data_folder

MINUTES_PER_DAY = 24 * 60


def at(minutes):
    """Return the timestamp `minutes` minutes after 2025-01-06 00:00 (a Monday)."""
    return datetime(2025, 1, 6) + timedelta(minutes=minutes)


def run(model, start, minutes, status="SUCCESS", cost=None):
    return (
        model,
        f"{model}{start}",
        at(start),
        at(start + minutes),
        minutes * 60.0,
        status,
        cost,
    )


def make_model_entry(model, owner="team", schedule=None, tier=None):
    return model, owner, None, None, None, schedule, tier


def make_event(minute, model, action, path):
    return at(minute), action, model, path, None


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, expected, **tables):
        assert_same_rows(query(spark, write_data_folder(tmp_path, tables)), expected)

    return assert_query_result


class TestIncidents:
    # Model a has incidents from minute 0 to 50 and 100 to 190, and an unresolved one starting at 200.
    # Status matching is case-sensitive, so "success" counts as neither a success nor a failure.
    RUNS = (
        run("a", 0, 10, "FAIL:OSError"),
        run("a", 20, 5, "FAIL:OSError"),
        run("a", 30, 1, "success"),
        run("a", 40, 10),
        run("a", 100, 10, "FAIL"),
        run("a", 130, 60, "SUCCESS_WITH_WARNINGS"),
        run("a", 200, 10, "FAIL:Key:Error"),
        run("b", 0, 10),
        run("b", 210, 40),
    )

    def test_mttr(self, check):
        expected = [("a", 3, 2, 1, 140.0, 70.0, False), ("b", 0, 0, 0, 0.0, None, None)]
        check(reliability.mttr, expected, job_runs=self.RUNS)

    def test_incident_log(self, check):
        expected = [
            ("a0", "a", "FAIL:OSError", at(0), 2, "a40", at(50), 50.0),
            ("a100", "a", "FAIL", at(100), 1, "a130", at(190), 90.0),
            ("a200", "a", "FAIL:Key:Error", at(200), 1, None, None, None),
        ]
        check(reliability.incident_log, expected, job_runs=self.RUNS)

    def test_tier_slo_scorecard(self, check):
        expected = [
            ("T1", 1, 7, 200 / 7, 50.0, 70.0, False, False, False),
            (None, 1, 2, 100.0, 100.0, None, True, True, None),
        ]
        registry = [
            make_model_entry("a", tier="T2"),
            make_model_entry("a", tier=" t1"),
            make_model_entry("b", tier=" "),
            make_model_entry("idle", tier="T3"),
        ]
        check(
            reliability.tier_slo_scorecard,
            expected,
            job_runs=self.RUNS,
            models_registry=registry,
        )

    def test_failure_classes(self, check):
        expected = [
            ("OSError", 3, 2, 900.0, at(0), at(300), "a"),
            ("Key:Error", 1, 1, 600.0, at(200), at(200), "a"),
            (None, 1, 1, 600.0, at(100), at(100), "a"),
        ]
        check(
            reliability.failure_classes,
            expected,
            job_runs=[*self.RUNS, run("b", 300, -5, "FAIL:OSError")],
        )

    def test_model_uptime(self, check):
        # Between minutes 10 and 250, model a's latest run is a failure from 10 to 31, 110 to 190 and 210 onward.
        expected = [("a", True, 4.0, 141 / 60, 41.25), ("b", False, 4.0, 0.0, 100.0)]
        check(reliability.model_uptime, expected, job_runs=self.RUNS)


def test_partition_freshness_slo(check):
    files = [
        ("sales/day=2025-01-06/a.parquet", 1, at(MINUTES_PER_DAY + 60)),
        ("sales/day=2025-01-06/_SUCCESS", 0, at(9 * MINUTES_PER_DAY)),
        ("sales/day=2025-01-07/hour=1/a.csv", 1, at(MINUTES_PER_DAY)),
        ("sales/day=2025-01-07/hour=2/a.csv", 1, at(2 * MINUTES_PER_DAY + 61)),
        ("sales/day=2025-01-09/a.orc", 1, at(3 * MINUTES_PER_DAY)),
        ("sales/day=2025-02-30/a.orc", 1, at(0)),
        ("other/hour=1/day=2025-01-06/a.orc", 1, at(0)),
    ]
    check(
        reliability.partition_freshness_slo,
        [("sales", 4, 2, 1, 1, 50.0, False)],
        storage_files=files,
    )


def test_missed_daily_runs(check):
    job_runs = [
        run("a", 0, 1),
        run("a", 2 * MINUTES_PER_DAY, 1, "FAIL"),
        run("a", 4 * MINUTES_PER_DAY, 1),
        run("a", 5 * MINUTES_PER_DAY, 1, "success"),
    ]
    job_runs += [run("b", 0, 1), run("b", 7 * MINUTES_PER_DAY, 1)]
    registry = [
        make_model_entry("a", schedule=" Daily"),
        make_model_entry("b", schedule="weekly"),
        make_model_entry("c", schedule="daily"),
    ]
    expected = [
        ("a", date(2025, 1, 7), date(2025, 1, 9), 3, 1),
        ("a", date(2025, 1, 11), date(2025, 1, 11), 1, 1),
    ]
    check(
        reliability.missed_daily_runs,
        expected,
        job_runs=job_runs,
        models_registry=registry,
    )


def test_pareto_offenders(check):
    job_runs = [
        run("a", 0, 4),
        run("a", 9, 2),
        run("c", 0, 2),
        run("b", 0, 2),
        run("b", 9, -7),
        run("minor", 0, 99),
    ]
    registry = [
        make_model_entry(model, tier=tier)
        for model, tier in zip(["a", "a", "b", "c", "minor"], "T1 T1 t2 T2 T3".split())
    ]
    expected = [
        ("a", "T1", 360.0, 1, 60.0, 60.0, True),
        ("b", "T2", 120.0, 2, 20.0, 80.0, True),
        ("c", "T2", 120.0, 3, 20.0, 100.0, False),
    ]
    check(
        catalog.pareto_offenders, expected, job_runs=job_runs, models_registry=registry
    )


def test_model_catalog(check):
    job_runs = [
        run("a", 0, 1, cost=1.0),
        run("a", 5, 2, cost=NAN),
        run("a", 9, 9, "FAIL", 2.0),
    ]
    job_runs.append(run("wild", 0, 1, "FAIL"))
    registry = [
        make_model_entry("a", "zoo", tier="t2"),
        make_model_entry("a", " Web ", tier="T3"),
        make_model_entry("idle", ""),
        make_model_entry(None),
    ]
    expected = [
        ("a", True, "Web", "T2", 3, 100 / 3, 117.0, 1.5, at(7)),
        ("wild", False, None, None, 1, 100.0, None, None, None),
        ("idle", True, None, None, 0, None, None, None, None),
    ]
    check(catalog.model_catalog, expected, job_runs=job_runs, models_registry=registry)


def test_orphan_models(check):
    expected = [
        ("wild", "unregistered", 2, at(5)),
        ("wild", "untracked", 2, at(5)),
        ("ghost", "unregistered", 0, None),
        ("idle", "unowned", 0, None),
        ("idle", "never_run", 0, None),
    ]
    check(
        catalog.orphan_models,
        expected,
        job_runs=[run("fine", 0, 1), run("wild", 0, 1), run("wild", 5, 1, "FAIL")],
        models_registry=[
            make_model_entry("fine"),
            make_model_entry("fine", None),
            make_model_entry("idle", " "),
            make_model_entry(None),
        ],
        model_lineage=[
            make_event(0, "fine", "read", "x"),
            make_event(0, "ghost", "READ", "x"),
            make_event(0, None, "read", "x"),
        ],
    )


def test_runtime_change_points(check):
    # Alternating 2- and 8-minute runs have a geometric mean of 4 minutes.
    minutes = [2, 8] * 6 + [60] * 8
    job_runs = [run("a", 100 * i, duration) for i, duration in enumerate(minutes)] + [
        run("a", 1, 500, "FAIL")
    ]
    job_runs += [run("too_few", i, 1 + i) for i in range(19)]
    check(
        runs.runtime_change_points,
        [("a", 20, "a1200", at(1200), 240.0, 3600.0, 15.0)],
        job_runs=job_runs,
    )


def test_weekly_run_trend(check):
    job_runs = [
        run("a", 0, 1, cost=1.0),
        run("a", 7 * MINUTES_PER_DAY - 1, 2, cost=NAN),
        run("a", 9, 9, "FAIL", 2.0),
    ]
    job_runs += [run("a", 7 * MINUTES_PER_DAY, 3.9), run("a", 21 * MINUTES_PER_DAY, 1)]
    expected = [
        ("a", date(2025, 1, 6), 3, 200 / 3, 90.0, 117.0, 3.0, None),
        ("a", date(2025, 1, 13), 1, 100.0, 234.0, 234.0, None, 2.0),
        ("a", date(2025, 1, 27), 1, 100.0, 60.0, 60.0, None, None),
    ]
    check(runs.weekly_run_trend, expected, job_runs=job_runs)


def test_stale_outputs(check):
    events = [
        make_event(0, "a", "read", path) for path in ("newer", "newest", "same", "out")
    ]
    events += [make_event(minute, "a", "write", "out") for minute in (5, 10)]
    write_minute_by_path = {"same": 10, "newer": 11, "newest": 40, "out": 99}
    events += [
        make_event(minute, "b", "write", path)
        for path, minute in write_minute_by_path.items()
    ]
    check(
        lineage.stale_outputs,
        [("a", "out", at(10), 2, at(40), 30.0)],
        model_lineage=events,
    )


def test_load_to_availability_slo(check):
    # A single read consumes the loads at minutes 0, 10 and 20, and the write at 70 makes them available.
    # The load at minute 441 is too recent to evaluate.
    events = [
        make_event(minute, "loader", "write", "in")
        for minute in (0, 10, 10, 20, 100, 200, 440, 441)
    ]
    events += [make_event(minute, "a", "read", "in") for minute in (20, 30, 100, 500)]
    events += [make_event(minute, "a", "write", "out") for minute in (15, 70, 100)] + [
        make_event(5, "viewer", "read", "in")
    ]
    check(
        lineage.load_to_availability_slo,
        [("a", "in", 6, 3, 1, 2, 70.0, False)],
        model_lineage=events,
    )


def test_reprocess_plan(check):
    def make_transaction(transaction_id, event_day, ingest_day, amount=1.0):
        return (
            transaction_id,
            7,
            amount,
            event_day and datetime(2025, 1, event_day),
            date(2025, 1, ingest_day),
        )

    raw_rows = [
        make_transaction(1, 2, 9),
        make_transaction(2, 8, 9),
        make_transaction(3, 9, 9),
        make_transaction(4, 5, 9),
        make_transaction(5, None, 9),
        make_transaction(6, 3, 3),
    ]
    resent_rows = [
        make_transaction(2, 8, 9, 2.0),
        make_transaction(3, 9, 9),
        make_transaction(3, 9, 9),
        make_transaction(44, 5, 9),
    ]
    expected = [
        (date(2025, 1, 2), date(2025, 1, 2), 1, 0),
        (date(2025, 1, 8), date(2025, 1, 9), 1, 2),
        (None, None, 1, 0),
    ]
    check(
        sales.reprocess_plan,
        expected,
        raw_transactions=raw_rows,
        resent_transactions=resent_rows,
    )


class TestStorageAdvice:
    SIZES = {
        **{f"storm/day={day}/{i}.parquet": MB for day in (1, 2) for i in range(3)},
        "storm/_temporary/0.parquet": MB,
        "unread/0.parquet": 1,
        "unread/1.parquet": 1,
        "large/0.parquet": 200 * MB,
        "larger/0.parquet": 300 * MB,
    }
    FILES = [(path, size, at(0)) for path, size in SIZES.items()]
    LOG = (
        *(
            make_event(0, "a", "read", path)
            for path in ("storm", "storm", "large", "larger", "absent")
        ),
        make_event(1, "a", "write", "unread"),
        make_event(2, "b", "read", "storm"),
        make_event(3, "c", "write", "absent"),
    )

    def test_compaction_priorities(self, check):
        expected = [("storm", 2, 4, 2, 8), ("unread", 1, 1, 0, 0)]
        check(
            layout.compaction_priorities,
            expected,
            storage_files=self.FILES,
            model_lineage=self.LOG,
        )

    def test_tuning_playbook_advice(self, check):
        expected = [
            ("a", 3, 506 * MB, "larger", 1, 1, 1, 1, True),
            ("b", 1, 6 * MB, "storm", 0, 1, 0, 0, True),
            ("c", 0, 0, None, 0, 0, 0, 0, False),
        ]
        check(
            layout.tuning_playbook_advice,
            expected,
            storage_files=self.FILES,
            model_lineage=self.LOG,
        )
