"""Tests that streaming queries match the batch results regardless of arrival order or restarts."""

import io
import random
import re
from collections import Counter
from contextlib import redirect_stdout
from datetime import date, datetime
from pathlib import Path

import pytest

from evenkeel.plans.explain import get_physical_plan
from evenkeel.plans.materialize import materialize
from evenkeel.plans.settings import STREAM_TASK_BYTES, TASK_ROWS, overridden
from evenkeel.sales.jobs import read_rollup
from evenkeel.sales.sql import DAILY_SALES
from evenkeel.sources.schemas import TABLE_SCHEMAS, TRANSACTIONS_SCHEMA
from evenkeel.sources.tables import read_trusted_table
from evenkeel.streaming import boards, queries, sql
from evenkeel.streaming.runner import read_parquet_stream
from evenkeel.streaming.transactions import (
    get_alert_table,
    start_daily_sales,
    start_hot_key_alerts,
    start_unique_landing,
)
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parquet_files,
    collect_rows,
    run_sql,
    write_data_folder,
    write_parquet_file,
)


@pytest.fixture
def deliver(spark, tmp_path, path):
    """Stream a table in random order over three micro-batches, with a restart that replays the second."""

    def run_stream(name, start_query):
        rows = awkward.build_edge_case_tables()[name]
        schema = TABLE_SCHEMAS[name]
        source_dir = tmp_path / "inbox"
        random.Random(0).shuffle(rows)
        for part in range(2):
            write_parquet_file(source_dir / f"{part}.parquet", rows[part::3], schema)
        start_query(
            read_parquet_stream(spark, str(source_dir), schema, files_per_batch=1)
        ).awaitTermination()

        # Delete the last batch's commit log entry to simulate a crash between its write and its commit.
        (commits_dir,) = Path(path).rglob("_checkpoint/commits")
        for name in ("1", ".1.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        write_parquet_file(source_dir / "2.parquet", rows[2::3], schema)
        restarted_query = start_query(
            read_parquet_stream(spark, str(source_dir), schema, files_per_batch=1)
        )
        restarted_query.awaitTermination()
        assert [progress["batchId"] for progress in restarted_query.recentProgress] == [
            1,
            2,
        ]

    return run_stream


@pytest.fixture(params=[1, 12], ids=["one_file", "many_files"])
def backlog_dir(request, spark, tmp_path):
    """A data folder with as many transactions as twelve tasks of a stream may take."""
    sales = [
        (i, i % 4 and i, 1.0, datetime(2025, 2, 1, i % 24), date(2025, 2, 1))
        for i in range(1201)
    ] * 2
    table_dir = tmp_path / "data/raw_transactions.parquet"
    for name in TABLE_SCHEMAS.keys() - {table_dir.stem}:
        write_parquet_file(table_dir.with_stem(name), [], TABLE_SCHEMAS[name])
    for part in range(request.param):
        write_parquet_file(
            table_dir / f"{part}.parquet",
            sales[part :: request.param],
            TRANSACTIONS_SCHEMA,
        )
    with overridden(
        spark,
        {
            STREAM_TASK_BYTES: sum(file.stat().st_size for file in table_dir.iterdir())
            // 12
        },
    ):
        yield str(table_dir.parent)


def count_state_updates(path):
    """Count the state store changelog files of the stream at `path`, one per partition per micro-batch."""
    return len(list(Path(path).glob("_checkpoint/state/0/*/[0-9]*.changelog")))


def assert_landed_once(landed_df, data_dir):
    distinct_keys = run_sql(
        "SELECT DISTINCT id, customer_id, amount, event_ts FROM raw_transactions",
        data_dir,
    )
    assert_same_rows(landed_df.drop("day"), distinct_keys.fetchall())
    source_rows = run_sql(
        "SELECT id, customer_id, amount, event_ts, day FROM raw_transactions", data_dir
    ).fetchall()
    assert set(map(repr, collect_rows(landed_df))) <= set(map(repr, source_rows))


def test_daily_sales(spark, deliver, customers, path, awkward_dir):
    deliver(
        "raw_transactions",
        lambda stream_df: start_daily_sales(stream_df, customers, path),
    )
    assert_matches_sql(read_rollup(spark, path), DAILY_SALES, awkward_dir)


def test_daily_sales_scales_join_partitions_with_batch_size(
    spark, small_dir, large_data_plans, monkeypatch
):
    def materialize_spy(df):
        partition_counts.extend(
            re.findall(
                r"hashpartitioning\(customer_id#\w+, _salt#\w+, (\d+)\)",
                get_physical_plan(df),
            )
        )
        return materialize(df)

    partition_counts = []
    (row_count,) = run_sql(
        "SELECT count(*) FROM raw_transactions", small_dir
    ).fetchone()
    monkeypatch.setattr("evenkeel.streaming.transactions.materialize", materialize_spy)
    with overridden(spark, {TASK_ROWS: row_count // 80}):
        assert_matches_sql(
            queries.stream_daily_sales(spark, small_dir), DAILY_SALES, small_dir
        )
    assert min(map(int, partition_counts)) > 40


@pytest.mark.parametrize("buyers", [2000, 5000])
def test_daily_sales_scales_aggregation_with_customer_count(
    spark, tmp_path, large_data_plans, monkeypatch, buyers
):
    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    plans = []
    keys = [*range(buyers), *[7, None] * 1000]
    customer_rows = [
        (key, ("VIP", "STD", None)[i % 3], None) for i, key in enumerate(keys)
    ]
    sales = [
        (1, key, 30.0, datetime(2025, 2, 1), date(2025, 2, 1))
        for key in (0, 7, 7, 8, -1, None)
    ]
    data_dir = write_data_folder(
        tmp_path, {"raw_transactions": sales, "raw_customers": customer_rows}
    )
    monkeypatch.setattr("evenkeel.streaming.transactions.materialize", materialize_spy)
    with overridden(spark, {TASK_ROWS: 100}):
        assert_matches_sql(
            queries.stream_daily_sales(spark, data_dir), DAILY_SALES, data_dir
        )
    partition_counts = re.findall(
        r"hashpartitioning\(customer_id#\w+, segment#\w+, (\d+)\)", *plans
    )
    assert max(map(int, partition_counts)) == len(customer_rows) // 100


def test_dedup_landing(spark, deliver, path, awkward_dir):
    deliver("raw_transactions", lambda stream_df: start_unique_landing(stream_df, path))
    assert_landed_once(
        read_trusted_table(spark, path, TRANSACTIONS_SCHEMA), awkward_dir
    )


def test_dedup_landing_from_data_folder(spark, any_dir):
    assert_landed_once(queries.stream_dedup_landing(spark, any_dir), any_dir)


def test_dedup_landing_scales_tasks_with_backlog_size(spark, backlog_dir, lake):
    assert_landed_once(
        queries.stream_dedup_landing(spark, backlog_dir, lake), backlog_dir
    )
    assert count_state_updates(lake.path("bronze/transactions_unique")) >= 12


def test_dedup_landing_writes_one_file_per_day_and_batch_without_python_udfs(
    spark, tmp_path, path
):
    for batch_id in range(2):
        sales = [
            (i, batch_id, 1.0, None, date(2025, 2, 1 + i % 3)) for i in range(3000)
        ]
        write_parquet_file(
            tmp_path / f"inbox/{batch_id}.parquet", sales * 2, TRANSACTIONS_SCHEMA
        )
    with overridden(spark, {"spark.sql.shuffle.partitions": 64}):
        query = start_unique_landing(
            read_parquet_stream(
                spark, f"{tmp_path}/inbox", TRANSACTIONS_SCHEMA, files_per_batch=1
            ),
            path,
        )
        query.awaitTermination()
    files_per_partition = Counter(
        Path(file).parent.name for file in parquet_files(path)
    )
    assert files_per_partition == {f"day=2025-02-0{day}": 2 for day in (1, 2, 3)}
    assert read_trusted_table(spark, path, TRANSACTIONS_SCHEMA).count() == 6000
    with redirect_stdout(plan := io.StringIO()):
        query.explain()
    assert "partial_min" in plan.getvalue()
    assert not re.search("Python|Arrow|Pandas", plan.getvalue())


def test_hot_key_alerts(spark, deliver, path, awkward_dir):
    deliver("raw_transactions", lambda stream_df: start_hot_key_alerts(stream_df, path))
    assert_matches_sql(
        get_alert_table(spark, path).read(), sql.HOT_KEY_ALERTS, awkward_dir
    )


def test_hot_key_alerts_scale_tasks_with_backlog_size(spark, backlog_dir, lake):
    alerts_df = queries.stream_hot_key_alerts(spark, backlog_dir, lake=lake)
    assert alerts_df.count() == 4
    assert_matches_sql(alerts_df, sql.HOT_KEY_ALERTS, backlog_dir)
    assert count_state_updates(lake.path("ops/hot_key_alerts")) >= 12


def test_model_health(spark, deliver, path, awkward_dir):
    deliver("job_runs", lambda stream_df: boards.start_model_health(stream_df, path))
    assert_matches_sql(
        boards.read_model_health(spark, path), sql.MODEL_HEALTH, awkward_dir
    )


def test_dataset_freshness(spark, deliver, path, awkward_dir):
    deliver(
        "model_lineage",
        lambda stream_df: boards.start_dataset_freshness(stream_df, path),
    )
    assert_matches_sql(
        boards.read_dataset_freshness(spark, path), sql.DATASET_FRESHNESS, awkward_dir
    )


def test_running_query_retracts_alert_when_key_falls_below_threshold(
    spark, tmp_path, path
):
    def ingest_and_get_alerts(filename, customer_id, row_count):
        sales = [
            (1, customer_id, 1.0, datetime(2025, 2, 1, 7), date(2025, 2, 1))
        ] * row_count
        write_parquet_file(tmp_path / filename, sales, TRANSACTIONS_SCHEMA)
        (tmp_path / filename).rename(source_dir / filename)
        query.processAllAvailable()
        return collect_rows(
            get_alert_table(spark, path).read().select("customer_id", "pct")
        )

    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    query = start_hot_key_alerts(
        read_parquet_stream(spark, str(source_dir), TRANSACTIONS_SCHEMA),
        path,
        every="100 milliseconds",
    )
    try:
        assert ingest_and_get_alerts("first.parquet", 7, 5) == [(7, 100.0)]
        assert ingest_and_get_alerts("second.parquet", None, 95) == [(7, 5.0)]
        assert ingest_and_get_alerts("third.parquet", None, 1) == []
    finally:
        query.stop()


def test_rejects_existing_table_without_checkpoint(spark, tmp_path, path):
    table = get_alert_table(spark, path)
    table.commit(table.read())
    with pytest.raises(ValueError, match="no checkpoint"):
        start_hot_key_alerts(
            read_parquet_stream(spark, str(tmp_path), TRANSACTIONS_SCHEMA), path
        )
