"""Tests that schema validation covers every input file, not just the one Spark uses for schema inference."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from evenkeel.lake import RawZone
from evenkeel.quality.queries import data_contract_validation
from evenkeel.runs.log import read_run_log
from evenkeel.sales import jobs, queries
from evenkeel.sources import storage
from evenkeel.sources.data_folder import load
from evenkeel.sources.schemas import CUSTOMERS_SCHEMA, TRANSACTIONS_SCHEMA, SchemaError
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    parquet_files,
    collect_rows,
    write_parquet_file,
)

DAYS = ["2025-02-01", "2025-02-02", "2025-02-03"]
SALE = (1, 7, 10.0, datetime(2025, 2, 1))
VALID_TABLE = to_arrow_table([(*SALE, None)], TRANSACTIONS_SCHEMA).drop_columns("day")
INVALID_TABLES = {
    "amount is missing": VALID_TABLE.rename_columns({"amount": "price"}),
    "amount is string": VALID_TABLE.set_column(2, "amount", pa.array(["10"])),
}


def write_input_partition(folder, table_name, day, arrow_table):
    file = Path(folder, f"{table_name}.parquet", f"day={day}", "part one.parquet")
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, file)


@pytest.fixture
def folder(tmp_path):
    write_parquet_file(
        tmp_path / "data/raw_customers.parquet", [(7, "STD", None)], CUSTOMERS_SCHEMA
    )
    for table_name in ("raw_transactions", "resent_transactions"):
        for day in DAYS:
            write_input_partition(tmp_path / "data", table_name, day, VALID_TABLE)
    return str(tmp_path / "data")


@pytest.mark.parametrize("day", DAYS)
@pytest.mark.parametrize("flaw", INVALID_TABLES)
def test_schema_mismatch_in_any_partition_raises_with_path(spark, folder, day, flaw):
    write_input_partition(folder, "resent_transactions", day, INVALID_TABLES[flaw])
    with pytest.raises(SchemaError, match=f"day={day}/.*{flaw}"):
        queries.resent_days_overwrite(spark, folder)

    write_input_partition(folder, "raw_transactions", day, INVALID_TABLES[flaw])
    sales_queries = (
        queries.raw_zone_landing,
        queries.daily_sales_baseline,
        queries.daily_sales_optimized,
    )
    for query in (*sales_queries, data_contract_validation):
        with pytest.raises(SchemaError, match=f"day={day}/.*{flaw}"):
            query(spark, folder)


@pytest.mark.parametrize("job", [jobs.run_baseline, jobs.run_optimized])
def test_job_logs_schema_error_and_leaves_output_unchanged(spark, lake, folder, job):
    job(spark, lake, RawZone.of_data_folder(folder))
    files_before = parquet_files(lake.root)
    write_input_partition(
        folder, "raw_transactions", DAYS[1], INVALID_TABLES["amount is missing"]
    )
    with pytest.raises(SchemaError):
        job(spark, lake, RawZone.of_data_folder(folder))
    assert parquet_files(lake.root) == files_before
    assert_same_rows(
        read_run_log(spark, lake.run_log).select("status"),
        [("SUCCESS",), ("FAIL:SchemaError",)],
    )


def test_accepts_files_with_different_integer_widths(spark, folder):
    write_input_partition(
        folder,
        "raw_transactions",
        DAYS[0],
        VALID_TABLE.set_column(1, "customer_id", pa.array([7], pa.int32())),
    )
    assert_same_rows(
        load(spark, folder, "raw_transactions"),
        [(*SALE, date.fromisoformat(day)) for day in DAYS],
    )


def test_validates_files_on_filesystem_unsupported_by_arrow(spark, folder, monkeypatch):
    monkeypatch.setattr(storage, "_ARROW_SCHEMES", {"file": "unknown"})
    assert len(collect_rows(load(spark, folder, "raw_transactions"))) == 3
    write_input_partition(
        folder, "raw_transactions", DAYS[2], INVALID_TABLES["amount is missing"]
    )
    with pytest.raises(SchemaError, match="amount is missing"):
        load(spark, folder, "raw_transactions")
