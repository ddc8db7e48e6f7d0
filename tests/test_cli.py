"""End-to-end CLI tests, from data generation to reporting."""

from pathlib import Path

import pytest

from evenkeel.cli import main
from evenkeel.quality.parity import ParityError
from evenkeel.sales.jobs import read_rollup
from evenkeel.sales.sql import CORRECTED_DAILY_SALES, REPROCESSED_DAILY_SALES
from tests.support import assert_matches_sql, parquet_files, collect_rows


@pytest.fixture
def evenkeel(spark, capsys):
    """Provide a CLI runner that uses the test Spark session and returns stdout with padding removed."""

    def run_cli(*args):
        main([str(arg) for arg in args])
        return " ".join(capsys.readouterr().out.split()).replace(" |", "|")

    return run_cli


def test_generate_to_report_end_to_end(evenkeel, lake, path):
    evenkeel(
        "generate", lake.root, "--transactions", 2000, "--days", 2, "--files-per-day", 5
    )
    assert "signup_date: date (nullable)" in evenkeel("inspect-customers", lake.root)
    overview = evenkeel("inspect-transactions", lake.root)
    assert "|hot_key|0|400|20.0|" in overview
    assert "|2025-01-02|5|" in overview
    assert "|0|400|20.0|" in evenkeel("top-keys", lake.root)
    assert (
        "|transactions|2025-01-01|"
        in evenkeel("small-files", lake.raw.transactions).partition("below 8 MB")[2]
    )
    evenkeel("compact", lake.raw.transactions, path)
    assert len(parquet_files(path)) == 2

    evenkeel("baseline", lake.root, "--files", 2)
    evenkeel("optimized", lake.root, "--low-below", 30)
    with pytest.raises(ParityError):
        evenkeel("parity", lake.bronze_sales, lake.silver_sales)
    evenkeel("optimized", lake.root, "--hot-keys", 0, 1, "--salts", 4)
    assert "agree" in evenkeel("parity", lake.bronze_sales, lake.silver_sales)
    assert "|transactions_optimized|2|" in evenkeel("report", lake.root)
    assert "|transactions_optimized|2|2|100.0|true|" in evenkeel(
        "query", "success_rate", lake.path("ops")
    )
    assert evenkeel("query", "run_log_ingest", lake.path("ops")).count("|loaded|") == 3


def test_ingest_to_corrected_rollup_end_to_end(
    spark, evenkeel, lake, awkward_dir, path
):
    assert "|transactions_baseline|1|" in evenkeel(
        "workflow", awkward_dir, lake.root, "--repeats", 1
    )
    evenkeel("redeliver", f"{awkward_dir}/resent_transactions.parquet", lake.root)
    evenkeel("reprocess", lake.root, "2025-02-10", "2025-02-16")
    assert_matches_sql(
        read_rollup(spark, lake.silver_sales), REPROCESSED_DAILY_SALES, awkward_dir
    )

    evenkeel("merge", lake.root, f"{path}/merged")
    evenkeel(
        "stream",
        "daily-sales",
        lake.raw.transactions,
        f"{path}/streamed",
        "--customers",
        lake.raw.customers,
    )
    for table in ("merged", "streamed"):
        assert_matches_sql(
            read_rollup(spark, f"{path}/{table}"), CORRECTED_DAILY_SALES, awkward_dir
        )


def test_diagnostics_list_every_partition(spark, evenkeel, lake, path):
    evenkeel("generate", lake.root, "--transactions", 1300, "--days", 130)
    assert evenkeel("inspect-transactions", lake.root).count("|2025-05-10|") == 2
    warnings = evenkeel("small-files", lake.raw.transactions).partition("below 8 MB")[2]
    assert warnings.count("|transactions|") == 130
    assert warnings.endswith("130 in all")
    assert "below 8 MB: 130" in evenkeel(
        "small-files", lake.raw.transactions, "--output", path
    )
    assert spark.read.csv(f"{path}/tiny_folders", header=True).count() == 130


def test_jobs_update_same_table_and_record_lineage(spark, evenkeel, lake, awkward_dir):
    evenkeel("land", awkward_dir, lake.root)
    evenkeel("optimized", lake.root)
    edges = evenkeel("query", "lineage_edges", lake.path("ops"))
    assert (
        "|transactions_optimized|raw/transactions|silver/transactions_optimized|"
        in edges
    )
    evenkeel("redeliver", f"{awkward_dir}/resent_transactions.parquet", lake.root)
    for command in ("merge", "compact-raw", "reprocess"):
        evenkeel(command, lake.root)
    assert_matches_sql(
        read_rollup(spark, lake.silver_sales), CORRECTED_DAILY_SALES, awkward_dir
    )


def test_query_accepts_set_lake_and_output_options(
    spark, evenkeel, awkward_dir, lake, path
):
    settings = ["--set", "salting.hot_keys=4,5", "--set", "salting.salts=2"]
    evenkeel(
        "query", "salted_customer_dimension", awkward_dir, *settings, "--output", path
    )
    assert sorted(
        collect_rows(
            spark.read.parquet(path).filter("salt > 0").select("customer_salted")
        )
    ) == [("4_1",), ("5_1",)]

    output = evenkeel(
        "query",
        "customer_dimension_build",
        awkward_dir,
        "--set",
        "as_of=2021-05-03",
        "--lake",
        lake.root,
    )
    assert "|7|STD|2021-05-01|2|false|" in output
    assert Path(lake.path("silver/customers")).is_dir()


@pytest.mark.parametrize(
    "option",
    ["--set=absent=1", "--set=goals.target_pct=high", "--set=goals=1", "--lake=any"],
)
def test_invalid_parameter_exits_with_error_message(evenkeel, awkward_dir, option):
    with pytest.raises(SystemExit, match="success_rate"):
        evenkeel("query", "success_rate", awkward_dir, option)
