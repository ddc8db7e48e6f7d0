"""Tests for schemas, sinks, file listings, logs and table crash recovery."""

from datetime import date, datetime, timezone
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, substring_index, when, xxhash64

from evenkeel.plans.materialize import CHECKPOINT_DIR, materialize, scratch_scope
from evenkeel.plans.settings import FILE_BYTES, overridden
from evenkeel.sources import sinks, snapshots, storage
from evenkeel.sources.csv_log import CsvLog
from evenkeel.sources.data_folder import load
from evenkeel.sources.listing import list_files_recursively
from evenkeel.sources.schemas import (
    CUSTOMERS_SCHEMA,
    DATE,
    LINEAGE_SCHEMA,
    LONG,
    TIME,
    SchemaError,
    conform_to_schema,
    build_schema,
)
from evenkeel.sources.snapshots import JournaledTable, SnapshotTable
from evenkeel.sources.tables import read_validated_table, read_trusted_table
from evenkeel.sources.text import read_lines
from tests import awkward
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    frame,
    parquet_files,
    find_rewritten_folders,
    collect_rows,
    stop,
)

DATED_SCHEMA = build_schema(day=DATE, value=LONG)
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


def test_conform_widens_types_reorders_and_drops_extra_columns(spark, large_data_plans):
    input_df = spark.sql(
        "SELECT 'x' AS extra, TIMESTAMP '2025-01-06 12:00:00+02:00' AS time, 7 AS value"
    )
    conformed_df = conform_to_schema(input_df, build_schema(value=LONG, time=TIME))
    assert conformed_df.dtypes == [("value", "bigint"), ("time", "timestamp_ntz")]
    assert collect_rows(conformed_df) == [(7, datetime(2025, 1, 6, 10))]


def test_conform_reports_all_schema_mismatches(spark):
    with pytest.raises(
        SchemaError,
        match="customer_id is string, expected bigint; signup_date is missing",
    ):
        conform_to_schema(
            frame(spark, [], "customer_id string, segment string"), CUSTOMERS_SCHEMA
        )


def test_empty_directory_reads_as_empty_table_and_missing_path_raises(
    spark, tmp_path, path
):
    assert read_validated_table(spark, str(tmp_path), DATED_SCHEMA).isEmpty()
    with pytest.raises(AnalysisException):
        read_validated_table(spark, path, DATED_SCHEMA)


def test_partitioned_write_creates_one_file_per_small_partition(
    spark, transactions, path
):
    sinks.overwrite_partitioned(transactions.repartition(8), path, "day")
    assert (
        len(parquet_files(path))
        == len(sinks.list_partition_dates(spark, path, "day"))
        == 7
    )


def test_large_partition_is_written_by_multiple_tasks(spark, path):
    day_col = when(col("id") == 0, TUESDAY).otherwise(MONDAY)
    df = spark.range(200_000).select(
        day_col.alias("day"), xxhash64("id").alias("value")
    )
    with overridden(spark, {FILE_BYTES: 200_000}):
        sinks.overwrite_partitioned(df, path, "day")
    assert len(parquet_files(f"{path}/day={MONDAY}")) > 2
    assert len(parquet_files(f"{path}/day={TUESDAY}")) == 1


def test_publish_drops_stale_partitions_and_preserves_table_on_failure(spark, path):
    sinks.publish_by_date(
        frame(spark, [(MONDAY, 1), (None, 2)], DATED_SCHEMA), path, "day"
    )
    updated_df = frame(spark, [(TUESDAY, 3), (None, 4)], DATED_SCHEMA)
    with pytest.raises(PySparkException):
        sinks.publish_by_date(
            updated_df.repartition(2).withColumn("value", col("value") % 0), path, "day"
        )
    assert_same_rows(
        read_trusted_table(spark, path, DATED_SCHEMA), [(MONDAY, 1), (None, 2)]
    )
    sinks.publish_by_date(updated_df, path, "day")
    assert_same_rows(read_trusted_table(spark, path, DATED_SCHEMA), updated_df)
    sinks.publish_by_date(
        read_trusted_table(spark, path, DATED_SCHEMA).filter("value < 0"), path, "day"
    )
    assert sinks.list_partition_dates(spark, path, "day") == set()


def make_crashing_move(crash_after):
    """Return a replacement for `storage.move` that crashes after `crash_after` successful moves."""
    moves = iter([storage.move] * crash_after)
    return lambda *args: next(moves, stop)(*args)


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_next_publish_recovers_from_interrupted_directory_swap(
    spark, path, monkeypatch, moves
):
    sinks.publish(spark.range(1), path)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(storage, "move", make_crashing_move(moves))
        sinks.publish(spark.range(2), path)
    with sinks.replacing(spark, path) as staging_dir:
        assert spark.read.parquet(path).count() == (2 if moves else 1)
        sinks.overwrite_table(spark.range(3), staging_dir)
    assert spark.read.parquet(path).count() == 3


def test_batch_append_is_idempotent_after_crash(spark, path, monkeypatch):
    df = frame(spark, [(MONDAY, 1), (TUESDAY, 2), (None, 3)], DATED_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(storage, "move", make_crashing_move(1))
        sinks.append_batch_once(df, path, "day", 0)
    for batch_id in (0, 0, 1):
        sinks.append_batch_once(df, path, "day", batch_id)
    assert_same_rows(read_trusted_table(spark, path, DATED_SCHEMA), df.union(df))


def test_null_and_edge_case_partition_dates_round_trip(spark, path):
    # 1582-10-10 is one of the days skipped by the Julian-to-Gregorian calendar switch.
    dates = {None, date.min, date(1582, 10, 10), date.max}
    rows = [(day, 1) for day in dates]
    assert (
        sinks.replace_partitions(frame(spark, rows, DATED_SCHEMA), path, "day") == dates
    )
    assert sinks.list_partition_dates(spark, path, "day") == dates
    assert_same_rows(
        read_trusted_table(spark, path, DATED_SCHEMA).filter(
            sinks.build_date_filter("day", dates)
        ),
        rows,
    )


def test_recursive_listing_returns_all_files_with_sizes(spark, tmp_path):
    sizes = {
        "t/day=1/a b.parquet": 3,
        "t/day=1/_SUCCESS": 0,
        "t/day=2/_temporary/0/.c.crc": 8,
        "t/top.csv": 1,
    }
    for name, size in sizes.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * size)
    assert_same_rows(
        list_files_recursively(spark, str(tmp_path / "t")).drop("modified_ts"),
        sizes.items(),
    )
    assert list_files_recursively(spark, str(tmp_path / "missing")).isEmpty()


def test_lines_are_numbered_across_file_splits(spark, tmp_path, large_data_plans):
    files = {
        "long.csv": [f"line {number}" * (number % 4) for number in range(1, 300)],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        lines_df = read_lines(spark, str(tmp_path)).withColumn(
            "log_file", substring_index("log_file", "/", -1)
        )
    assert_same_rows(
        lines_df,
        [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(lines, start=1)
        ],
    )


def test_registry_round_trips_through_csv(spark, awkward_dir, tmp_path):
    registry_df = load(spark, awkward_dir, "models_registry")
    sinks.export_csv(
        registry_df.select(*reversed(registry_df.columns)),
        str(tmp_path / "models_registry.csv"),
    )
    assert_same_rows(
        load(spark, str(tmp_path), "models_registry"), awkward.models_registry()
    )


class TestCsvLog:
    ENTRY = {"action": "read", "model_name": "m", "path": 'a "b", c', "version": None}

    def append_twice(self, spark, path):
        log = CsvLog(spark, path, LINEAGE_SCHEMA)
        for hour in (1, 2):
            log.append(
                logged_ts=datetime(2025, 1, 6, hour, tzinfo=timezone.utc), **self.ENTRY
            )
        assert_same_rows(
            log.read(),
            [(datetime(2025, 1, 6, hour), *self.ENTRY.values()) for hour in (1, 2)],
        )

    def test_writes_header_once(self, spark, path):
        self.append_twice(spark, path)
        assert [
            file.read_text().count("logged_ts") for file in Path(path).iterdir()
        ] == [1]

    def test_appends_to_existing_single_file_log(self, spark, path):
        Path(path).write_text("timestamp,action,model_name,path,version\n")
        self.append_twice(spark, path)

    def test_falls_back_to_new_file_when_append_fails(self, spark, path, monkeypatch):
        original_append = storage.append_text
        monkeypatch.setattr(
            storage,
            "append_text",
            lambda spark, file, text: original_append(spark, f"{file}/nowhere", text),
        )
        self.append_twice(spark, path)
        assert len(list(Path(path).iterdir())) == 2


class TestVersionedTables:
    def test_snapshot_can_be_derived_from_previous_version(self, spark, path):
        table = SnapshotTable(spark, path, DATED_SCHEMA)
        for value in range(4):
            table.commit(
                table.read().union(frame(spark, [(MONDAY, value)], DATED_SCHEMA)),
                note=str(value),
            )
        assert_same_rows(table.read(), [(MONDAY, value) for value in range(4)])
        assert (table.latest().version, table.note()) == (3, "3")
        with pytest.raises(ValueError, match="already past"):
            table.commit(table.read(), version=3)

    def test_interrupted_commit_is_not_visible_to_readers(
        self, spark, path, monkeypatch
    ):
        table = SnapshotTable(spark, path, DATED_SCHEMA)
        table.commit(frame(spark, [(MONDAY, 1)], DATED_SCHEMA))
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(storage, "write_text", stop)
            table.commit(frame(spark, [(MONDAY, 2)], DATED_SCHEMA))
        assert collect_rows(table.read()) == [(MONDAY, 1)]

    def test_recover_replays_journaled_change_after_crash(
        self, spark, path, monkeypatch
    ):
        table = JournaledTable(spark, path, DATED_SCHEMA, "day")
        table.replace_dates(frame(spark, [(MONDAY, 1), (TUESDAY, 1)], DATED_SCHEMA))
        files_before = parquet_files(path)
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(snapshots, "replace_partitions", stop)
            table.replace_dates(frame(spark, [(TUESDAY, 2)], DATED_SCHEMA))
        table.recover()
        assert_same_rows(table.read(), [(MONDAY, 1), (TUESDAY, 2)])
        assert find_rewritten_folders(files_before, parquet_files(path)) == {
            f"day={TUESDAY}"
        }


def test_materialized_data_stays_in_checkpoint_dir_until_scope_exits(spark):
    def materialize_and_get_file(df):
        return Path(urlsplit(materialize(df).inputFiles()[0]).path)

    unscoped_file = materialize_and_get_file(spark.range(3))
    with scratch_scope(spark) as retain:
        scoped_file = materialize_and_get_file(spark.range(3))
        assert scoped_file.exists()
        retained_df = retain(spark.read.parquet(str(scoped_file.parent)))
    assert retained_df.count() == 3
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert unscoped_file.is_relative_to(urlsplit(checkpoint_dir).path)
    assert unscoped_file.exists()
    assert not scoped_file.exists()
