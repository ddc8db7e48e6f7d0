"""Tests for file bin packing, compaction and clustering."""

import math
from collections import Counter, defaultdict
from pathlib import Path
from statistics import mean

import pytest
from pyspark.sql.functions import col, percentile_approx, when

from evenkeel.layout import clustering, compaction, queries
from evenkeel.sources import sinks
from evenkeel.sources.data_folder import load
from evenkeel.sources.schemas import TRANSACTIONS_SCHEMA, SchemaError
from evenkeel.sources.tables import read_trusted_table
from tests.awkward import MB
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parquet_files,
    collect_rows,
    count_scanned_rows,
)


def test_compaction_groups_cover_small_files_and_approach_target_size(spark, any_dir):
    small_files = [
        (path, path.rpartition("/")[0], size)
        for path, size, _ in collect_rows(load(spark, any_dir, "storage_files"))
        if path.endswith(".parquet")
        and size < 8 * MB
        and not any(part.startswith(("_", ".")) for part in path.split("/"))
    ]
    file_counts = Counter(directory for _, directory, _ in small_files)
    grouped_files = collect_rows(queries.compaction_file_groups(spark, any_dir))
    assert_same_rows(
        [row[:3] for row in grouped_files],
        [file for file in small_files if file_counts[file[1]] > 1],
    )

    group_sizes_by_dir = defaultdict(Counter)
    for _, directory, size, group_id in grouped_files:
        group_sizes_by_dir[directory][group_id] += size
    for group_sizes in group_sizes_by_dir.values():
        assert sorted(group_sizes) == list(range(1, len(group_sizes) + 1))
        assert max(group_sizes.values()) <= 128 * MB
        assert sum(total < 96 * MB for total in group_sizes.values()) <= 1


def test_compaction_groups_are_independent_of_physical_plan(
    spark, awkward_dir, request
):
    expected = collect_rows(queries.compaction_file_groups(spark, awkward_dir))
    request.getfixturevalue("large_data_plans")
    assert_same_rows(queries.compaction_file_groups(spark, awkward_dir), expected)


def test_compaction_preserves_totals_and_writes_one_file_per_partition(spark, any_dir):
    partition_stats_df = queries.compact_day_partitions(spark, any_dir)
    expected_sql = """
        SELECT day, count(*) AS row_count, sum(amount) AS amount_sum, 1::BIGINT AS files_after
        FROM raw_transactions GROUP BY day
    """
    assert_matches_sql(
        partition_stats_df.filter("files_before > 1").drop(
            "files_before", "bytes_before"
        ),
        expected_sql,
        any_dir,
    )


class TestCompaction:
    @pytest.fixture
    def source(self, transactions, tmp_path):
        source_dir = str(tmp_path / "scattered")
        with_null_days_df = transactions.withColumn(
            "day", when(col("id") != 3, col("day"))
        )
        sinks.write_fragmented_partitions(with_null_days_df, source_dir, "day", 3)
        return source_dir

    def test_preserves_rows_and_source_files(self, spark, source, path, caplog):
        source_files = parquet_files(source)
        partition_stats = compaction.compact(
            spark, source, path, target_bytes=3000
        ).collect()
        assert_same_rows(
            read_trusted_table(spark, path, TRANSACTIONS_SCHEMA),
            read_trusted_table(spark, source, TRANSACTIONS_SCHEMA),
        )
        assert parquet_files(source) == source_files
        assert len(partition_stats) == 8
        for stats in partition_stats:
            partition_dir = f"day={stats.day or sinks.NULL_PARTITION_VALUE}"
            sizes = [
                file.stat().st_size
                for file in Path(source, partition_dir).glob("*.parquet")
            ]
            assert (stats.files_before, stats.bytes_before) == (len(sizes), sum(sizes))
            assert (
                stats.files_after
                == len(parquet_files(Path(path, partition_dir)))
                == math.ceil(sum(sizes) / 3000)
            )
        assert "files below 8 MB" in caplog.text

    def test_rejects_target_overlapping_source(self, spark, source):
        for target in (source, f"{source}/inside"):
            with pytest.raises(ValueError, match="new location"):
                compaction.compact(spark, source, target)

    def test_rejects_non_date_partition_column(self, spark, source, path):
        with pytest.raises(SchemaError, match="expected date"):
            compaction.compact(spark, source, path, column="id")

    def test_raises_on_data_loss(self, spark, source, path, monkeypatch):
        def write_with_missing_rows(df, *args):
            sinks.overwrite_in_files(df.filter("id != 5"), *args)

        monkeypatch.setattr(compaction, "overwrite_in_files", write_with_missing_rows)
        with pytest.raises(compaction.CompactionError):
            compaction.compact(spark, source, path)


def test_clustering_preserves_rows(transactions):
    assert_same_rows(
        clustering.cluster(transactions, ["customer_id", "event_ts", "amount"], 4),
        transactions,
    )


def test_clustering_enables_file_skipping_on_either_column(spark, data_dir, lake):
    row_count = load(spark, data_dir, "raw_transactions").count()
    layout_stats = queries.clustered_rewrite(spark, data_dir, lake).collect()
    skipped_pct = {(row.layout, row.filter_on): row.skipped_pct for row in layout_stats}
    assert {(row.row_count, row.files) for row in layout_stats} == {
        (row_count, layout_stats[0].files)
    }
    assert skipped_pct["by_day", "customer_id"] < 10
    assert skipped_pct["clustered", "customer_id"] > 50
    assert skipped_pct["clustered", "event_date"] > 50
    assert (
        skipped_pct["clustered", "customer_id,event_date"]
        > skipped_pct["by_day", "customer_id,event_date"]
    )

    clustered_df = spark.read.parquet(lake.path("bronze/transactions_clustered"))
    for column in ("customer_id", "event_date"):
        (deciles,) = clustered_df.agg(
            percentile_approx(column, [step / 10 for step in range(1, 10)])
        ).first()
        avg_rows_scanned = mean(
            count_scanned_rows(clustered_df.filter(col(column) == value))
            for value in deciles
        )
        assert (1 - avg_rows_scanned / row_count) * 100 > skipped_pct[
            "clustered", column
        ] - 2


def test_file_skipping_estimate_rejects_timestamp_column(transactions):
    with pytest.raises(ValueError, match="skips no file by event_ts"):
        clustering.estimate_file_skipping({"any": transactions}, ["event_ts"])


def test_clustered_rewrite_returns_no_rows_for_empty_input(spark, empty_dir):
    assert queries.clustered_rewrite(spark, empty_dir).isEmpty()
