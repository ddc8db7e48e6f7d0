"""Tests for the physical plans that the core jobs rely on at scale."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from evenkeel.functions.runs import succeeded
from evenkeel.operators.joins import salted_join
from evenkeel.operators.repetition import repeat_rows
from evenkeel.plans.explain import summarize_plan, get_physical_plan
from evenkeel.plans.settings import overridden
from evenkeel.quality.queries import rollup_parity_gate
from evenkeel.reliability.queries import runtime_slo_compliance
from evenkeel.sales import queries
from evenkeel.sales import rollup as rollup_module
from evenkeel.sources.data_folder import load
from evenkeel.sources.schemas import RUNS
from evenkeel.sources.tables import read_validated_table
from tests.support import (
    largest_task_share,
    collect_rows,
    count_scanned_rows,
    write_parquet_file,
)


def test_broadcast_rollup_shuffles_only_for_aggregation(spark, small_dir):
    plan = summarize_plan(queries.daily_rollup_broadcast(spark, small_dir))
    assert (plan.joins, plan.shuffles) == (("BroadcastHashJoin",), 1)


def test_rollups_prune_fact_table_to_three_columns(spark, small_dir):
    for rollup in (
        queries.daily_rollup_broadcast,
        queries.daily_rollup_salted,
        queries.daily_rollup_preagg,
    ):
        assert (
            "struct<customer_id:bigint,amount:double,event_ts:timestamp_ntz>"
            in get_physical_plan(rollup(spark, small_dir))
        )


def test_enrichment_with_small_dimension_avoids_shuffle(spark, small_dir):
    assert summarize_plan(queries.enrich_transactions(spark, small_dir)).shuffles == 0


def test_status_filter_skips_non_matching_files(spark, tmp_path):
    for status in ("SUCCESS", "FAIL"):
        write_parquet_file(
            tmp_path / f"{status}.parquet",
            [("model", "id", None, None, None, status, None)] * 10,
            RUNS,
        )
    assert (
        count_scanned_rows(
            read_validated_table(spark, str(tmp_path), RUNS).filter(succeeded())
        )
        == 10
    )


def test_runtime_slo_query_pushes_down_status_filter(spark, small_dir):
    (status_filter,) = summarize_plan(
        runtime_slo_compliance(spark, small_dir)
    ).pushed_filters
    assert "StringStartsWith(status,SUCCESS)" in status_filter


@pytest.mark.parametrize("query", [queries.daily_sales_baseline, rollup_parity_gate])
def test_hot_key_is_distributed_across_join_tasks(
    spark, data_dir, large_data_plans, monkeypatch, query
):
    max_task_row_counts = []

    def spy_salted_join(*args):
        joined_df = salted_join(*args)
        max_task_row_counts.append(largest_task_share(joined_df) * joined_df.count())
        return joined_df

    monkeypatch.setattr(rollup_module, "salted_join", spy_salted_join)
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        query(spark, data_dir)
    assert (
        max(max_task_row_counts)
        < load(spark, data_dir, "raw_transactions").filter("customer_id = 0").count()
        / 2
    )


def test_repeat_rows_distributes_large_count_across_tasks(spark):
    counts_df = spark.range(3).withColumn(
        "times", when(col("id") == 2, 2_000_001).otherwise(col("id"))
    )
    repeated_df = repeat_rows(counts_df, "times", "number")
    stats_df = repeated_df.groupBy("id").agg(
        count("*"), count_distinct("number"), F.max("number")
    )
    assert sorted(collect_rows(stats_df)) == [
        (1, 1, 1, 0),
        (2, 2_000_001, 2_000_001, 2_000_000),
    ]
    assert largest_task_share(repeated_df) < 0.3
