"""Tests that every deterministic query returns the same result as its reference SQL."""

import pytest

from evenkeel.catalog import queries as catalog
from evenkeel.catalog import sql as catalog_sql
from evenkeel.layout import queries as layout
from evenkeel.layout import sql as layout_sql
from evenkeel.lineage import queries as lineage
from evenkeel.lineage import sql as lineage_sql
from evenkeel.plans.explain import summarize_plan
from evenkeel.quality import queries as quality
from evenkeel.quality import sql as quality_sql
from evenkeel.reliability import queries as reliability
from evenkeel.reliability import sql as reliability_sql
from evenkeel.runs import queries as runs
from evenkeel.runs import sql as runs_sql
from evenkeel.sales import queries as sales
from evenkeel.sales import sql as sales_sql
from evenkeel.skew import queries as skew
from evenkeel.skew import sql as skew_sql
from evenkeel.streaming import queries as streaming
from evenkeel.streaming import sql as streaming_sql
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    sales.raw_zone_landing: sales_sql.RAW_ZONE_TOTALS,
    sales.resent_days_overwrite: sales_sql.CORRECTED_DAY_TOTALS,
    sales.pruned_day_scan: sales_sql.ONE_EVENT_DATE,
    sales.daily_sales_baseline: sales_sql.DAILY_SALES,
    sales.daily_sales_optimized: sales_sql.DAILY_SALES,
    sales.daily_rollup_broadcast: sales_sql.DAILY_SALES,
    sales.daily_rollup_salted: sales_sql.DAILY_SALES,
    sales.daily_rollup_preagg: sales_sql.DAILY_SALES,
    sales.reprocess_plan: sales_sql.AFFECTED_DATE_RANGES,
    sales.reprocess_date_range: sales_sql.REPROCESSED_DAILY_SALES,
    sales.reprocess_input_selection: sales_sql.FETCHED_DAY_PARTITIONS,
    sales.incremental_rollup_merge: sales_sql.DAILY_SALES,
    sales.enrich_transactions: sales_sql.ENRICHED_TRANSACTIONS,
    sales.transactions_with_customer_totals: sales_sql.TRANSACTIONS_WITH_TOTALS,
    sales.customer_day_totals: sales_sql.CUSTOMER_DAY_TOTALS,
    sales.customer_dimension_build: sales_sql.CUSTOMER_DIMENSION,
    sales.matched_join_summaries: sales_sql.CUSTOMER_JOIN_SUMMARIES,
    skew.inspect_customers: skew_sql.CUSTOMER_PREVIEW,
    skew.inspect_transactions: skew_sql.FACT_OVERVIEW,
    skew.top_keys_report: skew_sql.TOP_KEY_SHARES,
    skew.hot_key_detection: skew_sql.HOT_KEYS,
    skew.hottest_key_per_day: skew_sql.HOTTEST_KEY_PER_DAY,
    skew.salted_customer_dimension: skew_sql.SALTED_CUSTOMERS,
    skew.partition_skew_profile: skew_sql.MODULO_PARTITION_LOAD,
    skew.join_fanout_audit: skew_sql.JOIN_FANOUT,
    layout.small_file_report: layout_sql.DAY_FOLDER_SIZES,
    layout.compaction_plan: layout_sql.FOLDER_RECOMMENDATIONS,
    layout.compaction_priorities: layout_sql.COMPACTION_SAVINGS,
    layout.file_size_audit: layout_sql.FILE_SIZE_DISTRIBUTION,
    layout.partition_cardinality_audit: layout_sql.PARTITION_CARDINALITY,
    layout.partition_key_candidates: layout_sql.PARTITION_KEY_BALANCE,
    layout.tuning_playbook_advice: layout_sql.MODEL_RECOMMENDATIONS,
    layout.hourly_load_profile: layout_sql.HOURLY_ROW_COUNTS,
    quality.quality_snapshot: quality_sql.NULL_COUNTS,
    quality.key_uniqueness: quality_sql.KEY_UNIQUENESS,
    quality.duplicate_transaction_keys: quality_sql.DUPLICATE_KEYS,
    quality.data_contract_validation: quality_sql.VERDICT_TOTALS,
    quality.rollup_parity_gate: quality_sql.ROLLUP_PARITY,
    quality.control_total_diff: quality_sql.CONTROL_TOTAL_CHANGES,
    quality.resent_row_diff: quality_sql.RESENT_ROW_DIFFERENCES,
    quality.bucket_rule_migration_check: quality_sql.BUCKET_RULE_DIFFERENCES,
    quality.late_arrival_profile: quality_sql.ARRIVAL_LAGS,
    quality.day_folder_anomalies: quality_sql.UNUSUAL_DAYS,
    quality.table_freshness: quality_sql.TABLE_FRESHNESS,
    runs.run_log_ingest: runs_sql.LINE_OUTCOMES,
    runs.run_log_unify_layouts: runs_sql.UNIFIED_LINES,
    runs.run_history_merge: runs_sql.MERGED_HISTORY,
    runs.runtime_report: runs_sql.RUNTIME_SUMMARY,
    runs.before_after_p95: runs_sql.P95_BEFORE_AFTER,
    runs.summary_report: runs_sql.REPORT_ENTRIES,
    runs.run_cost_backfill: runs_sql.IMPUTED_COSTS,
    runs.cost_per_model: runs_sql.MODEL_COSTS,
    runs.cost_reduction: runs_sql.COST_BEFORE_AFTER,
    runs.weekly_run_trend: runs_sql.WEEKLY_TREND,
    runs.slow_run_outliers: runs_sql.SLOW_RUNS,
    runs.runtime_change_points: runs_sql.CHANGE_POINTS,
    reliability.success_rate: reliability_sql.SUCCESS_RATES,
    reliability.runtime_slo_compliance: reliability_sql.RUNTIME_COMPLIANCE,
    reliability.mttr: reliability_sql.REPAIR_TIMES,
    reliability.model_uptime: reliability_sql.UPTIMES,
    reliability.tier_slo_scorecard: reliability_sql.TIER_SCORECARD,
    reliability.partition_freshness_slo: reliability_sql.PARTITION_TIMELINESS,
    reliability.incident_log: reliability_sql.INCIDENTS,
    reliability.failure_classes: reliability_sql.ERROR_CLASSES,
    reliability.missed_daily_runs: reliability_sql.MISSED_DAYS,
    reliability.upstream_failure_attribution: reliability_sql.UPSTREAM_FAILURES,
    catalog.model_registry_load: catalog_sql.CONSOLIDATED_REGISTRY,
    catalog.model_catalog: catalog_sql.MODEL_CATALOG,
    catalog.orphan_models: catalog_sql.ORPHAN_FINDINGS,
    catalog.pareto_offenders: catalog_sql.CLUSTER_TIME_RANKING,
    lineage.lineage_edges: lineage_sql.DATASET_EDGES,
    lineage.lineage_vs_registry: lineage_sql.DECLARED_PATH_RECONCILIATION,
    lineage.read_provenance: lineage_sql.READ_PROVENANCE,
    lineage.stale_outputs: lineage_sql.STALE_OUTPUTS,
    lineage.load_to_availability_slo: lineage_sql.LOAD_DELIVERY,
    lineage.downstream_impact: lineage_sql.AFFECTED_DATASETS,
    lineage.rebuild_order: lineage_sql.REBUILD_WAVES,
    lineage.critical_path_runtime: lineage_sql.P95_FINISH_TIMES,
    lineage.independent_model_groups: lineage_sql.MODEL_COMPONENTS,
    lineage.dependency_cycles: lineage_sql.DEPENDENCY_CYCLES,
    streaming.stream_daily_sales: sales_sql.DAILY_SALES,
    streaming.stream_hot_key_alerts: streaming_sql.HOT_KEY_ALERTS,
    streaming.stream_model_health: streaming_sql.MODEL_HEALTH,
    streaming.stream_dataset_freshness: streaming_sql.DATASET_FRESHNESS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_platform_tables(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL_BY_QUERY[query], data_dir)


@parametrize_queries
def test_matches_sql_on_edge_case_tables_with_large_data_plans(
    spark, awkward_dir, large_data_plans, query
):
    result_df = query(spark, awkward_dir)
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        summarize_plan(result_df).joins
    )
    assert_matches_sql(result_df, REFERENCE_SQL_BY_QUERY[query], awkward_dir)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(
        query(spark, empty_dir), REFERENCE_SQL_BY_QUERY[query], empty_dir
    )
