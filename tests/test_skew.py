"""Tests for skew diagnostics that produce estimates, samples or files."""

import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import to_date

from evenkeel.skew import analysis, inspection, queries
from evenkeel.sources.data_folder import load
from tests.support import assert_same_rows, collect_rows, run_sql


def test_salting_is_uniform_and_limited_to_hot_key(spark, any_dir):
    source_df = load(spark, any_dir, "raw_transactions")
    salted_df = queries.salt_hot_transactions(spark, any_dir)
    assert_same_rows(salted_df.select(*source_df.columns), source_df)
    rows = collect_rows(salted_df.distinct())
    for _, customer_id, *_, salt, salted_key in rows:
        assert salt in (range(16) if customer_id == 0 else [0])
        assert salted_key == (None if customer_id is None else f"{customer_id}_{salt}")
    salt_counts = Counter(
        salt for _, customer_id, *_, salt, _ in rows if customer_id == 0
    )
    assert all(
        count <= salt_counts.total() / 16 + 2 * math.sqrt(salt_counts.total())
        for count in salt_counts.values()
    )


def test_heavy_keys_are_exactly_those_meeting_threshold(spark, any_dir):
    exact_sql = """
        SELECT customer_id, count(*) AS held, (SELECT count(*) FROM raw_transactions) AS total
        FROM raw_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING held * 200 >= total
    """
    assert_same_rows(
        queries.approx_heavy_keys(spark, any_dir),
        run_sql(exact_sql, any_dir).fetchall(),
    )


def test_distinct_customer_estimates_are_exact_at_low_cardinality(spark, any_dir):
    exact_sql = """
        SELECT day, count(*), count(DISTINCT customer_id),
               (SELECT count(DISTINCT customer_id) FROM raw_transactions WHERE day BETWEEN own.day - 6 AND own.day)
        FROM raw_transactions AS own GROUP BY day
    """
    assert_same_rows(
        queries.approx_distinct_customers(spark, any_dir),
        run_sql(exact_sql, any_dir).fetchall(),
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    sales_df = spark.range(300_000).selectExpr(
        "date_add(DATE '2025-01-01', int(id % 3)) AS day",
        "if(id % 3 = 2, NULL, id) AS customer_id",
    )
    result, result_with_duplicates = (
        sorted(collect_rows(analysis.estimate_distinct_customers(df).drop("row_count")))
        for df in (sales_df, sales_df.union(sales_df).repartition(5))
    )
    assert result == result_with_duplicates
    for (_, *estimates), expected in zip(
        result, [(100_000, 100_000), (100_000, 200_000), (0, 200_000)], strict=True
    ):
        assert estimates == pytest.approx(expected, rel=0.05)


class TestSample:
    @staticmethod
    def assert_represents(sample, population):
        def get_stratum(row):
            return row[4], row[1] == 0

        stratum_sizes = Counter(map(get_stratum, population))
        sample_sizes = Counter(map(get_stratum, sample))
        assert sample_sizes == {
            key: math.ceil(size / 10) for key, size in stratum_sizes.items()
        }
        assert Counter(repr(row[:5]) for row in sample) <= Counter(
            map(repr, population)
        )
        assert all(
            row[5] == stratum_sizes[get_stratum(row)] / sample_sizes[get_stratum(row)]
            for row in sample
        )
        predicates = [
            lambda row: row[1] is None,
            lambda row: row[2] is not None and row[2] < 20,
            lambda row: row[3] is not None and row[3].hour < 13,
        ]
        for predicate in predicates if population else []:
            estimate = sum(row[5] for row in sample if predicate(row))
            assert abs(estimate - sum(map(predicate, population))) / len(
                population
            ) <= 3 / math.sqrt(len(sample))

    def test_preserves_strata_and_proportions(self, spark, any_dir):
        population = collect_rows(load(spark, any_dir, "raw_transactions"))
        self.assert_represents(
            collect_rows(queries.skew_preserving_sample(spark, any_dir)), population
        )

    def test_sample_sizes_are_exact_for_large_strata_with_many_duplicates(self, spark):
        df = (
            spark.range(90_000)
            .selectExpr("if(id % 3 = 0, 1, id) AS id")
            .selectExpr(
                "id",
                "id % 5 AS customer_id",
                "id % 200 / 1 AS amount",
                "timestamp_ntz '2025-01-01' AS event_ts",
            )
        )
        df = df.withColumn("day", to_date("event_ts"))
        self.assert_represents(
            collect_rows(analysis.sample_preserving_skew(df)), collect_rows(df)
        )

    def test_depends_on_seed_but_not_partitioning_or_plan(self, transactions, request):
        sample, other_seed_sample = (
            collect_rows(analysis.sample_preserving_skew(transactions, seed=seed))
            for seed in (1, 2)
        )
        request.getfixturevalue("large_data_plans")
        assert_same_rows(
            analysis.sample_preserving_skew(transactions.repartition(5), seed=1), sample
        )
        assert sorted(map(repr, sample)) != sorted(map(repr, other_seed_sample))


def test_top_keys_csv_and_markdown_reports_match(spark, path):
    df = spark.range(3000).selectExpr(
        "CASE WHEN id < 2000 THEN 5 WHEN id < 2999 THEN NULL ELSE 1 END AS key"
    )
    inspection.save_top_keys(df, "key", path)
    assert (
        Path(path, "top_keys.csv").read_text()
        == "key,count,pct\n5,2000,66.67\n,999,33.3\n1,1,0.03\n"
    )
    summary = Path(path, "top_keys.md").read_text()
    for expected_text in (
        "3,000 rows",
        "key = 5, with 66.67%",
        "| 5 | 2,000 | 66.67% |",
        "| 999 | 33.30% |",
    ):
        assert expected_text in summary
