"""Parity checks that reconcile two versions of the sales aggregates before one replaces the other.

Both versions are unioned and aggregated together. This makes key matching null-safe and avoids join
fan-out, even when one side has duplicate keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, grouping, lit, when

from evenkeel.functions.buckets import BucketRule
from evenkeel.functions.numbers import nan_to_null, totals_agree
from evenkeel.operators.frequencies import count_rows_per_key
from evenkeel.operators.profiling import duplicate_keys
from evenkeel.plans.materialize import materialize_and_count
from evenkeel.sales.rollup import ROLLUP_KEY
from evenkeel.sources.sinks import publish_by_date

# Floating-point sums depend on row order, so revenues are compared within a tolerance.
RELATIVE_TOLERANCE = 1e-9
REVENUE_ABS_TOLERANCE = 0.005


class ParityError(RuntimeError):
    """Raised when new results do not match their baseline or control totals."""


def compare_rollups(baseline: DataFrame, candidate: DataFrame) -> DataFrame:
    """Check per event date that `candidate` has unique keys and matches `baseline` on groups, counts and revenue."""
    key_totals = (
        _union_old_and_new(baseline, candidate)
        .groupBy(*ROLLUP_KEY)
        .agg(
            count_if(~col("is_new")).alias("baseline_rows"),
            count_if("is_new").alias("candidate_rows"),
            *_sum_per_side("tx_count", "baseline_count", "candidate_count"),
            *_sum_per_side("revenue", "baseline_revenue", "candidate_revenue"),
        )
    )
    daily_totals = key_totals.groupBy("event_date").agg(
        F.sum("baseline_rows").alias("baseline_rows"),
        F.sum("candidate_rows").alias("candidate_rows"),
        count_if(col("candidate_rows") > 1).alias("duplicate_keys"),
        count_if(~col("baseline_count").eqNullSafe(col("candidate_count"))).alias(
            "differing_keys"
        ),
        F.sum("baseline_revenue").alias("baseline_revenue"),
        F.sum("candidate_revenue").alias("candidate_revenue"),
    )
    revenue_matches = totals_agree(
        col("baseline_revenue"), col("candidate_revenue"), relative=RELATIVE_TOLERANCE
    )
    return daily_totals.withColumn(
        "passed",
        (col("duplicate_keys") == 0) & (col("differing_keys") == 0) & revenue_matches,
    )


def require_parity(comparison: DataFrame) -> None:
    """Raise `ParityError` unless every date in a `compare_rollups` result passed."""
    _raise_on_violations(comparison.filter(~col("passed")), "the rollups differ")


def publish_if_equal(baseline: DataFrame, candidate: DataFrame, path: str) -> DataFrame:
    """Compare two stored rollups, publish `candidate` to `path` if every date passes, and return the comparison."""
    comparison, failure_count = materialize_and_count(
        compare_rollups(baseline, candidate), ~col("passed")
    )
    if not failure_count:
        publish_by_date(candidate, path, "event_date")
    return comparison


def compare_control_totals(
    before: DataFrame, after: DataFrame, relative_tolerance: float = 0.0
) -> DataFrame:
    """Compare counts and revenue of two versions per (date, segment) and per date, adding a `verdict` to each row.

    Both inputs must have `event_date`, `segment`, `tx_count` and `revenue`, at (date, segment) grain or finer.
    """
    totals = (
        _union_old_and_new(before, after)
        .groupingSets(
            [["event_date", "segment"], ["event_date"]], "event_date", "segment"
        )
        .agg(
            when(grouping("segment") == 0, "segment").otherwise("date").alias("level"),
            *_sum_per_side("tx_count", "before_count", "after_count"),
            *_sum_per_side("revenue", "before_revenue", "after_revenue"),
        )
        .fillna(0, ["before_count", "after_count"])
    )
    before_count = col("before_count")
    after_count = col("after_count")
    revenues = col("before_revenue"), col("after_revenue")
    verdict = (
        when(before_count == 0, "added")
        .when(after_count == 0, "removed")
        .when(
            (before_count == after_count)
            & totals_agree(
                *revenues, absolute=REVENUE_ABS_TOLERANCE, relative=relative_tolerance
            ),
            "same",
        )
        .otherwise("changed")
    )
    return totals.select(
        "level",
        "event_date",
        "segment",
        before_count,
        after_count,
        *revenues,
        verdict.alias("verdict"),
    )


def require_control_totals(rollup: DataFrame, control_totals: DataFrame) -> None:
    """Raise `ParityError` unless `rollup` has unique keys and matches `control_totals` on counts and revenue."""
    _raise_on_violations(duplicate_keys(rollup, ROLLUP_KEY), "the rollup repeats keys")
    comparison = compare_control_totals(control_totals, rollup, RELATIVE_TOLERANCE)
    _raise_on_violations(
        comparison.filter(col("verdict") != "same"),
        "the rollup misses its control totals",
    )


def compare_bucket_rules(
    transactions: DataFrame, old_rule: BucketRule, new_rule: BucketRule
) -> DataFrame:
    """How many transactions each pair of old and new bucket holds, and which amounts.

    The rules see each distinct amount once, which keeps one written in Python cheap; wrap such code with
    `per_value` or `per_batch`.
    """
    amount = col("amount")
    return (
        count_rows_per_key(transactions, "amount")
        .withColumns({"old_bucket": old_rule(amount), "new_bucket": new_rule(amount)})
        .groupBy("old_bucket", "new_bucket")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min(nan_to_null(amount)).alias("min_amount"),
            F.max(nan_to_null(amount)).alias("max_amount"),
        )
        .withColumn("agrees", col("old_bucket").eqNullSafe(col("new_bucket")))
    )


def _union_old_and_new(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    tagged_old = old_df.withColumn("is_new", lit(False))
    tagged_new = new_df.withColumn("is_new", lit(True))
    return tagged_old.unionByName(tagged_new, allowMissingColumns=True)


def _sum_per_side(
    value_col: str, old_alias: str, new_alias: str
) -> tuple[Column, Column]:
    is_new, value = col("is_new"), col(value_col)
    return F.sum(when(~is_new, value)).alias(old_alias), F.sum(
        when(is_new, value)
    ).alias(new_alias)


def _raise_on_violations(violations: DataFrame, message: str) -> None:
    examples = violations.take(5)
    if examples:
        raise ParityError(
            f"{message}, for example: {[row.asDict() for row in examples]}"
        )
