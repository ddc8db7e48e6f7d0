"""Aggregate transaction counts and revenue by date, customer segment and amount bucket.

A transaction is counted once per matching customer row, or once under a null segment if there is no
match. It is grouped by its event date, regardless of the day partition it arrived in.
"""

from collections.abc import Sequence
from enum import Enum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, isnull, lit, when

from evenkeel.functions.buckets import STANDARD_BUCKETS, BucketRule
from evenkeel.operators.joins import (
    Salting,
    aggregate_in_partitions,
    lookup_join,
    salted_join,
)
from evenkeel.plans.sizing import fits_broadcast

ROLLUP_KEY = ("event_date", "segment", "bucket")

# Walk-in sales are recorded under customer 0, which makes it a known hot key.
WALK_IN_CUSTOMER = 0
WALK_IN_SALTING = Salting((WALK_IN_CUSTOMER,), salts=16)


class JoinStrategy(Enum):
    """How transactions meet their customers. All strategies give the same figures."""

    SHUFFLE = "a sort-merge join of every transaction, only there to measure what tuning gains"
    SALTED = "a sort-merge join of every transaction, with hot customers split"
    PREAGGREGATED = "totals per customer first, so a hot customer is a few rows by the time of the join"
    BROADCAST = "no shuffle of transactions if the customers' measured size allows it, else pre-aggregated"


def event_date() -> Column:
    """Return `event_ts` cast to a date."""
    return col("event_ts").cast("date")


def with_date_and_bucket(
    transactions: DataFrame, rule: BucketRule = STANDARD_BUCKETS
) -> DataFrame:
    """Add the `event_date` and `bucket` columns."""
    return transactions.withColumns(
        {"event_date": event_date(), "bucket": rule(col("amount"))}
    )


def join_customer_attributes(
    transactions: DataFrame,
    customers: DataFrame,
    *,
    rule: BucketRule = STANDARD_BUCKETS,
    salting: Salting | None = None,
) -> DataFrame:
    """Enrich each transaction with its event date, bucket and the attributes of each matching customer row."""
    sales = with_date_and_bucket(transactions, rule)
    attribute_cols = [name for name in customers.columns if name != "customer_id"]
    return lookup_join(sales, customers, "customer_id", salting=salting).select(
        *sales.columns, *attribute_cols
    )


def sales_totals(
    transactions: DataFrame,
    customers: DataFrame,
    by: Sequence[str] = ROLLUP_KEY,
    *,
    rule: BucketRule = STANDARD_BUCKETS,
    strategy: JoinStrategy = JoinStrategy.BROADCAST,
    salting: Salting = WALK_IN_SALTING,
    measured: bool = False,
) -> DataFrame:
    """Compute `tx_count` and `revenue` per group. The default grouping produces the daily sales rollup.

    `by` may include `segment`, `event_date`, `bucket` and any transaction column. Set `measured` when `strategy`
    comes from `choose_join_strategy` to avoid repeating the broadcast size check.
    """
    grain = [
        "customer_id",
        *(name for name in by if name not in ("customer_id", "segment")),
    ]
    # Row-level joins shuffle only the amount; columns derived from it are added after the join.
    passthrough_cols = [name for name in grain if name not in ("bucket", "amount")]
    projected = transactions.withColumn("event_date", event_date()).select(
        *passthrough_cols, "amount"
    )
    derived_cols = {
        "bucket": rule(col("amount")),
        "tx_count": lit(1),
        "revenue": col("amount"),
    }
    sales = projected.withColumns(derived_cols).select(*grain, "tx_count", "revenue")
    segments = customers.select("customer_id", "segment")
    if strategy is JoinStrategy.SHUFFLE:
        joined = projected.join(
            segments.hint("merge"), "customer_id", "left"
        ).withColumns(derived_cols)
    elif strategy is JoinStrategy.SALTED:
        joined = salted_join(
            projected, segments.hint("merge"), "customer_id", salting
        ).withColumns(derived_cols)
    elif strategy is JoinStrategy.BROADCAST and (measured or fits_broadcast(segments)):
        # Data small enough to broadcast fits in one task, so coalesce to avoid a shuffle in the aggregation.
        segment_counts = broadcast(
            _aggregate_multiplicity(
                _with_unit_multiplicity(segments).coalesce(1), segments.columns
            )
        )
        joined = _scale_by_multiplicity(
            sales.join(segment_counts, "customer_id", "left")
        )
    else:
        joined = _scale_by_multiplicity(
            _aggregate_and_join_segments(projected, segments, grain[1:], rule, salting)
        )
        if {"customer_id", "segment"} <= set(by):
            # Each total joins once to each of its customer's segments, so there is already one row per group.
            return joined.select(*by, "tx_count", "revenue")
    return aggregate_totals(joined, by)


def choose_join_strategy(customers: DataFrame) -> JoinStrategy:
    """Choose a broadcast or pre-aggregated join based on the measured size of `customers`."""
    can_broadcast = fits_broadcast(customers.select("customer_id", "segment"))
    return JoinStrategy.BROADCAST if can_broadcast else JoinStrategy.PREAGGREGATED


def aggregate_totals(totals: DataFrame, by: Sequence[str] = ROLLUP_KEY) -> DataFrame:
    """Aggregate finer-grained or partial totals into one row per group."""
    return totals.groupBy(*by).agg(
        coalesce(F.sum("tx_count"), lit(0)).alias("tx_count"),
        F.sum("revenue").alias("revenue"),
    )


def _aggregate_and_join_segments(
    sales: DataFrame,
    segments: DataFrame,
    by: Sequence[str],
    rule: BucketRule,
    salting: Salting,
) -> DataFrame:
    """Aggregate sales per customer and `by`, and join each customer's segments with their multiplicities."""
    initial_cols = {
        "bucket": lit(None),
        "tx_count": lit(None).cast("bigint"),
        "revenue": col("amount"),
    }
    # Shuffle data compresses better when the two highest-cardinality columns are adjacent.
    unaggregated_sales = sales.withColumns(initial_cols).select(
        *by, "tx_count", "revenue", "customer_id"
    )
    aggregate_fn = partial(_aggregate_sales_and_partials, rule=rule)
    num_customer_rows = segments.count()
    segment_counts = aggregate_in_partitions(
        _with_unit_multiplicity(segments),
        num_customer_rows,
        _aggregate_multiplicity,
        segments.columns,
    )
    return salted_join(
        unaggregated_sales,
        segment_counts,
        "customer_id",
        salting,
        "left",
        aggregate_fn,
        by,
        num_customer_rows,
    )


def _aggregate_sales_and_partials(
    rows: DataFrame, by: Sequence[str], rule: BucketRule
) -> DataFrame:
    """Aggregate like `aggregate_totals`, treating a row with a null `tx_count` as one sale not yet bucketed."""
    is_unaggregated = isnull("tx_count")
    if "bucket" in by:
        amount = when(is_unaggregated, col("revenue"))
        rows = rows.withColumn(
            "bucket", when(is_unaggregated, rule(amount)).otherwise(col("bucket"))
        )
    return aggregate_totals(rows.fillna(1, "tx_count"), by)


def _with_unit_multiplicity(segments: DataFrame) -> DataFrame:
    return segments.withColumn("listings", lit(1))


def _aggregate_multiplicity(listings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Collapse duplicate customer rows into one row with a count, so totals can be scaled without join fan-out."""
    return listings.groupBy(*by).agg(F.sum("listings").alias("listings"))


def _scale_by_multiplicity(joined: DataFrame) -> DataFrame:
    multiplicity = coalesce("listings", lit(1))
    return joined.withColumns(
        {name: col(name) * multiplicity for name in ("tx_count", "revenue")}
    )
