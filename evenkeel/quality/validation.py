"""Holding incoming transactions to what the rollup needs of them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from evenkeel.functions.numbers import nan_to_null
from evenkeel.operators.joins import lookup_join
from evenkeel.sales.rollup import event_date
from evenkeel.sources.schemas import (
    CUSTOMERS_SCHEMA,
    TRANSACTIONS_SCHEMA,
    conform_to_schema,
)
from evenkeel.sources.sinks import overwrite_partitioned
from evenkeel.sources.tables import read_trusted_table


def validate_transactions(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Add a `verdict` column with the first validation rule each transaction fails, or `valid`.

    Every input row is returned exactly once with its values unchanged. Late-arriving rows, refunds and
    duplicates are allowed. Missing or wrongly typed columns raise `SchemaError`.
    """
    transactions = conform_to_schema(transactions, TRANSACTIONS_SCHEMA, "transactions")
    known_customers = (
        conform_to_schema(customers, CUSTOMERS_SCHEMA, "customers")
        .select("customer_id", lit(True).alias("known"))
        .distinct()
    )
    verdict = (
        when(col("customer_id").isNull(), "missing_customer")
        .when(col("known").isNull(), "unknown_customer")
        .when(nan_to_null("amount").isNull(), "missing_amount")
        .when(col("event_ts").isNull(), "missing_time")
        .when(event_date() > col("day"), "future_time")
        .otherwise("valid")
    )
    return lookup_join(transactions, known_customers, "customer_id").select(
        *transactions.columns, verdict.alias("verdict")
    )


def write_with_quarantine(validated_transactions: DataFrame, path: str) -> DataFrame:
    """Write judged transactions by day under `zone=valid` and `zone=quarantine`, and return all as stored.

    Each zone can be read as a table of its own. One write fills both, so together they are always the input.
    """
    with_zone = validated_transactions.withColumn(
        "zone", when(col("verdict") == "valid", "valid").otherwise("quarantine")
    )
    overwrite_partitioned(with_zone, path, "zone", "day")
    return read_trusted_table(
        validated_transactions.sparkSession, path, with_zone.schema
    )


def summarize_verdicts(validated_transactions: DataFrame) -> DataFrame:
    """Return the row count and total amount per day partition and verdict."""
    return validated_transactions.groupBy("day", "verdict").agg(
        count("*").alias("row_count"), F.sum("amount").alias("amount_sum")
    )
