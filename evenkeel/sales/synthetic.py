"""Generate a synthetic star schema with a hot customer key, for performance tuning where real data is restricted.

Every value is derived from the seed and the row index, so the output is deterministic across task retries
and cluster sizes.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    lit,
    pmod,
    when,
    xxhash64,
)

from evenkeel.functions.times import seconds_after_midnight
from evenkeel.operators.repetition import repeat_rows
from evenkeel.sales.customers import default_segment
from evenkeel.sales.rollup import WALK_IN_CUSTOMER

# Bounds for generated values: days since signup, euros per sale, and the hour when walk-in sales start.
_TENURE_DAYS = 1800
_MAX_AMOUNT = 200
_WALK_IN_OPENS = 12


@dataclass(frozen=True)
class StarSchemaSpec:
    """Size and skew of a star schema. The transaction count is rounded down to a multiple of `days`."""

    customers: int = 10_000
    transactions: int = 120_000
    days: int = 14
    hot_share: float = 0.20
    first_day: date = date(2025, 1, 1)
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.customers < 2
            or self.transactions < 0
            or self.days < 1
            or not 0 <= self.hot_share <= 1
        ):
            raise ValueError(f"no star schema has the shape {self}")


def generate_star_schema(
    spark: SparkSession, spec: StarSchemaSpec
) -> tuple[DataFrame, DataFrame]:
    """Generate transactions with equal daily volumes, and customers who signed up in the preceding five years."""
    rows_per_day = spec.transactions // spec.days
    row_id = col("id")
    daily_volumes = spark.range(spec.days).select(
        date_add(lit(spec.first_day), row_id.cast("int")).alias("day"),
        lit(rows_per_day).alias("sales"),
        lit(int(rows_per_day * spec.hot_share)).alias("walk_ins"),
    )
    tenure_days = _seeded_random_int(spec.seed, "signup", _TENURE_DAYS, "id").cast(
        "int"
    )
    customers = spark.range(spec.customers).select(
        row_id.alias("customer_id"),
        default_segment(row_id).alias("segment"),
        date_sub(lit(spec.first_day + timedelta(spec.days)), tenure_days).alias(
            "signup_date"
        ),
    )
    return (
        _generate_daily_transactions(daily_volumes, spec.customers, spec.seed),
        customers,
    )


def synthesize_transactions(
    transactions: DataFrame, customers: DataFrame, seed: int = StarSchemaSpec.seed
) -> DataFrame:
    """Synthetic transactions with the size and the walk-in trade of each real day folder.

    Nothing but these counts, and the number of customers, is taken from the real tables.
    """
    daily_volumes = transactions.groupBy("day").agg(
        count("*").alias("sales"),
        count_if(col("customer_id") == WALK_IN_CUSTOMER).alias("walk_ins"),
    )
    return _generate_daily_transactions(daily_volumes, max(2, customers.count()), seed)


def _generate_daily_transactions(
    daily_volumes: DataFrame, num_customers: int, seed: int
) -> DataFrame:
    """`sales` transactions per `day`, in two feeds that number their rows separately.

    The first feed holds the `walk_ins`; the other is spread evenly over the remaining customers.
    """

    def random_int(stream_name: str, upper_bound: Column | int) -> Column:
        return _seeded_random_int(seed, stream_name, upper_bound, "day", "place")

    row_index = col("place")
    walk_in_count = col("walk_ins")
    is_walk_in = row_index < walk_in_count
    start_seconds = when(is_walk_in, _WALK_IN_OPENS * 3600).otherwise(0)
    return repeat_rows(daily_volumes, "sales", "place").select(
        when(is_walk_in, row_index).otherwise(row_index - walk_in_count).alias("id"),
        when(is_walk_in, WALK_IN_CUSTOMER)
        .otherwise(random_int("customer", num_customers - 1) + 1)
        .alias("customer_id"),
        (random_int("amount", _MAX_AMOUNT * 100) / 100).alias("amount"),
        seconds_after_midnight(
            col("day"), start_seconds + random_int("time", 24 * 3600 - start_seconds)
        ).alias("event_ts"),
        "day",
    )


def _seeded_random_int(
    seed: int, stream_name: str, upper_bound: Column | int, *key_cols: str
) -> Column:
    """Return a pseudorandom integer in [0, `upper_bound`), independent per `stream_name` and `key_cols` value."""
    return pmod(xxhash64(lit(seed), lit(stream_name), *key_cols), lit(upper_bound))
