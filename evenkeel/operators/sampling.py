"""Deterministic sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    least,
    lit,
    pmod,
    raise_error,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from evenkeel.functions.numbers import ceil_div, floor_div
from evenkeel.operators.frequencies import count_rows_per_key
from evenkeel.operators.joins import lookup_join
from evenkeel.operators.ordered import Frame, OrderedGroups, running_sum
from evenkeel.operators.repetition import repeat_rows
from evenkeel.plans.materialize import materialize
from evenkeel.plans.sizing import broadcast_if_small

# Oversample by this many standard deviations, so the candidate pool is too small in fewer than 1 in 10 ** 13 draws.
_OVERSAMPLING_MARGIN = 8


def stratified_sample(
    df: DataFrame, strata: Sequence[str], sampling_interval: int, seed: int
) -> DataFrame:
    """Sample exactly `ceil(n / sampling_interval)` rows from each stratum of `n` rows and add their `weight`.

    A seeded hash first reduces each stratum to a candidate pool slightly larger than its sample, so only the
    pool is sorted. Systematic sampling then selects evenly spaced positions from a random offset. Every row has
    the same inclusion probability, heavily duplicated rows are sampled in proportion to their frequency, and the
    result is independent of row order and file layout.
    """
    if sampling_interval < 1:
        raise ValueError(f"one_in must be at least 1, got {sampling_interval}")
    other_cols = [name for name in df.columns if name not in strata]
    copies, stratum_size, pool_size, cumulative_copies = map(
        col, ("_copies", "_size", "_pool", "_through")
    )
    pool_df = OrderedGroups(
        _sample_candidates(df, strata, sampling_interval, seed),
        strata,
        ["_lot", *other_cols],
    ).scan(_through=running_sum(copies), _pool=running_sum(copies, Frame.GROUP))
    sample_size = ceil_div(stratum_size, sampling_interval)
    offset = pmod(xxhash64(lit(seed), *strata), pool_size)

    def count_draws_up_to(position: Column) -> Column:
        return floor_div(
            position.cast("decimal(18,0)") * sample_size + offset, pool_size
        )

    draw_count = when(
        pool_size >= sample_size,
        count_draws_up_to(cumulative_copies)
        - count_draws_up_to(cumulative_copies - copies),
    )
    draw_counts_df = pool_df.select(
        *df.columns,
        (stratum_size / sample_size).alias("weight"),
        draw_count.otherwise(
            raise_error(f"seed {seed} leaves too few rows to draw from")
        ).alias("_times"),
    )
    return repeat_rows(draw_counts_df, "_times", "_copy").drop("_times", "_copy")


def _sample_candidates(
    df: DataFrame, strata: Sequence[str], sampling_interval: int, seed: int
) -> DataFrame:
    """Return the distinct rows of the candidate pool.

    Each row has its count in the pool (`_copies`), a hash-based uniform value in [0, 1) (`_lot`) and the full
    size of its stratum (`_size`).

    Whether a unique row enters the pool depends only on its `_lot`. Duplicates are therefore detected by
    shuffling only hashes, and full rows are shuffled only if they are duplicated or in the pool.
    """
    stratum_sizes = materialize(
        count_rows_per_key(df, *strata).withColumnRenamed("row_count", "_size")
    )
    hashed_df = df.withColumn("_hash", xxhash64(lit(seed), *df.columns))
    duplicate_hashes = materialize(
        count_rows_per_key(hashed_df, "_hash")
        .filter(col("row_count") > 1)
        .toDF("_hash", "_alike")
    )
    sample_size = ceil_div(col("_size"), sampling_interval)
    pool_fraction = least(
        (
            sample_size
            + _OVERSAMPLING_MARGIN * sqrt(sample_size)
            + _OVERSAMPLING_MARGIN**2
        )
        / col("_size"),
        lit(1.0),
    )
    scored_df = (
        hashed_df.join(
            broadcast_if_small(stratum_sizes),
            [hashed_df[name].eqNullSafe(stratum_sizes[name]) for name in strata],
        )
        .select(hashed_df["*"], "_size")
        .withColumn("_lot", shiftrightunsigned("_hash", 32) / 2**32)
    )
    candidates = lookup_join(scored_df, duplicate_hashes, "_hash").filter(
        coalesce("_alike", lit(1)) * pool_fraction > col("_lot")
    )
    return materialize(
        _deduplicate_with_counts(candidates.drop("_hash", "_alike"))
        .withColumn("_copies", ceil(col("_copies") * pool_fraction - col("_lot")))
        .filter(col("_copies") > 0)
    )


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in `_copies`.

    Grouping normalizes -0.0 to 0.0, so zeros are also grouped by their string form and restored from it.
    """
    float_dtypes = {
        name: dtype for name, dtype in df.dtypes if dtype in ("float", "double")
    }
    zero_strings = [
        when(col(name) == 0, col(name).cast("string")).alias(f"_zero_{name}")
        for name in float_dtypes
    ]
    return (
        df.groupBy(*df.columns, *zero_strings)
        .agg(count("*").alias("_copies"))
        .withColumns(
            {
                name: coalesce(col(f"_zero_{name}").cast(dtype), name)
                for name, dtype in float_dtypes.items()
            }
        )
        .select(*df.columns, "_copies")
    )
