"""Multi-column clustering that enables file skipping for filters on any of the clustering columns.

Rows are sorted along a Z-order curve over the columns' quantile ranks. Unlike raw values, ranks are
evenly distributed regardless of outliers and hot keys.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    getbit,
    inline,
    lit,
    percentile_approx,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from evenkeel.operators.profiling import union_all
from evenkeel.operators.search import with_bucket_index
from evenkeel.plans.materialize import collect_as_literal

# Ranks use enough bits to distinguish the files, plus a few extra to sort the rows within each file.
_EXTRA_RANK_BITS = 3
_MAX_RANK_BITS = 12
_CURVE_BITS = 63

_PROBES_PER_COLUMN = 9
_QUANTILE_SAMPLE_ROWS = 100_000


def cluster(df: DataFrame, columns: Sequence[str], num_files: int) -> DataFrame:
    """Z-order `df` by numeric or temporal `columns` into `num_files` evenly sized partitions."""
    if not 0 < len(columns) <= _CURVE_BITS:
        raise ValueError(f"cannot cluster on {len(columns)} columns")
    rank_bits = min(
        num_files.bit_length() // len(columns) + _EXTRA_RANK_BITS,
        _MAX_RANK_BITS,
        _CURVE_BITS // len(columns),
    )
    num_boundaries = 2**rank_bits - 1
    boundaries = _quantiles(df, columns, num_boundaries)
    rank_columns = [f"_rank_{name}" for name in columns]
    ranked_df = df
    for rank_column, name in zip(rank_columns, columns):
        ranked_df = with_bucket_index(
            ranked_df, rank_column, name, boundaries[name], num_boundaries
        )
    interleaved_bits = [
        shiftleft(
            getbit(rank_column, lit(bit)).cast("bigint"),
            bit * len(rank_columns) + column_index,
        )
        for column_index, rank_column in enumerate(rank_columns)
        for bit in range(rank_bits)
    ]
    # The hash is a tiebreaker, so rows that share a hot Z-value can be split across adjacent files.
    return (
        ranked_df.select(*df.columns, reduce(add, interleaved_bits).alias("_curve"))
        .withColumn("_tie", xxhash64(*df.columns))
        .repartitionByRange(num_files, "_curve", "_tie")
        .sortWithinPartitions("_curve")
        .select(*df.columns)
    )


def estimate_file_skipping(
    layouts: dict[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Estimate the files a selective read opens in each layout of a table, using per-file min/max statistics.

    Each layout must be a direct Parquet scan. A probe is an equality filter on each filtered column, using
    the table's deciles in a different order per column. Returns one row per layout and `filter_on`.
    """
    reference_df = next(iter(layouts.values()))
    if timestamp_columns := [
        name
        for name, dtype in reference_df.select(*columns).dtypes
        if dtype.startswith("timestamp")
    ]:
        raise ValueError(
            f"Spark skips no file by {', '.join(timestamp_columns)}; store a date or a number beside it"
        )
    deciles = _quantiles(reference_df, columns, _PROBES_PER_COLUMN)
    column_subsets = [
        subset
        for size in range(len(columns))
        for subset in combinations(columns, size + 1)
    ]

    def may_contain_probe(name: str) -> Column:
        probe_value = get(
            deciles[name], col("probe") * 2 ** columns.index(name) % _PROBES_PER_COLUMN
        )
        return probe_value.between(col(name)["least"], col(name)["greatest"])

    min_max_aggs = [
        struct(F.min(name).alias("least"), F.max(name).alias("greatest")).alias(name)
        for name in columns
    ]
    file_stats = union_all(
        scan.groupBy("_metadata.file_path").agg(
            lit(layout).alias("layout"), count("*").alias("rows"), *min_max_aggs
        )
        for layout, scan in layouts.items()
    )
    filter_results = [
        struct(
            lit(",".join(subset)).alias("filter_on"),
            reduce(and_, map(may_contain_probe, subset)).alias("opened"),
        )
        for subset in column_subsets
    ]
    is_first_probe = col("probe") == 0
    return (
        file_stats.withColumn(
            "probe", explode(sequence(lit(0), lit(_PROBES_PER_COLUMN - 1)))
        )
        .select("layout", "rows", "probe", inline(array(*filter_results)))
        .groupBy("layout", "filter_on")
        .agg(
            F.sum(when(is_first_probe, col("rows"))).alias("row_count"),
            count_if(is_first_probe).alias("files"),
            (count_if("opened") / _PROBES_PER_COLUMN).alias("mean_files_read"),
            ((1 - count_if("opened") / count("*")) * 100).alias("skipped_pct"),
        )
    )


def _quantiles(df: DataFrame, columns: Sequence[str], num_quantiles: int) -> Column:
    """Return a literal struct with `num_quantiles` evenly spaced approximate quantiles per column.

    They are estimated from a sample because they only affect how balanced the layout is.
    """
    sample_df = df.select(*columns).sample(
        min(1.0, _QUANTILE_SAMPLE_ROWS / max(1, df.count())), seed=0
    )
    probabilities = expr(
        f"array({', '.join(f'{i / (num_quantiles + 1)!r}D' for i in range(1, num_quantiles + 1))})"
    )
    return collect_as_literal(
        sample_df.agg(
            *[percentile_approx(name, probabilities).alias(name) for name in columns]
        )
    ).column
