"""Skew-resistant equi-joins. Each returns exactly the same rows as a regular join."""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from evenkeel.operators.frequencies import (
    estimate_hot_keys,
    estimate_row_count_and_hot_keys,
)
from evenkeel.plans.settings import (
    get_shuffle_partitions,
    get_slice_rows,
    get_task_rows,
)
from evenkeel.plans.sizing import fits_broadcast, choose_partition_count

JoinType = Literal["left", "inner"]
Combiner = Callable[[DataFrame, Sequence[str]], DataFrame]

SALT = "salt"
_JOIN_SALT = "_salt"

# Bounds on the hot key limit. Less frequent keys are left to adaptive query execution (AQE) skew handling.
_FEW_HOT_KEYS, _MOST_HOT_KEYS = 200, 20_000


@dataclass(frozen=True)
class Salting:
    """Salting configuration: the hot keys and the number of salt buckets per key."""

    hot_keys: tuple[Hashable, ...]
    salts: int = 16

    def __post_init__(self) -> None:
        if self.salts < 1:
            raise ValueError(f"salts must be at least 1, got {self.salts}")

    @classmethod
    def detect(cls, df: DataFrame, key: str) -> "Salting":
        """Detect the keys that would each fill a shuffle partition, and use one salt per partition.

        The more shuffle partitions there are, the smaller the fraction of rows that makes a key hot.
        """
        num_partitions = get_shuffle_partitions(df.sparkSession)
        return cls(
            estimate_hot_keys(df, key, one_in=_hot_key_limit(num_partitions)),
            num_partitions,
        )

    def is_hot(self, key: str) -> Column:
        """Return whether the `key` column holds a hot key; false for null."""
        return coalesce(col(key).isin(list(self.hot_keys)), lit(False))

    def scatter(self, df: DataFrame, key: str) -> DataFrame:
        """Add a `salt` column, derived only from row content for hot keys and 0 for all other keys."""
        return df.withColumn(SALT, self._salt(self.is_hot(key), *df.columns))

    def scatter_for_shuffle(
        self, df: DataFrame, key: str, salt_col: str = SALT
    ) -> DataFrame:
        """Like `scatter`, but also salt null keys and spread duplicate rows that come from different partitions.

        The salt is deterministic and independent of row order, so a retried task assigns the same values.
        """
        should_salt = self.is_hot(key) | col(key).isNull()
        return df.withColumn(
            salt_col, self._salt(should_salt, spark_partition_id(), *df.columns)
        )

    def scatter_groups(
        self, df: DataFrame, key: str, by: Sequence[str], salt_col: str = SALT
    ) -> DataFrame:
        """Like `scatter`, but also salt null keys and give rows with equal `by` values the same salt."""
        return df.withColumn(
            salt_col, self._salt(self.is_hot(key) | col(key).isNull(), *by)
        )

    def replicate(self, df: DataFrame, key: str, salt_col: str = SALT) -> DataFrame:
        """Replicate each hot key row once per salt and keep every other row once, with salt 0."""
        max_salt = when(self.is_hot(key), self.salts - 1).otherwise(0)
        return df.withColumn(salt_col, explode(sequence(lit(0), max_salt)))

    def _salt(self, should_salt: Column, *hash_cols: Column | str) -> Column:
        return when(
            should_salt, pmod(xxhash64(*hash_cols), lit(self.salts)).cast("int")
        ).otherwise(0)


def build_salted_key(key: str, salt_col: str = SALT) -> Column:
    """Build a readable salted key such as `0_7`. A null key stays null so that it never matches."""
    return concat(col(key).cast("string"), lit("_"), col(salt_col).cast("string"))


def salted_join(
    fact: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    salting: Salting,
    how: JoinType = "left",
    combine: Combiner | None = None,
    by: Sequence[str] = (),
    dimension_rows: int | None = None,
) -> DataFrame:
    """Run a shuffle join that spreads hot keys and null keys over `salting.salts` tasks.

    With multiple join keys, hot keys refer to the first. Filter `fact` before the join: the salt depends on the
    partition ID, which blocks predicate pushdown.

    With `combine`, `fact` is first aggregated to one row per value of `on` and `by`, in the same shuffle.
    This evaluates the dimension an extra time to count it, unless `dimension_rows` provides an upper bound.
    """
    if how not in ("left", "inner"):
        raise ValueError(
            f"a salted join keeps no unmatched dimension rows, so it cannot be {how!r}"
        )
    keys = _as_list(on)
    if combine:
        dimension_rows = dimension.count() if dimension_rows is None else dimension_rows
        return _preaggregate_and_join(
            fact, dimension, keys, salting, how, combine, [*keys, *by], dimension_rows
        )
    salted = salting.scatter_for_shuffle(fact, keys[0], _JOIN_SALT)
    return salted.join(
        salting.replicate(dimension, keys[0], _JOIN_SALT), [*keys, _JOIN_SALT], how
    ).drop(_JOIN_SALT)


def _preaggregate_and_join(
    fact: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    salting: Salting,
    how: JoinType,
    combine: Combiner,
    by: Sequence[str],
    dimension_rows: int,
) -> DataFrame:
    """Aggregate with `combine(fact, by)` and run a salted join on `keys`, using one shuffle for both steps.

    The partition count scales with the row count to keep per-task memory constant. Hot keys, null and any key
    that would fill a task are also pre-aggregated before that shuffle, so `combine` must accept its own output.
    """
    spark, key = fact.sparkSession, keys[0]
    fact_rows, hot_keys = estimate_row_count_and_hot_keys(
        fact, key, get_task_rows(spark)
    )
    num_partitions = choose_partition_count(spark, fact_rows + dimension_rows)
    salting = replace(salting, hot_keys=(*salting.hot_keys, *hot_keys))
    preaggregated = _preaggregate_hot_keys(fact, salting, combine, by)
    salted = salting.scatter_groups(preaggregated, key, by, _JOIN_SALT).repartition(
        num_partitions, key, _JOIN_SALT
    )
    replicated = salting.replicate(dimension, key, _JOIN_SALT).repartition(
        num_partitions, key, _JOIN_SALT
    )
    aggregated = combine(salted, [*by, _JOIN_SALT])
    return aggregated.join(
        replicated.hint("shuffle_hash"), [*keys, _JOIN_SALT], how
    ).drop(_JOIN_SALT)


def aggregate_in_partitions(
    df: DataFrame, row_count: int, combine: Combiner, by: Sequence[str]
) -> DataFrame:
    """Run `combine(df, by)`, scaling the partition count with `row_count` to keep per-task memory constant.

    Hot keys are detected in the first column of `by` and aggregated twice, so `combine` must accept its own output.
    """
    spark = df.sparkSession
    if row_count <= get_task_rows(spark):
        return combine(df, by)
    _, hot_keys = estimate_row_count_and_hot_keys(df, by[0], get_task_rows(spark))
    preaggregated = _preaggregate_hot_keys(df, Salting(tuple(hot_keys)), combine, by)
    return combine(
        preaggregated.repartition(choose_partition_count(spark, row_count), *by), by
    )


def _preaggregate_hot_keys(
    df: DataFrame, salting: Salting, combine: Combiner, by: Sequence[str]
) -> DataFrame:
    """Aggregate the rows whose key (the first column of `by`) is hot or null, and pass the rest through."""
    is_hot_or_null = salting.is_hot(by[0]) | col(by[0]).isNull()
    return df.filter(~is_hot_or_null).unionByName(
        combine(df.filter(is_hot_or_null), by)
    )


def lookup_join(
    fact: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: JoinType = "left",
    salting: Salting | None = None,
    fits: bool | None = None,
) -> DataFrame:
    """Use a broadcast join if the dimension's measured size allows it, otherwise a salted join.

    If `salting` is omitted, hot keys are detected on demand. `fits` is the result of an earlier broadcast size
    check on the dimension, or on a larger table it is derived from.
    """
    keys = _as_list(on)
    if fits_broadcast(dimension) if fits is None else fits:
        return fact.join(broadcast(dimension), keys, how)
    return salted_join(
        fact, dimension, keys, salting or Salting.detect(fact, keys[0]), how
    )


def count_join_rows_per_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count `left_rows`, `right_rows` and the `joined_rows` of an inner join for each key in either table."""
    tagged_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    counts = tagged_keys.groupBy(key).agg(
        count_if("is_left").alias("left_rows"),
        count_if(~col("is_left")).alias("right_rows"),
    )
    joined_rows = when(
        col(key).isNotNull(), col("left_rows") * col("right_rows")
    ).otherwise(0)
    return counts.withColumn("joined_rows", joined_rows)


def fanout_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join.

    Spark sizes tasks by their input, so a key with small input and huge output would run in a single task.
    The keys that produce the most rows are therefore salted and explicitly repartitioned across tasks.
    """
    spark = left.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    hot_key_counts = (
        count_join_rows_per_key(left, right, key)
        .filter(col("joined_rows") > get_slice_rows(spark))
        .orderBy(desc("joined_rows"))
        .take(_hot_key_limit(num_partitions))
    )
    if not hot_key_counts:
        return left.join(right, key)
    salting = Salting(tuple(row[key] for row in hot_key_counts), num_partitions)
    salted = salting.scatter_for_shuffle(left, key, _JOIN_SALT).repartition(
        num_partitions, key, _JOIN_SALT
    )
    replicated = salting.replicate(right, key, _JOIN_SALT).repartition(
        num_partitions, key, _JOIN_SALT
    )
    return salted.join(replicated, [key, _JOIN_SALT]).drop(_JOIN_SALT)


def _hot_key_limit(num_partitions: int) -> int:
    return min(max(num_partitions, _FEW_HOT_KEYS), _MOST_HOT_KEYS)


def _as_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
