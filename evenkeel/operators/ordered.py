"""Running aggregates over ordered groups of any size.

A window function sorts each group in a single task, so this module first range-partitions large groups into
slices. Each slice gets its own window, and the partial aggregates of the other slices are merged in from a
carry table with one row per slice. Groups that need no split cost no more than a regular window.
"""

import math
from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import dataclass
from enum import Enum
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from evenkeel.functions.numbers import floor_div
from evenkeel.operators.search import with_bucket_index
from evenkeel.plans.materialize import collect_as_literal
from evenkeel.plans.settings import get_shuffle_partitions, get_slice_rows

# Caps the number of split points and the carry table size. Beyond it, slices get larger; no rows are dropped.
MAX_SPLIT_POINTS = 16_384
_SAMPLES_PER_SLICE = 8

_SLICE = "_slice"
_UNSPLIT_SLICE = -1


class Frame(Enum):
    """The rows of a group that an aggregate covers, relative to the current row."""

    THROUGH = "from the first row to this one"
    BEFORE = "from the first row to the previous one"
    AFTER = "from the next row to the last one"
    GROUP = "all rows"


@dataclass(frozen=True)
class RunningAggregate:
    """A decomposable aggregate: `fold` aggregates rows and `merge` combines two partial results."""

    value: Column
    frame: Frame
    fold: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column, frame: Frame = Frame.THROUGH) -> RunningAggregate:
    """Sum the non-null values in the frame. The result is null if there are none."""
    return RunningAggregate(
        value, frame, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_count(
    condition: Column | bool = True, frame: Frame = Frame.THROUGH
) -> RunningAggregate:
    """Count the rows in the frame that match `condition`. With the defaults, this is the 1-based row number."""
    return running_sum(when(lit(condition), 1).otherwise(0), frame)


def running_min(value: Column, frame: Frame = Frame.THROUGH) -> RunningAggregate:
    """Compute the minimum non-null value in the frame."""
    return RunningAggregate(value, frame, F.min, least)


def running_max(value: Column, frame: Frame = Frame.THROUGH) -> RunningAggregate:
    """Compute the maximum non-null value in the frame."""
    return RunningAggregate(value, frame, F.max, greatest)


class OrderedGroups:
    """`rows` grouped by `keys` and sorted by `order`, ascending with nulls first.

    Rows that tie on `order` stay in the same slice, so `order` should end with a unique tiebreaker column.
    The constructor scans the key and order columns to choose the split points.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self.rows = rows
        self.keys = list(keys)
        self.order = list(order)
        self._cuts, self._cut_count = self._choose_cuts()

    def with_rows(self, rows: DataFrame) -> "OrderedGroups":
        """Return a copy that reuses the grouping and split points for a second pass over derived `rows`."""
        derived = copy(self)
        derived.rows = rows
        return derived

    def scan(self, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per aggregate."""
        rows = self.rows.withColumns(
            {name: aggregate.value for name, aggregate in aggregates.items()}
        )
        if not self._cut_count:
            return self._scan_within(rows, self.keys, aggregates)

        rows = self._with_slices(rows)
        slice_aggregates = (
            rows.filter(col(_SLICE) != _UNSPLIT_SLICE)
            .groupBy(*self.keys, _SLICE)
            .agg(
                *[
                    aggregate.fold(name).alias(name)
                    for name, aggregate in aggregates.items()
                ]
            )
        )
        carry_exprs, merge_exprs = {}, {}
        for name, aggregate in aggregates.items():
            carry_window = _build_window_spec(
                self.keys, [_SLICE], aggregate.frame, with_current=False
            )
            carry_col = f"_carried_{name}"
            carry_exprs[carry_col] = aggregate.fold(name).over(carry_window)
            merge = coalesce if aggregate.frame is Frame.GROUP else aggregate.merge
            merge_exprs[name] = merge(col(carry_col), col(name))
        # Each split point adds at most two slices, so this table has at most 2 * MAX_SPLIT_POINTS rows.
        carry_df = broadcast(
            slice_aggregates.withColumns(carry_exprs).select(_SLICE, *carry_exprs)
        )
        partial_df = self._scan_within(rows, [*self.keys, _SLICE], aggregates)
        return (
            partial_df.join(carry_df, _SLICE, "left")
            .withColumns(merge_exprs)
            .drop(_SLICE, *carry_exprs)
        )

    def with_preceding(self, name: str, value: str, count: int) -> DataFrame:
        """Add an array column `name` with the non-null `value` entries from up to `count` preceding rows."""

        def collect_preceding(partition_by: list[str]) -> Column:
            window = (
                Window.partitionBy(*partition_by)
                .orderBy(*self.order)
                .rowsBetween(-count, -1)
            )
            return collect_list(value).over(window)

        if not self._cut_count:
            return self.rows.withColumn(name, collect_preceding(self.keys))

        # Assign rows to blocks by row number, and replicate the last `count` rows of each block into the next.
        block_size = max(count, get_slice_rows(self.rows.sparkSession))
        block_id = floor_div(col("_number"), block_size)
        target_blocks = sequence(
            block_id, floor_div(col("_number") + count, block_size)
        )
        return (
            self.scan(_number=running_count())
            .withColumn("_block", explode(target_blocks))
            .withColumn(name, collect_preceding([*self.keys, "_block"]))
            .filter(col("_block") == block_id)
            .drop("_number", "_block")
        )

    def _scan_within(
        self,
        rows: DataFrame,
        partition_by: list[str],
        aggregates: dict[str, RunningAggregate],
    ) -> DataFrame:
        return rows.withColumns(
            {
                name: aggregate.fold(name).over(
                    _build_window_spec(
                        partition_by,
                        self.order,
                        aggregate.frame,
                        aggregate.frame is Frame.THROUGH,
                    )
                )
                for name, aggregate in aggregates.items()
            }
        )

    def _choose_cuts(self) -> tuple[Column, int]:
        """Return a sorted array literal of the split points where new slices start, and its length.

        Split points are every eighth sampled row of each group large enough to fill a shuffle partition.
        The sample is processed in a single task, so the sampling rate decreases as the row count grows.
        """
        spark = self.rows.sparkSession
        columns = [*self.keys, *self.order]
        row_hash = xxhash64(*columns)
        modulus = max(1, get_slice_rows(spark) // _SAMPLES_PER_SLICE)
        limit = MAX_SPLIT_POINTS * _SAMPLES_PER_SLICE
        sample_size = self.rows.filter(pmod(row_hash, lit(modulus)) == 0).count()
        if sample_size < _SAMPLES_PER_SLICE:
            return array(), 0
        # Duplicate rows are sampled together, so only heavy duplication can hit the limit.
        modulus *= math.ceil(sample_size / limit)
        sample = (
            self.rows.select(*columns)
            .filter(pmod(row_hash, lit(modulus)) == 0)
            .orderBy(row_hash)
            .limit(limit)
        )
        group_window = Window.partitionBy(*self.keys)
        numbered = sample.select(
            struct(*columns).alias("place"),
            row_number().over(group_window.orderBy(*self.order)).alias("number"),
            F.count("*").over(group_window).alias("size"),
        )
        candidate = when(
            col("number") % _SAMPLES_PER_SLICE == 0, struct("place", "size")
        )
        summary = numbered.agg(
            collect_list(candidate).alias("candidates"),
            (F.count("*") / get_shuffle_partitions(spark)).alias("per_task"),
        )
        selected = F.filter(
            "candidates", lambda split: split["size"] >= col("per_task")
        )
        split_points = collect_as_literal(
            summary.select(sort_array(selected["place"]).alias("cuts"))
        )
        return split_points.column["cuts"], len(split_points.values["cuts"])

    def _with_slices(self, rows: DataFrame) -> DataFrame:
        """Assign slice IDs to the split groups. IDs increase within a group and are unique across groups."""
        bucket = col(_SLICE)

        def is_split_in_group(index: Column) -> Column:
            split = get(self._cuts, index)
            return reduce(
                and_,
                [split[key].eqNullSafe(col(key)) for key in self.keys],
                split.isNotNull(),
            )

        slice_id = when(is_split_in_group(bucket - 1), bucket * 2).when(
            is_split_in_group(bucket), bucket * 2 + 1
        )
        keyed = rows.withColumn("_place", struct(*self.keys, *self.order))
        bucketed = with_bucket_index(
            keyed, _SLICE, "_place", self._cuts, self._cut_count
        )
        return bucketed.withColumn(_SLICE, slice_id.otherwise(_UNSPLIT_SLICE)).drop(
            "_place"
        )


def _build_window_spec(
    partition_by: list[str], order: list[str], frame: Frame, with_current: bool
) -> WindowSpec:
    # Spark evaluates unbounded-following frames in quadratic time, so reverse the sort order instead.
    direction = desc if frame is Frame.AFTER else asc
    window = Window.partitionBy(*partition_by).orderBy(*map(direction, order))
    if frame is Frame.GROUP:
        return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if with_current else -1
    )
