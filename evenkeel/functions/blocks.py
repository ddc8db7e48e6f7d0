"""Dyadic intervals (aligned blocks) used as join keys to match ranges to values without enumerating every pair.

The block `(level, index)` covers `2 ** level` integers starting at `index * 2 ** level`. Each function returns
an array of blocks whose length is logarithmic in the size of the range.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    flatten,
    length,
    lit,
    sequence,
    struct,
    transform,
    when,
)


def blocks_containing(value: Column, range_size: Column) -> Column:
    """Return the blocks containing `value`, from level 0 up to the block that covers `[0, range_size)`."""
    return transform(
        _levels(range_size), lambda level: _block(level, _shift_right(value, level))
    )


def blocks_covering_range(start: Column, stop: Column) -> Column:
    """Return the minimal set of disjoint blocks that exactly covers the half-open range `[start, stop)`."""

    def get_boundary_blocks(level: Column) -> Column:
        # Blocks fully inside the range merge in pairs at the next level, leaving at most one at each end.
        start_index = -_shift_right(-start, level)
        stop_index = _shift_right(stop, level)
        return array(
            when(
                (start_index < stop_index) & (start_index % 2 == 1),
                _block(level, start_index),
            ),
            when(
                (start_index < stop_index) & (stop_index % 2 == 1),
                _block(level, stop_index - 1),
            ),
        )

    return array_compact(flatten(transform(_levels(stop - start), get_boundary_blocks)))


def _levels(range_size: Column) -> Column:
    return sequence(
        lit(0), when(range_size > 1, length(F.bin(range_size - 1))).otherwise(0)
    )


def _shift_right(value: Column, num_bits: Column) -> Column:
    return call_function("shiftright", value.cast("bigint"), num_bits)


def _block(level: Column, index: Column) -> Column:
    return struct(level.alias("level"), index.alias("index"))
