"""Numeric column expressions that handle division by zero, nulls and NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    lit,
    nanvl,
    try_divide,
    when,
)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None).cast("double"))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return try_divide(part, total) * 100


def rounded_percent(part: Column, total: Column) -> Column:
    """Return the ratio of two counts as a percentage, rounded half up to two decimals in exact integer arithmetic."""
    return (
        floor_div(part.cast("bigint") * 20_000 + total, total.cast("bigint") * 2) / 100
    )


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide two non-negative integers, rounding down without converting to double."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide two non-negative integers, rounding up without converting to double."""
    return floor_div(dividend + divisor - 1, divisor)


def reduction_pct(before: Column, after: Column) -> Column:
    """Return the percentage decrease from `before` to `after`; null if either is null or `before` is not positive."""
    return when(before > 0, (1 - after / before) * 100)


def totals_agree(
    left: Column, right: Column, *, absolute: float = 0.0, relative: float = 0.0
) -> Column:
    """Check whether two sums are equal within a tolerance. Null equals null and NaN equals NaN."""
    abs_diff = F.abs(left - right)
    tolerance = greatest(F.abs(left), F.abs(right)) * relative + absolute
    return left.eqNullSafe(right) | coalesce(
        (abs_diff < float("inf")) & (abs_diff <= tolerance), lit(False)
    )


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation, returning null otherwise. A plain cast would also accept `NaN` or `1d`."""
    return when(
        text.rlike(r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"),
        text.try_cast("double"),
    )
