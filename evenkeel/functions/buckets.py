"""Amount buckets as a native expression, and adapters for rules that are written in Python."""

from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, pandas_udf, when

BucketRule = Callable[[Column], Column]

# Bucket names in rising order, and the name for a missing amount.
BUCKETS = ("low", "mid", "high")
UNKNOWN = "unknown"


@dataclass(frozen=True)
class AmountBuckets:
    """The native rule: `low` below `low_below`, `mid` below `mid_below`, else `high` (NaN too)."""

    low_below: float = 20.0
    mid_below: float = 100.0
    missing: str = UNKNOWN

    def __post_init__(self) -> None:
        if not self.low_below <= self.mid_below:
            raise ValueError(
                f"cut-offs must rise, got {self.low_below} and {self.mid_below}"
            )

    def __call__(self, amount: Column) -> Column:
        low, mid, high = BUCKETS
        return (
            when(amount.isNull(), self.missing)
            .when(amount < self.low_below, low)
            .when(amount < self.mid_below, mid)
            .otherwise(high)
        )

    def as_value_function(self) -> Callable[[float | None], str]:
        """The same rule as Python code for `per_value`, to measure what leaving the JVM costs."""
        cutoffs = (self.low_below, self.mid_below)
        missing = self.missing
        return lambda amount: (
            missing if amount is None else BUCKETS[bisect_right(cutoffs, amount)]
        )

    def as_batch_function(self) -> Callable[[pd.Series], pd.Series]:
        """The same rule as Python code for `per_batch`."""
        cutoffs = (self.low_below, self.mid_below)
        missing = self.missing

        def bucket_batch(amounts: pd.Series) -> pd.Series:
            places = np.searchsorted(
                cutoffs, amounts.to_numpy("float64", na_value=np.nan), side="right"
            )
            return pd.Series(np.array(BUCKETS, dtype=object)[places]).mask(
                amounts.isna().to_numpy(), missing
            )

        return bucket_batch


STANDARD_BUCKETS = AmountBuckets()


def per_value(function: Callable[[float | None], str]) -> BucketRule:
    """A rule from code that takes one amount, or None. Values reach Python in Arrow batches."""

    @arrow_udf("string")
    def apply(amounts: pa.Array) -> pa.Array:
        return pa.array(map(function, amounts.to_pylist()), pa.string())

    return apply


def per_batch(function: Callable[[pd.Series], pd.Series]) -> BucketRule:
    """A rule from code that takes a nullable `Float64` series, in which null and NaN stay distinct."""

    @pandas_udf("string")
    def apply(amounts: pd.Series, is_null: pd.Series) -> pd.Series:
        values = pd.arrays.FloatingArray(
            amounts.to_numpy("float64"), is_null.to_numpy(bool), copy=True
        )
        return function(pd.Series(values))

    return lambda amount: apply(amount, amount.isNull())
