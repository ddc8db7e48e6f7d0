"""Column expressions for small arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, get, shiftright


def pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so downstream filters read the computed column instead of inlining `expr`.

    Spark pushes a filter through a projection regardless of cost, but not through a generator.
    """
    return explode(array(expr))


def sorted_median(sorted_values: Column) -> Column:
    """Return the median of a sorted array, averaging the middle two for even lengths; null if it is empty."""
    size = F.size(sorted_values)
    return (
        get(sorted_values, shiftright(size - 1, 1)) / 2
        + get(sorted_values, shiftright(size, 1)) / 2
    )
