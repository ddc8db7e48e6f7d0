"""Column expressions for cleaning manually entered text and formatting numbers for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    format_number,
    get,
    lit,
    nullif,
    replace,
    split,
    trim,
)

# Byte size units, each 1024 times the previous one.
SIZE_UNITS = ("B", "KB", "MB", "GB", "TB", "PB")


def non_blank(text: Column | str) -> Column:
    """Trim spaces from `text`, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def list_entries(text: Column | str) -> Column:
    """Split a semicolon-separated list into trimmed, non-empty entries. Null input yields an empty array."""
    entries = split(trim(coalesce(text, lit(""))), " *; *")
    return array_remove(entries, "")


def format_thousands(count: Column | str) -> Column:
    """Format an integer with thousands separators, e.g. `23,996`."""
    return format_number(count, 0)


def format_percent(pct: Column | str) -> Column:
    """Format a percentage with two decimal places, e.g. `20.00%`."""
    return concat(format_number(pct, 2), lit("%"))


def size_text(size_bytes: Column) -> Column:
    """Format a byte count in the largest unit it reaches, rounded half-even to one decimal, e.g. `1.5 KB`."""
    size = size_bytes.cast("double")
    unit_index = sum(
        ((size >= 1024.0**power).cast("int") for power in range(1, len(SIZE_UNITS))),
        lit(0),
    )
    # format_number rounds the double's exact value; round and format_string round its decimal representation.
    formatted_value = replace(
        format_number(size / F.pow(lit(1024.0), unit_index), 1), lit(","), lit("")
    )
    return concat(formatted_value, lit(" "), get(lit(list(SIZE_UNITS)), unit_index))
