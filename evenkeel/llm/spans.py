"""Helpers for text spans, represented as zero-based, half-open intervals [`start`, `end`)."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from evenkeel.llm.corpus import DOC_KEY

SPANS_SCHEMA = "array<struct<start:bigint,end:bigint>>"


def merge_spans(spans: DataFrame, output_column: str = "spans") -> DataFrame:
    """Merge overlapping or adjacent (`start`, `end`) rows into one sorted array of spans per document `key`."""
    doc_window = Window.partitionBy(DOC_KEY).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(DOC_KEY, col("start").cast("bigint"), col("end").cast("bigint"))
        .withColumn("after_gap", col("start") > max_previous_end)
        .withColumn("run", count_if("after_gap").over(doc_window))
        .groupBy(DOC_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(DOC_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias(output_column))
    )


def empty_if_null(findings: Column | str) -> Column:
    """Replace a null array of findings with an empty array."""
    return coalesce(findings, array())


def total_length(spans: Column | str) -> Column:
    """Sum the lengths of an array of disjoint spans."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. If `func` loops, Spark otherwise copies a binary `value` on every iteration."""
    return transform(array(value), func)[0]


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of `text` with the sorted, disjoint byte `spans` removed. Null text yields empty bytes."""

    def extract_gap(data: Column, index: Column) -> Column:
        start = coalesce(get(spans, index - 1)["end"], lit(0))
        end = coalesce(get(spans, index)["start"], length(data))
        return data.substr((start + 1).cast("int"), (end - start).cast("int")).cast(
            "string"
        )

    gaps = evaluate_once(
        coalesce(text, lit("")).cast("binary"),
        lambda data: transform(
            sequence(lit(0), size(spans)), lambda index: extract_gap(data, index)
        ),
    )
    # Casting between binary and string preserves the bytes, even when a span splits a multi-byte character.
    return array_join(gaps, "").cast("binary")
