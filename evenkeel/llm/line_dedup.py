"""Removes lines repeated across many documents, such as menus and licence notices. Uses no Python UDFs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
)

from evenkeel.llm.batches import WHITE_SPACE
from evenkeel.llm.corpus import DOC_KEY, join_findings, document_key, unique_column_name
from evenkeel.llm.spans import empty_if_null
from evenkeel.operators.joins import lookup_join
from evenkeel.plans.materialize import materialize, scratch_scope


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    """Remove lines found in at least `min_documents` documents from `text`, and add `n_lines` and `dropped_lines`.

    Text is split on line feeds. Lines are compared after trimming whitespace and lowercasing A-Z, and those
    shorter than `min_chars` after normalization are always kept. `n_lines` is the original line count, and
    `dropped_lines` lists the zero-based positions of the removed lines.

    A null or empty text counts as one empty line and produces an empty string, as does a text with all its lines
    removed. A line counts once per row however often it occurs there, and duplicate rows count separately.
    Empty input returns an empty result, and existing columns with the output names are overwritten.

    Only 128-bit hashes and positions are shuffled to find common lines. Counts are partially aggregated within
    each task, so a line that appears in every document does not cause skew.
    """
    with scratch_scope(docs.sparkSession) as keep:
        dropped_positions = keep(
            _find_common_line_positions(docs, min_documents, min_chars)
        )

    lines_col = unique_column_name(docs, "_lines")
    retained_positions = array_except(
        sequence(lit(0), size(lines_col) - 1), empty_if_null("dropped_lines")
    )
    output_columns = {
        "text": array_join(
            transform(retained_positions, lambda position: col(lines_col)[position]),
            "\n",
        ),
        "n_lines": size(lines_col).cast("bigint"),
        "dropped_lines": empty_if_null("dropped_lines"),
    }
    return (
        join_findings(docs, dropped_positions)
        .withColumn(lines_col, _lines())
        .withColumns(output_columns)
        .drop(lines_col)
    )


def _find_common_line_positions(
    docs: DataFrame, min_documents: int, min_chars: int
) -> DataFrame:
    # Use string hashes because `array_distinct` takes quadratic time on structs and binary values.
    line_hashes = transform(
        transform(_lines(), _normalize_line),
        lambda line: when(length(line) >= min_chars, md5(line)),
    )
    hashed_docs = materialize(
        docs.select(document_key().alias(DOC_KEY), line_hashes.alias("lines"))
    )
    common_lines = materialize(
        hashed_docs.select(
            explode(array_distinct(array_compact("lines"))).alias("line")
        )
        .groupBy("line")
        .count()
        .filter(col("count") >= min_documents)
        .drop("count")
    )
    lines = hashed_docs.select(
        DOC_KEY, posexplode("lines").alias("position", "line")
    ).filter(col("line").isNotNull())
    return (
        lookup_join(lines, common_lines, "line", "inner")
        .groupBy(DOC_KEY)
        .agg(sort_array(collect_set("position")).alias("dropped_lines"))
    )


def _lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _normalize_line(line: Column) -> Column:
    # `lower` is much faster than `translate`, but also lowercases non-ASCII letters, so use it only on ASCII lines.
    trimmed = btrim(line, lit(WHITE_SPACE.decode()))
    is_ascii = length(line) == octet_length(line)
    return when(is_ascii, lower(trimmed)).otherwise(
        translate(trimmed, ascii_uppercase, ascii_lowercase)
    )
