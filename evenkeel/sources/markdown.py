"""Markdown documents with tables of any length, formatted, sorted and written by Spark."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_replace,
    replace,
    struct,
    when,
)

from evenkeel.operators.profiling import union_all
from evenkeel.plans.settings import get_file_bytes, overridden
from evenkeel.sources import storage
from evenkeel.sources.documents import format_markdown_table


class Section(NamedTuple):
    """A table under a `heading`, sorted by the columns in `order`."""

    heading: str
    table: DataFrame
    order: Sequence[str]


def write_document(
    title: str, sections: Sequence[Section], output_dir: str, name: str
) -> list[str]:
    """Overwrite `output_dir` with the document `<name>.md` and return the written file paths.

    A document too large for one file continues in `<name>-2.md` and so on, so no single task holds all of it.
    """
    spark = sections[0].table.sparkSession
    parts = [
        spark.range(1).select(lit(-1).alias("section"), lit(f"# {title}").alias("line"))
    ]
    for index, (heading, df, sort_keys) in enumerate(sections):
        section = lit(index).alias("section")
        header = f"\n## {heading}\n\n{format_markdown_table(df.columns, [])}"
        parts.append(spark.range(1).select(section, lit(header).alias("line")))
        parts.append(
            df.select(
                section,
                _format_row(df).alias("line"),
                struct(*sort_keys).alias(f"order_{index}"),
            )
        )
    lines = union_all(parts)
    file_size_conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": get_file_bytes(spark),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    }
    with overridden(spark, file_size_conf):
        lines.orderBy(*lines.drop("line").columns).select("line").write.mode(
            "overwrite"
        ).text(output_dir)

    output_paths = []
    for index, part_file in enumerate(
        storage.list_child_names(spark, output_dir, "part-*"), start=1
    ):
        output_paths.append(
            storage.join(
                output_dir, f"{name}.md" if index == 1 else f"{name}-{index}.md"
            )
        )
        storage.move(spark, storage.join(output_dir, part_file), output_paths[-1])
    return output_paths


def _format_row(df: DataFrame) -> Column:
    cells = (
        coalesce(_format_cell(col(name), dtype), lit("")) for name, dtype in df.dtypes
    )
    return concat(lit("| "), concat_ws(" | ", *cells), lit(" |"))


def _format_cell(value: Column, dtype: str) -> Column:
    """Format doubles to four decimal places, UTC timestamps as ISO-8601 and other values as escaped cell text."""
    if dtype == "double":
        return when(value.isNotNull(), format_string("%.4f", value))
    if dtype == "timestamp_ntz":
        return concat(replace(value.cast("string"), lit(" "), lit("T")), lit("+00:00"))
    return regexp_replace(
        regexp_replace(value.cast("string"), r"\R", " "), r"[|\\]", r"\\$0"
    )
