"""Format small sets of rows as CSV or Markdown for logs and reports."""

import csv
import io
from collections.abc import Iterable, Sequence
from datetime import datetime


def format_csv(rows: Iterable[Iterable[object]]) -> str:
    """Format rows as CSV, with ISO-8601 timestamps and None as an empty field."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        [value.isoformat() if isinstance(value, datetime) else value for value in row]
        for row in rows
    )
    return buffer.getvalue()


def format_markdown_table(
    header: Sequence[str], rows: Iterable[Iterable[object]]
) -> str:
    """Format rows as a Markdown table, with floats to four decimal places and None as an empty cell."""
    lines = [header, ["---"] * len(header), *rows]
    return "\n".join(f"| {' | '.join(map(_format_cell, line))} |" for line in lines)


def _format_cell(value: object) -> str:
    if value is None:
        return ""
    if isinstance(value, float):
        return f"{value:.4f}"
    return " ".join(str(value).splitlines()).replace("|", r"\|")
