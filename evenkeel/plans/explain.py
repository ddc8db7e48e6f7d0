"""Physical plan inspection for verifying that an optimization took effect."""

import io
import re
from contextlib import redirect_stdout
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class PlanSummary:
    """Summary of a physical plan. After an action, it reflects the final adaptive query execution (AQE) plan."""

    joins: tuple[str, ...]
    shuffles: int
    runs_python: bool
    splits_skew: bool
    partition_filters: tuple[str, ...]
    pushed_filters: tuple[str, ...]


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan as text, excluding the initial plan that AQE replaced."""
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain()
    return re.split(r"^\+- == Initial Plan ==", buffer.getvalue(), flags=re.MULTILINE)[
        0
    ]


def summarize_plan(df: DataFrame) -> PlanSummary:
    """Summarize the physical plan of `df`."""
    plan = get_physical_plan(df)
    return PlanSummary(
        joins=tuple(re.findall(r"\b(\w+Join|CartesianProduct)\b", plan)),
        shuffles=len(re.findall(r"(?:- |\) )Exchange ", plan)),
        runs_python=bool(re.search(r"EvalPython|InPandas|InArrow", plan)),
        splits_skew="skew=true" in plan,
        partition_filters=tuple(re.findall(r"PartitionFilters: \[([^\]]+)", plan)),
        pushed_filters=tuple(re.findall(r"PushedFilters: \[([^\]]+)", plan)),
    )
