"""Build the results report: all runs, runtimes per model, and the effect of tuning on runtime and cost."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from evenkeel.operators.ordered import OrderedGroups, running_count
from evenkeel.operators.profiling import union_all
from evenkeel.plans.materialize import materialize
from evenkeel.runs.costs import summarize_family_costs
from evenkeel.runs.runtimes import compare_p95_before_after, summarize_runtimes
from evenkeel.sources import storage
from evenkeel.sources.markdown import Section, write_document
from evenkeel.sources.schemas import RUNS
from evenkeel.sources.sinks import export_csv


class Report(NamedTuple):
    """A report's tables and the Markdown files that contain all their rows."""

    runs: DataFrame
    summary: DataFrame
    before_after: DataFrame
    costs: DataFrame
    files: list[str]


def write_report(
    runs: DataFrame, output_dir: str, runtimes_only: bool = False
) -> Report:
    """Write `markdown/report.md` with all rows of all four tables, and `summary/` and `before_after/` as CSV.

    With `runtimes_only`, the document is `runtimes/report.md` and has just those two tables.
    """
    runs, costs = runs.select(*RUNS.names), summarize_family_costs(runs)
    summary = materialize(summarize_runtimes(runs))
    before_after = compare_p95_before_after(summary)
    export_csv(summary, storage.join(output_dir, "summary"))
    export_csv(before_after, storage.join(output_dir, "before_after"))
    runtime_sections = [
        Section("Seconds of the successful runs, by model", summary, ["model_name"]),
        Section("95th percentile before and after tuning", before_after, ["model"]),
    ]
    if runtimes_only:
        files = write_document(
            "Model runtimes",
            runtime_sections,
            storage.join(output_dir, "runtimes"),
            "report",
        )
    else:
        runs_section = Section("Runs", runs, ["model_name", "start_ts", "run_id"])
        cost_section = Section(
            "Mean cost of a successful run before and after tuning", costs, ["family"]
        )
        files = write_document(
            "Model runs",
            [runs_section, *runtime_sections, cost_section],
            storage.join(output_dir, "markdown"),
            "report",
        )
    return Report(runs, summary, before_after, costs, files)


def list_report_entries(report: Report) -> DataFrame:
    """Union the run and cost tables, tagging each row with its report `section` and its `position` in it."""
    entries = union_all(
        table.withColumnRenamed(name_column, "name").select(
            lit(section).alias("section"), "*"
        )
        for section, table, name_column in (
            ("runs", report.runs, "model_name"),
            ("cost", report.costs, "family"),
        )
    )
    numbered = OrderedGroups(entries, ["section"], ["name", "start_ts", "run_id"]).scan(
        position=running_count()
    )
    return numbered.select("section", "position", *entries.columns[1:])
