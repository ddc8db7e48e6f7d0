"""Ablation study of the tuning steps: benchmark the daily rollup, applying one change at a time."""

import time
from collections.abc import Mapping
from dataclasses import dataclass, replace
from statistics import median

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from evenkeel.functions.buckets import STANDARD_BUCKETS, per_value
from evenkeel.functions.numbers import reduction_pct
from evenkeel.lake import Lake, RawZone
from evenkeel.plans.explain import PlanSummary, summarize_plan
from evenkeel.plans.materialize import materialize
from evenkeel.plans.settings import SHUFFLE_PARTITIONS, overridden
from evenkeel.plans.sizing import choose_partition_count
from evenkeel.quality.parity import compare_rollups, require_parity
from evenkeel.sales.jobs import BASELINE_FILES, read_rollup
from evenkeel.sales.rollup import JoinStrategy, sales_totals
from evenkeel.sources.sinks import overwrite_partitioned, overwrite_table


@dataclass(frozen=True)
class RollupVariant:
    """A rollup configuration. The defaults are the untuned baseline.

    Adaptive query execution stays enabled, because without it a single task processes all rows of a hot key.
    Disable it only on sampled data.
    """

    strategy: JoinStrategy = JoinStrategy.SHUFFLE
    python_rule: bool = True
    compact_output: bool = False
    adaptive: bool = True

    def rollup(self, spark: SparkSession, raw: RawZone) -> DataFrame:
        """Compute the daily sales rollup with this configuration."""
        rule = (
            per_value(STANDARD_BUCKETS.as_value_function())
            if self.python_rule
            else STANDARD_BUCKETS
        )
        return sales_totals(*raw.read(spark), rule=rule, strategy=self.strategy)


# Each step changes one setting of the previous variant. Salting comes before the broadcast join, which
# eliminates the shuffle that salting balances.
TUNING_STEPS = {
    "native_bucket_rule": {"python_rule": False},
    "compact_output": {"compact_output": True},
    "salt_hot_key": {"strategy": JoinStrategy.SALTED},
    "broadcast_dimension": {"strategy": JoinStrategy.BROADCAST},
}


def measure_tuning_steps(
    spark: SparkSession,
    raw: RawZone,
    lake: Lake,
    steps: Mapping[str, Mapping[str, object]] = TUNING_STEPS,
    repeats: int = 3,
) -> DataFrame:
    """Benchmark the rollup from read to commit, first untuned and then with each of `steps` applied cumulatively.

    An initial untimed run warms up the cluster and produces the expected results; any variant that does not match
    them raises `ParityError`. `seconds` is the median of `repeats` runs. `step_gain_pct` compares it with the
    previous step and `total_gain_pct` with the untuned baseline; both are negative for a slowdown.
    """
    variant = RollupVariant()
    expected = materialize(
        RollupVariant(JoinStrategy.PREAGGREGATED, python_rule=False).rollup(spark, raw)
    )
    # With too few shuffle partitions for the input, the sorts before a join would spill every transaction to disk.
    num_partitions = choose_partition_count(
        spark, sum(table.count() for table in raw.read(spark))
    )
    results = []
    for position, (step, overrides) in enumerate({"untuned": {}, **steps}.items()):
        variant, path = replace(variant, **overrides), lake.path(f"ablation/{step}")
        durations, plans = zip(
            *(
                _benchmark_variant(spark, raw, variant, path, num_partitions)
                for _ in range(repeats)
            )
        )
        actual = read_rollup(spark, path)
        require_parity(compare_rollups(expected, actual))
        results.append(
            {
                "position": position,
                "step": step,
                "join_operator": ", ".join(plans[0].joins),
                "shuffles": plans[0].shuffles,
                "runs_python": plans[0].runs_python,
                "output_files": len(actual.inputFiles()),
                "seconds": median(durations),
                "seconds_before": (
                    results[-1]["seconds"] if results else median(durations)
                ),
            }
        )
    seconds = col("seconds")
    gains = {
        "step_gain_pct": reduction_pct(col("seconds_before"), seconds),
        "total_gain_pct": reduction_pct(lit(results[0]["seconds"]), seconds),
    }
    return (
        spark.createDataFrame(pa.Table.from_pylist(results))
        .withColumns(gains)
        .drop("seconds_before")
    )


def _benchmark_variant(
    spark: SparkSession, raw: RawZone, variant: RollupVariant, path: str, tasks: int
) -> tuple[float, PlanSummary]:
    with overridden(
        spark,
        {"spark.sql.adaptive.enabled": variant.adaptive, SHUFFLE_PARTITIONS: tasks},
    ):
        timer_start = time.perf_counter()
        rollup = variant.rollup(spark, raw)
        if variant.compact_output:
            overwrite_partitioned(rollup, path, "event_date")
        else:
            overwrite_table(rollup, path, BASELINE_FILES)
        return time.perf_counter() - timer_start, summarize_plan(rollup)
