"""Forecast a run's duration from its model and start time.

Log duration is the sum of a per-model level and a platform-wide weekday effect. The level is
exponentially weighted toward recent days, so it adapts to drift and level shifts.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    exp,
    get,
    greatest,
    least,
    lit,
    ln,
    percentile_approx,
)

from evenkeel.functions.runs import has_positive_duration
from evenkeel.functions.times import timestamp_ntz_literal
from evenkeel.operators.joins import lookup_join
from evenkeel.plans.materialize import materialize

# Daily log residuals from the model's level are clipped to this magnitude to limit the influence of outliers.
_OUTLIER_DISTANCE = 0.3

# Pseudo-count of days used to shrink each weekday effect toward zero.
_WEEKDAY_PRIOR_DAYS = 5


@dataclass(frozen=True)
class RuntimeModel:
    """Log-scale parameters: a `level` per model, weekday effects (Monday first) and a fallback for unseen models."""

    levels: DataFrame
    weekday_effects: tuple[float, ...]
    typical_level: float | None

    @classmethod
    def fit(cls, runs: DataFrame, half_life_days: float = 3.0) -> "RuntimeModel":
        """Fit on successful runs, with daily weights that halve every `half_life_days`."""
        # Aggregate to one row per model and day so that frequently run models do not skew later stages.
        daily_log_durations = materialize(
            runs.filter(has_positive_duration())
            .groupBy("model_name", col("start_ts").cast("date").alias("day"))
            .agg(avg(ln("duration_seconds")).alias("log"))
        )
        model_window = Window.partitionBy("model_name")
        weekday_estimates = (
            daily_log_durations.select(
                "day", (col("log") - avg("log").over(model_window)).alias("excess")
            )
            .groupBy(F.weekday("day"))
            .agg(F.sum("excess") / (count("*") + _WEEKDAY_PRIOR_DAYS))
        )
        effect_by_weekday = dict(weekday_estimates.collect())
        effects = tuple(effect_by_weekday.get(weekday, 0.0) for weekday in range(7))

        weight = col("weight")
        deseasonalized = col("adjusted")
        initial_level = col("rough")
        clipped_residual = greatest(
            least(deseasonalized - initial_level, lit(_OUTLIER_DISTANCE)),
            lit(-_OUTLIER_DISTANCE),
        )
        levels = materialize(
            daily_log_durations.withColumn(
                "adjusted", col("log") - _get_weekday_effect(effects, "day")
            )
            .withColumn(
                "weight",
                F.pow(
                    lit(0.5),
                    datediff(F.max("day").over(model_window), "day") / half_life_days,
                ),
            )
            .withColumn(
                "rough",
                F.sum(weight * deseasonalized).over(model_window)
                / F.sum(weight).over(model_window),
            )
            .groupBy("model_name")
            .agg(
                (
                    F.sum(weight * (initial_level + clipped_residual)) / F.sum(weight)
                ).alias("level")
            )
        )
        return cls(
            levels, effects, levels.agg(percentile_approx("level", 0.5)).first()[0]
        )

    def predict(self, planned_runs: DataFrame) -> DataFrame:
        """Add `predicted_s` based on `model_name` and `start_ts`. It is null only if there was no training data."""
        level = coalesce("level", lit(self.typical_level))
        predicted_seconds = exp(
            level + _get_weekday_effect(self.weekday_effects, "start_ts")
        )
        return lookup_join(planned_runs, self.levels, "model_name").select(
            *planned_runs.columns, predicted_seconds.alias("predicted_s")
        )


def backtest_runtimes(runs: DataFrame, split_date: date) -> DataFrame:
    """Train on runs that started before `split_date` and return actual and predicted durations for later runs."""
    is_holdout = col("start_ts") >= timestamp_ntz_literal(split_date)
    return (
        RuntimeModel.fit(runs.filter(~is_holdout))
        .predict(runs.filter(is_holdout & has_positive_duration()))
        .select(
            "run_id",
            "model_name",
            col("duration_seconds").alias("actual_s"),
            "predicted_s",
        )
        .dropna(subset="predicted_s")
    )


def _get_weekday_effect(effects: tuple[float, ...], time_column: str) -> Column:
    return get(lit(list(effects)), F.weekday(time_column))
