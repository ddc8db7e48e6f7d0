"""Predict a run's failure probability as of its start time.

Failures cluster in time and some models fail more often than others, so the logistic regression uses
whether the model is currently failing, the time since its last failure, and its historical failure rate.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    ln,
    log1p,
    posexplode,
    when,
)

from evenkeel.functions.runs import failed, succeeded
from evenkeel.functions.times import timestamp_ntz_literal, minutes_between
from evenkeel.operators.frequencies import count_rows_per_key
from evenkeel.operators.ordered import OrderedGroups, running_count, running_max
from evenkeel.plans.materialize import materialize

# Pseudo-count of runs used to smooth each model's failure rate toward the platform-wide rate.
_PRIOR_RUNS = 20


def with_run_history(runs: DataFrame) -> DataFrame:
    """Return each successful or failed run with its model's point-in-time run history.

    Each run is exploded into a start event and an end event. A start event only sees runs that ended
    strictly before it, which prevents data leakage from the run itself or from later runs.
    """
    completed_runs = runs.filter(succeeded() | failed()).select(
        "run_id",
        "model_name",
        "start_ts",
        greatest("start_ts", "end_ts").alias("over_ts"),
        failed().alias("failed"),
    )
    events = completed_runs.select(
        "*", posexplode(array("start_ts", "over_ts")).alias("phase", "moment")
    )
    is_end_event = col("phase") == 1
    return (
        OrderedGroups(events, ["model_name"], ["moment", "phase", "run_id"])
        .scan(
            past_runs=running_count(is_end_event),
            past_failures=running_count(is_end_event & col("failed")),
            last_failure_ts=running_max(
                when(is_end_event & col("failed"), col("moment"))
            ),
            last_success_ts=running_max(
                when(is_end_event & ~col("failed"), col("moment"))
            ),
        )
        .filter(~is_end_event)
        .drop("phase", "moment")
    )


@dataclass(frozen=True)
class FailureModel:
    """The platform-wide failure rate and fitted logistic regression coefficients."""

    failure_share: float
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, training_runs: DataFrame) -> "FailureModel | None":
        """Fit on the output of `with_run_history`. Return None if the input is empty."""
        run_count, failure_count = training_runs.agg(
            count("*"), count_if("failed")
        ).first()
        if not run_count:
            return None
        base_rate = (failure_count + 0.5) / (run_count + 1)
        if failure_count in (0, run_count):
            return cls(base_rate, math.log(base_rate / (1 - base_rate)), {})
        features = _build_features(base_rate)
        # Round features and group matching runs into weighted examples to keep the training set small as history grows.
        rounded_features = [
            F.round(value, 1).alias(name) for name, value in features.items()
        ]
        examples = materialize(
            count_rows_per_key(
                training_runs,
                col("failed").cast("double").alias("label"),
                *rounded_features
            )
        )
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(examples)
        # Regularization acts as a fixed prior: it stabilizes small samples and becomes negligible for large ones.
        lr_model = LogisticRegression(
            weightCol="row_count", regParam=1 / run_count, tol=1e-4, maxIter=50
        ).fit(vectors)
        return cls(
            base_rate,
            lr_model.intercept,
            dict(zip(features, map(float, lr_model.coefficients))),
        )

    def risk(self) -> Column:
        """Return the failure probability expression for rows from `with_run_history`."""
        features = _build_features(self.failure_share)
        log_odds = sum(
            (features[name] * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))


def backtest_risk(runs: DataFrame, split_date: date) -> DataFrame:
    """Train on runs that ended before `split_date` and score runs that started on or after it."""
    runs_with_history = materialize(with_run_history(runs))
    model = FailureModel.fit(
        runs_with_history.filter(col("over_ts") < timestamp_ntz_literal(split_date))
    )
    risk = model.risk() if model else lit(None).cast("double")
    holdout_runs = runs_with_history.filter(
        col("start_ts") >= timestamp_ntz_literal(split_date)
    )
    return holdout_runs.select(
        "run_id", "model_name", "failed", risk.alias("risk")
    ).dropna(subset="risk")


def _build_features(base_rate: float) -> dict[str, Column]:
    last_failure = col("last_failure_ts")
    last_success = col("last_success_ts")
    is_failing = last_failure.isNotNull() & (
        last_success.isNull() | (last_failure >= last_success)
    )
    smoothed_rate = (col("past_failures") + _PRIOR_RUNS * base_rate) / (
        col("past_runs") + _PRIOR_RUNS
    )
    log_relative_risk = ln(smoothed_rate / base_rate)
    log_minutes_since_failure = log1p(minutes_between(last_failure, col("start_ts")))
    return {
        "broken": is_failing.cast("double"),
        "broken_since": when(is_failing, log_minutes_since_failure).otherwise(0.0),
        "fragility_while_broken": when(is_failing, log_relative_risk).otherwise(0.0),
        "fragility_while_healthy": when(is_failing, 0.0).otherwise(log_relative_risk),
    }
