"""Materialization of intermediate results so that they survive executor loss.

Results are written as Parquet tables to the shared directory configured in `spark.checkpoint.dir`.
Unlike an RDD checkpoint, a table is computed once, supports column pruning and has a known size,
so downstream joins are planned with actual size statistics.
"""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, from_json, lit, struct, to_json

from evenkeel.plans.settings import get_broadcast_bytes, is_local
from evenkeel.plans.sizing import estimate_row_bytes
from evenkeel.sources import storage

CHECKPOINT_DIR = "spark.checkpoint.dir"

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Directories created by `materialize` within this thread's innermost `scratch_scope`.
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="evenkeel-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return storage.join(checkpoint_dir, f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the data materialized inside the block on exit, to bound the storage use of long-running jobs.

    Yields a variant of `materialize` for results that must outlive the block.
    """
    paths: list[str] = []
    parent_paths = _scoped_folders.get()
    token = _scoped_folders.set(paths)
    try:
        yield lambda df: _checkpoint_to_parquet(df, parent_paths)
    finally:
        _scoped_folders.reset(token)
        for path in paths:
            filesystem, hadoop_path = storage.resolve_hadoop_path(spark, path)
            filesystem.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute `df` and return it with its lineage truncated.

    The data is kept until the enclosing `scratch_scope` exits or, without one, until the application ends.
    """
    return _checkpoint_to_parquet(df, _scoped_folders.get())


def _checkpoint_to_parquet(df: DataFrame, cleanup_paths: list[str] | None) -> DataFrame:
    spark = df.sparkSession
    path = new_scratch_path(spark, "intermediate")
    df.write.mode("errorifexists").parquet(path)
    if cleanup_paths is None:
        filesystem, hadoop_path = storage.resolve_hadoop_path(spark, path)
        filesystem.deleteOnExit(hadoop_path)
    else:
        cleanup_paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_count(
    df: DataFrame, condition: Column | bool = True
) -> tuple[DataFrame, int]:
    """Materialize `df` and count the rows matching `condition` in the same job."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, count_if(lit(condition)).alias("rows"))
    )
    return materialized_df, observation.get["rows"]


def materialize_and_measure(
    df: DataFrame, condition: Column | bool = True
) -> tuple[DataFrame, int, bool]:
    """Like `materialize_and_count`, but also check in the same job whether `df` is small enough to broadcast."""
    observation = Observation()
    metrics = count_if(lit(condition)).alias("rows"), F.sum(
        estimate_row_bytes(df)
    ).alias("bytes")
    materialized_df = materialize(df.observe(observation, *metrics))
    return (
        materialized_df,
        observation.get["rows"],
        (observation.get["bytes"] or 0) <= get_broadcast_bytes(df.sparkSession),
    )


class LiteralRow(NamedTuple):
    """A collected row, as both a literal struct column for use in query plans and plain JSON values."""

    column: Column
    values: dict[str, Any]


def collect_as_literal(summary: DataFrame) -> LiteralRow:
    """Eagerly collect a one-row `summary` of bounded size, so that every use and retry sees the same values.

    Unlike a scalar subquery, the result may be used inside higher-order functions.
    """
    (row_json,) = summary.select(
        to_json(struct(*summary.columns), _LOSSLESS_JSON_OPTIONS)
    ).first()
    return LiteralRow(
        from_json(lit(row_json), summary.schema, _LOSSLESS_JSON_OPTIONS),
        json.loads(row_json),
    )
