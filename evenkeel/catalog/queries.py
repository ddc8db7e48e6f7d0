"""Model catalog jobs and queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.catalog import models
from evenkeel.catalog.registry import consolidate_registry
from evenkeel.lake import Lake
from evenkeel.sources.data_folder import load
from evenkeel.sources.sinks import export_csv, overwrite_and_read


def model_registry_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the registry as a table and as CSV, with one row per model and conflicting entries flagged."""
    lake = lake or Lake.scratch(spark)
    registry = overwrite_and_read(
        consolidate_registry(load(spark, data_dir, "models_registry")),
        lake.path("ops/models_registry"),
    )
    export_csv(registry, lake.path("ops/models_registry_csv"))
    return registry


def model_catalog(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the model catalog and return each model's owner, tier, runtime, cost and failure rate."""
    lake = lake or Lake.scratch(spark)
    catalog = models.build_catalog(
        load(spark, data_dir, "models_registry"), load(spark, data_dir, "job_runs")
    )
    return overwrite_and_read(catalog, lake.path("ops/model_catalog")).drop(
        "inputs", "outputs"
    )


def orphan_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find models that are unregistered, have no owner, have never run or run without recording lineage."""
    tables = [
        load(spark, data_dir, name)
        for name in ("models_registry", "job_runs", "model_lineage")
    ]
    return models.find_orphans(*tables)


def pareto_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tier 1 and 2 models by cluster time, flagging the top models that account for 80% of it."""
    return models.rank_by_cluster_time(
        load(spark, data_dir, "models_registry"), load(spark, data_dir, "job_runs")
    )
