"""Entry points for running lineage queries on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.lineage import availability, datasets, ordering
from evenkeel.lineage.dependencies import ModelGraph
from evenkeel.sources.data_folder import load


def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges from input to output datasets, with the model that links each pair."""
    return datasets.dataset_edges(load(spark, data_dir, "model_lineage"))


def lineage_vs_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each model's declared inputs and outputs with its observed reads and writes."""
    registry = load(spark, data_dir, "models_registry")
    return datasets.reconcile_declared_paths(
        load(spark, data_dir, "model_lineage"), registry
    )


def read_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each read with the model and version that wrote the data, and the data's age at read time."""
    return datasets.trace_read_provenance(load(spark, data_dir, "model_lineage"))


def stale_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outputs that need a rerun because an input was updated after they were built."""
    return datasets.find_stale_outputs(load(spark, data_dir, "model_lineage"))


def load_to_availability_slo(
    spark: SparkSession, data_dir: str, minutes: float = 60.0, target_pct: float = 99.0
) -> DataFrame:
    """Check, per model and input, whether at least `target_pct` percent of loads reach its output within `minutes`."""
    return availability.load_delivery_slo(
        load(spark, data_dir, "model_lineage"), minutes, target_pct
    )


def downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all datasets directly or transitively downstream of each dataset."""
    return datasets.affected_datasets(load(spark, data_dir, "model_lineage"))


def rebuild_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all models into topologically ordered waves for a full reprocess."""
    return ordering.compute_rebuild_waves(_load_model_graph(spark, data_dir))


def critical_path_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's earliest finish time from the p95 runtimes along its critical path."""
    return ordering.estimate_p95_finish_times(
        _load_model_graph(spark, data_dir), load(spark, data_dir, "job_runs")
    )


def independent_model_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of models that can be tuned or migrated without affecting any other group."""
    return ordering.find_model_components(_load_model_graph(spark, data_dir))


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find models with circular dependencies, which have no safe reprocessing order."""
    return ordering.find_cycles(_load_model_graph(spark, data_dir))


def _load_model_graph(spark: SparkSession, data_dir: str) -> ModelGraph:
    return ModelGraph(load(spark, data_dir, "model_lineage"))
