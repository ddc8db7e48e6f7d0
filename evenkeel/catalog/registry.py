"""Clean and deduplicate the manually maintained registry, where a model may have conflicting rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    sort_array,
    upper,
    when,
)

from evenkeel.functions.text import list_entries, non_blank
from evenkeel.sources.schemas import REGISTRY_SCHEMA, conform_to_schema


def model_tiers(registry: DataFrame) -> DataFrame:
    """Return one row per registered model with its minimum non-blank `owner` and `tier`."""
    return (
        _filter_named_models(registry)
        .groupBy("model_name")
        .agg(*_min_value_aggs("owner", "tier"))
    )


def declared_paths(registry: DataFrame) -> DataFrame:
    """Return distinct `model_name`, `action` and `path` rows, mapping inputs to `read` and outputs to `write`."""
    path_lists = _filter_named_models(registry).select(
        "model_name", col("inputs").alias("read"), col("outputs").alias("write")
    )
    return (
        path_lists.unpivot("model_name", ["read", "write"], "action", "paths")
        .select("model_name", "action", explode(list_entries("paths")).alias("path"))
        .distinct()
    )


def consolidate_registry(registry: DataFrame) -> DataFrame:
    """Deduplicate to one row per model, merging paths and flagging conflicts in owner, schedule or tier."""
    registry = conform_to_schema(registry, REGISTRY_SCHEMA, "registry")
    conflict_flags = [
        F.min(_normalize_column(name)) < F.max(_normalize_column(name))
        for name in ("owner", "schedule", "tier")
    ]
    model_metadata = (
        _filter_named_models(registry)
        .groupBy("model_name")
        .agg(
            *_min_value_aggs("owner", "description", "schedule", "tier"),
            count("*").alias("registry_rows"),
            greatest(*conflict_flags, lit(False)).alias("conflicting"),
        )
    )

    def concat_paths(action: str) -> Column:
        return array_join(
            sort_array(collect_list(when(col("action") == action, col("path")))), ";"
        )

    # Paths are deduplicated before collect_list, so the collected array never exceeds the final path list.
    path_lists = (
        declared_paths(registry)
        .groupBy("model_name")
        .agg(
            concat_paths("read").alias("inputs"), concat_paths("write").alias("outputs")
        )
    )
    return (
        model_metadata.join(path_lists, "model_name", "left")
        .fillna("", ["inputs", "outputs"])
        .select(*REGISTRY_SCHEMA.names, "registry_rows", "conflicting")
    )


def _filter_named_models(registry: DataFrame) -> DataFrame:
    return registry.filter(col("model_name").isNotNull())


def _normalize_column(name: str) -> Column:
    return upper(non_blank(name)) if name == "tier" else non_blank(name)


def _min_value_aggs(*column_names: str) -> list[Column]:
    return [F.min(_normalize_column(name)).alias(name) for name in column_names]
