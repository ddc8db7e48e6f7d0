"""Per-model optimization recommendations based on the file statistics of its inputs and outputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    split,
    struct,
    transform,
    when,
)

from evenkeel.functions.paths import is_data_file, parent_folder
from evenkeel.layout.audits import MB, TINY_BYTES
from evenkeel.lineage.datasets import is_read, is_written, path_usage
from evenkeel.operators.joins import lookup_join
from evenkeel.plans.materialize import materialize

# Inputs below this size are broadcast join candidates.
SMALL_INPUT_BYTES = 200 * MB


def recommend_model_optimizations(lineage: DataFrame, files: DataFrame) -> DataFrame:
    """Return each model's input size and the number of datasets that each optimization applies to.

    `small_inputs` counts broadcast candidates, excluding the largest input. Fragmented datasets have multiple
    files averaging below `TINY_BYTES` and need compaction. Outputs with no `column=value` directory do not
    support partition pruning. Datasets without files are ignored.
    """
    usage = path_usage(lineage)
    dataset_stats = materialize(
        _recursive_folder_stats(files).join(usage.select("path").distinct(), "path")
    )
    size = col("bytes")
    is_input = is_read() & size.isNotNull()
    is_fragmented = (col("files") > 1) & (size < col("files") * TINY_BYTES)
    small_input_count = count_if(is_input & (size < SMALL_INPUT_BYTES))
    input_count = count_if(is_input)
    candidate_counts = {
        "small_inputs": least(small_input_count, greatest(input_count - 1, lit(0))),
        "fragmented_inputs": count_if(is_read() & is_fragmented),
        "fragmented_outputs": count_if(is_written() & is_fragmented),
        "unpartitioned_outputs": count_if(is_written() & ~col("partitioned")),
    }
    return (
        lookup_join(usage, dataset_stats, "path")
        .groupBy("model_name")
        .agg(
            input_count.alias("inputs"),
            F.sum(when(is_input, size).otherwise(0)).alias("input_bytes"),
            F.min(when(is_input, struct(-size, "path")))["path"].alias("largest_input"),
            *[count.alias(name) for name, count in candidate_counts.items()],
        )
        .withColumn("has_advice", greatest(*candidate_counts) > 0)
    )


def _recursive_folder_stats(files: DataFrame) -> DataFrame:
    """Return recursive data file totals (`files`, `bytes`) and a `partitioned` flag for each folder `path`."""
    path, folder = col("path"), col("folder")
    folder_stats = (
        files.filter(is_data_file(path) & path.contains("/"))
        .groupBy(parent_folder(path).alias("folder"))
        .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
    )
    segments = split(folder, "/")
    path_prefixes = transform(
        segments, lambda _, depth: array_join(F.slice(segments, 1, depth + 1), "/")
    )
    return (
        folder_stats.withColumn("path", explode(path_prefixes))
        .groupBy("path")
        .agg(
            F.sum("files").alias("files"),
            F.sum("bytes").alias("bytes"),
            bool_or(folder.contains("=")).alias("partitioned"),
        )
    )
