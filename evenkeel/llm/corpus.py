"""Helpers for building document keys, joining results back to documents and sampling labelled data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from evenkeel.plans.materialize import materialize
from evenkeel.plans.sizing import fits_broadcast

DOC_KEY = "key"

_MAX_DOC_ID = 2**63 - 1
_SAMPLE_BUCKETS = 2**40


def document_key() -> Column:
    """Build a key that identifies a document even if its id is null or duplicated. Keys sort by id, nulls last.

    Rows share a key only if both id and text match, so a result for one of them applies to all.
    """
    return F.struct(
        coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID)).alias("id"),
        xxhash64("doc_id", "text").alias("check"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, replacing any existing column of the same name."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_findings(
    docs: DataFrame, findings: DataFrame, how: str = "left", bulky: bool = False
) -> DataFrame:
    """Join `findings`, a materialized table with one row per document `key`, to the documents.

    If the measured size of `findings` is small enough, it is broadcast to avoid shuffling the texts. Otherwise, or
    if `bulky` marks it as large, a shuffle hash join shuffles the texts once, evenly and without a sort.
    """
    join_key = unique_column_name(docs, "_key")
    findings = findings.withColumnRenamed(DOC_KEY, join_key)
    keyed_docs = docs.withColumn(join_key, document_key()).drop(
        *(name for name in findings.columns if name != join_key)
    )
    strategy = "broadcast" if not bulky and fits_broadcast(findings) else "shuffle_hash"
    return keyed_docs.join(findings.hint(strategy), join_key, how).drop(join_key)


def hash_sample_filter(fraction: float, *columns: Column | str) -> Column:
    """Return a deterministic predicate that selects about `fraction` of the values of `columns`."""
    return pmod(xxhash64(*columns), lit(_SAMPLE_BUCKETS)) < fraction * _SAMPLE_BUCKETS


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample distinct `text` values with a boolean `label`, up to roughly `max_rows` rows and `max_bytes` of text.

    Null labels and labels without a matching document are ignored. Conflicting labels for a document or its
    duplicates are resolved by majority vote, with ties resolving to true.
    """
    labels = labels.select("doc_id", col(label_col).cast("int").alias("label")).dropna()
    sampled_labels = (
        labels.filter(hash_sample_filter(max_rows / max(labels.count(), 1), "doc_id"))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    sample = materialize(
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg((avg("label") >= 0.5).alias("label"))
    )
    total_bytes = sample.agg(F.sum(octet_length("text"))).first()[0] or 1
    return sample.filter(hash_sample_filter(max_bytes / total_bytes, "text"))
