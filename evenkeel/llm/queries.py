"""Queries that run each operator on a data directory and return a compact per-row summary.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text) and `pages` (page_id, url, html). Long results are hashed so that runs are easy to compare.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from evenkeel.llm import html_extraction, pii, quality, secret_scan, toxicity
from evenkeel.llm.decontamination import find_contamination
from evenkeel.llm.line_dedup import drop_common_lines
from evenkeel.llm.near_duplicates import near_duplicate_groups
from evenkeel.llm.packing import pack_pieces
from evenkeel.llm.spans import total_length
from evenkeel.llm.substring_dedup import remove_repeats
from evenkeel.llm.tables import load
from evenkeel.llm.tokenizing import token_pieces
from evenkeel.llm.vocabularies import BYTE_RANKS, WORD_TOKENIZER, vocabulary_path


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules learned from the labels."""
    docs = load(spark, data_dir, "documents")
    evaluated = quality.apply_quality_rules(
        docs, quality.learn_quality_rules(docs, load(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    tree = html_extraction.train_block_tree(html_extraction.example_pages(spark))
    extracted = html_extraction.extract_main_text(load(spark, data_dir, "pages"), tree)
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by 400-byte substrings that are duplicated in the corpus."""
    return remove_repeats(load(spark, data_dir, "documents"), window=400).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        total_length("spans").alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into 4,096-token sequences and return the placement of each document piece."""
    pieces = token_pieces(
        load(spark, data_dir, "documents"),
        vocabulary_path(WORD_TOKENIZER, tokenizer_dir),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels for a quarter of the ids are held out for evaluation."""
    docs = load(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = toxicity.train_toxicity(
        docs, load(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model, threshold=0.3).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        _array_size("offending").alias("n_offending"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII in each document: addresses, numbers and the words that could reveal them."""
    return pii.sanitise(load(spark, data_dir, "documents")).select(
        "doc_id", *_span_summary_columns("spans", pii.PII_KIND_NAMES)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count. Linked documents share at least 85% of their word 4-grams."""
    groups = near_duplicate_groups(
        load(spark, data_dir, "documents"), width=4, threshold=0.85, count_links=True
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram shared with a benchmark item."""
    contamination = find_contamination(
        load(spark, data_dir, "documents"),
        load(spark, data_dir, "benchmark"),
        window=10,
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("items").alias("n_items"),
        sha2(
            array_join(sort_array(col("items").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def leaked_secrets(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Summarize the credentials and other random-looking strings in each document."""
    scanned = secret_scan.find_secrets(
        load(spark, data_dir, "documents"), vocabulary_path(BYTE_RANKS, tokenizer_dir)
    )
    return scanned.select(
        "doc_id", *_span_summary_columns("secrets", secret_scan.SECRET_PATTERNS)
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped from each document because they appear in ten or more documents."""
    return drop_common_lines(
        load(spark, data_dir, "documents"), min_documents=10
    ).select(
        "doc_id",
        "n_lines",
        _array_size("dropped_lines").alias("n_dropped"),
        sha2("text", 256).alias("kept_sha256"),
    )


def _array_size(values: Column | str) -> Column:
    return size(values).cast("bigint")


def _span_summary_columns(spans: str, base_kinds: Iterable[str]) -> list[Column]:
    """Build columns for the span count per base kind, a digest of those spans, and all spans as `kind:start:end`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(selected_spans: Column | str) -> Column:
        formatted = transform(
            selected_spans,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(formatted, ",")

    return [
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
