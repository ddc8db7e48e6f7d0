"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the data directory with the labels and the
benchmark. Every stage except the last preserves its input columns, whatever their names. Texts are never truncated,
nulls in other columns have no effect, each row is treated as a document, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from evenkeel.llm.decontamination import drop_contaminated
from evenkeel.llm.line_dedup import drop_common_lines
from evenkeel.llm.near_duplicates import drop_near_duplicates
from evenkeel.llm.packing import pack_pieces
from evenkeel.llm.quality import apply_quality_rules, learn_quality_rules
from evenkeel.llm.tables import load
from evenkeel.llm.tokenizing import token_pieces
from evenkeel.llm.vocabularies import WORD_TOKENIZER, vocabulary_path
from evenkeel.plans.materialize import scratch_scope
from evenkeel.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive, or fail a quality rule learned from the labels.

    Null and empty texts count as too short. Duplicate rows are kept or dropped together.
    """
    rules = learn_quality_rules(docs, load(spark, sf_dir, "labels"))
    return _unpack_extra_columns(
        apply_quality_rules(_pack_extra_columns(docs), rules).filter("kept"), docs
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and recompute `n_chars` if present.

    No documents are dropped. Null texts and texts with no remaining lines become empty strings. Duplicate rows
    count as separate documents.
    """
    deduped_df = _unpack_extra_columns(
        drop_common_lines(_pack_extra_columns(docs), min_documents=10), docs
    )
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates at 80% word 5-gram similarity, keeping the lowest document id in each cluster.

    Null ids sort last, and only one copy of a duplicate row is kept. Texts without words are not clustered and
    are all kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return _unpack_extra_columns(
        drop_contaminated(
            _pack_extra_columns(docs), load(spark, sf_dir, "benchmark"), window=10
        ),
        docs,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then pack the chunks into sequences of at most 4,096 tokens.

    Returns one row per chunk with its token `ids`, sequence id and offset. A null or empty text produces only the
    end token, and duplicate rows are each packed.
    """
    chunks = token_pieces(docs, vocabulary_path(WORD_TOKENIZER))
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids"))).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(spark) as materialize_result:
            docs = materialize_result(stage(spark, docs, sf_dir))
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting all non-text columns in a struct so operator outputs cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def _unpack_extra_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the original columns of `docs`, taking the text from `result_df`."""
    return result_df.select(
        *(
            name if name == "text" else col("others")[name].alias(name)
            for name in docs.columns
        )
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args(argv)
    run(build_session("corpus pipeline"), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
