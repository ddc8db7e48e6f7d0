"""Filters low-quality documents with interpretable rules learned from the statistics of labelled examples."""

from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, xxhash64

from evenkeel.llm.batches import WHITE_SPACE, TokenizedBatch, to_struct_array, text_udf
from evenkeel.llm.corpus import labelled_sample, with_struct_fields
from evenkeel.llm.decision_list import DecisionList

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_CONTINUATION_BYTES = range(0x80, 0xC0)
# Byte values counted by each character statistic. A UTF-8 code point has exactly one non-continuation byte.
_COUNTED_BYTES = {
    "word_chars": bytes(set(range(256)) - {*WHITE_SPACE, *_CONTINUATION_BYTES}),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": ascii_uppercase.encode(),
    "n_digits": digits.encode(),
    "n_punctuation": punctuation.encode(),
}
_STATISTICS = ("n_words", *_COUNTED_BYTES, "n_lines", "n_dup_lines", "n_repeat_words")


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add statistics for the full `text`, splitting words on ASCII whitespace. All counts are 0 for null text.

    The columns are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_capitals`, `n_digits`,
    `n_punctuation`, `n_lines` (non-blank lines), `n_dup_lines` (duplicates of an earlier line) and
    `n_repeat_words` (words covered by a trigram repeated within the text). `base_failed` flags texts rejected
    regardless of the learned rules: those with fewer than `MIN_WORDS` words, or with more than
    `MAX_REPEATED_PERCENT` of their words repeated.
    """
    return_type = f"struct<{','.join(f'{name}:bigint' for name in _STATISTICS)}>"
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    return with_struct_fields(
        docs, text_udf(docs.sparkSession, _compute_statistics, return_type)("text")
    ).withColumn("base_failed", base_failed)


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 256 * 1024 * 1024,
) -> DecisionList:
    """Learn rules that reject documents whose `quality` in `labels` is 0, ignoring `base_failed` documents.

    Rules are fitted on a labelled sample capped at roughly `max_rows` texts and `max_bytes`. Only the statistics
    are collected to the driver. The rule list is empty if there are too few labels.
    """
    features = _features()
    examples = (
        with_statistics(labelled_sample(docs, labels, "quality", max_rows, max_bytes))
        .filter(~col("base_failed"))
        .select(
            xxhash64("text").alias("draw"),
            "label",
            *(expr.alias(name) for name, expr in features.items()),
        )
        .toArrow()
        .sort_by("draw")
    )
    is_rejected = ~examples["label"].to_numpy().astype(bool)
    return DecisionList.fit(
        {name: examples[name].to_numpy() for name in features}, is_rejected
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the `with_statistics` columns, a description of the first matching rejection `rule`, and a `kept` flag.

    A document is kept unless a rule rejects it or it is `base_failed`, which includes null and empty texts. Each
    row is evaluated independently on its full text, without a shuffle.
    Empty input returns an empty result, and existing columns with the output names are overwritten.
    """
    evaluated_docs = with_statistics(docs).withColumn(
        "rule", rules.first_match(_features())
    )
    return evaluated_docs.withColumn("kept", ~col("base_failed") & col("rule").isNull())


def _features() -> dict[str, Column]:
    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "words": col("n_words").cast("double"),
        "word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
    }


def _compute_statistics(texts: pa.Array) -> pa.Array:
    batch = TokenizedBatch(texts)
    counts = np.zeros((len(_COUNTED_BYTES) + 2, len(texts)), np.int64)
    for index, (start, end) in enumerate(zip(batch.offsets, batch.offsets[1:])):
        text = batch.data[start:end]
        lines = [line for line in text.split(b"\n") if line.strip()]
        char_counts = (
            len(text) - len(text.translate(None, byte_values))
            for byte_values in _COUNTED_BYTES.values()
        )
        counts[:, index] = (*char_counts, len(lines), len(lines) - len(set(lines)))
    return to_struct_array(
        **dict(zip(_STATISTICS, [batch.counts, *counts, _count_repeated_words(batch)]))
    )


def _count_repeated_words(batch: TokenizedBatch) -> np.ndarray:
    """Count the words in each text that are covered by a trigram occurring more than once in that text."""
    starts = batch.window_starts(3)
    codes = batch.codes
    vocab_size = len(batch.vocabulary)
    bigrams = _dictionary_encode(
        (batch.owners[starts] * vocab_size + codes[starts]) * vocab_size
        + codes[starts + 1]
    )
    trigrams = _dictionary_encode(bigrams * vocab_size + codes[starts + 2])
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_covered = np.zeros(len(codes), bool)
    for offset in range(3):
        is_covered[repeated_starts + offset] = True
    return np.bincount(batch.owners[is_covered], minlength=len(batch.counts))


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
