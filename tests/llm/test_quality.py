"""Tests for text statistics and the quality rules learned from them."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import col, lit, md5

from evenkeel.llm.corpus import labelled_sample
from evenkeel.llm.decision_list import DecisionList, Rule, Threshold
from evenkeel.llm.quality import (
    apply_quality_rules,
    learn_quality_rules,
    with_statistics,
)
from evenkeel.llm.tables import load
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_random_text,
    stored_rows,
)
from tests.support import assert_same_rows, frame, collect_rows


def reference_quality_statistics(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * num_repeated_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_statistics_match_reference(spark, data_dir):
    synthetic_texts = [
        "a a a a",
        "x y z\nx y z\n \n \nx y z ",
        "a b",
        "c a b",
        "c",
        "<#> & |",
        generate_random_text(random.Random(0), 500_000),
    ]
    rows = [
        *stored_rows(data_dir, "documents", "doc_id", "text"),
        *enumerate(synthetic_texts, 5000),
        *EDGE_CASE_ROWS,
    ]
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    stats_df = with_statistics(documents(spark, rows)).select("doc_id", *stat_columns)
    assert_same_rows(
        stats_df,
        [(doc_id, *reference_quality_statistics(text)) for doc_id, text in rows],
    )


def test_rejects_text_under_fifty_words_or_over_half_repeated(spark):
    distinct_words = [f"w{i}" for i in range(50)]
    texts = [
        distinct_words[:49],
        distinct_words,
        ["a"] * 25 + distinct_words[:25],
        ["a"] * 26 + distinct_words[:25],
    ]
    classified_df = apply_quality_rules(
        documents(spark, enumerate(map(" ".join, texts))), DecisionList()
    )
    assert_same_rows(
        classified_df.select("doc_id", "kept"),
        [(0, False), (1, True), (2, True), (3, False)],
    )


def test_sequential_covering_finds_conjunctions_despite_label_noise():
    rng = np.random.default_rng(1)

    def generate_dataset():
        features = dict(zip("abcd", rng.random((4, 4000))))
        return features, (features["a"] > 0.8) | (
            (features["b"] < 0.3) & (features["c"] > 0.6)
        )

    features, true_labels = generate_dataset()
    rules = DecisionList.fit(features, true_labels ^ (rng.random(4000) < 0.05)).rules
    features, true_labels = generate_dataset()
    assert (
        np.any([rule.covers(features) for rule in rules], axis=0) == true_labels
    ).mean() > 0.99
    assert len(rules) <= 4


def test_learns_no_rules_from_random_labels():
    rng = np.random.default_rng(2)
    assert (
        DecisionList.fit(
            dict(zip("abc", rng.random((3, 5000)))), rng.random(5000) < 0.05
        )
        == DecisionList()
    )


def test_reports_first_matching_rule(spark):
    high_x = Threshold("x", True, 5)
    low_y = Threshold("y", False, 1)
    rules = DecisionList((Rule((high_x, low_y)), Rule((high_x,))))
    df = frame(spark, [(6, 1), (6, 2), (5, 1)], "x int, y int")
    matches_df = df.select("x", "y", rules.first_match({"x": col("x"), "y": col("y")}))
    assert_same_rows(
        matches_df, [(6, 1, "x > 5 and y <= 1"), (6, 2, "x > 5"), (5, 1, None)]
    )


def test_learned_rules_agree_with_held_out_labels(spark, data_dir):
    docs_df = load(spark, data_dir, "documents")
    labels_df = load(spark, data_dir, "labels")
    rules = learn_quality_rules(docs_df, labels_df.filter("doc_id % 3 > 0"))
    holdout_df = (
        apply_quality_rules(docs_df, rules)
        .filter("NOT base_failed")
        .join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    )
    confusion_matrix = Counter(collect_rows(holdout_df.select("quality", "kept")))
    assert confusion_matrix[1, True] > 30 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]


def test_labelled_sample_uses_majority_vote_and_limits_size(spark):
    docs_df = documents(
        spark, [(1, "one"), (2, "two"), (3, None), (4, "four"), (None, "none")]
    )
    label_rows = [
        (1, 0),
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, 0),
        (4, None),
        (None, 1),
        (5, 1),
    ]
    sample_df = labelled_sample(
        docs_df,
        frame(spark, label_rows, "doc_id bigint, quality int"),
        "quality",
        100,
        1000,
    )
    assert_same_rows(sample_df, [("one", False), ("two", True), ("", False)])

    large_df = spark.range(2000).select(
        col("id").alias("doc_id"), md5(col("id").cast("string")).alias("text")
    )
    labels_df = large_df.withColumn("quality", lit(1))
    assert (
        150 < labelled_sample(large_df, labels_df, "quality", 200, 10**6).count() < 250
    )
    assert (
        70 < labelled_sample(large_df, labels_df, "quality", 2000, 3200).count() < 130
    )
