"""Tests for detecting and removing benchmark contamination in documents."""

import random
import re

import pytest

from evenkeel.llm import batches
from evenkeel.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    spans_to_tuples,
    generate_random_text,
    runs,
)
from tests.support import assert_same_rows, frame, collect_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_contamination_hits(text, items, window):
    words = tokenize_words(text)
    hit_mask = [False] * len(words)
    matched_ids = set()
    for item_id, item in items:
        ngram_size = min(window, len(item := tokenize_words(item)))
        ngrams = [
            item[start : start + ngram_size]
            for start in range(len(item) - ngram_size + 1)
        ]
        for start in range(len(words) if ngram_size else 0):
            if words[start : start + ngram_size] in ngrams:
                hit_mask[start : start + ngram_size] = [True] * ngram_size
                matched_ids.add(item_id)
    return len(words), sum(hit_mask), sorted(matched_ids - {None}), runs(hit_mask)


# A hash base of 1 forces collisions between all permutations of the same words.
@pytest.mark.parametrize(
    ("shard_bytes", "base"),
    [(10**6, batches.HASH_BASE), (300, batches.HASH_BASE), (10**6, 1)],
)
def test_hits_match_brute_force_search(spark, monkeypatch, shard_bytes, base):
    monkeypatch.setattr(batches, "HASH_BASE", base)
    rng = random.Random(0)

    def generate_text(length):
        return "".join(
            rng.choice("abcAéÉ7") + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(length)
        )

    items = [*enumerate(generate_text(length) for length in (2, 3, 4, 5, 9, 9))]
    items += [
        (1, generate_text(6)),
        (None, generate_text(5)),
        (7, None),
        (8, "?"),
        (20, items[4][1]),
        (21, "same row"),
    ]
    rows = [
        *enumerate(generate_text(rng.randrange(60)) for _ in range(150)),
        *EDGE_CASE_ROWS,
    ]
    hits_df = find_contamination(
        documents(spark, rows), frame(spark, items, BENCHMARK_SCHEMA), 4, shard_bytes
    )
    hits_df = hits_df.select("doc_id", "n_words", "n_hit", "items", "word_spans")
    actual = [(*row, spans_to_tuples(spans)) for *row, spans in collect_rows(hits_df)]
    assert_same_rows(
        actual,
        [
            (doc_id, *reference_contamination_hits(text, items, 4))
            for doc_id, text in rows
        ],
    )


def test_removes_contaminated_spans_or_documents(spark):
    benchmark_df = frame(
        spark, [("q1", "What is the capital of Peru?")], "item_id string, text string"
    )
    long_text = generate_random_text(random.Random(1), 400_000)
    rows = [
        (0, "Café: what IS the capital-of Peru? Lima."),
        (1, "what is the"),
        (2, "capital of peru"),
        (3, None),
    ]
    docs_df = (
        documents(spark, [*rows, (4, f"{long_text} what is the capital of Peru")])
        .coalesce(1)
        .orderBy("doc_id")
    )
    expected = [(0, "Café: ? Lima."), rows[1], rows[2], (3, ""), (4, f"{long_text} ")]
    assert_same_rows(
        cut_contamination(docs_df, benchmark_df).select("doc_id", "text"), expected
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df).select("doc_id", "text"), rows[1:]
    )


def test_empty_benchmark_keeps_all_documents(spark):
    clean_df = drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), frame(spark, [], BENCHMARK_SCHEMA)
    )
    assert_same_rows(clean_df.select("doc_id", "text"), EDGE_CASE_ROWS)
