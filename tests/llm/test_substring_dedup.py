"""Tests for hash-based suffix sorting and substring deduplication."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from evenkeel.llm import queries
from evenkeel.llm.anchors import excerpts_of
from evenkeel.llm.batches import HASH_BASE
from evenkeel.llm.substring_dedup import remove_repeats
from evenkeel.llm.suffix_sort import Suffixes
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    spans_to_tuples,
    generate_random_text,
    runs,
    stored_rows,
)
from tests.support import assert_same_rows, collect_rows


def reference_substring_dedup(rows, window):
    """Yield (doc_id, text bytes, removed spans, kept bytes) per row, using a brute-force count of all windows."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[start : start + window])
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if counts[hash(text[start : start + window])] > 1:
                duplicate_mask[start : start + window] = True
        yield doc_id, text, runs(duplicate_mask.tolist()), np.frombuffer(
            text, np.uint8
        )[~duplicate_mask].tobytes()


def assert_dedup_matches_reference(spark, rows, window, **options):
    actual = collect_rows(
        remove_repeats(documents(spark, rows), window, **options).select(
            "doc_id", "spans", "kept"
        )
    )
    expected = [
        (doc_id, spans, kept_bytes)
        for doc_id, _, spans, kept_bytes in reference_substring_dedup(rows, window)
    ]
    assert_same_rows(
        [
            (doc_id, spans_to_tuples(spans), kept_bytes)
            for doc_id, spans, kept_bytes in actual
        ],
        expected,
    )


# Base 1 reduces the hash to a sum of bytes, which forces frequent collisions.
@pytest.mark.parametrize("base", [HASH_BASE, 1])
def test_suffix_sort_handles_hash_collisions(base):
    rng = np.random.default_rng(0)
    data = rng.integers(0, 2, 500).astype(np.uint8)
    group_sizes = np.array([1, 2, 7, 90, 200])
    starts = rng.integers(0, 470, 300)
    lengths = rng.integers(0, 30, 300)
    order, lcp_lengths = Suffixes(data, starts, lengths, base).sort(group_sizes)
    groups = np.repeat(np.arange(len(group_sizes)), group_sizes)
    suffixes = [
        (group, data[start:][:length].tobytes())
        for group, start, length in zip(groups, starts, lengths)
    ]
    sorted_suffixes = [suffixes[index] for index in order]
    assert sorted_suffixes == sorted(suffixes)
    assert lcp_lengths[1:].tolist() == [
        len(os.path.commonprefix([left, right])) if left_group == right_group else -1
        for (left_group, left), (right_group, right) in zip(
            sorted_suffixes, sorted_suffixes[1:]
        )
    ]


def test_removes_only_duplicates_of_at_least_400_bytes(spark):
    rng = random.Random(1)
    at_threshold = generate_random_text(rng, 200)[:400]
    below_threshold = generate_random_text(rng, 200)[:399]
    halves = [at_threshold[:200], at_threshold[200:]]
    rows = list(
        enumerate(
            [
                f"1{at_threshold}2{below_threshold}3",
                f"4{below_threshold}5{at_threshold}",
                *halves,
            ]
        )
    )
    result_df = remove_repeats(documents(spark, rows).coalesce(1).orderBy("doc_id"))
    spans_by_doc = {
        doc_id: spans_to_tuples(spans)
        for doc_id, spans in collect_rows(result_df.select("doc_id", "spans"))
    }
    assert spans_by_doc == {0: [(1, 401)], 1: [(401, 801)], 2: [], 3: []}


def test_dedup_handles_duplicate_periodic_multibyte_and_long_texts(spark):
    rng = random.Random(2)
    text = generate_random_text(rng, 600)
    long_text = generate_random_text(rng, 60_000)
    texts = [text, text, *(apply_random_edits(rng, text, 4) for _ in range(5))]
    texts += [long_text + long_text[1000:2000] + "!", long_text[65_000:66_000]]
    texts += [
        "a" * 400,
        "b" * 401,
        "x" + "na " * 5000 + "y",
        "é" + "ñ" * 7 + text[:400] + "é",
        "ũ" + text[:400] + "è",
    ]
    duplicate_row = (77, generate_random_text(rng, 100))
    assert_dedup_matches_reference(
        spark, [*enumerate(texts), duplicate_row, duplicate_row, *EDGE_CASE_ROWS], 400
    )


@pytest.mark.parametrize("window", [1, 5, 16])
def test_dedup_matches_reference_on_binary_alphabet(spark, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(40)]
    assert_dedup_matches_reference(spark, [*enumerate(texts), *EDGE_CASE_ROWS], window)


@pytest.mark.usefixtures("large_data_plans")
def test_splitting_skewed_buckets_preserves_result(spark):
    rng = random.Random(3)
    passages = [
        generate_random_text(rng, 30)[:length] for length in (20, 38, 39, 40, 90)
    ]
    texts = [
        generate_random_text(rng, 9)
        + rng.choice(passages)
        + generate_random_text(rng, 9)
        for _ in range(200)
    ]
    assert_dedup_matches_reference(
        spark, list(enumerate(texts + texts[:1] * 20)), 40, bucket_rows=3
    )


def test_periodic_text_produces_few_excerpts():
    (excerpts,) = excerpts_of(pa.array(["ab" * 500_000]), 400).to_pylist()
    assert len(excerpts) < 100


def test_repeated_passages_query_matches_reference(spark, small_dir):
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, spans, kept_bytes in reference_substring_dedup(
            stored_rows(small_dir, "documents", "doc_id", "text"), 400
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, small_dir), expected)
