"""Tests for line-level deduplication across documents."""

import random
from collections import Counter

import pytest

from evenkeel.llm.line_dedup import drop_common_lines
from tests.llm.support import EDGE_CASE_ROWS, ascii_lower, documents
from tests.support import assert_same_rows


def reference_line_dedup(rows, min_documents):
    lines_by_doc = [(text or "").split("\n") for _, text in rows]
    keys_by_doc = [
        [ascii_lower(line.strip(" \t\n\x0b\x0c\r")) for line in lines]
        for lines in lines_by_doc
    ]
    doc_frequency = Counter(
        key for line_keys in keys_by_doc for key in set(line_keys) if key
    )
    for (doc_id, _), lines, line_keys in zip(rows, lines_by_doc, keys_by_doc):
        drop_mask = [doc_frequency[key] >= min_documents for key in line_keys]
        cleaned_text = "\n".join(
            line for line, is_dropped in zip(lines, drop_mask) if not is_dropped
        )
        yield doc_id, cleaned_text, len(lines), [
            i for i, is_dropped in enumerate(drop_mask) if is_dropped
        ]


@pytest.mark.parametrize("plans", ["spark", "large_data_plans"])
def test_line_dedup_matches_reference(spark, request, plans):
    request.getfixturevalue(plans)
    rng = random.Random(0)

    def generate_line():
        letters = rng.choice("aAéÉİ") + rng.choice("xX") * rng.randrange(9)
        padded = rng.choice(["", " ", "\xa0"]) + letters + rng.choice(["", "\r"])
        return rng.choice([padded, padded, "", "\t"])

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(9))) for _ in range(200)
    ]
    texts.append("\n".join(f"ax\nline {i}" for i in range(50_000)))
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (None, "ax"), *[(1, "AX\nstays")] * 2]
    actual_df = drop_common_lines(documents(spark, rows)).select(
        "doc_id", "text", "n_lines", "dropped_lines"
    )
    assert_same_rows(actual_df, reference_line_dedup(rows, 10))


def test_drops_lines_in_ten_documents_counting_each_document_once(spark):
    rows = [(doc_id, "ten\nnine\nnine\n") for doc_id in range(9)] + [(9, " TEN")]
    expected = [(doc_id, "nine\nnine\n") for doc_id in range(9)] + [(9, "")]
    assert_same_rows(
        drop_common_lines(documents(spark, rows)).select("doc_id", "text"), expected
    )
