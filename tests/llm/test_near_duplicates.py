"""Tests for the prefix-tree similarity join and near-duplicate grouping."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from evenkeel.llm import bucket_join, prefix_tree, queries
from evenkeel.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    apply_random_edits,
    generate_random_text,
    stored_rows,
)
from tests.support import assert_same_rows


def reference_duplicate_groups(rows, shingle_size, threshold_pct):
    """Return each row's ID, shingle count, component ID and link count using all-pairs Jaccard similarity."""
    words_by_doc = [re.findall(r"[^ \t-\r]+", ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in words_by_doc
    ]
    groups = [{index} for index in range(len(rows))]
    link_counts = [0] * len(rows)
    for (left, left_set), (right, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left_set) + len(right_set) - overlap
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            merged = groups[left] | groups[right]
            for member in merged:
                groups[member] = merged
    component_ids = (
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    )
    return list(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            component_ids,
            link_counts,
        )
    )


def assert_groups_match_reference(spark, rows, shingle_size, threshold_pct, **options):
    expected = reference_duplicate_groups(rows, shingle_size, threshold_pct)
    link_counts_df = near_duplicate_groups(
        documents(spark, rows),
        shingle_size,
        threshold_pct / 100,
        count_links=True,
        **options,
    )
    assert_same_rows(link_counts_df.drop("key", "leads"), expected)
    groups_df = near_duplicate_groups(
        documents(spark, rows), shingle_size, threshold_pct / 100, **options
    )
    assert_same_rows(groups_df.drop("key", "leads"), [row[:3] for row in expected])


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(17, 20), Fraction(1)])
@pytest.mark.parametrize("cells", [50, 1 << 20])
def test_prefix_tree_pairs_match_brute_force(monkeypatch, threshold, cells):
    monkeypatch.setattr(prefix_tree, "_MEMBERSHIP_CELLS", cells)
    rng = random.Random(0)
    sets = [set(rng.sample(range(10), rng.randint(1, 10))) for _ in range(120)]
    for elements in sets[::2]:
        elements.add(rng.randrange(-99, 99))
    build_ids = np.arange(80)
    probe_ids = np.arange(40, 120)
    adjacency = prefix_tree.find_similar_sets(
        [np.array(sorted(values)) for values in sets], build_ids, probe_ids, threshold
    )
    candidates = [(a, b) for a in build_ids for b in probe_ids if a != b]
    expected = {
        (a, b)
        for a, b in candidates
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }
    assert set(zip(*np.nonzero(adjacency))) == expected | {(b, a) for a, b in expected}


def test_handles_transitive_matches_threshold_ties_short_texts_and_edge_cases(spark):
    rng = random.Random(1)
    chain = [generate_random_text(rng, 150)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], rng.randint(1, 4)))
    words = generate_random_text(rng, 23).split()
    long_text = generate_random_text(rng, 100_000)
    texts = [
        *chain,
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[4:]),
        long_text,
        apply_random_edits(rng, long_text, 500),
    ]
    texts += ["a b", "A\tB", "a b c", "É", "é", "a row without an id"]
    rng.shuffle(texts)
    assert_groups_match_reference(spark, [*enumerate(texts), *EDGE_CASE_ROWS], 4, 85)


def test_groups_match_reference_with_small_vocabulary(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(30))) for _ in range(200)]
    assert_groups_match_reference(spark, list(enumerate(texts)), 2, 80, block_sets=20)


@pytest.mark.usefixtures("large_data_plans")
def test_splitting_skewed_buckets_preserves_groups(spark):
    rng = random.Random(3)
    original = generate_random_text(rng, 120)
    common_passage = generate_random_text(rng, 80)
    texts = [
        apply_random_edits(rng, original, rng.randint(1, 3)) for _ in range(80)
    ] + [original] * 100
    texts += [
        f"{common_passage} {generate_random_text(rng, rng.randint(1, 40))}"
        for _ in range(100)
    ]
    assert_groups_match_reference(spark, list(enumerate(texts)), 5, 80, block_sets=16)


def test_join_cost_is_linear_in_near_duplicate_group_size(spark, monkeypatch):
    rng = random.Random(5)
    original = generate_random_text(rng, 200)
    rows = [(doc_id, f"{original} tail{doc_id}") for doc_id in range(2000)]
    tile_row_count = spark.sparkContext.accumulator(0)
    join_tile = bucket_join._join_tile

    def count_and_join_tile(tile, *args):
        assert len(tile) < 100
        tile_row_count.add(len(tile))
        return join_tile(tile, *args)

    monkeypatch.setattr(bucket_join, "_join_tile", count_and_join_tile)
    groups_df = near_duplicate_groups(documents(spark, rows), block_sets=20)
    assert_same_rows(groups_df.groupBy("component_id").count(), [(0, 2000)])
    assert 2000 < tile_row_count.value < 4 * 2000


def test_keeps_one_row_per_group(spark):
    rng = random.Random(4)
    text = generate_random_text(rng, 300)
    rows = [
        (5, text),
        (2, apply_random_edits(rng, text, 1)),
        (None, text),
        (8, text),
        *EDGE_CASE_ROWS,
        (9001, ""),
    ]
    expected = [rows[1], *dict.fromkeys(EDGE_CASE_ROWS), (9001, "")]
    assert_same_rows(drop_near_duplicates(documents(spark, rows)), expected)


def test_near_duplicates_query_matches_reference(spark, data_dir):
    expected = reference_duplicate_groups(
        stored_rows(data_dir, "documents", "doc_id", "text"), 4, 85
    )
    assert_same_rows(queries.near_duplicates(spark, data_dir), expected)
