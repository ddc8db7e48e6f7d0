"""Tests for tokenizing documents and packing token chunks into sequences."""

import cProfile
import math
import pstats
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from evenkeel.llm import queries, tokenizing
from evenkeel.llm.packing import pack_pieces
from evenkeel.llm.packing_plan import best_fit_decreasing, plan_sequences
from evenkeel.llm.tokenizing import ID_TYPE, token_pieces
from evenkeel.llm.vocabularies import WORD_TOKENIZER, vocabulary_path
from evenkeel.llm.word_memory import WordCache
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_random_text,
    stored_rows,
)
from tests.support import assert_same_rows, frame, collect_rows


def reference_token_chunks(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], ID_TYPE
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, len(ids[start:][:capacity]), ids[start:][
                :capacity
            ].tobytes()


def reference_best_fit_bin_count(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        free_space.append(capacity)
        free_space[
            free_space.index(
                min(remaining for remaining in free_space if remaining >= length)
            )
        ] -= length
    return sum(remaining < capacity for remaining in free_space)


def validate_and_count_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 100)
    texts = [
        "It's 'ok 42",
        "^ 2^3 ^^",
        "ΟΔΟΣ Σ é ́x",
        "a<|endoftext|> b",
        "a\x1cb\x85c",
        "a " * 63,
        "a " * 64,
    ]
    rows = [
        *enumerate([*texts, generate_random_text(random.Random(0), 30_000)]),
        *EDGE_CASE_ROWS,
    ]
    assert_same_rows(
        token_pieces(documents(spark, rows), vocabulary_path(name), 64),
        reference_token_chunks(rows, name, 64),
    )


def load_word_tokenizer():
    return Tokenizer.from_file(vocabulary_path(WORD_TOKENIZER))


def assert_encoding_matches_tokenizer(tokenizer, *batches):
    encoder = tokenizing._CachingEncoder(tokenizer.to_str())
    for texts in batches:
        encoded = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded.to_pylist()
        ] == expected


def test_cache_misses_avoid_per_word_python_calls():
    words = sorted(set(generate_random_text(random.Random(0), 50_000).split()))
    encoder = tokenizing._CachingEncoder(load_word_tokenizer().to_str())
    with cProfile.Profile() as profile:
        encoder.encode(pa.array([" ".join(words)]))
    assert pstats.Stats(profile).total_calls < len(words)


def test_alphabetic_words_bypass_tokenizer_normalizer(monkeypatch):
    calls = []
    monkeypatch.setattr(
        tokenizing,
        "_ids",
        lambda tokenizer, text: calls.append((tokenizer.normalizer, text)),
    )
    tokenizing._build_letter_encoder(load_word_tokenizer())("Un Été")
    assert calls == [(None, "un Ã©tÃ©")]


@pytest.mark.parametrize("remembered", [0, 500, 200_000])
def test_encodes_cached_uncached_and_oversized_words(monkeypatch, remembered):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", remembered)
    rng = random.Random(0)
    # Generate synthetic garbled text.
    fragments = [
        *map(chr, range(256)),
        *"\u0301İΣẞ中😀",
        "'s",
        "<|endoftext|>",
        *" " * 90,
    ]
    texts = ["".join(rng.choices(fragments, k=5000)) for _ in range(8)] + [
        "Straße" * 50 + "!"
    ]
    assert_encoding_matches_tokenizer(
        load_word_tokenizer(), texts[:5], texts[3:], texts[3:], ["", " "]
    )


def test_word_cache_distinguishes_colliding_keys():
    cache = WordCache(10)
    cache.remember(
        pa.array([b"12345678a12345678", b"x" * 65, b"b"]),
        pa.array([b"first", b"long", b""]),
    )
    hit_indices, values = cache.recall(
        pa.array([b"12345678b12345678", b"b\0", b"b", b"x" * 65, b"12345678a12345678"])
    )
    assert (hit_indices.tolist(), values.to_pylist()) == ([2, 4], [b"", b"first"])


def test_matches_alphabetic_added_token_inside_word():
    tokenizer = load_word_tokenizer()
    tokenizer.add_tokens(["zorp"])
    assert_encoding_matches_tokenizer(tokenizer, ["Unzorped zorp, photo"])


def test_supports_multi_character_normalizer_replacements():
    tokenizer = load_word_tokenizer()
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Lowercase(), normalizers.Replace("ph", "f")]
    )
    assert_encoding_matches_tokenizer(tokenizer, ["Photograph of a phone."])


@pytest.mark.parametrize(
    ("lengths", "capacity", "sequences"),
    [
        ([6, 4, 7, 3], 10, 2),
        ([4, 4, 3, 3, 3, 3], 10, 2),
        ([8, 8, 5, 5, 5, 5, 5, 5], 23, 2),
        ([6, 6, 6, 2], 10, 3),
    ],
)
def test_plan_fills_remaining_capacity_with_up_to_three_chunks(
    lengths, capacity, sequences
):
    assert plan_sequences(Counter(lengths), capacity).total() == sequences


@pytest.mark.parametrize("seed", range(20))
def test_plan_assigns_each_chunk_exactly_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 64, 500])
    lengths = [
        rng.randint(1, math.ceil(capacity / (1 + seed % 6)))
        for _ in range(rng.randrange(300))
    ]
    for plan in (
        plan_sequences(Counter(lengths), capacity),
        best_fit_decreasing(Counter(lengths), capacity),
    ):
        assert sorted(
            length for combination in plan.elements() for length in combination
        ) == sorted(lengths)
        assert all(0 < sum(combination) <= capacity for combination in plan)
    assert best_fit_decreasing(
        Counter(lengths), capacity
    ).total() == reference_best_fit_bin_count(lengths, capacity)


def test_plan_is_close_to_best_fit_decreasing_for_uniform_lengths():
    counts = Counter(np.random.default_rng(0).integers(1, 4097, 50_000).tolist())
    assert (
        plan_sequences(counts, 4096).total()
        < 1.005 * best_fit_decreasing(counts, 4096).total()
    )


def test_plan_is_compact_and_near_optimal_for_billions_of_chunks():
    lengths = (
        np.random.default_rng(0).lognormal(6.5, 1, 100_000).clip(1, 4096).astype(int)
    )
    counts = {
        length: count * 100_003 + length
        for length, count in Counter(lengths.tolist()).items()
    }
    plan = plan_sequences(counts, 4096)
    assert len(plan) < 3 * 4096
    assert (
        plan.total()
        < 1.001 * sum(length * count for length, count in counts.items()) / 4096
    )


@pytest.mark.usefixtures("large_data_plans")
def test_packs_all_rows_with_duplicates_and_skewed_lengths(spark):
    rng = random.Random(1)
    rows = [
        (row_id, rng.choice([5, rng.randint(1, 32)]), "x") for row_id in range(3000)
    ] + [(None, 9, None)] * 50
    packed_df = pack_pieces(
        frame(spark, rows, "row int, length int, offset string"), 32
    )
    assert_same_rows(packed_df.select("row", "length"), [row[:2] for row in rows])
    assert validate_and_count_sequences(packed_df, 32) <= reference_best_fit_bin_count(
        [length for _, length, _ in rows], 32
    )


@pytest.mark.parametrize("length", [None, 0, 33])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length from 1 to 32"):
        pack_pieces(frame(spark, [(5,), (length,)], "length int"), 32)


def test_packed_sequences_query_is_near_optimal(spark, data_dir):
    chunks = list(
        reference_token_chunks(
            stored_rows(data_dir, "documents", "doc_id", "text"), WORD_TOKENIZER, 4096
        )
    )
    packed_df = queries.packed_sequences(spark, data_dir)
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks],
    )
    assert (
        validate_and_count_sequences(packed_df, 4096)
        <= math.ceil(sum(chunk[3] for chunk in chunks) / 4096) + 1
    )
