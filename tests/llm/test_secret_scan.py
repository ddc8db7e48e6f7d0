"""Tests for secret detection. All keys, tokens and passwords in this file are fake."""

import base64
import hashlib
import random
import re
import uuid

from evenkeel.llm import queries
from evenkeel.llm.secret_scan import RANDOM_KIND, SECRET_PATTERNS, find_secrets
from evenkeel.llm.vocabularies import BYTE_RANKS, vocabulary_path
from tests.llm.support import EDGE_CASE_ROWS, documents, stored_rows
from tests.support import assert_same_rows, collect_rows


def reference_secret_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(spark, texts):
    result_df = find_secrets(
        documents(spark, enumerate(texts)), vocabulary_path(BYTE_RANKS)
    ).orderBy("doc_id")
    return [
        [tuple(secret.values()) for secret in secrets]
        for (secrets,) in collect_rows(result_df.select("secrets"))
    ]


def test_known_patterns_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = ["Token", "API_key", "apikey", "ſecret", "passwd", "=", ": ", " ", '"']
    parts += ["AKIA", "ABCDEF", "0123abcd" * 2, "x", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(2000)] + [
        row[1] for row in EDGE_CASE_ROWS
    ]
    pattern_matches = [
        [secret for secret in secrets if secret[0] != RANDOM_KIND]
        for secrets in scan(spark, texts)
    ]
    assert pattern_matches == [reference_secret_spans(text or "") for text in texts]
    assert {kind for secrets in pattern_matches for kind, _, _ in secrets} == set(
        SECRET_PATTERNS
    )


def test_detects_random_strings_by_token_efficiency(spark):
    rng = random.Random(1)
    keys = [
        base64.b64encode(rng.randbytes(size)).decode()
        for size in [18, 24, 32, 64] * 100 + [500_000]
    ]
    detections = scan(spark, [f"😀 use {key}." for key in keys])
    assert sum(
        secrets == [(RANDOM_KIND, 6, 6 + len(key))]
        for key, secrets in zip(keys, detections)
    ) >= 0.98 * len(keys)
    assert detections[-1]


def test_ignores_digests_identifiers_and_words(spark):
    texts = [
        hashlib.sha256(b"made up").hexdigest().upper(),
        "sha384-" + base64.b64encode(hashlib.sha384(b"made up").digest()).decode(),
        f"https://example.org/orders/{uuid.uuid5(uuid.NAMESPACE_URL, 'made up')}/items",
        "xqz_tmp_cfg_v2_ptr_idx getHTTPResponseCode2AsUtf8 /usr/lib/x86_64-linux-gnu/libz 2024-01-02-0003-0004-77",
        "Donaudampfschifffahrtsgesellschaft MAX_NUMBER_OF_OPEN_FILES "
        + "-" * 80
        + " "
        + "z" * 300_000,
        "theQuick2brown3foxJumpsOverTheLazyDog",
    ]
    assert scan(spark, texts) == [[]] * len(texts)


def test_detects_single_case_keys_short_keys_and_passwords_with_punctuation(spark):
    # Fake credentials for testing only.
    letters = "qzkxvbjwpmfhdtrnlgcsyqwx"
    keys = [
        f"sk_live_{letters}",
        letters.upper(),
        letters.title(),
        f"production_service_account_{letters[:12]}",
    ]
    keys += ["q7Zk2Xv9Bj4Wp8Mf", "x7$Kq!9zP#2m&Vw4", "p4;Zq(8x,K2v]J7w:Q"]
    assert scan(spark, [f'😀 use "{key}".' for key in keys]) == [
        [(RANDOM_KIND, 7, 7 + len(key))] for key in keys
    ]


def test_ignores_long_words_emails_urls_timestamps_and_code(spark):
    texts = [
        "internationalization INCOMPREHENSIBILITY Jane.Doe1984@example.org 2024-01-02T03:04:05.678Z",
        "https://example.org/wiki/Caf%C3%A9_%E2%82%AC np.zeros((N,3),dtype=np.int64)",
        f"https://example.org/Orders/{uuid.uuid5(uuid.NAMESPACE_URL, 'made up')}?page=2",
    ]
    assert scan(spark, texts) == [[]] * len(texts)


def test_leaked_secrets_query_matches_reference(spark, data_dir):
    def summarize_secrets(text):
        spans = reference_secret_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS)
        return (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    expected = [
        (doc_id, *summarize_secrets(text))
        for doc_id, text in stored_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(queries.leaked_secrets(spark, data_dir), expected)
