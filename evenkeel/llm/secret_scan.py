"""Detect credentials using known patterns and token density.

A tokenizer trained on text encodes words and identifiers as a few long tokens, but needs a token for every one or
two characters of a random string.
"""

import base64
import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from evenkeel.llm.batches import text_udf
from evenkeel.llm.vocabularies import broadcast_vocabulary

RANDOM_KIND = "random"

# Maps each known kind of secret to its regex and the minimum length of the `value` group.
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 16),
    "hex": (r"(?P<value>[0-9a-f]{32,})", 32),
}

# Pre-tokenization pattern, applied before the BPE merges from a tiktoken rank file.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Random-looking but not secret: MD5 and SHA digests, UUIDs, and Subresource Integrity hashes.
_DIGEST = re.compile(
    r"(?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|(?:md5|sha1|sha256|sha384|sha512)-.+",
    re.IGNORECASE,
)
# One part of an identifier or path: a number, or a single-case or camel-case word with an optional short numeric suffix.
_IDENTIFIER_PART = re.compile(
    r"[0-9]*|(?:[A-Z]+|[a-z]+|[a-z]*(?:[A-Z]{1,5}[a-z]{2,}[0-9]{0,2})+[A-Z]{0,4})[0-9]{0,4}"
)
# Separators between parts: the time component of a timestamp, a URL percent-escape, or any punctuation.
_IDENTIFIER_SEPARATORS = re.compile(r"T[0-9]{2}:[0-9:.]+Z?|%[0-9A-F]{2}|[^A-Za-z0-9]")
# Abbreviations are as token-dense as keys, but short, so only longer single-case runs are checked for density.
_LONG_RUN = re.compile(r"[A-Z]?[a-z]{12,}|[A-Z]{12,}")
# Runs with fewer distinct letters are treated as padding or elongated words.
_MIN_DISTINCT_LETTERS = 5
# Foreign words can be token-dense too. Exempt word-length runs in which at least half the letters are common ones.
_WORD_LENGTH, _COMMON_LETTERS = 20, "etaoinsrh"

# Keys use the Base64 alphabet. Passwords may use any printable ASCII and must contain every character class below.
_IN_KEY, _IN_PASSWORD = "[A-Za-z0-9+/_-]", "[!-~]"
_PASSWORD_CHAR_CLASSES = tuple(
    map(re.compile, ("[0-9]", "[A-Z]", "[a-z]", "[^A-Za-z0-9+/_-]"))
)
_OPENING, _CLOSING = "\"'`([{<", "\"'`)]}>.,:;"
# Punctuation adds tokens in ordinary code and prose too, so passwords use a stricter chars-per-token threshold than keys.
_PASSWORD_FACTOR = 0.75

# BPE merging is quadratic in the length of an unbroken string, so long strings are tokenized in chunks.
_CHUNK_CHARS = 1024


class Secret(NamedTuple):
    """The kind and span of a detected secret, with offsets in code points."""

    kind: str
    start: int
    end: int


def find_secrets(
    docs: DataFrame,
    ranks_path: str,
    min_length: int = 16,
    max_chars_per_token: float = 2.0,
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of each finding in `text`, in code points, sorted by start.

    `SECRET_PATTERNS` matches are always reported in full, even where kinds overlap; ties follow the pattern order.
    Any other string of `min_length` or more Base64 characters is `random` if it averages at most `max_chars_per_token`
    under the tiktoken vocabulary in `ranks_path`, unless it looks like a known digest, identifier, path or number.
    An identifier is also `random` if it has a token-dense, single-case run of twelve or more letters that is not word-like.
    Strings with other punctuation are checked as passwords if they mix digits and both cases and overlap no other finding.

    Null or empty text yields no secrets. Each row is scanned independently and in full, without a shuffle.
    Empty input returns an empty result. Existing columns with the same names as the output columns are replaced.
    """
    spark = docs.sparkSession
    ranks = broadcast_vocabulary(spark, ranks_path)
    scan = partial(
        _scan_batch, min_length=min_length, max_chars_per_token=max_chars_per_token
    )
    return_type = "array<struct<kind:string,start:bigint,end:bigint>>"
    return docs.withColumn(
        "secrets",
        text_udf(spark, scan, return_type, lambda: _load_encoding(ranks.value))("text"),
    )


def _load_encoding(ranks_text: str) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, ranks_text.splitlines())
    }
    return tiktoken.Encoding(
        "secret-scan", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _scan_batch(
    texts: pa.Array,
    encoding: tiktoken.Encoding,
    min_length: int,
    max_chars_per_token: float,
) -> pa.Array:
    def is_token_dense(candidate: str, factor: float = 1.0) -> bool:
        return _chars_per_token(candidate, encoding) <= factor * max_chars_per_token

    findings = []
    for text in texts.to_pylist():
        pattern_matches = list(_match_secret_patterns(text))
        random_matches = list(
            _find_random_strings(text, pattern_matches, min_length, is_token_dense)
        )
        findings.append(
            sorted(pattern_matches + random_matches, key=lambda secret: secret.start)
        )
    return pa.array(
        findings,
        pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        ),
    )


def _match_secret_patterns(text: str) -> Iterator[Secret]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        yield from (
            Secret(kind, *match.span())
            for match in re.finditer(pattern, text)
            if len(match["value"]) >= min_length
        )


def _find_random_strings(
    text: str,
    pattern_matches: list[Secret],
    min_length: int,
    is_token_dense: Callable[..., bool],
) -> Iterator[Secret]:
    """Yield random keys with at least `min_length` characters outside `pattern_matches`, and passwords overlapping neither."""
    covered = bytearray(len(text))
    for _, start, end in pattern_matches:
        covered[start:end] = b"\1" * (end - start)
    key_pattern = re.compile(f"{_IN_KEY}{{{min_length},}}={{0,2}}")
    is_dense_password = partial(is_token_dense, factor=_PASSWORD_FACTOR)
    for candidate in re.finditer(f"{_IN_PASSWORD}{{{min_length},}}", text):
        has_finding = covered.count(1, *candidate.span()) > 0
        for key in key_pattern.finditer(text, *candidate.span()):
            if covered.count(0, *key.span()) >= min_length and _is_random(
                key[0], is_token_dense
            ):
                has_finding = True
                yield Secret(RANDOM_KIND, *key.span())
        password = candidate[0].lstrip(_OPENING)
        start, password = candidate.end() - len(password), password.rstrip(_CLOSING)
        if not has_finding and all(
            char_class.search(password) for char_class in _PASSWORD_CHAR_CLASSES
        ):
            if _is_random(_DIGEST.sub("", password), is_dense_password):
                yield Secret(RANDOM_KIND, start, start + len(password))


def _is_random(candidate: str, is_token_dense: Callable[[str], bool]) -> bool:
    segments = (
        []
        if _DIGEST.fullmatch(candidate)
        else [
            segment
            for segment in candidate.split("/")
            if not _DIGEST.fullmatch(segment)
        ]
    )
    is_identifier = all(
        _IDENTIFIER_PART.fullmatch(part)
        for segment in segments
        for part in _IDENTIFIER_SEPARATORS.split(segment)
    )
    runs = (run.lower() for segment in segments for run in _LONG_RUN.findall(segment))
    return (not is_identifier and is_token_dense(candidate)) or any(
        is_token_dense(run) for run in runs if not _is_word_like(run)
    )


def _is_word_like(run: str) -> bool:
    is_plausible_word = len(run) <= _WORD_LENGTH and 2 * sum(
        map(run.count, _COMMON_LETTERS)
    ) >= len(run)
    return is_plausible_word or len(set(run)) < _MIN_DISTINCT_LETTERS


def _chars_per_token(text: str, encoding: tiktoken.Encoding) -> float:
    chunks = (
        text[start : start + _CHUNK_CHARS]
        for start in range(0, len(text), _CHUNK_CHARS)
    )
    return len(text) / sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)
