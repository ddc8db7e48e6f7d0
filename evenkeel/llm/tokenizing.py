"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import re
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, posexplode, sequence, transform
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from evenkeel.llm.batches import TokenizedBatch, to_list_array, text_udf
from evenkeel.llm.spans import evaluate_once
from evenkeel.llm.vocabularies import broadcast_vocabulary
from evenkeel.llm.word_memory import WordCache, to_binary_array

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Word cache capacity. Frequent words tend to appear first, so the earliest entries are kept once the cache is full.
_REMEMBERED_WORDS = 1_000_000
_CACHE_FILL_BATCH_SIZE = 100
_SEPARATOR = "^"
_PUNCTUATION = ".,;:!?"
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PLAIN_WORD = f"^{_LETTER}+[{_PUNCTUATION}]?$"
_WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PROBE_TEXT = "It's  One,\ttwo;\n3 é. Why? SO: no! "


def token_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 4096, end_id: int = 1
) -> DataFrame:
    """Return one row per piece: `doc_id`, `piece` (zero-based), `start`, `length` and `ids` as `ID_TYPE` bytes.

    Each `text` is encoded in full with the `tokenizers` file at `tokenizer_path`, and `end_id` is appended. A document
    is split only if it exceeds `max_tokens`, into full pieces and a remainder. Null or empty text yields only
    `end_id`. Other columns of `docs` are dropped.
    """
    spark = docs.sparkSession
    tokenizer_json = broadcast_vocabulary(spark, tokenizer_path)
    # A Python worker reuses its copy of a broadcast value across tasks, which preserves the encoder and its word cache.
    encoder_cache = spark.sparkContext.broadcast([])

    def get_worker_encoder() -> _CachingEncoder:
        if not encoder_cache.value:
            encoder_cache.value.append(_CachingEncoder(tokenizer_json.value))
        return encoder_cache.value[0]

    encode_udf = text_udf(
        spark, partial(_encode_batch, end_id=end_id), "binary", get_worker_encoder
    )
    piece_bytes = lit(max_tokens * ID_TYPE.itemsize)
    offsets = sequence(lit(0), length("ids") - 1, piece_bytes)
    pieces = evaluate_once(
        col("ids"),
        lambda ids: transform(
            offsets, lambda offset: ids.substr(offset + 1, piece_bytes)
        ),
    )
    return (
        docs.select("doc_id", encode_udf("text").alias("ids"))
        .select("doc_id", posexplode(pieces).alias("piece", "ids"))
        .select(
            "doc_id",
            "piece",
            (col("piece").cast("bigint") * max_tokens).alias("start"),
            (length("ids") / ID_TYPE.itemsize).cast("bigint").alias("length"),
            "ids",
        )
    )


class _CachingEncoder:
    """A tokenizer wrapper that caches token ids per word.

    A tokenizer that drops whitespace, lowercases and splits off punctuation encodes a word the same way in any
    context. If a probe text confirms this behavior, each distinct word is encoded only once.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core, so the tokenizer's own threads would only compete with them.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ids = partial(_ids, self._tokenizer)
        self._letter_ids = _build_letter_encoder(self._tokenizer)
        self._known = WordCache(_REMEMBERED_WORDS)
        self._marks = pa.array(["", *_PUNCTUATION], pa.large_string())
        self._mark_ids = self._text_by_text(self._marks)
        self._divider = self._ids(_SEPARATOR)
        probe = pa.array([_PROBE_TEXT])
        self._splits_alike = len(self._divider) == 1 and self._word_by_word(
            probe
        ) == self._text_by_text(probe)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text as bytes."""
        return (
            self._word_by_word(texts)
            if self._splits_alike
            else self._text_by_text(texts)
        )

    def _text_by_text(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._ids(text).tobytes() for text in texts.to_pylist()], pa.binary()
        )

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        words = TokenizedBatch(texts)
        vocabulary = words.vocabulary
        is_plain = pc.match_substring_regex(vocabulary, _PLAIN_WORD)
        normalized = pc.if_else(
            is_plain,
            pc.ascii_lower(pc.ascii_rtrim(vocabulary, _PUNCTUATION)),
            vocabulary,
        )
        has_punctuation = pc.less(
            pc.binary_length(normalized), pc.binary_length(vocabulary)
        )
        punctuation = pc.if_else(
            has_punctuation, pc.utf8_slice_codeunits(vocabulary, -1), ""
        )
        punctuation_ids = self._mark_ids.take(pc.index_in(punctuation, self._marks))
        ids = pc.binary_join_element_wise(
            self._looked_up(normalized), punctuation_ids, b""
        )
        return pc.binary_join(
            to_list_array(ids.take(words.codes), words.owners, len(texts)), b""
        )

    def _looked_up(self, words: pa.Array) -> pa.Array:
        hit_indices, cached_ids = self._known.recall(words.cast(pa.binary()))
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        uncached = words.take(miss_indices).dictionary_encode()
        return _scatter_parts(
            [cached_ids, self._learned(uncached.dictionary).take(uncached.indices)],
            [hit_indices, miss_indices],
        )

    def _learned(self, words: pa.Array) -> pa.Array:
        """Encode new words and cache their token ids while capacity remains."""
        is_alpha = pc.match_substring_regex(words, f"^{_LETTER}+$").to_numpy(
            zero_copy_only=False
        )
        alpha_indices = np.flatnonzero(is_alpha)
        other_indices = np.flatnonzero(~is_alpha)
        parts = [
            self._divided(
                subset[start : start + _CACHE_FILL_BATCH_SIZE].to_numpy(
                    zero_copy_only=False
                ),
                encode,
            )
            for subset, encode in [
                (words.take(alpha_indices), self._letter_ids),
                (words.take(other_indices), self._ids),
            ]
            for start in range(0, len(subset), _CACHE_FILL_BATCH_SIZE)
        ]
        ids = _scatter_parts(parts, [alpha_indices, other_indices])
        self._known.remember(words.cast(pa.binary()), ids)
        return ids

    def _divided(
        self, words: np.ndarray, encode: Callable[[str], np.ndarray]
    ) -> pa.Array:
        """Encode the words in one call, joined by a separator. Fall back to one call per word if any contains the separator."""
        ids = encode(f" {_SEPARATOR} ".join(words))
        is_separator = ids == self._divider[0]
        boundaries = np.concatenate([[-1], np.flatnonzero(is_separator), [len(ids)]])
        if len(boundaries) != len(words) + 1:
            return pa.array([encode(word).tobytes() for word in words], pa.binary())
        return to_binary_array(
            ids[~is_separator],
            (boundaries - np.arange(-1, len(words))) * ID_TYPE.itemsize,
        )


def _build_letter_encoder(tokenizer: Tokenizer) -> Callable[[str], np.ndarray]:
    """Build an encoder for text that contains only space-delimited Latin-letter words and separators.

    Normalization and pre-tokenization take half of a tokenizer's time. When they are known to reduce to a per-letter
    mapping for such text, a translation table replaces them and the words go straight to the tokenizer's model.
    """
    if not _supports_letter_fast_path(tokenizer):
        return partial(_ids, tokenizer)
    translation_table = [chr(code) for code in range(256)]
    for letter in re.findall(_LETTER, "".join(translation_table)):
        ((replacement, _),) = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(letter)
        )
        translation_table[ord(letter)] = replacement
    minimal_tokenizer = Tokenizer(tokenizer.model)
    minimal_tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    return lambda text: _ids(minimal_tokenizer, text.translate(translation_table))


def _supports_letter_fast_path(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is byte-level, lowercases, keeps letter runs whole and has no added token that splits one."""
    normalizer_steps = [
        normalizers.NFC(),
        normalizers.Replace(Regex(r"\s+"), " "),
        normalizers.Lowercase(),
    ]
    pre_tokenizer_steps = [
        pre_tokenizers.Split(Regex(_WORD_PARTS), "removed", invert=True),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
    ]
    expected = [
        normalizers.Sequence(normalizer_steps).__getstate__(),
        pre_tokenizers.Sequence(pre_tokenizer_steps).__getstate__(),
    ]
    actual = [
        step.__getstate__()
        for step in (tokenizer.normalizer, tokenizer.pre_tokenizer)
        if step is not None
    ]
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return actual == expected and not any(
        re.fullmatch(
            f"({_LETTER}|[ {_SEPARATOR}])*", tokenizer.normalizer.normalize_str(content)
        )
        for content in added_tokens
    )


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, ID_TYPE)


def _scatter_parts(parts: list[pa.Array], positions: list[np.ndarray]) -> pa.Array:
    """Combine `parts` into one binary array. The concatenated `positions` give each value's output index."""
    targets = np.concatenate(positions)
    order = np.empty_like(targets)
    order[targets] = np.arange(len(targets))
    return pa.chunked_array(parts, pa.binary()).combine_chunks().take(order)


def _encode_batch(texts: pa.Array, encoder: _CachingEncoder, end_id: int) -> pa.Array:
    return pc.binary_join_element_wise(
        encoder.encode(texts), np.array(end_id, ID_TYPE).tobytes(), b""
    )
