"""Represent texts as sets of shingles (word n-grams)."""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession

from evenkeel.functions.numbers import ceil_div
from evenkeel.llm.batches import (
    TokenizedBatch,
    sizes_to_offsets,
    to_struct_array,
    sorted_distinct,
    text_udf,
    window_hashes,
)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct 64-bit hashes of each text's `width`-word shingles, in ascending order.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with at least one but fewer than `width`
    words produces a single shingle containing all of them.
    """
    words = TokenizedBatch(texts, lower=True)
    # Zero-pad each text so that a short one still fills a single shingle.
    padded = np.zeros(len(words.codes) + len(texts) * (width - 1), np.uint64)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.distinct()), np.uint64
    )
    padded[np.arange(len(words.codes)) + words.owners * (width - 1)] = word_hashes[
        words.codes
    ]
    hashes = window_hashes(padded, width).view(np.int64)
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    offsets = sizes_to_offsets(words.counts + width - 1)
    return [
        sorted_distinct(hashes[offset : offset + count])
        for offset, count in zip(offsets, shingle_counts)
    ]


@dataclass(frozen=True)
class PrefixFilter:
    """Prefix filter for set similarity joins.

    The prefix length is the number of shingles a similar set may be missing, plus `1 / one_in` of the set size.
    Two sets that meet `threshold` then share at least `least_shared` prefix shingles (Wang, Li and Feng,
    "Can We Beat the Prefix Filtering?", 2012). When `one_in` is 1, the prefix is the whole set.
    """

    width: int
    threshold: Fraction
    one_in: int

    def profile(self, spark: SparkSession, text_column: str) -> Column:
        """Return a struct with the 128-bit `digest`, `size` and `prefix` of the text's shingle set."""
        compute_profiles = partial(_compute_profiles, **vars(self))
        return text_udf(
            spark,
            compute_profiles,
            "struct<digest:binary,size:bigint,prefix:array<bigint>>",
        )(text_column)

    def least_shared(self, size: Column) -> Column:
        """Return the minimum prefix overlap between a set of `size` shingles and any similar set."""
        min_match_size = ceil_div(
            size * self.threshold.numerator, self.threshold.denominator
        )
        return ceil_div(min_match_size, self.one_in)


def _compute_profiles(
    texts: pa.Array, width: int, threshold: Fraction, one_in: int
) -> pa.Array:
    sets = shingle_sets(texts, width)
    sizes = np.array([len(shingles) for shingles in sets])
    max_missing = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    prefix_lengths = max_missing + (sizes + one_in - 1) // one_in
    return to_struct_array(
        digest=pa.array(
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        ),
        size=sizes,
        prefix=pa.array(
            [shingles[:length] for shingles, length in zip(sets, prefix_lengths)]
        ),
    )
