"""Vectorised helpers for processing Arrow batches of text inside Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1024 * 1024
_SPACE = ord(" ")

# An odd 64-bit multiplier with well-mixed bits, derived from the fractional part of the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 1 MiB, unless the session already configures a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, _BATCH_BYTES)


def text_udf(
    spark: SparkSession,
    scan: Callable[..., pa.Array],
    returns: str,
    prepare: Callable[[], object] | None = None,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that calls `scan` on small batches of whole texts, replacing nulls with empty strings.

    `scan` must return one value per text. If provided, `prepare` runs once per task and its result is passed
    to `scan` as the second argument.
    """
    limit_arrow_batch_size(spark)

    def scan_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extra_args = [prepare()] if prepare else []
        for batch in batches:
            for texts in _split_batches(batch.fill_null("")):
                yield scan(texts, *extra_args)
        # Python workers are reused across tasks and would otherwise hold this memory during later stages.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    # Mark the UDF nondeterministic so that Spark does not evaluate it again when filtering on its result.
    return arrow_udf(scan_texts, returns).asNondeterministic()


def _split_batches(texts: pa.Array) -> Iterator[pa.Array]:
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    batch_starts = np.flatnonzero(np.diff(offsets[:-1] // _BATCH_BYTES, prepend=-1))
    for start, stop in pairwise([*batch_starts, len(texts)]):
        yield texts[start:stop]


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts as newline-terminated UTF-8, and return the bytes and the text boundary offsets."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return b"\n".join([*encoded, b""]), sizes_to_offsets(
        pc.binary_length(texts).to_numpy() + 1
    )


class TokenizedBatch:
    """A batch of texts split into tokens on ASCII `separators`, which must include the newline.

    Token `i` is `vocabulary[codes[i]]`, spans `data[starts[i]:ends[i]]` and belongs to text `owners[i]`.
    Text `t` starts at `data[offsets[t]]` and has `counts[t]` tokens. `lower` lowercases ASCII A-Z only.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ) -> None:
        self.data, self.offsets = concat_texts(texts)
        table = bytes.maketrans(separators, b" " * len(separators))
        normalized = np.frombuffer(
            self.data.translate(table.lower() if lower else table), np.uint8
        )
        token_mask = normalized != _SPACE
        self.starts, self.ends = find_true_runs(token_mask)
        self.counts = np.diff(np.searchsorted(self.starts, self.offsets))
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(self.ends - self.starts)),
            pa.py_buffer(normalized[token_mask]),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_string(), len(self.starts), buffers
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy().astype(np.int64)

    def distinct(self) -> np.ndarray:
        """Return the vocabulary as an array of Python bytes objects."""
        return self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` consecutive tokens within a single text."""
        end_text_indices = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash for each sliding window of `width` unsigned `values`."""
    hashes = np.zeros(max(len(values) - width + 1, 0), np.uint64)
    for shift in range(width):
        hashes += values[shift : shift + len(hashes)]
        hashes *= np.uint64(HASH_BASE)
    return hashes


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative offsets, starting at 0 and ending at the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct `values` in ascending order."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs from two parallel index arrays, in ascending order."""
    radix = int(right.max(initial=0)) + 1
    return np.divmod(sorted_distinct(left * radix + right), radix)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    values: np.ndarray | pa.Array, text_indices: np.ndarray, num_texts: int
) -> pa.ListArray:
    """Group `values` into one list for each of `num_texts` texts. `text_indices` must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(num_texts + 1)).astype(np.int32), values
    )
