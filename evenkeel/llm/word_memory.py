"""Cache per-word results across batches without allocating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenkeel.llm.batches import HASH_BASE

# Longer words rarely repeat and would use the space of many shorter ones.
_MAX_WORD_BYTES = 64
_MEAN_BYTES = 16
_SLOTS_PER_WORD = 4


class WordCache:
    """A cache of up to `capacity` words, with no eviction. Words and values are binary arrays without nulls.

    Uses at most 56 bytes per word of capacity. Lookups hash the word and then compare it in full, so a hash
    collision only causes a cache miss.
    """

    def __init__(self, capacity: int) -> None:
        # Each slot holds a word's 1-based buffer index, or 0 if empty.
        self._slots = np.zeros(_SLOTS_PER_WORD * capacity + 1, np.int32)
        self._words = _BinaryBuffer(capacity)
        self._values = _BinaryBuffer(capacity)

    def recall(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the indices of the cache hits in `words`, and their cached values."""
        indices = self._slots[self._slots_of(words)] - 1
        filled = np.flatnonzero(indices >= 0)
        hits = filled[
            pc.equal(self._words.take(indices[filled]), words.take(filled)).to_numpy(
                zero_copy_only=False
            )
        ]
        return hits, self._values.take(indices[hits])

    def remember(self, words: pa.Array, values: pa.Array) -> None:
        """Cache as many of the `words` and their `values` as fit."""
        slots = self._slots_of(words)
        is_cacheable = (self._slots[slots] == 0) & (
            pc.binary_length(words).to_numpy() <= _MAX_WORD_BYTES
        )
        words = words.filter(is_cacheable)
        values = values.filter(is_cacheable)
        count = min(self._words.room_for(words), self._values.room_for(values))
        self._slots[slots[is_cacheable][:count]] = (
            self._words.count + 1 + np.arange(count)
        )
        self._words.extend(words[:count])
        self._values.extend(values[:count])

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        """Map each word to a slot by hashing its length and its first and last eight bytes."""
        data, offsets = _get_data_and_offsets(words)
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
        starts, lengths = offsets[:-1], np.diff(offsets)
        prefixes = uint64_view[starts] << (8 * np.maximum(8 - lengths, 0)).astype(
            np.uint64
        )
        suffixes = uint64_view[starts + np.maximum(lengths - 8, 0)] * (lengths > 8)
        hashes = prefixes + (suffixes + lengths.astype(np.uint64)) * np.uint64(
            HASH_BASE
        )
        return (hashes % np.uint64(len(self._slots))).astype(np.int64)


class _BinaryBuffer:
    """An append-only binary array backed by preallocated, fixed-size buffers."""

    def __init__(self, capacity: int) -> None:
        self.count = 0
        self._offsets = np.zeros(capacity + 1, np.int32)
        self._data = np.empty(capacity * _MEAN_BYTES, np.uint8)

    def take(self, indices: np.ndarray) -> pa.Array:
        return to_binary_array(self._data, self._offsets[: self.count + 1]).take(
            indices
        )

    def room_for(self, values: pa.Array) -> int:
        """Return how many leading `values` fit in the remaining capacity."""
        ends = _get_data_and_offsets(values)[1][1 : len(self._offsets) - self.count]
        return int(
            np.searchsorted(ends, len(self._data) - self._offsets[self.count], "right")
        )

    def extend(self, values: pa.Array) -> None:
        data, offsets = _get_data_and_offsets(values)
        used_bytes = self._offsets[self.count]
        self._data[used_bytes : used_bytes + len(data)] = data
        self._offsets[self.count : self.count + len(offsets)] = used_bytes + offsets
        self.count += len(values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the bytes of `data` between consecutive `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the `data` and `offsets` buffers of `values`. Inverse of `to_binary_array`."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
