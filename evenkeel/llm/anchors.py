"""Split texts into excerpts so that identical windows, at any position, fall in excerpts with the same anchor.

A window's anchor is its quarter-length substring with the minimum hash (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003), so identical windows have identical anchors at the same offset. Adjacent windows usually share
an anchor, and an excerpt spans one such run of windows. A new excerpt starts roughly every 3/8 of a window.
"""

import numpy as np
import pyarrow as pa

from evenkeel.llm.batches import (
    concat_texts,
    to_list_array,
    to_struct_array,
    find_true_runs,
    sorted_distinct,
)
from evenkeel.llm.suffix_sort import PrefixHashes

EXCERPTS_SCHEMA = (
    "array<struct<bucket:bigint,start:int,length:int,anchor:int,echo_end:int>>"
)

# Hash windows in chunks so that memory usage does not grow with text length.
_CHUNK_SIZE = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)


def excerpts_of(texts: pa.Array, window: int) -> pa.Array:
    """Return each text's excerpts with their `start`, `length`, anchor hash (`bucket`) and anchor offset (`anchor`).

    Periodic text would produce a duplicate excerpt for every period. Only the first is kept, with `echo_end` set
    to the end offset of the last repeat. `echo_end` is 0 for all other excerpts.
    """
    data, offsets = concat_texts(texts)
    start_limits = np.maximum(offsets[1:] - window, offsets[:-1])
    boundaries = np.column_stack([offsets[:-1], start_limits]).ravel()
    chunk_excerpts = [
        _find_chunk_excerpts(data, chunk_start, boundaries, window)
        for chunk_start in range(0, len(data) - window + 1, _CHUNK_SIZE)
    ]
    runs = np.hstack([np.empty((5, 0), np.int64), *chunk_excerpts])
    text_indices = np.searchsorted(offsets, runs[0], "right") - 1
    in_bounds = runs[0] < start_limits[text_indices]
    (starts, ends, anchors, buckets, content_hashes), text_indices = (
        runs[:, in_bounds],
        text_indices[in_bounds],
    )

    keep_mask = np.ones(len(starts), bool)
    repeat_ends = np.zeros(len(starts), np.int64)
    for first, last in zip(
        *find_true_runs(
            (np.diff(content_hashes) == 0)
            & (np.diff(ends - starts) == 0)
            & (np.diff(text_indices) == 0)
        )
    ):
        if data[starts[first] : ends[last - 1]] == data[starts[first + 1] : ends[last]]:
            keep_mask[first + 1 : last + 1] = False
            repeat_ends[first] = ends[last] - offsets[text_indices[first]]

    position_fields = {
        "start": starts - offsets[text_indices],
        "length": ends - starts,
        "anchor": anchors - starts,
    }
    excerpts = to_struct_array(bucket=buckets, **position_fields, echo_end=repeat_ends)
    return to_list_array(
        excerpts.filter(keep_mask), text_indices[keep_mask], len(texts)
    )


def _find_chunk_excerpts(
    data: bytes, chunk_start: int, boundaries: np.ndarray, window: int
) -> np.ndarray:
    """Return one chunk's excerpts as a five-row array: start, end, anchor position, anchor hash and content hash."""
    chunk = np.frombuffer(data, np.uint8)[
        chunk_start : chunk_start + _CHUNK_SIZE + window - 1
    ]
    hashes = PrefixHashes(chunk)
    anchor_length = max(window // 4, 1)
    candidate_hashes = hashes.between(
        slice(None, -anchor_length), slice(anchor_length, None)
    )
    packed_keys = candidate_hashes & ~_POSITION_MASK | np.arange(
        len(candidate_hashes), dtype=np.uint64
    )
    min_keys = _sliding_minimum(packed_keys, window - anchor_length + 1)

    low, high = np.searchsorted(boundaries, [chunk_start, chunk_start + len(min_keys)])
    anchor_changes = np.flatnonzero(min_keys[1:] != min_keys[:-1]) + 1
    starts = sorted_distinct(
        np.concatenate([[0], anchor_changes, boundaries[low:high] - chunk_start])
    )
    ends = np.append(starts[1:], len(min_keys)) + window - 1
    anchors = (min_keys[starts] & _POSITION_MASK).astype(np.int64)
    fingerprints = np.stack(
        [candidate_hashes[anchors], hashes.between(starts, ends)]
    ).view(np.int64)
    return np.vstack(
        [starts + chunk_start, ends + chunk_start, anchors + chunk_start, fingerprints]
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
