"""Sort the suffixes of one batch using hash-based comparisons.

The hash of any substring can be derived from two prefix hashes, so a binary search finds the longest common prefix
(LCP) of two suffixes in logarithmic time, and the next byte determines their order in a merge sort. The result is
verified byte by byte, so a hash collision costs time but never affects correctness.
"""

from collections.abc import Callable

import numpy as np

from evenkeel.llm.batches import HASH_BASE, sizes_to_offsets

Extension = Callable[[np.ndarray, np.ndarray], np.ndarray]


class PrefixHashes:
    """Polynomial hashes, modulo 2^64, of all prefixes of a byte array."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASE) -> None:
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * _powers(base, len(data) + 1)[1:], out=self._sums[1:])
        self._inverses = _powers(pow(base, -1, 2**64), len(data) + 1)

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return position-independent hashes of the substrings from `starts` to `ends`."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, out=factors)


class Suffixes:
    """The suffixes of `data` that begin at `starts`, truncated to `lengths`."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int = HASH_BASE,
    ) -> None:
        self._width = int(lengths.max()) + 1
        self._data = np.concatenate([data, np.zeros(self._width, np.uint8)])
        self._starts, self._lengths = starts, lengths
        self._hashes = PrefixHashes(data, base)

    def sort(self, group_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix arrays of consecutive groups, and each suffix's LCP length with its predecessor.

        The LCP length is -1 for the first suffix of a group.
        """
        group_starts = np.repeat(sizes_to_offsets(group_sizes)[:-1], group_sizes)
        non_first = np.flatnonzero(np.arange(len(group_starts)) > group_starts)
        lcp = np.full(len(group_starts), -1)
        for compute_lcp in (self._hashed_extension, self._bytewise_extension):
            order = self._mergesort(
                group_starts,
                group_starts + np.repeat(group_sizes, group_sizes),
                compute_lcp,
            )
            lcp[non_first] = self._bytewise_extension(
                order[non_first - 1], order[non_first]
            )
            if (
                self._difference(order[non_first - 1], order[non_first], lcp[non_first])
                <= 0
            ).all():
                break
        return order, lcp

    def _mergesort(
        self, group_starts: np.ndarray, group_ends: np.ndarray, compute_lcp: Extension
    ) -> np.ndarray:
        """Merge sort each group, merging all pairs of runs at once by offsetting each suffix by its rank in the other run."""
        positions = np.arange(len(group_starts))
        order, width = positions, 1
        while width < (group_ends - group_starts).max():
            run, run_offset = np.divmod(positions - group_starts, width)
            other_run_start = group_starts + (run ^ 1) * width
            low = other_run_start.copy()
            high = np.minimum(other_run_start + width, group_ends)
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                pivots, suffixes = order[middle], order[active]
                # Keep the sort stable: on ties, suffixes from the left run come first.
                precedes = self._difference(
                    pivots, suffixes, compute_lcp(pivots, suffixes)
                ) < (run[active] & 1)
                low[active[precedes]] = middle[precedes] + 1
                high[active[~precedes]] = middle[~precedes]
            targets = (
                group_starts + (run & ~1) * width + run_offset + low - other_run_start
            )
            order = order[np.argsort(targets, kind="stable")]
            width = 2 * width
        return order

    def _hashed_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        low = np.zeros(len(left), np.int64)
        high = np.minimum(self._lengths[left], self._lengths[right])
        left = self._starts[left]
        right = self._starts[right]
        for _ in range(int(high.max()).bit_length()):
            middle = (low + high + 1) // 2
            hashes_match = self._hashes.between(
                left, left + middle
            ) == self._hashes.between(right, right + middle)
            low = np.where(hashes_match, middle, low)
            high = np.where(hashes_match, high, middle - 1)
        return low

    def _bytewise_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        windows = np.lib.stride_tricks.sliding_window_view(self._data, self._width)
        mismatches = windows[self._starts[left]] != windows[self._starts[right]]
        mismatches[
            np.arange(len(left)), np.minimum(self._lengths[left], self._lengths[right])
        ] = True
        return mismatches.argmax(axis=1)

    def _difference(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Compare suffix pairs given their LCP lengths: negative where the left one sorts first, 0 where they are equal."""

        def next_byte(suffixes: np.ndarray) -> np.ndarray:
            byte_values = self._data[self._starts[suffixes] + lcp].astype(np.int64)
            return np.where(lcp < self._lengths[suffixes], byte_values, -1)

        return next_byte(left) - next_byte(right)
