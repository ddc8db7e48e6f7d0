"""Builds a bin-packing plan from a histogram of piece lengths.

Each combination of lengths is allocated in bulk, as many times as the counts allow, so the running time depends on
the capacity rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

Lengths = tuple[int, ...]


def plan_sequences(counts: Mapping[int, int], capacity: int) -> Counter[Lengths]:
    """Return the number of sequences to build for each combination of lengths.

    Each sequence starts with the longest remaining piece and is filled exactly with one, two or three others.
    If there is no exact fit, the piece is reserved along with the closest-fitting pieces so that they are not
    consumed elsewhere. These residuals are then packed with best-fit decreasing.
    """
    inventory = _Stock(counts, capacity)
    plan, residuals = Counter(), Counter()
    while longest := inventory.longest_within(capacity):
        combination = _fill_sequence(inventory, longest, capacity)
        n_sequences = inventory.consume(combination)
        if sum(combination) == capacity:
            plan[combination] += n_sequences
        else:
            for length in combination:
                residuals[length] += n_sequences
    return plan + best_fit_decreasing(residuals, capacity)


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> Counter[Lengths]:
    """Pack pieces longest first into the tightest-fitting sequence, starting a new sequence if none has room."""
    bin_groups = [(capacity, (), sum(counts.values()))]
    for length in sorted(counts, reverse=True):
        n_remaining = counts[length]
        while n_remaining:
            free_space, lengths, n_sequences = bin_groups.pop(
                bisect_left(bin_groups, (length,))
            )
            per_sequence = min(free_space // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // per_sequence)
            insort(
                bin_groups,
                (
                    free_space - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if n_filled < n_sequences:
                insort(bin_groups, (free_space, lengths, n_sequences - n_filled))
            n_remaining -= n_filled * per_sequence
    plan = Counter()
    for _, lengths, n_sequences in bin_groups:
        plan[lengths] += n_sequences
    del plan[()]
    return plan


def _fill_sequence(inventory: "_Stock", first_length: int, capacity: int) -> Lengths:
    """Fill a sequence starting with `first_length`.

    Whenever up to three pieces cannot fill the remaining space exactly, add the longest piece that fits and retry.
    """
    selected = Counter([first_length])
    free_space = capacity - first_length
    while free_space:
        for complement in inventory.complements(free_space):
            if inventory.copies_of(selected + Counter(complement)):
                return (*selected.elements(), *complement)
        next_length = inventory.longest_within(free_space, besides=selected)
        if not next_length:
            break
        selected[next_length] += 1
        free_space -= next_length
    return tuple(selected.elements())


class _Stock:
    """Inventory of unassigned pieces, with a subset-sum index over combinations of up to three lengths.

    `_ways[k][total]` is the number of ordered choices of `k` available lengths that sum to `total`. Totals are
    small enough to use directly as array indices.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self._counts = Counter(counts)
        self._ways = np.zeros((4, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        self._ways[1, list(counts)] = 1
        for n_pieces in (2, 3):
            self._ways[n_pieces] = np.convolve(self._ways[n_pieces - 1], self._ways[1])[
                : capacity + 1
            ]

    def longest_within(
        self, max_length: int, besides: Mapping[int, int] | None = None
    ) -> int:
        """Return the longest available length up to `max_length`, excluding the pieces in `besides`, or 0 if none."""
        lengths = map(int, np.flatnonzero(self._ways[1, : max_length + 1])[::-1])
        return next(
            (
                length
                for length in lengths
                if self._counts[length] > (besides or {}).get(length, 0)
            ),
            0,
        )

    def complements(self, total: int) -> Iterator[Lengths]:
        """Yield combinations of available lengths that sum to `total`.

        Combinations are ordered by fewest pieces, then most balanced lengths, to conserve short pieces.
        """
        for n_pieces in (1, 2, 3):
            yield from self._summands(total, n_pieces, 1)

    def copies_of(self, combination: Counter[int]) -> int:
        """Return how many copies of `combination` can be built from the remaining pieces."""
        return min(
            self._counts[length] // required for length, required in combination.items()
        )

    def consume(self, combination: Lengths) -> int:
        """Remove as many copies of `combination` as possible and return the number removed."""
        required = Counter(combination)
        n_sequences = self.copies_of(required)
        for length, per_sequence in required.items():
            self._counts[length] -= n_sequences * per_sequence
            if not self._counts[length]:
                self._forget(length)
        return n_sequences

    def _summands(
        self, total: int, n_pieces: int, min_length: int
    ) -> Iterator[Lengths]:
        if not self._ways[n_pieces, total]:
            return
        if n_pieces == 1:
            yield (total,)
            return
        candidates = np.arange(total // n_pieces, min_length - 1, -1)
        for length in map(
            int,
            candidates[
                self._ways[1, candidates] * self._ways[n_pieces - 1, total - candidates]
                > 0
            ],
        ):
            yield from (
                (*rest, length)
                for rest in self._summands(total - length, n_pieces - 1, length)
            )

    def _forget(self, length: int) -> None:
        """Remove `length` from the index by subtracting the choices that use it one, two or three times."""
        for n_pieces, n_uses, n_orderings in (
            (1, 1, 1),
            (2, 1, 2),
            (2, 2, 1),
            (3, 1, 3),
            (3, 2, 3),
            (3, 3, 1),
        ):
            affected = self._ways[n_pieces, n_uses * length :]
            affected -= n_orderings * self._ways[n_pieces - n_uses, : len(affected)]
