"""Jaccard similarity search over a bounded number of sets, using a single prefix tree (trie) traversal.

Sets are sorted arrays of distinct numbers, ordered the same way in every task. Sets with a common prefix share a
path, so that prefix's overlap with a probe is computed only once. A subtree is pruned for a probe as soon as no
set in it can reach the similarity threshold.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

# Size limit for the element-by-probe membership matrix. Probes are processed in batches to stay within it.
_MEMBERSHIP_CELLS = 1 << 25


@dataclass
class _Node:
    """Trie node for the sets sharing a `depth`-element prefix that ends in `edge`. A leaf holds one set, `member`."""

    edge: np.ndarray
    depth: int
    shortest: int
    longest: int
    member: int
    children: list["_Node"] = field(default_factory=list)


def find_similar_sets(
    sets: Sequence[np.ndarray],
    indexed_ids: np.ndarray,
    probe_ids: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return a symmetric adjacency matrix of the (indexed, probe) pairs that meet `threshold`, without self-matches."""
    sizes = np.array([len(elements) for elements in sets])
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    # Elements unique to one set can never match. Encode them all as 0 so their differences do not branch the trie.
    codes = np.where(counts > 1, np.cumsum(counts > 1), 0)[codes]
    paths = np.split(codes, np.cumsum(sizes)[:-1])
    root = _build_trie(paths, indexed_ids)

    adjacency = np.zeros((len(sets), len(sets)), bool)
    n_elements = int(codes.max()) + 1
    batch_size = max(_MEMBERSHIP_CELLS // n_elements, 1)
    for batch in np.split(probe_ids, range(batch_size, len(probe_ids), batch_size)):
        membership = np.zeros((n_elements, len(batch)), bool)
        for column, probe_id in enumerate(batch):
            membership[paths[probe_id], column] = True
        membership[0] = False
        for set_id, matches in _search_trie(root, membership, sizes[batch], threshold):
            adjacency[set_id, batch[matches]] = True
    np.fill_diagonal(adjacency, False)
    return adjacency | adjacency.T


def _build_trie(paths: Sequence[np.ndarray], indexed_ids: np.ndarray) -> _Node:
    """Build a compressed trie from the sorted indexed paths and their longest common prefix (LCP) array."""
    sorted_ids = sorted(indexed_ids, key=lambda set_id: paths[set_id].tobytes())
    sizes = np.array([len(paths[set_id]) for set_id in sorted_ids])
    lcp = np.array(
        [
            _common_prefix_length(paths[left], paths[right])
            for left, right in pairwise(sorted_ids)
        ],
        int,
    )
    roots: list[_Node] = []
    stack = [(roots, 0, len(sorted_ids), 0)]
    while stack:
        siblings, low, high, parent_depth = stack.pop()
        range_lcp = lcp[low : high - 1]
        depth = range_lcp.min(initial=sizes[low])
        edge = paths[sorted_ids[low]][parent_depth:depth]
        node = _Node(
            edge[edge > 0],
            depth,
            sizes[low:high].min(),
            sizes[low:high].max(),
            sorted_ids[low],
        )
        siblings.append(node)
        if len(range_lcp):
            split_points = low + 1 + np.flatnonzero(range_lcp == depth)
            stack.extend(
                (node.children, *bounds, depth)
                for bounds in pairwise([low, *split_points, high])
            )
    return roots[0]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return np.append(left[:length] != right[:length], True).argmax()


def _search_trie(
    root: _Node, membership: np.ndarray, probe_sizes: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield indexed set ids with their matching probes, traversing the trie once for all probes."""
    stack = [(root, np.arange(len(probe_sizes)), np.zeros(len(probe_sizes), np.int64))]
    while stack:
        node, probes, overlaps = stack.pop()
        overlaps = overlaps + membership[node.edge].sum(axis=0, dtype=np.int32)[probes]
        # Upper bound: assume a set in this subtree continues with just the probe's unmatched elements. Exact at a leaf.
        best_size = np.clip(
            node.depth + probe_sizes[probes] - overlaps, node.shortest, node.longest
        )
        max_overlap = np.minimum(overlaps + best_size - node.depth, probe_sizes[probes])
        can_match = threshold.denominator * max_overlap >= threshold.numerator * (
            best_size + probe_sizes[probes] - max_overlap
        )
        if not node.children:
            yield node.member, probes[can_match]
        elif can_match.any():
            stack.extend(
                (child, probes[can_match], overlaps[can_match])
                for child in node.children
            )
