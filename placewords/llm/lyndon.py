"""Lyndon arrays (Baier's grouping algorithm) and longest common extensions for symbol arrays.

See Baier, "Linear-time Suffix Sorting" (2016). Both structures are exact and use no hashing.
"""

from collections import defaultdict

import numpy as np


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest Lyndon word starting at each position.

    This is the first phase of Baier's suffix sort. Suffixes are grouped by a prefix, called their
    context, which is initially one symbol. Groups are processed in descending order. Each member's
    context is appended to that of its parent, the nearest unprocessed suffix to its left, and the
    parents move to new groups directly above their old ones. By the time a suffix is processed,
    its context is its longest Lyndon word.
    """
    n = len(symbols)
    sorted_indices = np.argsort(symbols, stable=True)
    first_ranks = symbols[sorted_indices].searchsorted(symbols)
    ranks = np.empty(n, np.int64)
    ranks[sorted_indices] = np.arange(n)

    # A group is a contiguous slice of `order`, identified by its first rank. Position -1, the extra
    # last entry of each list, is a sentinel parent for suffixes that have no parent.
    order = sorted_indices.tolist()
    rank_of = ranks.tolist()
    group_of = [*first_ranks.tolist(), n]
    group_sizes = np.bincount(first_ranks, minlength=n + 1).tolist()
    parents = list(range(-1, n))
    ends = list(range(1, n + 2))

    def split_group(group: int, members: list[int]) -> None:
        group_sizes[group] -= len(members)
        new_group = rank = group + group_sizes[group]
        group_sizes[new_group] = len(members)
        for suffix in members:
            displaced, old_rank = order[rank], rank_of[suffix]
            order[old_rank], rank_of[displaced] = displaced, old_rank
            order[rank], rank_of[suffix], group_of[suffix] = suffix, rank, new_group
            rank += 1

    for group in reversed(range(n)):
        size = group_sizes[group]
        # Fast path: in natural text most groups are singletons, so there are no parents to sort.
        if size == 1:
            suffix = order[group]
            parent, end = parents[suffix], ends[suffix]
            ends[parent], parents[end] = end, parent
            if group_sizes[group_of[parent]] > 1:
                split_group(group_of[parent], [parent])
        elif size:
            n_children = defaultdict(int)
            for suffix in sorted(order[group : group + size]):
                parent, end = parents[suffix], ends[suffix]
                ends[parent], parents[end] = end, parent
                if group_sizes[group_of[parent]] > 1:
                    n_children[parent] += 1
            # Parents with more children have greater contexts, so split them first to rank higher.
            subgroups = defaultdict(list)
            for parent, count in n_children.items():
                subgroups[-count, group_of[parent]].append(parent)
            for (_, old_group), members in sorted(subgroups.items()):
                split_group(old_group, members)
    return np.array(ends[:n], np.int64) - np.arange(n)


class CommonExtensions:
    """Forward and backward longest common extension (LCE) queries in logarithmic time.

    Level `j` labels each block of `2 ** j` symbols with its first occurrence (Karp, Miller and
    Rosenberg, 1972). Only repeated blocks are compared again, so natural text needs few levels.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        # A uniquely labelled sentinel at each end terminates every extension.
        n_positions = len(symbols) + 2
        positions = np.arange(1, n_positions - 1)
        blocks = symbols
        self._levels: list[np.ndarray] = []
        while len(positions):
            distinct = np.unique_all(blocks)
            labels = np.arange(n_positions, dtype=np.int32)
            labels[positions] = positions[distinct.indices][distinct.inverse_indices]
            positions = positions[distinct.counts[distinct.inverse_indices] > 1]
            blocks = (
                labels[positions].astype(np.int64) << 32
                | labels[positions + 2 ** len(self._levels)]
            )
            self._levels.append(labels)

    def forwards(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the length of the longest match starting at positions `first < second`."""
        lengths = np.zeros_like(first)
        for level, labels in reversed(list(enumerate(self._levels))):
            lengths += (
                labels[first + lengths + 1] == labels[second + lengths + 1]
            ) * 2**level
        return lengths

    def backwards(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the length of the longest match ending just before positions `first < second`."""
        lengths = np.zeros_like(first)
        for level, labels in reversed(list(enumerate(self._levels))):
            start = np.maximum(first - lengths + 1 - 2**level, 0)
            lengths += (labels[start] == labels[start + second - first]) * 2**level
        return lengths
