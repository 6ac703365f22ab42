"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised across all groups."""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskloom.llm.ragged import changes, sizes_to_offsets

SHALLOW_DEPTH = 16
TRIE_SUFFIXES = 32


def uint64_window_view(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a big-endian integer, which preserves lexicographic order."""
    return np.ndarray(
        len(data), ">u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def truncate_to_prefix(windows: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    """Truncate integers from ``uint64_window_view`` to their first ``n_bytes`` bytes."""
    return windows.astype(np.uint64) >> (8 * np.maximum(8 - n_bytes, 0)).astype(
        np.uint64
    )


def suffix_ranks(
    data: np.ndarray,
    starts: np.ndarray,
    groups: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_DEPTH,
) -> np.ndarray:
    """Return the rank of each suffix when sorted by group, then by its first ``depth`` bytes.

    Tied suffixes share the lowest rank among them. ``groups`` are numbered from 0, and every suffix must be at least
    ``depth`` bytes long.
    """
    ranks, tied = _multikey_quicksort(data, starts, groups, depth, shallow_depth)
    if len(tied):
        tied = tied[np.argsort(ranks[tied])]
        tails = sliding_window_view(data, depth - shallow_depth)[
            starts[tied] + shallow_depth
        ]
        ranks[tied] += _BlindTries(tails, np.flatnonzero(changes(ranks[tied]))).ranks()
    return ranks


def _multikey_quicksort(
    data: np.ndarray,
    starts: np.ndarray,
    groups: np.ndarray,
    depth: int,
    shallow_depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Rank suffixes by at least ``shallow_depth`` bytes, and return the ranks and the ties left for the blind tries.

    Each pass does a three-way partition of every unsorted bucket around a random eight-byte pivot. Suffixes equal to
    the pivot advance to their next eight bytes. Buckets too large for a trie are partitioned further.
    """
    windows = uint64_window_view(data)
    sizes = np.bincount(groups)
    ranks = sizes_to_offsets(sizes)[groups]
    active = np.random.default_rng(0).permutation(len(starts))
    bucket_ids = groups[active]
    prefix_lengths = np.zeros(len(sizes), np.int64)
    tied = [active[:0]]
    while len(active):
        needs_sort = (sizes > 1) & (prefix_lengths < depth)
        use_trie = (
            needs_sort & (prefix_lengths >= shallow_depth) & (sizes <= TRIE_SUFFIXES)
        )
        tied.append(active[use_trie[bucket_ids]])
        needs_sort &= ~use_trie
        keep_mask = needs_sort[bucket_ids]
        active = active[keep_mask]
        bucket_ids = (np.cumsum(needs_sort) - 1)[bucket_ids[keep_mask]]
        prefix_lengths = prefix_lengths[needs_sort]

        key_offsets = prefix_lengths[bucket_ids]
        keys = truncate_to_prefix(
            windows[starts[active] + key_offsets], depth - key_offsets
        )
        pivots = np.empty(len(prefix_lengths), np.uint64)
        pivots[bucket_ids] = keys
        pivot = pivots[bucket_ids]
        bucket_ids = 3 * bucket_ids + (keys >= pivot) + (keys > pivot)
        sizes = np.bincount(bucket_ids, minlength=3 * len(prefix_lengths))
        bucket_offsets = sizes_to_offsets(sizes)[:-1]
        ranks[active] += (bucket_offsets - np.repeat(bucket_offsets[::3], 3))[
            bucket_ids
        ]
        prefix_lengths = np.repeat(prefix_lengths, 3)
        prefix_lengths[1::3] += 8
    return ranks, np.concatenate(tied)


class _BlindTries:
    """Binary blind tries, one per group of consecutive rows in ``strings``. Groups begin at ``group_starts``.

    An internal node stores only the index of the bit it branches on. An insertion therefore descends without reading
    any stored string, and does a single full string comparison against the leaf it reaches.

    Inserting string ``i`` creates internal node ``i`` and leaf ``n + i``. ``links[2 * node + side]`` is a child
    pointer. The first string of a group needs no internal node, so its first link stores the root pointer.
    """

    def __init__(self, strings: np.ndarray, group_starts: np.ndarray):
        n_strings = len(strings)
        self.strings = strings
        self.heads = group_starts
        self.sizes = np.diff(group_starts, append=n_strings)
        self.no_bit = 8 * strings.shape[1]
        self.branch_bit = np.full(2 * n_strings, self.no_bit)
        self.strings_below = np.ones(2 * n_strings, np.int64)
        self.links = np.zeros(2 * n_strings, np.int64)
        self.links[2 * group_starts] = n_strings + group_starts
        for offset in range(1, self.sizes.max()):
            active_starts = group_starts[self.sizes > offset]
            self._insert(active_starts + offset, 2 * active_starts)

    def ranks(self) -> np.ndarray:
        """Return each string's rank in its group by counting the smaller strings, which lie left of its trie path."""
        rows = np.arange(len(self.strings))
        slots = 2 * np.repeat(self.heads, self.sizes)
        ranks = np.zeros(len(rows), np.int64)
        for active, nodes, sides in self._descend(
            rows, slots, np.full(len(rows), self.no_bit)
        ):
            ranks[active] += sides * self.strings_below[self.links[2 * nodes]]
        return ranks

    def _insert(self, rows: np.ndarray, root_slots: np.ndarray) -> None:
        n_strings = len(self.strings)
        slots = root_slots.copy()
        for _ in self._descend(rows, slots, np.full(len(rows), self.no_bit)):
            pass
        mismatches = np.unpackbits(
            self.strings[rows] ^ self.strings[self.links[slots] - n_strings], axis=1
        ).view(bool)
        branch_bits = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), self.no_bit
        )

        slots = root_slots.copy()
        for _, nodes, _ in self._descend(rows, slots, branch_bits):
            self.strings_below[nodes] += 1
        is_new = branch_bits < self.no_bit
        self.strings_below[self.links[slots[~is_new]]] += 1

        rows = rows[is_new]
        slots = slots[is_new]
        branch_bits = branch_bits[is_new]
        siblings = self.links[slots]
        sides = self._bit(rows, branch_bits)
        self.branch_bit[rows], self.strings_below[rows] = (
            branch_bits,
            self.strings_below[siblings] + 1,
        )
        self.links[2 * rows + sides], self.links[2 * rows + 1 - sides] = (
            n_strings + rows,
            siblings,
        )
        self.links[slots] = rows

    def _descend(
        self, rows: np.ndarray, slots: np.ndarray, bit_limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Advance ``slots`` in place past all nodes that branch before ``bit_limits``, yielding each step."""
        active = np.arange(len(rows))
        while len(
            active := active[
                self.branch_bit[self.links[slots[active]]] < bit_limits[active]
            ]
        ):
            nodes = self.links[slots[active]]
            sides = self._bit(rows[active], self.branch_bit[nodes])
            slots[active] = 2 * nodes + sides
            yield active, nodes, sides

    def _bit(self, rows: np.ndarray, bit_indices: np.ndarray) -> np.ndarray:
        return (self.strings[rows, bit_indices >> 3] >> (7 - (bit_indices & 7))) & 1
