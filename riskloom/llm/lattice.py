"""Subword lattice for a batch of words: a forward Viterbi pass, whose costs guide a backward A* search."""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np

from riskloom.llm.ragged import sizes_to_offsets, ranges

_UNREACHABLE_COST = 2**53
# The size of the last piece is packed into the low bits of a cost, so a single minimum yields both.
_SIZE_BITS = 8
_SMALL_BATCH_WORDS = 8


@dataclass(frozen=True)
class PieceTrie:
    """Array-backed trie of a vocabulary's pieces, with nodes ordered by depth and the root at index 0.

    Each node has a ``parent``, a last ``byte``, a ``depth`` and a ``piece`` id (-1 if its prefix is not a piece).
    ``byte_pieces`` are the byte-fallback ids for out-of-vocabulary characters. ``costs`` are negative
    log-probabilities stored as integers, so sums and ties are exact.
    """

    parent: np.ndarray
    byte: np.ndarray
    depth: np.ndarray
    piece: np.ndarray
    byte_pieces: Sequence[int]
    costs: np.ndarray

    @classmethod
    def build(
        cls, pieces: dict[bytes, int], byte_pieces: Sequence[int], costs: np.ndarray
    ) -> "PieceTrie":
        """Build a trie from a mapping of piece bytes to piece ids."""
        prefixes = sorted(
            {piece[:size] for piece in pieces for size in range(len(piece) + 1)},
            key=len,
        )
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        rows = [
            (
                node_ids[text[:-1]],
                text[-1] if text else 0,
                len(text),
                pieces.get(text, -1),
            )
            for text in prefixes
        ]
        return cls(*np.array(rows, np.int32).T, byte_pieces, costs)


class PieceMatcher:
    """Aho-Corasick automaton over a trie. The state after each byte identifies all pieces that end at that byte.

    ``ending[size - 1, state]`` is the id of the matching piece of that size, or -1. The 256 extra states starting at
    ``first_byte_state`` each represent one byte-fallback piece.
    """

    def __init__(self, trie: PieceTrie):
        n_nodes = len(trie.depth)
        n_sizes = max(int(trie.depth[-1]), 4)
        self.first_byte_state = n_nodes
        self.following = np.zeros((n_nodes, 256), np.min_scalar_type(n_nodes))
        self.ending = np.full((n_sizes, n_nodes + 256), -1, np.int32)
        self.ending[0, n_nodes:] = trie.byte_pieces
        suffix = np.zeros(n_nodes, np.int64)
        for depth, bounds in enumerate(
            pairwise(sizes_to_offsets(np.bincount(trie.depth))[1:]), 1
        ):
            nodes = np.arange(*bounds)
            suffix[nodes] = self.following[suffix[trie.parent[nodes]], trie.byte[nodes]]
            self.following[trie.parent[nodes], trie.byte[nodes]] = nodes
            self.following[nodes], self.ending[:, nodes] = (
                self.following[suffix[nodes]],
                self.ending[:, suffix[nodes]],
            )
            self.ending[depth - 1, nodes] = trie.piece[nodes]

        sizes = np.arange(1, n_sizes + 1)[:, None]
        self.sized_costs = (
            np.append(trie.costs, _UNREACHABLE_COST)[self.ending] << _SIZE_BITS | sizes
        )
        self.longest = np.where(self.ending >= 0, sizes, 1).max(axis=0)
        self._edges: dict[int, list[tuple[int, int, int]]] = {}

        is_bigram_end = trie.depth > 1
        self._inseparable = np.tile(np.arange(256) >> 6 == 2, 256)
        self._inseparable[
            256 * trie.byte[trie.parent[is_bigram_end]] + trie.byte[is_bigram_end]
        ] = True

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Flag forced piece boundaries: bytes that start a character and never follow the previous byte in a piece."""
        return ~self._inseparable[np.roll(data, 1).astype(np.uint16) << 8 | data]

    def edges(self, state: int) -> list[tuple[int, int, int]]:
        """Return ``(size, id, cost)`` for each piece that ends in ``state``, longest first."""
        if state not in self._edges:
            size_indices = np.flatnonzero(self.ending[:, state] >= 0)[::-1]
            columns = (
                size_indices + 1,
                self.ending[size_indices, state],
                self.sized_costs[size_indices, state] >> _SIZE_BITS,
            )
            self._edges[state] = list(
                zip(*(column.tolist() for column in columns), strict=True)
            )
        return self._edges[state]


class Lattice:
    """All possible segmentations of a batch of words. The words must be sorted by descending length.

    The node after ``depth`` bytes of a word has index ``levels[depth] + word``, so nodes of equal depth are
    contiguous. ``best[node]`` is the minimum path cost from the start of the word.
    """

    def __init__(self, matcher: PieceMatcher, data: np.ndarray, offsets: np.ndarray):
        self.matcher = matcher
        self.sizes = np.diff(offsets)
        self.levels = sizes_to_offsets(
            len(self.sizes) - sizes_to_offsets(np.bincount(self.sizes))[:-1]
        )
        self.states, self.best, self._stride, self._detour = np.zeros(
            (4, self.levels[-1]), np.int64
        )
        self._match(data, offsets)
        self._forward()

    def best_paths(self) -> tuple[np.ndarray, ...]:
        """Return the piece ids, offsets and cost of each word's best path, and its cost margin to the second best.

        With an exact heuristic, the first path of a backward A* search takes the best edge into every node. No
        priority queue is needed, so backtracking is vectorised across all words.
        """
        words = np.arange(len(self.sizes))
        depths = self.sizes
        starts = sizes_to_offsets(self.sizes)
        costs = self.best[self.levels[depths] + words]
        margins = np.full(len(words), _UNREACHABLE_COST)
        piece_by_end = np.full(starts[-1], -1, np.int32)
        while len(words):
            nodes = self.levels[depths] + words
            strides = self._stride[nodes]
            piece_by_end[starts[words] + depths - 1] = self.matcher.ending[
                strides - 1, self.states[nodes]
            ]
            margins[words] = np.minimum(margins[words], self._detour[nodes])
            words = words[depths > strides]
            depths = (depths - strides)[depths > strides]
        ends = np.flatnonzero(piece_by_end >= 0)
        return piece_by_end[ends], np.searchsorted(ends, starts), costs, margins

    def ranked_paths(
        self, words: Sequence[int], n_best: int
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield the ``n_best`` segmentations of a word sequence as (cost above the best path, piece ids per word).

        A* extends paths backwards from the end. The forward cost of a path's first node is the exact minimum cost of
        completing it (Soong and Huang, 1991), so complete paths are popped in cost order and the queue can be pruned
        to its top ``n_best`` entries. Ties are broken in LIFO order.
        """
        best_cost = self.best.item
        level_offset = self.levels.item
        tiebreaker = count(0, -1)
        queue = [(0, 0, len(words), 0, None)]
        while queue and n_best:
            if len(queue) > 16 * n_best:
                queue = sorted(queue)[:n_best]
            extra_cost, _, position, depth, tail = heapq.heappop(queue)
            if (position, depth) == (0, 0):
                segmentation = [[] for _ in words]
                while tail:
                    position, piece, tail = tail
                    segmentation[position].append(piece)
                yield extra_cost, segmentation
                n_best -= 1
                continue
            if depth == 0:
                position, depth = position - 1, self.sizes.item(words[position - 1])
            word = words[position]
            node = level_offset(depth) + word
            base_cost = extra_cost - best_cost(node)
            for size, piece, cost in self.matcher.edges(self.states.item(node)):
                estimate = (
                    base_cost + cost + best_cost(level_offset(depth - size) + word)
                )
                heapq.heappush(
                    queue,
                    (
                        estimate,
                        next(tiebreaker),
                        position,
                        depth - size,
                        (position, piece, tail),
                    ),
                )

    def _match(self, data: np.ndarray, offsets: np.ndarray) -> None:
        """Run the automaton over all words, then assign byte-fallback states to out-of-vocabulary characters."""
        transitions = self.matcher.following.ravel()
        states = self.states[: len(self.sizes)]
        for depth, (start, end) in enumerate(pairwise(self.levels[1:].tolist())):
            self.states[start:end] = transitions[
                256 * states[: end - start] + data[offsets[: end - start] + depth]
            ]
            states = self.states[start:end]

        nodes = self.levels[ranges(1, self.sizes)] + np.repeat(
            np.arange(len(self.sizes)), self.sizes
        )
        char_starts = np.flatnonzero(data >> 6 != 2)
        widths = np.diff(char_starts, append=len(data))
        char_pieces = self.matcher.ending[
            np.minimum(widths, 4) - 1, self.states[nodes[char_starts + widths - 1]]
        ]
        is_unknown = (char_pieces < 0) | (widths > 4)
        fallback_indices = ranges(char_starts[is_unknown], widths[is_unknown])
        self.states[nodes[fallback_indices]] = self.matcher.first_byte_state + data[
            fallback_indices
        ].astype(np.int64)

    def _forward(self) -> None:
        """Run the Viterbi forward pass, advancing all words by one byte per step.

        ``_detour`` stores the cost margin between each node's best and second-best incoming edges.
        """
        levels = self.levels.tolist()
        for depth, (start, end) in enumerate(pairwise(levels[1:]), 1):
            if end - start <= _SMALL_BATCH_WORDS:
                for word in range(end - start):
                    self._step_alone(word, depth, levels)
                continue
            states = self.states[start:end]
            lowest, second_lowest = np.full(
                (2, end - start), _UNREACHABLE_COST << _SIZE_BITS
            )
            for size in range(1, self.matcher.longest[states].max() + 1):
                prefix_costs = self.best[levels[depth - size] :][: end - start]
                totals = (prefix_costs << _SIZE_BITS) + self.matcher.sized_costs[
                    size - 1
                ].take(states)
                np.minimum(second_lowest, np.maximum(lowest, totals), out=second_lowest)
                np.minimum(lowest, totals, out=lowest)
            self.best[start:end], self._stride[start:end] = (
                lowest >> _SIZE_BITS,
                lowest % 2**_SIZE_BITS,
            )
            self._detour[start:end] = (second_lowest >> _SIZE_BITS) - self.best[
                start:end
            ]

    def _step_alone(self, word: int, depth: int, levels: list[int]) -> None:
        """Run a scalar Viterbi step for one node, avoiding NumPy overhead when only a few long words remain."""
        node = levels[depth] + word
        edges = self.matcher.edges(self.states.item(node))
        totals = [
            (self.best.item(levels[depth - size] + word) + cost, size)
            for size, _, cost in edges
        ]
        (lowest, stride), (second_lowest, _), *_ = sorted(
            totals + [(_UNREACHABLE_COST, 0)] * 2
        )
        self.best[node], self._stride[node], self._detour[node] = (
            lowest,
            stride,
            second_lowest - lowest,
        )
