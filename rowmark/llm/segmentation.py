"""Subword lattices that sum over all segmentations of a word using the forward algorithm."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rowmark.llm.text import find_run_bounds, concat_text_bytes

# Approximate number of input bytes per lattice, which bounds memory use per task.
_LATTICE_BYTES = 100_000


class PieceTrie:
    """A trie of reversed byte-level vocabulary pieces, for finding all pieces ending at a position.

    Each node has a 256-bit bitmap of its outgoing bytes. Children are numbered in bitmap order, so
    a child is located by a popcount of the preceding bits instead of a search.
    """

    def __init__(self, ranks: dict[bytes, int]):
        if sum(len(piece) == 1 for piece in ranks) < 256:
            raise ValueError("the vocabulary must have a piece for every single byte")
        self.n_pieces = max(ranks.values()) + 1
        suffixes = {piece[start:] for piece in ranks for start in range(len(piece))}
        suffixes = sorted(suffixes, key=lambda suffix: (len(suffix), suffix[::-1]))
        nodes = {suffix: node for node, suffix in enumerate([b"", *suffixes])}
        bit_indices = np.array(
            [nodes[suffix[1:]] * 256 + suffix[0] for suffix in suffixes], np.uint64
        )
        self._bits = np.zeros(len(nodes) * 256 // 64, np.uint64)
        np.bitwise_or.at(self._bits, bit_indices // 64, 1 << bit_indices % 64)
        counts = np.bitwise_count(self._bits)
        self._n_before = np.cumsum(counts, dtype=np.int32) - counts
        self.pieces = np.array(
            [-1, *(ranks.get(suffix, -1) for suffix in suffixes)], np.int32
        )

    def extend(
        self, nodes: np.ndarray, prev_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the nodes that have a child for their byte, and those child nodes."""
        blocks = nodes * 4 + (prev_bytes >> 6)
        prefix_bits = self._bits.take(blocks) << (63 - (prev_bytes & 63))
        has_child = prefix_bits >= 1 << 63
        return (
            has_child,
            (self._n_before.take(blocks) + np.bitwise_count(prefix_bits))[has_child],
        )


class Lattice:
    """A lattice of all piece matches in a batch of words, each prefixed with a space.

    Each node is the position after a byte. Nodes are ordered by depth within the word, then by
    word, so each forward step is vectorized across words. The last node is the shared start node.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, trie: PieceTrie):
        data = np.insert(data, offsets[:-1], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        depths = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
        by_depth = np.argsort(depths, kind="stable")
        node_after = np.empty_like(by_depth)
        node_after[by_depth] = np.arange(len(data))
        node_before = np.where(depths > 0, np.roll(node_after, 1), len(data))

        edges = []
        ends = np.arange(len(data))
        match_starts = by_depth
        trie_nodes = np.zeros(len(data), np.int32)
        while len(ends):
            has_child, trie_nodes = trie.extend(trie_nodes, data[match_starts])
            ends = ends[has_child]
            match_starts = match_starts[has_child]
            pieces = trie.pieces[trie_nodes]
            is_piece = pieces >= 0
            can_extend = depths[match_starts] > 0
            edges.append(
                (ends[is_piece], node_before[match_starts[is_piece]], pieces[is_piece])
            )
            ends = ends[can_extend]
            match_starts = match_starts[can_extend] - 1
            trie_nodes = trie_nodes[can_extend]
        ends, starts, pieces = map(np.concatenate, zip(*edges))
        by_end = np.argsort(ends, kind="stable")
        self._ends = ends[by_end]
        self._starts = starts[by_end]
        self._pieces = pieces[by_end]
        self._first_edges = np.append(0, np.cumsum(np.bincount(ends)))
        self._steps = list(pairwise([0, *np.cumsum(np.bincount(depths)).tolist()]))
        self._finals = node_after[offsets[1:] - 1]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log probability under each model, marginalized over segmentations.

        ``log_probabilities`` has one row per piece and one column per model.
        """
        return self._forward(log_probabilities)[self._finals]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under the posterior over segmentations."""
        forward = self._forward(log_probabilities)
        edge_scores = forward[self._starts] + log_probabilities[self._pieces]
        edge_counts = np.exp(edge_scores - forward[self._ends])
        node_counts = np.zeros(len(forward))
        node_counts[self._finals] = word_counts
        for low, high in reversed(self._steps):
            edges = slice(self._first_edges[low], self._first_edges[high])
            edge_counts[edges] *= node_counts[self._ends[edges]]
            node_counts[self._starts[edges]] += edge_counts[edges]
        return np.bincount(self._pieces, edge_counts, len(log_probabilities))

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros((len(self._first_edges), *log_probabilities.shape[1:]))
        for low, high in self._steps:
            offsets = self._first_edges[low : high + 1]
            edges = slice(offsets[0], offsets[-1])
            edge_scores = forward.take(self._starts[edges], axis=0)
            edge_scores += log_probabilities.take(self._pieces[edges], axis=0)
            forward[low:high] = np.logaddexp.reduceat(
                edge_scores, offsets[:-1] - offsets[0]
            )
        return forward


def iter_lattices(words: pa.Array, trie: PieceTrie) -> Iterator[tuple[slice, Lattice]]:
    """Yield a ``(slice, lattice)`` pair for each consecutive slice of ``words``."""
    data, offsets = concat_text_bytes(words)
    for start, stop in pairwise(find_run_bounds(offsets[:-1] // _LATTICE_BYTES)):
        slice_offsets = offsets[start : stop + 1]
        yield slice(start, stop), Lattice(
            data[slice_offsets[0] : slice_offsets[-1]],
            slice_offsets - slice_offsets[0],
            trie,
        )
