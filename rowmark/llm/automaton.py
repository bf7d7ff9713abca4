"""A smoothed n-gram model as a weighted automaton with failure arcs, for one block of text.

Each state is a history seen in the training text. Each arc consumes a word observed after that
history and is weighted by its smoothed probability. If no arc matches, the failure arc applies the
backoff weight and drops the history's oldest word. See Allauzen, Mohri and Roark, "Generalized
algorithms for constructing statistical language models" (2003).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Codes of the start and end markers around each text. Word codes begin at ``FIRST_WORD``.
START, END, FIRST_WORD = 0, 1, 2

_ROOT = 0
_LANE_TOKENS = 256


class TokenStream(NamedTuple):
    """Concatenated texts with start and end markers, as ``codes`` indexing the word ``hashes``."""

    codes: np.ndarray
    hashes: np.ndarray

    def starts(self) -> np.ndarray:
        return np.flatnonzero(self.codes == START)

    def lengths(self) -> np.ndarray:
        return np.diff(self.starts(), append=len(self.codes))

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and 64-bit key of each n-gram contained in a single text."""
        offsets = np.arange(len(self.codes)) - np.repeat(self.starts(), self.lengths())
        positions = np.flatnonzero(offsets >= order - 1)
        keys = np.zeros(len(positions), np.uint64)
        for lag in reversed(range(order)):
            keys = _mix64(keys + self.hashes[self.codes[positions - lag]])
        return positions, keys


class Smoothing(NamedTuple):
    """Additive smoothing for unigrams, with a Dirichlet prior for each higher order.

    P(w | h) = (c(hw) + prior * P(w | shorter h)) / (c(h) + prior), following MacKay and Peto, "A
    hierarchical Dirichlet language model" (1995). Only counts are needed, so the continuations of
    a history never have to be grouped in one task, however frequent that history is.
    """

    n_tokens: int
    n_distinct: int
    added: float
    prior: float

    def of_words(self, counts: np.ndarray) -> np.ndarray:
        """Return smoothed unigram probabilities, treating all unknown words as one extra word."""
        return (counts + self.added) / (
            self.n_tokens + self.added * (self.n_distinct + 1)
        )


class BackoffAutomaton:
    """The subset of the corpus automaton needed to score ``stream``.

    ``counts[n - 1]`` holds the corpus count of each distinct n-gram in the stream, sorted by key.
    """

    def __init__(
        self, stream: TokenStream, counts: Sequence[np.ndarray], smoothing: Smoothing
    ):
        self.order = len(counts)
        self._n_words = len(stream.hashes)
        # Node 0 is the empty history. Every other node represents an n-gram and its final arc.
        node_counts = np.concatenate([[0], *counts])
        sources, words, suffixes = np.zeros((3, len(node_counts)), np.int32)
        probabilities = np.ones(len(node_counts))
        prev_nodes = np.zeros(len(stream.codes), np.int32)
        n_nodes = 1
        for order, ngram_counts in enumerate(counts, 1):
            positions, keys = stream.ngrams(order)
            nodes = n_nodes + np.unique(keys, return_inverse=True)[1]
            sources[nodes], suffixes[nodes] = (
                prev_nodes[positions - 1],
                prev_nodes[positions],
            )
            words[nodes] = stream.codes[positions]
            level = slice(n_nodes, n_nodes + len(ngram_counts))
            if order == 1:
                probabilities[level] = smoothing.of_words(ngram_counts)
                self.token_counts = node_counts[nodes]
            else:
                smoothed = (
                    ngram_counts + smoothing.prior * probabilities[suffixes[level]]
                )
                probabilities[level] = smoothed / (
                    node_counts[sources[level]] + smoothing.prior
                )
            prev_nodes[positions], n_nodes = nodes, level.stop

        # Highest-order n-grams and unknown words are not states; their arcs target their suffixes.
        is_state = (node_counts > 0) & (np.arange(n_nodes) < level.start)
        arcs = 1 + np.flatnonzero((node_counts[1:] > 0) | (sources[1:] == _ROOT))
        arcs = arcs[np.argsort(self._arc_key(sources[arcs], words[arcs]))]
        self._arc_keys = self._arc_key(sources[arcs], words[arcs])
        self._arc_targets = np.where(is_state[arcs], arcs, suffixes[arcs])
        self._arc_weights = np.log10(probabilities[arcs])
        self._failure_targets = suffixes
        self._failure_weights = np.log10(
            smoothing.prior / (node_counts + smoothing.prior)
        )

    def walk(self, codes: np.ndarray) -> np.ndarray:
        """Scan the stream from left to right and return each token's log10 probability.

        The stream is split into vectorised lanes, so a long text takes no more steps than a short
        one. Each lane warms up on the tokens just before it, so it starts in exactly the state
        that the previous lane ends in.
        """
        weights = np.zeros(len(codes))
        lane_starts = np.arange(0, len(codes), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT)
        for step in range(1 - self.order, _LANE_TOKENS):
            lanes = np.flatnonzero(
                (lane_starts + step >= 0) & (lane_starts + step < len(codes))
            )
            positions = lane_starts[lanes] + step
            states[lanes], step_weights = self._read(states[lanes], codes[positions])
            if step >= 0:
                weights[positions] = step_weights
        return weights

    def _read(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Follow failure arcs until an arc matches the word. The root has an arc for every word."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            lookup_keys = self._arc_key(states[pending], words[pending])
            arcs = np.searchsorted(self._arc_keys, lookup_keys, side="right") - 1
            has_arc = self._arc_keys[arcs] == lookup_keys
            matched = pending[has_arc]
            arcs = arcs[has_arc]
            pending = pending[~has_arc]
            weights[matched] += self._arc_weights[arcs]
            states[matched] = self._arc_targets[arcs]
            weights[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failure_targets[states[pending]]
        return states, weights

    def _arc_key(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._n_words + words


def _mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection whose output bits depend on every input bit."""
    keys = (keys ^ (keys >> 30)) * 0xBF58476D1CE4E5B9
    keys = (keys ^ (keys >> 27)) * 0x94D049BB133111EB
    return keys ^ (keys >> 31)
