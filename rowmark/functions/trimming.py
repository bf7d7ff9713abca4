"""Iterative outlier trimming in exact integer arithmetic, so rounding never affects a decision.

This module is pickled by value and shipped to the executors, so it has no other library imports.
"""

import math
import sys
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Every double is an integer multiple of 2 ** -_UNIT_BITS.
_UNIT_BITS = 1126
_MANTISSA_BITS = 53


class Digest(NamedTuple):
    """Exact moments of a set of values, plus its lowest and highest values with their counts.

    ``values`` is sorted ascending. Any omitted values lie between its lower and upper halves.
    """

    n: int
    total: int
    squares: int
    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, counts: np.ndarray) -> "Digest":
        fractions, exponents = np.frexp(values)
        min_exponent = int(exponents.min(initial=0))
        mantissas = np.ldexp(fractions, _MANTISSA_BITS).astype(np.int64)
        scaled = mantissas.astype(object) << (exponents - min_exponent).astype(object)
        weighted = scaled * counts.astype(object)
        shift = min_exponent - _MANTISSA_BITS + _UNIT_BITS
        total = weighted.sum() << shift
        squares = (weighted * scaled).sum() << 2 * shift
        return cls(int(counts.sum()), total, squares, values, counts)

    def followed_by(self, higher: "Digest", tail_size: int) -> "Digest":
        middle = slice(tail_size, -tail_size)
        values = np.delete(np.append(self.values, higher.values), middle)
        counts = np.delete(np.append(self.counts, higher.counts), middle)
        return Digest(
            *(left + right for left, right in zip(self[:3], higher[:3])), values, counts
        )

    def without(self, drop_mask: np.ndarray) -> "Digest":
        removed = Digest.of(self.values[drop_mask], self.counts[drop_mask])
        moments = (left - right for left, right in zip(self[:3], removed[:3]))
        return Digest(*moments, self.values[~drop_mask], self.counts[~drop_mask])

    def bounds(self, z: float) -> tuple[float, float]:
        """Return mean +/- ``z`` standard deviations, clamped to the data and rounded inwards."""
        low = float(self.values[0])
        high = float(self.values[-1])
        if low == high:
            return low, high
        scatter = self.n * (self.n * self.squares - self.total**2)
        half_width = math.isqrt(Fraction(z) ** 2 * scatter // (self.n - 1))
        lower_bound = max(Fraction(self.total - half_width, self.n << _UNIT_BITS), low)
        upper_bound = min(Fraction(self.total + half_width, self.n << _UNIT_BITS), high)
        return -_round_down(-lower_bound), _round_down(upper_bound)


class TrimResult(NamedTuple):
    """The trimming result. Unless ``is_settled``, only the pass count and bounds are valid."""

    is_settled: bool
    n_passes: int
    n_kept: int
    kept_mean: float
    kept_min: float
    kept_max: float


def trim(digest: Digest, z: float) -> TrimResult:
    """Trim outliers until convergence, or until a bound reaches values omitted from the digest."""
    half = len(digest.values) // 2
    is_partial = digest.counts.sum() < digest.n
    lower_tail_max = digest.values[half - 1]
    upper_tail_min = digest.values[half]
    n_passes = 0
    while True:
        low, high = digest.bounds(z)
        is_outlier = (digest.values < low) | (digest.values > high)
        converged = not is_outlier.any()
        n_passes += not converged
        if converged or (
            is_partial and (low > lower_tail_max or high < upper_tail_min)
        ):
            mean = digest.total / (digest.n << _UNIT_BITS)
            return TrimResult(converged, n_passes, digest.n, mean, low, high)
        digest = digest.without(is_outlier)


def _round_down(number: Fraction | float) -> float:
    nearest = float(number)
    return math.nextafter(nearest, -math.inf) if nearest > number else nearest
