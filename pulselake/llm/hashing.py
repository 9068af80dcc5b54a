"""Vectorised NumPy hashing of words and n-grams across batches of texts. All arithmetic is modulo 2**64."""

from collections.abc import Sequence

import numpy as np

_BASE = 0x9E3779B97F4A7C15
# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix in which every output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


class RollingHash:
    """A Rabin-Karp rolling hash that uses prefix sums to hash any span of a sequence in constant time."""

    def __init__(self, symbols: np.ndarray):
        self._size = len(symbols)
        powers = np.cumprod(np.full(self._size + 1, _BASE, np.uint64))
        self._sums = np.zeros(self._size + 1, np.uint64)
        np.cumsum((symbols + np.uint64(1)) * powers[:-1], out=self._sums[1:])
        self._inverse_powers = powers[::-1] * np.uint64(
            pow(_BASE, -self._size - 1, 2**64)
        )

    def spans(
        self, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each span. A hash depends only on the span's symbols, not on its position."""
        return mix64(
            (self._sums[stops] - self._sums[starts]) * self._inverse_powers[starts]
        )

    def grams(self, length: int) -> np.ndarray:
        """Return the hashes of all n-grams of the given length, in order."""
        return self.spans(slice(max(self._size - length + 1, 0)), slice(length, None))


def code_points(text: str) -> np.ndarray:
    """Return the text as an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def count_runs_per_text(starts: np.ndarray, texts: Sequence[str | bytes]) -> np.ndarray:
    """Count the runs in each text, given their start offsets in the texts joined by single-character separators."""
    return np.diff(
        np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts])), prepend=0
    )
