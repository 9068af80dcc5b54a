"""Word shingling and tensored MinHash LSH keys (Andoni and Indyk, FOCS 2006).

Standard banding computes independent minhashes for each hash table. Tensoring computes a small set of
half keys per text and uses each pair of them as the key of one table: 20 half keys of four minhashes
give 190 tables from 80 minhashes, where standard banding would need 1,520.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import count

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql import functions as F

from pulselake.llm import stretches
from pulselake.llm.hashing import RollingHash, mix64, find_runs, count_runs_per_text

_WORD_BYTE_TABLE = np.array([not bytes([code]).isspace() for code in range(256)])


def shingles(text: str, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ASCII-lowercased shingles of `width` words. A shorter text yields a single shingle."""
    words = text.encode().lower().split()
    return set(zip(*[words[start:] for start in range(min(width, len(words)))]))


def shingle_hashes(texts: Sequence[str], width: int) -> list[np.ndarray]:
    """Return the 64-bit hashes of each text's `shingles`."""
    encoded_texts = [text.encode().lower() for text in texts]
    word_hashes, word_counts = _word_hashes(encoded_texts)
    word_hashes = RollingHash(word_hashes)
    hash_sets = []
    start = 0
    for size in word_counts.tolist():
        span = max(min(width, size), 1)
        hashes = np.sort(
            word_hashes.spans(
                slice(start, start + size - span + 1),
                slice(start + span, start + size + 1),
            )
        )
        hash_sets.append(np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))
        start += size
    return hash_sets


def _word_hashes(encoded_texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all texts and the word count of each text."""
    hashes, word_counts = [], 0
    for offset, chunk in stretches.chunk_at_whitespace(b" ".join(encoded_texts)):
        byte_values = np.frombuffer(chunk, np.uint8)
        starts, stops = find_runs(_WORD_BYTE_TABLE.take(byte_values))
        hashes.append(RollingHash(byte_values).spans(starts, stops))
        word_counts += count_runs_per_text(offset + starts, encoded_texts)
    return np.concatenate(hashes), word_counts


@dataclass(frozen=True)
class TensoredBands:
    """LSH scheme in which two sets collide in a table if and only if at least two of their half keys match."""

    halves: int
    hashes_per_half: int

    @classmethod
    def for_similarity(cls, similarity: float, max_miss_rate: float) -> "TensoredBands":
        """Return the scheme with the fewest half keys that satisfies `max_miss_rate` at this Jaccard similarity."""
        hashes_per_half = 4 if similarity >= 0.75 else 2
        candidates = (cls(halves, hashes_per_half) for halves in count(2))
        return next(
            bands
            for bands in candidates
            if bands.miss_rate(similarity) <= max_miss_rate
        )

    def miss_rate(self, similarity: float) -> float:
        """Return the false negative rate: the probability that two sets of this similarity share no table key."""
        match_prob = similarity**self.hashes_per_half
        return (1 - match_prob) ** (self.halves - 1) * (
            1 + (self.halves - 1) * match_prob
        )

    def half_keys(self, hash_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute one row of half keys per set of hashes. Half keys at different positions never match."""
        values = np.concatenate([*hash_sets, np.zeros(1, np.uint64)]).astype(np.uint32)
        offsets = np.cumsum([0, *map(len, hash_sets)])
        seeds = mix64(
            np.arange(1, self.halves * self.hashes_per_half + 1, dtype=np.uint64)
        )
        # Multiplying by an odd number permutes the values, which are already effectively random.
        minima = np.array(
            [
                np.minimum.reduceat(values * odd, offsets)[:-1]
                for odd in (seeds | 1).astype(np.uint32)
            ]
        )
        return (
            mix64(minima + seeds[:, None])
            .reshape(self.halves, self.hashes_per_half, -1)
            .sum(axis=1)
            .T.view(np.int64)
        )

    def table_keys(self, half_keys: Column) -> Column:
        """Build a table key for every pair in `half_keys`, a sorted subset of one set's half keys."""

        def hash_pairs(half_key: Column, index: Column) -> Column:
            return F.transform(
                F.slice(half_keys, index + 2, self.halves),
                lambda other: F.xxhash64(half_key, other),
            )

        return F.flatten(F.transform(half_keys, hash_pairs))


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and cost limits for near-duplicate detection.

    Attributes:
        threshold: Minimum Jaccard similarity for two sets to match, compared without rounding.
        shingle_words: Number of words per shingle. Words are split on ASCII whitespace.
        max_miss_rate: Maximum probability that a pair exactly at the threshold fails to become a candidate.
        shingles_per_block: Approximate maximum number of shingles in each of the two blocks being compared.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    max_miss_rate: float = 1e-5
    shingles_per_block: int = 100_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    @cached_property
    def bands(self) -> TensoredBands:
        """The banding scheme needed to satisfy `max_miss_rate`."""
        return TensoredBands.for_similarity(self.threshold, self.max_miss_rate)

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as numerator and denominator."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def is_reached(
        self, left_size: ArrayLike, right_size: ArrayLike, diff_size: ArrayLike
    ) -> bool | np.ndarray:
        """Check the threshold given the sizes of two sets and their symmetric difference, element-wise for arrays."""
        numerator, denominator = self.ratio
        return denominator * (left_size + right_size - diff_size) >= numerator * (
            left_size + right_size + diff_size
        )
