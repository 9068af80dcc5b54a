"""Top-k inner product search over several score windows, using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Each dimension has a list of candidates sorted by that component. A list is scanned in descending order if the
anchor's component is positive, in ascending order if it is negative, and skipped if it is zero. Each candidate
encountered is scored in full. The threshold, which is the score of the last components read, is an upper bound
for all unseen candidates, so a window is complete once the threshold is strictly below its k-th score.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from math import inf

import numpy as np

from pulselake.llm.integer_vectors import inner_products

_INITIAL_DEPTH = 8


@dataclass
class ScoreWindow:
    """Tracks in `best` the top `size` (score, id) pairs with scores between `lowest` and `highest`, inclusive."""

    size: int
    lowest: int | float = -inf
    highest: int | float = inf
    best: list[tuple[int, int]] = field(default_factory=list)

    @property
    def floor(self) -> int | float:
        """The minimum score that can still enter the top k. Inclusive, because ties are broken by id."""
        return self.best[-1][0] if len(self.best) == self.size else self.lowest

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge the candidates whose scores are in range into the current top k."""
        indices = np.flatnonzero((scores >= self.floor) & (scores <= self.highest))
        if len(indices) > self.size:
            indices = indices[
                scores[indices] >= np.partition(scores[indices], -self.size)[-self.size]
            ]
        candidates = [*self.best, *zip(scores[indices].tolist(), ids[indices].tolist())]
        self.best = sorted(candidates, key=lambda hit: (-hit[0], hit[1]))[: self.size]


class SortedLists:
    """Candidate `ids` and quantised `vectors`, with a sorted index for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self._ascending = np.argsort(vectors.T, axis=1)

    def fill(
        self, anchor: np.ndarray, eligible: np.ndarray, windows: Sequence[ScoreWindow]
    ) -> int:
        """Fill the windows with the top eligible candidates, and return the number of candidates scored.

        The scan depth doubles on each iteration. An all-zero anchor scans a single list, since all scores tie.
        """
        dims = np.flatnonzero(anchor) if anchor.any() else np.zeros(1, np.int64)
        is_descending = anchor[dims] > 0
        unseen, depth, num_scored = eligible.copy(), 0, 0
        active_windows = [
            window
            for window in windows
            if window.size > 0 and window.lowest <= window.highest
        ]
        while active_windows and unseen.any():
            scan_range = slice(depth, min(2 * depth + _INITIAL_DEPTH, len(unseen)))
            visited = np.zeros_like(unseen)
            visited[self._ascending[:, ::-1][dims[is_descending], scan_range]] = True
            visited[self._ascending[dims[~is_descending], scan_range]] = True
            new_indices = np.flatnonzero(visited & unseen)
            unseen[new_indices], depth, num_scored = (
                False,
                scan_range.stop,
                num_scored + len(new_indices),
            )

            scores = inner_products(self.vectors.take(new_indices, axis=0), anchor)
            ids = self.ids[new_indices]
            for window in active_windows:
                window.offer(scores, ids)
            last_read = self.vectors[
                self._ascending[dims, np.where(is_descending, -depth, depth - 1)], dims
            ]
            threshold = int(inner_products(last_read[None], anchor[dims])[0])
            active_windows = [
                window for window in active_windows if threshold >= window.floor
            ]
        return num_scored
