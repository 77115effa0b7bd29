"""Threshold algorithm (Fagin, Lotem and Naor, 2003) for top-k integer inner product search within score ranges."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The sorted lists are scanned in rounds: first to this fraction of their length, then GROWTH_FACTOR times as deep each round.
INITIAL_SCAN_FRACTION = 1 / 256
GROWTH_FACTOR = 4


class ScoreWindow:
    """Running top ``k`` candidates with scores from ``low`` to ``high`` inclusive, in descending score order."""

    def __init__(self, low: int, high: int, k: int):
        self._low, self._high, self._k = low, high, k
        self.rows = np.zeros(0, np.intp)
        self.scores = np.zeros(0, np.int64)

    @property
    def bar(self) -> int:
        """Minimum score needed to enter the top k. Inclusive, because ties go to the lower row index."""
        return int(self.scores[-1]) if len(self.rows) == self._k else self._low

    def is_open(self, threshold: float) -> bool:
        """Return whether a candidate scoring at most ``threshold`` could still enter the top k."""
        return min(threshold, self._high) >= self.bar

    def offer(self, rows: np.ndarray, scores: np.ndarray) -> None:
        (in_range,) = ((scores >= self.bar) & (scores <= self._high)).nonzero()
        rows = np.concatenate([self.rows, rows[in_range]])
        scores = np.concatenate([self.scores, scores[in_range]])
        top_k = np.lexsort((rows, -scores))[: self._k]
        self.rows, self.scores = rows[top_k], scores[top_k]


class SortedLists:
    """Index of integer vectors with one list of row indices per dimension, sorted by descending component."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._lists = np.argsort(-np.ascontiguousarray(vectors.T), axis=1)

    def search(
        self, anchor: np.ndarray, windows: Sequence[ScoreWindow], eligible: np.ndarray
    ) -> int:
        """Fill each window with its exact top k among the eligible rows, and return the number of rows scored.

        A list is scanned in descending order where the anchor's component is positive, and ascending where negative.
        Every visited row is fully scored. The threshold, the score of the last components read, is an upper bound for
        all unseen rows, so a window is complete once the threshold is strictly below its minimum score (``bar``).
        """
        n_rows = len(self._vectors)
        is_unseen = eligible.copy()
        # All rows tie for a zero anchor, so scanning any single list is enough to visit them all.
        positive_dims = np.flatnonzero(anchor > 0 if anchor.any() else [True])
        negative_dims = np.flatnonzero(anchor < 0)
        depth, threshold, n_scored = 0, np.inf, 0
        while is_unseen.any() and (
            windows := [window for window in windows if window.is_open(threshold)]
        ):
            start = depth
            depth = min(
                n_rows,
                max(GROWTH_FACTOR * depth, int(INITIAL_SCAN_FRACTION * n_rows), 1),
            )
            is_visited = np.zeros(n_rows, bool)
            is_visited[self._lists[positive_dims, start:depth]] = True
            is_visited[self._lists[negative_dims, n_rows - depth : n_rows - start]] = (
                True
            )
            (rows,) = (is_visited & is_unseen).nonzero()
            is_unseen[rows], n_scored = False, n_scored + len(rows)
            scores = np.einsum(
                "rd,d->r", self._vectors.take(rows, axis=0), anchor
            ).astype(np.int64)
            for window in windows:
                window.offer(rows, scores)
            last_read = np.where(
                anchor < 0, self._lists[:, n_rows - depth], self._lists[:, depth - 1]
            )
            threshold = int(self._vectors[last_read, np.arange(len(anchor))] @ anchor)
        return n_scored
