"""Prune candidate pairs outside a known search radius with a single matrix product."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from tabloom.models.neighbours.projection import (
    SAMPLE_ROWS,
    SKETCH_TOLERANCE,
    Projection,
)

# Up to this many features, a projection would loosen the bounds and barely speed up the matrix product.
MAX_UNPROJECTED_FEATURES = 64
# Number of cosine terms per coordinate, and the fraction of values clipped from each end of their range.
N_WAVES = 5
CLIPPED_FRACTION = 0.02
# Sums of terms up to this magnitude cannot overflow float32.
MAX_TERM = 1e30
# Pair distances are computed in chunks that fit in the CPU cache.
VALUES_PER_CHUNK = 1 << 15


class RoundedQueries(NamedTuple):
    """Float32 queries, with ``limits`` that bound the summed distance terms of float32 rows within the radius."""

    values: np.ndarray
    limits: np.ndarray
    term: np.ufunc

    def may_reach(
        self, rows: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the (query, float32 row) pairs that may be within the search radius."""
        sums = np.empty(len(row_idx), np.float32)
        ones = np.ones(rows.shape[1], np.float32)
        step = max(1, 2 * VALUES_PER_CHUNK // len(ones))
        with np.errstate(over="ignore", invalid="ignore"):
            for chunk in (
                slice(start, start + step) for start in range(0, len(row_idx), step)
            ):
                diffs = self.values.take(query_idx[chunk], axis=0)
                diffs -= rows.take(row_idx[chunk], axis=0)
                sums[chunk] = self.term(diffs, out=diffs) @ ones
        return np.flatnonzero(~(sums > self.limits.take(query_idx)))


class CandidateFilter:
    """Maps queries and rows to factors whose product is positive only if the row is outside the query's radius.

    The squared distance between two sketches is a lower bound on the points' squared Euclidean or Manhattan distance.
    The Manhattan bound follows from Bessel's inequality: for a and b in [0, 1], the terms
    2 (cos(pi n a) - cos(pi n b))^2 / (pi n)^2 sum to |a - b|. The filter is fitted on a sample of the rows, which
    affects only how many pairs it prunes.
    """

    def __init__(self, rows: np.ndarray, metric: str):
        sample = rows[:: math.ceil(len(rows) / SAMPLE_ROWS)]
        self._manhattan = metric == "manhattan"
        self._origin = np.median(sample, axis=0)
        self._projection = (
            Projection.fit(sample, metric)
            if rows.shape[1] > MAX_UNPROJECTED_FEATURES
            else None
        )
        with np.errstate(over="ignore", invalid="ignore"):
            coordinates = self._coordinates(sample)
            self._unit = np.median(np.abs(coordinates).max(axis=1)) or 1.0
            self._low, high = np.quantile(
                coordinates / self._unit,
                [CLIPPED_FRACTION, 1 - CLIPPED_FRACTION],
                axis=0,
            )
            self._span = high - self._low

    def row_factors(self, rows: np.ndarray) -> np.ndarray:
        """Return one factor vector per reference row."""
        with np.errstate(over="ignore", invalid="ignore"):
            sketches, sq_norms = self._sketches(self._coordinates(rows) / self._unit)
            return _augment_sketches(
                sketches, sq_norms, np.ones_like(sq_norms), sq_norms
            )

    def query_factors(self, queries: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Return one factor vector per query."""
        with np.errstate(over="ignore", invalid="ignore"):
            sketches, sq_norms = self._sketches(self._coordinates(queries) / self._unit)
            l1_norms = np.abs(queries - self._origin).sum(axis=1)
            limits = (
                (radius + SKETCH_TOLERANCE * (radius + l1_norms)) / self._unit
            ) ** (1 if self._manhattan else 2)
            limits = limits * (1 + _precision(sketches)) + 1 / MAX_TERM
            return _augment_sketches(
                -2 * sketches,
                np.ones_like(sq_norms),
                sq_norms - limits,
                sq_norms + limits,
            )

    def rounded(self, points: np.ndarray) -> np.ndarray:
        """Centre, scale and cast all features to float32, to recheck pairs that pass the matrix-product filter."""
        with np.errstate(over="ignore", invalid="ignore"):
            return np.divide(
                points - self._origin,
                self._unit,
                out=np.empty(points.shape, np.float32),
            )

    def rounded_queries(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> RoundedQueries:
        """Return float32 queries and their distance limits. Queries too large for float32 get an infinite limit."""
        values = self.rounded(queries)
        term = np.abs if self._manhattan else np.square
        with np.errstate(over="ignore", invalid="ignore"):
            l1_norms = np.abs(values).sum(axis=1).astype(np.float64)
            limits = (
                radius / self._unit + 4 * float(np.finfo(np.float32).eps) * l1_norms
            ) * (1 + _precision(values))
            limits = np.where(
                limits + l1_norms < math.sqrt(MAX_TERM),
                term(limits) + 1 / MAX_TERM,
                np.inf,
            )
        return RoundedQueries(values, limits, term)

    def _coordinates(self, points: np.ndarray) -> np.ndarray:
        return (
            self._projection.sketch(points)
            if self._projection
            else points - self._origin
        )

    def _sketches(self, coordinates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sketches and their squared norms, reduced to allow for rounding error in the product."""
        sketches = self._waves(coordinates) if self._manhattan else coordinates
        return sketches, np.einsum("ij,ij->i", sketches, sketches) * (
            1 - _precision(sketches)
        )

    def _waves(self, coordinates: np.ndarray) -> np.ndarray:
        normalised = np.clip(
            (coordinates - self._low) / np.where(self._span > 0, self._span, 1), 0, 1
        )
        cosines = [1, np.cos(np.pi * normalised)]
        while len(cosines) <= N_WAVES:
            cosines.append(2 * cosines[1] * cosines[-1] - cosines[-2])
        return np.hstack(
            [
                cosines[n] * (np.sqrt(2 * self._span) / (np.pi * n))
                for n in range(1, N_WAVES + 1)
            ]
        )


def _precision(sketches: np.ndarray) -> float:
    return 4 * (sketches.shape[1] + 8) * float(np.finfo(np.float32).eps)


def _augment_sketches(
    sketches: np.ndarray, first: np.ndarray, second: np.ndarray, magnitude: np.ndarray
) -> np.ndarray:
    """Append two columns to the sketches. Rows too large for float32 are zeroed, so they are never pruned."""
    factors = np.concatenate(
        [sketches, first[:, None], second[:, None]], axis=1, dtype=np.float32
    )
    factors[~(magnitude < MAX_TERM)] = 0
    return factors
