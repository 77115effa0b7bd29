"""Distance computation and nearest-neighbour search within one tile."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np

from tabloom.models.flags import set_places
from tabloom.models.neighbours.projection import (
    SKETCH_TOLERANCE,
    PrincipalAxis,
    Projection,
)
from tabloom.models.neighbours.sieve import VALUES_PER_CHUNK, CandidateFilter

METRICS = ("euclidean", "manhattan")
DISTANCE_DECIMALS = 9
# Distances that differ by less than this can round to a tie.
TIE_TOLERANCE = 10.0**-DISTANCE_DECIMALS
VALUES_PER_STEP = 1 << 18
# Number of seed candidates per neighbour used to set a query's search radius.
SEEDS_PER_NEIGHBOUR = 4
# Number of rows in a tile used to initialise the search radii. The rest go through the candidate filter.
SEED_ROWS = 1024
# Points are sketched and multiplied in batches that fit in the CPU cache.
QUERIES_PER_BATCH = 512
ROWS_PER_BATCH = 384
# Search radii are tightened after each run of batches. A run has this many times the rows processed so far,
# capped at MAX_RUN_ROWS.
RUN_GROWTH = 3
MAX_RUN_ROWS = 1 << 15
# If more than this fraction of the rows pass a query's sketch filter, screening all rows in single precision is
# cheaper than computing exact distances to the candidates.
DENSE_CANDIDATE_FRACTION = {"euclidean": 1 / 8, "manhattan": 1 / 4}


class Points(NamedTuple):
    """Feature vectors with their unique keys and folds. Rows in a query's own fold are excluded as neighbours."""

    keys: np.ndarray
    folds: np.ndarray
    values: np.ndarray

    def take(self, indexer: slice | np.ndarray) -> Points:
        return Points(*(column[indexer] for column in self))


class RowBatch(NamedTuple):
    """Rows from one fold, prepared for the candidate filter, with their bounding interval on the principal axis."""

    positions: np.ndarray
    factors: np.ndarray
    rounded: np.ndarray
    fold: int
    low: float
    high: float

    @classmethod
    def of(
        cls,
        rows: Points,
        indices: np.ndarray,
        prefilter: CandidateFilter,
        intervals: np.ndarray,
    ) -> RowBatch:
        values, fold, (lows, highs) = (
            rows.values[indices],
            rows.folds[indices[0]],
            intervals[:, indices],
        )
        return cls(
            indices,
            prefilter.row_factors(values),
            prefilter.rounded(values),
            fold,
            lows.min(),
            highs.max(),
        )


def paired_distances(left: np.ndarray, right: np.ndarray, metric: str) -> np.ndarray:
    """Return the distance from each row of ``left`` to the corresponding row of ``right``."""
    diffs = left - right
    if metric == "manhattan":
        return np.abs(diffs, out=diffs).sum(axis=1)
    return np.sqrt(np.square(diffs, out=diffs).sum(axis=1))


def distance_matrix(rows: np.ndarray, centres: np.ndarray, metric: str) -> np.ndarray:
    """Return the distance from every row to every centre. Assumes a bounded number of centres."""
    if metric == "manhattan":
        chunks = np.array_split(rows, 1 + rows.size // VALUES_PER_CHUNK)
        return np.hstack(
            [
                [paired_distances(chunk, centre, metric) for centre in centres]
                for chunk in chunks
            ]
        ).T
    rows, centres = rows - centres[0], centres - centres[0]
    squared = (
        np.square(rows).sum(axis=1)[:, None]
        + np.square(centres).sum(axis=1)
        - 2 * rows @ centres.T
    )
    return np.sqrt(np.maximum(squared, 0))


class DistanceEstimator:
    """Fast single-precision estimates of the distances to a fixed set of rows, with error bounds.

    Euclidean estimates are squared distances.
    """

    def __init__(self, rows: np.ndarray, metric: str):
        self._manhattan = metric == "manhattan"
        self._origin = (
            rows.min(axis=0) if self._manhattan else np.median(rows[:64], axis=0)
        )
        self._unit = np.abs(rows - self._origin).max() or 1.0
        scaled = (rows - self._origin) / self._unit
        self._columns = np.ascontiguousarray(scaled.T, dtype=np.float32)
        self._norms = self._norm(scaled)
        self._precision = 2 * (rows.shape[1] + 8) * np.finfo(np.float32).eps

    def lower_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return a (query, row) matrix of lower bounds in scaled units, with NaN where single precision overflows."""
        scaled = (queries - self._origin) / self._unit
        scaled_f32 = scaled.astype(np.float32)
        lower = (
            -2 * self._shared_mass(scaled_f32)
            if self._manhattan
            else (-2 * scaled_f32) @ self._columns
        )
        query_norms = self._norm(scaled)
        lower += (query_norms - self._error(query_norms))[:, None]
        lower += self._norms - self._error(self._norms)
        return lower

    def upper_bounds(self, queries: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Return the upper bounds that correspond to these queries' lower bounds."""
        query_norms = self._norm((queries - self._origin) / self._unit)
        return lower + 2 * (
            self._error(query_norms)[:, None] + self._error(self._norms)
        )

    def widened(
        self, bounds: np.ndarray | float, distance: np.ndarray | float
    ) -> np.ndarray:
        """Widen ``bounds`` by a ``distance`` given in the original units."""
        margin = distance / self._unit
        return (
            bounds + margin
            if self._manhattan
            else np.square(np.sqrt(bounds, dtype=np.float64) + margin)
        )

    def _error(self, norms: np.ndarray) -> np.ndarray:
        return norms * self._precision + np.finfo(np.float32).tiny

    def _norm(self, scaled: np.ndarray) -> np.ndarray:
        return (
            (np.abs(scaled) if self._manhattan else np.square(scaled))
            .sum(axis=1)
            .astype(np.float32)
        )

    def _shared_mass(self, queries: np.ndarray) -> np.ndarray:
        """Sum min(query, row) over each query's positive features.

        For b >= 0, |a - b| equals |a| + b, minus 2 * min(a, b) if a > 0, so a query's zeros can be skipped.
        """
        overlap = np.empty((len(queries), self._columns.shape[1]), np.float32)
        for out_row, query in zip(overlap, queries):
            positive = np.flatnonzero(query > 0)
            columns = self._columns[positive]
            np.minimum(columns, query[positive, None], out=columns).sum(
                axis=0, out=out_row
            )
        return overlap


class TileSearch:
    """Filter-and-refine k-NN search over a fixed set of rows (Seidl and Kriegel, 1998).

    Sketches give a lower bound for every pair. Exact distances are computed for a query's most promising rows, and
    the k-th smallest becomes its search radius. Only rows whose bound is within that radius are then compared on
    all features.
    """

    def __init__(self, rows: Points, k: int, metric: str):
        self._rows = rows
        self._k = k
        self._metric = metric
        self._projection = Projection.fit(rows.values, metric)
        with np.errstate(over="ignore", invalid="ignore"):
            self._sketches = DistanceEstimator(
                self._projection.sketch(rows.values), metric
            )

    def within_reach(self, queries: Points) -> np.ndarray:
        """Return a (query, row) mask of the candidate neighbours that remain after pruning by sketch lower bounds."""
        same_fold = queries.folds[:, None] == self._rows.folds
        with np.errstate(over="ignore", invalid="ignore"):
            lower = self._sketches.lower_bounds(self._projection.sketch(queries.values))
            np.putmask(lower, same_fold, np.inf)
            radii = self._reach(queries, lower) + TIE_TOLERANCE
            radii += SKETCH_TOLERANCE * (
                radii
                + paired_distances(
                    queries.values, self._projection.origin, self._metric
                )
            )
            thresholds = np.nextafter(
                self._sketches.widened(0.0, radii).astype(np.float32), np.inf
            )
            return ~(same_fold | (lower > thresholds[:, None]))

    def nearest(self, queries: Points) -> tuple[np.ndarray, ...]:
        """Return (query index, row index, distance) arrays for the nearest rows, sorted by query and distance."""
        is_candidate = self.within_reach(queries)
        n_candidates = np.fromiter(map(np.count_nonzero, is_candidate), int)
        is_dense = (
            n_candidates
            > DENSE_CANDIDATE_FRACTION[self._metric] * len(self._rows.keys) + self._k
        )
        if is_dense.any():
            is_candidate[is_dense] &= self._screened(queries.take(is_dense))
        query, row = np.divmod(np.flatnonzero(is_candidate), len(self._rows.keys))
        return _select_top_k(
            self._rows, self._k, query, row, self._measured(queries, query, row)
        )

    def _reach(self, queries: Points, lower: np.ndarray) -> np.ndarray:
        """Return a search radius for each query that contains at least ``k`` rows.

        Rows are split into round-robin groups, and the row with the smallest lower bound in each is used as a seed.
        """
        n_queries, n_rows = lower.shape
        n_seeds = min(SEEDS_PER_NEIGHBOUR * self._k, n_rows)
        if n_seeds < self._k:
            return np.full(n_queries, np.inf)
        grouped_bounds = lower[:, : n_rows - n_rows % n_seeds].reshape(
            n_queries, -1, n_seeds
        )
        row = (grouped_bounds.argmin(axis=1) * n_seeds + np.arange(n_seeds)).ravel()
        query = np.repeat(np.arange(n_queries), n_seeds)
        distance = np.where(
            queries.folds[query] == self._rows.folds[row],
            np.inf,
            self._measured(queries, query, row),
        )
        return np.partition(distance.reshape(n_queries, n_seeds), self._k - 1, axis=1)[
            :, self._k - 1
        ]

    @cached_property
    def _screen(self) -> DistanceEstimator:
        return DistanceEstimator(self._rows.values, self._metric)

    def _screened(self, queries: Points) -> np.ndarray:
        """Return a (query, row) mask of candidate neighbours, using single-precision distances on all features."""
        with np.errstate(over="ignore", invalid="ignore"):
            lower = self._screen.lower_bounds(queries.values)
            upper = self._screen.upper_bounds(queries.values, lower)
            upper[queries.folds[:, None] == self._rows.folds] = np.inf
            radii = np.partition(upper, self._k - 1, axis=1)[:, [self._k - 1]]
            return ~(lower > self._screen.widened(radii, TIE_TOLERANCE))

    def _measured(
        self, queries: Points, query: np.ndarray, row: np.ndarray
    ) -> np.ndarray:
        return _measured(queries.values, self._rows.values, query, row, self._metric)


def nearest(
    queries: Points, rows: Points, k: int, metric: str, radii: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return (query index, row index, distance) for each query's ``k`` nearest rows, breaking ties by lowest key.

    If ``radii`` is given, rows outside a query's search radius are excluded. Bounds are used only for pruning; all
    remaining distances are computed in double precision.
    """
    axis = PrincipalAxis.fit(queries.values, rows.values, metric)
    batches = _batch_by_fold(
        np.arange(len(queries.keys)),
        queries.folds,
        _projection_intervals(axis, queries)[0],
        QUERIES_PER_BATCH,
    )
    radii = np.full(len(queries.keys), np.inf) if radii is None else radii.copy()
    top_k = [(np.zeros(0, np.intp), np.zeros(0, np.intp), np.zeros(0))] * len(batches)

    def update_top_k(
        batch_idx: int, query: np.ndarray, row: np.ndarray, distance: np.ndarray
    ) -> None:
        in_radius = np.flatnonzero(~(distance > radii[batches[batch_idx]][query]))
        merged = map(
            np.concatenate,
            zip(
                top_k[batch_idx],
                (query[in_radius], row[in_radius], distance[in_radius]),
            ),
        )
        query, _, distance = top_k[batch_idx] = _select_top_k(rows, k, *merged)
        is_kth = np.arange(len(query)) - np.searchsorted(query, query) == k - 1
        radii[batches[batch_idx][query[is_kth]]] = distance[is_kth]

    # Visit rows in random order so that those processed so far are an unbiased sample of the rest.
    order = np.random.default_rng(0).permutation(len(rows.keys))
    n_processed = 0
    if np.isinf(radii).any():
        n_processed = max(SEED_ROWS, SEEDS_PER_NEIGHBOUR * k)
        search = TileSearch(rows.take(order[:n_processed]), k, metric)
        for batch_idx, batch in enumerate(batches):
            query, row, distance = search.nearest(queries.take(batch))
            update_top_k(batch_idx, query, order[row], distance)

    if n_processed < len(order):
        prefilter = CandidateFilter(rows.values, metric)
        intervals = _projection_intervals(axis, rows)
    while n_processed < len(order):
        run = order[
            n_processed : n_processed
            + min(RUN_GROWTH * n_processed or MAX_RUN_ROWS, MAX_RUN_ROWS)
        ]
        index_batches = _batch_by_fold(run, rows.folds, intervals[0], ROWS_PER_BATCH)
        row_batches = [
            RowBatch.of(rows, indices, prefilter, intervals)
            for indices in index_batches
        ]
        for batch_idx, batch in enumerate(batches):
            query_values = queries.values[batch]
            batch_radii = radii[batch] + TIE_TOLERANCE
            out_of_fold = [
                row_batch
                for row_batch in row_batches
                if row_batch.fold != queries.folds[batch[0]]
            ]
            for query, row in _filter_candidate_pairs(
                query_values, batch_radii, out_of_fold, axis, prefilter
            ):
                update_top_k(
                    batch_idx,
                    query,
                    row,
                    _measured(query_values, rows.values, query, row, metric),
                )
        n_processed += len(run)
    results = [
        (batch[query], row, distance)
        for batch, (query, row, distance) in zip(batches, top_k)
    ]
    query, row, distance = map(np.concatenate, zip(*results))
    by_query = np.argsort(query, kind="stable")
    return query[by_query], row[by_query], distance[by_query]


def _projection_intervals(axis: PrincipalAxis, points: Points) -> np.ndarray:
    chunks = np.array_split(points.values, 1 + points.values.size // VALUES_PER_CHUNK)
    return np.hstack([axis.stretches(chunk) for chunk in chunks])


def _batch_by_fold(
    indices: np.ndarray, folds: np.ndarray, coords: np.ndarray, size: int
) -> list[np.ndarray]:
    """Split indices into batches of at most ``size``, each from one fold and with nearby coordinates."""
    ordered = indices[np.lexsort((coords[indices], folds[indices]))]
    by_fold = np.split(ordered, np.unique(folds[ordered], return_index=True)[1][1:])
    return [
        batch
        for group in by_fold
        for batch in np.array_split(group, math.ceil(len(group) / size))
    ]


def _filter_candidate_pairs(
    queries: np.ndarray,
    radii: np.ndarray,
    batches: list[RowBatch],
    axis: PrincipalAxis,
    prefilter: CandidateFilter,
) -> Iterator[np.ndarray]:
    """Yield the (query, row) index pairs that pass the candidate filter, in bounded chunks of shape (2, n).

    A query is compared only with batches that overlap its interval on the principal axis.
    """
    (lows, highs), buffer, n_buffered = axis.stretches(queries, radii), [], 0
    factors = prefilter.query_factors(queries, radii)
    quantised = prefilter.rounded_queries(queries, radii)
    for batch in batches:
        (overlapping,) = (~((lows > batch.high) | (highs < batch.low))).nonzero()
        if len(overlapping):
            active_factors = (
                factors
                if len(overlapping) == len(factors)
                else factors.take(overlapping, axis=0)
            )
            flat_indices = set_places(active_factors @ batch.factors.T <= 0)
            local_query = flat_indices // len(batch.positions)
            query = overlapping.take(local_query)
            local_row = flat_indices - local_query * len(batch.positions)
            candidates = quantised.may_reach(batch.rounded, query, local_row)
            buffer.append([query[candidates], batch.positions[local_row[candidates]]])
            n_buffered += len(candidates)
        if n_buffered >= VALUES_PER_STEP or (n_buffered and batch is batches[-1]):
            yield np.concatenate(buffer, axis=1)
            buffer, n_buffered = [], 0


def _measured(
    queries: np.ndarray,
    rows: np.ndarray,
    query: np.ndarray,
    row: np.ndarray,
    metric: str,
) -> np.ndarray:
    distances = np.empty(len(row))
    chunk_size = max(1, VALUES_PER_CHUNK // rows.shape[1])
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(row), chunk_size)
    ):
        distances[chunk] = paired_distances(
            queries.take(query[chunk], axis=0), rows.take(row[chunk], axis=0), metric
        )
    return distances.round(DISTANCE_DECIMALS)


def _select_top_k(
    rows: Points, k: int, query: np.ndarray, row: np.ndarray, distance: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Select each query's top ``k`` pairs, ordered by distance and then row key."""
    # Sorting by query, distance and key together is slow, so do it only for tied pairs.
    order = np.argsort(distance)
    order = order[
        np.argsort(
            query[order].astype(np.min_scalar_type(query.max(initial=0))), kind="stable"
        )
    ]
    ties = (query[order[1:]] == query[order[:-1]]) & ~(
        distance[order[1:]] > distance[order[:-1]]
    )
    tie_positions = np.flatnonzero(np.append(ties, False) | np.append(False, ties))
    tied = order[tie_positions]
    order[tie_positions] = tied[
        np.lexsort((rows.keys[row[tied]], distance[tied], query[tied]))
    ]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k
    ]
    return query[top_k], row[top_k], distance[top_k]
