"""Rows in the query's own fold or in distant clusters are pruned without losing any true neighbours."""

from __future__ import annotations

import numpy as np
import pytest

from tabloom.models.flags import set_places
from tabloom.models.neighbours import distances
from tabloom.models.neighbours.distances import (
    METRICS,
    Points,
    nearest,
    paired_distances,
)
from tabloom.models.neighbours.projection import PrincipalAxis
from tabloom.models.neighbours.sieve import CandidateFilter
from tests import brute_force


@pytest.mark.parametrize("metric", METRICS)
def test_search_compares_only_other_folds_of_same_cluster(monkeypatch, metric):
    def spy_set_places(mask):
        pair_counts.append(mask.size)
        return set_places(mask)

    pair_counts, keys = [], np.arange(30_000)
    points = Points(
        keys,
        keys % 2,
        np.random.default_rng(0).normal(size=(len(keys), 12)) + 5 * (keys % 3)[:, None],
    )
    queries = points.take(slice(None, None, 301))
    monkeypatch.setattr(distances, "set_places", spy_set_places)
    query_idx, row_idx, _ = nearest(queries, points, 5, metric)
    assert 0 < sum(pair_counts) < len(queries.keys) * len(keys) / 4
    for i, (fold, point) in enumerate(zip(queries.folds, queries.values)):
        train_idx = np.flatnonzero(points.folds != fold)
        expected = train_idx[
            brute_force.neighbours(point, points.values[train_idx], 5, metric)[0]
        ]
        assert row_idx[query_idx == i].tolist() == expected.tolist()


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("offset", [0, 1e7, 1e25, 1e60])
def test_rows_exactly_at_search_radius_are_never_pruned(metric, offset):
    queries, rows = np.random.default_rng(1).normal(size=(2, 500, 3))
    axis = PrincipalAxis.fit(queries, rows, metric)
    prefilter = CandidateFilter(rows, metric)
    pairs = np.arange(500)
    queries, rows = (offset + points * (1 + offset / 1e9) for points in (queries, rows))
    radii = paired_distances(queries, rows, metric)
    (query_lower, query_upper), (row_lower, row_upper) = axis.stretches(
        queries, radii
    ), axis.stretches(rows)
    assert not ((query_lower > row_upper) | (query_upper < row_lower)).any()
    assert len(
        prefilter.rounded_queries(queries, radii).may_reach(
            prefilter.rounded(rows), pairs, pairs
        )
    ) == len(pairs)


@pytest.mark.parametrize("shape", [(0,), (5,), (64, 8), (37, 29)])
@pytest.mark.parametrize("share", [0, 0.02, 0.5])
def test_set_places_matches_flatnonzero_for_any_shape(shape, share):
    mask = np.random.default_rng(2).random(shape) < share
    mask.ravel()[-1:] = share > 0
    assert set_places(mask).tolist() == np.flatnonzero(mask).tolist()
