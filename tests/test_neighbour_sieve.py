"""The candidate filter prunes most pairs without dropping any true neighbours."""

from __future__ import annotations

import numpy as np
import pytest

from tabloom.models.neighbours.distances import (
    METRICS,
    Points,
    nearest,
    paired_distances,
)
from tabloom.models.neighbours.sieve import CandidateFilter
from tests import brute_force


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("width", [6, 72])
@pytest.mark.parametrize("unit", [1, 3e-10, 1e100, 0])
def test_search_is_exact_on_large_tiles_with_ties_and_outliers(metric, width, unit):
    rng = np.random.default_rng(0)
    parts = [
        rng.integers(0, 3, (2000, 6)),
        1e7 + rng.normal(0, 1e-3, (500, 6)),
        rng.normal(size=(2500, 6)),
    ]
    values = np.repeat(
        np.vstack([[[1e30] * 6], *parts, [[-1e45] * 6]]), width // 6, axis=1
    ) * float(unit)
    points = Points(np.arange(len(values)), np.arange(len(values)) % 3, values)
    queries = points.take(slice(None, None, 101))
    query_idx, row_idx, distances = nearest(queries, points, 7, metric)
    for i, (fold, point) in enumerate(zip(queries.folds, queries.values)):
        train_idx = np.flatnonzero(points.folds != fold)
        expected = train_idx[
            brute_force.neighbours(point, values[train_idx], 7, metric)[0]
        ]
        assert row_idx[query_idx == i].tolist() == expected.tolist()
    radii = distances[2::7]
    assert (
        nearest(queries, points, 7, metric, radii)[1].tolist()
        == row_idx[distances <= radii[query_idx]].tolist()
    )


@pytest.mark.parametrize("metric", METRICS)
def test_filter_prunes_most_pairs_with_uncorrelated_features(metric):
    queries, rows = np.split(np.random.default_rng(1).normal(size=(30_020, 29)), [20])
    radii = np.array(
        [np.sort(paired_distances(rows, query, metric))[4] for query in queries]
    )
    prefilter = CandidateFilter(rows, metric)
    is_candidate = (
        prefilter.query_factors(queries, radii) @ prefilter.row_factors(rows).T <= 0
    )
    assert is_candidate.sum(axis=1).min() >= 5 and is_candidate.mean() < 0.05
