from __future__ import annotations

import numpy as np
import pytest

from tabloom.models.examples import LabelledTable
from tabloom.models.neighbours.classifier import KNearestNeighbours
from tabloom.models.neighbours.distances import (
    METRICS,
    Points,
    TileSearch,
    nearest,
    paired_distances,
)
from tabloom.models.neighbours.projection import Projection
from tabloom.models.neighbours.search import NeighbourIndex, MetricSpace
from tabloom.runtime import tiling
from tabloom.runtime.frames import create_local_dataframe
from tabloom.runtime.session import TASK_BYTES_SETTING, overridden
from tests import brute_force
from tests.support import data_dir


@pytest.mark.parametrize("metric", METRICS)
def test_candidate_filter_never_drops_a_true_neighbour(metric):
    rng = np.random.default_rng(0)
    rows = np.vstack(
        [
            1e7 + rng.normal(0, 1e-3, (200, 6)),
            rng.integers(0, 2, (200, 6)),
            [[1e30] * 6],
        ]
    )
    queries = np.vstack([rows[::7] + 1e-4, rows[::11], [[-1e100] * 6]])
    indexed = Points(np.arange(len(rows)), np.zeros(len(rows)), rows)
    query_idx, row_idx, _ = nearest(
        Points(np.arange(len(queries)), np.ones(len(queries)), queries),
        indexed,
        4,
        metric,
    )
    for i, point in enumerate(queries):
        assert (
            row_idx[query_idx == i].tolist()
            == brute_force.neighbours(point, rows, 4, metric)[0].tolist()
        )


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("n_fitted", [1, 3, 900])
def test_sketch_distance_is_lower_bound_on_true_distance(metric, n_fitted):
    rng = np.random.default_rng(2)
    rows = (
        rng.normal(size=(2000, 5)) @ rng.normal(size=(5, 100))
        + rng.standard_cauchy((2000, 100)) / 100
    )
    sketches = Projection.fit(rows[:n_fitted], metric).sketch(rows)
    assert sketches.shape[1] <= 36
    sketch_dists, true_dists = (
        paired_distances(points[:1000], points[1000:], metric)
        for points in (sketches, rows)
    )
    assert (sketch_dists <= true_dists * (1 + 1e-12)).all()


@pytest.mark.parametrize("metric", METRICS)
def test_sketches_prune_most_image_pairs_and_keep_true_neighbours(metric):
    pixels = brute_force.load_digits(data_dir("sf0.1"))[1].astype(float)
    points = Points(np.arange(len(pixels)), np.arange(len(pixels)) < 40, pixels)
    queries = points.take(points.folds)
    indexed = points.take(~points.folds)
    is_candidate = TileSearch(indexed, 5, metric).within_reach(queries)
    assert is_candidate.mean() < 0.05
    for mask, point in zip(is_candidate, queries.values):
        assert mask[brute_force.neighbours(point, indexed.values, 5, metric)[0]].all()


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize(
    ("n_rows", "unit"), [(2, 1), (9, 1), (400, 1), (400, 3e-10), (400, 1e120), (400, 0)]
)
def test_out_of_fold_search_is_exact_on_wide_rows_with_ties(metric, n_rows, unit):
    rng = np.random.default_rng(3)
    values = np.repeat(rng.integers(0, 3, (n_rows, 6)), 10, axis=1) * float(unit)
    points = Points(np.arange(n_rows), np.arange(n_rows) % 3, values)
    query_idx, row_idx, _ = nearest(points, points, 7, metric)
    for i, point in enumerate(values):
        train_idx = np.flatnonzero(points.folds != points.folds[i])
        expected = train_idx[
            brute_force.neighbours(point, values[train_idx], 7, metric)[0]
        ]
        assert row_idx[query_idx == i].tolist() == expected.tolist()


@pytest.mark.parametrize("metric", METRICS)
def test_pruned_search_over_many_cells_is_exact_with_duplicate_points(spark, metric):
    rng = np.random.default_rng(1)
    points = (rng.integers(0, 4, (600, 3)) * 5 + rng.normal(size=(600, 3))).round(1)
    points[::3] = points[0]
    rows = [(key, key % 2, point) for key, point in enumerate(points.tolist())]
    table = LabelledTable(
        create_local_dataframe(spark, rows, "id bigint, y int, x array<double>"),
        "y",
        "id",
        "x",
    )
    with overridden(spark, {TASK_BYTES_SETTING: 10_000}), table.examples() as examples:
        cv_examples = examples.with_folds()
        index = NeighbourIndex.for_exact_search(cv_examples, MetricSpace(metric), 7)
        actual = dict(
            index.exact(cv_examples.rows, across_folds=True)
            .select("key", "neighbours.neighbour")
            .collect()
        )
        folds = np.array(
            [row.fold for row in cv_examples.rows.orderBy("key").collect()]
        )
    for key, point in enumerate(points):
        train_idx = np.flatnonzero(folds != folds[key])
        assert (
            actual[key]
            == train_idx[
                brute_force.neighbours(point, points[train_idx], 7, metric)[0]
            ].tolist()
        )


def test_resolves_metric_alias_and_rejects_unsupported_metric():
    assert KNearestNeighbours(metric="minkowski") == KNearestNeighbours(
        metric="euclidean"
    )
    with pytest.raises(ValueError, match="metric"):
        KNearestNeighbours(metric="cosine")


def test_rows_are_not_replicated_per_searched_cell(spark, monkeypatch):
    def spy_apply_to_tiles(df, *args):
        row_counts.append(df.count())
        return original_apply(df, *args)

    row_counts = []
    original_apply = tiling.apply_to_tiles
    points = np.random.default_rng(4).normal(size=(400, 20))
    rows = [(key, key % 2, point) for key, point in enumerate(points.tolist())]
    table = LabelledTable(
        create_local_dataframe(spark, rows, "id bigint, y int, x array<double>"),
        "y",
        "id",
        "x",
    )
    monkeypatch.setattr(tiling, "apply_to_tiles", spy_apply_to_tiles)
    with overridden(spark, {TASK_BYTES_SETTING: 12_000}), table.examples() as examples:
        index = NeighbourIndex.for_exact_search(examples, MetricSpace(), 3)
        actual = dict(
            index.exact(examples.rows).select("key", "neighbours.neighbour").collect()
        )
    assert actual == {
        key: brute_force.neighbours(x, points, 3, "euclidean")[0].tolist()
        for key, x in enumerate(points)
    }
    _, *cross_cell_row_counts = row_counts
    assert cross_cell_row_counts == [len(points), len(points)]
