"""Exact held-out metrics for many boosting stages, computed from the margins cached by the tiles.

There is one precision-recall curve per (fit, stage, class). The points of all curves are sorted together using
range partitions of bounded size, so a fold can have any number of rows. Along with each range, a tile sends the
count of its rows that precede the range in the range's first curve. That offset is all a task needs from the
other ranges.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from tabloom.models.base import softmax
from tabloom.models.trees.boosting_histograms import prefix_sums
from tabloom.operators.metrics import PROBABILITY_EPSILON
from tabloom.runtime.resident import dealt

POINT_BYTES = 160
MIN_SENTINEL = 64
# Points are complex numbers, curve - i * probability, which NumPy sorts by curve and then by descending probability.
BEFORE_ALL = -2j


class HeldOutScore(NamedTuple):
    """Log loss and macro-averaged PR AUC, which is None unless some class has both positives and negatives."""

    log_loss: float
    pr_auc: float | None


class HeldOutRows(NamedTuple):
    """Labels and margins for a batch of held-out rows after a stage. Stages are numbered from 0 across all fits."""

    number: int
    labels: np.ndarray
    margins: np.ndarray


def score_stages(
    held_out_rdd: RDD, class_sizes: np.ndarray, stepwise: bool, task_bytes: int
) -> list[HeldOutScore]:
    """Score each stage from lists of :class:`HeldOutRows`. ``class_sizes`` holds row counts by stage and class.

    PR AUC uses the trapezoidal rule, or average precision if ``stepwise`` is set.
    """
    (n_stages, n_classes), n_rows = class_sizes.shape, int(class_sizes.sum())
    n_ranges = max(2, math.ceil(n_rows * n_classes * POINT_BYTES / task_bytes))
    points_per_sample = max(1, n_rows * n_classes // (n_ranges * MIN_SENTINEL))

    def sample_points(batches: Sequence[HeldOutRows]) -> np.ndarray:
        points, _ = _points(batches)
        return np.random.default_rng(len(points)).choice(
            points, math.ceil(len(points) / points_per_sample)
        )

    sampled = np.sort(np.concatenate(held_out_rdd.map(sample_points).collect()))
    range_starts = np.append(
        BEFORE_ALL, sampled[np.arange(1, n_ranges) * len(sampled) // n_ranges]
    )
    segments_rdd = dealt(
        held_out_rdd.flatMap(lambda batches: enumerate(_pieces(batches, range_starts))),
        n_ranges,
    )
    sums = np.zeros((4, n_stages * n_classes))
    for curve_ids, partial_sums in segments_rdd.mapPartitions(
        lambda partition: [_curve_sums(partition, stepwise)]
    ).collect():
        sums[:, curve_ids] += partial_sums

    scores = []
    for positives, row_counts, losses, areas in sums.reshape(
        4, n_stages, n_classes
    ).transpose(1, 0, 2):
        has_both_outcomes = (positives > 0) & (positives < row_counts)
        pr_auc = (
            float(np.mean(areas[has_both_outcomes] / positives[has_both_outcomes]))
            if has_both_outcomes.any()
            else None
        )
        scores.append(HeldOutScore(float(losses.sum() / positives.sum()), pr_auc))
    return scores


def _points(batches: Sequence[HeldOutRows]) -> tuple[np.ndarray, np.ndarray]:
    """Return one point per (row, class), plus a (2, n_points) array of positive counts and row counts."""
    stage_numbers, labels, margins = zip(*batches)
    probabilities = softmax(np.concatenate(margins))
    classes = np.arange(probabilities.shape[1])
    curve_ids = (
        np.repeat(stage_numbers, list(map(len, labels)))[:, None] * len(classes)
        + classes
    )
    is_positive = (np.concatenate(labels)[:, None] == classes).ravel()
    return (curve_ids - 1j * probabilities).ravel(), np.array(
        [is_positive, np.ones_like(is_positive)], np.int64
    )


def _merge_duplicate_points(
    points: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the points, summing the counts of duplicates."""
    order = np.argsort(points, kind="stable")
    (group_bounds,) = np.diff(points[order], prepend=-1, append=-2).nonzero()
    return points[order[group_bounds[:-1]]], np.diff(
        prefix_sums(counts.take(order, axis=1))[:, group_bounds]
    )


def _pieces(
    batches: Sequence[HeldOutRows], range_starts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each range's points and counts, prefixed by a sentinel that sums the earlier points of its first curve."""
    points, counts = _merge_duplicate_points(*_points(batches))
    bounds = [*points.searchsorted(range_starts), len(points)]
    sentinels = range_starts.real + BEFORE_ALL
    cumulative = prefix_sums(counts)
    offsets = cumulative[:, bounds[:-1]] - cumulative[:, points.searchsorted(sentinels)]
    for sentinel, offset, start, stop in zip(sentinels, offsets.T, bounds, bounds[1:]):
        yield np.append(sentinel, points[start:stop]), np.column_stack(
            [offset, counts[:, start:stop]]
        )


def _curve_sums(
    segments: Iterable[tuple[int, tuple]], stepwise: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a range's curve IDs and their partial sums of positives, rows, log loss and area times positives."""
    points, counts = zip(*(segment for _, segment in segments))
    points, counts = _merge_duplicate_points(
        np.concatenate(points), np.concatenate(counts, axis=1)
    )
    (curve_starts,) = np.diff(points.real, prepend=-1).nonzero()
    cumulative = prefix_sums(counts)
    curve_cumulative = cumulative[:, 1:] - cumulative[:, curve_starts].repeat(
        np.diff(curve_starts, append=len(points)), axis=1
    )
    precision = _precision(*curve_cumulative)
    prev_precision = _precision(*(curve_cumulative - counts))
    positives, row_counts = counts * (points.imag != BEFORE_ALL.imag)
    losses = -np.log(
        np.clip(-points.imag, PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON)
    )
    terms = [
        positives,
        row_counts,
        positives * losses,
        positives * (precision if stepwise else (precision + prev_precision) / 2),
    ]
    return points.real[curve_starts].astype(np.intp), np.add.reduceat(
        terms, curve_starts, axis=1
    )


def _precision(positives: np.ndarray, row_counts: np.ndarray) -> np.ndarray:
    return np.divide(
        positives, row_counts, out=np.ones(len(row_counts)), where=row_counts > 0
    )
