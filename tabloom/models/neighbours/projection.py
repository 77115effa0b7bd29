"""Low-dimensional sketches whose pairwise distances are lower bounds on the distances between the original rows.

A projection is fitted per tile. Rows in a tile are close together, so a few dimensions approximate them better
than they would the whole table. The quality of the fit affects only how many pairs are pruned, not correctness.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# A sketch has SKETCH_FACTOR * sqrt(n_features) dimensions: 98 for 784 features.
SKETCH_FACTOR = 3.5
SAMPLE_ROWS = 512
REFINEMENTS = 3
AXIS_SAMPLE_ROWS = 128
# Well above the relative rounding error of a sketch.
SKETCH_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Projection:
    """Centres rows on ``origin`` and projects them onto the columns of ``axes``.

    Euclidean axes are orthonormal, and the norm of a row's residual is appended as an extra coordinate. Manhattan
    axes are signed sums over disjoint sets of features.
    """

    metric: str
    origin: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, metric: str) -> Projection:
        """Fit on at most ``SAMPLE_ROWS`` evenly spaced rows, normalised so that outliers do not dominate the axes."""
        origin, directions = _centred_directions(
            rows[:: math.ceil(len(rows) / SAMPLE_ROWS)]
        )
        n_components = min(
            rows.shape[1], math.ceil(SKETCH_FACTOR * math.sqrt(rows.shape[1]))
        )
        find_axes = _cluster_features if metric == "manhattan" else _principal_axes
        return cls(metric, origin, find_axes(directions, n_components))

    def sketch(self, rows: np.ndarray) -> np.ndarray:
        """Return the sketch vector for each row."""
        centred = rows - self.origin
        projected = centred @ self.axes
        if self.metric == "manhattan":
            return projected
        centred -= projected @ self.axes.T
        return np.column_stack(
            [projected, np.sqrt(np.einsum("ij,ij->i", centred, centred))]
        )


@dataclass(frozen=True)
class PrincipalAxis:
    """The axis of greatest variance, used to skip comparisons between groups of points that are far apart on it."""

    origin: np.ndarray
    axis: np.ndarray

    @classmethod
    def fit(cls, queries: np.ndarray, rows: np.ndarray, metric: str) -> PrincipalAxis:
        """Fit an axis that never overestimates distances: unit norm for Euclidean, weights in [-1, 1] for Manhattan."""
        samples = [
            points[:: math.ceil(len(points) / AXIS_SAMPLE_ROWS)]
            for points in (queries, rows)
        ]
        origin, directions = _centred_directions(np.vstack(samples))
        axis = _principal_axes(directions, 1)[:, 0]
        return cls(
            origin,
            (
                np.clip(2 * math.sqrt(len(axis)) * axis, -1, 1)
                if metric == "manhattan"
                else axis
            ),
        )

    def stretches(
        self, points: np.ndarray, radii: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return the lower and upper bounds on the axis that cover each point's search radius, or NaN on overflow."""
        with np.errstate(over="ignore", invalid="ignore"):
            centred = points - self.origin
            projected = centred @ self.axis
            margins = radii + SKETCH_TOLERANCE * (
                radii + np.abs(centred, out=centred) @ np.abs(self.axis)
            )
            bounds = np.array([projected - margins, projected + margins])
        return np.where(np.isfinite(bounds), bounds, np.nan)


def _centred_directions(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample median and the normalised, mean-centred direction from it to each row."""
    origin = np.median(sample, axis=0)
    with np.errstate(over="ignore", invalid="ignore"):
        directions = np.nan_to_num(
            (sample - origin) / np.abs(sample - origin).max(axis=1, keepdims=True)
        )
    return origin, directions - directions.mean(axis=0)


def _principal_axes(centred: np.ndarray, size: int) -> np.ndarray:
    """Use subspace iteration to find orthonormal axes that approximately span the top principal components."""
    axes = centred[:size].T
    for _ in range(REFINEMENTS):
        axes = np.linalg.qr(centred.T @ (centred @ axes)).Q
    return axes


def _cluster_features(centred: np.ndarray, size: int) -> np.ndarray:
    """Cluster correlated features with spherical k-means, so that their differences rarely cancel when summed."""
    features = np.arange(centred.shape[1])
    high_variance = np.flatnonzero(centred.std(axis=0) >= centred.std(axis=0).max() / 4)
    cluster_sums = centred[
        :,
        high_variance[
            np.unique(np.linspace(0, len(high_variance) - 1, size).astype(int))
        ],
    ]
    for _ in range(REFINEMENTS):
        affinity = (
            centred.T
            @ cluster_sums
            / np.maximum(np.linalg.norm(cluster_sums, axis=0), np.finfo(float).eps)
        )
        cluster_ids = np.abs(affinity).argmax(axis=1)
        axes = np.zeros(affinity.shape)
        axes[features, cluster_ids] = np.where(
            affinity[features, cluster_ids] < 0, -1, 1
        )
        cluster_sums = centred @ axes
    return axes
