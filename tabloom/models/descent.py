"""Shared utilities for linear model solvers: data passes, numerically stable linear solves and result types."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabloom.models.examples import Examples
from tabloom.runtime.aggregation import Partial, merge_partials
from tabloom.runtime.frames import cached, create_local_dataframe
from tabloom.runtime.passes import AggregationRequest, run_in_shared_passes
from tabloom.runtime.session import get_target_task_count
from tabloom.runtime.storage import checkpoint
from tabloom.runtime.tasks import pack, ship_package, to_matrix, to_vector, unpack

logger = logging.getLogger(__name__)

# Each pass is a Spark job; below this many values per task, task startup overhead dominates.
CELLS_PER_TASK = 1_200_000
# The score used when all training rows have the same binary label, so the optimum is infinite.
SATURATION_SCORE = 30.0
RELATIVE_RIDGE = 1e-13
# Blocks are small enough to fit in the CPU cache and large enough for efficient matrix multiplication.
VALUES_PER_BLOCK = 600_000
# A feature is rare if it differs from the origin in less than this fraction of a batch's rows.
RARE_FRACTION = 0.01


class RowBlock(NamedTuple):
    """A block of rows from one fold, storing ``values`` only for ``features`` where a row differs from the origin."""

    fold: int
    labels: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def points(self, origin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and values of the :attr:`ExampleBatch.points` columns not all zero in this block."""
        points = np.ones((len(self.labels), len(self.features) + 1))
        points[:, :-1] = self.values
        points -= np.append(origin[self.features], 0)
        return np.append(self.features, len(origin)), points

    def whole_points(self, origin: np.ndarray) -> np.ndarray:
        """Return this block's dense design matrix, including the all-zero columns."""
        columns, points = self.points(origin)
        if len(columns) > len(origin):
            return points
        dense = np.zeros((len(points), len(origin) + 1))
        dense[:, columns] = points
        return dense


@dataclass(frozen=True)
class ExampleBatch:
    """A batch of examples, split into row blocks ordered by fold."""

    origin: np.ndarray
    lots: list[RowBlock]

    @classmethod
    def of(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        folds: np.ndarray,
        origin: np.ndarray,
    ) -> ExampleBatch:
        """Build blocks with similar sparsity patterns: group by fold and use of rare features, then sort by label."""
        if features.dtype.kind == "i" and features.min(initial=0) >= 0:
            features = features.astype(np.min_scalar_type(features.max(initial=0)))
        is_active = features != origin
        group_keys = 2 * folds + (
            is_active & (is_active.mean(axis=0) < RARE_FRACTION)
        ).any(axis=1)
        blocks = []
        order = np.argsort(labels, kind="stable")
        max_rows = math.ceil(VALUES_PER_BLOCK / (len(origin) + 1))
        for key in np.unique(group_keys).tolist():
            group_rows = order[group_keys[order] == key]
            for rows in np.array_split(
                group_rows, math.ceil(len(group_rows) / max_rows)
            ):
                active = np.flatnonzero(is_active[rows].any(axis=0))
                blocks.append(
                    RowBlock(
                        key // 2,
                        labels[rows],
                        active,
                        features[rows].take(active, axis=1),
                    )
                )
        return cls(origin, blocks)

    @cached_property
    def points(self) -> np.ndarray:
        """The design matrix: the features minus the origin, followed by a column of ones for the intercept."""
        return np.concatenate([block.whole_points(self.origin) for block in self.lots])

    @cached_property
    def labels(self) -> np.ndarray:
        return np.concatenate([block.labels for block in self.lots])


class Solution(NamedTuple):
    """A solver's result, with one row of coefficients per hyperplane for :attr:`ExampleBatch.points`."""

    coefficients: np.ndarray
    iterations: int
    converged: bool


@dataclass(frozen=True)
class Hyperplanes:
    """Linear functions, each with one row of ``weights`` and an intercept, and their solver's convergence status."""

    weights: np.ndarray
    intercepts: np.ndarray
    iterations: int
    converged: bool

    def __call__(self, features: np.ndarray) -> np.ndarray:
        # Unlike a BLAS product, einsum gives identical rows identical scores regardless of their batch position.
        return (
            np.einsum("rf,pf->rp", features.astype(np.float64), self.weights)
            + self.intercepts
        )

    @classmethod
    def joined(cls, parts: Sequence[Hyperplanes], n_features: int) -> Hyperplanes:
        """Concatenate the hyperplanes of several solutions. The result is converged only if all of them are."""
        weights = np.reshape([part.weights for part in parts], (-1, n_features))
        iterations = max((part.iterations for part in parts), default=0)
        return cls(
            weights,
            np.ravel([part.intercepts for part in parts]),
            iterations,
            all(p.converged for p in parts),
        )

    def convergence(self, spark: SparkSession) -> DataFrame:
        """Return a one-row DataFrame with the convergence status and iteration count."""
        return create_local_dataframe(
            spark,
            [(self.converged, self.iterations)],
            "converged boolean, iterations int",
        )


def run_solvers(
    train: Examples,
    solvers: Iterable[Generator[AggregationRequest, Any, Solution]],
    aggregate: Callable[[ExampleBatch, Sequence], Iterable[np.ndarray]],
) -> list[Hyperplanes]:
    """Run solvers in shared passes over the data.

    ``aggregate(examples, requests)`` returns one vector per request, which is summed across batches.

    Centring the features does not change the optimum, since intercepts are not penalised, but it keeps the problem
    well-conditioned. The centre is a winsorised mean, which is robust to outliers.
    """
    sample = train.typical_rows
    origin = np.clip(sample, *np.quantile(sample, [0.1, 0.9], axis=0)).mean(axis=0)
    n_tasks = min(
        max(2, train.partitions_for(CELLS_PER_TASK)),
        get_target_task_count(train.rows.sparkSession),
    )

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            arrays = (
                to_matrix(batch["features"]),
                to_vector(batch["label"]),
                to_vector(batch["fold"]),
            )
            yield pa.record_batch({"block": [pack(ExampleBatch.of(*arrays, origin))]})

    def run_pass(requests: list) -> Iterable[np.ndarray]:
        def compute_partials(batch: pa.RecordBatch) -> Iterator[Partial]:
            for examples in (unpack(block.as_buffer()) for block in batch["block"]):
                yield from (
                    Partial(i, sums)
                    for i, sums in enumerate(aggregate(examples, requests))
                )

        return merge_partials(blocks, compute_partials, n_tasks).values()

    ship_package(train.rows.sparkSession)
    packed = (
        train.rows.select("features", "label", "fold")
        .coalesce(n_tasks)
        .mapInArrow(pack_batches, "block binary")
    )
    with cached(checkpoint(packed)) as blocks:
        solutions = run_in_shared_passes(solvers, run_pass)
    if n_unconverged := sum(not solution.converged for solution in solutions):
        logger.warning(
            "%d of %d linear fits stopped before their optimum",
            n_unconverged,
            len(solutions),
        )
    return [
        Hyperplanes(coefs[:, :-1], coefs[:, -1] - coefs[:, :-1] @ origin, *status)
        for coefs, *status in solutions
    ]


def stable_solve(hessians: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve batches of positive definite systems by Cholesky decomposition, regardless of variable scaling.

    A pivot lost to rounding error is raised to a tiny fraction of its diagonal entry. NumPy's solver is avoided
    because some OpenBLAS versions deadlock in it after a fork, such as the one that starts Spark.
    """
    size = hessians.shape[-1]
    lower = np.zeros_like(hessians)
    solution = np.broadcast_to(rhs, (*hessians.shape[:-1], rhs.shape[-1])).copy()
    for i in range(size):
        residual = hessians[..., i:, i] - np.einsum(
            "...ik,...k->...i", lower[..., i:, :i], lower[..., i, :i]
        )
        residual[..., 0] = (
            np.abs(residual[..., 0]) + RELATIVE_RIDGE * hessians[..., i, i]
        )
        lower[..., i:, i] = residual / np.sqrt(residual[..., :1])
        solution[..., i, :] -= np.einsum(
            "...k,...kj->...j", lower[..., i, :i], solution[..., :i, :]
        )
        solution[..., i, :] /= lower[..., i, i, None]
    for i in reversed(range(size)):
        solution[..., i, :] -= np.einsum(
            "...k,...kj->...j", lower[..., i + 1 :, i], solution[..., i + 1 :, :]
        )
        solution[..., i, :] /= lower[..., i, i, None]
    return solution
