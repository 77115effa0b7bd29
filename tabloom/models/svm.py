"""One-versus-one linear support vector machines.

Each class pair's hyperplane minimises ``c`` times the total hinge loss plus half the squared L2 norm of the weights.
MLlib's solver needs hundreds of passes per pair and still stops several percent above that minimum. Instead, the
hinge is approximated by a softplus with a decaying smoothing parameter (Zhang et al., 2003) and minimised by Newton's
method, in a few dozen passes shared by all pairs. The size of each Hessian is quadratic in the number of features.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.models.base import Classifier, Model
from tabloom.models.descent import (
    SATURATION_SCORE,
    Hyperplanes,
    ExampleBatch,
    Solution,
    run_solvers,
    stable_solve,
)
from tabloom.models.examples import Examples
from tabloom.runtime.tasks import to_matrix, to_vector, with_batch_columns

# Multiples of the Newton step that the line search evaluates in one pass: dense near 1, then decaying towards zero.
STEP_LENGTHS = np.concatenate(
    [[0, 4, 2, 1.4], 0.75 ** np.arange(12), 0.3 ** np.arange(3, 30)]
)
SMOOTHING_DECAY = 0.3
FINAL_SMOOTHING = 1e-5
# Smoothing decays once the Newton decrement is below this fraction of the objective times the smoothing parameter.
DECREMENT_FRACTION = 0.5
# Keeps the Hessian invertible while no row is near the margin.
RIDGE = 1e-6
# Rows at least this many multiples of the smoothing parameter from the margin do not contribute to the Hessian.
CURVATURE_RANGE = 40
# Smoothing lets the margins of support vectors deviate slightly from 1.
SUPPORT_MARGIN = 1.001


@dataclass(frozen=True)
class PairwiseSvmModel(Model):
    """A one-versus-one SVM. A positive margin votes for its pair's first class; ties go to the lowest class index.

    The model does not predict probabilities. Scoring adds ``margins`` and ``within_margin``, which flags rows on or
    inside the margin of any pair that includes their class; flagged training rows are the support vectors.
    """

    planes: Hyperplanes
    n_classes: int

    def score(self, rows: DataFrame) -> DataFrame:
        pos_class, neg_class = np.triu_indices(self.n_classes, 1)
        one_hot = np.eye(self.n_classes)

        def predict(batch: pa.RecordBatch) -> list[np.ndarray]:
            margins = self.planes(to_matrix(batch["features"]))
            labels = (
                to_vector(batch["label"])[:, None]
                if "label" in batch.column_names
                else -1
            )
            votes = (margins > 0) @ one_hot[pos_class] + (margins <= 0) @ one_hot[
                neg_class
            ]
            signed_margins = np.select(
                [labels == pos_class, labels == neg_class], [margins, -margins], np.inf
            )
            within_margin = (signed_margins <= SUPPORT_MARGIN).any(axis=1)
            return [margins, within_margin, votes.argmax(axis=1).astype(np.int32)]

        output_schema = "margins array<double>, within_margin boolean, prediction int"
        scored = with_batch_columns(rows, predict, output_schema, ["features"])
        return scored.withColumn("probability", F.lit(None).cast("array<double>"))

    def details(self, scored: DataFrame) -> dict[str, DataFrame]:
        return {
            "support_vectors": scored.selectExpr(
                "count_if(within_margin AND NOT is_test) AS n_support"
            ),
            "convergence": self.planes.convergence(scored.sparkSession),
        }


class _LossRequest(NamedTuple):
    """A request for a pair's loss, gradient and Hessian at ``plane``, or for the losses along ``step`` if given."""

    pair: tuple[int, int]
    softness: float
    plane: np.ndarray
    step: np.ndarray | None = None

    @property
    def cells(self) -> int:
        return len(self.plane) ** 2 if self.step is None else len(STEP_LENGTHS)


def _evaluate_smoothed_hinge(
    rows: ExampleBatch, probes: Sequence[_LossRequest]
) -> Iterator[np.ndarray]:
    for (pos_class, neg_class), smoothing, plane, step in probes:
        signed = np.vstack(
            [
                rows.points[rows.labels == pos_class],
                -rows.points[rows.labels == neg_class],
            ]
        )
        slack = (1 - signed @ plane) / smoothing
        if step is not None:
            yield smoothing * np.logaddexp(
                0, slack - np.outer(STEP_LENGTHS, signed @ step / smoothing)
            ).sum(axis=1)
            continue
        losses = np.logaddexp(0, slack)
        near_margin = np.abs(slack) < CURVATURE_RANGE
        weighted = signed[near_margin] * np.sqrt(
            np.exp(slack - 2 * losses)[near_margin, None] / smoothing
        )
        gradient = -np.exp(slack - losses) @ signed
        yield np.concatenate(
            [[smoothing * losses.sum()], gradient, (weighted.T @ weighted).ravel()]
        )


@dataclass(frozen=True)
class LinearSvm(Classifier):
    """Fits one hinge-loss model per pair of classes, with unpenalised intercepts."""

    c: float = 1.0
    max_iter: int = 200

    def fit(self, train: Examples) -> PairwiseSvmModel:
        has_rows = train.class_sizes() > 0
        pairs = combinations(range(len(train.classes)), 2)
        solutions = run_solvers(
            train,
            (self._solver(pair, has_rows, train.width) for pair in pairs),
            _evaluate_smoothed_hinge,
        )
        return PairwiseSvmModel(
            Hyperplanes.joined(solutions, train.width), len(train.classes)
        )

    def _solver(
        self, pair: tuple[int, int], has_rows: np.ndarray, n_features: int
    ) -> Generator[_LossRequest, np.ndarray, Solution]:
        plane, penalty_mask, smoothing = (
            np.zeros(n_features + 1),
            np.append(np.ones(n_features), 0),
            1.0,
        )
        if not has_rows[list(pair)].all():
            plane[-1] = SATURATION_SCORE if has_rows[pair[0]] else -SATURATION_SCORE
            return Solution(plane[None], 0, True)

        def compute_newton_step(sums: np.ndarray) -> tuple[np.ndarray, float]:
            """Return the Newton step and the Newton decrement relative to the objective."""
            loss, gradient, hessian = np.split(self.c * sums, [1, 1 + len(plane)])
            gradient = gradient + penalty_mask * plane
            step = -stable_solve(
                hessian.reshape(len(plane), -1) + np.diag(penalty_mask + RIDGE),
                gradient[:, None],
            )[:, 0]
            return step, -gradient @ step / (
                loss[0] + np.square(plane) @ penalty_mask / 2
            )

        for iteration in range(1, self.max_iter + 1):
            step, relative_decrement = compute_newton_step(
                (yield _LossRequest(pair, smoothing, plane))
            )
            losses = yield _LossRequest(pair, smoothing, plane, step)
            candidates = plane + STEP_LENGTHS[:, None] * step
            plane = candidates[
                np.argmin(self.c * losses + np.square(candidates) @ penalty_mask / 2)
            ]
            if relative_decrement <= DECREMENT_FRACTION * smoothing:
                smoothing *= SMOOTHING_DECAY
                if smoothing < FINAL_SMOOTHING:
                    return Solution(plane[None], iteration, True)
        return Solution(plane[None], self.max_iter, False)
