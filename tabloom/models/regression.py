"""Least-squares regression with a preprocessing pipeline."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import (
    column,
    data_columns,
    numeric_columns,
    quoted,
    require_columns,
    balanced_sum,
)
from tabloom.operators.cells import filter_finite_rows, non_finite_to_null
from tabloom.operators.chain import Chain, StepList, TrainingTable
from tabloom.operators.correlation import scatter
from tabloom.operators.metrics import regression_metrics
from tabloom.operators.preprocessing import Step

# Eigenvalues of the correlation matrix below this fraction of the largest are treated as zero.
RANK_TOLERANCE = 1e-13
ORIGIN_ROWS = 101
FIT_SCOPES = ("train", "each")


class NotFittedError(RuntimeError):
    """Raised when a model is used for prediction or evaluation before it is fitted."""


@dataclass(frozen=True)
class LinearModel(Step):
    """A fitted pipeline and coefficients. As a ``Step`` it can be saved, loaded and applied to a stream."""

    preprocessing: Chain
    coefficients: dict[str, float]
    intercept: float
    train_rows: int

    def transform(self, df: DataFrame) -> DataFrame:
        """Preprocess the rows and add a ``predicted`` column, which is null where a feature is still missing."""
        products = [
            f"{quoted(name)} * double('{weight!r}')"
            for name, weight in self.coefficients.items()
        ]
        preprocessed = self.preprocessing.transform(non_finite_to_null(df))
        return preprocessed.withColumn(
            "predicted", balanced_sum(products) + self.intercept
        )

    def terms(self) -> list[tuple[str, float]]:
        """Return a (name, coefficient) pair for each feature, followed by the intercept."""
        return [*self.coefficients.items(), ("intercept", self.intercept)]


class LinearRegression:
    """Regresses ``target`` on all non-key columns that remain after the preprocessing ``steps``.

    Rows with a missing target are ignored, as are rows with a missing feature that no step imputes. Steps are
    fitted on the training rows. With ``fit_scope="each"`` they are refitted on the rows being scored, which
    reproduces workflows that preprocess train and test data separately, although the encodings may then differ.
    """

    def __init__(
        self,
        target: str,
        steps: StepList = (),
        key: str = "row_id",
        fit_scope: str = "train",
    ):
        if fit_scope not in FIT_SCOPES:
            raise ValueError(
                f"Unknown fit scope {fit_scope!r}; choose from {FIT_SCOPES}"
            )
        self.target = target
        self.steps = steps
        self.key = key
        self.fit_scope = fit_scope
        self._model: LinearModel | None = None

    @property
    def model(self) -> LinearModel:
        """The fitted model. Raises ``NotFittedError`` if accessed before fitting."""
        if self._model is None:
            raise NotFittedError("Call fit() before predicting or evaluating")
        return self._model

    def fit(self, train: DataFrame) -> LinearRegression:
        labelled = self._labelled(train)
        pipeline = self._fit_steps(labelled)
        preprocessed = pipeline.transform(labelled, training=True)
        features = data_columns(preprocessed, self.key, self.target)
        non_numeric = sorted(set(features) - set(numeric_columns(preprocessed)))
        if non_numeric or not features:
            raise ValueError(
                f"Numeric features are needed; drop or encode {non_numeric}"
            )
        # Take the sample before preprocessing so that no step shuffles the full table to produce it.
        sample = train.sparkSession.createDataFrame(
            labelled.limit(ORIGIN_ROWS).toArrow(), labelled.schema
        )
        origin = _column_medians(pipeline.transform(sample), [*features, self.target])
        weights, intercept, n_rows = fit_least_squares(
            preprocessed, features, self.target, origin
        )
        self._model = LinearModel(
            pipeline, dict(zip(features, weights.tolist())), intercept, n_rows
        )
        return self

    def predict(self, df: DataFrame) -> DataFrame:
        """Return (key, actual, predicted) for the rows that have a target and all features."""
        model, labelled = self.model, self._labelled(df)
        if self.fit_scope == "each":
            model = replace(model, preprocessing=self._fit_steps(labelled))
        scored = model.transform(labelled)
        actual = column(self.target).cast("double").alias("actual")
        return scored.select(self.key, actual, "predicted").where(
            F.col("predicted").isNotNull()
        )

    def evaluate(self, df: DataFrame) -> DataFrame:
        """Return a single row of metrics (n, mse, r2) for the predictions on ``df``."""
        return regression_metrics(self.predict(df))

    def _labelled(self, df: DataFrame) -> DataFrame:
        require_columns(df, [self.key, self.target])
        return non_finite_to_null(filter_finite_rows(df, [self.target]))

    def _fit_steps(self, df: DataFrame) -> Chain:
        return Chain.fit(TrainingTable(df, self.key, self.target), self.steps)


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str, origin: np.ndarray
) -> tuple[np.ndarray, float, int]:
    """Fit the complete rows in one pass and return the minimum-norm coefficients, intercept and row count.

    MLlib's solver is not used because it does not guarantee a particular solution for collinear features.
    ``origin`` can be any point near the data; it keeps sums of products small and has no other effect.
    """
    points = df.select(
        F.array(*[column(name).cast("double") for name in [*features, target]])
    )
    n_rows, means, scatter_matrix = scatter(points, origin)
    if not n_rows:
        raise ValueError("No complete row to train on")
    weights = _solve_min_norm(scatter_matrix[:-1, :-1], scatter_matrix[:-1, -1])
    return weights, float(means[-1] - means[:-1] @ weights), n_rows


def _column_medians(sample: DataFrame, names: Sequence[str]) -> np.ndarray:
    sample_pdf = pd.DataFrame(
        sample.select(*map(column, names)).collect(), columns=names, dtype=float
    )
    return sample_pdf.median().fillna(0).to_numpy()


def _solve_min_norm(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Solve on the correlation scale, where rank is well defined, then project out the null space."""
    solution = np.zeros(len(moments))
    non_constant = gram.diagonal() > 0
    if non_constant.any():
        norms = np.sqrt(gram.diagonal()[non_constant])
        eigenvalues, eigenvectors = np.linalg.eigh(
            gram[np.ix_(non_constant, non_constant)] / np.outer(norms, norms)
        )
        nonzero = eigenvalues > RANK_TOLERANCE * eigenvalues[-1]
        unscaled = eigenvectors / norms[:, None]
        particular = unscaled[:, nonzero] @ (
            unscaled[:, nonzero].T @ moments[non_constant] / eigenvalues[nonzero]
        )
        null_basis = np.linalg.qr(unscaled[:, ~nonzero]).Q
        solution[non_constant] = particular - null_basis @ (null_basis.T @ particular)
    return solution
