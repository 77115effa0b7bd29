"""Brute-force reference implementations of the library's computations, using only NumPy and pandas."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from tabloom.sources.datasets import TRAITS
from tests.support import read_pandas


def finite(df: pd.DataFrame) -> pd.DataFrame:
    return df.mask(df.isin([np.inf, -np.inf]))


def load_respondents(folder: str) -> pd.DataFrame:
    """Load users that have an ``additional_user_info`` row and finite traits, indexed by id."""
    users_df = read_pandas(folder, "user_info").set_index("id")
    details_df = (
        read_pandas(folder, "additional_user_info")
        .set_index("user_id")
        .drop(columns="created_at")
    )
    return (
        finite(users_df.join(details_df, how="inner")[["personality_type", *TRAITS]])
        .dropna()
        .sort_index()
    )


def load_digits(folder: str) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the digit image table and its flattened pixels."""
    images_df = read_pandas(folder, "digit_images")
    return images_df, np.array(
        [np.concatenate(rows) for rows in images_df.pixels], dtype=float
    )


def preprocess_train_test(
    train_df: pd.DataFrame, test_df: pd.DataFrame, features: Sequence[str], scale: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Impute, ordinal-encode and optionally standardise both splits, fitting on the training set only."""
    columns = []
    for name in features:
        mode = min(train_df[name].mode())
        splits = [
            split[name].where(split[name].notna(), mode)
            for split in (train_df, test_df)
        ]
        if train_df[name].dtype == object:
            codes = {value: code for code, value in enumerate(sorted(set(splits[0])))}
            splits = [
                [codes.get(value, len(codes)) for value in split] for split in splits
            ]
        train_values, test_values = (np.asarray(split, dtype=float) for split in splits)
        mean, std = (train_values.mean(), train_values.std() or 1) if scale else (0, 1)
        columns.append(((train_values - mean) / std, (test_values - mean) / std))
    return tuple(np.column_stack(split) for split in zip(*columns))


def fit_least_squares(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    weights = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=None)[0]
    return weights, y.mean() - x.mean(axis=0) @ weights


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def add_intercept_column(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def fit_softmax_newton(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, penalty: float = 1.0
) -> np.ndarray:
    """Minimise the L2-regularised weighted log loss by Newton's method; return coefficients with intercepts last."""
    x = add_intercept_column(x)
    n_classes = y.max() + 1
    l2_penalties = penalty * np.append(np.ones(x.shape[1] - 1), 0)
    coefficients = np.zeros((n_classes, x.shape[1]))
    for _ in range(30):
        p = softmax(x @ coefficients.T)
        gradient = (
            (p - np.eye(n_classes)[y]) * weights[:, None]
        ).T @ x + coefficients * l2_penalties
        logit_hessians = weights[:, None, None] * (
            p[:, :, None] * np.eye(n_classes) - p[:, :, None] * p[:, None]
        )
        hessian = np.einsum(
            "nab,ni,nj->aibj", logit_hessians, x, x, optimize=True
        ).reshape(coefficients.size, -1)
        hessian += np.diag(np.tile(l2_penalties, n_classes))
        coefficients -= np.linalg.lstsq(hessian, gradient.ravel(), rcond=1e-12)[
            0
        ].reshape(coefficients.shape)
    return coefficients


def svm_dual_bound(
    x: np.ndarray, signs: np.ndarray, target_bound: float, max_iter: int = 200_000
) -> float:
    """Return a lower bound on the SVM objective (c = 1) using SMO on the dual, stopping above ``target_bound``."""
    kernel = x @ x.T
    alpha = np.zeros(len(x))
    gradient = signs.astype(float)
    lower = np.minimum(signs, 0)
    upper = np.maximum(signs, 0)
    for _ in range(max_iter):
        i = np.where(alpha < upper, gradient, -np.inf).argmax()
        curvature = np.maximum(kernel[i, i] + kernel.diagonal() - 2 * kernel[i], 1e-9)
        j = np.where(
            (alpha > lower) & (gradient < gradient[i]),
            (gradient[i] - gradient) ** 2 / curvature,
            0,
        ).argmax()
        step = min(
            upper[i] - alpha[i],
            alpha[j] - lower[j],
            (gradient[i] - gradient[j]) / curvature[j],
        )
        if step <= 0 or alpha @ (signs + gradient) / 2 > target_bound:
            break
        alpha[[i, j]] += step, -step
        gradient -= step * (kernel[i] - kernel[j])
    return alpha @ signs - alpha @ kernel @ alpha / 2


def precision_recall_curve(
    is_positive: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return recall and precision at each distinct score threshold in descending order, prepending (0, 1)."""
    predicted_positive = scores >= np.unique(scores)[::-1, None]
    tp = (predicted_positive & is_positive).sum(axis=1)
    return np.append(0, tp / is_positive.sum()), np.append(
        1, tp / predicted_positive.sum(axis=1)
    )


def macro_average_precision(labels: np.ndarray, probabilities: np.ndarray) -> float:
    curves = [
        precision_recall_curve(labels == label, probabilities[:, label])
        for label in np.unique(labels)
    ]
    return np.mean([np.diff(recall) @ precision[1:] for recall, precision in curves])


def macro_roc_auc(labels: np.ndarray, probabilities: np.ndarray) -> float:
    pairwise_diffs = [
        probabilities[labels == c, c, None] - probabilities[labels != c, c]
        for c in np.unique(labels)
    ]
    return np.mean([(np.sign(diffs).mean() + 1) / 2 for diffs in pairwise_diffs])


def neighbours(
    query: np.ndarray, rows: np.ndarray, k: int, metric: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of the ``k`` nearest rows. Rows must be in key order, which breaks ties."""
    distances = np.linalg.norm(
        rows - query, ord=1 if metric == "manhattan" else 2, axis=1
    ).round(9)
    indices = np.argsort(distances, kind="stable")[:k]
    return indices, distances[indices]


def vote_shares(
    labels: np.ndarray, distances: np.ndarray, weights: str, n_classes: int
) -> np.ndarray:
    votes = np.ones(len(labels))
    if weights == "distance":
        votes = (distances == 0) * 1.0 if (distances == 0).any() else 1 / distances
    return np.bincount(labels, votes, n_classes) / votes.sum()
