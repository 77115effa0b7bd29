"""Cross-validation of multiple candidates at once, with support for custom scorers."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.models.base import Classifier
from tabloom.models.examples import Examples
from tabloom.operators.metrics import accuracy, row_log_loss
from tabloom.operators.ranking_metrics import macro_auc
from tabloom.runtime.frames import cached, run_concurrently, create_local_dataframe

FIT_KEY_COLUMNS = ("candidate", "fold")
# Distributed floating-point sums vary slightly between runs; rounding keeps searches reproducible.
SCORE_DECIMALS = 12


@dataclass(frozen=True)
class Scorer:
    """A named metric. ``measure(scored, by)`` returns the ``by`` columns followed by each model's score."""

    name: str
    measure: Callable[[DataFrame, Sequence[str]], DataFrame]
    higher_is_better: bool = True

    @classmethod
    def of_aggregate(
        cls, name: str, agg_fn: Callable[[], Column], higher_is_better: bool = True
    ) -> Scorer:
        """Create a scorer from an aggregate over ``label``, ``prediction`` and ``probability``."""
        return cls(
            name, lambda scored, by: scored.groupBy(*by).agg(agg_fn()), higher_is_better
        )

    @classmethod
    def of_area(cls, name: str) -> Scorer:
        """Create a scorer for a macro-averaged AUC metric: 'pr_auc', 'roc_auc' or 'pr_trapezoid'."""
        return cls(name, lambda scored, by: macro_auc(scored, by).select(*by, name))

    def fold_scores(
        self, scored: DataFrame, n_candidates: int
    ) -> list[dict[int, float | None]]:
        """Compute each candidate's per-fold scores from its out-of-fold predictions."""
        scores: list[dict] = [{} for _ in range(n_candidates)]
        for candidate, fold, score in self.measure(scored, FIT_KEY_COLUMNS).collect():
            scores[candidate][fold] = score
        return scores

    def fold_means(self, scored: DataFrame, n_candidates: int) -> list[float | None]:
        """Return each candidate's mean score across folds."""
        return [
            mean_score(by_fold.values())
            for by_fold in self.fold_scores(scored, n_candidates)
        ]

    def best(self, scores: Sequence[float | None]) -> int:
        """Return the index of the best score, choosing the first on ties."""
        return max(range(len(scores)), key=lambda i: self.merit(scores[i]))

    def merit(self, score: float | None) -> float:
        """Convert a score to a sort key where higher is better and None ranks last."""
        if score is None:
            return -math.inf
        return score if self.higher_is_better else -score


def _mean_log_loss(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute mean log loss from the logit-based ``loss`` column if present, otherwise from clipped probabilities."""
    return scored.groupBy(*by).agg(
        F.avg(F.col("loss") if "loss" in scored.columns else row_log_loss())
    )


ACCURACY = Scorer.of_aggregate("accuracy", accuracy)
LOG_LOSS = Scorer("log_loss", _mean_log_loss, higher_is_better=False)
PR_AUC = Scorer.of_area("pr_auc")


def mean_score(scores: Iterable[float | None]) -> float | None:
    """Return the rounded mean of the non-null scores, or None if there are none."""
    non_null_scores = [score for score in scores if score is not None]
    return round(fmean(non_null_scores), SCORE_DECIMALS) if non_null_scores else None


def build_fold_report(
    classifier: Classifier, examples: Examples, scorers: Sequence[Scorer] = (PR_AUC,)
) -> DataFrame:
    """Return one row per fold with ``train_rows``, ``test_rows``, each score and its ``mean_<name>`` across folds."""
    spark = examples.rows.sparkSession
    with cached(type(classifier).out_of_fold([classifier], examples)) as scored:
        scores = run_concurrently(
            spark, lambda scorer: scorer.fold_scores(scored, 1)[0], scorers
        )
    means = [mean_score(by_fold.values()) for by_fold in scores]
    rows = [
        (
            fold,
            examples.n_rows - fold_size,
            fold_size,
            *(by_fold.get(fold) for by_fold in scores),
            *means,
        )
        for fold, fold_size in enumerate(examples.sizes.sum(axis=1).tolist())
    ]
    score_ddl = ", ".join(
        f"`{prefix}{scorer.name}` double"
        for prefix in ("", "mean_")
        for scorer in scorers
    )
    return create_local_dataframe(
        spark, rows, f"fold int, train_rows bigint, test_rows bigint, {score_ddl}"
    )
