"""Precision-recall curves, ROC AUC and PR AUC for many models at once.

Input rows have the ``model_cols`` that identify a model, a ``label`` (a 0-based class index) and a
``probability`` array. Tied scores are aggregated first and the cumulative counts are range-partitioned, so
there is no size limit on a single class of a single model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.operators.joins import join_lookup_table
from tabloom.operators.ordering import add_running_totals
from tabloom.runtime.storage import checkpoint

# Scores are binned on the log-odds scale, which preserves resolution where they cluster near 0 and 1.
BINS_PER_LOG_ODDS = 256


def _explode_class_scores(scores_df: DataFrame, model_cols: Sequence[str]) -> DataFrame:
    return scores_df.select(
        *model_cols, "label", F.posexplode("probability").alias("class_id", "threshold")
    )


def _outcome_counts() -> list[Column]:
    return [
        F.expr("count_if(label = class_id) AS pos"),
        F.expr("count_if(label != class_id) AS neg"),
    ]


def _threshold_counts(
    scores_df: DataFrame, model_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count the rows at each threshold (``pos``, ``neg``) and at or above it (``tp``, ``fp``), per class."""
    counts_df = (
        _explode_class_scores(scores_df, model_cols)
        .groupBy(*model_cols, "class_id", "threshold")
        .agg(*_outcome_counts(), *extra_aggs)
    )
    running_totals = {"tp": F.col("pos"), "fp": F.col("neg")}
    return add_running_totals(
        counts_df, [*model_cols, "class_id"], [F.desc("threshold")], running_totals
    )


def precision_recall_curves(
    scores_df: DataFrame, model_cols: Sequence[str]
) -> DataFrame:
    """Return one precision-recall point per distinct score for each class present in the labels."""
    points_df = _threshold_counts(scores_df, model_cols)
    counts_df = scores_df.groupBy(*model_cols, F.col("label").alias("class_id")).agg(
        F.count("*").alias("positives")
    )
    totals_df = counts_df.withColumn(
        "frequency", F.sum("positives").over(Window.partitionBy(*model_cols))
    )
    return (
        join_lookup_table(points_df, totals_df, [*model_cols, "class_id"])
        .where("positives > 0")
        .select(*model_cols, "class_id", "threshold", "tp", "fp", "positives")
        .withColumns(
            {"precision": F.expr("tp / (tp + fp)"), "recall": F.expr("tp / positives")}
        )
        .drop("positives")
    )


def per_class_auc(scores_df: DataFrame, model_cols: Sequence[str]) -> DataFrame:
    """Compute exact one-vs-rest AUCs for each class that has both positives and negatives.

    ``roc_auc`` gives ties half credit. ``pr_auc`` is step-wise average precision, and ``pr_trapezoid``
    applies the trapezoidal rule, starting from recall 0 and precision 1.
    """
    precision = "tp / (tp + fp)"
    previous_precision = "coalesce(try_divide(tp - pos, tp - pos + fp - neg), 1)"
    sums_df = (
        _threshold_counts(scores_df, model_cols)
        .groupBy(*model_cols, "class_id")
        .agg(
            F.sum("pos").alias("positives"),
            F.sum("neg").alias("negatives"),
            F.expr("sum(neg * (tp - pos / 2)) AS roc_auc"),
            F.expr(f"sum(pos * ({precision})) AS pr_auc"),
            F.expr(
                f"sum(pos * ({precision} + {previous_precision}) / 2) AS pr_trapezoid"
            ),
        )
    )
    return sums_df.where("positives > 0 AND negatives > 0").withColumns(
        {
            "roc_auc": F.expr("roc_auc / (double(positives) * negatives)"),
            "pr_auc": F.expr("pr_auc / positives"),
            "pr_trapezoid": F.expr("pr_trapezoid / positives"),
        }
    )


def macro_auc(scores_df: DataFrame, model_cols: Sequence[str]) -> DataFrame:
    """Return the unweighted mean of each :func:`per_class_auc` metric per model."""
    means = [
        F.avg(metric).alias(metric) for metric in ("roc_auc", "pr_auc", "pr_trapezoid")
    ]
    return per_class_auc(scores_df, model_cols).groupBy(*model_cols).agg(*means)


def mean_per_model(col_name: str, model_cols: Sequence[str]) -> Column:
    """Average a per-class or per-pair column over a window partitioned by model. Assumes few rows per model."""
    return F.avg(col_name).over(Window.partitionBy(*model_cols))


def pairwise_auc(
    scores_df: DataFrame, model_cols: Sequence[str], n_classes: int
) -> DataFrame:
    """Compute one-vs-one ROC AUC (Hand and Till, 2001) for each pair of classes present in the labels."""
    class_ids = range(n_classes)
    counts_df = _threshold_counts(
        scores_df,
        model_cols,
        *[F.expr(f"count_if(label = {c}) AS of_{c}") for c in class_ids],
    )
    pair_aggs = [
        F.expr(f"struct(sum(of_{c}) AS size, sum(of_{c} * (tp - pos / 2)) AS wins)")
        for c in class_ids
    ]
    ordered_pairs_df = (
        counts_df.groupBy(*model_cols, "class_id")
        .agg(F.sum("pos").alias("positives"), F.array(*pair_aggs).alias("duels"))
        .select(
            *model_cols,
            "class_id",
            "positives",
            F.posexplode("duels").alias("rival", "duel"),
        )
        .where("rival != class_id AND positives > 0 AND duel.size > 0")
        .withColumn("auc", F.expr("duel.wins / (double(positives) * duel.size)"))
    )
    pair_cols = [
        F.least("class_id", "rival").alias("class_a"),
        F.greatest("class_id", "rival").alias("class_b"),
    ]
    return ordered_pairs_df.groupBy(*model_cols, *pair_cols).agg(
        F.sum("positives").alias("n"),
        F.min_by("auc", "class_id").alias("auc_a"),
        F.max_by("auc", "class_id").alias("auc_b"),
        F.avg("auc").alias("pair_auc"),
    )


def approximate_macro_auc(
    scores_df: DataFrame, model_cols: Sequence[str], tolerance: float = 0.005
) -> DataFrame:
    """Return (model_cols..., n, roc_auc, pr_auc), with each AUC guaranteed within ``tolerance`` of the exact value.

    A bounded histogram per class gives lower and upper bounds on each AUC, and the estimate is their
    midpoint. Models whose scores are too tightly clustered to meet the tolerance fall back to exact AUC.
    """
    estimates_df = checkpoint(_binned_auc(scores_df, model_cols))
    exceeds_tolerance = F.coalesce(F.col("error") > tolerance, F.lit(False))
    within_tolerance_df = estimates_df.where(~exceeds_tolerance).drop("error")
    fallback_models_df = estimates_df.where(exceeds_tolerance).select(*model_cols, "n")
    if fallback_models_df.isEmpty():
        return within_tolerance_df
    fallback_scores_df = join_lookup_table(
        scores_df, fallback_models_df.withColumn("frequency", F.col("n")), model_cols
    ).where("n IS NOT NULL")
    return within_tolerance_df.unionByName(
        macro_auc(fallback_scores_df, [*model_cols, "n"]).drop("pr_trapezoid")
    )


def _binned_auc(scores_df: DataFrame, model_cols: Sequence[str]) -> DataFrame:
    """Return each model's row count, estimated macro ROC and PR AUC, and an upper bound on their ``error``."""
    log_odds_bin = F.expr(
        f"""CASE WHEN threshold <= 0 THEN double('-inf') WHEN threshold >= 1 THEN double('inf')
            ELSE floor({BINS_PER_LOG_ODDS} * ln(threshold / (1 - threshold))) END AS bin"""
    )
    bins = _explode_class_scores(scores_df, model_cols).groupBy(
        *model_cols, "class_id", log_odds_bin
    )
    counts_df = bins.agg(
        *_outcome_counts(), F.expr("min(threshold) < max(threshold) AS mixed")
    )
    window = Window.partitionBy(*model_cols, "class_id").orderBy(F.desc("bin"))
    # In a bin with differing scores, a positive may rank below all of its negatives (worst) or above them (best).
    bounds_df = counts_df.withColumns(
        {"tp": F.sum("pos").over(window), "fp": F.sum("neg").over(window)}
    ).selectExpr(
        "*",
        "if(mixed, (tp - pos + 1) / (tp - pos + 1 + fp), tp / (tp + fp)) AS worst",
        "if(mixed AND pos > 0, tp / (tp + fp - neg), tp / (tp + fp)) AS best",
    )
    n_pairs = "double(sum(pos)) * sum(neg)"
    n_positives = "if(sum(neg) > 0, sum(pos), 0)"
    per_class_df = bounds_df.groupBy(*model_cols, "class_id").agg(
        F.expr("sum(pos + neg) AS n"),
        F.expr(f"try_divide(sum(neg * (tp - pos / 2)), {n_pairs}) AS roc_auc"),
        F.expr(
            f"try_divide(sum(if(mixed, neg * (pos / 2), 0)), {n_pairs}) AS roc_error"
        ),
        F.expr(f"try_divide(sum(pos * (best + worst) / 2), {n_positives}) AS pr_auc"),
        F.expr(f"try_divide(sum(pos * (best - worst) / 2), {n_positives}) AS pr_error"),
    )
    return per_class_df.groupBy(*model_cols).agg(
        F.max("n").alias("n"),
        F.avg("roc_auc").alias("roc_auc"),
        F.avg("pr_auc").alias("pr_auc"),
        F.greatest(F.avg("roc_error"), F.avg("pr_error")).alias("error"),
    )
