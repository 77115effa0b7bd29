"""Jobs that evaluate and compare ten-class models from their logged held-out scores.

A run is identified by its title and run number. Rows with an invalid label or probability array are ignored, and
duplicate rows are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.operators import metrics, ranking_metrics
from tabloom.operators.ranking_metrics import per_class_auc, mean_per_model
from tabloom.plans.inputs import RUN_KEY_COLUMNS, load_logged_scores
from tabloom.runtime.frames import cached
from tabloom.runtime.storage import make_unique_path
from tabloom.sources.datasets import DIGITS
from tabloom.workflows.results import ResultStore


def _load_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.summarise_predictions(
        load_logged_scores(spark, data_dir), RUN_KEY_COLUMNS, len(DIGITS)
    )


def accuracy_and_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and log loss for each run."""
    return _load_outcome_summary(spark, data_dir).drop("confusion")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's examples by true and predicted class, including zero counts."""
    return metrics.explode_confusion_matrix(
        _load_outcome_summary(spark, data_dir), RUN_KEY_COLUMNS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-class precision, recall, F1 and support, plus accuracy and two averages."""
    return metrics.report_entries(
        _load_outcome_summary(spark, data_dir), RUN_KEY_COLUMNS
    )


def roc_auc_ovr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact one-vs-rest ROC AUC per class, and the macro average."""
    auc_df = per_class_auc(
        load_logged_scores(spark, data_dir), RUN_KEY_COLUMNS
    ).withColumnRenamed("roc_auc", "auc")
    return auc_df.select(
        *RUN_KEY_COLUMNS,
        "class_id",
        "positives",
        "negatives",
        "auc",
        mean_per_model("auc", RUN_KEY_COLUMNS).alias("macro_auc"),
    )


def roc_auc_ovo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact one-vs-one ROC AUC per class pair, and the macro average."""
    pairwise_df = ranking_metrics.pairwise_auc(
        load_logged_scores(spark, data_dir), RUN_KEY_COLUMNS, len(DIGITS)
    )
    return pairwise_df.withColumn(
        "macro_auc", mean_per_model("pair_auc", RUN_KEY_COLUMNS)
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on the precision-recall curve for each run and class."""
    return ranking_metrics.precision_recall_curves(
        load_logged_scores(spark, data_dir), RUN_KEY_COLUMNS
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's step-wise average precision per class, and the macro average."""
    return per_class_auc(load_logged_scores(spark, data_dir), RUN_KEY_COLUMNS).select(
        *RUN_KEY_COLUMNS,
        "class_id",
        "positives",
        F.col("pr_auc").alias("average_precision"),
        mean_per_model("pr_auc", RUN_KEY_COLUMNS).alias("macro_average_precision"),
    )


def pr_auc_trapezoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's trapezoidal precision-recall AUC per class, and the macro average."""
    auc_df = per_class_auc(
        load_logged_scores(spark, data_dir), RUN_KEY_COLUMNS
    ).withColumnRenamed("pr_trapezoid", "area")
    return auc_df.select(
        *RUN_KEY_COLUMNS,
        "class_id",
        "area",
        mean_per_model("area", RUN_KEY_COLUMNS).alias("macro_area"),
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's ROC AUC and average precision to within 0.005, using histograms instead of a sort."""
    return ranking_metrics.approximate_macro_auc(
        load_logged_scores(spark, data_dir), RUN_KEY_COLUMNS
    )


def results_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert results by title, keeping the latest run, and return the store's contents."""
    store = ResultStore(
        spark, f"{output_dir or make_unique_path(spark, 'logged')}/logged_outcomes"
    )
    store.save(_load_outcome_summary(spark, data_dir), order_by="run_no")
    return store.load().select(*RUN_KEY_COLUMNS, "n", "accuracy", "confusion")


def _build_result_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> ResultStore:
    store = ResultStore(
        spark, f"{output_dir or make_unique_path(spark, 'logged')}/logged_results"
    )
    with cached(load_logged_scores(spark, data_dir)) as scores_df:
        store.save(
            metrics.evaluate_models(scores_df, RUN_KEY_COLUMNS, DIGITS),
            order_by="run_no",
        )
    return store


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each model's latest result and rank six algorithms, showing default and tuned results side by side."""
    return _build_result_store(spark, data_dir, output_dir).leaderboard()


def best_model_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the classification report and confusion matrix of the model with the best average precision."""
    store = _build_result_store(spark, data_dir, output_dir)
    return store.report(store.best_title())
