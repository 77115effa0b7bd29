"""Regression and classification metrics over scored DataFrames, for multiple models at once.

Classification inputs contain the ``by`` columns identifying the model, a ``label`` and a ``prediction``
(0-based class IDs), and a ``probability`` array, which is null for models that do not output probabilities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.arrays import array_sum
from tabloom.functions.columns import collection_literal
from tabloom.functions.numbers import ratio_or_zero
from tabloom.operators.ranking_metrics import macro_auc

# Clip probabilities by the float64 machine epsilon to keep the log loss finite.
PROBABILITY_EPSILON = 2.0**-52
REPORT_METRICS = ("precision", "recall", "f1")


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """Return one (n, mse, r2) row from ``actual`` and ``predicted``; r2 is null if ``actual`` is constant."""
    mse = F.avg(F.pow(F.col("actual") - F.col("predicted"), 2))
    r2 = F.when(
        F.min("actual") < F.max("actual"), 1 - F.try_divide(mse, F.var_pop("actual"))
    )
    return predictions.agg(F.count("*").alias("n"), mse.alias("mse"), r2.alias("r2"))


def row_log_loss() -> Column:
    """Return the negative log of the clipped probability predicted for each row's true class."""
    true_class_prob = F.col("probability")[F.col("label")]
    clipped = F.least(
        F.greatest(true_class_prob, F.lit(PROBABILITY_EPSILON)),
        F.lit(1 - PROBABILITY_EPSILON),
    )
    return F.when(true_class_prob.isNotNull(), -F.log(clipped))


def accuracy(prediction: str = "prediction") -> Column:
    """Return an aggregate for the fraction of correct predictions, ignoring null predictions."""
    return F.avg((F.col(prediction) == F.col("label")).cast("double"))


def summarise_predictions(
    predictions: DataFrame, by: Sequence[str], n_classes: int
) -> DataFrame:
    """Return n, accuracy, log_loss and a dense ``confusion`` matrix (one row per true class) for each model."""
    counts = predictions.groupBy(*by, "label", "prediction").agg(
        F.count("*").alias("cases"), F.sum(row_log_loss()).alias("loss")
    )
    summary = counts.groupBy(*by).agg(
        F.sum("cases").alias("n"),
        F.expr("sum(if(label = prediction, cases, 0)) / sum(cases) AS accuracy"),
        F.expr("sum(loss) / sum(cases) AS log_loss"),
        F.expr(
            f"map_from_entries(collect_list(struct(label * {n_classes} + prediction, cases))) AS cells"
        ),
    )
    class_ids = F.sequence(F.lit(0), F.lit(n_classes - 1))

    def build_confusion_row(label: Column) -> Column:
        return F.transform(
            class_ids,
            lambda prediction: F.zeroifnull(
                F.col("cells")[label * n_classes + prediction]
            ),
        )

    return summary.withColumn(
        "confusion", F.transform(class_ids, build_confusion_row)
    ).drop("cells")


def per_class_metrics(confusion_matrix: Column) -> Column:
    """Return class_id, precision, recall, f1, support and predicted for each class, treating 0/0 as 0."""

    def compute_class_metrics(row: Column, class_id: Column) -> Column:
        true_positives = row[class_id]
        support = array_sum(row, "bigint")
        n_predicted = array_sum(
            F.transform(confusion_matrix, lambda matrix_row: matrix_row[class_id]),
            "bigint",
        )
        return F.struct(
            class_id.alias("class_id"),
            ratio_or_zero(true_positives, n_predicted).alias("precision"),
            ratio_or_zero(true_positives, support).alias("recall"),
            ratio_or_zero(2 * true_positives, support + n_predicted).alias("f1"),
            support.alias("support"),
            n_predicted.alias("predicted"),
        )

    return F.transform(confusion_matrix, compute_class_metrics)


def explode_confusion_matrix(summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode each model's confusion matrix into one (by..., label, prediction, n) row per cell."""
    rows = summary.select(*by, F.posexplode("confusion").alias("label", "row"))
    return rows.select(*by, "label", F.posexplode("row").alias("prediction", "n"))


def report_entries(summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build each model's classification report: per-class rows, 'accuracy', 'macro avg' and 'weighted avg'.

    Only classes that occur as a label or a prediction are included.
    """
    observed_classes = F.filter(
        per_class_metrics(F.col("confusion")),
        lambda c: c["support"] + c["predicted"] > 0,
    )

    def build_entry(name: Column, metrics: Sequence[Column], support: Column) -> Column:
        metric_columns = [
            value.alias(metric) for metric, value in zip(REPORT_METRICS, metrics)
        ]
        return F.struct(name.alias("entry"), *metric_columns, support.alias("support"))

    def macro_average(metric: str) -> Column:
        return array_sum(F.col("occurring")[metric]) / F.size("occurring")

    def weighted_average(metric: str) -> Column:
        return array_sum(
            F.transform("occurring", lambda c: c[metric] * c["support"])
        ) / F.col("n")

    per_class = F.transform(
        "occurring",
        lambda c: build_entry(
            c["class_id"].cast("string"), [c[m] for m in REPORT_METRICS], c["support"]
        ),
    )
    overall = F.array(
        build_entry(
            F.lit("accuracy"), [F.col("accuracy")] * len(REPORT_METRICS), F.col("n")
        ),
        build_entry(
            F.lit("macro avg"), [macro_average(m) for m in REPORT_METRICS], F.col("n")
        ),
        build_entry(
            F.lit("weighted avg"),
            [weighted_average(m) for m in REPORT_METRICS],
            F.col("n"),
        ),
    )
    return summary.withColumn("occurring", observed_classes).select(
        *by, F.inline(F.concat(per_class, overall))
    )


def evaluate_models(
    predictions: DataFrame, by: Sequence[str], classes: Sequence
) -> DataFrame:
    """Return one row per model with classes, n, accuracy, log_loss, pr_auc, roc_auc, report and confusion."""
    auc_df = macro_auc(predictions, by).drop("pr_trapezoid")
    class_names = collection_literal([str(name) for name in classes], "array<string>")
    summary = summarise_predictions(predictions, by, len(classes)).join(
        auc_df, list(by), "left"
    )
    return summary.withColumns(
        {"classes": class_names, "report": per_class_metrics(F.col("confusion"))}
    )
