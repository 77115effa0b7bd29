"""End-to-end regression workflow: split, preprocess, fit, predict, evaluate and report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabloom.models.regression import LinearModel, LinearRegression
from tabloom.operators.chain import StepList
from tabloom.operators.metrics import regression_metrics
from tabloom.operators.ordering import number_first_rows
from tabloom.operators.splits import split_at_random, split_in_order
from tabloom.runtime.frames import create_local_dataframe
from tabloom.runtime.storage import make_unique_path
from tabloom.sources.snapshots import write_snapshot, write_tables

SPLITS = {"ordered": split_in_order, "random": split_at_random}
CHART_POINTS = 50
REPORT_SCHEMA = "term string, coefficient double, train_rows bigint, test_rows bigint, mse double, r2 double"


@dataclass(frozen=True)
class RegressionRun:
    """A fitted model, its test metrics and its three output tables.

    ``predictions`` has (key, actual, predicted) for every test row. ``report`` has each term's coefficient
    along with the row counts and metrics. ``chart`` has (point, actual, predicted) for the first test rows.
    """

    model: LinearModel
    mse: float | None
    r2: float | None
    predictions: DataFrame
    report: DataFrame
    chart: DataFrame


def run_regression(
    df: DataFrame,
    target: str,
    test_share: float = 0.3,
    steps: StepList = (),
    output_dir: str | None = None,
    key: str = "row_id",
    split_type: str = "ordered",
    fit_scope: str = "train",
) -> RegressionRun:
    """Fit ``steps`` and a :class:`LinearRegression` of ``target`` on the training set, and evaluate on the test set."""
    if split_type not in SPLITS:
        raise ValueError(
            f"Unknown split type {split_type!r}; choose from {list(SPLITS)}"
        )
    spark = df.sparkSession
    folder = output_dir or make_unique_path(spark, "regression")
    split_df = SPLITS[split_type](df, key, test_share)
    train_df = split_df.where("NOT is_test").drop("is_test")
    test_df = split_df.where("is_test").drop("is_test")

    regression = LinearRegression(target, steps, key, fit_scope).fit(train_df)
    model = regression.model
    predictions_df = write_snapshot(
        regression.predict(test_df), f"{folder}/predictions"
    )
    n_test_rows, mse, r2 = regression_metrics(predictions_df).first()

    report_rows = [
        (*term, model.train_rows, n_test_rows, mse, r2) for term in model.terms()
    ]
    summaries = {
        "report": create_local_dataframe(spark, report_rows, REPORT_SCHEMA),
        "chart": number_first_rows(
            predictions_df, key, CHART_POINTS, "point", start=0
        ).drop(key),
    }
    return RegressionRun(
        model, mse, r2, predictions_df, **write_tables(spark, summaries, folder)
    )
