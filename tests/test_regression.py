from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabloom.models.regression import LinearRegression, NotFittedError
from tabloom.plans import regressions
from tabloom.sources.datasets import RETAIL_FEATURES
from tabloom.workflows.regression import run_regression
from tests import brute_force
from tests.support import read_pandas, rows_of


def fit_reference_model(pdf, target, test_fraction, features, fill=False, scale=False):
    """Fit least squares and return the coefficients, training row count and test rows with predictions."""
    pdf, split_index = brute_force.finite(pdf), int(len(pdf) * (1 - test_fraction))
    required_columns = [target] if fill else [*features, target]
    train_pdf = pdf[:split_index].dropna(subset=required_columns)
    test_pdf = pdf[split_index:].dropna(subset=required_columns)
    x_train, x_test = brute_force.preprocess_train_test(
        train_pdf, test_pdf, features, scale
    )
    weights, intercept = brute_force.fit_least_squares(
        x_train, train_pdf[target].to_numpy(float)
    )
    terms = {**dict(zip(features, weights)), "intercept": intercept}
    return (
        terms,
        len(train_pdf),
        test_pdf.assign(
            actual=test_pdf[target], predicted=x_test @ weights + intercept
        ),
    )


def assert_regression_metrics(result_pdf: pd.DataFrame, test_pdf: pd.DataFrame) -> None:
    mse = np.mean((test_pdf.actual - test_pdf.predicted) ** 2)
    np.testing.assert_allclose(
        result_pdf[["mse", "r2"]],
        [[mse, 1 - mse / test_pdf.actual.var(ddof=0)]] * len(result_pdf),
    )


def test_sales_regression(spark, odd_dir):
    test_pdf = read_pandas(odd_dir, "retail_test")
    test_pdf["total_sales"] = read_pandas(odd_dir, "retail_submission").predicted_sales
    pdf = pd.concat([read_pandas(odd_dir, "retail_train"), test_pdf], ignore_index=True)
    terms, _, holdout_pdf = fit_reference_model(
        pdf, "total_sales", 0.3, RETAIL_FEATURES, fill=True, scale=True
    )
    result_pdf = regressions.retail_sales_regression(spark, odd_dir).toPandas()
    assert dict(zip(result_pdf.term, result_pdf.coefficient)) == pytest.approx(
        terms, rel=1e-8
    )
    assert_regression_metrics(result_pdf, holdout_pdf)


@pytest.mark.parametrize(
    ("job", "name", "target", "share", "fill"),
    [
        (
            regressions.diabetes_outcome_regression,
            "diabetes_exams",
            "outcome",
            0.2,
            False,
        ),
        (regressions.taxi_price_regression, "taxi_trips", "trip_price", 0.25, True),
    ],
)
def test_single_table_regressions(spark, odd_dir, job, name, target, share, fill):
    pdf = read_pandas(odd_dir, name)
    terms, n_train, holdout_pdf = fit_reference_model(
        pdf, target, share, pdf.columns.drop(["row_id", target]), fill
    )
    result_pdf = job(spark, odd_dir).toPandas()
    assert dict(zip(result_pdf.term, result_pdf.coefficient)) == pytest.approx(
        terms, rel=1e-8
    )
    assert set(zip(result_pdf.train_rows, result_pdf.test_rows)) == {
        (n_train, len(holdout_pdf))
    }
    assert_regression_metrics(result_pdf, holdout_pdf)


def test_housing_predictions(spark, odd_dir):
    pdf = read_pandas(odd_dir, "housing_tracts")
    _, _, holdout_pdf = fit_reference_model(
        pdf, "medv", 0.3, pdf.columns.drop(["row_id", "medv"])
    )
    result_pdf = (
        regressions.housing_value_regression(spark, odd_dir)
        .toPandas()
        .sort_values("point")
    )
    assert result_pdf.point.tolist() == list(range(len(holdout_pdf)))
    columns = ["row_id", "actual", "predicted"]
    np.testing.assert_allclose(result_pdf[columns], holdout_pdf[columns], rtol=1e-9)
    assert_regression_metrics(result_pdf, holdout_pdf)


def test_collinear_features_yield_minimum_norm_solution(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        rng.integers(0, 99, (300, 2)) + [10**6, 0], columns=["a", "b"]
    ).astype(float)
    pdf = pdf.assign(triple=3 * pdf.a, total=pdf.a + pdf.b, same=0.5)
    y = 2 * pdf.a - pdf.b + rng.normal(size=300)
    df = spark.createDataFrame(pdf.assign(y=y, row_id=pdf.index)).repartition(5)
    *weights, intercept = dict(LinearRegression("y").fit(df).model.terms()).values()
    expected_weights, expected_intercept = brute_force.fit_least_squares(
        pdf.to_numpy() - pdf.iloc[0].to_numpy(), y
    )
    np.testing.assert_allclose(weights, expected_weights, atol=1e-9)
    assert intercept == pytest.approx(
        expected_intercept - pdf.iloc[0] @ expected_weights, abs=1e-3
    )


def test_holdout_rows_do_not_leak_into_model(spark):
    clean_df = spark.range(200).selectExpr(
        "id AS row_id", "if(id % 9 = 0, null, id % 7) AS x", "id % 7 * 2.0D AS y"
    )
    corrupted_df = clean_df.withColumns(
        {name: F.expr(f"if(row_id < 140, {name}, 50)") for name in ("x", "y")}
    )
    steps = [("fill_missing", {"strategy": "mean"}), ("standard_scale", {})]
    runs = [run_regression(df, "y", 0.3, steps) for df in (clean_df, corrupted_df)]
    assert dict(runs[0].model.terms()) == pytest.approx(dict(runs[1].model.terms()))
    assert runs[1].r2 is None
    assert [point[:2] for point in rows_of(runs[0].chart)] == [
        (n, (140 + n) % 7 * 2) for n in range(50)
    ]


def test_steps_can_be_fitted_separately_on_each_split(spark):
    train_df = spark.range(5).selectExpr("id AS row_id", "id AS x", "id AS y")
    shifted_df = train_df.withColumn("x", train_df.x + 100)
    for scope, mse in {"train": 100**2, "each": 0}.items():
        regression = LinearRegression(
            "y", [("standard_scale", {})], fit_scope=scope
        ).fit(train_df)
        assert regression.evaluate(shifted_df).first().mse == pytest.approx(mse)


def test_unfitted_model_and_invalid_inputs_raise(spark):
    df = spark.range(9).selectExpr("id AS row_id", "string(id) AS word", "id AS y")
    for method in (LinearRegression("y").predict, LinearRegression("y").evaluate):
        with pytest.raises(NotFittedError):
            method(df)
    with pytest.raises(ValueError, match="Unknown split type"):
        run_regression(df, "y", split_type="alphabetical")
    with pytest.raises(ValueError, match="drop or encode"):
        LinearRegression("y").fit(df)
