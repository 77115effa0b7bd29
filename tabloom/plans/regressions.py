"""Linear regression jobs for sales, diabetes, taxi prices and home values, with train/test splits in file order.

Each job writes its test predictions, coefficients and first 50 chart points under ``output_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.operators.ordering import add_row_number
from tabloom.plans.inputs import load_all_sales
from tabloom.sources.datasets import (
    RETAIL_CATEGORICAL_COLUMNS,
    TAXI_CATEGORICAL_COLUMNS,
    read_table,
)
from tabloom.workflows.regression import run_regression

# The fallback fills a column that is all null in training with a constant, so it does not invalidate every row.
MODE_IMPUTATION_STEP = ("fill_missing", {"strategy": "most_frequent", "fallback": 0})
SALES_STEPS = (
    ("drop_columns", {"columns": ["transaction_id", "date_time"]}),
    MODE_IMPUTATION_STEP,
    ("ordinal_encode", {"columns": RETAIL_CATEGORICAL_COLUMNS}),
    ("standard_scale", {}),
)
TAXI_STEPS = (
    MODE_IMPUTATION_STEP,
    ("ordinal_encode", {"columns": TAXI_CATEGORICAL_COLUMNS}),
)


def retail_sales_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress total sales on imputed, encoded and scaled features and return coefficients and test metrics."""
    sales_df = load_all_sales(spark, data_dir)
    run = run_regression(
        sales_df,
        "total_sales",
        test_share=0.3,
        steps=SALES_STEPS,
        output_dir=output_dir,
    )
    return run.report.drop("train_rows", "test_rows")


def diabetes_outcome_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress the diabetes outcome on the raw measurements and return coefficients and test metrics."""
    exams_df = read_table(spark, data_dir, "diabetes_exams")
    return run_regression(
        exams_df, "outcome", test_share=0.2, steps=[], output_dir=output_dir
    ).report


def taxi_price_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress trip price on imputed and encoded features and return coefficients and test metrics."""
    trips_df = read_table(spark, data_dir, "taxi_trips")
    return run_regression(
        trips_df, "trip_price", test_share=0.25, steps=TAXI_STEPS, output_dir=output_dir
    ).report


def housing_value_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return actual and predicted home values for every test tract, with the model's test metrics."""
    tracts_df = read_table(spark, data_dir, "housing_tracts")
    run = run_regression(
        tracts_df, "medv", test_share=0.3, steps=[], output_dir=output_dir
    )
    predictions_df = add_row_number(run.predictions, ["row_id"], "point", start=0)
    metric_cols = [
        F.lit(run.mse).cast("double").alias("mse"),
        F.lit(run.r2).cast("double").alias("r2"),
    ]
    return predictions_df.select("row_id", "point", "actual", "predicted", *metric_cols)
