"""Jobs that analyse trial logs from previous hyperparameter searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabloom.sources.datasets import read_table
from tabloom.tuning import trials


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best score and its hyperparameters for each study."""
    return trials.best_per_study(
        read_table(spark, data_dir, "tuning_trials"), "algorithm"
    )


def param_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each study's score variance explained by each hyperparameter alone."""
    return trials.parameter_importances(read_table(spark, data_dir, "tuning_trials"))


def param_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best score for each evaluated pair of hyperparameter values, for use in contour plots."""
    return trials.parameter_surfaces(read_table(spark, data_dir, "tuning_trials"))
