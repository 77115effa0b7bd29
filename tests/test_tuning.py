"""Tests for hyperparameter searches, tuning studies and classifier comparison by name."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabloom.models.base import MajorityClass
from tabloom.models.examples import LabelledTable
from tabloom.tuning.cross_validation import Scorer, build_fold_report
from tests.support import data_dir, rows_of


def distance_from_optimum(param_sets: list[dict]) -> list[float]:
    return [
        abs(math.log(p["rate"])) + abs(p["size"] - 70) / 30 + (p["kind"] != "b")
        for p in param_sets
    ]


def test_fold_report_accepts_custom_scorer(spark):
    error_scorer = Scorer.of_aggregate(
        "errors", lambda: F.expr("double(count_if(label != prediction))"), False
    )
    with LabelledTable(
        spark.range(9).selectExpr("id", "1 AS x", "id < 3 AS y"), "y", "id"
    ).examples() as examples:
        report_df = build_fold_report(
            MajorityClass(), examples.with_folds(2), [error_scorer]
        )
    assert report_df.columns == [
        "fold",
        "train_rows",
        "test_rows",
        "errors",
        "mean_errors",
    ]
    assert rows_of(report_df) == [(0, 4, 5, 2, 1.5), (1, 5, 4, 1, 1.5)]
