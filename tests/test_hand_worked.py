"""Small test cases covering ties, nulls and empty groups, with hand-computed expected results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabloom.functions.arrays import multiples
from tabloom.functions.numbers import checked_division
from tabloom.functions.text import format_labelled_fields
from tabloom.operators import quantiles
from tabloom.operators.categories import compare_categories, ranked_frequencies
from tabloom.operators.constraints import (
    count_violations,
    cascade_delete,
    find_unmatched_keys,
)
from tabloom.operators.distributions import find_outliers
from tabloom.operators.labels import add_class_encoding
from tabloom.operators.metrics import summarise_predictions, report_entries
from tabloom.operators.splits import split_at_random, with_folds
from tabloom.runtime.frames import create_local_dataframe
from tests.support import close, rows_of


def test_counts_constraint_violations(spark):
    rows = [(1, 7, "ab", 1.0), (2, 7, "abc", math.nan), (3, None, None, None)]
    rows += [(4, None, "🙂🙂", math.inf), (5, 8, "a  ", 0.0)]
    df = create_local_dataframe(
        spark, rows, "id int, code int, name string, size double"
    )
    assert rows_of(
        count_violations(df, "id", ["id", "size"], {"name": 2}, ["code", "name"])
    ) == [
        ("max_length", "name", 2, 2),
        ("not_null", "id", 0, None),
        ("not_null", "size", 2, 2),
        ("unique", "code", 2, 1),
        ("unique", "name", 0, None),
    ]


def test_unmatched_keys_and_cascade_delete(spark):
    parent_df = create_local_dataframe(
        spark, [(1, 10), (2, None), (3, 30), (4, 5)], "id int, age int"
    )
    child_df = create_local_dataframe(spark, [(1,), (2,), (9,), (None,)], "of int")
    expected_unmatched = [
        (3, "missing_child"),
        (4, "missing_child"),
        (9, "orphan_child"),
    ]
    assert (
        rows_of(find_unmatched_keys(parent_df, child_df, "id", "of"))
        == expected_unmatched
    )
    remaining_dfs = cascade_delete(parent_df, child_df, "id", "of", F.col("age") < 30)
    assert list(map(rows_of, remaining_dfs)) == [
        [(2, None), (3, 30)],
        [(None,), (2,), (9,)],
    ]


def test_category_frequencies_and_train_test_comparison(spark):
    categories = ("b", "a", "B", "b", "a", None)
    train_df = create_local_dataframe(
        spark,
        [(category, None) for category in categories],
        "kind string, unset string",
    )
    test_df = create_local_dataframe(spark, [("a", None), ("", None)], train_df.schema)
    frequencies = [
        ("kind", "B", 1, 0.2, 3),
        ("kind", "a", 2, 0.4, 1),
        ("kind", "b", 2, 0.4, 2),
    ]
    assert rows_of(ranked_frequencies(train_df, train_df.columns)) == frequencies
    presence = [
        ("", "test_only"),
        ("B", "train_only"),
        ("a", "both"),
        ("b", "train_only"),
    ]
    assert rows_of(compare_categories(train_df, test_df, train_df.columns)) == [
        ("kind", *row) for row in presence
    ]


def test_class_encoding(spark):
    df = create_local_dataframe(spark, [("b",), ("a",), ("b",), ("b",)], "label string")
    assert rows_of(add_class_encoding(df, "label")) == [
        ("a", 0, [1, 0], 2.0),
        *[("b", 1, [0, 1], 4 / 6)] * 3,
    ]


def test_outliers_are_strictly_outside_iqr_bounds(spark):
    # The quartiles of the nine finite values are 2 and 6, so the 1.5 * IQR bounds are -4 and 12.
    values = [-5.0, -4.0, 2.0, 3.0, 4.0, 5.0, 6.0, 12.0, 12.5, None, math.nan, math.inf]
    df = create_local_dataframe(
        spark,
        [(*row, None) for row in enumerate(values)],
        "id int, x double, unset double",
    )
    assert rows_of(find_outliers(df, ["x", "unset"], "id")) == [
        (0, "x", -5, "low", -4),
        (8, "x", 12.5, "high", 12),
    ]


def test_report_entries(spark):
    rows = [
        ("m", label, prediction, None)
        for label, prediction in ((0, 0), (0, 0), (0, 2), (1, 0))
    ]
    scored_df = create_local_dataframe(
        spark,
        rows,
        "model string, label int, prediction int, probability array<double>",
    )
    assert close(
        rows_of(
            report_entries(
                summarise_predictions(scored_df, ["model"], 4), ["model"]
            ).drop("model")
        ),
        [
            ("0", 2 / 3, 2 / 3, 2 / 3, 3),
            ("1", 0.0, 0.0, 0.0, 1),
            ("2", 0.0, 0.0, 0.0, 0),
            ("accuracy", 0.5, 0.5, 0.5, 4),
            ("macro avg", 2 / 9, 2 / 9, 2 / 9, 4),
            ("weighted avg", 0.5, 0.5, 0.5, 4),
        ],
    )


def test_column_functions(spark):
    df = create_local_dataframe(
        spark, [(-3, 2.0), (0, -0.0), (None, 0.0)], "a bigint, b double"
    )
    a, b = F.col("a"), F.col("b")
    assert df.select(
        format_labelled_fields({"A": a, "B": b}),
        checked_division(a, b),
        multiples(a, 3),
    ).collect() == [
        ("A: -3, B: 2.0", ("ok", -1.5), [-3, -6, -9]),
        ("A: 0, B: -0.0", ("division_by_zero", None), [0, 0, 0]),
        ("A: None, B: 0.0", ("bad_input", None), None),
    ]


@pytest.mark.parametrize(
    "split",
    [
        lambda df: split_at_random(df, "id", 0.2, "label", quota_column="quota"),
        lambda df: with_folds(df, "id", "label"),
    ],
)
def test_splits_are_unchanged_with_too_many_labels_to_broadcast(
    spark, many_partitions, monkeypatch, split
):
    df = spark.range(403).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(nullif(id % 41, 7))) AS label"
    )
    expected = split(df)
    monkeypatch.setattr(quantiles, "MAX_GROUPS", 5)
    assert split(df).dtypes == expected.dtypes and rows_of(split(df)) == rows_of(
        expected
    )
