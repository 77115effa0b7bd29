"""Tests for row numbers, running totals, quantiles, splits and salted joins across many partitions."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabloom.operators import quantiles
from tabloom.operators.joins import join_lookup_table
from tabloom.operators.ordering import add_row_number, add_running_totals
from tabloom.operators.splits import (
    allocate_test_counts,
    ordered_train_size,
    split_at_random,
    split_in_order,
)
from tabloom.plans import preparation
from tabloom.runtime.frames import create_local_dataframe
from tabloom.runtime.session import BROADCAST_BYTES_SETTING, overridden
from tests.support import get_executed_plan, rows_of

pytestmark = pytest.mark.usefixtures("many_partitions")


def get_max_partition_size(df) -> int:
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_row_numbers_are_consecutive_and_partitions_balanced_despite_ties(spark):
    df = spark.range(3000).withColumn("tied", F.expr("if(id % 3 = 0, null, id % 2)"))
    numbered_df = add_row_number(
        df, [F.desc_nulls_last("tied"), "id"], "number", start=5
    )
    ids = sorted(
        range(3000), key=lambda key: (key % 3 == 0, key % 3 != 0 and -(key % 2), key)
    )
    assert rows_of(numbered_df.select("number", "id")) == list(enumerate(ids, 5))
    assert get_max_partition_size(numbered_df) < 700
    assert add_row_number(df.limit(0), ["id"], "number").count() == 0


def test_running_totals_split_skewed_group_across_partitions(spark):
    rng = np.random.default_rng(0)
    groups = rng.choice(["hot", "hot", "hot", "a", "b", None], 2000)
    pdf = pd.DataFrame(
        {"group": groups, "at": rng.permutation(2000), "n": rng.integers(0, 9, 2000)}
    )
    result_df = add_running_totals(
        spark.createDataFrame(pdf), ["group"], [F.desc("at")], {"sum": F.col("n")}
    )
    sorted_pdf = pdf.sort_values("at", ascending=False)
    expected = sorted_pdf.groupby("group", dropna=False).n.cumsum()
    assert rows_of(result_df.select("at", "sum")) == sorted(
        zip(sorted_pdf["at"], expected)
    )
    assert get_max_partition_size(result_df.where("sum >= 0")) < (groups == "hot").sum()


def test_quantiles_are_exact_after_multiple_refinement_passes(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "BUCKETS", 16)
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "tailed": np.append(rng.lognormal(0, 3, 998), [1.7e308, -1.7e308]),
            "tied": np.where(rng.random(1000) < 0.4, 2.0, rng.normal(2, 1e-12, 1000)),
            "gaps": np.where(rng.random(1000) < 0.5, np.inf, rng.integers(0, 5, 1000)),
            "empty": np.nan,
        }
    )
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    actual = quantiles.exact_quantiles(
        spark.createDataFrame(pdf), list(pdf), probabilities
    )
    assert set(actual) == {"tailed", "tied", "gaps"}
    for name, values in actual.items():
        np.testing.assert_allclose(
            values,
            np.quantile(pdf[name][np.isfinite(pdf[name])], probabilities),
            rtol=1e-15,
        )


def test_lookup_join_salts_hot_and_null_keys_above_broadcast_threshold(spark):
    df = spark.range(6000).withColumn(
        "word", F.expr("CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END")
    )
    lookup_df = (
        df.dropna()
        .groupBy("word")
        .agg(F.count("*").alias("frequency"), F.min("id").alias("first"))
    )
    with overridden(spark, {BROADCAST_BYTES_SETTING: 0}):
        joined_df = join_lookup_table(
            df.withColumn("word", df.word.cast("int")), lookup_df, ["word"]
        )
        expected = [
            (key, [0, 0 if key == 1 else key, None][key % 3]) for key in range(6000)
        ]
        assert rows_of(joined_df.select("id", "first")) == expected
        assert "Broadcast" not in get_executed_plan(joined_df)
        assert get_max_partition_size(joined_df) < 1300


@pytest.mark.parametrize(
    ("n_rows", "share", "train"),
    [(768, 0.2, 614), (230, 0.3, 161), (90, 0.3, 62), (1, 0.3, 0)],
)
def test_ordered_split_assigns_lowest_keys_to_train(spark, n_rows, share, train):
    assert ordered_train_size(n_rows, share) == train
    keys = [2**63 - 1 - i**3 for i in range(n_rows)]
    split_df = split_in_order(
        create_local_dataframe(spark, zip(keys), "key bigint"), "key", share
    )
    assert [is_test for _, is_test in rows_of(split_df)] == [False] * train + [True] * (
        n_rows - train
    )


def test_random_split_is_exact_uniform_and_independent_of_partitioning(spark):
    def get_test_keys(df, seed=42) -> list[int]:
        return [
            key
            for key, is_test in rows_of(split_at_random(df, "id", 0.2, seed=seed))
            if is_test
        ]

    keys = get_test_keys(spark.range(10_001))
    assert len(keys) == 2001
    assert all(
        350 < count < 450
        for count in Counter(min(key, 9999) // 2000 for key in keys).values()
    )
    assert get_test_keys(spark.range(10_001).repartition(3)) == keys
    assert len(set(get_test_keys(spark.range(10_001), seed=7)) & set(keys)) < 500


def test_splits_reject_invalid_arguments(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        split_at_random(spark.range(5), "id", 1.0)
    with pytest.raises(ValueError, match="integer column"):
        split_in_order(spark.range(5).selectExpr("string(id) AS id"), "id", 0.2)


def test_allocate_test_counts_uses_largest_remainder_method():
    assert allocate_test_counts({"b": 7, "a": 7, "c": 1}, 0.2) == {
        "a": 2,
        "b": 1,
        "c": 0,
    }
    assert allocate_test_counts({0: 35}, 0.2) == {0: 7}


def test_random_split_job_reports_test_count_on_every_row(spark, odd_dir):
    pdf = preparation.random_split(spark, odd_dir).toPandas()
    assert set(pdf.test_rows) == {pdf.is_test.sum()} == {math.ceil(len(pdf) / 5)}


def test_stratified_split_matches_per_class_test_counts(spark, odd_dir):
    pdf = preparation.stratified_split(spark, odd_dir).toPandas()
    test_counts = allocate_test_counts(Counter(pdf.label), 0.2)
    assert pdf.groupby("label").is_test.sum().to_dict() == test_counts
    assert pdf.class_test_rows.tolist() == pdf.label.map(test_counts).tolist()


def test_folds_are_balanced_in_every_class(spark, odd_dir):
    pdf = preparation.stratified_kfold(spark, odd_dir).toPandas().sort_values("id")
    for _, class_pdf in pdf.groupby("label"):
        expected_folds = [5 * i // len(class_pdf) for i in range(len(class_pdf))]
        assert (
            class_pdf.ordered_fold.tolist()
            == sorted(class_pdf.shuffled_fold)
            == expected_folds
        )
    assert (pdf.ordered_fold == pdf.shuffled_fold).mean() < 0.4
