from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabloom.operators.chain import (
    Chain,
    TrainingTable,
    load_step,
    register_step,
    save_step,
)
from tabloom.operators.encoding import OneHotEncoder, OrdinalEncoder
from tabloom.operators.preprocessing import Imputer, StandardScaler, Step
from tabloom.plans.preparation import preprocess_fit_apply
from tabloom.runtime.frames import create_local_dataframe
from tabloom.sources.datasets import RETAIL_FEATURES, RETAIL_CATEGORICAL_COLUMNS
from tests import brute_force
from tests.support import read_pandas, rows_of


@pytest.fixture
def gappy(spark):
    values = [1.0, 2.0, 2.0, None, 4.0, 5.0, 100.0, math.nan]
    return create_local_dataframe(
        spark,
        [(key, x, None) for key, x in enumerate(values)],
        "key int, x double, void int",
    )


@pytest.mark.parametrize(
    ("strategy", "fill"), [("mean", 19), ("median", 3), ("most_frequent", 2)]
)
def test_imputer_fills_missing_values_and_skips_all_null_columns(gappy, strategy, fill):
    imputed_rows = rows_of(Imputer.fit(gappy, ["x", "void"], strategy).transform(gappy))
    assert [imputed_rows[0], imputed_rows[3], imputed_rows[7]] == [
        (0, 1, None),
        (3, fill, None),
        (7, fill, None),
    ]


def test_imputer_breaks_mode_ties_by_smallest_value_for_any_type(spark):
    timestamp = datetime(2024, 1, 1, 0, 0, 0, 7)
    rows = [(10, "b", timestamp), (9, "", None), (None, None, None)]
    df = create_local_dataframe(spark, rows, "n bigint, word string, at timestamp_ntz")
    assert Imputer.fit(df, df.columns).transform(df).collect()[2] == (9, "", timestamp)


def test_ordinal_encoder_uses_numeric_order_with_unseen_values_last(spark):
    encoder = OrdinalEncoder.fit(
        create_local_dataframe(spark, [(10,), (9,), (None,)], "n int"), ["n"]
    )
    encoded_df = encoder.transform(
        create_local_dataframe(
            spark, [(1, 9), (2, 10), (3, 5), (4, None)], "key int, n int"
        )
    )
    assert rows_of(encoded_df) == [(1, 0), (2, 1), (3, 2), (4, None)]


def test_one_hot_columns_are_named_after_their_values(spark):
    encoder = OneHotEncoder.fit(
        create_local_dataframe(spark, [("b.c",), ("a",), (None,)], "sky string"),
        ["sky"],
    )
    encoded_df = encoder.transform(
        create_local_dataframe(
            spark, [(1, "b.c"), (2, None), (3, "new")], "key int, sky string"
        )
    )
    assert encoded_df.columns == ["key", "sky_a", "sky_b.c", "sky_nan"]
    assert rows_of(encoded_df) == [(1, 0, 1, 0), (2, 0, 0, 1), (3, 0, 0, 0)]


def test_scaler_uses_population_stddev_and_zeroes_constant_columns(gappy):
    df = gappy.withColumn("same", F.lit(0.1))
    scaler = StandardScaler.fit(df, ["x", "same", "void"])
    assert scaler.deviations["x"] == pytest.approx(36.249138)
    assert rows_of(scaler.transform(df))[7] == (7, None, None, 0.0)


@pytest.mark.parametrize(
    ("step", "message"),
    [
        (("polish", {}), "Unknown steps"),
        (("drop_columns", {"columns": ["y"]}), "Unknown columns"),
        (("fill_missing", {"strategy": "guess"}), "Unknown fill strategy"),
    ],
)
def test_pipeline_rejects_unknown_steps_columns_and_strategies(gappy, step, message):
    with pytest.raises(ValueError, match=message):
        Chain.fit(TrainingTable(gappy, "key"), [step])


@dataclass(frozen=True)
class UpperBoundClipper(Step):
    name: str
    limit: float

    def transform(self, df):
        return df.withColumn(self.name, F.least(self.name, F.lit(self.limit)))


def test_pipeline_with_custom_step_round_trips_through_save_and_load(
    spark, gappy, tmp_path
):
    @register_step("cap_at_mean")
    def cap_at_mean(table: TrainingTable, name: str) -> Step:
        return UpperBoundClipper(name, table.rows.agg(F.avg(name)).first()[0])

    steps = {
        "drop_columns": {"columns": ["void"]},
        "drop_duplicates": {},
        "cap_at_mean": {"name": "x"},
    }
    pipeline = Chain.fit(
        TrainingTable(gappy, "key"), steps | {"one_hot_encode": {"columns": ["x"]}}
    )
    save_step(spark, pipeline, str(tmp_path))
    loaded_pipeline = load_step(spark, str(tmp_path))
    assert loaded_pipeline.steps[2] == UpperBoundClipper("x", 22.4)
    assert rows_of(loaded_pipeline.transform(gappy)) == rows_of(
        pipeline.transform(gappy)
    )
    assert (
        pipeline.transform(gappy).count(),
        pipeline.transform(gappy, training=True).count(),
    ) == (8, 6)


def test_preprocessing_fits_on_train_and_transforms_test(spark, odd_dir):
    train_pdf, test_pdf = (
        brute_force.finite(read_pandas(odd_dir, name))
        for name in ("retail_train", "retail_test")
    )
    train_pdf = train_pdf.drop_duplicates(train_pdf.columns.drop("row_id"))
    result_pdf = preprocess_fit_apply(spark, odd_dir).toPandas().sort_values("row_id")
    _, expected = brute_force.preprocess_train_test(
        train_pdf, test_pdf, RETAIL_FEATURES, scale=True
    )
    np.testing.assert_allclose(np.stack(result_pdf.features), expected, atol=1e-9)
    assert (
        result_pdf.n_filled.tolist()
        == test_pdf[list(RETAIL_FEATURES)].isna().sum(axis=1).tolist()
    )
    n_unseen = sum(
        test_pdf[name].notna() & ~test_pdf[name].isin(train_pdf[name])
        for name in RETAIL_CATEGORICAL_COLUMNS
    )
    assert result_pdf.n_unseen.tolist() == n_unseen.tolist()


def test_pipeline_of_elementwise_steps_fits_in_single_scan(spark):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows_read = spark.sparkContext.accumulator(0)
    columns = [
        "id",
        "nullif(id % 7, 3) AS `a b`",
        "if(id % 5 = 0, double('nan'), 1e6 + id % 11 / 3) AS c",
    ]
    df = spark.range(200).selectExpr(
        *columns, "double(null) AS d", "nullif(string(id * id % 13), '1') AS e"
    )
    steps = {"fill_missing": {}, "ordinal_encode": {}, "standard_scale": {}}
    imputer, encoder, scaler = Chain.fit(
        TrainingTable(df.mapInArrow(count_rows, df.schema), "id"), steps
    ).steps
    assert rows_read.value == 200

    feature_columns = df.columns[1:]
    imputed_df = imputer.transform(df)
    assert imputer == Imputer.fit(df, feature_columns)
    assert rows_of(encoder.dictionary) == rows_of(
        OrdinalEncoder.fit(imputed_df, ["e"]).dictionary
    )
    expected_scaler = StandardScaler.fit(encoder.transform(imputed_df), feature_columns)
    assert scaler.means == pytest.approx(expected_scaler.means, rel=1e-12)
    assert scaler.deviations == pytest.approx(expected_scaler.deviations)
