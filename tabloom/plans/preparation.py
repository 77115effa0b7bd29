"""Jobs that prepare tables for modelling: deduplication, imputation, encoding, scaling and splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.columns import null_count, numeric_columns
from tabloom.operators.cells import non_finite_to_null
from tabloom.operators.chain import Chain, TrainingTable
from tabloom.operators.duplicates import drop_duplicates
from tabloom.operators.encoding import OneHotEncoder, OrdinalEncoder
from tabloom.operators.labels import add_class_encoding
from tabloom.operators.ordering import add_row_number
from tabloom.operators.preprocessing import Imputer, StandardScaler
from tabloom.operators.splits import ordered_train_size, split_at_random, with_folds
from tabloom.runtime.storage import make_unique_path
from tabloom.sources.datasets import (
    RETAIL_FEATURES,
    RETAIL_NUMERIC_COLUMNS,
    RETAIL_CATEGORICAL_COLUMNS,
    TAXI_CATEGORICAL_COLUMNS,
    read_table,
)
from tabloom.sources.snapshots import write_snapshot

RETAIL_PREPARATION = (
    ("drop_duplicates", {}),
    ("fill_missing", {"strategy": "most_frequent", "columns": RETAIL_FEATURES}),
    ("ordinal_encode", {"columns": RETAIL_CATEGORICAL_COLUMNS}),
    ("standard_scale", {"columns": RETAIL_FEATURES}),
)


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the retail sales and renumber the rows from 0."""
    deduped_df = drop_duplicates(read_table(spark, data_dir, "retail_train"), "row_id")
    return add_row_number(deduped_df, ["row_id"], "row_no", start=0).select(
        "row_no", *deduped_df.columns
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each numeric taxi column with its mean."""
    trips_df = read_table(spark, data_dir, "taxi_trips")
    return Imputer.fit(trips_df, numeric_columns(trips_df, "row_id"), "mean").transform(
        trips_df
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each numeric retail column with its exact median."""
    numeric_df = read_table(spark, data_dir, "retail_train").select(
        "row_id", *RETAIL_NUMERIC_COLUMNS
    )
    return Imputer.fit(numeric_df, RETAIL_NUMERIC_COLUMNS, "median").transform(
        numeric_df
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each categorical and numeric retail column with its mode."""
    col_names = [*RETAIL_CATEGORICAL_COLUMNS, *RETAIL_NUMERIC_COLUMNS]
    sales_df = read_table(spark, data_dir, "retail_train").select("row_id", *col_names)
    return Imputer.fit(sales_df, col_names, "most_frequent").transform(sales_df)


def ordinal_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ordinal-encode the categorical retail columns in sorted order and write the value-to-code mapping."""
    categorical_df = read_table(spark, data_dir, "retail_train").select(
        "row_id", *RETAIL_CATEGORICAL_COLUMNS
    )
    encoder = OrdinalEncoder.fit(categorical_df, RETAIL_CATEGORICAL_COLUMNS)
    write_snapshot(
        encoder.codes(), f"{output_dir or make_unique_path(spark, 'encoding')}/codes"
    )
    return encoder.transform(categorical_df)


def ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value-to-code mapping that ``ordinal_encode`` uses for each categorical column."""
    return OrdinalEncoder.fit(
        read_table(spark, data_dir, "retail_train"), RETAIL_CATEGORICAL_COLUMNS
    ).codes()


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each taxi trip's one-hot indicators and active indicator names, and write all indicator names."""
    trips_df = read_table(spark, data_dir, "taxi_trips")
    encoder = OneHotEncoder.fit(trips_df, TAXI_CATEGORICAL_COLUMNS)
    write_snapshot(
        encoder.indicator_names(),
        f"{output_dir or make_unique_path(spark, 'encoding')}/indicators",
    )
    return encoder.with_indicator_list(trips_df).select(
        "row_id", "indicators", "active"
    )


def one_hot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicator names, ordered by their position in the ``one_hot_encode`` arrays."""
    encoder = OneHotEncoder.fit(
        read_table(spark, data_dir, "taxi_trips"), TAXI_CATEGORICAL_COLUMNS
    )
    return encoder.indicator_names().orderBy("position")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric housing columns to zero mean and unit variance."""
    tracts_df = read_table(spark, data_dir, "housing_tracts")
    return StandardScaler.fit(
        tracts_df, numeric_columns(tracts_df, "row_id")
    ).transform(tracts_df)


def preprocess_fit_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a pipeline on the train set and transform the test set, counting imputed values and unseen categories."""
    train_df = non_finite_to_null(read_table(spark, data_dir, "retail_train"))
    test_df = non_finite_to_null(read_table(spark, data_dir, "retail_test"))
    _, imputer, encoder, scaler = Chain.fit(
        TrainingTable(train_df, "row_id"), RETAIL_PREPARATION
    ).steps
    encoded_df = encoder.transform(
        imputer.transform(test_df.withColumn("n_filled", null_count(RETAIL_FEATURES)))
    )
    n_unseen = sum(
        encoder.is_unseen(name).cast("int") for name in RETAIL_CATEGORICAL_COLUMNS
    )
    scaled_df = scaler.transform(encoded_df.withColumn("n_unseen", n_unseen))
    return scaled_df.select(
        "row_id", F.array(*RETAIL_FEATURES).alias("features"), "n_filled", "n_unseen"
    )


def _load_user_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_info").select(
        "id", F.col("personality_type").alias("label")
    )


def class_weights_and_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's class index, one-vs-rest indicators and balanced class weight."""
    return add_class_encoding(_load_user_labels(spark, data_dir), "label")


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the retail sales in file order and mark the last 30% as test rows."""
    keys_df = read_table(spark, data_dir, "retail_train").select("row_id")
    numbered_df = add_row_number(keys_df, ["row_id"], "row_no", start=0)
    return numbered_df.withColumn(
        "is_test", F.col("row_no") >= ordered_train_size(keys_df.count(), 0.3)
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark a random sample of exactly 20% of the retail sales as test rows."""
    keys_df = read_table(spark, data_dir, "retail_train").select("row_id")
    return split_at_random(keys_df, "row_id", 0.2, quota_column="test_rows")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark a random 20% of users as test rows, stratified by personality type."""
    return split_at_random(
        _load_user_labels(spark, data_dir),
        "id",
        0.2,
        "label",
        quota_column="class_test_rows",
    )


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of five stratified folds, once in id order and once in random order."""
    ordered_df = with_folds(
        _load_user_labels(spark, data_dir),
        "id",
        "label",
        seed=None,
        name="ordered_fold",
    )
    return with_folds(ordered_df, "id", "label", name="shuffled_fold")
