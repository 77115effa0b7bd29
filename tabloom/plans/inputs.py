"""Loaders for the combined and cleaned input tables shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.arrays import first_greatest
from tabloom.functions.numbers import parse_decimal
from tabloom.models.examples import LabelledTable
from tabloom.operators.cells import filter_finite_rows
from tabloom.operators.joins import join_by_position
from tabloom.operators.ordering import add_row_number
from tabloom.runtime.frames import spread
from tabloom.runtime.storage import checkpoint
from tabloom.sources.csv_lines import split_fields
from tabloom.sources.datasets import (
    ADDITIONAL_TRAITS,
    DIGITS,
    TRAITS,
    USER_TRAITS,
    read_table,
)

RUN_KEY_COLUMNS = ("title", "run_no")


def load_test_sales_with_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the test sales to the submission by 1-based ``position``, using its prediction as ``total_sales``."""
    submission_df = read_table(spark, data_dir, "retail_submission").withColumnRenamed(
        "predicted_sales", "total_sales"
    )
    return join_by_position(
        read_table(spark, data_dir, "retail_test"), submission_df, "row_id", "position"
    )


def load_all_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the train and test sales under a single ``row_id`` that orders train rows first.

    Train keys are shifted to end at 0 and test keys start at 1, which avoids sorting the large train file.
    """
    train_df = read_table(spark, data_dir, "retail_train")
    max_row_id = train_df.agg(F.zeroifnull(F.max("row_id"))).first()[0]
    test_df = (
        load_test_sales_with_submission(spark, data_dir)
        .drop("row_id")
        .withColumnRenamed("position", "row_id")
    )
    return train_df.withColumn("row_id", F.col("row_id") - max_row_id).unionByName(
        checkpoint(test_df)
    )


def load_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load id, personality_type and all 29 traits for users present in both user tables with only finite traits."""
    users_df = filter_finite_rows(read_table(spark, data_dir, "user_info"), USER_TRAITS)
    additional_df = filter_finite_rows(
        read_table(spark, data_dir, "additional_user_info"), ADDITIONAL_TRAITS
    )
    return users_df.join(additional_df, F.col("id") == F.col("user_id")).select(
        "id", "personality_type", *TRAITS
    )


def load_new_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load line_no and traits from well-formed CSV lines with all-numeric traits, ignoring the personality type."""
    lines_df = spread(read_table(spark, data_dir, "personality_csv"), "line_no")
    records_df = lines_df.withColumn("fields", split_fields(F.col("csv_line"))).where(
        F.size("fields") == 1 + len(TRAITS)
    )
    trait_values = F.transform(
        F.slice("fields", 2, len(TRAITS)), lambda field: parse_decimal(field)
    )
    parsed_df = records_df.withColumn("traits", trait_values)
    valid_df = parsed_df.where(F.forall("traits", lambda trait: trait.isNotNull()))
    return valid_df.select(
        "line_no", *[F.col("traits")[i].alias(name) for i, name in enumerate(TRAITS)]
    )


def load_flattened_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the digit images with their pixels flattened in row-major order into the ``features`` array."""
    images_df = read_table(spark, data_dir, "digit_images")
    return images_df.select(
        "image_id", "source_set", F.flatten("pixels").alias("features"), "label"
    )


def load_combined_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flattened images with a 0-based ``row_no`` that orders the original train set before the test set."""
    order_by = [F.col("source_set") != "train", "image_id"]
    return add_row_number(
        load_flattened_digits(spark, data_dir), order_by, "row_no", start=0
    )


def load_labelled_respondents(spark: SparkSession, data_dir: str) -> LabelledTable:
    """Load the respondents with unscaled traits as features and personality type as the label."""
    return LabelledTable(load_respondents(spark, data_dir), "personality_type", "id")


def load_labelled_digits(spark: SparkSession, data_dir: str) -> LabelledTable:
    """Load the images with unscaled pixels as features and the digit as the label."""
    digits_df = load_flattened_digits(spark, data_dir).withColumn(
        "label", F.col("label").cast("int")
    )
    return LabelledTable(digits_df, "label", "image_id", "features", DIGITS)


def load_logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load logged scores with a digit label and ten valid probabilities, deduplicate them and add ``prediction``."""
    in_range = " AND ".join(
        f"get(probability, {digit}) BETWEEN 0 AND 1" for digit in DIGITS
    )
    is_valid = (
        F.col("label").isin(*DIGITS)
        & (F.array_size("probability") == len(DIGITS))
        & F.expr(in_range)
    )
    scores_df = read_table(spark, data_dir, "class_scores").where(is_valid).distinct()
    return scores_df.withColumn("prediction", first_greatest(F.col("probability")))
