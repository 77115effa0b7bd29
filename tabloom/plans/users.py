"""Common queries on the questionnaire respondent tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.numbers import binary_bin
from tabloom.functions.records import to_json_record
from tabloom.operators.ordering import number_first_rows
from tabloom.sources.datasets import read_table


def user_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview four columns for the ten users with the lowest IDs."""
    users_df = read_table(spark, data_dir, "user_info").select(
        "id", "personality_type", "deep_reflection", "created_at"
    )
    return number_first_rows(users_df, "id", 10, "place")


def user_habits_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each user's personality type and social energy with their gadget and online habits from the child table."""
    habits_df = read_table(spark, data_dir, "additional_user_info")
    joined_df = read_table(spark, data_dir, "user_info").join(
        habits_df, F.col("id") == F.col("user_id")
    )
    return joined_df.select(
        "id", "personality_type", "social_energy", "gadget_usage", "online_social_usage"
    )


def user_filter_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to introverts and extroverts with an extreme answer and low curiosity, adding a JSON record column."""
    output_columns = [
        "id",
        "personality_type",
        "alone_time_preference",
        "listening_skill",
        "curiosity",
    ]
    filtered_df = read_table(spark, data_dir, "user_info").where(
        F.col("personality_type").contains("tro")
        & ((F.col("alone_time_preference") > 9.9) | (F.col("listening_skill") > 9.9))
        & (F.col("curiosity") < 1.5)
    )
    return filtered_df.select(
        *output_columns, to_json_record(output_columns).alias("record_json")
    )


def curiosity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by personality type and curiosity band (low or high), ordered by type and band."""
    band = binary_bin(F.col("curiosity"), 5, "0-5", "5-10").alias("band")
    grouped_users = read_table(spark, data_dir, "user_info").groupBy(
        "personality_type", band
    )
    return grouped_users.agg(F.count("*").alias("n_users")).orderBy(
        "personality_type", "band"
    )
