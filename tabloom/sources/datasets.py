"""Explicit schemas for the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

RETAIL_CATEGORICAL_COLUMNS = (
    "branch",
    "product_name",
    "portion_size",
    "topping_type",
    "customer_gender",
    "membership_status",
    "payment_method",
    "order_source",
    "category",
    "sales_region",
)
RETAIL_NUMERIC_FEATURES = (
    "customer_age",
    "quantity",
    "unit_price",
    "discount_rate",
    "store_rating",
)
RETAIL_NUMERIC_COLUMNS = (*RETAIL_NUMERIC_FEATURES, "total_sales")
RETAIL_FEATURES = (*RETAIL_CATEGORICAL_COLUMNS, *RETAIL_NUMERIC_FEATURES)

TAXI_CATEGORICAL_COLUMNS = (
    "time_of_day",
    "day_of_week",
    "traffic_conditions",
    "weather",
)

# Personality questionnaire columns, in file order: 20 in the user table, 9 in a child table.
USER_TRAITS = (
    "social_energy",
    "alone_time_preference",
    "talkativeness",
    "deep_reflection",
    "group_comfort",
    "party_liking",
    "listening_skill",
    "empathy",
    "creativity",
    "organization",
    "leadership",
    "risk_taking",
    "public_speaking_comfort",
    "curiosity",
    "routine_preference",
    "excitement_seeking",
    "friendliness",
    "emotional_stability",
    "planning",
    "spontaneity",
)
ADDITIONAL_TRAITS = (
    "adventurousness",
    "reading_habit",
    "sports_interest",
    "online_social_usage",
    "travel_desire",
    "gadget_usage",
    "work_style_collaborative",
    "decision_speed",
    "stress_handling",
)
TRAITS = (*USER_TRAITS, *ADDITIONAL_TRAITS)

DIGITS = tuple(range(10))
PIXEL_COUNT = 28 * 28


def _build_column_ddl(col_names: Iterable[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in col_names)


_RETAIL_BASE_SCHEMA = f"""row_id bigint, transaction_id bigint, date_time timestamp_ntz,
    {_build_column_ddl(RETAIL_CATEGORICAL_COLUMNS, "string")}, customer_age bigint, quantity bigint, unit_price double,
    discount_rate double, store_rating double"""

SCHEMAS = {
    "retail_train": f"{_RETAIL_BASE_SCHEMA}, total_sales double",
    "retail_test": _RETAIL_BASE_SCHEMA,
    "retail_submission": "row_id bigint, predicted_sales double",
    "taxi_trips": """row_id bigint, trip_distance_km double, time_of_day string, day_of_week string,
        passenger_count bigint, traffic_conditions string, weather string, base_fare double,
        per_km_rate double, per_minute_rate double, trip_minutes double, trip_price double""",
    "diabetes_exams": """row_id bigint, pregnancies bigint, glucose bigint, blood_pressure bigint,
        skin_thickness bigint, insulin bigint, bmi double, diabetes_pedigree_function double, age bigint,
        outcome bigint""",
    "housing_tracts": """row_id bigint, crime_rate double, large_lot_pct double, industry_pct double,
        riverside bigint, air_pollution double, rooms double, old_home_pct double, job_distance double,
        highway_access bigint, tax_rate double, pupil_teacher_ratio double, low_income_pct double,
        medv double""",
    "user_info": f"""id bigint, personality_type string, {_build_column_ddl(USER_TRAITS, "double")},
        created_at timestamp_ntz""",
    "additional_user_info": f"""user_id bigint, {_build_column_ddl(ADDITIONAL_TRAITS, "double")},
        created_at timestamp_ntz""",
    "personality_csv": "line_no bigint, csv_line string",
    "digit_images": "image_id bigint, source_set string, pixels array<array<smallint>>, label smallint",
    "class_scores": "example_id bigint, title string, run_no int, label int, probability array<double>",
    "tuning_trials": """trial_id bigint, study_id bigint, algorithm string, trial_state string, score double,
        params struct<c: double, learning_rate: double, max_depth: int, max_iter: int,
            min_samples_leaf: int, n_estimators: int, n_neighbors: int, num_leaves: int,
            criterion: string, metric: string, solver: string, weights: string>,
        attrs string""",
    "documents": "doc_id bigint, text string",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_mktsegment string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderpriority string",
    "part": "p_partkey bigint, p_brand string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its explicit schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1024
) -> DataFrame:
    """Stream an input table from a single file or a directory that receives new files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # The streaming file source accepts a single file only as a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
