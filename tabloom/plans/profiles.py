"""Data profiling jobs: quality reports, column profiles, distributions and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.columns import data_columns, numeric_columns
from tabloom.operators import (
    categories,
    correlation,
    distributions,
    duplicates,
    images,
    profiling,
)
from tabloom.operators.cells import union_by_name
from tabloom.plans.inputs import load_all_sales, load_flattened_digits, load_respondents
from tabloom.runtime.frames import run_concurrently, spread
from tabloom.runtime.storage import checkpoint, make_unique_path
from tabloom.sources.datasets import (
    PIXEL_COUNT,
    RETAIL_NUMERIC_COLUMNS,
    RETAIL_CATEGORICAL_COLUMNS,
    TRAITS,
    USER_TRAITS,
    read_table,
)
from tabloom.sources.snapshots import write_snapshot
from tabloom.workflows.profile import write_profile
from tabloom.workflows.quality import STANDARD_SECTIONS, QualityReport, Sections

REGRESSION_DATASETS = ("retail", "diabetes_exams", "taxi_trips", "housing_tracts")
OVERVIEW_TABLES = ("user_info", "additional_user_info", "taxi_trips")
# Traits to include in the box plots.
BOX_PLOT_TRAITS = (
    "social_energy",
    "alone_time_preference",
    "talkativeness",
    "deep_reflection",
    "party_liking",
    "risk_taking",
    "creativity",
    "emotional_stability",
)


def dataset_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sections: Sections = STANDARD_SECTIONS,
) -> DataFrame:
    """Report size, duplicates, missing values, non-numeric columns and outliers for each regression dataset.

    Also writes each dataset's report, with its first five rows and first five duplicate rows.
    """
    output_path = output_dir or make_unique_path(spark, "quality")
    selected_sections = dict(sections)

    def write_report(dataset: str) -> DataFrame:
        df = (
            load_all_sales(spark, data_dir)
            if dataset == "retail"
            else read_table(spark, data_dir, dataset)
        )
        report_df = QualityReport(df).write(
            f"{output_path}/{dataset}", selected_sections
        )
        return report_df.select(F.lit(dataset).alias("dataset"), "*")

    return union_by_name(run_concurrently(spark, write_report, REGRESSION_DATASETS))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for every retail sales column."""
    sales_df = read_table(spark, data_dir, "retail_train")
    return profiling.profile_columns(sales_df, data_columns(sales_df, "row_id"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and quantiles of the retail sales with sketches, in a single scan."""
    sales_df = read_table(spark, data_dir, "retail_train")
    return profiling.approximate_profile(
        sales_df, data_columns(sales_df, "row_id"), RETAIL_NUMERIC_COLUMNS
    )


def duplicate_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find groups of exact duplicate retail rows and write them with total duplicate and redundant row counts."""
    output_path = output_dir or make_unique_path(spark, "duplicates")
    sales_df = read_table(spark, data_dir, "retail_train")
    groups_df = write_snapshot(
        duplicates.find_duplicate_groups(sales_df, "row_id"), f"{output_path}/groups"
    )
    write_snapshot(duplicates.count_duplicates(groups_df), f"{output_path}/totals")
    return groups_df


def duplicate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the retail rows that have a duplicate, and those that deduplication would remove."""
    sales_df = read_table(spark, data_dir, "retail_train")
    return duplicates.count_duplicates(
        duplicates.find_duplicate_groups(sales_df, "row_id")
    )


def table_overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each input table in one row: shape, missing values, duplicate rows and column counts by type."""
    tables = {name: read_table(spark, data_dir, name) for name in OVERVIEW_TABLES}
    return union_by_name(
        profiling.table_overview(df, key=df.columns[0]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
    )


def diabetes_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for each numeric diabetes column."""
    exams_df = read_table(spark, data_dir, "diabetes_exams")
    return profiling.describe(exams_df, numeric_columns(exams_df, "row_id"))


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, relative frequency and rank of every value in the categorical retail columns."""
    return categories.ranked_frequencies(
        read_table(spark, data_dir, "retail_train"), RETAIL_CATEGORICAL_COLUMNS
    )


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each retail category occurs in the train set, the test set or both."""
    train_df = read_table(spark, data_dir, "retail_train")
    test_df = read_table(spark, data_dir, "retail_test")
    return categories.compare_categories(train_df, test_df, RETAIL_CATEGORICAL_COLUMNS)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric retail values that fall outside their column's IQR fences."""
    return distributions.find_outliers(
        read_table(spark, data_dir, "retail_train"), RETAIL_NUMERIC_COLUMNS, "row_id"
    )


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations for all pairs of numeric taxi columns, allowing missing values."""
    trips_df = read_table(spark, data_dir, "taxi_trips")
    return correlation.pairwise_correlations(
        trips_df, numeric_columns(trips_df, "row_id"), "row_id"
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of each trait in the user table."""
    users_df = read_table(spark, data_dir, "user_info")
    return distributions.histograms(users_df, USER_TRAITS).withColumnRenamed(
        "column_name", "trait"
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for the eight box plot traits."""
    users_df = read_table(spark, data_dir, "user_info")
    return distributions.box_statistics(users_df, BOX_PLOT_TRAITS).withColumnRenamed(
        "column_name", "trait"
    )


def categorical_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cramér's V between each binned trait and the personality type."""
    users_df = read_table(spark, data_dir, "user_info")
    return correlation.cramers_v(
        users_df, USER_TRAITS, "personality_type"
    ).withColumnRenamed("column_name", "trait")


def profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag highly correlated trait pairs, uncorrelated traits and spikes at the maximum value."""
    users_df = checkpoint(load_respondents(spark, data_dir))
    corr_matrix = correlation.rank_correlation_matrix(users_df, TRAITS, "id")
    alerts_df = correlation.alerts(
        corr_matrix, profiling.value_concentration(users_df, TRAITS)
    )
    return alerts_df.withColumnsRenamed(
        {"column_name": "trait", "other_column": "other_trait"}
    )


def personality_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the respondents' full profile and return each trait's statistics and most correlated trait."""
    output_path = output_dir or make_unique_path(spark, "personality-profile")
    profile = write_profile(
        load_respondents(spark, data_dir), "id", TRAITS, "personality_type", output_path
    )
    return profile["summary"].selectExpr(
        "column_name AS trait",
        *[
            "n",
            "n_distinct",
            "n_zero",
            "n_at_max",
            "mean",
            "std",
            "min_value",
            "q1",
            "median",
            "q3",
            "max_value",
        ],
        "other_column AS closest_trait",
        "spearman AS closest_correlation",
    )


def digit_base_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the images in one row: shape, missing values, duplicates, value range, all-zero pixels and types."""
    digits_df = spread(load_flattened_digits(spark, data_dir), "image_id")
    return images.base_report(
        digits_df, images.pixel_value_counts(digits_df), PIXEL_COUNT
    )


def pixel_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, mean, standard deviation, min, max and quartiles for each pixel."""
    return images.describe_pixels(
        images.pixel_value_counts(
            spread(load_flattened_digits(spark, data_dir), "image_id")
        )
    )
