"""Jobs that apply the string, array, numeric and JSON functions to whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions import arrays, numbers, records, text
from tabloom.runtime.frames import spread
from tabloom.sources.datasets import read_table


def text_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-space characters and lowercase vowels in each document."""
    return spread(read_table(spark, data_dir, "documents"), "doc_id").select(
        "doc_id",
        text.length_without_spaces(F.col("text")).alias("length_without_spaces"),
        text.vowel_count(F.col("text")).alias("vowels"),
    )


def palindromes_and_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each product name is a palindrome, and mask its third character."""
    name = F.col("product_name")
    return read_table(spark, data_dir, "retail_train").select(
        "row_id",
        text.is_palindrome(name).alias("is_palindrome"),
        text.mask_third_character(name).alias("masked_name"),
    )


def format_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each customer as labelled text, with a comma-separated list of their distinct order priorities."""
    orders_by_customer = read_table(spark, data_dir, "orders").groupBy(
        F.col("o_custkey").alias("c_custkey")
    )
    priorities_df = orders_by_customer.agg(
        F.sort_array(F.collect_set("o_orderpriority")).alias("priorities")
    )
    fields = {
        "Name": F.col("c_name"),
        "Nation": F.col("c_nationkey"),
        "Segment": F.col("c_mktsegment"),
    }
    customers_df = read_table(spark, data_dir, "customer").join(
        priorities_df, "c_custkey", "left"
    )
    return customers_df.select(
        "c_custkey",
        text.format_labelled_fields(fields).alias("record_text"),
        text.join_with_commas(F.col("priorities")).alias("priorities"),
    )


def list_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, min and max of each probability array's finite values, and its second-to-last element."""
    key_columns = ["example_id", "title", "run_no"]
    scores_df = (
        read_table(spark, data_dir, "class_scores")
        .select(*key_columns, "probability")
        .distinct()
    )
    finite_values = F.col("finite")
    return scores_df.withColumn(
        "finite", F.filter("probability", numbers.is_finite)
    ).select(
        *key_columns,
        F.zeroifnull(F.array_size(finite_values)).alias("n"),
        arrays.mean_or_zero(finite_values).alias("mean_or_zero"),
        *[
            arrays.min_max(finite_values)[name].alias(name)
            for name in ("min_value", "max_value")
        ],
        numbers.finite_or_null(arrays.element_from_end(F.col("probability"), 2)).alias(
            "second_last"
        ),
    )


def integer_multiples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the multiples of each part's brand number, their squares, and the multiples divisible by six."""
    brand_number = numbers.parse_integer(
        F.substring_index("p_brand", "#", -1), max_digits=8
    )
    parsed_df = read_table(spark, data_dir, "part").withColumn("number", brand_number)
    return parsed_df.withColumn("multiples", arrays.multiples(F.col("number"))).select(
        "p_partkey",
        F.col("number").isNotNull().alias("is_valid"),
        "number",
        "multiples",
        arrays.squares(F.col("multiples")).alias("squares"),
        arrays.filter_divisible_by(F.col("multiples"), 6).alias("divisible_by_six"),
    )


def safe_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide the second field of each raw CSV line by the third, returning the quotient or a failure reason."""
    fields = F.split("csv_line", ",", limit=4)
    division = numbers.checked_division(
        *[numbers.parse_decimal(F.get(fields, index)) for index in (1, 2)]
    )
    lines_df = read_table(spark, data_dir, "personality_csv")
    return lines_df.select("line_no", division.alias("division")).select(
        "line_no", "division.*"
    )


def json_numeric_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top-level numeric members of each trial's free-form JSON attributes."""
    members = records.numeric_members(records.json_members(F.col("attrs")))
    return read_table(spark, data_dir, "tuning_trials").select(
        "trial_id", F.inline(members)
    )


def json_keys_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial's attribute keys whose string value contains the Cyrillic letter 'к'."""
    matching_keys = records.names_with_text_containing(
        records.json_members(F.col("attrs")), "к"
    )
    return read_table(spark, data_dir, "tuning_trials").select(
        "trial_id", matching_keys.alias("names")
    )
