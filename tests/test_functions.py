from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from tabloom.functions import arrays, numbers, records, text
from tabloom.functions.columns import (
    column,
    collection_literal,
    numeric_columns,
    require_columns,
    balanced_sum,
)
from tabloom.plans.users import curiosity_bands, user_filter_json
from tabloom.runtime.frames import create_local_dataframe
from tests.odd_tables import EDGE_CASE_JSON
from tests.support import get_executed_plan, read_pandas


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_function_outputs(
    spark, function, expected: dict, data_type="string"
) -> None:
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected, data_type)))
        == expected
    )


def test_palindromes_ignore_case_and_spaces_only(spark):
    cases = {
        "Never odd or even": True,
        "": True,
        None: True,
        "🍨a🍨": True,
        "spark": False,
        "a,a.": False,
    }
    assert_function_outputs(spark, text.is_palindrome, cases)


def test_masking_preserves_length(spark):
    assert_function_outputs(
        spark,
        text.mask_third_character,
        {"abcdef": "ab*def", "ab": "ab", "🍨🍨🍨🍨": "🍨🍨*🍨", None: None},
    )
    assert_function_outputs(
        spark,
        lambda value: text.mask_third_character(value, every=True),
        {"abc\nefgh": "ab*\ne*gh"},
    )


def test_counts_lowercase_vowels_and_non_space_characters(spark):
    assert_function_outputs(
        spark, text.vowel_count, {"Aеёy": 3, "é": 0, "e\u0301": 1, "": 0, None: None}
    )
    assert_function_outputs(
        spark, text.length_without_spaces, {"a b\tc\u00a0": 5, "  ": 0, None: None}
    )


def test_decimals_are_parsed_strictly(spark):
    valid_cases = {" +1.5e2 ": 150.0, ".5": 0.5, "5.": 5.0, "-0": 0.0, "1e308": 1e308}
    invalid_cases = dict.fromkeys(
        ["8d", "Infinity", "NaN", "1e999", "0x1p3", "5\n", "\t5", "", ".", "1 2", None]
    )
    assert_function_outputs(spark, numbers.parse_decimal, valid_cases | invalid_cases)


def test_parse_integer_returns_null_for_out_of_range_or_invalid_input(spark):
    assert_function_outputs(
        spark,
        numbers.parse_integer,
        {" -7 ": -7, "+007": 7, str(2**63 - 1): 2**63 - 1, str(2**63): None},
    )
    assert_function_outputs(
        spark,
        lambda value: numbers.parse_integer(value, max_digits=2),
        {"99": 99, "100": None, "1.0": None},
    )


def test_binary_bin_assigns_threshold_to_lower_bin(spark):
    bins = apply_column_function(
        spark,
        lambda v: numbers.binary_bin(v, 5, "low", "high"),
        [5.0, 7.0, None, math.nan],
        "double",
    )
    assert bins == ["low", "high", "high", "high"]


def test_array_functions_handle_empty_and_null_arrays(spark):
    inputs = [[1.0, 4.0, 4.0], [2.0], [], None]
    data_type = "array<double>"
    assert apply_column_function(spark, arrays.mean_or_zero, inputs, data_type) == [
        3,
        2,
        0,
        0,
    ]
    assert apply_column_function(
        spark, lambda v: arrays.element_from_end(v, 2), inputs, data_type
    ) == [4, None, None, None]
    assert apply_column_function(spark, arrays.first_greatest, inputs, data_type) == [
        1,
        0,
        None,
        None,
    ]
    assert apply_column_function(spark, arrays.min_max, inputs, data_type) == [
        (1, 4),
        (2, 2),
        (None, None),
        (None, None),
    ]
    assert_function_outputs(
        spark,
        lambda index: arrays.one_hot_array(index, 3),
        {0: [1, 0, 0], 2: [0, 0, 1], None: [0, 0, 0]},
        "int",
    )


def test_json_members_match_standard_library(spark):
    def reject_constant(token: str) -> None:
        raise ValueError(token)

    def parse_numeric_members(document: str) -> dict | None:
        try:
            parsed = json.loads(document, parse_constant=reject_constant)
        except ValueError:
            return None
        if not isinstance(parsed, dict):
            return None
        return {
            name: float(value)
            for name, value in parsed.items()
            if type(value) in (int, float)
        }

    documents = [
        *EDGE_CASE_JSON,
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 1, "in": {"x": 1, "x": 2}}',
        '{"a": 1e400}',
    ]
    documents += [
        '{},{"end":0}] x',
        '{"a": 1, "b": "',
        r'{"q\"": 1, "\\": 2}',
        '{"a": 1, "b": "\t"}',
    ]
    actual = apply_column_function(
        spark,
        lambda value: records.numeric_members(records.json_members(value)),
        documents,
    )
    assert [None if members is None else dict(members) for members in actual] == list(
        map(parse_numeric_members, documents)
    )


def test_special_characters_in_column_names_and_long_expressions(spark):
    df = create_local_dataframe(
        spark, [(1, 2.5, "x")], "`a.b` int, `7` double, `c``d` string"
    )
    assert numeric_columns(df) == ["a.b", "7"]
    selected_df = df.select(
        column("c`d"),
        balanced_sum(["`a.b`"] * 3000),
        collection_literal([[0.1], []], "array<array<double>>"),
    )
    assert tuple(selected_df.first()) == ("x", 3000, [[0.1], []])
    with pytest.raises(ValueError, match="Unknown columns"):
        require_columns(df, ["a"])


def test_filtered_users_are_serialised_as_json(spark, odd_dir):
    users = read_pandas(odd_dir, "user_info")
    is_extreme = ~(users.alone_time_preference <= 9.9) | ~(users.listening_skill <= 9.9)
    expected = users[
        users.personality_type.str.contains("tro")
        & is_extreme
        & (users.curiosity < 1.5)
    ]
    result = user_filter_json(spark, odd_dir)
    rows = result.collect()
    assert sorted(row.id for row in rows) == expected.id.tolist()
    assert any("Интро" in row.record_json for row in rows)
    for row in rows:
        record = json.loads(row.record_json)
        assert list(record) == result.columns[:5]
        assert (record["id"], record["curiosity"]) == (row.id, row.curiosity)
    assert "PushedFilters: [IsNotNull" in get_executed_plan(result)


def test_curiosity_bands_sorts_by_type_and_prunes_columns(spark, odd_dir):
    result = curiosity_bands(spark, odd_dir)
    types = [row.personality_type for row in result.collect()]
    assert types == sorted(types)
    assert (
        "ReadSchema: struct<personality_type:string,curiosity:double>"
        in get_executed_plan(result)
    )
