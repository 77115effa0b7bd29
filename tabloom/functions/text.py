"""String counts, predicates, masking and formatting. Lengths and positions are measured in code points."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowercase Latin (including y) and Cyrillic vowels.
VOWELS = "aeiouyаеёиоуыэюя"


def remove_spaces(text: Column) -> Column:
    """Remove spaces (U+0020), preserving other whitespace."""
    return F.replace(text, F.lit(" "))


def length_without_spaces(text: Column) -> Column:
    """Count code points, excluding spaces (U+0020)."""
    return F.length(remove_spaces(text))


def vowel_count(text: Column) -> Column:
    """Count the lowercase vowels in the text."""
    return F.length(text) - F.length(F.translate(text, VOWELS, ""))


def is_palindrome(text: Column) -> Column:
    """Check whether the text is a palindrome, ignoring case and spaces. Return true for null or empty text."""
    normalized = F.lower(remove_spaces(text))
    return normalized.eqNullSafe(F.reverse(normalized))


def mask_third_character(text: Column, every: bool = False) -> Column:
    """Replace the third code point with '*', or every third if ``every`` is set. Shorter text is unchanged."""
    if every:
        return F.regexp_replace(text, "(?s)(..).", "$1*")
    return F.when(F.length(text) >= 3, F.overlay(text, F.lit("*"), 3)).otherwise(text)


def format_labelled_fields(fields: Mapping[str, Column]) -> Column:
    """Format fields as 'Label: value, Label: value', rendering nulls as 'None'."""
    parts = [
        F.concat(F.lit(f"{label}: "), F.coalesce(value.cast("string"), F.lit("None")))
        for label, value in fields.items()
    ]
    return F.concat_ws(", ", *parts)


def join_with_commas(values: Column) -> Column:
    """Join array elements with ', '. Return an empty string for a null or empty array."""
    return F.coalesce(F.array_join(values, ", "), F.lit(""))
