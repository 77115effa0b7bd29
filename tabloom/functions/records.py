"""Serialize and parse JSON records with mixed-type members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloom.functions.columns import column

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Group 1 matches through the next opening quote; group 2 matches the rest of the string through its closing quote.
NEXT_STRING_PATTERN = r'(?s)\G([^"]*+")((?:[^"\\]++|\\.)*+")'
STRING_MARKER = "="


def to_json_record(columns: Sequence[str]) -> Column:
    """Serialize the columns as a JSON object, preserving order, nulls and non-ASCII characters."""
    return F.to_json(F.struct(*map(column, columns)), {"ignoreNullFields": "false"})


def json_members(text: Column) -> Column:
    """Parse the top-level members of a JSON object into ``array<struct<name, text, number>>``.

    The ``text`` field is set for strings and ``number`` for numbers. For duplicate keys, only the last member is kept.
    Return null unless the input is exactly one complete object.
    """
    # Spark's variant type rejects duplicate keys, and a string map cannot distinguish "3" from 3. Prefix every
    # string with a marker to preserve the distinction.
    marked_json = F.regexp_replace(text, NEXT_STRING_PATTERN, f"$1{STRING_MARKER}$2")
    # The parser ignores trailing content after the first value. To detect it, wrap the object in an array that must
    # end with a sentinel object. The sentinel's key has no marker, so it cannot occur in the marked input.
    wrapped_json = F.concat(F.lit("["), marked_json, F.lit(',{"end":0}]'))

    def extract_members(objects: Column) -> Column:
        is_complete = (F.array_size(objects) == 2) & F.map_contains_key(
            F.get(objects, 1), "end"
        )
        return F.when(
            is_complete,
            F.transform(_deduplicate_keys(F.get(objects, 0)), _parse_member),
        )

    # Bind the parsed value to a lambda variable so that each input is parsed only once.
    parsed = F.from_json(wrapped_json, "array<map<string,string>>", STRICT_JSON)
    return F.transform(F.array(parsed), extract_members)[0]


def _deduplicate_keys(members: Column) -> Column:
    def is_last_occurrence(member: Column, index: Column) -> Column:
        later_keys = F.slice(F.map_keys(members), index + 2, F.size(members))
        return ~F.array_contains(later_keys, member["key"])

    return F.filter(F.map_entries(members), is_last_occurrence)


def _parse_member(entry: Column) -> Column:
    value = entry["value"]
    content_start = F.lit(len(STRING_MARKER) + 1)
    # The parser returns numbers that overflow a double as a quoted infinity.
    number = F.btrim(value, F.lit('"')).try_cast("double")
    return F.struct(
        F.substr(entry["key"], content_start).alias("name"),
        F.when(value.startswith(STRING_MARKER), F.substr(value, content_start)).alias(
            "text"
        ),
        F.when(value.rlike('^[-0-9"]'), number).alias("number"),
    )


def numeric_members(members: Column) -> Column:
    """Return the members that are JSON numbers as ``array<struct<name, number>>``."""
    numbers = F.filter(members, lambda member: member["number"].isNotNull())
    return F.transform(numbers, lambda member: member.dropFields("text"))


def names_with_text_containing(members: Column, substring: str) -> Column:
    """Return the sorted names of members whose string value contains ``substring``."""
    return F.sort_array(
        F.filter(members, lambda member: member["text"].contains(substring))["name"]
    )
