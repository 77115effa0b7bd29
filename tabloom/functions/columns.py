"""Helpers for quoting column names, selecting columns by type and building literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier. The name may contain dots or spaces, or be all digits."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by its exact name."""
    return F.col(quoted(name))


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build one constant-folded array or map literal of any size or depth, avoiding an expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def balanced_sum(terms: Sequence[str]) -> Column:
    """Sum SQL expressions as a balanced tree so that thousands of terms do not overflow the analyzer's stack."""

    def build_sum(exprs: Sequence[str]) -> str:
        mid = len(exprs) // 2
        return (
            f"({build_sum(exprs[:mid])} + {build_sum(exprs[mid:])})"
            if mid
            else exprs[0]
        )

    return F.expr(build_sum(terms))


def null_count(columns: Sequence[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return balanced_sum([f"int({quoted(name)} IS NULL)" for name in columns])


def require_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Validate that the DataFrame has all the given columns and return their names as a list."""
    columns = list(columns)
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"Unknown columns {missing}; the table has {df.columns}")
    return columns


def columns_of_type(
    df: DataFrame, data_type: type[DataType], exclude: Iterable[str] = ()
) -> list[str]:
    """Return the names of columns whose type is an instance of ``data_type``, in schema order."""
    excluded = set(exclude)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, data_type) and f.name not in excluded
    ]


def data_columns(df: DataFrame, *exclude: str) -> list[str]:
    """Return all column names except those in ``exclude``, such as the row key."""
    return columns_of_type(df, DataType, exclude)


def numeric_columns(df: DataFrame, *exclude: str) -> list[str]:
    """Return the names of columns of any numeric type."""
    return columns_of_type(df, NumericType, exclude)


def text_columns(df: DataFrame, *exclude: str) -> list[str]:
    """Return the names of the string columns."""
    return columns_of_type(df, StringType, exclude)
