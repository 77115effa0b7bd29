"""Helpers for handling missing values and unpivoting to long format, where one aggregation covers all columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tabloom.functions.columns import (
    column,
    columns_of_type,
    numeric_columns,
    quoted,
    require_columns,
)
from tabloom.functions.numbers import finite_or_null, is_finite


def nan_to_null(frame: DataFrame) -> DataFrame:
    """Replace NaN with null so that missing values have a single representation."""
    names = columns_of_type(frame, DoubleType | FloatType)
    return frame.withColumns(
        {name: F.when(~F.isnan(column(name)), column(name)) for name in names}
    )


def non_finite_to_null(frame: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null."""
    names = columns_of_type(frame, DoubleType | FloatType)
    return frame.withColumns({name: finite_or_null(column(name)) for name in names})


def filter_finite_rows(frame: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return the rows in which all the given numeric columns are finite."""
    predicates = [f"abs(double({quoted(name)})) < double('inf')" for name in names]
    return frame.where(" AND ".join(predicates) or "true")


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def cells(
    frame: DataFrame, names: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the given columns, which must share a type, into (``id_columns``..., column_name, value) rows."""
    value_columns = [quoted(name) for name in require_columns(frame, names)]
    return frame.unpivot(
        [quoted(name) for name in id_columns], value_columns, "column_name", "value"
    )


def unpivot_finite_values(
    frame: DataFrame, names: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns as doubles, keeping only finite values."""
    non_numeric = sorted(
        set(require_columns(frame, names)) - set(numeric_columns(frame))
    )
    if non_numeric:
        raise ValueError(f"Columns {non_numeric} are not numeric")
    cast_exprs = [f"double({quoted(name)}) AS {quoted(name)}" for name in names]
    long_df = cells(
        frame.selectExpr(*map(quoted, id_columns), *cast_exprs), names, id_columns
    )
    return long_df.where(is_finite(F.col("value")))


def value_counts(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return (column_name, value, n) for each distinct non-null value in the given columns, which must share a type."""
    non_null_df = cells(frame, names).where(F.col("value").isNotNull())
    return non_null_df.groupBy("column_name", "value").agg(F.count("*").alias("n"))


def group_columns_by_type(frame: DataFrame, names: Iterable[str]) -> dict:
    """Group column names by data type, since columns that are unpivoted together must share a type."""
    groups: dict = {}
    for name in require_columns(frame, names):
        groups.setdefault(frame.schema[name].dataType, []).append(name)
    return groups
