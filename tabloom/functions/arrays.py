"""Aggregations and transformations for array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloom.functions.numbers import ratio_or_zero


def array_sum(values: Column, data_type: str = "double") -> Column:
    """Sum the array elements using an accumulator of type ``data_type``."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def mean_or_zero(values: Column) -> Column:
    """Return the mean of the array, or 0 if it is null or empty."""
    return ratio_or_zero(array_sum(values), F.array_size(values))


def min_max(values: Column) -> Column:
    """Return the array's minimum and maximum as ``struct<min_value, max_value>``."""
    return F.struct(
        F.array_min(values).alias("min_value"), F.array_max(values).alias("max_value")
    )


def element_from_end(values: Column, position: int) -> Column:
    """Return the element at the 1-based ``position`` from the end, or null if the array is too short."""
    return F.try_element_at(values, F.lit(-position))


def first_greatest(values: Column) -> Column:
    """Return the 0-based index of the first occurrence of the maximum (argmax)."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def one_hot_array(index: Column, length: int) -> Column:
    """One-hot encode a 0-based ``index`` as an array of size ``length``. A null index yields all zeros."""
    zeros = F.array_repeat(F.lit(0), length - 1)
    encoded = F.array_insert(zeros, index.cast("int") + 1, F.lit(1))
    return F.coalesce(encoded, F.array_repeat(F.lit(0), length))


def multiples(number: Column, max_factor: int = 10) -> Column:
    """Return an array of ``number`` multiplied by 1 through ``max_factor``, or null for null input."""
    return F.when(
        number.isNotNull(),
        F.array(*[number * factor for factor in range(1, max_factor + 1)]),
    )


def squares(values: Column) -> Column:
    """Square each array element."""
    return F.transform(values, lambda x: x * x)


def filter_divisible_by(values: Column, divisor: int) -> Column:
    """Keep the elements divisible by ``divisor``, preserving their order."""
    return F.filter(values, lambda x: x % divisor == 0)
