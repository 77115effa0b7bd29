"""Finite-value checks, strict numeric parsing, safe division and binning."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's built-in casts are more permissive: they accept "8d", "Infinity", hexadecimal and control-character padding.
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. NaN, which Spark orders above infinity, yields false; null yields null."""
    return F.abs(value.cast("double")) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null."""
    return F.when(is_finite(value), value)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces. Return null if invalid."""
    number = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    # Modulo infinity leaves finite values unchanged and turns overflowed values into NaN.
    return F.nanvl(number % math.inf, F.lit(None))


def parse_integer(text: Column, max_digits: int | None = None) -> Column:
    """Parse ASCII digits with optional sign and surrounding spaces as bigint; null if invalid or out of range."""
    return F.when(
        text.rlike(rf"\A *+[+-]?[0-9]{{1,{max_digits or ''}}} *+\z"),
        text.try_cast("bigint"),
    )


def checked_division(numerator: Column, divisor: Column) -> Column:
    """Divide and return ``struct<status, quotient>`` with status 'ok', 'division_by_zero' or 'bad_input' (null)."""
    status = (
        F.when(numerator.isNull() | divisor.isNull(), "bad_input")
        .when(divisor == 0, "division_by_zero")
        .otherwise("ok")
    )
    return F.struct(
        status.alias("status"), F.try_divide(numerator, divisor).alias("quotient")
    )


def ratio_or_zero(numerator: Column, divisor: Column) -> Column:
    """Return the quotient, or 0 if the divisor is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, divisor), F.lit(0.0))


def binary_bin(
    value: Column, threshold: float, lower_label: str, upper_label: str
) -> Column:
    """Return ``lower_label`` if ``value <= threshold``, otherwise ``upper_label`` (including for null and NaN)."""
    return F.when(value <= threshold, lower_label).otherwise(upper_label)


def equal_width_bin(
    value: Column, min_value: Column, max_value: Column, num_bins: int
) -> Column:
    """Return the 0-based equal-width bin index. The maximum maps to the last bin and a constant column to bin 0."""
    position = F.least(
        num_bins * (value - min_value) / (max_value - min_value), F.lit(num_bins - 1.0)
    )
    return F.when(max_value > min_value, F.floor(position)).otherwise(0).cast("int")
