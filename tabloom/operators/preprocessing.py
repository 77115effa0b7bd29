"""Preprocessing steps. ``fit`` learns parameters from one DataFrame; ``transform`` applies them to any other."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import (
    column,
    collection_literal,
    numeric_columns,
    require_columns,
)
from tabloom.functions.numbers import finite_or_null, is_finite
from tabloom.operators.cells import (
    unpivot_finite_values,
    group_columns_by_type,
    non_finite_to_null,
    union_by_name,
    value_counts,
)
from tabloom.operators.duplicates import drop_duplicates
from tabloom.operators.quantiles import exact_quantiles
from tabloom.runtime.frames import cached

FILL_STRATEGIES = ("mean", "median", "most_frequent")

# Returns (column_name, value, n) for columns of the same type, so a step can avoid rescanning the data.
ValueCountsProvider = Callable[[Sequence[str]], DataFrame]


class Step(ABC):
    """A fitted step. Dataclass subclasses with JSON-like or DataFrame fields can be saved with a pipeline."""

    # Steps that drop rows affect how later steps are fitted, but must not drop rows at scoring time.
    training_only: ClassVar[bool] = False

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Apply this step to the DataFrame."""


@dataclass(frozen=True)
class DropColumns(Step):
    """Drops columns. Unlike ``DataFrame.drop``, it raises an error for unknown column names."""

    columns: list[str]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*require_columns(df, self.columns))


@dataclass(frozen=True)
class DropDuplicates(Step):
    """Deduplicates training rows, keeping the one with the smallest key in each group."""

    key: str
    training_only: ClassVar[bool] = True

    def transform(self, df: DataFrame) -> DataFrame:
        return drop_duplicates(df, self.key)


@dataclass(frozen=True)
class Imputer(Step):
    """Imputes null and non-finite values. ``fills`` maps each column to its fill value, stored as a string."""

    fills: dict[str, str | None]
    as_double: bool

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        strategy: str = "most_frequent",
        fallback: object = None,
        get_counts: ValueCountsProvider | None = None,
    ) -> Imputer:
        """Compute each column's mean, exact median or most frequent value (the smallest, if tied).

        The mean and median strategies cast columns to double. Columns with no valid values use ``fallback``.
        """
        if strategy not in FILL_STRATEGIES:
            raise ValueError(
                f"Unknown fill strategy {strategy!r}; choose from {FILL_STRATEGIES}"
            )
        if not columns:
            stats = {}
        elif strategy == "mean":
            stats = {name: mean for name, mean, *_ in _moments(df, columns, get_counts)}
        elif strategy == "median":
            stats = {
                name: median
                for name, (median,) in exact_quantiles(df, columns, [0.5]).items()
            }
        else:
            stats = _most_frequent(df, columns, get_counts or partial(value_counts, df))
        fill_values = {name: stats.get(name, fallback) for name in columns}
        fill_strings = {
            name: None if value is None else str(value)
            for name, value in fill_values.items()
        }
        return cls(fill_strings, as_double=strategy != "most_frequent")

    def transform(self, df: DataFrame) -> DataFrame:
        numeric_names = set(numeric_columns(df))
        imputed_columns = {}
        for name in require_columns(df, self.fills):
            data_type = "double" if self.as_double else df.schema[name].dataType
            valid_value = (
                finite_or_null(column(name)) if name in numeric_names else column(name)
            )
            imputed_columns[name] = F.coalesce(
                valid_value.cast(data_type), F.lit(self.fills[name]).cast(data_type)
            )
        return df.withColumns(imputed_columns)


def _most_frequent(
    df: DataFrame, columns: Sequence[str], get_counts: ValueCountsProvider
) -> dict[str, str]:
    """Return each column's most frequent value.

    Uses a two-stage aggregation because Spark's ``mode`` gathers all of a column's distinct values in one task.
    """
    mode_expr = (
        F.min_by("value", F.struct(-F.col("n"), "value"))
        .cast("string")
        .alias("commonest")
    )
    count_dfs = [
        non_finite_to_null(get_counts(names)).dropna()
        for names in group_columns_by_type(df, columns).values()
    ]
    return dict(
        union_by_name(
            count_df.groupBy("column_name").agg(mode_expr) for count_df in count_dfs
        ).collect()
    )


def _moments(
    df: DataFrame, columns: Sequence[str], get_counts: ValueCountsProvider | None
) -> list[tuple]:
    """Return (name, mean, population stddev, min, max) over finite values, omitting columns that have none."""
    values_df = unpivot_finite_values(df, columns)
    min_max = (F.min("value"), F.max("value"))
    if not get_counts:
        return (
            values_df.groupBy("column_name")
            .agg(F.avg("value"), F.stddev_pop("value"), *min_max)
            .collect()
        )
    value, n = F.col("value"), F.col("n")
    count_dfs = map(get_counts, group_columns_by_type(df, columns).values())
    counts = union_by_name(
        count_df.withColumn("value", value.cast("double")) for count_df in count_dfs
    )
    with cached(counts.where(is_finite(value))) as finite_counts:
        by_column = finite_counts.groupBy("column_name")
        means = dict(by_column.agg(F.sum(n * value) / F.sum(n)).collect())
        mean = collection_literal(means, "map<string, double>")[F.col("column_name")]
        return by_column.agg(
            F.first(mean), F.sqrt(F.sum(n * (value - mean) ** 2) / F.sum(n)), *min_max
        ).collect()


@dataclass(frozen=True)
class StandardScaler(Step):
    """Centres columns and scales them by their population standard deviation, or by 1 if they are constant.

    Non-finite values become null.
    """

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        get_counts: ValueCountsProvider | None = None,
    ) -> StandardScaler:
        means = dict.fromkeys(columns, 0.0)
        stddevs = dict.fromkeys(columns, 1.0)
        for name, mean, stddev, min_value, max_value in _moments(
            df, columns, get_counts
        ):
            means[name], stddevs[name] = (
                (mean, stddev) if min_value < max_value and stddev else (min_value, 1.0)
            )
        return cls(means, stddevs)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: (finite_or_null(column(name)) - self.means[name])
                / self.deviations[name]
                for name in require_columns(df, self.means)
            }
        )
