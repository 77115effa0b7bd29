"""Categorical encoding steps for columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.arrays import one_hot_array
from tabloom.functions.columns import column, collection_literal, require_columns
from tabloom.operators.cells import group_columns_by_type, union_by_name, value_counts
from tabloom.operators.joins import join_lookup_table, estimate_size_bytes
from tabloom.operators.ordering import add_running_totals
from tabloom.operators.preprocessing import ValueCountsProvider, Step
from tabloom.runtime.frames import collect_at_most, create_local_dataframe
from tabloom.runtime.storage import checkpoint

# Dictionaries up to this size (a few hundred short values) are inlined as expressions to avoid a join.
MAX_INLINE_BYTES = 32 << 10
MAX_INDICATOR_COLUMNS = 4096
NULL_CATEGORY = "nan"


@dataclass(frozen=True)
class OrdinalEncoder(Step):
    """Encodes a column's m known values as 0..m-1 in sort order, and unseen values as m.

    Nulls are preserved. The ``dictionary`` (column_name, value, code, frequency) is kept as a DataFrame.
    Depending on their estimated size, each column's entries are ``inlined`` as (value, code) pairs,
    broadcast, or joined with salting.
    """

    dictionary: DataFrame
    value_counts: dict[str, int]
    dictionary_bytes: dict[str, int]
    inlined: dict[str, list[tuple[str, int]]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        get_counts: ValueCountsProvider | None = None,
    ) -> OrdinalEncoder:
        if not columns:
            raise ValueError("No column to encode")
        get_counts = get_counts or partial(value_counts, df)
        ranked_dfs = (
            add_running_totals(
                get_counts(names), ["column_name"], ["value"], {"place": F.lit(1)}
            )
            for names in group_columns_by_type(df, columns).values()
        )
        select_exprs = [
            "column_name",
            "string(value) AS value",
            "place - 1 AS code",
            "n AS frequency",
        ]
        dictionary = checkpoint(
            union_by_name(
                ranked_df.selectExpr(*select_exprs) for ranked_df in ranked_dfs
            )
        )

        cardinalities = dict.fromkeys(columns, 0)
        sizes = dict.fromkeys(columns, 0)
        stats_df = dictionary.groupBy("column_name").agg(
            F.count("*"), estimate_size_bytes(dictionary)
        )
        for name, count, size in stats_df.collect():
            cardinalities[name], sizes[name] = count, size

        inlined = {name: [] for name in columns if sizes[name] <= MAX_INLINE_BYTES}
        inlined_entries = dictionary.where(
            F.col("column_name").isin(list(inlined))
        ).collect()
        # Inlined values are searched linearly, so put the most frequent first.
        for name, value, code, _ in sorted(
            inlined_entries, key=lambda row: -row.frequency
        ):
            inlined[name].append((value, code))
        return cls(dictionary, cardinalities, sizes, inlined)

    def codes(self) -> DataFrame:
        """Return (column_name, value, code) for every known value."""
        return self.dictionary.drop("frequency")

    def is_unseen(self, name: str) -> Column:
        """Return whether the encoded value represents a category not seen during fitting."""
        return column(name).eqNullSafe(self.value_counts[name])

    def transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.value_counts)
        df = df.withColumns({name: self._inlined_code(name) for name in self.inlined})
        for name in [name for name in self.value_counts if name not in self.inlined]:
            lookup_df = self.dictionary.where(F.col("column_name") == name)
            lookup_df = lookup_df.selectExpr(
                "value AS _value", "code AS _code", "frequency"
            )
            keyed_df = df.withColumn("_value", column(name).cast("string"))
            code = F.expr(
                f"if(_value IS NULL, null, coalesce(_code, {self.value_counts[name]}))"
            )
            joined_df = join_lookup_table(
                keyed_df, lookup_df, ["_value"], self.dictionary_bytes[name]
            )
            df = joined_df.withColumn(name, code).drop("_value", "_code")
        return df

    def _inlined_code(self, name: str) -> Column:
        values = collection_literal(
            [value for value, _ in self.inlined[name]], "array<string>"
        )
        codes = [self.value_counts[name], *(code for _, code in self.inlined[name])]
        # array_position is 1-based and returns 0 when there is no match, which selects the unseen code.
        return collection_literal(codes, "array<bigint>")[
            F.array_position(values, column(name).cast("string"))
        ]


@dataclass(frozen=True)
class OneHotEncoder(Step):
    """Encodes each category as a 0/1 indicator named ``<column>_<value>``.

    If seen during fitting, null becomes the last category, 'nan'. Unseen values are encoded as all zeros.
    """

    ordinal: OrdinalEncoder
    has_null: dict[str, bool]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> OneHotEncoder:
        ordinal = OrdinalEncoder.fit(df, columns)
        null_flags = df.agg(
            *[F.count_if(column(name).isNull()) > 0 for name in columns]
        ).first()
        return cls(ordinal, dict(zip(columns, null_flags)))

    def indicator_names(self) -> DataFrame:
        """Return (position, name) for every indicator, with 0-based positions."""
        offsets = dict(
            zip(self.has_null, accumulate(map(self._width, self.has_null), initial=0))
        )
        offsets_df = create_local_dataframe(
            self.ordinal.dictionary.sparkSession,
            [
                (name, offset, self._null_position(name))
                for name, offset in offsets.items()
            ],
            "column_name string, first bigint, null_position bigint",
        )
        non_null_categories = self.ordinal.codes().join(
            F.broadcast(offsets_df), "column_name"
        )
        null_categories = offsets_df.dropna().selectExpr(
            "*", "null_position AS code", f"'{NULL_CATEGORY}' AS value"
        )
        categories = non_null_categories.unionByName(null_categories)
        return categories.selectExpr(
            "first + code AS position", "column_name || '_' || value AS name"
        )

    def with_indicator_list(self, df: DataFrame) -> DataFrame:
        """Replace the input columns with an ``indicators`` array and the names of the ``active`` indicators."""
        name_exprs = [
            F.concat(
                F.lit(f"{name}_"),
                F.coalesce(column(name).cast("string"), F.lit(NULL_CATEGORY)),
            )
            for name in self.has_null
        ]
        encoded_df = self.ordinal.transform(
            df.withColumn("active", F.array(*name_exprs))
        )
        indicator_arrays, active_names = [], []
        for i, name in enumerate(self.has_null):
            known_code = F.when(~self.ordinal.is_unseen(name), column(name))
            position = F.when(
                column(name).isNull(), self._null_position(name)
            ).otherwise(known_code)
            indicator_arrays.append(one_hot_array(position, self._width(name)))
            active_names.append(F.when(position.isNotNull(), F.col("active")[i]))
        output_columns = {
            "indicators": F.concat(*indicator_arrays),
            "active": F.array_compact(F.array(*active_names)),
        }
        return encoded_df.withColumns(output_columns).drop(*self.has_null)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the input columns with one column per indicator.

        For high-cardinality columns, use :meth:`with_indicator_list` instead.
        """
        names = sorted(
            collect_at_most(
                self.indicator_names(), MAX_INDICATOR_COLUMNS, "indicator columns"
            )
        )
        indicator_columns = {
            name: F.col("indicators")[position] for position, name in names
        }
        if len(indicator_columns) < len(names) or indicator_columns.keys() & set(
            df.columns
        ):
            raise ValueError(
                "Indicator names collide with each other or with existing columns"
            )
        return (
            self.with_indicator_list(df)
            .withColumns(indicator_columns)
            .drop("indicators", "active")
        )

    def _width(self, name: str) -> int:
        return self.ordinal.value_counts[name] + self.has_null[name]

    def _null_position(self, name: str) -> int | None:
        return self.ordinal.value_counts[name] if self.has_null[name] else None
