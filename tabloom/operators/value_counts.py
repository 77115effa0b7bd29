"""Value counts for multiple columns, computed in a single scan.

These counts are sufficient to fit imputers, encoders and scalers. Those transforms are element-wise, so a fitted step
can be applied to the distinct values instead of the full table, and the next step fitted on the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import column, collection_literal, quoted
from tabloom.operators.cells import group_columns_by_type


@dataclass(frozen=True)
class ValueCounts:
    """Value counts in the source schema. Each row of ``rows`` holds one value of ``_column`` and its count ``_n``."""

    rows: DataFrame
    names: frozenset[str]

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        names: Sequence[str],
        materialize: Callable[[DataFrame], DataFrame],
    ) -> ValueCounts:
        """Count the named columns' values, including nulls. Values are shuffled and stored in one field per type."""
        type_groups = list(group_columns_by_type(df, names).values())
        field_index = {name: i for i, group in enumerate(type_groups) for name in group}

        def build_struct_sql(col_index: int, name: str) -> str:
            fields = [
                f"{quoted(name) if i == field_index[name] else 'null'} AS _{i}"
                for i in range(len(type_groups))
            ]
            return f"struct({col_index} AS _number, {', '.join(fields)})"

        unpivoted_df = df.selectExpr(
            f"inline(array({', '.join(map(build_struct_sql, range(len(names)), names))}))"
        )
        counts_df = materialize(
            unpivoted_df.groupBy(*unpivoted_df.columns).agg(F.count("*").alias("_n"))
        )
        counts_df = counts_df.withColumn(
            "_column",
            collection_literal(list(names), "array<string>")[F.col("_number")],
        )
        value_cols = [
            (
                F.when(F.col("_column") == name, F.col(f"_{field_index[name]}"))
                if name in field_index
                else F.lit(None).cast(dtype)
            )
            for name, dtype in df.dtypes
        ]
        return cls(
            counts_df.select(*value_cols, "_column", "_n").toDF(
                *df.columns, "_column", "_n"
            ),
            frozenset(names),
        )

    def after(self, transform: Callable[[DataFrame], DataFrame]) -> ValueCounts:
        """Return the counts after applying ``transform``, which must be element-wise."""
        return ValueCounts(transform(self.rows), self.names)

    def of(self, names: Sequence[str]) -> DataFrame:
        """Return (column_name, value, n) per non-null value. The columns must have been counted and share a type."""
        col_index = (
            F.array_position(
                collection_literal(list(names), "array<string>"), F.col("_column")
            )
            - 1
        )
        value = F.get(F.array(*map(column, names)), col_index.cast("int"))
        unpivoted_df = self.rows.where(F.col("_column").isin(*names)).select(
            "_column", value, "_n"
        )
        non_null_df = unpivoted_df.toDF("column_name", "value", "n").where(
            F.col("value").isNotNull()
        )
        return non_null_df.groupBy("column_name", "value").agg(F.sum("n").alias("n"))
