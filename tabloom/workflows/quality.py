"""A data quality report with sections that callers can select, reorder, replace and extend."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from tabloom.functions.columns import (
    column,
    columns_of_type,
    data_columns,
    numeric_columns,
)
from tabloom.operators.cells import cells, nan_to_null, union_by_name
from tabloom.operators.distributions import box_statistics
from tabloom.operators.duplicates import (
    get_first_duplicate_rows,
    count_duplicates,
    find_duplicate_groups,
    find_duplicate_records,
)
from tabloom.operators.ordering import first_rows
from tabloom.runtime.frames import cached, create_local_dataframe
from tabloom.runtime.storage import checkpoint
from tabloom.sources.snapshots import write_tables

FINDING_SCHEMA = "section string, column_name string, n bigint, example string"
WHOLE_TABLE = "*"
SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"

# A section takes a table and its key column name, and returns rows of column_name with ``n`` or ``example``,
# or None if it does not apply.
Section = Callable[[DataFrame, str], DataFrame | None]
Sections = Mapping[str, Section] | Iterable[tuple[str, Section]]


def total_section(table: DataFrame, key: str) -> DataFrame:
    """Return the row count."""
    return table.agg(F.lit(WHOLE_TABLE).alias("column_name"), F.count(key).alias("n"))


def duplicates_section(table: DataFrame, key: str) -> DataFrame:
    """Count duplicate rows, including first occurrences."""
    counts_df = count_duplicates(find_duplicate_groups(table, key))
    return counts_df.select(
        F.lit(WHOLE_TABLE).alias("column_name"), F.col("members").alias("n")
    )


def missing_section(table: DataFrame, key: str) -> DataFrame:
    """Count null or NaN values per column, omitting columns that have none."""
    columns = data_columns(table, key)
    counts_df = nan_to_null(table).agg(
        *[F.count_if(column(name).isNull()).alias(name) for name in columns]
    )
    return cells(counts_df, columns).withColumnRenamed("value", "n").where("n > 0")


def non_numeric_section(table: DataFrame, key: str) -> DataFrame | None:
    """Return the first row's value for each non-numeric column, truncating timestamps to seconds."""
    columns = data_columns(table, key, *numeric_columns(table))
    if not columns:
        return None
    timestamp_columns = columns_of_type(table, TimestampNTZType | TimestampType)
    string_exprs = {name: column(name).cast("string") for name in columns}
    string_exprs.update(
        {
            name: string_exprs[name].substr(1, len(SECONDS_FORMAT))
            for name in timestamp_columns
        }
    )
    first_row_df = first_rows(table, key, 1).agg(
        *[F.first(expr).alias(name) for name, expr in string_exprs.items()]
    )
    return cells(first_row_df, columns).withColumnRenamed("value", "example")


def anomalies_section(table: DataFrame, key: str) -> DataFrame | None:
    """Count outliers (values beyond the box-plot fences) in each numeric column."""
    columns = numeric_columns(table, key)
    return (
        box_statistics(table, columns).selectExpr(
            "column_name", "n_below + n_above AS n"
        )
        if columns
        else None
    )


STANDARD_SECTIONS: Mapping[str, Section] = {
    "total": total_section,
    "duplicates": duplicates_section,
    "missing": missing_section,
    "non_numeric": non_numeric_section,
    "anomalies": anomalies_section,
}


@dataclass(frozen=True)
class QualityReport:
    """Data quality findings and sample rows for a table. ``key`` defines row order and is not treated as data."""

    table: DataFrame
    key: str = "row_id"

    def findings(self, sections: Sections = STANDARD_SECTIONS) -> DataFrame:
        """Run the named sections in the given order. A duplicate name overrides the earlier section."""
        results = {
            name: section(self.table, self.key)
            for name, section in dict(sections).items()
        }
        section_dfs = [
            df.withColumn("section", F.lit(name))
            for name, df in results.items()
            if df is not None
        ]
        return union_by_name(
            [
                create_local_dataframe(self.table.sparkSession, [], FINDING_SCHEMA),
                *section_dfs,
            ]
        )

    def first_rows(self, limit: int = 5) -> DataFrame:
        """Return the first ``limit`` rows in key order."""
        return first_rows(self.table, self.key, limit)

    def first_duplicates(self, limit: int = 5) -> DataFrame:
        """Return the first ``limit`` rows that have a duplicate, or an empty DataFrame if there are none."""
        return get_first_duplicate_rows(self.table, self.key, limit)

    def write(self, folder: str, sections: Sections = STANDARD_SECTIONS) -> DataFrame:
        """Write 'findings', 'first_rows' and 'first_duplicates', and return the findings in order."""
        # Cache the aggregation shared by the duplicates section and the duplicate sample.
        with cached(find_duplicate_records(self.table, self.key)):
            findings_df = checkpoint(self.findings(sections))
            samples = {
                "first_rows": self.first_rows(),
                "first_duplicates": self.first_duplicates(),
            }
            write_tables(
                self.table.sparkSession, {"findings": findings_df, **samples}, folder
            )
        return findings_df
