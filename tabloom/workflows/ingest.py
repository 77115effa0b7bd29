"""Ingest CSV files with schema inference and report statistics for every column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabloom.operators.cells import cells, group_columns_by_type, union_by_name
from tabloom.runtime.frames import run_concurrently, create_local_dataframe
from tabloom.sources.csv_files import load_csv
from tabloom.sources.snapshots import write_snapshot

COUNT_COLUMNS = ["n_rows", "n_missing", "n_distinct"]


def ingest_csv(spark: SparkSession, paths: Mapping[str, str], folder: str) -> DataFrame:
    """Write each dataset's CSV file or folder as a typed table in ``folder/<dataset>``; return column statistics."""

    def ingest_dataset(dataset: str) -> DataFrame:
        df = write_snapshot(load_csv(spark, paths[dataset]), f"{folder}/{dataset}")
        return describe_columns(df).select(F.lit(dataset).alias("dataset"), "*")

    return union_by_name(run_concurrently(spark, ingest_dataset, paths))


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile each numeric or string column: type, row, null and exact distinct counts, and min/max or total length."""
    value = F.col("value")
    count = F.col("count")
    value_count_dfs = []
    for data_type, columns in group_columns_by_type(df, df.columns).items():
        is_string = isinstance(data_type, StringType)
        number, text = (F.lit(None), value) if is_string else (value, F.lit(None))
        counts_df = cells(df, columns).groupBy("column_name", value).count()
        derived_columns = {
            "is_missing": value.isNull(),
            "number": number.cast("double"),
            "length": F.length(text),
        }
        value_count_dfs.append(counts_df.withColumns(derived_columns).drop("value"))
    stats_df = (
        union_by_name(value_count_dfs)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(F.when(F.col("is_missing"), count)).alias("n_missing"),
            F.count_if(~F.col("is_missing")).alias("n_distinct"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.sum(count * F.col("length")).alias("total_length"),
        )
    )
    schema_rows = [
        (name, position, data_type)
        for position, (name, data_type) in enumerate(df.dtypes, 1)
    ]
    schema_df = create_local_dataframe(
        df.sparkSession,
        schema_rows,
        "column_name string, column_no int, inferred_type string",
    )
    return schema_df.join(stats_df, "column_name", "left").fillna(0, COUNT_COLUMNS)
