"""Exact duplicate detection and deduplication.

Rows are duplicates if all non-key columns match, treating null and NaN as equal. Duplicates are grouped in
a single aggregation with a map-side combine, so even a heavily skewed record reaches its reducer as one
row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tabloom.functions.columns import column, data_columns, quoted
from tabloom.operators.cells import nan_to_null


def _group_identical_rows(df: DataFrame, key: str) -> GroupedData:
    return nan_to_null(df).groupBy(*map(quoted, data_columns(df, key)))


def drop_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows, keeping the one with the smallest key in each group."""
    return (
        _group_identical_rows(df, key)
        .agg(F.min(key).alias(key))
        .select(*map(quoted, df.columns))
    )


def find_duplicate_records(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated record once, with its first key, last key and row count in ``_group``."""
    group_stats = F.struct(
        F.min(key).alias(f"first_{key}"),
        F.max(key).alias(f"last_{key}"),
        F.count("*").alias("members"),
    )
    return (
        _group_identical_rows(df, key)
        .agg(group_stats.alias("_group"))
        .where("_group.members > 1")
    )


def find_duplicate_groups(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate group's first and last key, size (``members``) and extra copies (``surplus``)."""
    return (
        find_duplicate_records(df, key)
        .select("_group.*")
        .withColumn("surplus", F.col("members") - 1)
    )


def count_duplicates(groups_df: DataFrame) -> DataFrame:
    """Sum ``members`` and ``surplus`` from :func:`find_duplicate_groups` into a single row."""
    return groups_df.agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in ("members", "surplus")]
    )


def get_first_duplicate_rows(df: DataFrame, key: str, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows, by key, that have a duplicate. The result is empty if none do."""
    record = F.struct(*map(column, data_columns(df, key)))
    # Only the groups with the smallest first keys can contain these rows, which bounds the broadcast size.
    first_groups = (
        find_duplicate_records(df, key).orderBy(f"_group.first_{key}").limit(limit)
    )
    # Each group's first and last keys are known duplicates, giving an upper bound on the keys to scan.
    duplicate_keys = sorted(
        row_key
        for (group,) in first_groups.select("_group").collect()
        for row_key in group[:2]
    )
    candidates_df = nan_to_null(
        df.where(F.col(key) <= max(duplicate_keys[:limit], default=None))
    )
    lookup_df = F.broadcast(first_groups.select(record.alias("_record")))
    return (
        candidates_df.join(lookup_df, record == F.col("_record"), "left_semi")
        .orderBy(key)
        .limit(limit)
    )
