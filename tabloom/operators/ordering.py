"""Distributed row numbers and running totals that avoid moving a table or large group into a single task.

Rows are range-partitioned, then each partition is processed independently and offset by the totals of the
preceding partitions. Range boundaries are sampled, so the partitioned data is checkpointed before it is
read twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.columns import collection_literal
from tabloom.runtime.storage import checkpoint

# monotonically_increasing_id() stores the row position in this many low bits and the partition ID above them.
POSITION_BITS = 33


def add_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive bigint row numbers from ``start``, ordered by ``order_by``, which should have no ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoint(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", POSITION_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    preceding_partitions = range(max(partition_sizes, default=0))
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in preceding_partitions), initial=start
        )
    )
    position = F.col("_place").bitwiseAND((1 << POSITION_BITS) - 1)
    return indexed_df.withColumn(
        output_col,
        collection_literal(offsets, "array<bigint>")[partition_id] + position,
    ).drop("_place")


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each name and expression in ``totals``.

    Sums restart for each ``group_by`` group. ``order_by`` should have no ties within a group.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    subtotals = partitioned_df.groupBy("_slice", *group_by).agg(
        *[F.sum(v).alias(name) for name, v in totals.items()]
    )
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier partition, so each has at most one offset row.
    offsets_df = subtotals.select(
        F.col("_slice").alias("_carry_slice"),
        F.struct(*group_by).alias("_carry_group"),
        F.struct(
            *[F.sum(name).over(preceding_window).alias(name) for name in totals]
        ).alias("_carry"),
        F.count("*").over(preceding_window).alias("_earlier_slices"),
    ).where("_earlier_slices > 0")

    local_window = (
        Window.partitionBy("_slice", *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = partitioned_df.withColumns(
        {name: F.sum(value).over(local_window) for name, value in totals.items()}
    )
    joined_df = local_totals.join(
        F.broadcast(offsets_df), F.col("_slice") == F.col("_carry_slice"), "left"
    )
    offset = F.when(
        F.struct(*group_by).eqNullSafe(F.col("_carry_group")), F.col("_carry")
    )
    global_totals = {
        name: F.col(name) + F.coalesce(offset[name], F.lit(0)) for name in totals
    }
    return joined_df.withColumns(global_totals).drop("_slice", *offsets_df.columns)


def first_rows(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the first ``limit`` rows ordered by a unique key.

    Only the key column is fully scanned; Parquet statistics let Spark skip data for the other columns.
    """
    smallest_keys = [value for (value,) in df.select(key).orderBy(key).take(limit)]
    return (
        df.where(F.col(key) <= max(smallest_keys, default=None))
        .orderBy(key)
        .limit(limit)
    )


def number_first_rows(
    df: DataFrame, key: str, limit: int, output_col: str, start: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows by key, numbered from ``start``, in a single pass over a narrow table."""
    keyed_record = F.struct(F.col(key), F.struct("*").alias("record"))
    top_df = (
        df.orderBy(key)
        .limit(limit)
        .agg(F.sort_array(F.collect_list(keyed_record)).alias("top"))
    )
    return top_df.select(F.posexplode("top.record")).select(
        (F.col("pos") + start).alias(output_col), "col.*"
    )
