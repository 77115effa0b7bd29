"""Join helpers beyond ``DataFrame.join``: positional joins and skew-aware lookup joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType

from tabloom.functions.columns import column, columns_of_type, text_columns
from tabloom.operators.ordering import add_row_number
from tabloom.runtime.session import broadcast_bytes
from tabloom.runtime.storage import checkpoint

# Any key outside the MAX_HOT_KEYS most frequent accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 1024
SALT_BUCKETS = 256
# Per-row overhead in a broadcast hash table, excluding the row's values.
ROW_OVERHEAD_BYTES = 48


def join_by_position(
    left_df: DataFrame, right_df: DataFrame, key: str, position_col: str
) -> DataFrame:
    """Left-join two DataFrames by row number, with each side ordered by its own ``key``.

    The 1-based row number is returned in ``position_col``. Rows past the end of ``right_df`` get nulls.
    Only the key column of ``left_df`` is sorted.
    """
    numbered_right_df = add_row_number(right_df, [key], position_col).drop(key)
    aligned_df = add_row_number(left_df.select(key), [key], position_col).join(
        numbered_right_df, position_col, "left"
    )
    return left_df.join(aligned_df, key)


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate estimating the broadcast size of scalar, string, binary and numeric array columns."""
    row_bytes = F.lit(ROW_OVERHEAD_BYTES + 8 * len(df.columns))
    for name in text_columns(df) + columns_of_type(df, BinaryType):
        row_bytes += F.coalesce(F.octet_length(column(name)), F.lit(0))
    for name in columns_of_type(df, ArrayType):
        row_bytes += F.coalesce(8 * F.array_size(column(name)), F.lit(0))
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is within the threshold, otherwise a sort-merge join hint.

    Estimating the size takes an extra scan, so ``df`` should be materialised or cheap to compute.
    """
    size_bytes = df.agg(estimate_size_bytes(df)).first()[0]
    return (
        F.broadcast(df)
        if size_bytes <= broadcast_bytes(df.sparkSession)
        else df.hint("merge")
    )


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    size_bytes: int | None = None,
) -> DataFrame:
    """Left-join ``df`` to a lookup table that has one row per join key, including the key's ``frequency``.

    Unless ``size_bytes`` is given, the lookup table is checkpointed and its size estimated. It is broadcast
    if small enough. Otherwise both sides are shuffled, with the most frequent keys and null keys salted
    to mitigate skew.
    """
    if size_bytes is None:
        lookup_df = checkpoint(lookup_df)
        size_bytes = lookup_df.agg(estimate_size_bytes(lookup_df)).first()[0]
    entries_df = lookup_df.drop("frequency")
    if size_bytes <= broadcast_bytes(df.sparkSession):
        return df.join(F.broadcast(entries_df), list(on), "left")

    # Hashes are type-dependent, so cast the join keys to ensure both sides identify the same hot keys.
    key_hash = F.xxhash64(
        *[column(name).try_cast(lookup_df.schema[name].dataType) for name in on]
    )
    hot_keys = (
        lookup_df.select("frequency", key_hash)
        .orderBy(F.desc("frequency"))
        .take(MAX_HOT_KEYS)
    )
    is_hot = (
        key_hash.isin([hash_value for _, hash_value in hot_keys])
        | column(on[0]).isNull()
    )
    n_buckets = F.when(is_hot, SALT_BUCKETS).otherwise(1)
    row_hash = F.hash(*map(column, columns_of_type(df, AtomicType)))
    salted_df = df.withColumn("_lane", F.pmod(row_hash, n_buckets))
    replicated_df = entries_df.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_lane"], "left").drop(
        "_lane"
    )
