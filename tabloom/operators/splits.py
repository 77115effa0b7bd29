"""Deterministic train/test splits and k-fold assignment with exact sizes.

A split is a set of thresholds on the row key or on its seeded hash. Computing them reads only the key and
the label, and applying them is a projection: the table is never sorted or shuffled, and the result does not
depend on partitioning. Keys must be unique integers. If there are too many labels to broadcast their
thresholds, the rows are ranked with a distributed sort instead, which gives the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tabloom.functions.columns import column, columns_of_type, collection_literal
from tabloom.operators.ordering import add_row_number, add_running_totals
from tabloom.operators.quantiles import get_group_ranges, values_at_ranks
from tabloom.runtime.frames import TooManyRowsError, create_local_dataframe
from tabloom.runtime.storage import checkpoint

DEFAULT_SEED = 42

Sizes = Mapping[Hashable, int]


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1] that is stable across task retries."""
    return F.xxhash64(*cols) / 2.0**64 + 0.5


def ordered_train_size(n_rows: int, test_share: float) -> int:
    """Return the training size of an ordered split. Floating-point math is intentional: 90 rows at 0.3 give 62."""
    return math.floor(n_rows * (1 - _validate_test_share(test_share)))


def allocate_test_counts(sizes: Sizes, test_share: float) -> dict[Hashable, int]:
    """Allocate ``ceil(n * test_share)`` test rows across labels by largest remainder, breaking ties in label order."""
    total = sum(sizes.values())
    n_test = math.ceil(total * Fraction(str(_validate_test_share(test_share))))
    quotas = {label: n_test * size // total for label, size in sizes.items()}
    labels_by_remainder = sorted(
        sizes,
        key=lambda label: (-(n_test * sizes[label] % total), label is None, label),
    )
    for label in labels_by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def split_in_order(frame: DataFrame, key: str, test_share: float) -> DataFrame:
    """Add ``is_test``, true for the last rows by key. Filters on it are pushed down as key ranges."""
    values_df = frame.select(F.lit(0), _position(frame, key, seed=None))
    is_test = F.lit(False)
    for key_range in get_group_ranges(values_df).values():
        train_size = ordered_train_size(key_range.n, test_share)
        if train_size < key_range.n:
            is_test = (
                column(key)
                >= values_at_ranks(values_df, {key_range: [train_size]})[
                    key_range.group, train_size
                ]
            )
    return frame.withColumn("is_test", is_test)


def split_at_random(
    frame: DataFrame,
    key: str,
    test_share: float,
    label: str | None = None,
    seed: int = DEFAULT_SEED,
    quota_column: str | None = None,
) -> DataFrame:
    """Add ``is_test``, true for ``ceil(n * test_share)`` random rows, stratified by ``label`` if given.

    ``quota_column`` names an extra column holding the number of test rows, per label when stratified.
    """

    def get_train_starts(sizes: Sizes) -> dict:
        return {
            group: [quota]
            for group, quota in allocate_test_counts(sizes, test_share).items()
        }

    def build_train_starts_df(sizes_df: DataFrame) -> DataFrame:
        total = sizes_df.agg(F.sum("_size")).first()[0]
        numerator = f"CAST(_size AS decimal(19, 0)) * {sum(allocate_test_counts({0: total}, test_share).values())}"
        by_remainder = [
            F.expr(f"{numerator} % {total}").desc(),
            F.asc_nulls_last("_label"),
        ]
        n_unallocated = sizes_df.agg(
            F.expr(f"sum({numerator} % {total}) DIV {total}")
        ).first()[0]
        quota = F.expr(
            f"array({numerator} DIV {total} + int(_turn <= {n_unallocated}))"
        )
        return add_row_number(sizes_df, by_remainder, "_turn").select(
            "_label", quota.alias("_starts")
        )

    df = _assign_stratified_splits(
        frame,
        _position(frame, key, seed),
        label,
        get_train_starts,
        build_train_starts_df,
    )
    quota_cols = {quota_column: F.col("_starts")[0]} if quota_column else {}
    return df.withColumns({"is_test": F.col("_part") == 0, **quota_cols}).drop(
        "_part", "_starts"
    )


def with_folds(
    frame: DataFrame,
    key: str,
    label: str,
    n_folds: int = 5,
    seed: int | None = DEFAULT_SEED,
    name: str = "fold",
) -> DataFrame:
    """Add a stratified fold number such that each label's fold sizes differ by at most one.

    The row at rank r among a label's m rows gets fold ``floor(n_folds * r / m)``. Rows are ranked randomly,
    or in key order if ``seed`` is None.
    """
    if n_folds < 2:
        raise ValueError(f"At least two folds are needed, not {n_folds}")

    def get_fold_starts(sizes: Sizes) -> dict:
        later_folds = range(1, n_folds)
        return {
            g: [math.ceil(Fraction(fold * m, n_folds)) for fold in later_folds]
            for g, m in sizes.items()
        }

    def build_fold_starts_df(sizes_df: DataFrame) -> DataFrame:
        starts = [
            F.expr(f"({fold} * _size + {n_folds - 1}) DIV {n_folds}")
            for fold in range(1, n_folds)
        ]
        return sizes_df.select("_label", F.array(*starts).alias("_starts"))

    df = _assign_stratified_splits(
        frame, _position(frame, key, seed), label, get_fold_starts, build_fold_starts_df
    )
    return df.withColumn(name, F.col("_part")).drop("_part", "_starts")


def _validate_test_share(test_share: float) -> float:
    if not 0 < test_share < 1:
        raise ValueError(
            f"The test share must lie strictly between 0 and 1, not {test_share}"
        )
    return test_share


def _position(frame: DataFrame, key: str, seed: int | None) -> Column:
    """Return the sort key for ranking rows. The hash permutes the 64-bit integers, so unique keys never collide."""
    if key not in columns_of_type(frame, IntegralType):
        raise ValueError(f"The key {key!r} must be an integer column of the table")
    key_col = column(key).cast("bigint")
    return key_col if seed is None else F.xxhash64(F.lit(seed), key_col)


def _assign_stratified_splits(
    frame: DataFrame,
    sort_key: Column,
    label: str | None,
    get_starts: Callable[[Sizes], Mapping],
    build_starts_df: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Rank each label's rows by ``sort_key`` and split them at the start ranks returned by ``get_starts``.

    Adds the row's split index as ``_part`` and its label's start ranks as ``_starts``. ``build_starts_df`` is
    the distributed equivalent of ``get_starts`` and takes a DataFrame of ``_label`` and ``_size``.
    """
    group_col = column(label) if label else F.lit(0)
    values_df = frame.select(group_col, sort_key)
    try:
        ranges = get_group_ranges(values_df)
    except TooManyRowsError:
        sizes_df = checkpoint(
            frame.groupBy(group_col.alias("_label")).agg(F.count("*").alias("_size"))
        )
        keyed_df = frame.withColumns({"_group": group_col, "_position": sort_key})
        ranked_df = add_running_totals(
            keyed_df, ["_group"], ["_position"], {"_seen": F.lit(1)}
        )
        df = ranked_df.join(
            build_starts_df(sizes_df),
            F.col("_group").eqNullSafe(F.col("_label")),
            "left",
        )
        split_index = F.size(F.filter("_starts", lambda start: start < F.col("_seen")))
        return df.withColumn("_part", split_index).drop(
            "_group", "_position", "_seen", "_label"
        )
    starts = get_starts({r.group: r.n for r in ranges.values()})
    valid_starts = {
        r: [rank for rank in starts[r.group] if rank < r.n] for r in ranges.values()
    }
    rank_values = values_at_ranks(values_df, valid_starts)
    # A split that starts beyond a label's last row gets a null threshold, so no row is assigned to it.
    boundaries = [
        (group, ranks, [rank_values.get((group, rank)) for rank in ranks])
        for group, ranks in starts.items()
    ]

    if len(boundaries) == 1:
        ((_, ranks, thresholds),) = boundaries
        df = frame.withColumn("_starts", collection_literal(ranks, "array<bigint>"))
        df = df.withColumn(
            "_thresholds", collection_literal(thresholds, "array<bigint>")
        )
    else:
        (_, label_type), _ = values_df.dtypes
        schema = (
            f"_label {label_type}, _starts array<bigint>, _thresholds array<bigint>"
        )
        boundaries_df = create_local_dataframe(frame.sparkSession, boundaries, schema)
        df = frame.join(
            F.broadcast(boundaries_df), group_col.eqNullSafe(F.col("_label"))
        )
    n_starts = max(map(len, starts.values()), default=0)
    threshold_flags = [
        F.when(sort_key >= F.col("_thresholds")[i], 1).otherwise(0)
        for i in range(n_starts)
    ]
    return df.withColumn("_part", sum(threshold_flags, F.lit(0))).drop(
        "_label", "_thresholds"
    )
