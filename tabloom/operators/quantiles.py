"""Exact order statistics without sorting or shuffling the values.

The range containing a target rank is split into buckets, the buckets are counted, and the search continues
in the bucket containing that rank. Each pass is a scan with a small aggregation, and narrows the range by a
factor of up to ``BUCKETS`` regardless of group skew or duplicate values.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tabloom.functions.columns import collection_literal
from tabloom.operators.cells import unpivot_finite_values
from tabloom.runtime.frames import collect_at_most, create_local_dataframe

BUCKETS = 4096
MAX_GROUPS = 100_000
QUARTILES = (0.25, 0.5, 0.75)


class ValueRange(NamedTuple):
    """A group's ``n`` values between ``low`` and ``high``; ``below`` counts its values less than ``low``."""

    group: Hashable
    below: int
    n: int
    low: float
    high: float


def get_group_ranges(values_df: DataFrame) -> dict[Hashable, ValueRange]:
    """Return the count, minimum and maximum per group for a DataFrame of (group, finite value)."""
    summary_df = (
        values_df.toDF("group", "value")
        .groupBy("group")
        .agg(F.count("*"), F.min("value"), F.max("value"))
    )
    rows = collect_at_most(summary_df, MAX_GROUPS, "groups to take order statistics of")
    return {group: ValueRange(group, 0, n, low, high) for group, n, low, high in rows}


def values_at_ranks(
    values_df: DataFrame, ranks_by_range: Mapping[ValueRange, Iterable[int]]
) -> dict[tuple, float]:
    """Return ``{(group, rank): value}`` for the requested 0-based ranks in each range from :func:`get_group_ranges`."""
    rank_values = {}
    searches = [
        (value_range, rank)
        for value_range, ranks in ranks_by_range.items()
        for rank in set(ranks)
    ]
    while True:
        pending: dict[ValueRange, list[int]] = {}
        for value_range, rank in searches:
            if rank == value_range.below or value_range.low == value_range.high:
                rank_values[value_range.group, rank] = value_range.low
            elif rank == value_range.below + value_range.n - 1:
                rank_values[value_range.group, rank] = value_range.high
            else:
                pending.setdefault(value_range, []).append(rank)
        if not pending:
            return rank_values
        groups = [value_range.group for value_range in pending]
        searches = [
            (
                ValueRange(
                    groups[bucket.span_no],
                    bucket.below,
                    bucket.n,
                    bucket.low,
                    bucket.high,
                ),
                bucket.rank,
            )
            for bucket in _find_rank_buckets(values_df.toDF("group", "value"), pending)
        ]


def _find_rank_buckets(
    values_df: DataFrame, ranks_by_range: Mapping[ValueRange, list[int]]
) -> list[Row]:
    """Bucket each range in a single pass and return the bucket containing each rank."""
    group_type, value_type = (data_type for _, data_type in values_df.dtypes)
    # Halve the bounds so the width cannot overflow. Width 0 marks a range small enough for one bucket per value.
    ranges_df = create_local_dataframe(
        values_df.sparkSession,
        [
            (
                index,
                r.group,
                r.low,
                r.high,
                r.high / 2 - r.low / 2 if r.n > BUCKETS else 0.0,
            )
            for index, r in enumerate(ranks_by_range)
        ],
        f"span_no int, span_group {group_type}, low {value_type}, high {value_type}, half_width double",
    )
    in_range_df = values_df.join(
        F.broadcast(ranges_df),
        F.expr("`group` <=> span_group AND value BETWEEN low AND high"),
    )
    bucket = F.expr(
        f"if(half_width = 0, value, floor((value / 2 - low / 2) / half_width * {BUCKETS}))"
    )
    buckets_df = in_range_df.groupBy("span_no", bucket).agg(
        F.count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    cumulative_window = (
        Window.partitionBy("span_no")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    range_offset = collection_literal(
        [r.below for r in ranks_by_range], "array<bigint>"
    )[F.col("span_no")]
    target_ranks = collection_literal(
        list(ranks_by_range.values()), "array<array<bigint>>"
    )[F.col("span_no")]
    return (
        buckets_df.withColumn(
            "below", range_offset + F.sum("n").over(cumulative_window) - F.col("n")
        )
        .withColumn("rank", F.explode(target_ranks))
        .where("rank >= below AND rank < below + n")
        .collect()
    )


def exact_quantiles(
    df: DataFrame, names: Sequence[str], probabilities: Sequence[float] = QUARTILES
) -> dict[str, list[float]]:
    """Compute quantiles of each column's finite values, interpolating linearly at sorted position ``p * (n - 1)``.

    Columns without finite values are omitted.
    """
    if not names:
        return {}
    values_df = unpivot_finite_values(df, names)
    positions_by_range = {
        r: [p * (r.n - 1) for p in probabilities]
        for r in get_group_ranges(values_df).values()
    }
    ranks = {
        r: [*map(math.floor, positions), *map(math.ceil, positions)]
        for r, positions in positions_by_range.items()
    }
    rank_values = values_at_ranks(values_df, ranks)

    def interpolate(name: str, position: float) -> float:
        lower = rank_values[name, math.floor(position)]
        upper = rank_values[name, math.ceil(position)]
        return lower + (upper / 2 - lower / 2) * (position % 1) * 2

    return {
        r.group: [interpolate(r.group, pos) for pos in positions]
        for r, positions in positions_by_range.items()
    }


def quartile_table(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return (column_name, q1, median, q3) for each column, with null quartiles if it has no finite values."""
    quartiles = exact_quantiles(df, names)
    rows = [(name, *quartiles.get(name, [None] * len(QUARTILES))) for name in names]
    return create_local_dataframe(
        df.sparkSession, rows, "column_name string, q1 double, median double, q3 double"
    )
