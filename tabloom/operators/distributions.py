"""Histograms, box plot statistics and outliers for numeric columns, computed over finite values only.

All broadcast tables in this module have one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.numbers import equal_width_bin
from tabloom.operators.cells import unpivot_finite_values
from tabloom.operators.quantiles import quartile_table

IQR_MULTIPLIER = 1.5
FENCE_DECIMALS = 9


def bin_values(
    df: DataFrame, columns: Sequence[str], bins: int, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot finite values and add their equal-width ``bin`` and column min (``low``) and max (``high``)."""
    by_column = unpivot_finite_values(df, columns).groupBy("column_name")
    bounds_df = by_column.agg(F.min("value").alias("low"), F.max("value").alias("high"))
    values_df = unpivot_finite_values(df, columns, id_columns).join(
        F.broadcast(bounds_df), "column_name"
    )
    return values_df.withColumn(
        "bin", equal_width_bin(F.col("value"), F.col("low"), F.col("high"), bins)
    )


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 50) -> DataFrame:
    """Return (column_name, bin, bin_from, bin_to, n), including empty bins. A constant column has one bin."""
    counts = (
        bin_values(df, columns, bins)
        .groupBy("column_name", "low", "high", "bin")
        .count()
    )
    count_maps = counts.groupBy("column_name", "low", "high").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
    )
    return count_maps.selectExpr(
        "*", f"explode(sequence(0, if(high > low, {bins - 1}, 0))) AS bin"
    ).selectExpr(
        "column_name",
        "bin",
        f"low + bin * (high - low) / {bins} AS bin_from",
        f"low + (bin + 1) * (high - low) / {bins} AS bin_to",
        "coalesce(try_element_at(counts, bin), 0) AS n",
    )


def _add_fences(quartiles: DataFrame) -> DataFrame:
    scaled_iqr = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return quartiles.select(
        *["column_name", "q1", "median", "q3"],
        F.round(F.col("q1") - scaled_iqr, FENCE_DECIMALS).alias("low_fence"),
        F.round(F.col("q3") + scaled_iqr, FENCE_DECIMALS).alias("high_fence"),
    )


def box_statistics(
    df: DataFrame, columns: Sequence[str], quartiles: DataFrame | None = None
) -> DataFrame:
    """Return each column's quartiles, whiskers (min and max within the IQR fences) and outlier counts.

    Pass precomputed ``quartiles`` to avoid recomputing them.
    """
    fences_df = _add_fences(
        quartile_table(df, columns) if quartiles is None else quartiles
    )
    inlier_value = F.expr("if(value BETWEEN low_fence AND high_fence, value, null)")
    values_df = unpivot_finite_values(df, columns).join(
        F.broadcast(fences_df), "column_name"
    )
    stats_df = values_df.groupBy("column_name").agg(
        F.count("*").alias("n"),
        F.min(inlier_value).alias("whisker_low"),
        F.max(inlier_value).alias("whisker_high"),
        F.expr("count_if(value < low_fence) AS n_below"),
        F.expr("count_if(value > high_fence) AS n_above"),
    )
    return (
        fences_df.join(stats_df, "column_name", "left")
        .fillna(0, ["n", "n_below", "n_above"])
        .select(
            "column_name",
            "n",
            "q1",
            "median",
            "q3",
            "whisker_low",
            "whisker_high",
            "n_below",
            "n_above",
        )
    )


def find_outliers(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Return (key, column_name, value, side, fence) for each value strictly outside its column's IQR fences."""
    fences_df = _add_fences(quartile_table(df, columns))
    values_df = unpivot_finite_values(df, columns, [key]).join(
        F.broadcast(fences_df), "column_name"
    )
    is_low = F.col("value") < F.col("low_fence")
    return values_df.where("value < low_fence OR value > high_fence").select(
        key,
        "column_name",
        "value",
        F.when(is_low, "low").otherwise("high").alias("side"),
        F.when(is_low, F.col("low_fence"))
        .otherwise(F.col("high_fence"))
        .alias("fence"),
    )
