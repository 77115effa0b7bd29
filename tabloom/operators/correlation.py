"""Column correlations (Pearson, Spearman and Cramer's V) and the alerts derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.columns import column, collection_literal
from tabloom.functions.numbers import finite_or_null
from tabloom.operators.distributions import bin_values
from tabloom.operators.joins import join_lookup_table
from tabloom.operators.ordering import add_running_totals
from tabloom.runtime.aggregation import aggregate_arrays
from tabloom.runtime.frames import create_local_dataframe
from tabloom.runtime.tasks import to_matrix

HIGH_CORRELATION = 0.7
LOW_CORRELATION = 0.1
TIE_DECIMALS = 9
RELATIVE_TOLERANCE = 1e-12


def _add_average_ranks(values_df: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    """Add a ``ranks`` array to unpivoted (position, value) rows, with one average rank per condition.

    Each value is ranked within its source column, among the rows matching the condition. Ranks are
    computed on distinct values, so ties add no cost regardless of how many rows share a value.
    """
    counts = values_df.groupBy("position", "value").agg(
        F.count("*").alias("frequency"),
        *[F.count_if(cond).alias(f"n{i}") for i, cond in enumerate(conditions)],
    )
    indices = range(len(conditions))
    totals = add_running_totals(
        counts, ["position"], ["value"], {f"to{i}": F.col(f"n{i}") for i in indices}
    )
    ranks = F.array(*[F.expr(f"to{i} - (n{i} - 1) / 2") for i in indices]).alias(
        "ranks"
    )
    return join_lookup_table(
        values_df,
        totals.select("position", "value", "frequency", ranks),
        ["position", "value"],
    )


def _finite_array(columns: Sequence[str]) -> Column:
    return F.array(*[finite_or_null(column(name)).cast("double") for name in columns])


def pairwise_correlations(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Return (column_a, column_b, n, pearson, spearman) per column pair, using rows where both are finite.

    Ranks are computed over those same rows, so each value has a separate rank for every paired column.
    """
    columns = sorted(columns)
    rows = df.select(column(key).alias("row_key"), _finite_array(columns).alias("row"))
    values_df = rows.select("*", F.posexplode("row").alias("position", "value"))
    both_not_null = [
        F.expr(f"value IS NOT NULL AND row[{i}] IS NOT NULL")
        for i in range(len(columns))
    ]
    sorted_cells = F.sort_array(
        F.collect_list(F.struct("position", "value", "ranks"))
    ).alias("cells")
    ranked_df = (
        _add_average_ranks(values_df, both_not_null)
        .groupBy("row_key")
        .agg(sorted_cells)
    )

    pairs = list(combinations(range(len(columns)), 2))
    pair_indices = collection_literal(
        [{"a": a, "b": b} for a, b in pairs], "array<struct<a: int, b: int>>"
    )
    paired_df = ranked_df.select("cells", F.inline(pair_indices)).selectExpr(
        *["a", "b", "cells[a].value AS x", "cells[b].value AS y"],
        *["cells[a].ranks[b] AS rank_x", "cells[b].ranks[a] AS rank_y"],
    )
    correlations = (
        paired_df.dropna(subset=["x", "y"])
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("n"),
            _safe_corr("x", "y").alias("pearson"),
            _safe_corr("rank_x", "rank_y").alias("spearman"),
        )
    )
    names_df = create_local_dataframe(
        df.sparkSession,
        [(a, b, columns[a], columns[b]) for a, b in pairs],
        "a int, b int, column_a string, column_b string",
    )
    return (
        names_df.join(correlations, ["a", "b"], "left").fillna(0, ["n"]).drop("a", "b")
    )


def _safe_corr(x: str, y: str) -> Column:
    """Like ``corr``, but return null instead of raising when either column is constant."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def _batch_gram_matrix(batch: pa.RecordBatch, origin: np.ndarray) -> list[np.ndarray]:
    vectors = to_matrix(batch.column(0))
    shifted = vectors[np.isfinite(vectors).all(axis=1)] - origin
    design_matrix = np.column_stack([shifted, np.ones(len(shifted))])
    return [design_matrix.T @ design_matrix]


def scatter(
    vectors_df: DataFrame, origin: np.ndarray
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, means and scatter matrix of the finite vectors in a single-column DataFrame.

    Sums are computed relative to ``origin``, which should be close to the data to avoid catastrophic
    cancellation.
    """
    totals = aggregate_arrays(vectors_df, _batch_gram_matrix, origin) or [
        np.zeros((len(origin) + 1) ** 2)
    ]
    gram = totals[0].reshape(len(origin) + 1, -1)
    count, sums = int(gram[-1, -1]), gram[-1, :-1]
    scatter_matrix = gram[:-1, :-1] - np.outer(sums, sums) / max(count, 1)
    # Centring a constant column leaves only rounding error, which must not be treated as variance.
    has_variance = scatter_matrix.diagonal() > RELATIVE_TOLERANCE * gram.diagonal()[:-1]
    return (
        count,
        origin + sums / max(count, 1),
        scatter_matrix * np.outer(has_variance, has_variance),
    )


def rank_correlation_matrix(
    df: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Return (column_name, other_column, spearman) for all ordered pairs of columns.

    The columns must have no missing values, and constant columns are excluded. The result is a local
    DataFrame with fewer than ``len(columns) ** 2`` rows.
    """
    row = F.array(*[column(name).cast("double") for name in columns])
    values_df = df.select(
        column(key).alias("row_key"), F.posexplode(row).alias("position", "value")
    )
    ranks = F.array(
        *[F.expr(f"max(if(position = {i}, ranks[0], 0))") for i in range(len(columns))]
    )
    ranked_df = (
        _add_average_ranks(values_df, [F.lit(True)])
        .groupBy("row_key")
        .agg(ranks.alias("ranks"))
    )
    _, _, scatter_matrix = scatter(
        ranked_df.select("ranks"), np.full(len(columns), (df.count() + 1) / 2)
    )
    norms = np.sqrt(scatter_matrix.diagonal())
    entries = [
        (
            columns[a],
            columns[b],
            float(np.clip(scatter_matrix[a, b] / (norms[a] * norms[b]), -1, 1)),
        )
        for a, b in permutations(np.flatnonzero(norms), 2)
    ]
    return create_local_dataframe(
        df.sparkSession,
        entries,
        "column_name string, other_column string, spearman double",
    )


def find_most_correlated_columns(corr_df: DataFrame) -> DataFrame:
    """Return the row with the highest absolute correlation for each column, breaking ties by name."""
    sort_key = F.struct(-F.round(F.abs("spearman"), TIE_DECIMALS), "other_column")
    most_correlated = F.min_by(F.struct("other_column", "spearman"), sort_key).alias(
        "closest"
    )
    return (
        corr_df.groupBy("column_name")
        .agg(most_correlated)
        .select("column_name", "closest.*")
    )


def alerts(corr_df: DataFrame, concentration_df: DataFrame) -> DataFrame:
    """Build (alert, column_name, other_column, measure) rows from correlations and value concentration.

    Alert types are 'high_correlation' for a pair, and 'uncorrelated' and 'spike_at_max' for a single column.
    """
    high_corr_df = corr_df.where(
        f"column_name < other_column AND abs(spearman) > {HIGH_CORRELATION}"
    ).selectExpr(
        "'high_correlation' AS alert",
        "column_name",
        "other_column",
        "spearman AS measure",
    )
    max_corr_df = corr_df.groupBy("column_name").agg(
        F.max(F.abs("spearman")).alias("strongest")
    )
    low_corr_df = max_corr_df.where(F.col("strongest") < LOW_CORRELATION)
    spikes_df = concentration_df.where("peaks_at_max")
    return high_corr_df.union(
        low_corr_df.selectExpr("'uncorrelated'", "column_name", "''", "strongest")
    ).union(spikes_df.selectExpr("'spike_at_max'", "column_name", "''", "share_at_max"))


def cramers_v(
    df: DataFrame, columns: Sequence[str], category_col: str, bins: int = 10
) -> DataFrame:
    """Return (column_name, n, chi_square, cramers_v) for each binned column against a categorical column.

    Both statistics are null if the column is constant or there is only one category.
    """
    observed = (
        bin_values(df, columns, bins, [category_col])
        .groupBy("column_name", "bin", category_col)
        .count()
    )
    # Group sizes are bounded: at most ``bins`` rows per window partition and ``bins`` totals per column.
    category_window = Window.partitionBy("column_name", category_col)
    contingency_df = observed.withColumns(
        {
            "category_total": F.sum("count").over(category_window),
            "first_bin": F.min("bin").over(category_window),
        }
    )
    bin_totals = contingency_df.groupBy("column_name", "bin").agg(
        F.expr("sum(count) AS bin_total"),
        F.expr("sum(count / category_total * count) AS weighted"),
        F.expr("count_if(bin = first_bin) AS new_categories"),
    )
    # Over all contingency table cells, including empty ones, sum((o - e)^2 / e) = sum(o^2 / e) - n.
    stats_df = bin_totals.groupBy("column_name").agg(
        F.expr("sum(bin_total) AS n"),
        F.expr("greatest(sum(weighted / bin_total) - 1, 0) AS phi_square"),
        F.expr("least(count(*), sum(new_categories)) - 1 AS freedom"),
    )
    names_df = create_local_dataframe(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(stats_df, "column_name", "left").selectExpr(
        "column_name",
        "coalesce(n, 0) AS n",
        "if(freedom > 0, n * phi_square, null) AS chi_square",
        "if(freedom > 0, sqrt(phi_square / freedom), null) AS cramers_v",
    )
