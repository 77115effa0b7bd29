"""Profile a table of numeric features and one categorical column, and write the results to a report folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabloom.operators.categories import ranked_frequencies
from tabloom.operators.correlation import (
    alerts,
    find_most_correlated_columns,
    rank_correlation_matrix,
)
from tabloom.operators.distributions import box_statistics, histograms
from tabloom.operators.profiling import describe, table_overview, value_concentration
from tabloom.runtime.frames import cached, run_concurrently
from tabloom.sources.snapshots import write_snapshot, write_tables


def write_profile(
    df: DataFrame, key: str, features: Sequence[str], category: str, folder: str
) -> dict[str, DataFrame]:
    """Profile ``features``, which must have no missing values, and return the output tables by name.

    The tables are 'overview', 'statistics', 'concentration', 'histograms', 'frequencies', 'correlations',
    'alerts', 'boxes', and 'summary', which has one row per feature, including its most correlated feature.
    """
    spark = df.sparkSession
    with cached(df) as cached_df:
        builders = {
            "correlations": lambda: rank_correlation_matrix(cached_df, features, key),
            "statistics": lambda: describe(cached_df, features),
            "concentration": lambda: value_concentration(cached_df, features),
            "histograms": lambda: histograms(cached_df, features),
            "frequencies": lambda: ranked_frequencies(cached_df, [category]),
            "overview": lambda: table_overview(cached_df, key),
        }
        snapshots = run_concurrently(
            spark,
            lambda name: write_snapshot(builders[name](), f"{folder}/{name}"),
            builders,
        )
        tables = dict(zip(builders, snapshots))
        summary_df = tables["statistics"].join(
            tables["concentration"], "column_name", "left"
        )
        summary_df = summary_df.fillna(0, ["n_distinct", "n_zero", "n_at_max"])
        derived_tables = {
            "summary": summary_df.join(
                find_most_correlated_columns(tables["correlations"]),
                "column_name",
                "left",
            ),
            "alerts": alerts(tables["correlations"], tables["concentration"]),
            "boxes": box_statistics(
                cached_df, features, quartiles=tables["statistics"]
            ),
        }
        return tables | write_tables(spark, derived_tables, folder)
