"""Value frequencies and set comparisons for string columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.operators.cells import cells, value_counts
from tabloom.operators.ordering import add_running_totals


def ranked_frequencies(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return (column_name, value, n, share, place) for each distinct non-null value; place 1 is the most frequent."""
    ranked = add_running_totals(
        value_counts(frame, names),
        ["column_name"],
        [F.desc("n"), "value"],
        {"place": F.lit(1)},
    )
    column_totals = ranked.groupBy("column_name").agg(F.sum("n").alias("present"))
    return ranked.join(F.broadcast(column_totals), "column_name").select(
        "column_name",
        "value",
        "n",
        (F.col("n") / F.col("present")).alias("share"),
        "place",
    )


def compare_categories(
    train: DataFrame, test: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Return each column's distinct non-null values, with ``presence`` set to 'both', 'train_only' or 'test_only'.

    A single aggregation computes the intersection and both set differences.
    """
    train_values = cells(train, names).withColumn("from_train", F.lit(True))
    test_values = cells(test, names).withColumn("from_train", F.lit(False))
    presence = (
        F.when(F.bool_and("from_train"), "train_only")
        .when(F.bool_or("from_train"), "both")
        .otherwise("test_only")
    )
    values = train_values.unionByName(test_values).where("value IS NOT NULL")
    return values.groupBy("column_name", "value").agg(presence.alias("presence"))
