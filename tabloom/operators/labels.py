"""Class IDs, one-hot indicators and balanced class weights for a label column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.arrays import one_hot_array
from tabloom.functions.columns import column
from tabloom.operators.joins import join_lookup_table, estimate_size_bytes
from tabloom.operators.ordering import add_row_number


def add_class_encoding(df: DataFrame, label_col: str) -> DataFrame:
    """Add ``class_id`` (the label's index in sort order), one-versus-rest ``indicators`` and ``weight``.

    The weight is n_rows / (n_classes * class frequency), so every class has the same total weight.
    """
    counts = (
        df.where(column(label_col).isNotNull())
        .groupBy(column(label_col))
        .agg(F.count("*").alias("frequency"))
    )
    classes = add_row_number(counts, [column(label_col)], "class_id", start=0)
    n_classes, n_rows, size_bytes = classes.agg(
        F.count("*"), F.sum("frequency"), estimate_size_bytes(classes)
    ).first()
    class_weights = classes.withColumn(
        "weight", F.lit(n_rows) / (F.col("frequency") * float(n_classes))
    )
    class_id = F.col("class_id").cast("int")
    return join_lookup_table(df, class_weights, [label_col], size_bytes).select(
        *map(column, df.columns),
        class_id,
        one_hot_array(class_id, n_classes).alias("indicators"),
        "weight",
    )
