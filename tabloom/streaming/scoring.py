"""Score streaming records with a saved regression model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tabloom.operators.chain import load_step


def score_records(
    stream_df: DataFrame,
    model_dir: str,
    passthrough_cols: Sequence[str],
    prediction_col: str,
    output_dir: str,
) -> DataStreamWriter:
    """Return a stream writer that appends each record's original ``passthrough_cols`` and prediction to a table.

    The file sink commits batches atomically, so predictions are written exactly once across restarts.
    """
    model = load_step(stream_df.sparkSession, model_dir)
    scored_df = model.transform(
        stream_df.withColumn("_kept", F.struct(*passthrough_cols))
    )
    writer = scored_df.select(
        "_kept.*", F.col("predicted").alias(prediction_col)
    ).writeStream.format("parquet")
    return writer.options(
        path=f"{output_dir}/predictions", checkpointLocation=f"{output_dir}/_progress"
    )


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions from all committed batches."""
    return spark.read.parquet(f"{output_dir}/predictions")
