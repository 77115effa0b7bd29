"""Row, missing-value and duplicate counts per group, updated incrementally as records arrive."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tabloom.functions.columns import column, data_columns, null_count, numeric_columns
from tabloom.operators.cells import nan_to_null
from tabloom.sources.keyed_table import KeyedTable


class QualityMonitor:
    """Maintains a report table in ``output_dir`` with one row per combination of ``group_exprs`` values.

    There is no watermark, so late records are always counted and the state store keeps a 32-byte digest of each
    distinct record. Sessions from ``build_session`` keep that state off-heap in RocksDB.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, group_exprs: Mapping[str, Column]
    ):
        self._folder = output_dir
        self._groups = dict(group_exprs)
        self._report = KeyedTable(spark, f"{output_dir}/report", list(group_exprs))

    def watch(self, stream_df: DataFrame, key_col: str) -> DataStreamWriter:
        """Return a stream writer that upserts the totals of the groups updated by each micro-batch.

        It writes totals rather than increments, so replaying a batch is idempotent.
        """
        data_cols = data_columns(stream_df, key_col)
        group_cols = [
            expression.alias(name) for name, expression in self._groups.items()
        ]
        normalized_df = nan_to_null(stream_df)
        null_counts_df = normalized_df.select(
            *group_cols, null_count(data_cols).alias("missing")
        )
        # Deduplicating by digest distributes state evenly, even when group sizes are skewed.
        digests_df = normalized_df.select(
            *group_cols, _hash_record(normalized_df, data_cols).alias("digest")
        )
        deduplicated_df = _deduplicate_map_side(digests_df).dropDuplicates(["digest"])
        events_df = null_counts_df.unionByName(
            deduplicated_df, allowMissingColumns=True
        )
        totals_df = events_df.groupBy(*self._groups).agg(
            F.count("missing").alias("n_rows"),
            F.sum("missing").alias("missing_cells"),
            F.count_if(F.col("missing") > 0).alias("incomplete_rows"),
            (F.count("missing") - F.count("digest")).alias("surplus_rows"),
        )
        writer = totals_df.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self._folder}/_progress"
        )
        return writer.foreachBatch(
            lambda batch_df, batch_id: self._report.upsert(batch_df, revision=batch_id)
        )

    def report(self) -> DataFrame:
        """Return the current totals for each group."""
        return self._report.read()


def _deduplicate_map_side(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch to avoid hot-key skew, since streaming deduplication has no map-side combine."""

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def _hash_record(df: DataFrame, col_names: list[str]) -> Column:
    """Return the SHA-256 digest of a record's values. Adding 0 normalizes -0.0 to 0.0."""
    numeric_cols = set(numeric_columns(df))
    string_values = [
        (column(name) + 0 if name in numeric_cols else column(name)).cast("string")
        for name in col_names
    ]
    return F.unhex(F.sha2(F.to_json(F.array(*string_values)), 256))
