"""Deduplicate boilerplate lines, such as menus and notices, across documents using only DataFrame operations.

Documents are processed in batches in descending id order. Each batch inserts its new line hashes into the sorted
runs, so the index records which document retains each line. Occurrences in other documents are duplicates, and are
dropped if the line appears in enough documents. Intermediate steps shuffle only hashes and line numbers.
"""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.columns import quoted
from tabloom.llm.lines.runs import HASH_COLUMNS, RUNS_PER_LEVEL, SortedRuns
from tabloom.llm.shuffle.documents import KEY_COLUMNS, KeyedDocuments
from tabloom.runtime.workspace import materialize, workspace

WHITESPACE = " \t\n\v\f\r"
# Salt values per line hash, to spread frequent lines across tasks and avoid skew.
NUM_SALTS = 1024


@dataclass(frozen=True)
class LineDedup:
    """Remove lines shared by at least ``min_documents`` documents from all but the one with the largest ``doc_id``.

    Texts are split on line feeds; a null or empty text counts as one empty line. Lines are compared by a 128-bit hash
    after trimming ASCII whitespace and lower-casing A-Z. Lines shorter than ``min_chars`` code points after trimming
    are never dropped. The document that retains a line keeps every occurrence; the others drop every occurrence.

    Rows with the same id count as one document, but each produces its own output row. Null ids sort highest. A task
    holds a few copies of one text in memory at a time, and texts may be as long as Spark allows. ``n_batches`` and
    ``runs_per_level`` affect only performance, not results.
    """

    min_chars: int = 20
    min_documents: int = 3
    n_batches: int = 6
    runs_per_level: int = RUNS_PER_LEVEL

    def __post_init__(self) -> None:
        if self.min_documents < 2 or self.n_batches < 1:
            raise ValueError(
                "min_documents must be at least 2 and n_batches at least 1"
            )

    def cut(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, original ``n_lines``, 0-based ``dropped`` line numbers and cleaned ``text``."""
        joined, dropped = self._with_dropped(documents)
        text = F.coalesce(documents["text"].cast("string"), F.lit(""))
        n_lines = (
            F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1
        )
        return joined.select(
            documents["doc_id"].cast("bigint"),
            n_lines.cast("bigint").alias("n_lines"),
            F.coalesce(dropped, F.array().cast("array<int>")).alias("dropped"),
            _drop_lines(text, dropped).alias("text"),
        )

    def remove(self, documents: DataFrame) -> DataFrame:
        """Remove duplicate lines from ``text``, preserving all rows and other columns."""
        joined, dropped = self._with_dropped(documents)
        text = _drop_lines(documents["text"], dropped).alias("text")
        return joined.select(
            *[
                text if name == "text" else documents[quoted(name)]
                for name in documents.columns
            ]
        )

    def _with_dropped(self, documents: DataFrame) -> tuple[DataFrame, Column]:
        """Join each row to the line numbers to drop (null if none), and return the result and that column."""
        spark = documents.sparkSession
        keyed = KeyedDocuments(documents)
        with (
            workspace(spark, "line-dedup") as tables,
            closing(
                SortedRuns(
                    spark, tables.fresh_path(), runs_per_level=self.runs_per_level
                )
            ) as index,
        ):
            line_hashes = self._sightings(keyed.distinct).withColumn(
                "batch", self._batch(documents)
            )
            line_hashes = tables.save(line_hashes, partition_by=["batch"])
            for batch in range(self.n_batches):
                index.add(
                    line_hashes.where(F.col("batch") == batch)
                    .groupBy(*HASH_COLUMNS)
                    .agg(F.max("doc").alias("doc"))
                )
            duplicates = line_hashes.drop("batch").join(
                index.entries().hint("merge"), [*HASH_COLUMNS, "doc"], "left_anti"
            )
            dropped_lines = materialize(
                self._dropped_lines(tables.save(duplicates)), "dropped-lines"
            )
        return keyed.joined_to(dropped_lines), dropped_lines["dropped"]

    def _sightings(self, keyed: DataFrame) -> DataFrame:
        """Return the document key, line number and hash of each line at least ``min_chars`` long after trimming."""
        lines = keyed.select(
            *KEY_COLUMNS,
            F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias(
                "line_no", "line"
            ),
        )
        trimmed = lines.withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
        line, key = F.col("line"), F.col("key")
        # F.lower is faster but also changes non-ASCII letters, so use it only for ASCII lines.
        is_ascii = F.length(line) == F.octet_length(line)
        lowercased = F.when(is_ascii, F.lower(line)).otherwise(
            F.translate(line, ascii_uppercase, ascii_lowercase)
        )
        keys = trimmed.where(F.length(line) >= self.min_chars).withColumn(
            "key", lowercased
        )
        return keys.select(
            *KEY_COLUMNS,
            "line_no",
            F.xxhash64(key).alias("high"),
            F.xxhash64(F.lit(1), key).alias("low"),
        )

    def _batch(self, documents: DataFrame) -> Column:
        """Assign batch numbers by approximate id quantile, with the largest ids in batch 0."""
        quantiles = [i / self.n_batches for i in range(self.n_batches)]
        bounds = documents.select(F.col("doc_id").cast("double")).approxQuantile(
            "doc_id", quantiles, 0.01
        )[1:]
        return F.size(
            F.filter(
                F.lit(bounds).cast("array<double>"), lambda bound: F.col("doc") <= bound
            )
        )

    def _dropped_lines(self, duplicates: DataFrame) -> DataFrame:
        """Collect the line numbers to drop per document. The retaining document counts towards ``min_documents``."""
        salted = duplicates.withColumn(
            "salt", F.pmod(F.xxhash64("doc"), F.lit(NUM_SALTS))
        )
        doc_counts = salted.groupBy(*HASH_COLUMNS, "salt").agg(
            F.count_distinct("doc").alias("documents")
        )
        doc_counts = doc_counts.withColumn(
            "documents", F.sum("documents").over(Window.partitionBy(*HASH_COLUMNS)) + 1
        )
        frequent_lines = doc_counts.where(
            F.col("documents") >= self.min_documents
        ).hint("merge")
        dropped = salted.join(frequent_lines, [*HASH_COLUMNS, "salt"], "left_semi")
        return dropped.groupBy(*KEY_COLUMNS).agg(
            F.sort_array(F.collect_list("line_no")).alias("dropped")
        )


def _drop_lines(text: Column, dropped: Column) -> Column:
    """Remove the lines at the ``dropped`` indices from ``text`` in linear time."""

    def join_retained(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped
        )
        return F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")

    # Pass the split text as a lambda argument so it is evaluated once rather than once per line.
    return F.when(dropped.isNull(), text).otherwise(
        F.transform(F.array(F.split(text, "\n")), join_retained)[0]
    )
