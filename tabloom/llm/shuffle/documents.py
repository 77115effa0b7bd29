"""Helpers for processing documents in Python tasks and keying rows with null or duplicate ids."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import require_columns
from tabloom.llm.shuffle.memory import configure_arrow_batch_size, with_memory_release
from tabloom.llm.text.arrays import mix
from tabloom.llm.text.words import text_slices
from tabloom.operators.joins import broadcast_if_small
from tabloom.runtime.frames import spread
from tabloom.runtime.tasks import ship_package

# Null ids are replaced with the maximum bigint so that they sort last.
NULL_ID_SENTINEL = (1 << 63) - 1
KEY_COLUMNS = ["doc", "variant"]
KEY_SCHEMA = "doc bigint, variant bigint"
KEY_FIELDS = [("doc", "<i8"), ("variant", "<i8")]


def text_bytes(name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary").alias(name)


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and binary ``text``, distributed across all cores."""
    require_columns(documents, ["doc_id", "text"])
    return spread(
        documents.select(F.col("doc_id").cast("bigint"), text_bytes()), "doc_id"
    )


def map_texts(
    df: DataFrame,
    mapper: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``mapper`` with ``mapInArrow``, slicing batches to limit the amount of ``text`` in each."""
    ship_package(df.sparkSession)
    configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: with_memory_release(mapper(text_slices(batches))), schema
    )


def restore_doc_id(name: str = "doc") -> Column:
    """Convert a key column back to a document id, mapping the sentinel to null."""
    return F.nullif(F.col(name), F.lit(NULL_ID_SENTINEL))


def key_hashes(records: np.ndarray) -> np.ndarray:
    """Return a uniformly distributed hash of each packed record's key."""
    return mix(mix(records["doc"]) + records["variant"].astype(np.uint64))


class KeyedDocuments:
    """Documents keyed by ``(doc, variant)``. Rows share a key only if their ``content`` columns are equal.

    The key depends only on the row, so it is stable across scans and task retries. ``variant`` is a content
    hash if any id is duplicated. Otherwise it is 0, which adds no shuffle cost.
    """

    def __init__(self, documents: DataFrame, content: Sequence[str] = ("text",)):
        require_columns(documents, ["doc_id", *content])
        self._documents = documents
        self._doc = F.coalesce(
            documents["doc_id"].cast("bigint"), F.lit(NULL_ID_SENTINEL)
        )
        self.ids_repeat = (
            not documents.groupBy(self._doc.alias("doc"))
            .count()
            .where("count > 1")
            .isEmpty()
        )
        content_hash = F.xxhash64(
            *[F.coalesce(documents[name].cast("string"), F.lit("")) for name in content]
        )
        self._variant = content_hash if self.ids_repeat else F.lit(0).cast("bigint")
        keyed_df = documents.select(
            self._doc.alias("doc"),
            self._variant.alias("variant"),
            *map(text_bytes, content),
        )
        #: The key and binary content: ``rows`` has one row per input row, and ``distinct`` has one per key.
        self.rows = spread(keyed_df, "doc")
        self.distinct = keyed_df.distinct() if self.ids_repeat else self.rows
        self._keys = keyed_df.select(*KEY_COLUMNS)

    def per_row(self, results: DataFrame) -> DataFrame:
        """Expand per-key results to every input row with that key, replacing the key with ``doc_id``."""
        rows = self._keys.join(results, KEY_COLUMNS) if self.ids_repeat else results
        return rows.select(
            restore_doc_id().alias("doc_id"),
            *[name for name in results.columns if name not in KEY_COLUMNS],
        )

    def without(self, keys: DataFrame) -> DataFrame:
        """Anti-join the input rows against the materialised table ``keys``, preserving all input columns."""
        excluded_keys = broadcast_if_small(keys.select(*KEY_COLUMNS))
        return self._documents.join(
            excluded_keys, self._matches(excluded_keys), "left_anti"
        )

    def joined_to(self, results: DataFrame) -> DataFrame:
        """Left-join the input rows to a materialised table with at most one row per key.

        Column names may be ambiguous after the join, so reference columns through their source DataFrames.
        """
        return self._documents.join(
            broadcast_if_small(results), self._matches(results), "left"
        )

    def _matches(self, other: DataFrame) -> Column:
        return (self._doc == other["doc"]) & (self._variant == other["variant"])
