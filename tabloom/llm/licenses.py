"""Exact and fuzzy licence notice detection using diagonal voting.

Word n-grams from each document are hashed and joined to the template n-grams. Each match votes for a diagonal: its
position in the document minus its position in the template. An exact copy puts all its votes on one diagonal, while
each inserted or deleted word shifts later votes to an adjacent one. Nearby diagonals are merged, and spans with
enough votes are verified against the template by word-level edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tabloom.llm.license_templates import DEFAULT_TEMPLATES, Template
from tabloom.llm.shuffle.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    KeyedDocuments,
    map_texts,
    restore_doc_id,
)
from tabloom.llm.text.arrays import lengths_to_offsets
from tabloom.llm.text.words import ALPHANUMERIC, Words
from tabloom.operators.joins import broadcast_if_small
from tabloom.runtime.frames import create_local_dataframe
from tabloom.runtime.workspace import materialize

GRAM_WORDS = 3
NOTICE_TYPE = """array<struct<template: int, label: string, start_word: bigint, stop_word: bigint, score: double,
    excerpt: string>>"""


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = DEFAULT_TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the detected ``notices``, ordered by position, for each input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Each notice contains the
    ``template`` index and ``label``, a half-open word span, the verbatim ``excerpt``, and a ``score`` equal to
    1 - edit distance / template word count. Every occurrence of a template with ``min_score`` 1 is reported, including
    overlapping ones. Null and empty texts have no notices; null and duplicate ids are preserved.
    """
    spark = documents.sparkSession
    keyed = KeyedDocuments(documents)
    patterns = [_Pattern(template) for template in templates]
    spans = _find_candidate_spans(
        _match_ngrams(
            keyed.distinct,
            _build_template_ngrams(spark, patterns),
            {p.width for p in patterns},
        )
    )
    spans_by_doc = spans.groupBy(*KEY_COLUMNS).agg(
        F.collect_list(F.struct("template", "start", "stop")).alias("spans")
    )
    rows = keyed.rows.join(
        broadcast_if_small(materialize(spans_by_doc, "license-spans")),
        KEY_COLUMNS,
        "left",
    )
    patterns_bc = spark.sparkContext.broadcast(patterns)
    notice_type = to_arrow_type(DataType.fromDDL(NOTICE_TYPE))

    def verify_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            words = _words(texts)
            notices = [
                (
                    _extract_notices(
                        words, doc_idx, texts[doc_idx], spans, patterns_bc.value
                    )
                    if spans
                    else []
                )
                for doc_idx, spans in enumerate(batch["spans"].to_pylist())
            ]
            columns = {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "notices": pa.array(notices, notice_type),
            }
            yield pa.record_batch(columns)

    rows = rows.select(restore_doc_id().alias("doc_id"), "text", "spans")
    return map_texts(
        rows, verify_spans, f"doc_id bigint, n_words bigint, notices {NOTICE_TYPE}"
    )


def find_best_alignment(
    pattern: Sequence[bytes], text: Sequence[bytes]
) -> tuple[int, int, int]:
    """Return (edits, start, stop) for the span of ``text`` with the lowest word-level edit distance to ``pattern``."""
    word_ids = {word: word_id for word_id, word in enumerate(pattern)}
    encoded_text = np.array([word_ids.get(word, -1) for word in text], np.int64)
    # Each cell encodes edits * edit_cost + start, so taking the minimum also propagates the alignment's start.
    edit_cost = len(text) + 1
    row = np.arange(edit_cost)
    insertion_costs = np.arange(edit_cost) * edit_cost
    for word in pattern:
        prev_row, row = row, row + edit_cost
        np.minimum(
            row[1:],
            prev_row[:-1] + edit_cost * (encoded_text != word_ids[word]),
            out=row[1:],
        )
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    stop = int(np.argmin(row // edit_cost))
    return *divmod(int(row[stop]), edit_cost), stop


class _Pattern:
    """A tokenised template, with an n-gram width and vote threshold chosen to avoid false negatives."""

    def __init__(self, template: Template):
        words = _words([template.text.encode()])
        if not len(words) or not 0 < template.min_score <= 1:
            raise ValueError(
                f"Template {template.label} needs words and a min_score in (0, 1]"
            )
        self.label = template.label
        self.words = _slice_words(words, 0, len(words))
        self.max_edits = min(
            math.floor(round(len(words) * (1 - template.min_score), 9)), len(words) - 1
        )
        # Each edit invalidates at most ``width`` n-grams, and at least one n-gram must remain intact.
        self.width = min(GRAM_WORDS, len(words) // (self.max_edits + 1))
        self.hashes = words.windows(self.width)[1].view(np.int64).tolist()
        self.min_votes = len(self.hashes) - self.width * self.max_edits


def _build_template_ngrams(
    spark: SparkSession, patterns: Sequence[_Pattern]
) -> DataFrame:
    rows = [
        (
            ngram_hash,
            template_idx,
            position,
            len(pattern.words),
            pattern.max_edits,
            pattern.min_votes,
        )
        for template_idx, pattern in enumerate(patterns)
        for position, ngram_hash in enumerate(pattern.hashes)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "hash bigint, template int, place int, length int, max_edits int, min_votes int",
    )


def _match_ngrams(
    documents: DataFrame, template_ngrams: DataFrame, widths: set[int]
) -> DataFrame:
    """Join document n-grams to template n-grams on their hash. ``pos`` is the position in the document."""

    def hash_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _words(batch["text"].to_pylist())
            for width in widths:
                offsets = lengths_to_offsets(
                    np.maximum(words.counts - width + 1, 0)
                ).astype(np.int32)
                hashes = pa.ListArray.from_arrays(
                    offsets, words.windows(width)[1].view(np.int64)
                )
                yield batch.select(KEY_COLUMNS).append_column("hashes", hashes)

    hashed = map_texts(documents, hash_ngrams, f"{KEY_SCHEMA}, hashes array<bigint>")
    return hashed.select(
        *KEY_COLUMNS, F.posexplode("hashes").alias("pos", "hash")
    ).join(broadcast_if_small(template_ngrams), "hash")


def _find_candidate_spans(matches: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands and return the word span (``start``, ``stop``) of each with enough votes."""
    group_columns = [*KEY_COLUMNS, "template", "length", "max_edits", "min_votes"]
    diagonals = matches.groupBy(
        *group_columns, (F.col("pos") - F.col("place")).alias("diagonal")
    ).count()
    window_spec = Window.partitionBy(*KEY_COLUMNS, "template").orderBy("diagonal")
    is_band_start = F.col("diagonal") - F.lag("diagonal").over(window_spec) > F.col(
        "max_edits"
    )
    banded = diagonals.withColumn("opens", is_band_start).withColumn(
        "band", F.count_if("opens").over(window_spec)
    )
    bands = banded.groupBy(*group_columns, "band").agg(
        F.sum("count").alias("votes"),
        (F.min("diagonal") - F.col("max_edits")).alias("start"),
        (F.max("diagonal") + F.col("length") + F.col("max_edits")).alias("stop"),
    )
    return bands.where("votes >= min_votes")


def _extract_notices(
    words: Words,
    doc_idx: int,
    text: bytes,
    spans: list[dict],
    patterns: Sequence[_Pattern],
) -> list[dict]:
    """Verify one document's candidate spans and return the matching notices. A span may contain several notices."""
    word_offset = int(words.first[doc_idx])
    byte_offset = words.text_starts[doc_idx]
    notices = {}
    stack = [
        (
            span["template"],
            max(span["start"], 0),
            min(span["stop"], words.counts[doc_idx]),
        )
        for span in spans
    ]
    while stack:
        template_idx, low, high = stack.pop()
        pattern = patterns[template_idx]
        if high - low < len(pattern.words) - pattern.max_edits:
            continue
        edits, start, stop = find_best_alignment(
            pattern.words, _slice_words(words, word_offset + low, word_offset + high)
        )
        if edits <= pattern.max_edits:
            start, stop = low + start, low + stop
            excerpt = text[
                words.starts[word_offset + start]
                - byte_offset : words.ends[word_offset + stop - 1]
                - byte_offset
            ]
            notices[start, template_idx] = {
                "template": template_idx,
                "label": pattern.label,
                "start_word": start,
                "stop_word": stop,
                "score": 1 - edits / len(pattern.words),
                "excerpt": excerpt.decode(errors="replace"),
            }
            stack += [(template_idx, low, start), (template_idx, stop, high)]
    return [notices[key] for key in sorted(notices)]


def _words(texts: Sequence[bytes]) -> Words:
    return Words(texts, ALPHANUMERIC, fold_case=True)


def _slice_words(words: Words, start: int, stop: int) -> list[bytes]:
    return [
        words.data[a:b]
        for a, b in zip(
            words.starts[start:stop].tolist(), words.ends[start:stop].tolist()
        )
    ]
