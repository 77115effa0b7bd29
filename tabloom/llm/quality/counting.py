"""Count word bigrams per language across all documents, along with the statistics Kneser-Ney smoothing requires.

Bigrams are pre-aggregated map-side and bucketed by bigram hash, so frequent words do not cause skew. Each bucket
then emits partial sums per word. Words are represented as 32-bit hashes, with 0 marking a document's start and end.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.llm.shuffle import blocks
from tabloom.llm.shuffle.blocks import Bucket, Exchange, RecordLayout, BucketedRecords
from tabloom.llm.text.arrays import groups, mix, run_offsets
from tabloom.llm.text.words import Words
from tabloom.runtime.workspace import Workspace

WORD_BITS = np.uint64(32)
WORD_MASK = np.uint64(0xFFFFFFFF)
BUCKET_TEXT_BYTES = 8 << 20
# A task aggregates and flushes its buffer once it holds this many bigrams.
MAX_BUFFERED_BIGRAMS = 2_000_000
# Discounts are estimated from the counts of counts: how many n-grams occur once, twice, and so on up to this value.
SPECTRUM_COUNTS = 4

BIGRAMS = RecordLayout(
    "bigrams", [("language", "<u4"), ("key", "<u8"), ("count", "<i8")]
)
# Frequency spectrum: ``count`` distinct bigrams in the language occur exactly ``key`` times.
SPECTRUM = RecordLayout("spectrum", BIGRAMS.fields)
# Per word: total occurrences; occurrences as the context of an unpruned bigram; the number of unpruned bigrams with
# this context seen once, twice, and three or more times; and the continuation count (distinct preceding words).
WORD_SUMS = ("total", "kept_total", "kept_1", "kept_2", "kept_3", "continuations")
WORDS = RecordLayout(
    "words",
    [("language", "<u4"), ("key", "<u4"), *zip(WORD_SUMS, ["<i8"] * 2 + ["<u4"] * 4)],
)


@dataclass(frozen=True)
class Bigrams:
    """Bigrams of a document batch, each packed into one integer: context in the high half, target in the low half."""

    keys: np.ndarray
    owners: np.ndarray
    # One language id per document: the CRC32 of the language name.
    languages: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Bigrams:
        words = Words(batch["text"].to_pylist())
        ids = np.maximum(words.hashes >> WORD_BITS, np.uint64(1))
        has_words = words.counts > 0
        contexts, targets = (
            np.insert(ids, offsets[has_words], 0)
            for offsets in (words.first[:-1], words.first[1:])
        )
        doc_indices = np.repeat(np.arange(len(batch)), words.counts + has_words)
        languages = np.array(
            [zlib.crc32(name) for name in batch["lang"].to_pylist()], np.uint32
        )
        return cls(contexts << WORD_BITS | targets, doc_indices, languages)


@dataclass(frozen=True)
class NgramCounts:
    """DataFrames with the fields of ``BIGRAMS`` (after pruning), ``SPECTRUM`` (partial sums) and ``WORDS``."""

    bigrams: DataFrame
    spectrum: DataFrame
    words: DataFrame


def count_bigrams(
    texts: DataFrame, min_count: int, passes: int, tables: Workspace
) -> NgramCounts:
    """Count bigrams from the binary columns ``text`` and ``lang``. Each of the ``passes`` shuffles a subset of them."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    exchange = Exchange.sized(texts.sparkSession, n_bytes / passes, BUCKET_TEXT_BYTES)

    def run_pass(pass_index: int) -> DataFrame:
        partial_counts = exchange.send(
            texts.select("text", "lang"),
            partial(_preaggregate_bigrams, exchange, pass_index, passes),
        )
        return exchange.relay(
            partial_counts, partial(_summarise_bigrams, exchange, min_count)
        )

    summaries = reduce(
        DataFrame.union,
        [tables.save(run_pass(pass_index)) for pass_index in range(passes)],
    )
    words = exchange.gather(
        summaries.where(F.col("kind") == WORDS.name),
        _aggregate_word_counts,
        WORDS.schema,
    )
    return NgramCounts(
        blocks.unpack_blocks(summaries, BIGRAMS),
        blocks.unpack_blocks(summaries, SPECTRUM),
        tables.save(words),
    )


def _preaggregate_bigrams(
    exchange: Exchange, part: int, passes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[BucketedRecords]:
    buffers, n_buffered = defaultdict(list), 0

    def flush() -> Iterator[BucketedRecords]:
        for language in list(buffers):
            keys, counts = np.unique(
                np.concatenate(buffers.pop(language)), return_counts=True
            )
            records = BIGRAMS.records(language=language, key=keys, count=counts)
            yield exchange.parcel(BIGRAMS, mix(keys), records)

    for bigrams in map(Bigrams.of, batches):
        part_indices = np.flatnonzero(
            mix(bigrams.keys).astype(np.uint32) % passes == part
        )
        for language, indices in groups(
            bigrams.languages[bigrams.owners[part_indices]]
        ):
            buffers[language].append(bigrams.keys[part_indices[indices]])
        n_buffered += len(part_indices)
        if n_buffered >= MAX_BUFFERED_BIGRAMS:
            yield from flush()
            n_buffered = 0
    yield from flush()


def _summarise_bigrams(
    exchange: Exchange, min_count: int, buckets: Iterator[Bucket]
) -> Iterator[BucketedRecords]:
    for bigrams in (
        summed
        for bucket in buckets
        for summed in _sum_by_language(bucket.records(BIGRAMS))
    ):
        language, keys, counts = (
            bigrams["language"][0],
            bigrams["key"],
            bigrams["count"],
        )
        meets_min_count, context_starts = (
            counts >= min_count,
            run_offsets(keys >> WORD_BITS)[:-1],
        )
        terms = (
            counts,
            counts * meets_min_count,
            *(meets_min_count & (np.minimum(counts, 3) == n) for n in (1, 2, 3)),
        )
        sums = {
            name: np.add.reduceat(term, context_starts, dtype=np.int64)
            for name, term in zip(WORD_SUMS, terms)
        }
        context_stats = WORDS.records(
            language=language, key=keys[context_starts] >> WORD_BITS, **sums
        )
        targets, continuations = np.unique(keys & WORD_MASK, return_counts=True)
        target_stats = WORDS.records(
            language=language, key=targets, continuations=continuations
        )
        (words,) = _sum_by_language(np.concatenate([context_stats, target_stats]))
        yield exchange.parcel(WORDS, words["key"].astype(np.uint64) << WORD_BITS, words)

        frequencies, counts_of_counts = np.unique(
            counts[counts <= SPECTRUM_COUNTS], return_counts=True
        )
        spectrum = SPECTRUM.records(
            language=language, key=frequencies, count=counts_of_counts
        )
        retained = bigrams.compress(meets_min_count)
        # These two outputs are only persisted, never shuffled.
        yield BucketedRecords(
            SPECTRUM.name, np.zeros(len(spectrum), np.int32), spectrum
        )
        yield BucketedRecords(BIGRAMS.name, np.zeros(len(retained), np.int32), retained)


def _aggregate_word_counts(buckets: Iterator[Bucket]) -> Iterator[pa.RecordBatch]:
    return (
        blocks.to_record_batch(words)
        for bucket in buckets
        for words in _sum_by_language(bucket.records(WORDS))
    )


def _sum_by_language(records: np.ndarray) -> Iterator[np.ndarray]:
    """Yield an array per language with one record per key, sorted by key, with the other fields summed."""
    for _, indices in groups(records["language"]):
        yield blocks.sum_by_key(
            records.take(indices[np.argsort(records["key"][indices])]),
            ["language", "key"],
        )
