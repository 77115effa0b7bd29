"""Deduplicate substrings across documents using super-k-mer partitioning, keeping those in the earliest document.

A window is a sequence of consecutive words, and its minimiser is the smallest hash among its short word n-grams.
Identical windows have the same minimiser, and adjacent windows usually do too. Each run of windows with the same
minimiser is therefore shuffled to that minimiser's bucket as a single string, as in k-mer counting (Deorowicz et al.,
2015). This takes a quarter of the shuffle volume of individual windows. Each bucket sorts its windows by hash and
verifies matches byte by byte.

Hot minimisers are salted across several buckets. Each bucket marks occurrences outside a window's locally earliest
document as duplicates, and the few remaining candidates are resolved with a regular aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import quoted
from tabloom.llm.shuffle.blocks import Bucket, Exchange, RecordLayout, BucketedRecords
from tabloom.llm.shuffle.documents import (
    KEY_COLUMNS,
    KEY_FIELDS,
    KEY_SCHEMA,
    NULL_ID_SENTINEL,
    KeyedDocuments,
    map_texts,
    restore_doc_id,
)
from tabloom.llm.shuffle.heavy_keys import HotKeys, find_hot_keys
from tabloom.llm.text.arrays import (
    is_duplicated,
    mix,
    lengths_to_offsets,
    rolling_hashes,
    run_offsets,
)
from tabloom.llm.text.words import Words
from tabloom.operators.joins import broadcast_if_small
from tabloom.runtime.workspace import materialize, workspace

WINDOW_WORDS = 13
MINIMISER_WORDS = 3
BUCKET_WINDOWS = 400_000
# Number of runs per additional salt bucket for a minimiser.
HOT_KEY_RUNS = 1024

# ``start`` is the run's word offset in its document; ``spread`` is true if its minimiser is salted across buckets.
RUNS = RecordLayout("runs", [*KEY_FIELDS, ("start", "<u4"), ("spread", "?")])
# Words in ``[start, stop)`` are duplicates. Rows with a non-null ``window`` are candidates yet to be resolved.
FINDING_SCHEMA = f"{KEY_SCHEMA}, start bigint, stop bigint, window binary"


def deduplicate_substrings(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    heavy_runs: int = HOT_KEY_RUNS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word spans and the deduplicated ``text`` per row.

    Words are separated by ASCII whitespace. A word is removed if it lies in a window that also occurs in a document
    with a smaller id; windows are matched against the original input, not the deduplicated text. Each span is removed
    with its trailing whitespace, and all other whitespace is preserved. Null text becomes an empty string. Matches
    within a row, or between rows with the same id, do not count as duplicates.
    """
    keyed_docs = KeyedDocuments(documents)
    spans = broadcast_if_small(
        _find_repeated_spans(keyed_docs, window_words, heavy_runs)
    )
    rows = keyed_docs.rows.join(spans, KEY_COLUMNS, "left").select(
        restore_doc_id().alias("record"), "text", "starts", "stops"
    )
    return _remove_spans(rows).withColumnRenamed("record", "doc_id")


def remove_repeats(documents: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Deduplicate ``text`` as in :func:`deduplicate_substrings`, preserving all input columns.

    Rows whose words are all removed are dropped. Rows without duplicates, including null texts, are unchanged.
    """
    keyed_docs = KeyedDocuments(documents)
    spans = _find_repeated_spans(keyed_docs, window_words, HOT_KEY_RUNS)
    text = documents["text"]
    columns = documents.columns
    # Truncate the text in the passthrough struct so that it only records whether the value was null.
    record = F.struct(
        *[
            (F.left(text, F.lit(0)) if c == "text" else documents[quoted(c)]).alias(c)
            for c in columns
        ]
    )
    content = F.coalesce(text, F.lit("")).cast("binary").alias("text")
    rows = keyed_docs.joined_to(spans).select(
        record.alias("record"), content, spans["starts"], spans["stops"]
    )
    deduped_df = _remove_spans(rows).where("n_removed < n_words OR n_words = 0")
    return deduped_df.select(
        F.col("record").withField("text", F.concat("record.text", "text")).alias("row")
    ).select("row.*")


def super_kmers(
    words: Words, window_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start word, exclusive stop word and minimiser of each maximal run of windows sharing a minimiser."""
    ngram_words = min(MINIMISER_WORDS, window_words)
    min_hashes = rolling_hashes(words.hashes, ngram_words)
    covered_words = ngram_words
    while covered_words < window_words:
        step = min(covered_words - ngram_words + 1, window_words - covered_words)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_words = covered_words + step
    starts = words.window_starts(window_words)
    minimisers = min_hashes[starts]
    offsets = run_offsets(minimisers, words.owners[starts])
    return (
        starts[offsets[:-1]],
        starts[offsets[1:] - 1] + window_words,
        mix(minimisers[offsets[:-1]]),
    )


def _find_repeated_spans(
    keyed_docs: KeyedDocuments, window_words: int, heavy_runs: int
) -> DataFrame:
    """Return a materialised table with the ``starts`` and ``stops`` of each affected key's merged duplicate spans."""
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    spark = keyed_docs.rows.sparkSession
    hot_keys = find_hot_keys(
        keyed_docs.distinct,
        lambda texts: super_kmers(Words(texts), window_words)[2],
        heavy_runs,
    )
    windows_per_run = max(window_words - MINIMISER_WORDS, 0) / 2 + 1
    exchange = Exchange.sized(spark, hot_keys.total * windows_per_run, BUCKET_WINDOWS)
    hot_keys_broadcast = spark.sparkContext.broadcast(hot_keys)

    def bucket_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[BucketedRecords]:
        return (
            _bucket_minimiser_runs(
                batch, window_words, hot_keys_broadcast.value, heavy_runs, exchange
            )
            for batch in batches
        )

    def find_duplicates(buckets: Iterator[Bucket]) -> Iterator[pa.RecordBatch]:
        for bucket in buckets:
            yield from _find_duplicate_windows(
                *bucket.records_and_lines(RUNS), window_words
            )

    with workspace(spark, "substring-dedup") as tables:
        spans = tables.save(
            exchange.gather(
                exchange.send(keyed_docs.distinct, bucket_runs),
                find_duplicates,
                FINDING_SCHEMA,
            )
        )
        candidates = spans.where("window IS NOT NULL")
        earliest_docs = candidates.groupBy("window").agg(F.min("doc").alias("earliest"))
        cross_bucket_duplicates = (
            candidates.join(earliest_docs, "window")
            .where("doc > earliest")
            .drop("earliest")
        )
        duplicates = spans.where("window IS NULL").unionByName(cross_bucket_duplicates)
        return materialize(_merge_spans(duplicates), "repeats")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans for each key.

    Sorting starts and stops independently preserves the union, with a gap wherever a start exceeds the previous stop.
    """
    bounds = spans.groupBy(*KEY_COLUMNS).agg(
        *[F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "stop")]
    )
    return bounds.selectExpr(
        *KEY_COLUMNS,
        "filter(start, (word, i) -> coalesce(word > get(stop, i - 1), true)) AS starts",
        "filter(stop, (word, i) -> coalesce(word < get(start, i + 1), true)) AS stops",
    )


def _bucket_minimiser_runs(
    batch: pa.RecordBatch,
    window_words: int,
    hot_keys: HotKeys,
    heavy_runs: int,
    exchange: Exchange,
) -> BucketedRecords:
    words = Words(batch["text"].to_pylist())
    starts, stops, minimisers = super_kmers(words, window_words)
    row_indices = words.owners[starts]
    n_salts = hot_keys.counts_of(minimisers) // heavy_runs + 1
    keys = {name: batch[name].to_numpy()[row_indices] for name in KEY_COLUMNS}
    salts = mix(keys["doc"] ^ keys["variant"]) % n_salts.astype(np.uint64)
    records = RUNS.records(
        **keys, start=starts - words.first[row_indices], spread=n_salts > 1
    )
    return exchange.parcel(
        RUNS, mix(minimisers + salts), records, words.passages(starts, stops)
    )


def _find_duplicate_windows(
    runs: np.ndarray, lines: list[bytes], window_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield one bucket's confirmed duplicate spans, then the candidates that must be resolved across buckets."""
    words = Words(lines)
    starts, hashes = words.windows(window_words)
    starts = starts[is_duplicated(hashes) | runs["spread"][words.owners[starts]]]
    data = words.data
    bounds = zip(
        words.starts[starts].tolist(), words.ends[starts + window_words - 1].tolist()
    )
    windows = pa.array(
        (data[start:stop] for start, stop in bounds), pa.binary(), size=len(starts)
    ).dictionary_encode()
    window_ids = windows.indices.to_numpy()
    run_indices = words.owners[starts]
    earliest_docs = np.full(len(windows.dictionary), NULL_ID_SENTINEL)
    np.minimum.at(earliest_docs, window_ids, runs["doc"][run_indices])
    in_later_doc = runs["doc"][run_indices] > earliest_docs[window_ids]

    def build_spans(
        first_starts: np.ndarray, last_starts: np.ndarray, window: pa.Array
    ) -> pa.RecordBatch:
        span_runs = words.owners[first_starts]
        shift = runs["start"][span_runs] - words.first[span_runs]
        columns = {
            "start": first_starts + shift,
            "stop": last_starts + shift + window_words,
            "window": window,
        }
        return pa.record_batch(
            {name: runs[name][span_runs] for name in KEY_COLUMNS} | columns
        )

    dup_starts = starts[in_later_doc]
    offsets = run_offsets(
        dup_starts - np.arange(len(dup_starts)), run_indices[in_later_doc]
    )
    yield build_spans(
        dup_starts[offsets[:-1]],
        dup_starts[offsets[1:] - 1],
        pa.nulls(len(offsets) - 1, pa.binary()),
    )
    is_candidate = ~in_later_doc & runs["spread"][run_indices]
    yield build_spans(
        starts[is_candidate],
        starts[is_candidate],
        windows.dictionary.take(window_ids[is_candidate]),
    )


def _remove_spans(df: DataFrame) -> DataFrame:
    """Remove the word spans given by ``starts`` and ``stops`` from binary ``text``, passing ``record`` through."""

    def remove_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n_spans = (
                Words(batch["text"].to_pylist()),
                batch["starts"].value_lengths().fill_null(0).to_numpy(),
            )
            bounds = batch["starts"].flatten(), batch["stops"].flatten()
            removed_spans = pa.StructArray.from_arrays(bounds, ["start", "stop"])
            starts, stops = (
                bound.to_numpy() + np.repeat(words.first[:-1], n_spans)
                for bound in bounds
            )
            span_offsets = lengths_to_offsets(n_spans)
            yield pa.record_batch(
                {
                    "record": batch["record"],
                    "n_words": words.counts,
                    "n_removed": np.diff(
                        lengths_to_offsets(stops - starts)[span_offsets]
                    ),
                    "removed": pa.ListArray.from_arrays(
                        span_offsets.astype(np.int32), removed_spans
                    ),
                    "text": pa.array(
                        _texts_without_spans(words, starts, stops, span_offsets),
                        pa.binary(),
                    ),
                }
            )

    schema = df.select("record").schema.toDDL()
    schema += ", n_words bigint, n_removed bigint, removed array<struct<start: bigint, stop: bigint>>, text binary"
    return map_texts(df, remove_from_batches, schema).withColumn(
        "text", F.col("text").cast("string")
    )


def _texts_without_spans(
    words: Words, starts: np.ndarray, stops: np.ndarray, span_offsets: np.ndarray
) -> list[bytes]:
    """Return each text with the given word spans and their trailing whitespace removed."""
    byte_starts = words.starts[starts].tolist()
    byte_stops = np.append(words.starts, len(words.data))[stops].tolist()
    text_starts = words.text_starts.tolist()
    offsets = span_offsets.tolist()
    cleaned_texts = []
    for text_start, text_end, span_start, span_end in zip(
        text_starts, text_starts[1:], offsets, offsets[1:]
    ):
        keep_ranges = zip(
            [text_start, *byte_stops[span_start:span_end]],
            [*byte_starts[span_start:span_end], text_end - 1],
        )
        cleaned_texts.append(
            b"".join(words.data[start:stop] for start, stop in keep_ranges)
        )
    return cleaned_texts
