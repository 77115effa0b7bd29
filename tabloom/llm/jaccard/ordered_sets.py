"""Build each document's shingle set, sorted in a global order by corpus-wide document frequency, rarest first.

Shingles are hash-partitioned into buckets and counted. Only those in multiple documents are shuffled back, since the
rest cannot contribute to any overlap. Hot shingles bypass the counting and go directly to their document's bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabloom.llm.shuffle.blocks import Bucket, Exchange, RecordLayout, BucketedRecords
from tabloom.llm.shuffle.documents import (
    KEY_COLUMNS,
    KEY_FIELDS,
    KEY_SCHEMA,
    key_hashes,
)
from tabloom.llm.shuffle.heavy_keys import find_hot_keys
from tabloom.llm.text.arrays import lengths_to_offsets, run_offsets
from tabloom.llm.text.words import Words

BUCKET_SHINGLES = 1_000_000
HOT_KEY_DOCUMENTS = 1024
# A token is a shingle hash with its top bits replaced by its frequency class, so tokens sort rarest first.
HASH_BITS, MAX_CLASS = 57, 63

UNCOUNTED = RecordLayout("uncounted", [*KEY_FIELDS, ("hash", "<u8")])
SHARED = RecordLayout("shared", [*KEY_FIELDS, ("token", "<i8")])
SIZES = RecordLayout("sizes", [*KEY_FIELDS, ("size", "<i8")])
SET_SCHEMA = (
    f"{KEY_SCHEMA}, size bigint, n_shared bigint, digest binary, tokens array<bigint>"
)


def build_ordered_sets(
    keyed_docs: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    hot_key_threshold: int,
) -> DataFrame:
    """Return each key's set ``size`` and ``n_shared``, the number of its shingles also found in other documents.

    ``tokens`` lists the shared shingles in order, or is null if there are too few to reach the similarity threshold.
    If all of a document's shingles are shared, ``digest`` is a fingerprint of the set.
    """
    spark = keyed_docs.sparkSession

    def hash_shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return Words(texts, fold_case=True).shingles(shingle_words)

    hot_keys = find_hot_keys(
        keyed_docs, lambda texts: hash_shingles(texts)[1], hot_key_threshold
    )
    exchange = Exchange.sized(spark, hot_keys.total, BUCKET_SHINGLES)
    hot_keys_bc = spark.sparkContext.broadcast(hot_keys)

    def partition_by_document(
        layout: RecordLayout, records: np.ndarray
    ) -> BucketedRecords:
        return exchange.parcel(layout, key_hashes(records), records)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[BucketedRecords]:
        for batch in batches:
            doc_indices, hashes = hash_shingles(batch["text"].to_pylist())
            keys = {name: batch[name].to_numpy() for name in KEY_COLUMNS}
            postings = UNCOUNTED.records(
                **{name: keys[name][doc_indices] for name in KEY_COLUMNS}, hash=hashes
            )
            counts = hot_keys_bc.value.counts_of(hashes)
            cold_indices = np.flatnonzero(counts == 0)
            hot_indices = np.flatnonzero(counts)
            yield exchange.parcel(
                UNCOUNTED, hashes[cold_indices], postings.take(cold_indices)
            )
            yield partition_by_document(
                SHARED,
                _build_token_records(postings.take(hot_indices), counts[hot_indices]),
            )
            yield partition_by_document(
                SIZES,
                SIZES.records(
                    **keys, size=np.bincount(doc_indices, minlength=len(batch))
                ),
            )

    def count_shingles(buckets: Iterator[Bucket]) -> Iterator[BucketedRecords]:
        for bucket in buckets:
            postings = bucket.records(UNCOUNTED)
            order = np.argsort(postings["hash"])
            run_lengths = np.diff(run_offsets(postings["hash"][order]))
            counts = np.empty(len(postings), np.int64)
            counts[order] = np.repeat(run_lengths, run_lengths)
            shared_indices = np.flatnonzero(counts > 1)
            yield partition_by_document(
                SHARED,
                _build_token_records(
                    postings.take(shared_indices), counts[shared_indices]
                ),
            )
            yield from (
                partition_by_document(layout, bucket.records(layout))
                for layout in (SHARED, SIZES)
            )

    def assemble_batches(buckets: Iterator[Bucket]) -> Iterator[pa.RecordBatch]:
        return (
            _assemble_sets(bucket.records(SIZES), bucket.records(SHARED), threshold)
            for bucket in buckets
        )

    return exchange.gather(
        exchange.relay(exchange.send(keyed_docs, emit_postings), count_shingles),
        assemble_batches,
        SET_SCHEMA,
    )


def _build_token_records(postings: np.ndarray, counts: np.ndarray) -> np.ndarray:
    frequency_classes = np.minimum(2 * np.log2(counts), MAX_CLASS).astype(np.uint64)
    tokens = frequency_classes << np.uint64(HASH_BITS) | postings["hash"] >> np.uint64(
        64 - HASH_BITS
    )
    return SHARED.records(
        **{name: postings[name] for name in KEY_COLUMNS}, token=tokens
    )


def _assemble_sets(
    sizes: np.ndarray, shared_postings: np.ndarray, threshold: Fraction
) -> pa.RecordBatch:
    sizes = sizes.take(np.argsort(key_hashes(sizes)))
    doc_indices = np.searchsorted(key_hashes(sizes), key_hashes(shared_postings))
    n_shared = np.bincount(doc_indices, minlength=len(sizes))
    is_candidate = (n_shared > 0) & (
        n_shared * threshold.denominator >= sizes["size"] * threshold.numerator
    )
    token_mask = is_candidate[doc_indices]
    tokens = shared_postings["token"][token_mask][np.argsort(doc_indices[token_mask])]
    offsets = lengths_to_offsets(n_shared * is_candidate)
    digests = [None] * len(sizes)
    for doc_index in np.flatnonzero(is_candidate).tolist():
        doc_tokens = tokens[offsets[doc_index] : offsets[doc_index + 1]]
        doc_tokens.sort()
        if len(doc_tokens) == sizes["size"][doc_index]:
            digests[doc_index] = hashlib.blake2b(doc_tokens, digest_size=16).digest()
    columns = {name: sizes[name] for name in (*KEY_COLUMNS, "size")} | {
        "n_shared": n_shared
    }
    token_lists = pa.ListArray.from_arrays(
        offsets.astype(np.int32), tokens, mask=pa.array(~is_candidate)
    )
    return pa.record_batch(
        columns | {"digest": pa.array(digests, pa.binary()), "tokens": token_lists}
    )
