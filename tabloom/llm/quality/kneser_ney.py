"""Per-language interpolated modified Kneser-Ney bigram model (Chen and Goodman, 1998), stored in sorted hash arrays.

In backoff form, a document's log probability is a simple sum: a constant per token, plus a weight for each word and
each bigram found in the model. The model can therefore be sharded across any number of arrays. A bounded number of
the most frequent entries are broadcast as one array. The rest stay in shards, which serve the lookups that miss the
broadcast array. Weights are integers, so sharding never changes a score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm.quality.counting import (
    SPECTRUM_COUNTS,
    WORD_BITS,
    WORD_MASK,
    Bigrams,
    NgramCounts,
    count_bigrams,
)
from tabloom.llm.shuffle import blocks
from tabloom.llm.shuffle.blocks import (
    BLOCK_SCHEMA,
    Bucket,
    Exchange,
    RecordLayout,
    BucketedRecords,
)
from tabloom.llm.shuffle.documents import KEY_COLUMNS, KEY_FIELDS, key_hashes
from tabloom.llm.text.arrays import mix, run_offsets, xxhash64
from tabloom.llm.text.hash_index import HashIndex
from tabloom.operators.joins import broadcast_if_small
from tabloom.runtime.workspace import Workspace, workspace

MIN_COUNT = 3
PASSES = 2
# At 17 bytes per entry, the broadcast array takes at most 26 MB.
BROADCAST_ENTRIES = 1_500_000
SHARD_TEXT_BYTES = 6 << 20
# Weights are fixed-point values in units of 1 / SCALE nats.
SCALE = 1 << 20
# Discounts for counts of 1, 2 and 3+, used when a language has too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# ``weight`` contributes to the full model's log probability, ``unigram_weight`` to the unigram model's.
WEIGHTS = ("weight", "unigram_weight", "known_bigrams")
ENTRIES = RecordLayout(
    "entries", [("hash", "<u8"), *zip(WEIGHTS, ("<i4", "<i4", "i1"))]
)
REQUESTS = RecordLayout("requests", [*KEY_FIELDS, ("hash", "<u8")])
SUMS = RecordLayout(
    "sums",
    [*KEY_FIELDS, *((name, "<i8") for name in (*WEIGHTS, "n_tokens", "language"))],
)


@dataclass(frozen=True)
class KneserNeyModel:
    """Fitted model: ``entries`` has the ``ENTRIES`` fields and ``count``; ``languages`` has per-language ``unknown`` weights."""

    entries: DataFrame
    languages: DataFrame

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        tables: Workspace,
        min_count: int = MIN_COUNT,
        passes: int = PASSES,
    ) -> KneserNeyModel:
        """Fit the model on all rows of the binary columns ``text`` and ``lang``, and save it in ``tables``.

        Words and bigrams seen fewer than ``min_count`` times are pruned after all statistics are computed, and their
        probability mass goes to the next lower order. Pruning also prevents a document from predicting itself.
        """
        with workspace(texts.sparkSession, "bigram-counts") as scratch:
            counts = count_bigrams(texts, min_count, passes, scratch)
            languages = tables.save(_language_constants(counts, min_count))
            constants = broadcast_if_small(languages)
            words = scratch.save(
                _word_estimates(
                    counts.words.where(F.col("total") >= min_count), constants
                )
            )
            entries = _word_entries(words).unionByName(
                _bigram_entries(counts.bigrams, words, constants)
            )
            hashed = entries.selectExpr(
                "xxhash64(2 * language + known_bigrams, key) AS hash", "count", *WEIGHTS
            )
            return cls(
                tables.save(hashed),
                languages.select(
                    "language", _to_fixed_point(F.log("floor")).alias("unknown")
                ),
            )

    def write(self, path: str) -> None:
        """Write the model to a new directory as Parquet, with entries sorted by hash."""
        self.entries.repartitionByRange("hash").sortWithinPartitions(
            "hash"
        ).write.parquet(f"{path}/entries")
        self.languages.write.parquet(f"{path}/languages")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> KneserNeyModel:
        """Load a model saved by :meth:`write`."""
        return cls(
            spark.read.parquet(f"{path}/entries"),
            spark.read.parquet(f"{path}/languages"),
        )

    def score(
        self,
        keyed: DataFrame,
        tables: Workspace,
        passes: int = PASSES,
        broadcast_entries: int = BROADCAST_ENTRIES,
    ) -> DataFrame:
        """Return ``language``, ``n_tokens``, ``known_bigrams``, ``entropy`` and ``unigram_entropy`` per document key.

        Entropy is log perplexity, counting the end of a document as a token. It is null if the text has no words
        or its language is not in the model. Each of the ``passes`` shuffles the lookup requests for a subset of
        the documents.
        """
        spark = keyed.sparkSession
        is_frequent = self._frequent(broadcast_entries)
        frequent_entries = self.entries.where(is_frequent).drop("count").toArrow()
        frequent_broadcast = spark.sparkContext.broadcast(
            _SortedEntries(_entry_records(frequent_entries))
        )
        n_bytes = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        bytes_per_pass = (
            n_bytes / passes + self.entries.count() * ENTRIES.dtype.itemsize
        )
        exchange = Exchange.sized(spark, bytes_per_pass, SHARD_TEXT_BYTES)

        def route_to_shard(
            layout: RecordLayout, records: np.ndarray
        ) -> BucketedRecords:
            return exchange.parcel(layout, mix(records["hash"]), records)

        def route_to_document(sums: np.ndarray) -> BucketedRecords:
            return exchange.parcel(SUMS, key_hashes(sums), sums)

        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[BucketedRecords]:
            for batch in batches:
                sums, requests = _score_frequent_entries(
                    batch, frequent_broadcast.value
                )
                yield from (route_to_document(sums), route_to_shard(REQUESTS, requests))

        def resolve_requests(shards: Iterator[Bucket]) -> Iterator[BucketedRecords]:
            for shard in shards:
                yield route_to_document(
                    _score_shard_requests(
                        shard.records(REQUESTS), _SortedEntries(shard.records(ENTRIES))
                    )
                )
                yield route_to_document(shard.records(SUMS))

        def partition_entries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return exchange.scatter(
                route_to_shard(ENTRIES, _entry_records(batch)) for batch in batches
            )

        def run_pass(pass_index: int) -> DataFrame:
            request_blocks = exchange.send(
                keyed.where(
                    F.pmod(F.xxhash64(*KEY_COLUMNS), F.lit(passes)) == pass_index
                ),
                emit_requests,
            )
            entry_blocks = self.entries.where(~is_frequent).mapInArrow(
                partition_entries, BLOCK_SCHEMA
            )
            return exchange.gather(
                exchange.relay(request_blocks.union(entry_blocks), resolve_requests),
                _totals,
                SUMS.schema,
            )

        sums = reduce(
            DataFrame.union,
            [tables.save(run_pass(pass_index)) for pass_index in range(passes)],
        )
        frequent_broadcast.destroy()

        def compute_entropy(weight_col: str) -> Column:
            return -(F.try_divide(weight_col, "n_tokens") + F.col("unknown")) / SCALE

        entropies = compute_entropy("weight").alias("entropy"), compute_entropy(
            "unigram_weight"
        ).alias("unigram_entropy")
        scored = sums.join(broadcast_if_small(self.languages), "language", "left")
        return scored.select(
            *KEY_COLUMNS, "language", "n_tokens", "known_bigrams", *entropies
        )

    def _frequent(self, limit: int) -> Column:
        """Build a predicate that selects at most ``limit`` of the most frequent entries."""
        count_bin = F.floor(8 * F.log2("count"))
        predicate = F.lit(False)
        total = 0
        for bin_value, n_entries in sorted(
            self.entries.groupBy(count_bin).count().collect(), reverse=True
        ):
            total += n_entries
            predicate = count_bin >= bin_value if total <= limit else predicate
        return predicate


class _SortedEntries:
    """Model entries sorted by hash."""

    def __init__(self, entries: np.ndarray):
        order = np.argsort(entries["hash"])
        self._index = HashIndex(entries["hash"][order])
        self._weights = {name: entries[name][order] for name in WEIGHTS}

    def add_weights(
        self, sums: np.ndarray, doc_indices: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Add each hash's weights to its document's sums in place, and return the indices of the hashes not found."""
        positions = self._index.find(hashes)
        found = np.flatnonzero(positions >= 0)
        run_starts = run_offsets(doc_indices[found])[:-1]
        entry_indices = positions[found]
        for name, weights in self._weights.items():
            np.add.at(
                sums[name],
                doc_indices[found[run_starts]],
                np.add.reduceat(weights[entry_indices], run_starts, dtype=np.int64),
            )
        return np.flatnonzero(positions < 0)


def _hash_ngrams(bigrams: Bigrams, keys: np.ndarray, is_bigram: bool) -> np.ndarray:
    """Compute lookup hashes for words or bigrams, matching those stored by :meth:`KneserNeyModel.fit`."""
    return xxhash64(
        keys,
        xxhash64(2 * bigrams.languages.astype(np.int64) + is_bigram)[bigrams.owners],
    )


def _entry_records(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return ENTRIES.records(
        **{name: rows[name].to_numpy() for name in ENTRIES.dtype.names}
    )


def _score_frequent_entries(
    batch: pa.RecordBatch, frequent_entries: _SortedEntries
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-document sums over the frequent entries, and lookup requests for the remaining words and bigrams."""
    bigrams = Bigrams.of(batch)
    keys = {name: batch[name].to_numpy() for name in KEY_COLUMNS}
    doc_indices = np.tile(bigrams.owners, 2)
    hashes = np.concatenate(
        [
            _hash_ngrams(bigrams, bigrams.keys & WORD_MASK, False),
            _hash_ngrams(bigrams, bigrams.keys, True),
        ]
    )
    sums = SUMS.records(
        **keys,
        n_tokens=np.bincount(bigrams.owners, minlength=len(batch)),
        language=bigrams.languages,
    )
    misses = frequent_entries.add_weights(sums, doc_indices, hashes)
    return sums, REQUESTS.records(
        **{name: keys[name][doc_indices[misses]] for name in KEY_COLUMNS},
        hash=hashes[misses],
    )


def _score_shard_requests(requests: np.ndarray, entries: _SortedEntries) -> np.ndarray:
    """Return partial sums for the documents whose requests match entries in this shard."""
    offsets = run_offsets(*(requests[name] for name in KEY_COLUMNS))
    sums = SUMS.records(**{name: requests[name][offsets[:-1]] for name in KEY_COLUMNS})
    entries.add_weights(
        sums, np.repeat(np.arange(len(sums)), np.diff(offsets)), requests["hash"]
    )
    return sums.compress(np.any([sums[name] for name in WEIGHTS], axis=0))


def _totals(buckets: Iterator[Bucket]) -> Iterator[pa.RecordBatch]:
    """Aggregate the partial sums from the broadcast array and all shards into one row per document."""
    for bucket in buckets:
        partial_sums = bucket.records(SUMS)
        yield blocks.to_record_batch(
            blocks.sum_by_key(
                partial_sums.take(np.argsort(key_hashes(partial_sums))), KEY_COLUMNS
            )
        )


def _language_constants(counts: NgramCounts, min_count: int) -> DataFrame:
    """Compute each language's bigram and unigram discounts, ``n_bigrams``, and word probability ``floor``."""
    frequencies = range(1, SPECTRUM_COUNTS + 1)
    meets_min_count = F.col("total") >= min_count
    continuations = F.col("continuations")
    bigram_stats = counts.spectrum.groupBy("language").agg(
        _estimate_discounts(
            [F.sum(F.when(F.col("key") == n, F.col("count"))) for n in frequencies]
        ).alias("discounts")
    )
    unigram_stats = counts.words.groupBy("language").agg(
        _estimate_discounts(
            [F.count_if(continuations == n) for n in frequencies]
        ).alias("unigram_discounts"),
        F.count("*").alias("n_words"),
        F.sum(continuations).alias("n_bigrams"),
        F.sum(F.when(meets_min_count, continuations).otherwise(0)).alias("kept_total"),
        *[
            F.count_if(meets_min_count & (F.least(continuations, F.lit(3)) == n)).alias(
                f"kept_{n}"
            )
            for n in (1, 2, 3)
        ],
    )
    return unigram_stats.join(bigram_stats, "language", "left").select(
        "language",
        "n_bigrams",
        "unigram_discounts",
        F.coalesce("discounts", F.lit(list(FALLBACK_DISCOUNTS))).alias("discounts"),
        # Unigrams back off to a uniform distribution over all observed words plus one out-of-vocabulary token.
        (
            _backoff_weight("n_bigrams", "unigram_discounts") / (F.col("n_words") + 1)
        ).alias("floor"),
    )


def _estimate_discounts(spectrum: list[Column]) -> Column:
    """Estimate the three discounts from the numbers of n-grams seen one to four times."""
    ratio = F.try_divide(spectrum[0], spectrum[0] + 2 * spectrum[1])
    estimates = F.array(
        *[
            n - (n + 1) * ratio * F.try_divide(spectrum[n], spectrum[n - 1])
            for n in (1, 2, 3)
        ]
    )
    is_valid = F.forall(estimates, lambda discount: discount > 0) & (spectrum[-1] > 0)
    return F.when(is_valid, estimates).otherwise(F.lit(list(FALLBACK_DISCOUNTS)))


def _apply_discount(count_col: str, discounts_col: str) -> Column:
    return F.col(count_col) - F.get(
        discounts_col, F.least(count_col, F.lit(3)).cast("int") - 1
    )


def _backoff_weight(total_col: str, discounts_col: str) -> Column:
    """Return the probability mass that discounting and pruning leave for the next lower order."""
    discounted = sum(
        F.col(f"kept_{n}") * F.col(discounts_col)[n - 1] for n in (1, 2, 3)
    )
    return (F.col(total_col) - F.col("kept_total") + discounted) / F.col(total_col)


def _word_estimates(words: DataFrame, constants: DataFrame) -> DataFrame:
    probability = _apply_discount("continuations", "unigram_discounts") / F.col(
        "n_bigrams"
    ) + F.col("floor")
    estimates = probability.alias("probability"), _backoff_weight(
        "total", "discounts"
    ).alias("backoff")
    return words.join(constants, "language").select(
        "language", "key", "total", "floor", *estimates
    )


def _word_entries(words: DataFrame) -> DataFrame:
    """Build unigram entries. They include the backoff weight, since each token is a target once and a context once."""
    gain = F.log(F.col("probability") / F.col("floor"))
    weights = (
        _to_fixed_point(gain + F.log("backoff")),
        _to_fixed_point(gain),
        F.lit(0).cast("tinyint"),
    )
    return words.select(
        "language", "key", F.col("total").alias("count"), *_alias_weights(weights)
    )


def _bigram_entries(
    bigrams: DataFrame, words: DataFrame, constants: DataFrame
) -> DataFrame:
    """Build bigram entries, each holding the log probability gain from its own count over the backoff estimate."""
    contexts = words.selectExpr("language", "key AS context", "total * backoff AS mass")
    targets = words.select("language", F.col("key").alias("word"), "probability")
    discounted = bigrams.join(constants, "language").select(
        *bigrams.columns,
        F.shiftrightunsigned("key", int(WORD_BITS)).alias("context"),
        F.col("key").bitwiseAND(int(WORD_MASK)).alias("word"),
        _apply_discount("count", "discounts").alias("own"),
    )
    joined = discounted.join(contexts, ["language", "context"]).join(
        targets, ["language", "word"]
    )
    gain = F.log1p(F.col("own") / (F.col("mass") * F.col("probability")))
    weights = _to_fixed_point(gain), F.lit(0), F.lit(1).cast("tinyint")
    return joined.select(*bigrams.columns, *_alias_weights(weights))


def _alias_weights(weights: Iterable[Column]) -> list[Column]:
    return [weight.alias(name) for weight, name in zip(weights, WEIGHTS, strict=True)]


def _to_fixed_point(nats: Column) -> Column:
    return F.rint(nats * SCALE).cast("int")
