"""Detect hot keys (hashed keys frequent enough to skew a bucket) in a single pass with minimal shuffle.

The estimates only affect how records are partitioned, never the results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.llm.shuffle.documents import map_texts
from tabloom.llm.text.hash_index import HashIndex

# At 16 bytes per key, this limits the broadcast to 16 MiB.
MAX_HOT_KEYS = 1 << 20
# The sampling rate is chosen so that a key at the threshold is sampled this many times on average.
SAMPLES_AT_THRESHOLD = 8


@dataclass(frozen=True)
class HotKeys:
    """The most frequent keys with their estimated counts, and the exact count of all occurrences."""

    index: HashIndex
    counts: np.ndarray
    total: int

    def counts_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the estimated count for each hot key and 0 for any other key."""
        return np.append(self.counts, 0)[self.index.find(keys)]


def find_hot_keys(
    texts: DataFrame, extract_keys: Callable[[list[bytes]], np.ndarray], threshold: int
) -> HotKeys:
    """Sample the keys from ``extract_keys`` and return those estimated to occur at least ``threshold`` times."""
    sample_weight = max(threshold // SAMPLES_AT_THRESHOLD, 1)

    def estimate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = extract_keys(batch["text"].to_pylist())
            rng = np.random.default_rng(len(keys))
            sampled_keys = keys[
                rng.choice(
                    len(keys), rng.binomial(len(keys), 1 / sample_weight), replace=False
                )
            ]
            distinct_keys, sample_counts = np.unique(
                sampled_keys.view(np.int64), return_counts=True
            )
            yield pa.record_batch(
                {"key": distinct_keys, "count": sample_counts * sample_weight}
            )
            yield pa.record_batch(
                {"key": pa.nulls(1, pa.int64()), "count": [len(keys)]}
            )

    # The row with a null key holds the total count.
    by_key = map_texts(
        texts.select("text"), estimate_counts, "key bigint, count bigint"
    ).groupBy("key")
    hot_df = by_key.agg(F.sum("count").alias("count")).where(
        F.col("key").isNull() | (F.col("count") >= threshold)
    )
    top_keys = (
        hot_df.orderBy(F.col("key").isNotNull(), F.desc("count"), "key")
        .limit(MAX_HOT_KEYS + 1)
        .toArrow()
    )
    total, top_keys = (
        (top_keys["count"][0].as_py(), top_keys.slice(1))
        if len(top_keys)
        else (0, top_keys)
    )
    keys = top_keys["key"].to_numpy().astype(np.uint64)
    order = np.argsort(keys)
    return HotKeys(HashIndex(keys[order]), top_keys["count"].to_numpy()[order], total)
