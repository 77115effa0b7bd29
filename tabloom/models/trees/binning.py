"""Feature encoding for tree training: single-byte quantile bin indices, or the raw values."""

from __future__ import annotations

import threading
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tabloom.models.examples import Examples
from tabloom.runtime.tasks import ship_package, to_matrix, to_vector, with_batch_columns

MAX_BINS = 256
# Use the full range of a byte, regardless of the number of rows or features.
DEFAULT_BINS = MAX_BINS
# Values are bucketed by the sign, exponent and this many mantissa bits of their offset from an approximate median.
SKETCH_BITS = 10
# Byte-range values are encoded with a lookup table, in chunks small enough to fit in the CPU cache.
VALUES_PER_LOOKUP = 1 << 15

# Search batches repeatedly request the same bin edges for the same examples, and competing models do so concurrently.
_bin_mapper_cache: WeakKeyDictionary[
    Examples, tuple[threading.Lock, dict[int, BinMapper]]
] = WeakKeyDictionary()


class BinnedBlock(NamedTuple):
    """The encoded rows held by one task."""

    keys: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    codes: np.ndarray


@dataclass(frozen=True)
class BinMapper:
    """Maps feature values to codes. If ``cuts`` is set, a value's code is the number of bin edges below it."""

    dtype: np.dtype
    cuts: list[np.ndarray] | None = None
    # Number of training rows above each bin edge.
    rows_beyond: list[np.ndarray] | None = None

    @classmethod
    def raw(cls, train: Examples) -> BinMapper:
        """Create an identity mapper that uses the raw values as codes."""
        element_type = train.rows.schema["features"].dataType.elementType
        return cls(np.dtype(to_arrow_type(element_type).to_pandas_dtype()))

    @classmethod
    def by_quantile(cls, train: Examples, max_bins: int = DEFAULT_BINS) -> BinMapper:
        """Fit quantile bin edges on all rows. Every non-constant feature gets at least one edge."""
        if not 2 <= max_bins <= MAX_BINS:
            raise ValueError(
                f"max_bins must be between 2 and {MAX_BINS}, not {max_bins}"
            )
        lock, mappers = _bin_mapper_cache.setdefault(train, (threading.Lock(), {}))
        with lock:
            if max_bins not in mappers:
                _, *columns = zip(*sorted(_cut_table(train, max_bins).collect()))
                mappers[max_bins] = cls(
                    np.dtype(np.uint8),
                    *(list(map(np.array, values)) for values in columns),
                )
        return mappers[max_bins]

    @property
    def cut_counts(self) -> np.ndarray:
        """The number of bin edges per feature, which is also the feature's highest code."""
        return np.array([len(cuts) for cuts in self.cuts])

    def encode(self, batch: pa.RecordBatch) -> np.ndarray:
        """Encode a batch's ``features`` column as a matrix of codes."""
        values = to_matrix(batch["features"])
        if self.cuts is None:
            return values.astype(self.dtype, casting="safe")
        if (
            values.dtype.kind == "i"
            and values.size
            and values.min() >= 0
            and values.max() < MAX_BINS < len(values)
        ):
            lookup = self._searched(
                np.arange(MAX_BINS)[:, None].repeat(values.shape[1], axis=1)
            ).T.ravel()
            offsets = np.arange(values.shape[1]) * MAX_BINS
            n_chunks = 1 + values.size // VALUES_PER_LOOKUP
            return np.concatenate(
                [
                    lookup.take(chunk + offsets)
                    for chunk in np.array_split(values, n_chunks)
                ]
            )
        return self._searched(values)

    def _searched(self, values: np.ndarray) -> np.ndarray:
        codes = np.zeros(values.shape, self.dtype)
        for feature, cuts in enumerate(self.cuts):
            codes[:, feature] = np.searchsorted(cuts, values[:, feature])
        return codes

    def with_codes(self, rows: DataFrame) -> DataFrame:
        """Return the example rows with ``features`` replaced by a binary ``codes`` column."""
        input_df = rows.select(
            *[
                name
                for name in ("key", "label", "fold", "features")
                if name in rows.columns
            ]
        )
        return with_batch_columns(
            input_df,
            lambda b: [to_binary_array(self.encode(b))],
            "codes binary",
            ["features"],
        )

    def read_codes(self, batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Deserialize a batch's ``codes`` column into a matrix, downcasting integers to uint8 when lossless."""
        codes = np.frombuffer(_concat_binary(batch["codes"]), self.dtype).reshape(
            len(batch), -1
        )
        fits_uint8 = (
            codes.dtype.kind == "i" and codes.min() >= 0 and codes.max() < MAX_BINS
        )
        return codes.astype(np.uint8) if fits_uint8 else codes

    def read_block(self, batch: pa.RecordBatch | pa.Table) -> BinnedBlock:
        """Convert a batch of encoded example rows to NumPy arrays."""
        return BinnedBlock(
            *(to_vector(batch[name]) for name in ("key", "label", "fold")),
            self.read_codes(batch),
        )


def to_binary_array(codes: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix as one binary value."""
    return pa.array([row.tobytes() for row in codes], pa.binary())


def _concat_binary(values: pa.Array | pa.ChunkedArray) -> bytes:
    """Concatenate binary values without creating a Python object per value."""
    array = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    return pc.binary_join(
        pa.ListArray.from_arrays([0, len(array)], array), pa.scalar(b"", array.type)
    )[0].as_py()


def _cut_table(train: Examples, max_bins: int) -> DataFrame:
    """Compute (feature, cuts, rows_beyond) from a log-scale histogram of all feature values.

    Buckets merge exactly, so bin edges do not depend on the partitioning. The bucket count is bounded, and integers
    spanning a range of up to about 2,000 never share a bucket. Each bucket tracks its min and max, and bin edges are
    placed midway between buckets.
    """
    medians = np.quantile(train.typical_rows, 0.5, axis=0, method="lower")

    def build_histograms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = np.sort(
                np.ascontiguousarray(to_matrix(batch["features"]).T), axis=1
            ).astype(np.float64)
            buckets = (values - medians[:, None] + 0.0).view(np.int64) >> (
                52 - SKETCH_BITS
            )
            starts = np.flatnonzero(
                np.diff(buckets, axis=1, prepend=buckets[:, :1] - 1)
            )
            counts = np.diff(starts, append=values.size)
            bounds = {
                "low": values.take(starts),
                "high": values.take(starts + counts - 1),
            }
            group_keys = {
                "feature": starts // len(batch),
                "bucket": buckets.take(starts),
            }
            yield pa.record_batch({**group_keys, "n": counts, **bounds})

    def select_bin_edges(buckets: pa.Table) -> pa.Table:
        counts, lows, highs = map(
            to_vector, buckets.sort_by("low").select(["n", "low", "high"]).columns
        )
        ends = _find_bin_boundaries(counts, max_bins)
        mids = highs[ends] / 2 + lows[ends + 1] / 2
        cuts = np.where(mids < lows[ends + 1], mids, highs[ends])
        n_above = counts.sum() - np.cumsum(counts)[ends]
        return pa.table(
            {
                "feature": buckets["feature"][:1],
                "cuts": [cuts],
                "rows_beyond": [n_above],
            }
        )

    ship_package(train.rows.sparkSession)
    schema = "feature long, bucket long, n long, low double, high double"
    partial = train.rows.select("features").mapInArrow(build_histograms, schema)
    merged = (
        partial.groupBy("feature", "bucket")
        .agg(F.sum("n"), F.min("low"), F.max("high"))
        .toDF(*partial.columns)
    )
    return merged.groupBy("feature").applyInArrow(
        select_bin_edges, "feature long, cuts array<double>, rows_beyond array<long>"
    )


def _find_bin_boundaries(counts: np.ndarray, max_bins: int) -> np.ndarray:
    """Return the bucket indices to split after. Heavy hitters get one bin each; other values share the rest evenly."""
    if len(counts) <= max_bins:
        return np.arange(len(counts) - 1)
    # Give the k largest buckets their own bins, choosing the k that minimizes the size of the remaining bins.
    remaining_rows = counts.sum() - np.append(
        0, np.cumsum(np.sort(counts)[::-1][: max_bins - 1])
    )
    rows_per_bin = (remaining_rows / (max_bins - np.arange(max_bins))).min()
    filled_bins = np.cumsum(np.minimum(counts, rows_per_bin))[:-1] // rows_per_bin
    ends = np.flatnonzero(np.diff(filled_bins, prepend=0))
    # Use any spare bins to also separate heavy hitters from their lower neighbours, most frequent first.
    extra_ends = np.setdiff1d(np.flatnonzero(counts[1:] >= rows_per_bin), ends)
    extra_ends = extra_ends[np.argsort(-counts[extra_ends + 1], kind="stable")]
    return np.union1d(ends, extra_ends[: max_bins - 1 - len(ends)])
