"""Pack tokenised documents into fixed-length training sequences using bounded-space online best-fit bin packing.

Only documents longer than a sequence are split. The pieces in each partition are packed as a stream, one at a
time, so neither memory use nor task size grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.taskcontext import TaskContext

from tabloom.functions.columns import require_columns
from tabloom.llm.shuffle.documents import map_texts, select_texts
from tabloom.llm.text.arrays import binary_array, lengths_to_offsets, concat_ranges
from tabloom.llm.text.chunks import read_tokenizer
from tabloom.llm.text.encoder import ID_BYTES, ChunkEncoder
from tabloom.llm.text.words import text_slices
from tabloom.runtime.tasks import ship_package

SEQUENCE_LENGTH = 2048
MAX_OPEN_BINS = 8192
# A sequence id stores its partition id above this many low-order bits.
SEQUENCE_BITS = 32
# Tokenising creates a Python object per word, so texts are processed in smaller slices than elsewhere.
TOKENISED_BYTES = 512 << 10
PIECE_NUMERIC_COLUMNS = ("doc_id", "piece", "length")
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
PLACEMENT_SCHEMA = "sequence_id bigint, offset bigint"


def pack_documents(
    documents: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Pack documents into training sequences. See :func:`assemble_sequences` for the output columns."""
    return assemble_sequences(
        pack_pieces(
            split_into_pieces(documents, capacity, tokenizer_path, end_id), capacity
        )
    )


def split_into_pieces(
    documents: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each row, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Columns: ``doc_id``, ``piece`` (zero-based),
    ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian uint32). A null or empty text
    yields just ``end_id``. Duplicate rows are split, and later packed, once per occurrence. Each text is tokenised
    whole, using tens of times its size in memory, and its token ids must fit in 2 GB.
    """
    return map_texts(
        select_texts(documents),
        _make_splitter(documents, capacity, tokenizer_path, end_id),
        PIECE_SCHEMA,
    )


def split_and_pack(
    documents: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Fuse :func:`split_into_pieces` and :func:`pack_pieces` into one task per partition to avoid shuffling token ids.

    Sequence assignments depend on input row order, so materialize the result before reading it more than once.
    """
    split_batches = _make_splitter(documents, capacity, tokenizer_path, end_id)
    schema = f"{PIECE_SCHEMA}, {PLACEMENT_SCHEMA}"
    return map_texts(
        select_texts(documents),
        lambda batches: _assign_sequences(
            split_batches(batches), capacity, MAX_OPEN_BINS
        ),
        schema,
    )


def _make_splitter(
    documents: DataFrame, capacity: int, tokenizer_path: str | None, end_id: int
) -> Callable:
    """Build a function that maps batches of texts to batches with ``PIECE_SCHEMA``."""
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in text_slices(batches, TOKENISED_BYTES):
            encoder = encoder or ChunkEncoder(tokenizer_broadcast.value, end_id)
            ids, token_counts = encoder.encode(batch["text"].to_pylist())
            n_pieces = -(-token_counts // capacity)
            doc_index = np.repeat(np.arange(len(token_counts)), n_pieces)
            piece_index = concat_ranges(0, n_pieces)
            stop = (
                token_counts[doc_index]
                - (n_pieces[doc_index] - 1 - piece_index) * capacity
            )
            length = np.minimum(stop, capacity)
            columns = {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": stop - length,
            }
            yield pa.record_batch(
                columns
                | {
                    "length": length,
                    "ids": binary_array(ids, lengths_to_offsets(length) * ID_BYTES),
                }
            )

    return split_batches


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, open_bins: int = MAX_OPEN_BINS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and a ``length`` up to ``capacity``.

    Pieces in a sequence are contiguous from offset 0. Existing columns with these two names are replaced; all others
    pass through. Pieces are hash-partitioned, sorted by id within each partition, and packed in that order.
    """
    require_columns(pieces, PIECE_NUMERIC_COLUMNS)
    if min(capacity, open_bins) < 1:
        raise ValueError("capacity and open_bins must be positive")
    pieces = pieces.drop("sequence_id", "offset")
    schema = StructType(
        pieces.schema.fields + StructType.fromDDL(PLACEMENT_SCHEMA).fields
    )
    ship_package(pieces.sparkSession)
    # Partitioning depends only on the row and the sort uses all packing columns, so retries are deterministic.
    # Unlike a plain repartition, a rebalance splits partitions that are skewed by many duplicate rows.
    partitioned = pieces.hint("rebalance", *PIECE_NUMERIC_COLUMNS).sortWithinPartitions(
        *PIECE_NUMERIC_COLUMNS
    )
    return partitioned.mapInArrow(
        lambda batches: _assign_sequences(batches, capacity, open_bins), schema
    )


def _assign_sequences(
    batches: Iterable[pa.RecordBatch], capacity: int, open_bins: int
) -> Iterator[pa.RecordBatch]:
    packer = BestFitPacker(
        capacity, open_bins, first_id=TaskContext.get().partitionId() << SEQUENCE_BITS
    )
    for batch in filter(len, batches):
        sequence_ids, offsets = zip(
            *map(packer.place, batch["length"].fill_null(0).to_pylist())
        )
        yield batch.append_column("sequence_id", pa.array(sequence_ids)).append_column(
            "offset", pa.array(offsets)
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, concatenated ``ids``, and per-piece ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), pieces)
        .select(
            "sequence_id",
            "n_tokens",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


class BestFitPacker:
    """Online best-fit bin packer with at most ``open_bins`` open bins; closes the fullest when another is needed.

    Bit ``f`` of a bitset is set when some open bin has exactly ``f`` free slots. The best fit is the lowest
    set bit at or above the item's length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, open_bins: int, first_id: int = 0):
        self._capacity = capacity
        self._limit = open_bins
        self._next_id = first_id
        self._bins_by_room: dict[int, list[int]] = {}
        self._rooms = 0
        self.n_open = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece must have 1 to {self._capacity} tokens, not {length}"
            )
        if fit_mask := self._rooms >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            bin_id, free_space = self._next_id, self._capacity
            self._next_id += 1
        if free_space > length:
            if self.n_open == self._limit:
                self._take(_lowest_set_bit(self._rooms))
            self._bins_by_room.setdefault(free_space - length, []).append(bin_id)
            self._rooms |= 1 << (free_space - length)
            self.n_open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        """Remove an open bin with exactly ``free_space`` free slots and return its id."""
        bins = self._bins_by_room[free_space]
        if len(bins) == 1:
            self._rooms ^= 1 << free_space
        self.n_open -= 1
        return bins.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
