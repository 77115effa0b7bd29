"""Count tokens using only BPE merges: the token count is the number of bytes minus the number of merges.

No vocabulary is loaded and no token ids are generated. Counting is a narrow transformation with no shuffle.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from tabloom.llm.shuffle.documents import map_texts, select_texts
from tabloom.llm.text.arrays import segment_sums
from tabloom.llm.text.chunks import ChunkCache, Chunks, read_tokenizer


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, using a byte-level BPE tokenizer file.

    No special tokens are added, and there is no truncation or padding. A special token within a text counts as
    one token. Null and empty texts have 0 tokens; null and duplicate ids are passed through unchanged.
    """
    config = json.loads(read_tokenizer(tokenizer_path))
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    ranks = documents.sparkSession.sparkContext.broadcast(
        {tuple(pair): rank for rank, pair in enumerate(merges)}
    )
    special_tokens = [token["content"] for token in config.get("added_tokens", [])]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(ranks.value, special_tokens)
        cache = ChunkCache[int]()
        for batch in batches:
            texts = batch["text"].to_pylist()
            chunks = Chunks.of(texts)
            counts = cache.values(
                chunks.distinct,
                lambda misses: (counter.count(chunk.decode()) for chunk in misses),
            )
            n_tokens = segment_sums(
                np.array(counts, np.int64)[chunks.codes], chunks.first
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": list(map(len, texts)),
                    "n_tokens": n_tokens,
                }
            )

    return map_texts(
        select_texts(documents),
        count_partition,
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    )


class TokenCounter:
    """Counts the tokens in a text, given the BPE merge ranks and special tokens."""

    def __init__(self, ranks: Mapping[tuple[str, str], int], special_tokens: list[str]):
        self._ranks = ranks
        self._specials = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        # Pre-tokenizes into pieces with one character per byte. Merges never cross piece boundaries.
        self._pieces = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def count(self, text: str) -> int:
        segments = self._specials.split(text)
        total = len(segments) - 1
        for segment in segments:
            for piece, _ in self._pieces(segment):
                total += len(piece) - count_merges(piece, self._ranks)
        return total


def count_merges(piece: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges applied to ``piece``, in O(n log n) time.

    Symbols form a doubly linked list, and a heap orders the mergeable pairs by rank, then position. Entries
    invalidated by a merge are deleted lazily: they are skipped when popped, as their rank no longer matches.
    """
    get_rank = ranks.get
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, zip(piece, piece[1:])))
        if rank is not None
    ]
    heapify(heap)
    # None is the sentinel for both ends of the list (index -1 wraps to it) and marks symbols removed by a merge.
    symbols: list[str | None] = [*piece, None]
    next_index = list(range(1, len(piece) + 2))
    prev_index = list(range(-1, len(piece)))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        n_merges += 1
        if (rank := get_rank((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := get_rank((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return n_merges
