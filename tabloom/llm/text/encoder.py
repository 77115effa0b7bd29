"""Encode texts as token ids, calling the tokenizer library only for uncached chunks."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tabloom.llm.text.arrays import binary_array, lengths_to_offsets, segment_sums
from tabloom.llm.text.chunks import Chunks, is_safe_split
from tabloom.llm.text.packed_memo import PackedCache

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize
CHUNKS_PER_CALL = 128


class ChunkEncoder:
    """A caching encoder that matches the library's whole-text ids without special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = pa.array([np.array([end_id], ID_TYPE).tobytes()])
        self._memo = PackedCache()
        # A regular token's vocabulary string has one character per byte that it represents.
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        sizes |= {
            i: len(token.content.encode())
            for i, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
        )

    def encode(self, texts: Sequence[bytes]) -> tuple[pa.Buffer, np.ndarray]:
        """Return a buffer of all token ids, with ``end_id`` appended to each text, and the id count per text."""
        chunks = Chunks.of(texts)
        ids = pa.concat_arrays(
            [self._memo.values(chunks.distinct, self._encode_chunks), self._end]
        )
        lengths = pc.binary_length(ids).to_numpy() // ID_BYTES
        joined = ids.take(np.insert(chunks.codes, chunks.first[1:], len(ids) - 1))
        return (
            joined.buffers()[2],
            segment_sums(lengths[chunks.codes], chunks.first) + 1,
        )

    def _encode_chunks(self, chunks: list[bytes]) -> pa.Array:
        """Encode chunks, batching adjacent ones into one tokenizer call where their boundary is a safe split."""
        joined = b"".join(chunks)
        offsets = lengths_to_offsets(
            np.fromiter(map(len, chunks), np.int64, len(chunks))
        )
        is_batch_start = ~is_safe_split(joined)[offsets]
        is_batch_start[::CHUNKS_PER_CALL] = True
        batch_offsets = offsets[is_batch_start].tolist()
        ids = np.fromiter(
            chain.from_iterable(
                self._ids(joined[a:b]) for a, b in pairwise(batch_offsets)
            ),
            ID_TYPE,
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return binary_array(ids, token_offsets * ID_BYTES)

    def _ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids
