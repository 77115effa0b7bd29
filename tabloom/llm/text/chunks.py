"""Split texts into chunks that a byte-level tokenizer encodes independently, so each is encoded only once.

The byte-level pre-tokenizer regex never joins a non-whitespace character to the whitespace after it, and later
matches do not depend on the preceding text. A chunk is therefore a word with its leading whitespace.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import islice
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np

from tabloom.llm.text.arrays import binary_array, lengths_to_offsets
from tabloom.llm.text.words import byte_class_table

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_CACHE_ENTRIES = 600_000
MAX_CACHED_CHUNK_BYTES = 48

ASCII_WHITESPACE = byte_class_table(rb"[\x20\x09-\x0D]")
# The second-to-last byte of every non-ASCII whitespace character is one of these.
MAY_BE_WIDE_SPACE = np.frombuffer(byte_class_table(rb"[\x80\x81\x9A\xA0\xC2]"), bool)

Value = TypeVar("Value")


def read_tokenizer(path: str | None = None) -> str:
    """Read the JSON of a byte-level BPE tokenizer, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    Raises ``ValueError`` if splitting at whitespace could change the tokenizer's output.
    """
    if path is None and TOKENIZER_FOLDER_VARIABLE not in os.environ:
        raise ValueError(f"Give a tokenizer file, or set {TOKENIZER_FOLDER_VARIABLE}")
    path = path or os.path.join(
        os.environ[TOKENIZER_FOLDER_VARIABLE], DEFAULT_TOKENIZER
    )
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    unsupported_options = (
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["content"].split() != [token["content"]]
            for token in config.get("added_tokens", [])
        ),
    )
    if model.get("type") != "BPE" or not is_byte_level or any(unsupported_options):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


def is_safe_split(text: bytes) -> np.ndarray:
    """Flag each offset in ``[0, len(text)]`` where ASCII whitespace follows a non-whitespace character."""
    data = np.frombuffer(text, np.uint8)
    is_space = np.frombuffer(text.translate(ASCII_WHITESPACE), bool)
    before_space = np.flatnonzero(is_space[1:] > is_space[:-1])
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[before_space + 1] = (data[before_space] < 0x80) | ~MAY_BE_WIDE_SPACE[
        data[before_space - 1]
    ]
    return is_safe


@dataclass(frozen=True)
class Chunks:
    """Dictionary-encoded chunks of a batch of texts.

    Text ``t`` is the concatenation of ``distinct[c]`` for ``c`` in ``codes[first[t]:first[t + 1]]``.
    """

    distinct: list[bytes]
    codes: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Chunks:
        """Split UTF-8 texts into chunks, substituting the replacement character for invalid bytes."""
        texts = [text.decode(errors="replace").encode() for text in texts]
        joined = b"".join(texts)
        text_offsets = lengths_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts))
        )
        is_boundary = is_safe_split(joined)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        encoded = binary_array(joined, chunk_offsets).dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(
            distinct,
            encoded.indices.to_numpy(),
            np.searchsorted(chunk_offsets, text_offsets),
        )


class ChunkCache(Generic[Value]):
    """A bounded cache keyed by short chunks.

    When full, it evicts the newest half of its entries, since frequent chunks tend to be seen first.
    """

    def __init__(self) -> None:
        self._known: dict[bytes, Value] = {}

    def values(
        self, chunks: Sequence[bytes], compute: Callable[[list[bytes]], Iterable[Value]]
    ) -> list[Value]:
        """Return the value for each chunk, calling ``compute`` on the cache misses."""
        values = list(map(self._known.get, chunks))
        miss_indices = [i for i, value in enumerate(values) if value is None]
        uncached_chunks = list(map(chunks.__getitem__, miss_indices))
        for i, chunk, value in zip(
            miss_indices, uncached_chunks, compute(uncached_chunks), strict=True
        ):
            values[i] = value
            if len(chunk) <= MAX_CACHED_CHUNK_BYTES:
                self._known[chunk] = value
        if len(self._known) > MAX_CACHE_ENTRIES:
            self._known = dict(islice(self._known.items(), MAX_CACHE_ENTRIES // 2))
        return values
