"""Per-text word, symbol and repetition counts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tabloom.llm.text.arrays import span_mask, is_duplicated, mix, segment_sums
from tabloom.llm.text.words import Words

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
# Whitespace and UTF-8 continuation bytes. Every other byte starts a character of a word.
NON_CHARACTER_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


def text_statistics(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    """Compute the counts listed in ``STATISTICS`` for each text."""
    words = Words(texts)
    starts, hashes = words.windows(REPEAT_WINDOW)
    repeat_starts = starts[
        is_duplicated(hashes + mix(np.arange(len(texts)))[words.owners[starts]])
    ]
    counts = (
        words.counts,
        [len(text.translate(None, NON_CHARACTER_BYTES)) for text in texts],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        segment_sums(
            span_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words)),
            words.first,
        ),
    )
    return {
        name: np.asarray(values, np.int64) for name, values in zip(STATISTICS, counts)
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))
