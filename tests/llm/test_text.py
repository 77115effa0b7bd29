"""Property-based tests for the vectorized text helpers against pure Python reference implementations."""

from __future__ import annotations

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tabloom.llm.text.arrays import mix
from tabloom.llm.text.hash_index import HashIndex
from tabloom.llm.text.statistics import text_statistics
from tabloom.llm.text.words import Words
from tests.llm.corpora import words_of

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t\r",
    "a",
    "a b ",
    "\x00",
    "é",
    "#",
    "abcdefgh",
    "x y z w " * 3,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=6
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


def plain_statistics(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        start + i
        for start, window in enumerate(windows)
        if counts[window] > 1
        for i in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_word_offsets_hashes_and_passages_match_reference(texts):
    words = Words([text.encode() for text in texts])
    expected = [word for text in texts for word in words_of(text)]
    assert [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ] == expected
    assert (
        len(set(expected))
        == len(set(words.hashes))
        == len(set(zip(expected, words.hashes)))
    )
    has_words = words.counts > 0
    passages = words.passages(words.first[:-1][has_words], words.first[1:][has_words])
    assert passages == [
        " ".join(words_of(text)).encode() for text in texts if words_of(text)
    ]


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_distinct_shingle_counts_match_reference(texts):
    text_indices, _ = Words([text.encode() for text in texts]).shingles(5)
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in map(words_of, texts)
    ]
    assert np.bincount(text_indices, minlength=len(texts)).tolist() == list(
        map(len, shingle_sets)
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_text_statistics_match_reference(texts):
    actual = text_statistics([text.encode() for text in texts])
    assert list(zip(*actual.values())) == list(map(plain_statistics, texts))


def test_hash_index_finds_only_indexed_keys():
    keys = np.sort(mix(np.arange(50_000)))
    assert (HashIndex(keys).find(keys[::-1]) == np.arange(len(keys))[::-1]).all()
    assert (HashIndex(keys).find(mix(np.arange(50_000, 60_000))) == -1).all()
    assert HashIndex(keys[:0]).find(keys[:3]).tolist() == [-1] * 3
