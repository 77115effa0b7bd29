"""Tests for token counting and sequence packing, using the tokenizers library as the reference."""

from __future__ import annotations

import json
import math
import os
import random
import zlib
from collections import Counter, defaultdict
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tabloom.llm import jobs
from tabloom.llm.packing import BestFitPacker, pack_documents, pack_pieces
from tabloom.llm.text.chunks import Chunks, read_tokenizer
from tabloom.llm.text.encoder import ChunkEncoder
from tabloom.llm.text.packed_memo import PackedCache
from tabloom.llm.token_counts import TokenCounter, count_merges
from tabloom.runtime.frames import create_local_dataframe
from tests.llm.corpora import (
    collect_multiset,
    documents,
    generate_text,
    with_edge_case_rows,
    write_documents,
)

FRAGMENTS = [
    *" \n\t\r\v'sa1.é日🙂 \u0085 　 ᠎\x1c\x00àÀ",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def corpus() -> list[tuple]:
    rng = random.Random(3)
    texts = [generate_text(rng, int(rng.lognormvariate(5, 1.2))) for _ in range(150)]
    return with_edge_case_rows(
        [*texts, " a" * 2047, " a" * 4095, generate_text(rng, 250_000)]
    )


def test_chunking_preserves_token_ids_and_counts(encode):
    rng = random.Random(0)
    tokenizer_json = read_tokenizer()
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(3000)]
    expected = list(map(encode, texts))
    ids, sizes = ChunkEncoder(tokenizer_json, 7).encode(
        [text.encode() for text in texts]
    )
    assert np.frombuffer(ids, "<u4", sizes.sum()).tolist() == [
        token for tokens in expected for token in (*tokens, 7)
    ]

    ranks = {
        tuple(pair): rank
        for rank, pair in enumerate(json.loads(tokenizer_json)["model"]["merges"])
    }
    counter = TokenCounter(ranks, ["<|endoftext|>"])
    chunks = Chunks.of([text.encode() for text in texts])
    counts = np.array([counter.count(chunk.decode()) for chunk in chunks.distinct])[
        chunks.codes
    ]
    assert [part.sum() for part in np.split(counts, chunks.first[1:-1])] == list(
        map(len, expected)
    )


def test_cached_chunks_return_same_token_ids(encode):
    rng = random.Random(1)
    encoder = ChunkEncoder(read_tokenizer(), 0)
    texts = [generate_text(rng, 200) for _ in range(5)]
    for text in [*texts, "", *texts]:
        ids, (size,) = encoder.encode([text.encode()])
        assert np.frombuffer(ids, "<u4", size).tolist() == [*encode(text), 0]


@pytest.mark.parametrize(
    ("max_entries", "value_copies"), [(1, 1), (20, 0), (20, 40), (5000, 2)]
)
def test_cache_handles_collisions_and_eviction(max_entries, value_copies):
    rng = random.Random(2)
    cache = PackedCache(max_entries)
    miss_counts = Counter()

    def compute(keys):
        miss_counts.update(keys)
        return pa.array([key[::-1] * value_copies for key in keys], pa.binary())

    key_pool = [b"", b"x" * 500, *(str(i).encode() for i in range(300))]
    for keys in [
        [],
        [b"first"],
        *([*rng.choices(key_pool, k=rng.randrange(40)), b"first"] for _ in range(200)),
    ]:
        assert cache.values(keys, compute).to_pylist() == [
            key[::-1] * value_copies for key in keys
        ]
    assert miss_counts[b"first"] == 1 or max_entries == 1 or value_copies == 40


def test_merges_apply_by_rank_then_left_to_right():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges("", {}) == count_merges("a", {}) == 0


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_counts(spark, tmp_path, encode):
    rows = corpus()
    expected = [
        (key, len((text or "").encode()), len(encode(text)), len(encode(text)) > 1024)
        for key, text in rows
    ]
    assert collect_multiset(
        jobs.token_counts(spark, write_documents(tmp_path, rows))
    ) == Counter(expected)


def test_best_fit_selects_tightest_bin_and_closes_fullest():
    packer = BestFitPacker(capacity=10, open_bins=2)
    assert [packer.place(length) for length in (6, 7, 2)] == [(0, 0), (1, 0), (1, 7)]
    # Opening a third bin closes bin 1, which would otherwise be an exact fit for the item of length 1.
    assert [packer.place(length) for length in (5, 1, 3, 10)] == [
        (2, 0),
        (0, 6),
        (0, 7),
        (3, 0),
    ]
    assert packer.n_open == 1
    with pytest.raises(ValueError):
        packer.place(11)


def test_packing_with_open_bin_limit_matches_reference(spark):
    rng, open_bins, n_bins, n_closed, expected = random.Random(5), [], 0, 0, []
    lengths = [rng.randint(1, 50) for _ in range(2000)]
    for length in lengths:
        # Ties on free space go to the most recently used bin, both when placing an item and when closing a bin.
        candidates = [entry for entry in reversed(open_bins) if entry[0] >= length]
        free_space, bin_id = min(candidates, key=itemgetter(0), default=(50, n_bins))
        open_bins, n_bins = [entry for entry in open_bins if entry[1] != bin_id], max(
            n_bins, bin_id + 1
        )
        expected.append((bin_id, 50 - free_space))
        if free_space > length:
            if len(open_bins) == 4:
                open_bins.remove(min(reversed(open_bins), key=itemgetter(0)))
                n_closed += 1
            open_bins.append((free_space - length, bin_id))
    pieces = create_local_dataframe(
        spark, enumerate(lengths), "doc_id bigint, length bigint"
    ).selectExpr("*", "0 AS piece")
    packed = sorted(pack_pieces(pieces, capacity=50, open_bins=4).collect())
    assert [
        (row.sequence_id, row.offset) for row in packed
    ] == expected and n_closed > 500


def test_packs_every_token_once_into_nearly_full_sequences(spark, tmp_path, encode):
    rows, expected = corpus(), Counter()
    for key, text in rows:
        ids = np.array([*encode(text), 0], "<u4")
        bounds = [0, *range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)]
        expected.update(
            (key, n, a, b - a, zlib.crc32(ids[a:b]))
            for n, (a, b) in enumerate(zip(bounds, bounds[1:]))
        )
    pieces = jobs.best_fit_packing(spark, write_documents(tmp_path, rows)).collect()
    assert Counter(piece[:5] for piece in pieces) == expected

    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths.values()) / 2048) + 1


def test_documents_round_trip_through_packing(spark, tmp_path, encode, many_partitions):
    rng = random.Random(4)
    texts = [generate_text(rng, rng.randrange(15)) for _ in range(80)]
    restored = {}
    for row in pack_documents(
        documents(spark, tmp_path, list(enumerate(texts))), 64, end_id=50256
    ).collect():
        assert row.n_tokens == len(row.ids) // 4 <= 64
        pieces = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        restored |= {key: ids.tolist() for key, ids in zip(row.doc_ids, pieces)}
    assert restored == {key: [*encode(text), 50256] for key, text in enumerate(texts)}
