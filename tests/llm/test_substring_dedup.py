"""Tests for substring deduplication against a brute-force index of all sliding windows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import pytest

from tabloom.llm import jobs
from tabloom.llm.substring_dedup import (
    deduplicate_substrings,
    remove_repeats,
    super_kmers,
)
from tabloom.llm.text.words import Words
from tests.llm.corpora import (
    collect_multiset,
    documents,
    apply_random_edits,
    generate_text,
    with_edge_case_rows,
    words_of,
    write_documents,
)


def corpus() -> list[tuple]:
    rng = random.Random(5)
    passage = generate_text(rng, 60)
    frequent_text = generate_text(rng, 40)
    texts = [
        f"{generate_text(rng, 30)} {apply_random_edits(rng, passage, n % 3)}\n{generate_text(rng, n)}"
        for n in range(40)
    ]
    return with_edge_case_rows(
        [
            *texts,
            *[frequent_text] * 30,
            generate_text(rng, 20_000) + " " + passage,
            "again " * 20,
            "ab " * 12,
        ]
    )


def reference_substring_dedup(rows: list[tuple], width: int) -> list[list[str]]:
    ranked_docs = [
        (math.inf if doc_id is None else doc_id, words_of(text))
        for doc_id, text in rows
    ]
    first_rank = {}
    for rank, words in sorted(ranked_docs):
        for start in range(len(words) - width + 1):
            first_rank.setdefault(tuple(words[start : start + width]), rank)
    retained_words = []
    for rank, words in ranked_docs:
        duplicate_starts = [
            i
            for i in range(len(words) - width + 1)
            if first_rank[tuple(words[i : i + width])] < rank
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        retained_words.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return retained_words


def test_job_matches_brute_force(spark, tmp_path):
    rows = corpus()
    expected = Counter(
        (
            doc_id,
            len(words_of(text)),
            len(words_of(text)) - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for (doc_id, text), retained in zip(rows, reference_substring_dedup(rows, 13))
    )
    assert (
        collect_multiset(jobs.substring_dedup(spark, write_documents(tmp_path, rows)))
        == expected
    )


@pytest.mark.parametrize("width", [2, 13])
def test_skew_handling_for_hot_minimizers_preserves_results(
    spark, tmp_path, many_partitions, width
):
    rows = corpus()
    results = deduplicate_substrings(
        documents(spark, tmp_path, rows), width, heavy_runs=3
    ).collect()
    expected = Counter(
        (doc_id, *retained)
        for (doc_id, _), retained in zip(rows, reference_substring_dedup(rows, width))
    )
    assert Counter((row.doc_id, *words_of(row.text)) for row in results) == expected
    assert all(
        row.n_removed == sum(stop - start for start, stop in row.removed)
        for row in results
    )


def test_super_kmers_cover_each_window_once_and_reduce_shuffle_size():
    words = Words([generate_text(random.Random(6), 5000).encode(), b"too short"])
    starts, stops, _ = super_kmers(words, 13)
    assert [
        i for start, stop in zip(starts, stops) for i in range(start, stop - 12)
    ] == list(range(5000 - 12))
    assert (stops - starts).sum() < 3.3 * 5000


def test_remove_repeats_preserves_whitespace_and_other_columns_and_drops_emptied_rows(
    spark, tmp_path
):
    rows = [
        (1, "a b c d"),
        (2, " x\n\ny a  b\tc z\n"),
        (3, "b c d"),
        (4, None),
        (5, "  "),
        (6, "a b"),
    ]
    docs_df = documents(spark, tmp_path, rows)
    deduped_df = remove_repeats(docs_df, 3)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(1, "a b c d"), (2, " x\n\ny z\n"), (4, None), (5, "  "), (6, "a b")]
    assert collect_multiset(deduped_df, "doc_id", "text", "spans") == Counter(
        (*row, "extra") for row in expected
    )
