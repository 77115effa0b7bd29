"""Tests for exact phrase matching and fuzzy notice matching in license scans. All notices are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

from tabloom.llm import jobs
from tabloom.llm.license_templates import BASE_PHRASES, Template
from tabloom.llm.licenses import find_best_alignment, scan_licenses
from tabloom.runtime.session import BROADCAST_BYTES_SETTING, overridden
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    lower_ascii,
    generate_text,
    with_edge_case_rows,
    write_documents,
)


def test_base_phrases_match_naive_search(spark, tmp_path):
    rng = random.Random(12)
    fragments = [
        "CC",
        "by",
        "cc-BY",
        "general public",
        "License.",
        "All\nrights",
        "reserved",
        "byé",
        "x_",
        "nc",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(200)]
    rows = with_edge_case_rows(
        [*texts, "cc by " * 500, generate_text(rng, 30_000) + " cc by", "cc", "by"]
    )
    expected = Counter()
    for doc_id, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        phrases = [(label, phrase.split()) for label, phrase, _ in BASE_PHRASES]
        matches = {
            i: label
            for i in range(len(words))
            for label, terms in phrases
            if words[i : i + len(terms)] == terms
        }
        match_bounds = min(matches, default=None), max(matches, default=None)
        expected[
            doc_id,
            len(words),
            len(matches),
            *match_bounds,
            ",".join(sorted(set(matches.values()))),
        ] += 1
    results = jobs.license_scan(spark, write_documents(tmp_path, rows)).collect()
    assert Counter(row[:6] for row in results) == expected
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in results
    )
    assert all(row.score == bool(row.labels) for row in results)
    assert any("cc-by-nc" in row.labels for row in results)


def min_substring_edit_distance(pattern: list[str], text: list[str]) -> int:
    """Return the minimum word-level Levenshtein distance between the pattern and any substring of the text."""
    row = [0] * (len(text) + 1)
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (word != pattern_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def test_alignment_counts_word_edits():
    assert find_best_alignment(b"a b c".split(), b"x a b c y".split()) == (0, 1, 4)
    assert find_best_alignment(b"a b c d e".split(), b"x x a b y c d e".split()) == (
        1,
        2,
        8,
    )
    assert find_best_alignment(b"a b c d e".split(), b"a b d e x".split()) == (1, 0, 4)
    assert find_best_alignment(b"a b".split(), [])[0] == 2


def test_voting_finds_same_notices_as_full_text_alignment(spark, tmp_path):
    rng = random.Random(13)
    notice = " ".join(f"term{i}" for i in range(25))
    texts = [
        f"{generate_text(rng, n % 30)} {apply_random_edits(rng, notice, n % 14)} {generate_text(rng, n % 7)}"
        for n in range(120)
    ]
    rows = list(enumerate([*texts, f"{notice.upper()}, and again: {notice}"]))
    with overridden(spark, {BROADCAST_BYTES_SETTING: 0}):
        scanned_df = scan_licenses(
            documents(spark, tmp_path, rows), [Template("made-up", notice)]
        )
    hits = dict(scanned_df.select("doc_id", "notices").collect())
    distances = [
        min_substring_edit_distance(notice.split(), text.split()) for text in texts
    ]
    assert {0, 5, 6} <= set(distances)
    assert [[hit.score for hit in hits[doc_id]] for doc_id in range(120)] == [
        [1 - n / 25] * (n <= 5) for n in distances
    ]
    assert [(hit.start_word, hit.excerpt) for hit in hits[120]] == [
        (0, notice.upper()),
        (27, notice),
    ]
