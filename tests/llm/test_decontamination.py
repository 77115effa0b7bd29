"""Test benchmark contamination detection against exact containment for every item-document pair."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tabloom.llm import jobs
from tabloom.llm.decontamination import find_contamination, remove_contaminated
from tabloom.runtime.frames import create_local_dataframe
from tabloom.runtime.session import BROADCAST_BYTES_SETTING, overridden
from tests.llm.corpora import (
    collect_multiset,
    documents,
    apply_random_edits,
    generate_text,
    with_edge_case_rows,
    write_documents,
    write_table,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


@pytest.mark.parametrize("broadcast_limit", [1 << 20, 0])
def test_benchmark_leaks_match_brute_force(spark, tmp_path, broadcast_limit):
    rng = random.Random(15)
    questions = [
        generate_text(rng, n_words, 5000)
        for n_words in (5, 6, 8, 12, 20, 33, 60, 61, 150, 400)
    ]
    variants = [
        apply_random_edits(rng, question, n * len(question) // 250)
        for question in questions
        for n in range(8)
    ]
    texts = [
        f"{generate_text(rng, 50)} {variant} {generate_text(rng, n % 8)}"
        for n, variant in enumerate(variants)
    ]
    segments = questions[8][:400], generate_text(rng, 20_000), questions[8][400:]
    rows = with_edge_case_rows(
        [
            *texts,
            " ".join(segments),
            questions[4].upper().replace(" ", "%, "),
            generate_text(rng, 500),
        ]
    )
    items = [
        *enumerate(questions),
        (0, questions[0]),
        (None, questions[3]),
        (20, "two, words"),
        (21, None),
        (22, "?!"),
    ]

    expected = Counter()
    for item_id, question in set(items):
        width = next(
            (width for width in range(5, 0, -1) if shingles(question, width)), 0
        )
        item_shingles = shingles(question, width)
        for doc_id, text in rows:
            if width and 4 * (
                n_shared := len(item_shingles & shingles(text, width))
            ) >= 3 * len(item_shingles):
                expected[
                    doc_id,
                    item_id,
                    len(item_shingles),
                    n_shared,
                    n_shared / len(item_shingles),
                ] += 1
    assert any(0.75 <= row[-1] < 0.8 for row in expected) and len(expected) < len(texts)

    write_documents(tmp_path, rows)
    folder = write_table(tmp_path, "benchmark", items, ["item_id", "text"])
    with overridden(spark, {BROADCAST_BYTES_SETTING: broadcast_limit}):
        assert collect_multiset(jobs.benchmark_leaks(spark, folder)) == expected


def test_removes_only_contaminated_row_for_duplicate_id(spark, tmp_path):
    df = documents(
        spark,
        tmp_path,
        [(1, "a b c d e f"), (1, "clean"), (None, "x A b c d e f"), (2, None)],
    )
    clean_df = remove_contaminated(
        df,
        create_local_dataframe(spark, [(0, "a b c d e f")], "item_id int, text string"),
    )
    assert clean_df.dtypes == df.dtypes
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(
        [(1, "clean"), (2, None)]
    )


def test_page_quoting_entire_benchmark_matches_all_items_meeting_threshold(spark):
    # Synthetic items with a common prefix. The page omits the last 4 of 16 shingles of even items, and 5 of odd items.
    items = [
        ["which", "of", "these", "is", "true", *(f"w{n}x{i}" for i in range(15))]
        for n in range(4000)
    ]
    page = " ".join(
        word for n, words in enumerate(items) for word in words[: -4 - n % 2]
    )
    benchmark_df = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), "item_id bigint, text string"
    )
    pages_df = spark.createDataFrame(
        [(7, page), (8, "which of these is true")], "doc_id bigint, text string"
    )
    matches_df = find_contamination(pages_df, benchmark_df)
    assert matches_df.columns == [
        "doc_id",
        "item_id",
        "item_shingles",
        "shared_shingles",
        "containment",
    ]
    assert sorted(map(tuple, matches_df.collect())) == [
        (7, n, 16, 12, 0.75) for n in range(0, 4000, 2)
    ]
