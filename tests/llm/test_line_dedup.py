"""Tests for line deduplication against a reference implementation, and for sorted runs. All texts are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from contextlib import closing

import pytest

from tabloom.llm.lines.dedup import WHITESPACE, LineDedup
from tabloom.llm.lines.runs import SORTED_BUCKET_SCAN_CONF, SortedRuns
from tabloom.runtime.session import BROADCAST_BYTES_SETTING, overridden
from tests.llm.corpora import (
    collect_multiset,
    documents,
    lower_ascii,
    with_edge_case_rows,
)
from tests.support import get_executed_plan


def reference_line_dedup(rows: list[tuple], settings: LineDedup) -> Counter:
    def normalize(line: str) -> str:
        return lower_ascii(line.strip(WHITESPACE))

    split_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").split("\n"))
        for doc_id, text in rows
    ]
    docs_by_line = defaultdict(set)
    for _, doc_key, lines in split_docs:
        for line in lines:
            docs_by_line[normalize(line)].add(doc_key)
    frequent_lines = {
        line: docs
        for line, docs in docs_by_line.items()
        if len(docs) >= settings.min_documents
    }
    last_doc_by_line = {
        line: max(docs)
        for line, docs in frequent_lines.items()
        if len(line) >= settings.min_chars
    }
    results = Counter()
    for doc_id, doc_key, lines in split_docs:
        retained_lines = [
            line
            for line in lines
            if last_doc_by_line.get(normalize(line), doc_key) == doc_key
        ]
        results[
            doc_id,
            len(lines),
            len(lines) - len(retained_lines),
            "\n".join(retained_lines),
        ] += 1
    return results


@pytest.mark.parametrize(
    ("settings", "broadcast_bytes"),
    [
        (LineDedup(), 1 << 30),
        (LineDedup(min_chars=0, min_documents=2, n_batches=3, runs_per_level=2), 0),
    ],
)
def test_line_dedup_matches_reference(spark, tmp_path, settings, broadcast_bytes):
    rng = random.Random(12)
    boilerplate = [f"Stock line number {i} of the site" for i in range(120)]
    boilerplate += [
        "nineteen characters",
        "twenty characters ok",
        "🙂" * 19,
        "🙂" * 20,
        "É" * 20 + "A",
        "é" * 20 + "a",
    ] * 3

    def generate_line() -> str:
        text = rng.choice(boilerplate)
        return (
            rng.choice(["", " \t", " "])
            + rng.choice([text, lower_ascii(text)])
            + rng.choice(" \r\f")
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(9))) for _ in range(150)
    ]
    texts[::3] = [
        f"A menu that a third of all pages have\n{text}" for text in texts[::3]
    ]
    texts[5] = "\n".join(
        f"a very long page, line {i}\n{boilerplate[i % 120]}" for i in range(50_000)
    )
    rows = with_edge_case_rows(texts)
    with overridden(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        deduped_df = settings.cut(documents(spark, tmp_path, rows))
    assert collect_multiset(
        deduped_df.selectExpr("doc_id", "n_lines", "size(dropped)", "text")
    ) == reference_line_dedup(rows, settings)
    assert not any(
        table.name.startswith("tabloom_run") for table in spark.catalog.listTables()
    )


def test_remove_keeps_all_occurrences_in_last_document_and_preserves_other_columns(
    spark, tmp_path
):
    notice = "All rights are reserved here"
    quote = "Only two documents have this"
    rows = [
        (1, notice),
        (2, f"{quote}\n {notice.upper()}\n{quote}\n"),
        (3, f"{notice}\n{quote}\n{notice}"),
        (4, None),
    ]
    docs_df = documents(spark, tmp_path, rows).selectExpr("*", "'mine' AS dropped")
    deduped_df = LineDedup(n_batches=1).remove(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(1, ""), (2, f"{quote}\n{quote}\n"), *rows[2:]]
    assert collect_multiset(deduped_df, "doc_id", "text", "dropped") == Counter(
        (*row, "mine") for row in expected
    )


def test_runs_are_compacted_by_level_reopened_and_joined_without_reshuffling(
    spark, tmp_path
):
    def make_batch(batch_id: int):
        return spark.range(0, 10 * batch_id + 10).selectExpr(
            "hash(id) + 0L AS high", "id AS low", f"{batch_id}L AS doc"
        )

    with closing(
        SortedRuns(spark, str(tmp_path), n_buckets=2, runs_per_level=2)
    ) as runs:
        assert [runs.add(make_batch(batch_id)).count() for batch_id in range(3)] == [
            10,
            10,
            10,
        ]
    # Simulate an incomplete run left by an interrupted write.
    (tmp_path / f"run-3-4-in-2-{'0' * 32}").mkdir()
    with closing(SortedRuns(spark, str(tmp_path), runs_per_level=2)) as runs:
        assert [runs.add(make_batch(batch_id)).count() for batch_id in (3, 4)] == [
            10,
            10,
        ]
        assert [run[:2] for run in runs.runs] == [(0, 4), (4, 5)]
        assert collect_multiset(runs.entries(), "low", "doc") == Counter(
            (i, i // 10) for i in range(50)
        )
        with overridden(spark, SORTED_BUCKET_SCAN_CONF):
            plan = get_executed_plan(runs.unseen(make_batch(5)))
    assert [
        plan.count(operator) for operator in ("SortMergeJoin", "Exchange", "Sort [")
    ] == [2, 1, 1]
