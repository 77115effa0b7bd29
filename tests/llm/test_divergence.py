"""Test the source audit against a pure-Python reference implementation. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tabloom.llm import divergence
from tabloom.llm.divergence import SourceAudit
from tabloom.runtime.frames import create_local_dataframe
from tabloom.runtime.session import BROADCAST_BYTES_SETTING, overridden
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_multiset, lower_ascii


def build_reference_report(rows: list[tuple], audit: SourceAudit) -> Counter:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    report = Counter()
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_smoothed_probs(
        term_counts: Counter, vocab: list[str]
    ) -> dict[str, int]:
        total = sum(term_counts[term] + 1 for term in vocab)
        return {term: 1 + 10**9 * (term_counts[term] + 1) // total for term in vocab}

    for lang, by_source in counts.items():
        vocab = [
            term
            for term, n_documents in doc_freqs[lang].items()
            if n_documents >= audit.min_documents
        ]
        baseline = compute_smoothed_probs(sum(by_source.values(), Counter()), vocab)
        source_probs = {
            source: compute_smoothed_probs(term_counts, vocab)
            for source, term_counts in by_source.items()
        }
        for source, p in source_probs.items():
            others = {other: q for other, q in source_probs.items() if other != source}
            pairs = {
                other: sum((p[term] - q[term]) ** 2 // q[term] for term in vocab)
                for other, q in others.items()
            }
            overrepresented = [
                term
                for term in vocab
                if by_source[source][term] and p[term] > baseline[term]
            ]
            terms = {
                term: (p[term] - baseline[term]) ** 2 // baseline[term]
                for term in overrepresented
            }
            for section, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, audit.top_terms),
            ):
                ranked = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )[:limit]
                report.update(
                    (lang, source, section, item, scores[item], rank)
                    for rank, item in enumerate(ranked, 1)
                )
    return report


@pytest.mark.parametrize(
    ("audit", "broadcast_bytes"),
    [
        (SourceAudit(), 1 << 30),
        (SourceAudit(2, 4, groups_per_block=2, terms_per_block=9), 0),
    ],
)
def test_report_matches_reference_regardless_of_block_size(
    spark, audit, broadcast_bytes
):
    rng = random.Random(13)
    words = [
        "".join(rng.choices("abAÉé日～🙂", k=rng.randint(1, 3))) for _ in range(150)
    ]

    def make_text(n_words: int) -> str:
        return "".join(
            word + rng.choice(" \n_9`{@")
            for word in rng.choices(words, range(150), k=n_words)
        )

    sources = ["hot"] * 4 + [*"abcde", "É", "", None]
    rows = [
        (rng.choice(["en", "en", None, ""]), rng.choice(sources), make_text(12))
        for _ in range(200)
    ]
    rows += [("en", "odd", text) for text in EDGE_CASE_TEXTS] * 3 + [
        ("en", "silent", None),
        ("en", "long", make_text(300_000)),
    ]
    rows += [
        ("bare", "one", "once"),
        ("bare", "other", "123"),
        *[("lone", "only", "same words")] * 3,
    ]
    df = create_local_dataframe(
        spark, rows, "lang string, source string, text string"
    ).selectExpr("*", "1 AS term", "2 AS p")
    with overridden(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        report = collect_multiset(audit.report(df.repartition(3)))
    assert report == build_reference_report(rows, audit)
    assert report["bare", "one", "pair", "other", 0, 1] == 1


def test_smoothed_probability_is_exact_for_large_counts(spark):
    counts_df = create_local_dataframe(
        spark,
        [(10**13, 3 * 10**13 + 1, 2)],
        "count bigint, total bigint, n_terms bigint",
    )
    assert (
        counts_df.select(divergence._smoothed_probability("count", "total")).first()[0]
        == 1 + 10**9 // 3
    )
