"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tabloom.llm.jaccard.crowds import SkewHandler
from tabloom.llm.jaccard.join import JaccardJoin
from tabloom.llm.jaccard.prefix_tree import PrefixTree
from tabloom.runtime.frames import create_local_dataframe
from tabloom.runtime.workspace import workspace
from tests.llm.corpora import (
    collect_multiset,
    documents,
    apply_random_edits,
    lower_ascii,
    generate_text,
    with_edge_case_rows,
    words_of,
)

SMALL_TASKS = JaccardJoin(lane_weight=4000, heavy_documents=8)


def shingles(text: str | None) -> frozenset:
    words = words_of(lower_ascii(text))
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def meets_jaccard_threshold(left: frozenset, right: frozenset) -> bool:
    return bool(left) and 4 * len(left & right) >= 3 * len(left | right)


def make_texts() -> list[str]:
    """Generate variants above and below the threshold, a chain of successive edits, duplicates and boundary pairs."""
    rng = random.Random(7)
    base_text = generate_text(rng, 100)
    chain = [generate_text(rng, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [apply_random_edits(rng, base_text, rng.randrange(8)) for _ in range(70)]
    boundary_texts = [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("aabb", (16, 20, 15, 19))
    ]
    dissimilar = [f"{generate_text(rng, 40)} {base_text[:200]}" for _ in range(10)]
    texts = [
        *variants,
        *chain,
        *boundary_texts,
        *dissimilar,
        *[dissimilar[0].upper()] * 5,
        "two words",
        "Two Words too",
    ]
    return rng.sample(texts, len(texts))


def component_ids(rows: list[tuple]) -> list[int | None]:
    sets = [shingles(text) for _, text in rows]
    labels = [math.inf if doc_id is None else doc_id for doc_id, _ in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if meets_jaccard_threshold(sets[a], sets[b])
    ]
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return [None if label == math.inf else label for label in labels]


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(1, 3), Fraction(1)])
def test_prefix_tree_search_matches_brute_force(threshold):
    rng = np.random.default_rng(0)
    sets = [
        np.flatnonzero(np.append(rng.random(9) < 0.6, True)) * 13 for _ in range(150)
    ]
    sizes = np.array([len(tokens) + rng.integers(2) for tokens in sets])
    matches = PrefixTree(sets[:90], sizes[:90]).search(
        sets[60:], sizes[60:], 130, threshold
    )
    actual = {
        (member, probe + 60, n)
        for member, probes, overlaps in matches
        for probe, n in zip(probes, overlaps)
    }
    overlaps = {
        (a, b, len(set(sets[a]) & set(sets[b])))
        for a in range(90)
        for b in range(60, 150)
    }
    assert actual == {
        (a, b, n)
        for a, b, n in overlaps
        if n >= threshold * int(sizes[a] + sizes[b] - n)
    }


@pytest.mark.parametrize(
    "join", [JaccardJoin(), SMALL_TASKS], ids=["whole cells", "divided cells"]
)
def test_components_match_brute_force(spark, tmp_path, join):
    rows = with_edge_case_rows(make_texts())
    expected = Counter(
        (doc_id, len(shingles(text)), label)
        for (doc_id, text), label in zip(rows, component_ids(rows))
    )
    assert (
        collect_multiset(join.components(documents(spark, tmp_path, rows))) == expected
    )


def test_pairs_of_distinct_sets_match_brute_force(spark, tmp_path):
    sets = list(map(shingles, make_texts()))
    pairs_df, membership_df = SMALL_TASKS.pairs(
        documents(spark, tmp_path, list(enumerate(make_texts())))
    )
    assert dict(membership_df.collect()) == {
        doc_id: sets.index(shingle_set) for doc_id, shingle_set in enumerate(sets)
    }
    edges = [
        (a, b)
        for a, b in combinations(sorted(set(map(sets.index, sets))), 2)
        if meets_jaccard_threshold(sets[a], sets[b])
    ]
    assert collect_multiset(pairs_df) == Counter(
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in edges
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark, tmp_path):
    text = generate_text(random.Random(8), 80)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (8, None),
        (9, None),
        (7, "other"),
    ]
    docs_df = documents(spark, tmp_path, rows)
    deduped_df = JaccardJoin().drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in deduped_df.collect()) == [3, 7, 8, 9]


def make_boilerplate_pages(count: int) -> list[str]:
    """Generate pages by sampling 5 of 12 variable-length paragraphs, with a one-word edit in some pages."""
    rng = random.Random(9)
    paragraphs = [generate_text(rng, rng.randrange(25, 70)) for _ in range(12)]
    return [
        apply_random_edits(rng, " ".join(rng.sample(paragraphs, 5)), rng.randrange(2))
        for _ in range(count)
    ]


def test_boilerplate_page_components_match_brute_force(spark, tmp_path):
    rows = list(enumerate(make_boilerplate_pages(300)))
    expected = Counter(
        (doc_id, len(shingles(text)), label)
        for (doc_id, text), label in zip(rows, component_ids(rows))
    )
    assert (
        collect_multiset(
            JaccardJoin(lane_weight=15_000).components(documents(spark, tmp_path, rows))
        )
        == expected
    )


def split_into_subtrees(
    spark, sets: list[list[int]], sets_per_lane: int
) -> list[list[int]]:
    """Split a single cell of initially unconnected sets and return the node IDs in each resulting cell."""
    rows = [(node, len(tokens), tokens) for node, tokens in enumerate(sets)]
    sets_df = create_local_dataframe(
        spark, rows, "node bigint, size bigint, tokens array<bigint>"
    )
    members_df = sets_df.selectExpr(
        "0L AS cell", "node", "node AS label", "1L AS weight"
    )
    cells = defaultdict(list)
    with workspace(spark, "crowds") as tables:
        for row in (
            SkewHandler(sets_df, Fraction(3, 4), sets_per_lane, tables)
            .divided(members_df)
            .collect()
        ):
            cells[row.cell].append(row.node)
    return list(cells.values())


def test_skew_splitting_keeps_replication_near_linear_and_colocates_similar_sets(spark):
    rng, sets_per_lane = random.Random(10), 50
    paragraphs = [range(20 * i, 20 * i + rng.randrange(10, 13)) for i in range(24)]
    sets = [
        [token for paragraph in rng.sample(paragraphs, 6) for token in paragraph]
        for _ in range(2400)
    ]
    subset_cells = split_into_subtrees(spark, sets[:600], sets_per_lane)
    all_cells = split_into_subtrees(spark, sets, sets_per_lane)

    def count_replicas(cells: list[list[int]]) -> int:
        return sum(
            len(cell) * (2 * math.ceil(len(cell) / sets_per_lane) - 1) for cell in cells
        )

    assert count_replicas(all_cells) < min(
        7 * count_replicas(subset_cells), count_replicas([sets]) / 10
    )
    incidence = np.zeros((len(sets), 480))
    colocated = np.eye(len(sets), dtype=bool)
    for row, tokens in zip(incidence, sets):
        row[tokens] = 1
    for cell in all_cells:
        colocated[np.ix_(cell, cell)] = True
    similar = 7 * incidence @ incidence.T >= 3 * np.add.outer(
        incidence.sum(axis=1), incidence.sum(axis=1)
    )
    assert similar.sum() > len(sets) and colocated[similar].all()
