"""Tests for hard-negative mining against brute-force all-pairs scoring. All vectors are synthetic."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabloom.llm.negatives.mining import FULL_SCORE_RANGE, NegativeMiner
from tabloom.llm.negatives.threshold_search import ScoreWindow, SortedLists
from tabloom.runtime.frames import create_local_dataframe
from tabloom.runtime.session import TASK_BYTES_SETTING, overridden
from tests.llm.corpora import collect_multiset

SCHEMA = "vec_id bigint, label string, embedding array<double>"


def mine_reference_negatives(
    rows: list[tuple], miner: NegativeMiner, anchor_step: int
) -> Counter:
    valid_rows = [
        row
        for row in rows
        if None not in row and all(x is not None and math.isfinite(x) for x in row[2])
    ]
    quantized = {
        vec_id: (label, [math.floor(256 * x) for x in xs])
        for vec_id, label, xs in sorted(valid_rows, reverse=True)
    }
    triplets = Counter()
    for anchor in (vec_id for vec_id in quantized if vec_id % anchor_step == 0):
        label, vector = quantized[anchor]
        scores = {
            vec_id: sum(a * b for a, b in zip(vector, other))
            for vec_id, (_, other) in quantized.items()
            if vec_id != anchor
        }
        ranked = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        for positive in [vec_id for vec_id in ranked if quantized[vec_id][0] == label][
            : miner.n_positives
        ]:
            low, high = (
                miner.min_percent * scores[positive],
                miner.max_percent * scores[positive],
            )
            candidates = [
                vec_id
                for vec_id in ranked
                if quantized[vec_id][0] != label and low <= 100 * scores[vec_id] <= high
            ]
            for rank, negative in enumerate(candidates[: miner.n_negatives], 1):
                triplets[
                    anchor, positive, rank, negative, scores[positive], scores[negative]
                ] += 1
    return triplets


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.integers(0, 1 << 32),
    st.integers(0, 600),
    st.integers(1, 4),
    st.sampled_from([1, 3, 50]),
)
def test_threshold_search_finds_top_k_per_score_window(seed, n_rows, n_dims, max_abs):
    rng = np.random.default_rng(seed)
    anchor, *vectors = rng.integers(-max_abs, max_abs + 1, (n_rows + 1, n_dims))
    vectors = np.reshape(vectors, (n_rows, n_dims)).astype(np.int64)
    eligible = rng.random(n_rows) < 0.8
    bounds = [
        FULL_SCORE_RANGE,
        *rng.integers(-(max_abs**2), 2 * max_abs**2, (2, 2)).tolist(),
    ]
    scores = vectors @ anchor
    for window_bounds in (bounds[:1], bounds):
        windows = [ScoreWindow(low, high, 3) for low, high in window_bounds]
        SortedLists(vectors).search(anchor, windows, eligible)
        for window, (low, high) in zip(windows, window_bounds):
            candidates = [
                row
                for row in range(n_rows)
                if eligible[row] and low <= scores[row] <= high
            ]
            assert (
                window.rows.tolist()
                == sorted(candidates, key=lambda row: -scores[row])[:3]
            )


def test_threshold_search_terminates_early_in_low_dimensions():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3))
    n_scored = SortedLists(vectors).search(
        np.array([5, -3, 0]), [ScoreWindow(*FULL_SCORE_RANGE, 5)], np.ones(20_000, bool)
    )
    assert n_scored < 3000


@pytest.mark.parametrize(
    ("miner", "task_bytes"),
    [(NegativeMiner(), 1 << 26), (NegativeMiner(2, 7, 33, 120), 3000)],
)
def test_mined_triplets_match_brute_force(spark, miner, task_bytes):
    rng = np.random.default_rng(11)
    vectors = (rng.integers(-6, 7, (300, 4)) / 300).tolist()
    vectors[::3] = [[0.01, -0.01, 0.02, 0.0]] * 100
    rows = [
        (i - 20, "aabc"[rng.integers(4)], vector) for i, vector in enumerate(vectors)
    ]
    rows += [
        (300, "a", [0.0] * 4),
        (305, "b", []),
        (310, "c", [0.02]),
        (315, "alone", [1.0] * 4),
    ]
    rows += [(320, "a", [2e6] * 4), (325, "far", [1.0] * 4), (326, "far", [-1.0] * 4)]
    rows += [(330, None, [1.0]), (335, "a", None), (None, "a", [1.0])]
    rows += [
        (340, "a", [1.0, None]),
        (345, "a", [math.nan]),
        (350, "b", [-math.inf]),
        rows[5],
        (10, "a", [-0.5] * 4),
    ]
    embeddings_df = create_local_dataframe(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS tile", "'x' AS is_anchor", "2 AS score"
    )
    with overridden(spark, {TASK_BYTES_SETTING: task_bytes}):
        triplets = collect_multiset(
            miner.mine(embeddings_df.repartition(3), F.col("vec_id") % 5 == 0)
        )
    assert triplets == mine_reference_negatives(rows, miner, 5) and len(triplets) > 500


def test_mine_raises_on_int64_score_overflow(spark):
    embeddings_df = create_local_dataframe(
        spark, [(0, "a", [1e30]), (1, "a", [1e30])], SCHEMA
    )
    with pytest.raises(Exception, match="beyond 64 bits"):
        NegativeMiner().mine(embeddings_df, F.lit(True))
