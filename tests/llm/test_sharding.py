"""Tests that sharding assigns each row once, colocates groups, has contiguous slots and balances bytes, tokens and rows."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabloom.llm import jobs
from tabloom.llm.sharding import (
    DIMENSION_WEIGHTS,
    assign_shards,
    measure_documents,
    assign_vectors_to_bins,
    write_shards,
)
from tabloom.llm.text.chunks import read_tokenizer
from tests.llm.corpora import (
    collect_multiset,
    documents,
    with_edge_case_rows,
    write_documents,
)


def make_mixed_texts(count: int) -> list[str]:
    """Generate texts whose byte, word and row counts are far from proportional."""
    rng = random.Random(14)
    return [
        f"{n} " + ("x" * rng.choice([1, 4, 30]) + " ") * rng.choice([1, 10, 40])
        for n in range(count)
    ]


def test_bin_assignment_maximizes_dot_product_with_remaining_capacity():
    capacities = np.array([[0.5, 0.9, 0.1], [0.5, 0.1, 0.9], [0.1, 1.0, 1.0]])
    demands = np.array(
        [[0.2, 0.4, 0.0], [0.2, 0.0, 0.4], [0.01, 0.3, 0.3], [0.9, 0.0, 0.0]]
    )
    assert assign_vectors_to_bins(demands, capacities).tolist() == [0, 1, 2, 0]


def test_bin_assignment_matches_reference():
    demands = np.random.default_rng(9).random((400, 3)) ** 3 / 19
    capacities = [[1.0] * 3 for _ in range(5)]
    expected = []
    for demand in demands.tolist():
        total_free = [
            sum(max(capacity[axis], 0) for capacity in capacities) or 1
            for axis in range(3)
        ]
        scaled = [
            weight * size / total**2
            for weight, size, total in zip(DIMENSION_WEIGHTS, demand, total_free)
        ]
        scores = {
            n: sum(max(free, 0) * size for free, size in zip(capacity, scaled))
            for n, capacity in enumerate(capacities)
        }
        least_loaded = max(scores, key=lambda n: capacities[n][0])
        expected.append(
            max(
                (n for n in scores if capacities[n][0] >= demand[0]),
                key=scores.get,
                default=least_loaded,
            )
        )
        capacities[expected[-1]] = [
            free - size for free, size in zip(capacities[expected[-1]], demand)
        ]
    assert assign_vectors_to_bins(demands, np.ones((5, 3))).tolist() == expected


def test_job_assigns_every_row_and_colocates_duplicate_texts(spark, tmp_path):
    rows = with_edge_case_rows(make_mixed_texts(1500) + ["copy"] * 750)
    sharded_df = jobs.balanced_shards(spark, write_documents(tmp_path, rows))
    payloads = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes", None)
        for doc_id, data in payloads
    )
    assert (
        collect_multiset(
            sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )
    sharded_pdf = sharded_df.drop("doc_id").toPandas()
    assert sharded_pdf.groupby("text_crc32").shard.nunique().max() == 1
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )
    sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert sizes.index.tolist() == list(range(16)) and sizes.max() < 1.01 * sizes.min()


def test_job_token_counts_match_tokenizer(spark, tmp_path):
    rows = with_edge_case_rows([*make_mixed_texts(50), "a long text " * 100_000])
    tokenizer = Tokenizer.from_str(read_tokenizer())
    sharded_df = jobs.balanced_shards(spark, write_documents(tmp_path, rows))
    expected = Counter(
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    )
    assert collect_multiset(sharded_df, "doc_id", "n_tokens") == expected


def test_job_balances_tokens_uncorrelated_with_byte_and_word_counts(spark, tmp_path):
    rng = random.Random(15)
    tokenizer = Tokenizer.from_str(read_tokenizer())
    texts = [f"{n}{rng.choice(['the', '語']) * 200}" for n in range(1600)]
    tokens_per_shard = Counter()
    for row in jobs.balanced_shards(
        spark, write_documents(tmp_path, list(enumerate(texts)))
    ).collect():
        tokens_per_shard[row.shard] += len(
            tokenizer.encode(texts[row.doc_id], add_special_tokens=False)
        )
    assert max(tokens_per_shard.values()) < 1.03 * min(tokens_per_shard.values())


def test_parallel_assignment_balances_all_dimensions_regardless_of_partitioning(
    spark, tmp_path, many_partitions
):
    measured_df = measure_documents(
        documents(spark, tmp_path, list(enumerate(make_mixed_texts(4000))))
    )
    sharded_df = assign_shards(measured_df, 5, lane_groups=500)
    loads = (
        sharded_df.groupBy("shard")
        .agg(F.sum("size"), F.sum("n_tokens"), F.count("*"))
        .drop("shard")
        .toPandas()
    )
    assert (loads.max() < 1.03 * loads.min()).all()
    assert collect_multiset(
        assign_shards(measured_df.repartition(7), 5, lane_groups=500)
    ) == collect_multiset(sharded_df)


def test_oversized_group_is_written_to_dedicated_shard(spark, tmp_path, caplog):
    docs_df = documents(spark, tmp_path, list(enumerate(make_mixed_texts(900))))
    measured_df = measure_documents(
        docs_df, group=F.when(F.col("doc_id") >= 300, F.col("doc_id"))
    )
    write_shards(
        assign_shards(measured_df, 6, lane_groups=200), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    *others, largest = sorted(
        written_df.groupBy("shard")
        .agg(F.sum("size"), F.count("*"))
        .drop("shard")
        .collect()
    )
    assert largest[1] == 300 and sum(count for _, count in others) == 600
    assert others[-1][0] < 1.02 * others[0][0]
    assert "cannot be equal" in caplog.text
