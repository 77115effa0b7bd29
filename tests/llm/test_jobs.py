"""Tests for the jobs on sample and empty tables, and for the pipeline on injected test cases."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tabloom.llm import jobs, sql
from tabloom.llm.packing import assemble_sequences
from tabloom.llm.text.chunks import read_tokenizer
from tabloom.runtime.workspace import materialize
from tests.llm.corpora import (
    collect_multiset,
    documents,
    apply_random_edits,
    generate_text,
    write_documents,
    write_table,
)
from tests.support import assert_same_table, data_dir, run_sql

FIRST_COLUMNS = {
    jobs.best_fit_packing: "doc_id piece:int start length ids_crc32 sequence_id offset",
    jobs.token_counts: "doc_id n_bytes n_tokens over_limit:boolean",
    jobs.substring_dedup: "doc_id n_words n_removed kept_sha256:string",
    jobs.url_verdicts: "page_id host:string path:string rule:string verdict:string",
    jobs.quality_rules: (
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed:boolean kept:boolean"
    ),
    jobs.warc_round_trip: "page_id payload_bytes payload_digest:string record_type:string refers_to",
    jobs.near_duplicates: "doc_id n_shingles component_id",
    jobs.license_scan: "doc_id n_words n_base first_word last_word base_labels:string labels:string score:double",
    jobs.balanced_shards: "doc_id size text_crc32 law:string shard:int slot grown_shard:int",
    jobs.benchmark_leaks: "doc_id item_id",
    jobs.hard_negatives: "anchor_id positive_id rank:int negative_id positive_score negative_score",
    jobs.line_dedup: "doc_id n_lines n_dropped kept_sha256:string",
    jobs.source_divergence: "lang:string source:string part:string item:string value rank:int",
}


@pytest.mark.parametrize(
    "name",
    [
        "substring_dedup",
        "near_duplicates",
        "benchmark_leaks",
        "line_dedup",
        "source_divergence",
    ],
)
def test_job_matches_reference_sql(spark, name):
    input_dir = data_dir("sf0.01")
    assert_same_table(
        getattr(jobs, name)(spark, input_dir).toArrow(),
        run_sql(input_dir, sql.load_statement(name)),
    )


@pytest.mark.parametrize("job", jobs.JOBS)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, job):
    write_table(tmp_path, "pages", [], ["page_id", "url", "html"])
    write_table(tmp_path, "benchmark", [], ["item_id", "text"])
    embeddings_df = spark.range(0).selectExpr(
        "id AS vec_id", "array(float(1)) AS embedding", "1 AS label"
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    result_df = job(
        spark,
        write_table(tmp_path, "documents", [], ["doc_id", "text", "lang", "source"]),
    )
    expected = [
        tuple(f"{column}:bigint".split(":")[:2])
        for column in FIRST_COLUMNS[job].split()
    ]
    assert result_df.dtypes[: len(expected)] == expected
    assert result_df.collect() == []


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path):
    rng = random.Random(16)
    texts = [generate_text(rng, 150, 3000) for _ in range(60)]
    question, passage, prefix = (
        generate_text(rng, size, 3000) for size in (30, 55, 100)
    )
    injected = {
        100: None,
        101: "spam " * 200,
        102: texts[0],
        103: apply_random_edits(rng, texts[1], 2),
        104: f"{generate_text(rng, 100, 3000)} {passage}",
        105: f"{prefix} {passage}",
        106: f"{generate_text(rng, 100, 3000)} {question}",
    }
    docs_df = documents(
        spark, tmp_path, [*enumerate(texts), (2, texts[2]), *injected.items()]
    )
    input_dir = write_table(tmp_path, "benchmark", [(0, question)], ["item_id", "text"])
    docs_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    remaining_ids = {*range(60), *injected}
    expected_dtypes = docs_df.dtypes
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{100, 101}, {102, 103}, set(), {106}]
    ):
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, input_dir), "stage"),
            remaining_ids - removed_ids,
        )
        assert (
            docs_df.dtypes == expected_dtypes
            and {row.doc_id for row in docs_df.collect()} == remaining_ids
        )

    expected = [*enumerate(texts), (104, injected[104]), (105, f"{prefix} ")]
    assert sorted(docs_df.select("doc_id", "text", "n_chars").collect()) == [
        (*row, len(row[1])) for row in expected
    ]
    packed_df = corpus_pipeline.run(spark, input_dir)
    piece_columns = ("doc_id", "piece", "start", "length", "ids_crc32")
    assert collect_multiset(packed_df, *piece_columns) == collect_multiset(
        jobs.packing_plan(docs_df), *piece_columns
    )

    tokenizer = Tokenizer.from_str(read_tokenizer())
    decoded = []
    for sequence in assemble_sequences(packed_df).collect():
        parts = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        assert sum(map(len, parts)) <= 2048 and all(ids[-1] == 0 for ids in parts)
        decoded += [
            (doc_id, tokenizer.decode(ids[:-1].tolist()))
            for doc_id, ids in zip(sequence.doc_ids, parts)
        ]
    assert sorted(decoded) == expected


def test_pipeline_preserves_very_long_document(spark, tmp_path):
    text = generate_text(random.Random(17), 200_000, 20_000)
    write_documents(tmp_path, [(1, text), (2, f"{text} and one more line")])
    packed_df = corpus_pipeline.run(
        spark, write_table(tmp_path, "benchmark", [], ["item_id", "text"])
    )
    ids = np.frombuffer(
        b"".join(piece.ids for piece in packed_df.orderBy("doc_id", "piece").collect()),
        "<u4",
    )
    assert Tokenizer.from_str(read_tokenizer()).decode(ids[:-1].tolist()) == text


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_documents(tmp_path, [])
    assert corpus_pipeline.run(
        spark, write_table(tmp_path, "benchmark", [(0, "a b")], ["item_id", "text"])
    ).isEmpty()
