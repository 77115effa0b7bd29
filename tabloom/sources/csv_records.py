"""Split CSV files into records in parallel, even when quoted fields contain line breaks.

Spark splits a file into byte ranges at line boundaries, but a range may start inside a quoted field. A first pass
computes each range's final quote state and record count for both possible start states. Chaining these small
summaries gives each range its actual start state and first record number, and a second pass extracts the records.
Only fragments of records that span a range or batch boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.runtime.session import get_core_count, overridden
from tabloom.runtime.tasks import ship_package, to_vector
from tabloom.runtime.workspace import materialize

# As in Python's csv module, a quote is special only at the start of a field, and text may follow the closing quote.
QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
FIELD_WITH_COMMA = rf'(?:"({QUOTED_TEXT})")?([^,]*+),'
ENDS_IN_QUOTES = rf'\A(?:(?:"{QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT}\z'

MIN_RANGES_SETTING = "spark.sql.files.minPartitionNum"
SUMMARY_SCHEMA = "file string, start bigint, range_id bigint, ends_inside array<boolean>, n_records array<bigint>"
FRAGMENT_SCHEMA = (
    "row_no bigint, start bigint, turn bigint, is_whole boolean, record binary"
)


class _RangeStart(NamedTuple):
    """Parser state at the start of a range: quote state, preceding records in its file and rows in earlier files."""

    is_inside: bool
    n_records: int
    file_no: int
    earlier_rows: int


def read_records(
    spark: SparkSession, path: str, multi_line: bool = True, line_sep: str = "\n"
) -> DataFrame:
    """Read a file or directory into ``row_no`` and raw ``record`` text, without the trailing line separator.

    Data rows are numbered from 0 across all files in name order. The first record of each file is its header, and
    headers are numbered from -1 downwards. Empty lines are skipped. A file that ends inside quotes raises an error,
    as does any line that ends inside quotes when ``multi_line`` is false.
    """
    ship_package(spark)
    record = F.col("record")
    # Pin the partition count so both passes see the same ranges, even if executors are added or removed.
    with overridden(
        spark,
        {
            MIN_RANGES_SETTING: spark.conf.get(MIN_RANGES_SETTING, None)
            or get_core_count(spark)
        },
    ):
        lines_df = _annotate_lines(spark.read.text(path, lineSep=line_sep), multi_line)
        summaries = (
            lines_df.drop("line")
            .mapInArrow(_summarise_ranges, SUMMARY_SCHEMA)
            .collect()
        )
        range_starts = spark.sparkContext.broadcast(
            dict(_compute_range_starts(summaries))
        )
        fragments_df = lines_df.drop("file").mapInArrow(
            lambda batches: _split_into_fragments(
                batches, range_starts.value, line_sep.encode()
            ),
            FRAGMENT_SCHEMA,
        )
        fragments_df = materialize(fragments_df, "csv-records").withColumn(
            "record", record.cast("string")
        )

    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("start", "turn", "record"))
    )["record"]
    reassembled_df = (
        fragments_df.where("NOT is_whole")
        .groupBy("row_no")
        .agg(F.array_join(sorted_fragments, line_sep).alias("record"))
    )
    records_df = (
        fragments_df.where("is_whole")
        .select(*reassembled_df.columns)
        .union(reassembled_df)
    )
    without_trailing_cr = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    return records_df.withColumn("record", without_trailing_cr)


def parse_record_fields(record: Column) -> Column:
    """Split a complete record into an array of fields, unquoted but otherwise unchanged."""
    terminated = F.concat(record, F.lit(","))
    pattern = F.lit(FIELD_WITH_COMMA)
    quoted_parts, unquoted_parts = (
        F.regexp_extract_all(terminated, pattern, group) for group in (1, 2)
    )
    fields = F.zip_with(
        quoted_parts,
        unquoted_parts,
        lambda text, rest: F.concat(F.replace(text, F.lit('""'), F.lit('"')), rest),
    )
    return F.when(record.contains('"'), fields).otherwise(F.split(record, ","))


def _annotate_lines(text_df: DataFrame, multi_line: bool) -> DataFrame:
    """Annotate each line with its byte range and whether it ends inside quotes, for both possible start states."""
    line = F.col("value")
    has_quote = F.col("value").contains('"')
    opens_quote = has_quote & line.rlike(ENDS_IN_QUOTES)
    if not multi_line:
        opens_quote = F.when(
            opens_quote,
            F.raise_error(F.concat(F.lit("A line has an unclosed quote: "), line)),
        ).otherwise(False)
    file_path, block_start, block_length = (
        F.col(f"_metadata.file_{name}")
        for name in ("path", "block_start", "block_length")
    )
    return text_df.select(
        file_path.alias("file"),
        block_start.alias("start"),
        F.xxhash64(file_path, block_start, block_length).alias("range_id"),
        opens_quote.alias("opens"),
        (~has_quote | F.concat(F.lit('"'), line).rlike(ENDS_IN_QUOTES)).alias("stays"),
        line.isin("", "\r").alias("is_blank"),
        line.cast("binary").alias("line"),
    )


def _group_by_range(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group batches of lines by range ID. Relies on the scan returning lines in file order."""

    def split_by_range(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        range_ids = to_vector(batch["range_id"])
        boundaries = [
            0,
            *np.flatnonzero(range_ids[1:] != range_ids[:-1]) + 1,
            len(range_ids),
        ]
        return (
            batch.slice(start, stop - start) for start, stop in pairwise(boundaries)
        )

    return groupby(
        chain.from_iterable(map(split_by_range, filter(len, batches))),
        lambda batch: batch["range_id"][0].as_py(),
    )


def _track_quote_state(
    lines: pa.RecordBatch, in_quotes: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the lines that end inside quotes and the lines that end a record.

    A line preserves the quote state, toggles it, or resets it to a fixed value, so only toggles since the last reset
    matter.
    """
    opens_quote = np.append(in_quotes, to_vector(lines["opens"]))
    stays_quoted = np.append(in_quotes, to_vector(lines["stays"]))
    toggle_counts = np.cumsum(opens_quote & ~stays_quoted)
    last_reset = np.maximum.accumulate(
        np.arange(len(opens_quote)) * (opens_quote == stays_quoted)
    )
    ends_in_quotes = (
        opens_quote[last_reset] ^ ((toggle_counts - toggle_counts[last_reset]) % 2 == 1)
    )[1:]
    return ends_in_quotes, ~ends_in_quotes & ~to_vector(lines["is_blank"])


def _summarise_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one ``SUMMARY_SCHEMA`` row per range. Arrays are indexed by start state: 0 outside quotes, 1 inside."""
    for _, range_batches in _group_by_range(batches):
        summary = {"ends_inside": [False, True], "n_records": [0, 0]}
        for lines in range_batches:
            summary = (
                lines.select(["file", "start", "range_id"]).slice(0, 1).to_pylist()[0]
                | summary
            )
            for start_state, in_quotes in enumerate(summary["ends_inside"]):
                ends_in_quotes, ends_record = _track_quote_state(lines, in_quotes)
                summary["ends_inside"][start_state] = bool(ends_in_quotes[-1])
                summary["n_records"][start_state] += int(ends_record.sum())
        yield pa.RecordBatch.from_pylist([summary])


def _compute_range_starts(
    summaries: Iterable[tuple],
) -> Iterator[tuple[int, _RangeStart]]:
    row_offset = 0
    for file_index, (file_path, ranges) in enumerate(
        groupby(sorted(summaries), itemgetter(0))
    ):
        in_quotes, n_records = False, 0
        for _, _, range_id, ends_in_quotes, record_counts in ranges:
            yield range_id, _RangeStart(in_quotes, n_records, file_index, row_offset)
            in_quotes, n_records = (
                ends_in_quotes[in_quotes],
                n_records + record_counts[in_quotes],
            )
        if in_quotes:
            raise ValueError(
                f"Record {n_records + 1} of {file_path} has an unclosed quote"
            )
        row_offset += max(n_records - 1, 0)


def _split_into_fragments(
    batches: Iterable[pa.RecordBatch],
    range_starts: dict[int, _RangeStart],
    line_sep: bytes,
) -> Iterator[pa.RecordBatch]:
    """Yield ``FRAGMENT_SCHEMA`` rows. A record that spans ranges or batches produces several fragments."""
    for range_id, range_batches in _group_by_range(batches):
        if range_id not in range_starts:
            raise RuntimeError(
                "A CSV file was changed, or divided differently, while it was being read"
            )
        in_quotes, n_records, file_index, row_offset = range_starts[range_id]
        for batch_index, lines in enumerate(range_batches):
            ends_in_quotes, ends_record = _track_quote_state(lines, in_quotes)
            has_content = ends_in_quotes | ends_record
            if not has_content.any():
                continue
            offsets = np.flatnonzero(
                np.concatenate([[True], ends_record[has_content][:-1], [True]])
            ).astype(np.int32)
            fragments = pa.ListArray.from_arrays(
                offsets, lines["line"].filter(has_content)
            )
            index_in_file = n_records + np.arange(len(fragments))
            is_complete = np.ones(len(fragments), bool)
            is_complete[0] &= not in_quotes
            is_complete[-1] &= not ends_in_quotes[-1]
            yield pa.record_batch(
                {
                    "row_no": np.where(
                        index_in_file == 0,
                        -1 - file_index,
                        row_offset + index_in_file - 1,
                    ),
                    "start": lines["start"][: len(fragments)],
                    "turn": np.full(len(fragments), batch_index),
                    "is_whole": is_complete,
                    "record": pc.binary_join(fragments, line_sep),
                }
            )
            in_quotes = ends_in_quotes[-1]
            n_records = n_records + ends_record.sum()
