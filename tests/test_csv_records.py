"""Tests for reading a CSV file by byte ranges, against Python's csv module. All inputs, including malformed ones, are synthetic."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import functions as F
from tabloom.runtime.session import overridden
from tabloom.sources.csv_records import read_records, parse_record_fields


def make_range_settings(n_bytes: int) -> dict:
    return {
        "spark.sql.files.maxPartitionBytes": n_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }


@pytest.mark.parametrize("n_bytes", [997, 1 << 27])
def test_records_match_csv_reader_regardless_of_partition_size(
    spark, tmp_path, n_bytes
):
    rng = random.Random(7)
    text = "".join(
        rng.choices(['"', '"', '""', ",", ",", "\n", "\r\n", "a", "é ", "\\"], k=12_000)
    )
    # Close any open quote, then add a multiline field that spans several byte ranges and looks like many records.
    text += 'x"\n"' + "1,2\r\n\n" * 700 + '",end'
    (tmp_path / "one.csv").write_bytes(text.encode())
    with overridden(spark, make_range_settings(n_bytes)):
        assert (
            spark.read.text(str(tmp_path)).rdd.getNumPartitions()
            >= len(text) // n_bytes
        )
        records = read_records(spark, str(tmp_path / "one.csv")).select(
            "row_no", parse_record_fields(F.col("record"))
        )
    expected = list(
        enumerate(filter(None, csv.reader(io.StringIO(text, newline=""))), -1)
    )
    assert sorted(map(tuple, records.collect())) == expected and len(expected) > 500
