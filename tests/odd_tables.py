"""Copies of the test tables with edge-case rows added. All added values are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tabloom.sources.datasets import SCHEMAS

NEW_KEY_OFFSET = 1_000_000
NON_FINITE = (math.nan, math.inf, -math.inf)
EDGE_CASE_TEXTS = (
    *(
        "",
        " ",
        "   ",
        "NA",
        "null",
        "ab",
        " padded ",
        "Never odd or even",
        "А роза упала на лапу Азора",
    ),
    *(
        'say "hi", \\ twice',
        '"',
        '""',
        "\\",
        "line\nbreak",
        "carriage\rreturn",
        "both\r\nbreaks",
        "\n",
        "#hash",
    ),
    *("🍨🍨🍨", "é" * 51, "e\u0301e", "～", "\ufeffmark", "tab\tbat", "x" * 9000),
)
EDGE_CASE_FIELDS = (
    *(
        "",
        "NA",
        " NA",
        '""',
        '"N/A"',
        "8d",
        "1f",
        "0x10",
        "Infinity",
        "1e999",
        "-1e-999",
        "٣",
        "5\n",
        "\t5",
    ),
    *(
        " +7 ",
        "-0",
        "0.0",
        ".5",
        "5.",
        ".",
        "1E+2",
        "9223372036854775808",
        '"3.5"',
        '"3,5"',
        '"3',
        '3"',
        '"3"x',
    ),
)
EDGE_CASE_TYPES = (
    "",
    "null",
    '"a ""b"", c"',
    "é" * 50,
    "🍨" * 50,
    "é" * 51,
    " ",
    '"personality_type"',
)
EDGE_CASE_JSON = (
    *(
        "",
        "null",
        "[1]",
        "3",
        '"к"',
        "{}",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"b": 2}',
        '{"a": 1}, {"b": 2}',
    ),
    *(
        "{'a': 1}",
        '{"a": 01}',
        '{"a": 1}]',
        ' \n{"a": -1.5E2, "b": "3", "c": true, "d": null} ',
    ),
    '{"a": 1, "a": "к", "b": "к", "b": 2, "c": 3, "c": null}',
    '{"к": "k", "up": "К", "escaped": "\\u043a", "list": ["к", 1], "object": {"x": "к", "y": 2}, "": 7}',
    '{"huge": 123456789012345678901234567890123456789012, "fine": 0.1234567890123456789, "Я": "к", "Z": "к"}',
)


def _make_row_variants(rows: list[dict], overrides: list[dict]) -> list[dict]:
    """Return one modified copy of an existing row for each override."""
    return [{**rows[i % len(rows)], **override} for i, override in enumerate(overrides)]


def _make_measurement_edge_cases(rows: list[dict], schema: pa.Schema) -> list[dict]:
    """Return edge cases for each string and double column, an all-null row, and duplicates of one row (about a third of the table)."""
    overrides = [
        {f.name: text}
        for f in schema
        if f.type == pa.string()
        for text in EDGE_CASE_TEXTS
    ]
    overrides += [
        {f.name: x}
        for f in schema
        if f.type == pa.float64()
        for x in (*NON_FINITE, None, -0.0)
    ]
    double_cols = [field.name for field in schema if field.type == pa.float64()]
    null_nan_pair = [
        {**rows[1], double_cols[0]: missing} for missing in (None, math.nan)
    ]
    return [
        *_make_row_variants(rows, overrides),
        *null_nan_pair,
        dict.fromkeys(schema.names),
        *[rows[2]] * (len(rows) // 2),
    ]


def _make_retail_edge_cases(rows: list[dict], schema: pa.Schema) -> list[dict]:
    overrides = [
        {"date_time": datetime(2024, 3, 10, 2, 30, 0, 123456)},
        {"unit_price": 0.1 + 0.2},
    ]
    return _make_row_variants(rows, overrides) + _make_measurement_edge_cases(
        rows, schema
    )


def _make_survey_edge_cases(rows: list[dict], schema: pa.Schema) -> list[dict]:
    trait_cols = [field.name for field in schema if field.type == pa.float64()]
    overrides = [
        {name: value}
        for name in trait_cols[::3] + trait_cols[13:14]
        for value in NON_FINITE
    ]
    if "personality_type" in schema.names:
        overrides += [
            {"personality_type": text}
            for text in ("", "introvert ", "🍨" * 50, "～", "é" * 51)
        ]
        overrides += [
            {
                "personality_type": "Интро-tro",
                "listening_skill": math.nan,
                "curiosity": -1.0,
            }
        ]
    return _make_row_variants(rows, [*overrides, {"created_at": None}, {}, {}, {}])


def _make_csv_line_edge_cases(rows: list[dict], schema: pa.Schema) -> list[dict]:
    numbers = [str(number) for number in range(29)]
    lines = [",".join(["Ambivert", field, *numbers[1:]]) for field in EDGE_CASE_FIELDS]
    lines += [
        ",".join(["Ambivert", "1", field, *numbers[2:]]) for field in EDGE_CASE_FIELDS
    ]
    lines += [",".join([name, *numbers]) for name in EDGE_CASE_TYPES]
    lines += [
        "",
        " ",
        "," * 29,
        "personality_type",
        "personality_type,other",
        '"' + 'a""' * 20_000,
    ]
    return [{"csv_line": line} for line in lines]


def _make_score_edge_cases(rows: list[dict], schema: pa.Schema) -> list[dict]:
    probabilities = [
        None,
        [],
        [0.5],
        [0.1] * 11,
        [None] + [0.1] * 9,
        [1.5] + [0.0] * 9,
        [1.0] + [0.0] * 9,
    ]
    probabilities += [[0.1] * 8 + [value, 0.1] for value in NON_FINITE]
    overrides = [{"probability": values} for values in probabilities] + [
        {"label": label} for label in (None, -1, 10)
    ]
    overrides += [
        {"title": title, "label": 3, "probability": [0.1] * 10}
        for title in ("", "A/b=c", "a/b=c")
    ]
    overrides += [{"title": "decision_tree", "run_no": 7, "label": None}]
    return _make_row_variants(rows, overrides)


def _make_trial_edge_cases(rows: list[dict], schema: pa.Schema) -> list[dict]:
    completed = {"trial_state": "COMPLETE", "score": 0.7, "study_id": -1}
    overrides = [{"attrs": text} for text in EDGE_CASE_JSON] + [
        {"score": score} for score in NON_FINITE
    ]
    overrides += [
        {**completed, "params": {"c": c, "solver": ""}}
        for c in (*NON_FINITE, 0.0000005, -1e-9, 2.5, 1e21)
    ]
    return _make_row_variants(
        rows,
        [
            *overrides,
            {"study_id": -2, "trial_state": "complete"},
            {**completed, "params": None},
        ],
    )


EDGE_CASE_GENERATORS = {
    "retail_train": _make_retail_edge_cases,
    "retail_test": _make_retail_edge_cases,
    "retail_submission": _make_measurement_edge_cases,
    "taxi_trips": _make_measurement_edge_cases,
    "diabetes_exams": _make_measurement_edge_cases,
    "housing_tracts": _make_measurement_edge_cases,
    "user_info": _make_survey_edge_cases,
    "additional_user_info": lambda rows, schema: _make_survey_edge_cases(rows, schema)
    + rows[:30],
    "personality_csv": _make_csv_line_edge_cases,
    "class_scores": _make_score_edge_cases,
    "tuning_trials": _make_trial_edge_cases,
    "digit_images": lambda rows, _: [
        rows[0],
        rows[0],
        {**rows[0], "label": 9},
        {**rows[1], "source_set": "test"},
    ],
    "documents": lambda rows, _: _make_row_variants(
        rows, [{"text": text} for text in (*EDGE_CASE_TEXTS, None, "Aеёy\u00a0")]
    ),
    "customer": lambda rows, _: _make_row_variants(
        rows, [{"c_name": None, "c_nationkey": None, "c_mktsegment": ""}]
    ),
    "orders": lambda rows, _: _make_row_variants(
        rows, [{"o_custkey": None}, {"o_orderpriority": None}, {"o_orderpriority": ""}]
    ),
    "part": lambda rows, _: _make_row_variants(
        rows,
        [
            {"p_brand": text}
            for text in (None, "", "7", "a#b# -3 ", "#+0", "#123456789", "#1.5", "#4\n")
        ],
    ),
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    """Write each table to three files in random order, adding edge-case rows with new keys at both ends of the key range."""
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows, key_col = table.to_pylist(), table.column_names[0]
        edge_case_rows = EDGE_CASE_GENERATORS[name](rows, table.schema)
        random.Random(0).shuffle(edge_case_rows)
        rows += [
            {**row, key_col: (-1) ** i * i}
            for i, row in enumerate(edge_case_rows, NEW_KEY_OFFSET)
        ]
        random.Random(1).shuffle(rows)
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                table_dir / f"{part}.parquet",
            )
