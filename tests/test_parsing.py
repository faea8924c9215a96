"""Fuzz tests comparing the strict parsers with pure-Python reference implementations."""

import json
import random

from starlot.functions.strict_json import tag_strings
from starlot.schema import (
    FEED_SCHEMA,
    FEED_COLUMNS,
    INT,
    LONG,
    SOURCE_COLUMN_NAMES,
    TEXT,
)
from starlot.sources import csv_files, json_files, lake, service
from tests.odd_rows import BROKEN_JSON, CSV_RECORDS, HEADER, JSON_VALUES
from tests.support import day, frame

INTEGER_LIMITS = {INT: 2**31, LONG: 2**63}
FUZZ_TOKENS = [
    *'""",,\\{}[]: \t-+.0179es/é\0',
    "null",
    '"Day":',
    "\\u0041",
    "\ufeff",
    "\u2028",
]


def fuzz_lines(seed_lines: list[str], count: int) -> list[str]:
    rng, results = random.Random(5), list(seed_lines)
    while len(results) < count:
        line = rng.choice(seed_lines)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", *FUZZ_TOKENS])
                + line[pos + rng.randint(0, 2) :]
            )
        results.append(line)
    return results


def assert_parsed_like(parsed_df, expected: dict, *key_columns: str) -> None:
    rows = (
        parsed_df.filter("verdict = 'accepted'")
        .select(*key_columns, *FEED_COLUMNS)
        .collect()
    )
    accepted = {key: record for key, record in expected.items() if record is not None}
    assert {
        row[: len(key_columns)]: row[len(key_columns) :] for row in rows
    } == accepted
    assert 100 < len(accepted) < len(expected) - 100


def validate_cells(cells: list) -> tuple | None:
    def matches_type(value, data_type) -> bool:
        if data_type == TEXT:
            return type(value) is str
        return (
            type(value) is int
            and -INTEGER_LIMITS[data_type] <= value < INTEGER_LIMITS[data_type]
        )

    types_match = all(
        x is None or matches_type(x, column.dataType)
        for x, column in zip(cells, FEED_SCHEMA)
    )
    return tuple(cells) if types_match and len(cells) == len(FEED_SCHEMA) else None


def reference_parse_csv_line(line: str) -> tuple | None:
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + char, "bare"
    if state == "quoted" or len(fields) != len(FEED_SCHEMA):
        return None

    def parse_cell(text: str, data_type):
        digits = text[1:] if text.startswith(("+", "-")) else text
        return (
            int(text)
            if data_type != TEXT and digits.isascii() and digits.isdigit()
            else text or None
        )

    return validate_cells(
        [parse_cell(text, column.dataType) for text, column in zip(fields, FEED_SCHEMA)]
    )


def try_parse_json(text: str):
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return None


def reference_parse_record(record) -> tuple | None:
    if not isinstance(record, dict):
        return None
    cells = [record.get(name) for name in SOURCE_COLUMN_NAMES.values()]
    # An unpaired surrogate cannot be encoded as UTF-8 and is replaced with a question mark.
    return validate_cells(
        [x.encode(errors="replace").decode() if type(x) is str else x for x in cells]
    )


def test_csv_parser_matches_reference(spark):
    long_lines = [
        "," * 11 + '"' + 'a""' * 100_000 + '"',
        '"a",' * 100_000,
        '"' * 100_001,
    ]
    lines = [HEADER, *long_lines, *fuzz_lines(CSV_RECORDS, 8000)]
    rows = [
        {"line_id": i, "line_no": i, "file_name": "upload.csv", "raw_line": line}
        for i, line in enumerate(lines)
    ]
    parsed_df = csv_files.parse_lines(frame(spark, rows, lake.SCHEMAS["csv_lines"]))
    assert_parsed_like(
        parsed_df,
        {(i,): reference_parse_csv_line(x) for i, x in enumerate(lines)},
        "line_id",
    )


def test_json_parser_matches_reference(spark):
    long_line = json.dumps({"DealerName": 'a"' * 100_000})
    lines = [long_line, long_line[:-2], *fuzz_lines([*JSON_VALUES, *BROKEN_JSON], 8000)]
    rows = [{"line_id": i, "raw_line": line} for i, line in enumerate(lines)]
    raw_df = frame(spark, rows, lake.SCHEMAS["json_lines"])
    parsed_df = json_files.with_feed_columns(raw_df, tag_strings(raw_df.raw_line))
    expected = {
        (i,): reference_parse_record(try_parse_json(line))
        for i, line in enumerate(lines)
    }
    assert_parsed_like(parsed_df, expected, "line_id")


def test_api_response_parser_matches_reference(spark):
    pages = [
        f'{{"records":[{a},\n{b}]}}' for a, b in zip(JSON_VALUES, reversed(JSON_VALUES))
    ]
    rows, expected = [], {}
    for i, body in enumerate(fuzz_lines(pages, 8000)):
        rows.append(
            {
                "response_id": i,
                "landed_at": day(0),
                "http_status": 200,
                "raw_body": body,
            }
        )
        page = try_parse_json(body)
        if isinstance(page, dict) and isinstance(page.get("records"), list):
            expected |= {
                (i, record_no): reference_parse_record(x)
                for record_no, x in enumerate(page["records"], start=1)
            }
    parsed_df = service.parse_responses(
        frame(spark, rows, lake.SCHEMAS["api_responses"])
    )
    assert_parsed_like(parsed_df, expected, "response_id", "record_no")
    assert (
        set(parsed_df.select("response_id", "record_no").dropna().collect())
        == expected.keys()
    )
