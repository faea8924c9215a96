"""Small synthetic test tables with many nulls, ties, duplicates and malformed strings."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from starlot.schema import SOURCE_COLUMN_NAMES

HEADER = ",".join(SOURCE_COLUMN_NAMES.values())

IDS = {
    "branch": ["BR1", "BR1", "BR1", "BR2", "br1", " BR1", "#BR9", "", None],
    "dealer": [
        "DLR1",
        "DLR1",
        "DLR1",
        "DLR2",
        "DLR3",
        "dlr2 ",
        "\uffee",
        "😀",
        " ",
        None,
    ],
    "model": ["Van-M1", "Van-M1", "Van-M2", "Bus-M1-x", "-M3", "NoDash", "", None],
    "date": ["DT21462", "DT21462", "DT21552", "DT21553", "DT21500", "dt21462", None],
}
NAMES = [
    "Ridge Cars",
    "RIDGE  CARS",
    ' Fen, "the" \\ Yard ',
    "Café",
    "Cafe\u0301",
    "a\r\nb",
]
NAMES += ["車 😀", "\\N", "null", '""', "x" * 5000, " ", "", None]
NAMES += ["\r", "\t#\u2028\x85", "\ufeffmark", "nul\0byte", "\0", 'ends\\"']
# Boundary cases: midnight, a daylight saving transition and the cutoff between two batches.
TIMESTAMPS = [
    datetime(2021, 3, 14, 2, 30),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 3, 9, 12),
    datetime(2024, 6, 30, 12),
    datetime(2024, 7, 1),
    datetime(2024, 7, 1, 0, 0, 0, 1),
    datetime(2024, 11, 3, 1, 30),
]
DELAYS = [-0.5, 0, 0, 3600, 86400, 86400.5, 86401, 200 * 86400]

CSV_RECORDS = [
    "BR1,DLR1,Van-M1,100,2,DT21462,1,1,2024,North,Ridge,Vanto",
    'BR1,DLR2,Van-M1,"+007",-0,DT21462,1,1,2024,"Fen, ""the"" Yard",back\\,"車 😀"',
    'BR7,DLR7,NoDash,,"",DT9,,,,"", padded ,',
    ",DLR1,Van-M1,1,1,DT21462,1,1,2024,a,b,c",
    "BR2,DLR1,Van-M2,9223372036854775807,-2147483648,DT21552,1,1,2024,a,b,c",
    "BR1,DLR1,Van-M1,9223372036854775808,1,DT21462,1,1,2024,a,b,c",
    "BR1,DLR1,Van-M1,1,2147483648,DT21462,1,1,2024,a,b,c",
    *[
        f"BR1,DLR1,Van-M1,{revenue},1,DT21462,1,1,2024,a,b,c"
        for revenue in [" 1", "1 ", "1.0", "1e3", "n/a", '"1,250"', "١٢", "+", "1_000"]
    ],
    *[
        f"BR1,DLR1,Van-M1,1,1,DT21462,1,1,2024,a,b{suffix}"
        for suffix in [
            "",
            ",c,d",
            ',"c',
            ',c"',
            ',"c"d',
            ', "c"',
            ',""""',
            ',"\\"',
            ',","',
        ]
    ],
    ",,,,,,,,,,,",
    "",
    HEADER,
]
CSV_HEADERS = [
    HEADER,
    HEADER.lower(),
    HEADER + ",Colour",
    HEADER.replace("Branch_ID,Dealer_ID", "Dealer_ID,Branch_ID"),
    HEADER.replace("Product_Name", "BranchName"),
    HEADER.replace("Date_ID", "Other"),
    HEADER.removesuffix(",Product_Name"),
    HEADER + '"',
    CSV_RECORDS[0],
    "",
]

JSON_VALUES = [
    '{"Branch_ID":"BR1","Dealer_ID":"DLR1","Model_ID":"Van-M1","Date_ID":"DT21462","Revenue":5}',
    '{"DealerName":"Fen \\"the\\" \\\\ \\u00e9\\n\\ud83d\\ude00","BranchName":"","Day":null}',
    ' { "Year" : -0 , "extra" : {"Revenue":"x","list":[1,{"a":"]"}]}, "ok": true } ',
    '{"Revenue":9223372036854775807,"Units_Sold":-2147483648,"BranchName":"null"}',
    '{"Revenue":"x","Revenue":7}',
    '{"Revenue":7,"Revenue":"x"}',
    '{"Revenue":7,"Revenue":null}',
    '{"revenue":"other case","\\u0044ay":3,"":1,"end":1}',
    *[
        f'{{"Revenue":{x}}}'
        for x in ['"7"', "7.0", "1e3", "true", "[7]", "{}", str(2**63)]
    ],
    *[
        f'{{"Branch_ID":{x}}}'
        for x in ["7", "false", '["a"]', '{"a":"b"}', '"[1]"', '"7"']
    ],
    '{"Units_Sold":2147483648}',
    "{}",
    "[]",
    '[{"Revenue":1}]',
    '"{\\"Revenue\\":1}"',
    "7",
    "null",
]
BROKEN_JSON = [
    "",
    " ",
    '{"Revenue":1',
    '{"BranchName":"cut',
    '{"Revenue":1} trailing',
    '{"Revenue":1}{"Revenue":2}',
    '{"Revenue":1},{"end":1}',
    '{"Revenue":1}]',
    "{'Revenue':1}",
    '{"Revenue":01}',
    '{"Revenue":1,}',
    '{"other":NaN}',
    '{"Revenue":[7+]}',
    '{"DealerName":"short \\udee","Day":1}',
    '{"BranchName":"bad \\x escape"}',
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    dimensions = _make_dimensions(rng)
    return {
        "bronze_sales": _make_bronze_rows(rng),
        "csv_lines": _make_csv_lines(rng),
        "json_lines": [
            {"line_id": line_id, "landed_at": rng.choice(TIMESTAMPS), "raw_line": line}
            for line_id, line in enumerate([*JSON_VALUES, *BROKEN_JSON, JSON_VALUES[0]])
        ],
        "api_responses": _make_responses(rng),
        "extract_runs": _make_extract_runs(),
        "stored_fact": _make_fact_rows(rng, dimensions),
        **{f"stored_{name}": members for name, members in dimensions.items()},
        "cancellations": _make_cancellations(rng),
    }


def _make_measures(rng: random.Random) -> dict:
    return {
        "revenue": rng.choice([None, 0, -500, 3, 1000, 1000, 1200, 5000, 7 * 10**12]),
        "units_sold": rng.choice([None, 0, -1, 1, 1, 2, 3, 2**31 - 1]),
    }


def _make_bronze_rows(rng: random.Random) -> list[dict]:
    rows = []
    for row_id in rng.sample(range(-50, 5000), 900):
        modified_at = rng.choice(TIMESTAMPS)
        rows.append(
            {
                "row_id": row_id,
                **{f"{name}_id": rng.choice(ids) for name, ids in IDS.items()},
                **_make_measures(rng),
                "sale_day": rng.choice([None, 0, 1, 1, 29, 31]),
                "sale_month": rng.choice([None, 0, 1, 2, 7, 12, 13]),
                "sale_year": rng.choice(
                    [None, 24, 1899, 2021, 2023, 2024, 2024, 2**31 - 1]
                ),
                **{
                    x: rng.choice(NAMES)
                    for x in ("branch_name", "dealer_name", "product_name")
                },
                "source_system": rng.choice(["north", "North", "south", "it's", ""]),
                "modified_at": modified_at,
                "landed_at": modified_at + timedelta(seconds=rng.choice(DELAYS)),
            }
        )
    for row, extreme_ts in zip(
        rows, [datetime.min, datetime(1969, 12, 31, 12), datetime.max] * 6
    ):
        row.update(modified_at=extreme_ts, landed_at=extreme_ts)
    return rows + rng.choices(rows, k=60)


def _make_cancellations(rng: random.Random) -> list[dict]:
    return [
        {
            "cancel_id": cancel_id,
            **{f"{name}_id": rng.choice(ids) for name, ids in IDS.items()},
            "cancelled_at": rng.choice(TIMESTAMPS),
            "landed_at": rng.choice(TIMESTAMPS),
        }
        for cancel_id in range(600)
    ]


def _make_dimensions(rng: random.Random) -> dict[str, list[dict]]:
    """Build incomplete dimensions, each with its most common id twice, two null ids and an unused id."""
    return {
        name: [
            {
                f"dim_{name}_key": key,
                f"{name}_id": member_id,
                f"{name}_name": rng.choice(NAMES),
                "model_category": rng.choice(["old", "", None]),
            }
            for key, member_id in zip(
                [40, 7, -3, 2**33, 0, 11, 12], stored_ids, strict=True
            )
        ]
        for name, ids in IDS.items()
        for stored_ids in [[ids[0], ids[0], ids[3], ids[-2], None, None, "unused"]]
    }


def _make_fact_rows(
    rng: random.Random, dimensions: dict[str, list[dict]]
) -> list[dict]:
    def sample_foreign_key(name: str) -> int | None:
        stored_keys = [member[f"dim_{name}_key"] for member in dimensions[name]]
        next_unused_key = max(stored_keys) + 1
        return rng.choice(
            [*stored_keys[:3] * 4, *stored_keys[3:5], next_unused_key, None]
        )

    rows = [
        {
            **_make_measures(rng),
            "rev_per_unit": rng.choice([None, 0.1, 1e-7, 1e22]),
            **{f"dim_{name}_key": sample_foreign_key(name) for name in dimensions},
        }
        for _ in range(250)
    ]
    return rows + rows[:20]


def _make_csv_lines(rng: random.Random) -> list[dict]:
    lines = [
        {"file_name": f"upload {file_no}.csv", "line_no": line_no, "raw_line": text}
        for file_no, header in enumerate(CSV_HEADERS)
        for line_no, text in enumerate([header, *CSV_RECORDS], start=file_no)
    ]
    rng.shuffle(lines)
    return [
        {**line, "line_id": line_id, "landed_at": rng.choice(TIMESTAMPS)}
        for line_id, line in enumerate(lines)
    ]


def _make_responses(rng: random.Random) -> list[dict]:
    valid_body = '{"page": 1,\n "records": [' + ",\n".join(JSON_VALUES) + "]}"
    bodies = [
        valid_body,
        valid_body,
        valid_body[:-1],
        valid_body + "x",
        f"[{valid_body}]",
        None,
        "",
        "Bad Gateway",
    ]
    bodies += [
        json.dumps({"records": x}) for x in ([], None, {}, "[{}]", [None], [[{}]])
    ]
    bodies += [
        '{"Records":[{}]}',
        '{"records":1,"records":[{}]}',
        '{"records":[{}],"records":1}',
    ]
    responses = [(200, body) for body in bodies] + [
        (500, valid_body),
        (None, valid_body),
    ]
    return [
        {
            "response_id": response_id,
            "landed_at": rng.choice(TIMESTAMPS),
            "http_status": status,
            "raw_body": body,
        }
        for response_id, (status, body) in enumerate(responses)
    ]


def _make_extract_runs() -> list[dict]:
    runs = [
        ("north", "succeeded", TIMESTAMPS[5]),
        ("north", "succeeded", TIMESTAMPS[1]),
        ("north", "failed", TIMESTAMPS[7]),
        ("south", "succeeded", None),
        ("south", "running", TIMESTAMPS[7]),
        ("south", "SUCCEEDED", TIMESTAMPS[7]),
        ("it's", "succeeded", TIMESTAMPS[0]),
        ("silent", "succeeded", TIMESTAMPS[2]),
    ]
    return [
        {
            "run_id": run_id,
            "source_system": source,
            "started_at": TIMESTAMPS[0] + timedelta(days=run_id),
            "run_status": status,
            "high_mark": watermark,
        }
        for run_id, (source, status, watermark) in enumerate(runs)
    ]
