"""Build a copy of a dataset with edge-case values injected at random.

All values here, including the corrupted ones, are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NO_BREAK, WIDE_SPACE, LINE_SEPARATOR, ZERO_WIDTH = map(
    chr, (0xA0, 0x3000, 0x2028, 0x200B)
)

NULL_MARKERS = [
    None,
    "",
    " ",
    "\r",
    "\\N",
    "\\\\N",
    "\\\\\\N",
    " \\N\t",
    "NULL",
    "null",
    " NULL",
    "NA",
    "N/A",
    "\\N\r\\N",
    "\\N \\N",
]
TEXTS = [
    *NULL_MARKERS,
    *[
        '"',
        '""',
        'a "b", c',
        "a\\",
        'a\\"',
        "x\r\ny",
        "x\ry",
        "x\n",
        "#x",
        "a\\Nb",
        "\\\\\\NN",
        "\x1c",
        ZERO_WIDTH,
    ],
    *[
        f"{NO_BREAK}Zeb{WIDE_SPACE}",
        f"zeb{LINE_SEPARATOR}mir",
        "ZÉBRAK",
        "Zébr🥣k mir",
        "Kelv\ntul",
        "mir\n",
        "🥣" * 41,
    ],
    *[
        "NaN",
        "Infinity",
        "0040",
        "40",
        "4e1",
        "Point taken",
        "point z (1 2 3)",
        "SRID=4326;POLYGONM EMPTY",
        "x" * 120,
    ],
]
INTEGERS = [
    *NULL_MARKERS,
    *[
        "7",
        "+7",
        "007",
        "-0",
        " 7\n",
        f"7{WIDE_SPACE}",
        "7\r7",
        "7\\N",
        "1.5",
        "1e2",
        "12x",
        "-7.9",
        "+",
        "٧",
        "\v7",
    ],
    *[
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "-9223372036854775809",
        "0" * 30 + "1",
    ],
]
NUMBERS = [
    *INTEGERS,
    *[
        "1.",
        ".5",
        ".",
        "1e",
        "1e999",
        "-1e999",
        "1e-999",
        "1d",
        "1f",
        "0x1p3",
        "61,5",
        "1_0",
    ],
    *[
        "NaN",
        " NaN ",
        "nan",
        "-NAN",
        "Infinity",
        "-Infinity",
        "+inf",
        " -INF",
        "infinit",
        "Na\rN",
    ],
]
DATES = [
    *NULL_MARKERS,
    *[
        "2024-02-29",
        "2023-02-29",
        "2024/02/29",
        "02/29/2024",
        "29/02/2024",
        "2024-2-9",
        "2024-02/09",
        "2024",
        "20240229",
    ],
    *[
        "0001-01-01",
        "0000-01-01",
        "9999-12-31",
        "1582-10-10",
        " 2024-01-01\n",
        "2024-01-01 00:00:00",
    ],
]
TIMESTAMPS = [
    *NULL_MARKERS,
    *[
        "2024-03-10 02:30:00",
        "2024-11-03T01:30:00.5",
        "2024-12-31T23:59:59.999999-18:00",
        "2024-01-01T00:00:00+18:00",
    ],
    *[
        "2024-01-01T00:00:00+18:01",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-01-01 00:00:00.1234567",
    ],
    *[
        "2024-01-01t00:00:00z",
        "2024-01-01 00:00:00 Z",
        "2024-01-01 00:00",
        "2024-02-30 00:00:00",
        "2024-01-01 00:00:00.",
    ],
    *[
        "1969-12-31 23:59:59.25Z",
        "1582-10-10 12:00:00-00:30",
        "0001-01-02 00:00:00",
        "9999-12-30 00:00:00+05:45\t",
    ],
]
FLAGS = [
    *NULL_MARKERS,
    "t",
    "T",
    " t",
    "true\n",
    "Y",
    "yes",
    "YES",
    "n",
    "No",
    "0",
    "1",
    "01",
    "2",
    "t\rrue",
    "maybe",
]
JSONS = [
    *NULL_MARKERS,
    *[
        "17",
        '"s"',
        "true",
        "[]",
        "{}",
        "{} x",
        "1,2",
        "1]",
        "[1,]",
        "01",
        "NaN",
        "{'a': 1}",
        "{a: 1}",
        '{"a": "x\ty"}',
    ],
    f'{NO_BREAK}{{"channel": "a", "other": 1, "other": 2}}{WIDE_SPACE}',
    '{"channel": "null", "audit": {"level": "{}", "passed": "[1]"}, "flags": [null, "x"]}',
    '{"channel": {"a": 1}, "audit": [{"level": 1}], "flags": [["x"]]}',
    '{"Channel": "x", "audit": "{\\"level\\": 1}", "flags": "[1]"}',
    '{"channel" : "a\\"b\\\\" , "audit": {"level": -12, "passed": false}, "flags": ["", 1]}',
    '{"channel": "\\u00e9: \\n", "flags": {"0": "x"}, "audit": null}',
    '[{"channel": "x"}]',
]
HEX_STRINGS = [
    *NULL_MARKERS,
    "\\x",
    "\\x0A",
    "0a0B",
    "abc",
    "\\X00",
    "0x00",
    " 00 ",
    "00 11",
    "\\x\\x00",
]
DOUBLES = [
    None,
    0.0,
    -0.0,
    math.nan,
    math.inf,
    -math.inf,
    100.0,
    2000.0,
    1e7,
    1e-7,
    0.1 + 0.2,
]
INT32 = [None, 0, 7, -7, 2**31 - 1, -(2**31)]
AMOUNTS = [None, *map(Decimal, ["0", "-0.5", "0.0001", "99999999999999999999.9999"])]
DAYS = [
    None,
    date(1, 1, 1),
    date(1991, 12, 31),
    date(1992, 1, 1),
    date(2000, 1, 1),
    date(9999, 12, 31),
]
INSTANTS = [
    datetime(*parts, tzinfo=UTC)
    for parts in [
        (2024, 3, 10, 2, 30),
        (1969, 12, 31, 23, 59, 59, 1),
        (2024, 1, 1),
        (2024, 12, 31, 23, 59),
    ]
]
CELLS = [
    None,
    "",
    " ",
    "1",
    "1.0",
    " 1 ",
    "0",
    "True",
    "true",
    "False",
    "nan",
    "NaN",
    "inf",
    "1.0000001",
    "1.00009",
    "a",
    "A",
]
KINDS = [None, "int", "float", "decimal", "bool", "text"]
COLUMN_NAMES = [
    "",
    "a b",
    "a-b",
    "A_B",
    "a_b_2",
    "a.b.2",
    "a_b_2_2",
    "a`b",
    "1",
    "col_1",
    "col_",
    "é",
    "🥣",
    "__2",
    "_",
]

_CLAIM_VALUE_POOLS = {
    "cds_code": TEXTS,
    "served_on": DAYS,
    "meal_type": TEXTS,
    "meals": INT32,
    "amount": AMOUNTS,
    "unit_rate": DOUBLES,
    "note": TEXTS,
}

VALUE_POOLS = {
    "schools": {
        **dict.fromkeys(
            [
                "school",
                "district",
                "county",
                "city",
                "mail_city",
                "zip",
                "phone",
                "adm_fname1",
            ],
            TEXTS,
        ),
        **dict.fromkeys(["open_date", "closed_date"], DAYS),
        **dict.fromkeys(["charter", "magnet"], (None, 0, 1, 1, 2)),
    },
    "frpm": {
        **dict.fromkeys(
            ["cds_code", "academic_year", "county_code", "high_grade", "school_name"],
            TEXTS,
        ),
        **dict.fromkeys(
            ["enrollment_k12", "enrollment_5_17", "free_meal_5_17", "frpm_k12"], DOUBLES
        ),
        "charter_yn": (None, 1, -1),
    },
    "satscores": {
        **dict.fromkeys(["num_tst_takr", "avg_scr_read", "avg_scr_math"], INT32),
        "sname": [*TEXTS, "e" + chr(0x301)],
    },
    "meal_claims": {
        **_CLAIM_VALUE_POOLS,
        "submitted_at": [None, *INSTANTS],
        "utc_offset_min": [None, -720, 840],
        "sittings": [None, 0, -1, 2, -(2**15)],
        "allergens": [
            None,
            [],
            [None],
            ["milk", None],
            ["Milk"],
            ['a"b,c:d\\', "é\n\t", "", "\\N"],
        ],
        "daily_counts": [None, [], [None], [11, None], [10, None], [11]],
        "kitchen": [
            None,
            {"site": None, "seats": None},
            {"site": "", "seats": 0},
            {"site": '{"a":1},', "seats": -1},
        ],
        "details": JSONS,
        "signature": [None, b"", b"\x00", b"\\N"],
    },
    "claims_target": {
        **_CLAIM_VALUE_POOLS,
        "claim_id": [None, 1, 1, -(2**63), 2**63 - 1],
        "loaded_at": INSTANTS,
    },
    "roster_export": {
        **dict.fromkeys(
            ["cds_code", "pupil_name", "grade", "home_area", "remarks"], TEXTS
        ),
        **dict.fromkeys(["enrol_id", "days_present"], INTEGERS),
        **{
            "score": NUMBERS,
            "is_boarder": FLAGS,
            "enrolled_on": DATES,
            "updated_at": TIMESTAMPS,
        },
        **{"extras": JSONS, "badge": HEX_STRINGS},
    },
    "catalog_columns": {
        "udt_name": [None, "INT8", "_int4", "bpchar", "text", "mystery"],
        "data_type": ["char", "CHAR", "Bit Varying", "USER-DEFINED"],
        "char_max_len": [None, 0, -1, 300],
        "is_nullable": [None, "no"],
        "ordinal_position": [1],
    },
    "query_runs": {
        "route": [
            "pg_to_bigquery",
            "sqlite_to_mysql",
            "sqlite_to_spanner",
            "elsewhere",
        ],
        "query_text": TEXTS,
        "column_names": [None, []],
        "column_types": [None, []],
        "error_text": [None, None, ""],
    },
}

# Tables whose first column is a numeric key that must stay unique.
NUMBERED_TABLES = ("meal_claims", "roster_export")


def build_edge_case_dataset(source: Path, destination: Path, seed: int = 0) -> Path:
    """Copy every table from ``source`` to ``destination``, injecting edge-case values and extra rows."""
    rng = random.Random(seed)
    source_tables = {
        path.stem: pq.read_table(path) for path in sorted(source.glob("*.parquet"))
    }
    rows = {
        name: source_tables[name].to_pylist()
        for name in (*VALUE_POOLS, "inbox_files", "catalog_fks", "result_rows")
    }
    for name, pools in VALUE_POOLS.items():
        extra_rows = (
            _generate_row_per_value(rows[name], pools, rng)
            if name in NUMBERED_TABLES
            else []
        )
        for row in rows[name]:
            row.update(
                {
                    column: rng.choice(pool)
                    for column, pool in pools.items()
                    if rng.random() < 0.1
                }
            )
        rows[name] += extra_rows
    rows["schools"].append({**rows["schools"][0], "cds_code": ""})
    rows["satscores"].append({**rows["satscores"][0], "cds": ""})
    rows["inbox_files"] += _generate_deliveries(rng)
    _add_edge_case_database(rows["catalog_columns"], rows["catalog_fks"], rng)
    _add_runs(rows["query_runs"], rows["result_rows"], rng)
    for name, source_table in source_tables.items():
        output_table = (
            pa.Table.from_pylist(rows[name], source_table.schema)
            if name in rows
            else source_table
        )
        pq.write_table(output_table, destination / f"{name}.parquet")
    return destination


def _generate_row_per_value(
    rows: list[dict], pools: dict, rng: random.Random
) -> list[dict]:
    key_column = next(iter(rows[0]))
    overrides = [{column: value} for column, pool in pools.items() for value in pool]
    start_id = max(row[key_column] for row in rows) + 10**6
    return [
        {**rng.choice(rows), **override, key_column: row_id}
        for row_id, override in enumerate(overrides, start_id)
    ]


def _generate_csv_file(pools: dict[str, list], rng: random.Random) -> str:
    header = rng.sample(list(pools), rng.randint(max(1, len(pools) - 2), len(pools)))
    line_end = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=line_end,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow(header)
    for _ in range(rng.choice([0, 1, 5, 6, 16, 80])):
        record = [
            *(rng.choice(pools[name]) if rng.random() < 0.6 else "" for name in header),
            "surplus",
        ]
        writer.writerow(
            record[
                : rng.choice(
                    [0, 1, len(header), len(header), len(header), len(header) + 1]
                )
            ]
        )
    content = buffer.getvalue()
    return rng.choice(
        [
            content,
            content,
            content.removesuffix(line_end),
            line_end + content,
            "",
            line_end,
        ]
    )


def _generate_question_file(rng: random.Random) -> str:
    pools = {
        "question_id": [None, 1, 2**40],
        "db_id": [None, "school_meals", "school_meals", "School_Meals"],
        "sql": ["x"],
    }
    pools |= dict.fromkeys(
        ["question", "SQL", "evidence", "difficulty"], [*TEXTS, "{}", "'"]
    )
    entries = [
        {name: rng.choice(pool) for name, pool in pools.items() if rng.random() < 0.8}
        for _ in range(8)
    ]
    entries += [None, 1, json.dumps(entries[0]), [entries[1]], {}]
    rng.shuffle(entries)
    content = json.dumps(
        entries, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 2])
    )
    return rng.choice(
        [content] * 6
        + [
            content[:-1],
            content + "[]",
            json.dumps({"db_id": "school_meals"}),
            "[]",
            "",
        ]
    )


def _generate_deliveries(rng: random.Random) -> list[dict]:
    inspection_pools = {
        "inspection_id": INTEGERS,
        "visited_on": DATES,
        "score": NUMBERS,
        "findings": [*TEXTS, "é" * 201],
        "Passed": FLAGS,
    }
    statuses = [
        "result_matched",
        "unable_to_match",
        "exhausted_retry",
        "result_matched ",
    ]
    files = []
    for index in range(40):
        file_contents = {
            "inspections.csv": _generate_csv_file(inspection_pools, rng),
            "inspections_cleaned.csv": _generate_csv_file(inspection_pools, rng),
            "queries.csv": _generate_csv_file(
                {"question_id": TEXTS, "source_query": TEXTS}, rng
            ),
            "queries.sql": "".join(
                rng.choice([*TEXTS[1:], "-- x", " #", "a -- b"]) + rng.choice("\r\n")
                for _ in range(20)
            ),
            "questions.json": _generate_question_file(rng),
            "report.csv": _generate_csv_file(
                {
                    "question_id": TEXTS,
                    "converted_query": TEXTS,
                    "conversion_result": statuses,
                },
                rng,
            ),
        }
        files += [
            {
                "folder": f"awkward_{index}",
                "file_name": name,
                "file_text": text,
                "written_at": rng.choice(INSTANTS),
            }
            for name, text in file_contents.items()
            if rng.random() < 0.85
        ]
    return files


def _add_edge_case_database(
    columns: list[dict], fks: list[dict], rng: random.Random
) -> None:
    tables = [
        f"{prefix}{index}"
        for prefix in ("t", "T", "é", "🥣", chr(0xFF21))
        for index in range(8)
    ]
    table_metadata = {
        "db_id": "tangled",
        "table_schema": "public",
        "table_type": "BASE TABLE",
    }
    for table in tables:
        for name in ["id", *rng.sample(COLUMN_NAMES, 10)]:
            column_metadata = {
                "table_name": table,
                "column_name": name,
                "ordinal_position": rng.randint(1, 8),
            }
            columns.append({**rng.choice(columns), **table_metadata, **column_metadata})
    for index in range(70):
        child, parent = rng.choices([*tables, "unlisted"], k=2)
        fk = {
            "table_name": child,
            "column_name": rng.choice(["id", *COLUMN_NAMES]),
            "foreign_table_name": parent,
        }
        fks.append(
            {
                "db_id": "tangled",
                "constraint_name": f"key_{index}",
                **fk,
                "foreign_column_name": "id",
            }
        )


def _add_runs(runs: list[dict], result_rows: list[dict], rng: random.Random) -> None:
    routes = sorted({run["route"] for run in runs})
    for question_id in range(10**6, 10**6 + 400):
        route = rng.choice(routes)
        for attempt in rng.sample(range(8), 7):
            column_count = rng.choice([1] * 9 + [2])
            run_key = {"question_id": question_id, "attempt": attempt}
            schema = {
                "column_names": ["c"] * column_count,
                "column_types": rng.choices(KINDS, k=column_count),
            }
            runs.append(
                {**run_key, **schema, "route": route, "query_text": f"query {attempt}"}
            )
            for row_no in rng.choice([[1]] * 8 + [[], [], [2], [1, 2], [1, 3]]):
                result_rows.append(
                    {
                        **run_key,
                        "row_no": row_no,
                        "cells": rng.choices(CELLS, k=rng.choice([1] * 8 + [0, 2])),
                    }
                )
