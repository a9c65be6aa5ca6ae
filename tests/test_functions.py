"""Value-level tests for column functions. The malformed values are synthetic."""

from __future__ import annotations

import json
import math
import sqlite3
from contextlib import closing
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableferry.functions import booleans, dialects, nulls, parsing, patterns, temporal
from tableferry.functions.json_text import (
    is_json,
    prepare_json_document,
    json_scalar,
    to_json_text,
)
from tableferry.functions.rendering import decimal_text, render, result_kind
from tableferry.functions.text import WHITESPACE, abbreviate, strip
from tableferry.functions.tolerance import TOLERANCES, Cell
from tableferry.session import session_settings
from tests.helpers import comparable, evaluate, table


def assert_maps(spark, function, expected, data_type="string"):
    actual = evaluate(spark, function, list(expected), data_type)
    assert dict(zip(expected, map(comparable, actual))) == {
        value: comparable(result) for value, result in expected.items()
    }


def evaluate_in_sqlite(expression, *rows):
    with closing(sqlite3.connect(":memory:")) as connection:
        return [
            connection.execute(f"SELECT {expression}", row).fetchone()[0]
            for row in rows
        ]


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        ("empty", [None, None, "  ", "NULL", "NA", "\\N", "\\\\N", " a\\Nb "]),
        ("empty_or_word", [None, None, "  ", None, "NA", "\\N", "\\\\N", " a\\Nb "]),
        ("marker", [None, None, None, "NULL", "NA", None, None, "a\\Nb"]),
        ("broad", [None, None, None, None, None, None, None, "ab"]),
    ],
)
def test_null_policies(spark, policy, expected):
    values = [None, "", "  ", "NULL", "NA", "\\N", "\\\\N", " a\\Nb "]
    assert evaluate(spark, nulls.NULL_POLICIES[policy], values) == expected


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (booleans.truthy, [None, None, True, False, True, False, False]),
        (booleans.text_to_bit, [None, "0", "Y", "0", "1", " t", "maybe"]),
        (booleans.bit_to_letter, [None, "", "Y", "No", "t", " t", "maybe"]),
        (booleans.parse_bit, [None, None, None, 0, 1, None, None]),
        (booleans.parse_flag, [None, None, True, False, True, None, None]),
    ],
)
def test_boolean_string_conversions(spark, function, expected):
    assert (
        evaluate(spark, function, [None, "", "Y", "No", "1", " t", "maybe"]) == expected
    )


def test_strip_removes_exactly_unicode_whitespace(spark):
    characters = [chr(code) for code in range(0x3100)]
    stripped = evaluate(spark, strip, [f"{char}a b{char}" for char in characters])
    removed = {
        char for char, text in zip(characters, stripped) if text != f"{char}a b{char}"
    }
    assert (
        removed
        == set(WHITESPACE)
        == {char for char in characters if char.isspace()} - set("\x1c\x1d\x1e\x1f")
    )
    unevenly_padded = [
        text
        for char in WHITESPACE
        for text in (f"{char}é", f"é{char}", f"{char}{char}é{char}")
    ]
    assert set(evaluate(spark, strip, unevenly_padded)) == {"é"}


def test_abbreviation_counts_code_points(spark):
    assert_maps(
        spark,
        lambda text: abbreviate(text, 2),
        {"🥣🥣": "🥣🥣", "🥣🥣🥣": "🥣🥣...", None: None},
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("reader", "accepted", "refused"),
    [
        (
            parsing.parse_integer,
            {" 12 ": 12, "+007": 7, str(-(2**63)): -(2**63)},
            ["1.5", "1e2", str(2**63), "1 2"],
        ),
        (
            parsing.parse_number,
            {"1.": 1.0, ".5e1\n": 5.0},
            ["1d", "0x1p3", "61,5", "NaN", "1e999", "."],
        ),
        (
            parsing.parse_float,
            {" -INF": -math.inf, "-nan": math.nan, "2": 2.0},
            ["infinit", "1e999"],
        ),
        (
            parsing.parse_date,
            dict.fromkeys(["2024/02/29", "02/29/2024"], date(2024, 2, 29)),
            ["2023-02-29", "2024-2-9"],
        ),
        (
            parsing.parse_wall_clock,
            {"2024-03-10T02:30:00.9+05:00": datetime(2024, 3, 10, 2, 30)},
            ["2024-03-10"],
        ),
        (
            parsing.parse_instant,
            dict.fromkeys(
                ["2024-03-10 02:30:00", "2024-03-10T08:15:00+05:45"],
                datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
            ),
            [
                "2024-01-01 24:00:00",
                "2024-01-01T00:00:00+18:01",
                "2024-01-01 00:00:00 UTC",
            ],
        ),
        (parsing.parse_hex, {"\\x": b"", " 0aFF": b"\n\xff"}, ["abc", "0x00"]),
    ],
)
def test_parsers_accept_only_supported_formats(spark, ansi, reader, accepted, refused):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(spark, reader, accepted | dict.fromkeys([None, *refused]))


def test_parsers_handle_very_long_strings(spark):
    assert evaluate(spark, parsing.parse_number, ["1" * 500_000 + "x"]) == [None]
    assert evaluate(spark, parsing.parse_hex, ["00" * 500_000]) == [bytes(500_000)]
    document = json.dumps({"a": '\\"' * 200_000, "b": list(range(100_000)), "c": "x"})
    assert evaluate(
        spark, lambda text: json_scalar(prepare_json_document(text), "$.c"), [document]
    ) == ["x"]


def test_timestamp_conversions_ignore_session_time_zone_dst_gap(spark):
    instant = datetime(2024, 3, 10, 2, 30, 0, 120_000, tzinfo=UTC)
    assert evaluate(spark, temporal.iso_text, [instant], "timestamp") == [
        "2024-03-10T02:30:00.120000Z"
    ]
    oslo_timestamps = evaluate(
        spark,
        lambda value: temporal.to_local_timestamp(value, "Europe/Oslo"),
        [instant],
        "timestamp",
    )
    assert oslo_timestamps == [datetime(2024, 3, 10, 3, 30, 0, 120_000)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimals_are_formatted_without_scientific_notation(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, decimal_text, [Decimal("1e-10")], "decimal(38,10)") == [
            "0.0000000001"
        ]


@given(
    st.lists(
        st.lists(
            st.sampled_from([*'[]{},:"\\ -.e01', '"a"', "null", "true"]), max_size=7
        ).map("".join),
        min_size=300,
    )
)
def test_is_json_matches_json_loads(spark, texts):
    def is_valid_json(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    assert_maps(spark, is_json, {text: is_valid_json(text) for text in texts})


def test_json_has_no_depth_or_length_limit(spark):
    deeply_nested = '[{"]":' * 2500 + "0" + "}]" * 2500
    edge_cases = [
        deeply_nested,
        "9" * 1500,
        '{"' + "n\\n" * 30_000 + '" : 1}',
        '"' + "s" * 21_000_000 + '"',
    ]
    documents = [f'{{"a": [{value}, "x", {value}]}}' for value in edge_cases]
    assert (
        evaluate(
            spark,
            lambda text: json_scalar(prepare_json_document(text), "$.a[1]"),
            documents,
        )
        == ["x"] * 4
    )
    malformed = [
        deeply_nested[:-1],
        deeply_nested + "]",
        '{"' + "n" * 60_000 + '\\q": 1}',
        '1,"a":2',
        '1],"c":[2',
        None,
    ]
    assert evaluate(spark, is_json, edge_cases[:3] + malformed) == [True] * 3 + [
        False
    ] * len(malformed)


def test_json_scalar_distinguishes_scalars_from_nulls_objects_and_invalid_json(spark):
    expected = {
        '["null"]': "null",
        "[null]": None,
        '["{}"]': "{}",
        "[{}]": None,
        "[-1]": "-1",
        '[""]': "",
        "[1] x": None,
        '{"0": 1}': None,
        "7": None,
    }
    assert_maps(
        spark, lambda text: json_scalar(prepare_json_document(text), "$[0]"), expected
    )


@given(st.lists(st.lists(st.none() | st.text('ab,: "\\\n\té🥣')), min_size=30))
def test_nested_value_serialization_matches_json_dumps(spark, arrays):
    assert evaluate(spark, to_json_text, arrays, "array<string>") == [
        json.dumps(array, ensure_ascii=False) for array in arrays
    ]


@pytest.mark.parametrize(
    ("types", "source", "target", "forgiven_by"),
    [
        ("string string", None, None, "abs_1e9 abs_1e9_bool abs_1e6 rel_1e4 typed_1e6"),
        ("string string", None, "", ""),
        ("string string", " a ", "a", "abs_1e9 abs_1e9_bool abs_1e6 rel_1e4 typed_1e6"),
        ("string string", "Abc", "abc", "abs_1e9 abs_1e9_bool rel_1e4"),
        ("string string", "0040", "40", "abs_1e9 abs_1e9_bool abs_1e6 rel_1e4"),
        ("string string", "1d", "1", ""),
        ("double double", 1.0, 1.0000001, "abs_1e6 rel_1e4 typed_1e6"),
        ("double double", 10000.0, 10000.5, "rel_1e4"),
        ("double double", 0.0, 1e-7, "abs_1e6 typed_1e6"),
        ("double double", math.nan, 1.0, ""),
        ("double double", math.inf, 1.0, ""),
        (
            "decimal(3,2) double",
            Decimal("0.50"),
            0.5,
            "abs_1e9 abs_1e9_bool abs_1e6 rel_1e4",
        ),
        ("int boolean", 1, True, "abs_1e9_bool abs_1e6 typed_1e6"),
    ],
)
def test_tolerances(spark, types, source, target, forgiven_by):
    df = table(spark, "a {}, b {}".format(*types.split()), (source, target))
    cells = [
        Cell.of(
            render(df[field.name], field.dataType), F.lit(result_kind(field.dataType))
        )
        for field in df.schema
    ]
    matches = df.select(
        *[profile.cells_equal(*cells) for profile in TOLERANCES.values()]
    ).first()
    assert list(matches) == [name in forgiven_by.split() for name in TOLERANCES]


def test_lenient_casts_match_sqlite(spark):
    texts = [
        None,
        "",
        "12x",
        " -7.9",
        "1e2",
        "61,5",
        "NaN",
        "+",
        ".5.",
        "\xa01",
        "\v1",
        "1e",
        "1e999",
        "9" * 30,
        "-" + "9" * 30,
    ]
    assert evaluate(spark, dialects.lenient_integer, texts) == evaluate_in_sqlite(
        "CAST(? AS INTEGER)", *zip(texts)
    )
    assert evaluate(spark, dialects.lenient_real, texts) == pytest.approx(
        evaluate_in_sqlite("CAST(? AS REAL)", *zip(texts))
    )


def test_division_matches_sqlite(spark):
    pairs = [(a, b) for a in (7, -7, 0, None, -(2**31)) for b in (2, -2, -1, 0, None)]
    quotients = [
        divide(F.col("a"), F.col("b"))
        for divide in (dialects.whole_quotient, dialects.real_quotient)
    ]
    int_results, real_results = zip(
        *table(spark, "a int, b int", *pairs).select(quotients).collect()
    )
    assert (list(int_results), list(real_results)) == (
        evaluate_in_sqlite("? / ?", *pairs),
        evaluate_in_sqlite("CAST(? AS REAL) / ?", *pairs),
    )


def test_text_affinity_matches_sqlite(spark):
    codes = ["9", "09", "9.0", "K", "12", None]
    expected = evaluate_in_sqlite("CAST(? AS TEXT) < 9", *zip(codes))
    assert (
        evaluate(spark, lambda code: code < dialects.text_affinity(9), codes)
        == expected
    )


@pytest.mark.parametrize("pattern", ["zeb%", "%É_", "a.c", "a\\%", "_", "(%"])
def test_ascii_like_matches_sqlite(spark, pattern):
    names = [
        None,
        "ZEBra",
        "zeb\n",
        "xÉ🥣",
        "xé🥣",
        "abc",
        "A.C",
        "a\\b",
        "a%",
        "\n",
        "(x",
    ]
    expected = evaluate_in_sqlite("? LIKE ?", *[(name, pattern) for name in names])
    assert (
        evaluate(spark, lambda name: patterns.like_ascii(name, pattern), names)
        == expected
    )


def test_similar_to_requires_full_match(spark):
    expected = {
        "ab1.%": True,
        "c\n22.%": True,
        "ab1x%": False,
        "ab1.x": False,
        "xab1.%": False,
        "ab1.%\n": False,
    }
    assert_maps(
        spark, lambda text: patterns.similar_to(text, "(ab|c_)[0-9]{1,2}.\\%"), expected
    )
