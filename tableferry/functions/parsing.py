"""Strict parsers for typed values stored as strings.

Spark's built-in casts are too lenient for a migration: they accept ``1d`` and ``0x1p3`` as numbers and
``2024`` as a date. Each parser here validates the format first, allows surrounding whitespace, and returns
null for invalid input. The parsers never raise and do not depend on the session time zone or ANSI mode.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.functions.columns import evaluate_once
from tableferry.functions.nulls import null_non_finite
from tableferry.functions.text import remove_substring, strip, full_match_pattern

INTEGER_PATTERN = r"[+-]?[0-9]++"
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

_YEAR_PATTERN = r"(?!0000)\d{4}"
DATE = rf"{_YEAR_PATTERN}-\d\d-\d\d|{_YEAR_PATTERN}/\d\d/\d\d|\d\d/\d\d/{_YEAR_PATTERN}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_OFFSET_PATTERN = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
TIMESTAMP_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d[ T]{_TIME_PATTERN}(?:\.\d{{1,6}})?(?:{_OFFSET_PATTERN})?"
_SECONDS_WIDTH = len("YYYY-MM-DD HH:MM:SS")
_HEX_PATTERN = r"(?:\\x)?(?:[0-9a-fA-F]{2})*+"


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer."""
    return F.when(
        text.rlike(full_match_pattern(INTEGER_PATTERN)), strip(text).try_cast("bigint")
    )


def parse_number(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    return evaluate_once(
        F.when(
            text.rlike(full_match_pattern(NUMBER_PATTERN)),
            strip(text).try_cast("double"),
        ),
        null_non_finite,
    )


def parse_float(text: Column) -> Column:
    """Like :func:`parse_number`, but also accept nan, inf and infinity (case-insensitive, optionally signed)."""
    non_finite = (
        F.when(text.rlike(full_match_pattern(r"(?i)[+-]?nan")), math.nan)
        .when(text.rlike(full_match_pattern(r"(?i)\+?inf(?:inity)?")), math.inf)
        .when(text.rlike(full_match_pattern(r"(?i)-inf(?:inity)?")), -math.inf)
    )
    return F.coalesce(parse_number(text), non_finite)


def parse_exact_number(text: Column) -> Column:
    """Like :func:`parse_number`, but return null for integers large enough to lose precision as a double."""
    number = parse_number(text)
    return F.when(
        ~text.rlike(full_match_pattern(INTEGER_PATTERN))
        | (F.abs(number) < float(2**53)),
        number,
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD, YYYY/MM/DD or MM/DD/YYYY format."""
    year_first = F.regexp_replace(strip(text), r"\A(\d\d/\d\d)/(\d{4})", "$2/$1")
    return F.when(
        text.rlike(full_match_pattern(DATE)),
        F.replace(year_first, F.lit("/"), F.lit("-")).try_cast("date"),
    )


def parse_wall_clock(text: Column) -> Column:
    """Parse an ISO timestamp as ``timestamp_ntz``, discarding fractional seconds and the UTC offset."""
    truncated = F.substring(strip(text), 1, _SECONDS_WIDTH)
    return F.when(
        text.rlike(full_match_pattern(TIMESTAMP_PATTERN)),
        truncated.try_cast("timestamp_ntz"),
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO timestamp as an instant with microsecond precision, assuming UTC if it has no offset."""
    with_offset = F.regexp_replace(
        strip(text), rf"\A(.{{{_SECONDS_WIDTH}}}[.0-9]*)\z", "$1Z"
    )
    return F.when(
        text.rlike(full_match_pattern(TIMESTAMP_PATTERN)),
        with_offset.try_cast("timestamp"),
    )


def parse_hex(text: Column) -> Column:
    """Parse pairs of hex digits as binary, allowing an optional backslash-x prefix."""
    return F.when(
        text.rlike(full_match_pattern(_HEX_PATTERN)),
        F.unhex(remove_substring(strip(text), "\\x")),
    )
