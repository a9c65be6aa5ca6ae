"""String cleaning helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode property White_Space.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes spaces only."""
    return F.btrim(text, F.lit(WHITESPACE))


def full_match_pattern(pattern: str) -> str:
    """Anchor ``pattern`` to match the entire string, allowing surrounding whitespace."""
    return rf"\A\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+\z"


def remove_substring(text: Column, substring: str) -> Column:
    """Remove every occurrence of ``substring``."""
    return F.replace(text, F.lit(substring))


def drop_carriage_returns(text: Column) -> Column:
    """Remove carriage returns left in values by Windows line endings."""
    return remove_substring(text, "\r")


def abbreviate(text: Column, width: int) -> Column:
    """Truncate text longer than ``width`` characters for display, appending an ellipsis."""
    return F.when(
        F.length(text) > width, F.concat(F.substring(text, 1, width), F.lit("..."))
    ).otherwise(text)
