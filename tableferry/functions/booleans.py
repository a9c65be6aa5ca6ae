"""Convert flags between strings, bits and booleans. Whitespace is never trimmed, and nulls are preserved."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.functions.nulls import null_empty_or_word

# Accepted true and false strings for boolean columns, followed by those for bit columns.
TRUTHY_STRINGS = ("true", "1", "t", "y", "yes")
FALSY_STRINGS = ("false", "0", "f", "n", "no")
BIT_TRUE_STRINGS = ("t", "true", "1", "yes")
BIT_FALSE_STRINGS = ("f", "false", "0", "no")


def _matches_any_ignore_case(text: Column, values: tuple[str, ...]) -> Column:
    return text.rlike(rf"(?i)\A(?:{'|'.join(values)})\z")


def is_truthy(text: Column) -> Column:
    """Return true for a truthy string (case-insensitive) and false for any other string."""
    return _matches_any_ignore_case(text, TRUTHY_STRINGS)


def truthy(text: Column) -> Column:
    """Like :func:`is_truthy`, but return null for empty strings and the string 'NULL'."""
    return is_truthy(null_empty_or_word(text))


def parse_flag(text: Column) -> Column:
    """Parse a truthy or falsy string (case-insensitive) as a boolean, or return null if unrecognized."""
    return F.when(is_truthy(text), True).when(
        _matches_any_ignore_case(text, FALSY_STRINGS), False
    )


def parse_bit(text: Column) -> Column:
    """Parse an accepted bit value (case-insensitive) as 1 or 0, or return null if unrecognized."""
    return (
        F.when(_matches_any_ignore_case(text, BIT_TRUE_STRINGS), 1)
        .when(_matches_any_ignore_case(text, BIT_FALSE_STRINGS), 0)
        .cast("tinyint")
    )


def parse_zero_or_one(value: Column) -> Column:
    """Parse exactly 0 or 1, numeric or string, as a boolean. Return null for anything else."""
    text = value.cast("string")
    return F.when(text == "1", True).when(text == "0", False)


def text_to_bit(text: Column) -> Column:
    """Normalize accepted bit values to '1' or '0', and empty strings to '0'. Other strings are unchanged."""
    return (
        F.when(_matches_any_ignore_case(text, BIT_TRUE_STRINGS), "1")
        .when(_matches_any_ignore_case(text, (*BIT_FALSE_STRINGS, "")), "0")
        .otherwise(text)
    )


def bool_to_bit(flag: Column) -> Column:
    """Cast a boolean to 1 or 0."""
    return flag.cast("tinyint")


def bit_to_letter(bit: Column) -> Column:
    """Map 0 to 'f' and 1 to 't'. Other values pass through as strings."""
    text = bit.cast("string")
    return F.when(text == "0", "f").when(text == "1", "t").otherwise(text)


BOOLEAN_POLICIES: dict[str, Callable[[Column], Column]] = {
    "truthy": truthy,
    "text_to_bit": text_to_bit,
    "bool_to_bit": bool_to_bit,
    "bit_to_letter": bit_to_letter,
}
