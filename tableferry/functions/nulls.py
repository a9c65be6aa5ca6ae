"""Policies for converting the null markers found in exports to null.

The policies differ intentionally. ``NA`` is a valid code in one database and a missing value in
another, so each route chooses its own policy. Matching is always case-sensitive.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.functions.columns import evaluate_once
from tableferry.functions.text import remove_substring, strip, full_match_pattern

# Null marker sets, from narrowest to broadest.
BASIC_NULL_MARKERS = ("", "NULL")
NULL_MARKERS = ("", "\\N", "\\\\N")
BROAD_NULL_MARKERS = ("", "NULL", "null", "\\N", "N/A", "NA")

# Exported representations of non-finite floats, which many targets cannot store.
SPECIAL_FLOATS = ("NaN", "Infinity", "-Infinity")


def _null_if_in(text: Column, markers: tuple[str, ...]) -> Column:
    return F.when(~text.isin(*markers), text)


def null_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def null_empty_or_word(text: Column) -> Column:
    """Convert empty strings and the string ``NULL`` to null."""
    return _null_if_in(text, BASIC_NULL_MARKERS)


def null_marker(text: Column) -> Column:
    """Strip whitespace, then convert empty strings and backslash null markers to null."""
    return evaluate_once(
        strip(text), lambda stripped: _null_if_in(stripped, NULL_MARKERS)
    )


def null_padded_marker(text: Column) -> Column:
    """Like :func:`null_marker`, but preserve whitespace around the remaining values."""
    return F.when(
        ~text.rlike(full_match_pattern("|".join(map(re.escape, NULL_MARKERS)))), text
    )


def null_broad(text: Column) -> Column:
    """Strip whitespace, convert all common null markers to null, and remove embedded backslash markers."""
    cleaned = evaluate_once(
        strip(text), lambda stripped: _null_if_in(stripped, BROAD_NULL_MARKERS)
    )
    return evaluate_once(
        remove_substring(remove_substring(cleaned, "\\\\N"), "\\N"), null_empty
    )


def null_special_float_text(text: Column) -> Column:
    """Convert the exact strings ``NaN``, ``Infinity`` and ``-Infinity`` to null."""
    return _null_if_in(text, SPECIAL_FLOATS)


def is_finite(number: Column) -> Column:
    """Return whether the number is finite. NaN fails the check because Spark orders it above infinity."""
    return F.abs(number) < math.inf


def null_non_finite(number: Column) -> Column:
    """Convert NaN and infinite values to null."""
    return F.when(is_finite(number), number)


NULL_POLICIES: dict[str, Callable[[Column], Column]] = {
    "empty": null_empty,
    "empty_or_word": null_empty_or_word,
    "marker": null_marker,
    "broad": null_broad,
}
