"""Match entire strings against SQL patterns using each engine's case-sensitivity rules."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column

_WILDCARDS = {"%": ".*", "_": "."}
_SIMILAR_OPERATORS = frozenset("|*+?(){},")


def _escape_regex_char(character: str) -> str:
    return character if character.isalnum() else f"\\x{{{ord(character):x}}}"


def like(text: Column, pattern: str) -> Column:
    """Apply a case-sensitive LIKE, as in PostgreSQL."""
    return text.like(pattern)


def ascii_like_regex(pattern: str) -> str:
    """Convert a SQLite LIKE pattern to a regex: case-insensitive for ASCII only, with no escape character."""
    body = "".join(
        _WILDCARDS.get(character) or _escape_regex_char(character)
        for character in pattern
    )
    return rf"(?is)\A{body}\z"


def like_ascii(text: Column, pattern: str) -> Column:
    """Apply LIKE with SQLite semantics."""
    return text.rlike(ascii_like_regex(pattern))


def ilike(text: Column, pattern: str) -> Column:
    """Apply a case-insensitive LIKE, lowercasing both sides by Unicode rules."""
    return text.ilike(pattern)


def similar_to(text: Column, pattern: str) -> Column:
    """Apply SIMILAR TO: LIKE wildcards plus groups, alternation, quantifiers and character classes."""

    def token_to_regex(match: re.Match[str]) -> str:
        if match["bracketed"] or match[0] in _SIMILAR_OPERATORS:
            return match[0]
        return _WILDCARDS.get(match[0]) or _escape_regex_char(match[0][-1])

    body = re.sub(r"(?s)(?P<bracketed>\[[^\]]+\])|\\.|.", token_to_regex, pattern)
    return text.rlike(rf"(?s)\A(?:{body})\z")


PATTERN_KINDS: dict[str, Callable[[Column, str], Column]] = {
    "like": like,
    "like_ascii": like_ascii,
    "ilike": ilike,
    "similar": similar_to,
}
