"""Validate, parse and serialize JSON text per RFC 8259, which sets no limit on depth or length."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.functions.columns import evaluate_once, quoted
from tableferry.functions.text import strip

_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)
_STRICT_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **_UNLIMITED_PARSER_OPTIONS,
}
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_VALID_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_STRING_MARKER = "'"

# Spark's JSON library has two non-configurable limits: member name length and the nesting depth of a copied
# value. No JSON path uses a name this long or a value this deep, so both are truncated before parsing.
_MAX_NAME_LENGTH = 10_000
_MAX_NESTING_DEPTH = 500


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one JSON value, ignoring surrounding whitespace. False for null.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text is
    embedded both in an array and as an object member, followed by a sentinel member holding its hash.
    Only a single, complete value is valid in both positions and lets the parser reach the sentinel.
    """

    def is_single_value(value: Column) -> Column:
        checksum = F.xxhash64(value)
        parts = (
            F.lit('{"a":['),
            value,
            F.lit('],"b":'),
            value,
            F.lit(',"seal":'),
            checksum.cast("string"),
            F.lit("}"),
        )
        return F.from_json(F.concat(*parts), "seal bigint", _STRICT_PARSER_OPTIONS)[
            "seal"
        ].eqNullSafe(checksum)

    return evaluate_once(_replace_long_names(text), is_single_value)


def valid_json(text: Column) -> Column:
    """Return the text unchanged if it is valid JSON, otherwise null."""
    return F.when(is_json(text), text)


def prepare_json_document(text: Column) -> Column:
    """Prepare text for :func:`json_scalar` and :func:`json_objects`, returning null for invalid JSON.

    Spark's extractors do not distinguish the string ``"null"`` from the literal ``null``, or objects
    from strings that look like objects. Prefixing every string value with a marker removes the ambiguity.
    """
    string_value_pattern = (
        rf'\G((?:[^"]++|"{_STRING_BODY}"(?=\s*+:))*+)"({_STRING_BODY})"'
    )
    sanitized = evaluate_once(_replace_long_names(text), _truncate_deep_nesting)
    return F.when(
        is_json(text),
        F.regexp_replace(sanitized, string_value_pattern, f'$1"{_STRING_MARKER}$2"'),
    )


def scalar_text(member: Column) -> Column:
    """Return a value from a prepared document as a string, or null for JSON null, objects and arrays."""
    return F.when(member.startswith(_STRING_MARKER), F.substr(member, F.lit(2))).when(
        member.rlike(r"\A[-0-9tf]"), member
    )


def json_scalar(document: Column, path: str) -> Column:
    """Extract the scalar at a path such as ``$.audit.level`` or ``$.flags[0]`` from a prepared document."""
    for name, index in re.findall(r"\.([^.\[]+)|\[(\d+)\]", path):
        document = (
            json_members(document, [name])[name]
            if name
            else F.get(_elements(document), int(index))
        )
    return evaluate_once(document, scalar_text)


def json_members(document: Column, names: Sequence[str]) -> Column:
    """Extract the named members of a prepared JSON object as a struct, for use with :func:`scalar_text`."""
    return F.from_json(
        document,
        ", ".join(f"{quoted(name)} string" for name in names),
        _STRICT_PARSER_OPTIONS,
    )


def json_objects(document: Column) -> Column:
    """Extract the objects from a prepared JSON array, each as a prepared document."""
    return F.filter(_elements(document), lambda element: element.startswith("{"))


def to_json_text(nested: Column) -> Column:
    """Serialize an array, map or struct to JSON, keeping nulls and adding a space after each comma and colon."""
    compact = F.to_json(nested, {"ignoreNullFields": "false", "timeZone": "UTC"})
    return F.regexp_replace(compact, rf'\G((?:"{_STRING_BODY}"|[^",:]++)*+[,:])', "$1 ")


def _elements(document: Column) -> Column:
    return F.from_json(document, "array<string>", _STRICT_PARSER_OPTIONS)


def _replace_long_names(text: Column) -> Column:
    """Strip the text and replace each well-formed member name over the length limit with a placeholder."""
    short_string_pattern = rf'"(?:[^"\\]|\\.){{0,{_MAX_NAME_LENGTH}}}+"'
    long_name_pattern = rf'\G((?:[^"]++|"{_STRING_BODY}"(?!\s*+:)|{short_string_pattern})*+)"{_VALID_STRING_BODY}"'
    shortened = F.regexp_replace(text, long_name_pattern, '$1"..."')
    return strip(
        F.when(F.octet_length(text) > _MAX_NAME_LENGTH, shortened).otherwise(text)
    )


def _truncate_deep_nesting(document: Column) -> Column:
    """Empty the arrays and objects at the nesting depth limit in a valid JSON document."""

    def track_depth(state: Column, token: Column) -> Column:
        opens = token.isin("[", "{").cast("int")
        closes = token.isin("]", "}").cast("int")
        at_max_depth = (opens + closes == 1) & (
            state["depth"] + opens == _MAX_NESTING_DEPTH
        )
        bounds = F.when(
            at_max_depth, F.array_append(state["cuts"], state["seen"] + opens)
        ).otherwise(state["cuts"])
        depth = state["depth"] + opens - closes
        return F.struct(
            depth.alias("depth"),
            (state["seen"] + 1).alias("seen"),
            bounds.alias("cuts"),
        )

    def drop_deep_tokens(tokens: Column) -> Column:
        def concat_slices(bounds: Column) -> Column:
            def get_slice(index: Column) -> Column:
                return F.slice(
                    tokens, bounds[index] + 1, bounds[index + 1] - bounds[index]
                )

            return F.flatten(
                F.transform(
                    F.sequence(F.lit(0), F.size(bounds) - 2, F.lit(2)), get_slice
                )
            )

        initial = F.expr(
            "CAST((0, 0, array(0)) AS struct<depth: int, seen: int, cuts: array<int>>)"
        )
        return evaluate_once(
            F.array_append(
                F.aggregate(tokens, initial, track_depth)["cuts"], F.size(tokens)
            ),
            concat_slices,
        )

    token_pattern = rf'[\[\]{{}}]|(?:[^"\[\]{{}}]++|"{_STRING_BODY}")++'
    truncated = F.array_join(
        evaluate_once(
            F.regexp_extract_all(document, F.lit(token_pattern), 0), drop_deep_tokens
        ),
        "",
    )
    return F.when(
        F.octet_length(document) > 2 * _MAX_NESTING_DEPTH, truncated
    ).otherwise(document)
