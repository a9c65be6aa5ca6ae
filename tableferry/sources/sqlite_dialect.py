"""Run SQLite queries on Spark with SQLite semantics, over tables of any size.

Spark accepts most of the dialect unchanged. Constructs that it rejects or evaluates differently are rewritten
textually: ``LIMIT a, b``, ``IIF``, ``strftime``, 64-bit ``REAL``, division, ``LIKE`` with a literal pattern,
and comparing a text column with a numeric literal. For other differences, use ``sqlite_queries.SqliteEngine``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, FractionalType, IntegralType, StringType

from tableferry.functions.columns import column, columns_of_type
from tableferry.functions.patterns import ascii_like_regex
from tableferry.model import Database
from tableferry.sources.statements import SparkDatabase

# Disable ANSI mode so that division by zero and invalid casts return null.
_SETTINGS = {"spark.sql.ansi.enabled": "false"}
_STRFTIME_TO_SPARK = {
    "%Y": "yyyy",
    "%m": "MM",
    "%d": "dd",
    "%H": "HH",
    "%M": "mm",
    "%S": "ss",
}
_LITERAL_PATTERN = r"'(?:[^']|'')*'"
_VERBATIM_PATTERN = rf"{_LITERAL_PATTERN}|`[^`]*`|\"[^\"]*\"|--[^\n]*|/\*[\s\S]*?\*/"


class SqliteOnSpark(SparkDatabase):
    """A :class:`SparkDatabase` that accepts statements in the SQLite dialect."""

    def __init__(self, database: Database) -> None:
        super().__init__(
            Database({name: _widen_types(df) for name, df in database.tables.items()}),
            _SETTINGS,
        )
        string_columns = sorted(
            {
                name
                for df in database.tables.values()
                for name in columns_of_type(df, StringType)
            }
        )
        self._text_column = (
            "|".join(
                rf"`{re.escape(name)}`|\b{re.escape(name)}\b" for name in string_columns
            )
            or "(?!)"
        )
        strftime_expr = "layout"
        for directive, pattern in _STRFTIME_TO_SPARK.items():
            strftime_expr = f"replace({strftime_expr}, '{directive}', date_format(try_cast(moment AS timestamp_ntz), '{pattern}'))"
        self.session.sql(
            f"CREATE TEMPORARY FUNCTION strftime(layout STRING, moment STRING) RETURN {strftime_expr}"
        )

    def query(self, statement: str) -> DataFrame:
        rewrite_rules = {
            r"\bLIMIT\s+(\d+)\s*,\s*(\d+)": r"LIMIT \2 OFFSET \1",
            r"\bIIF\s*\(": "IF(",
            r"\bAS\s+REAL\b": "AS DOUBLE",
            r"\bAS\s+INT(?:EGER)?\b": "AS BIGINT",
            r'"([^"`]*)"': r"`\1`",
            rf"((?:{self._text_column})\s*[<>=!]+\s*)(\d+(?:\.\d+)?)(?![\w.])": r"\1'\2'",
            r"(?<![\w.])(\d*\.\d+|\d+\.)(?![\w.])": r"\1D",
            rf"\bLIKE\s+({_LITERAL_PATTERN})(?!\s*(?:'|\|\||ESCAPE))": _like_to_rlike,
            _LITERAL_PATTERN: lambda found: found[0].replace("\\", "\\\\"),
        }
        for pattern, replacement in rewrite_rules.items():
            statement = _rewrite_statement(statement, pattern, replacement)
        return super().query(self._with_integer_division(statement))

    def _with_integer_division(self, statement: str) -> str:
        """Rewrite ``/`` as ``div`` for integer operands, relying on Spark's analyzer to reject ``div`` on floats."""
        slash_positions = [
            found.start()
            for found in re.finditer(rf"{_VERBATIM_PATTERN}|/", statement)
            if found[0] == "/"
        ]
        for offset_from_end in [
            len(statement) - position for position in slash_positions
        ]:
            position = len(statement) - offset_from_end
            candidate = f"{statement[:position]} div {statement[position + 1 :]}"
            with suppress(AnalysisException):
                super().query(candidate)
                statement = candidate
        return statement


def _widen_types(df: DataFrame) -> DataFrame:
    """Cast numeric columns to 64-bit types and booleans to integers, matching SQLite."""
    bigint_casts = {
        name: column(name).cast("bigint")
        for name in columns_of_type(df, IntegralType, BooleanType)
    }
    double_casts = {
        name: column(name).cast("double")
        for name in columns_of_type(df, FractionalType)
    }
    return df.withColumns(bigint_casts | double_casts)


def _like_to_rlike(found: re.Match[str]) -> str:
    return f"RLIKE '{ascii_like_regex(found[1][1:-1].replace("''", "'"))}'"


def _rewrite_statement(
    statement: str, pattern: str, replacement: str | Callable[[re.Match[str]], str]
) -> str:
    """Replace a pattern everywhere except inside string literals, quoted identifiers and comments."""

    def replace_match(found: re.Match[str]) -> str:
        return found["verbatim"] or (
            replacement(found) if callable(replacement) else found.expand(replacement)
        )

    return re.sub(
        rf"(?i){pattern}|(?P<verbatim>{_VERBATIM_PATTERN})", replace_match, statement
    )
