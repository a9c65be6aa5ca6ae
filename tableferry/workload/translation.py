"""Query translators for ``validate_workload`` that generate candidates using feedback from failed attempts.

Translators only generate candidates. Each candidate runs read-only and is verified by comparing results.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Row
from pyspark.sql.types import BooleanType, DataType, StringType

from tableferry.errors import ModelResponseError
from tableferry.functions.columns import columns_of_type
from tableferry.language_model import LanguageModel, request_json, make_replay_model
from tableferry.model import Database
from tableferry.workload.comparison import QueryResult
from tableferry.workload.reports import STATUSES
from tableferry.workload.validation import Attempt, StopTranslation, NoMoreCandidates

_PROMPT_TEMPLATE = """\
A database has moved from {source_dialect} to {target_dialect}. Write the query that returns, on the new
tables, the same rows in the same order as the source query does on the old ones. Learn from the
failed attempts, if there are any. Reply with one JSON object: {{"converted_query": "<the query>"}}, or
{{"conversion_finished": "unable_to_match", "notes": "<why>"}} if the new tables cannot give that result."""
_REPLY_FIELDS = ("converted_query", "conversion_finished", "notes")


@dataclass(frozen=True)
class ModelTranslator:
    """Translates queries by prompting a language model with both schemas, result samples and all failed attempts."""

    model: LanguageModel
    source: Database
    target: Database
    source_dialect: str
    target_dialect: str

    def __call__(
        self, query: Row, expected: QueryResult, failed_attempts: Sequence[Attempt]
    ) -> str:
        context = {
            "old_tables": _get_schemas(self.source),
            "new_tables": _get_schemas(self.target),
            "source_query": query.source_query,
            "source_result": _summarize_result(expected),
            "failed_attempts": [
                {
                    "query": attempt.statement,
                    "problem": attempt.reason,
                    "result": _summarize_result(attempt.result),
                }
                for attempt in failed_attempts
            ],
        }
        prompt = _PROMPT_TEMPLATE.format(
            source_dialect=self.source_dialect, target_dialect=self.target_dialect
        )
        reply = request_json(self.model, prompt, context, strict=True)
        statement, status, notes = values = [
            reply.get(name, "") for name in _REPLY_FIELDS
        ]
        if not all(isinstance(value, str) for value in values):
            raise ModelResponseError(
                f"each of {', '.join(_REPLY_FIELDS)} must be text or absent"
            )
        if status in STATUSES:
            raise StopTranslation(status, notes or f"the model concluded {status}")
        if status or not statement:
            raise ModelResponseError(
                f"there is no status {status!r}"
                if status
                else "the model's reply holds no query"
            )
        return statement


@dataclass(frozen=True)
class RecordedTranslator:
    """Replays each workload row's raw ``replies`` through a :class:`ModelTranslator`, one per attempt."""

    source: Database
    target: Database
    source_dialect: str
    target_dialect: str

    def __call__(
        self, query: Row, expected: QueryResult, failed_attempts: Sequence[Attempt]
    ) -> str:
        model = make_replay_model((query.replies or [])[len(failed_attempts) :])
        return ModelTranslator(model, **vars(self))(query, expected, failed_attempts)


class RewriteRule(NamedTuple):
    """A regex substitution to apply when the failure reason matches the ``symptom`` regex."""

    symptom: str
    pattern: str
    replacement: str

    def apply(self, statement: str) -> str:
        """Rewrite the statement, leaving the contents of string literals unchanged."""

        def replace_match(match: re.Match[str]) -> str:
            return match["literal"] or match.expand(self.replacement)

        return re.sub(
            rf"(?i){self.pattern}|(?P<literal>'[^']*')", replace_match, statement
        )


_RESULT_MISMATCH_PATTERN = "^the source has|^row "

# Rewrites for SQLite constructs that fail or return different results on Spark.
SQLITE_REWRITE_RULES = (
    RewriteRule(
        "PARSE_SYNTAX_ERROR", r"\bLIMIT\s+(\d+)\s*,\s*(\d+)", r"LIMIT \2 OFFSET \1"
    ),
    RewriteRule(
        "UNRESOLVED_ROUTINE",
        r"\bstrftime\(\s*'%Y'\s*,([^()]+)\)",
        r"date_format(\1, 'yyyy')",
    ),
    RewriteRule(_RESULT_MISMATCH_PATTERN, r"\bAS\s+REAL\b", "AS DOUBLE"),
    RewriteRule(_RESULT_MISMATCH_PATTERN, r"\bLIKE\b", "ILIKE"),
)


@dataclass(frozen=True)
class RemedyTranslator:
    """Translates without a model: tries the original query, then applies the rewrite rules matching each failure."""

    remedies: Sequence[RewriteRule]

    @classmethod
    def from_sqlite(cls, target: Database) -> RemedyTranslator:
        """Create a translator with the SQLite rewrite rules.

        Also adds rules for numeric literals compared with the target's boolean and string columns.
        """
        rules = list(SQLITE_REWRITE_RULES)
        if boolean_col_pattern := _build_column_pattern(target, BooleanType):
            for bit, literal in (("1", "TRUE"), ("0", "FALSE")):
                rules.append(
                    RewriteRule(
                        "BOOLEAN",
                        rf"({boolean_col_pattern}\s*(?:=|<>|!=)\s*){bit}\b",
                        rf"\g<1>{literal}",
                    )
                )
        if string_col_pattern := _build_column_pattern(target, StringType):
            failure_pattern = f"CAST_INVALID_INPUT|{_RESULT_MISMATCH_PATTERN}"
            int_pattern = r"(\d+)(?![\w.])"
            rules.append(
                RewriteRule(
                    failure_pattern,
                    rf"({string_col_pattern}\s*[<>=!]+\s*){int_pattern}",
                    r"\1'\2'",
                )
            )
            rules.append(
                RewriteRule(
                    failure_pattern,
                    rf"({string_col_pattern}\s+BETWEEN)\s+{int_pattern}\s+AND\s+{int_pattern}",
                    r"\1 '\2' AND '\3'",
                )
            )
        return cls(rules)

    def __call__(
        self, query: Row, expected: QueryResult, failed_attempts: Sequence[Attempt]
    ) -> str:
        if not failed_attempts:
            return query.source_query
        statement = failed_attempts[-1].statement
        for rule in self.remedies:
            if re.search(rule.symptom, failed_attempts[-1].reason):
                statement = rule.apply(statement)
        if statement == failed_attempts[-1].statement:
            raise NoMoreCandidates
        return statement


def _build_column_pattern(database: Database, data_type: type[DataType]) -> str | None:
    """Build a regex matching the quoted or unquoted name of any ``data_type`` column, or None if there are none."""
    names = sorted(
        {
            name
            for df in database.tables.values()
            for name in columns_of_type(df, data_type)
        }
    )
    return rf"(?<!\w)(?:{'|'.join(map(re.escape, names))})`?" if names else None


def _get_schemas(database: Database) -> dict[str, dict[str, str]]:
    return {name: dict(df.dtypes) for name, df in database.tables.items()}


def _summarize_result(result: QueryResult | None) -> dict | None:
    return result and {
        "row_count": result.row_count,
        "first_and_last_rows": result.sample,
    }
