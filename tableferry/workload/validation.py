"""Validate that queries return the same results before and after a migration.

SQL text has to be planned on the driver, so statements and their outcomes pass through it
in bounded chunks. Query results stay on the cluster, where they are compared.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from threading import Lock
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row

from tableferry.errors import STATEMENT_ERRORS, ModelResponseError, error_text
from tableferry.execution import (
    DEFAULT_WORKERS,
    write_with_count,
    parallel_map,
    create_local_df,
)
from tableferry.migration.migrate import Migration, migrate
from tableferry.model import Database
from tableferry.plans.routes import Route, find_route
from tableferry.sinks.target import Target
from tableferry.sources.statements import QueryEngine, SparkDatabase, run_statement
from tableferry.storage import create_scratch_folder
from tableferry.workload.comparison import Comparison, QueryResult, compare_results
from tableferry.workload.reports import (
    RETRIES_EXHAUSTED,
    MATCHED,
    STATUSES,
    UNABLE_TO_MATCH,
    write_report,
)
from tableferry.workload.ties import compare_with_ties

MAX_ATTEMPTS = 5
STATEMENT_CHUNK_SIZE = 1000
REPORT_NAME = "query_report.csv"

_log = logging.getLogger(__name__)


class Attempt(NamedTuple):
    """A failed attempt: the candidate query (if any), its result (if it ran) and the failure reason."""

    statement: str | None
    result: QueryResult | None
    reason: str


class NoMoreCandidates(Exception):
    """Raised by a translator that has no more candidate queries."""


class StopTranslation(Exception):
    """Raised by a translator to stop retrying and report the given ``status`` and ``reason``."""

    def __init__(self, status: str, reason: str) -> None:
        super().__init__(reason)
        self.status = status


# Returns the next candidate query, given the workload row, the source result and the failed attempts.
Translator = Callable[[Row, QueryResult, Sequence[Attempt]], str | None]


class _QueryOutcome(NamedTuple):
    question_id: Any
    source_query: str
    converted_query: str
    status: str
    verified: bool
    attempts: int
    source_rows: int
    dest_rows: int
    reason: str


@dataclass(frozen=True)
class ValidationResult:
    """The validation report and the number of queries per status."""

    report: DataFrame
    totals: Mapping[str, int]

    @property
    def succeeded(self) -> bool:
        """Whether every query matched."""
        return self.totals[MATCHED] == sum(self.totals.values())


def listed_candidates(
    query: Row, expected: QueryResult, failed: Sequence[Attempt]
) -> str | None:
    """Return the next query from the workload's ``candidates`` column. This is the default translator."""
    if len(failed) >= len(query.candidates or ()):
        raise NoMoreCandidates
    return query.candidates[len(failed)]


def validate_workload(
    workload_df: DataFrame,
    source: QueryEngine,
    target: QueryEngine,
    route: str | Route,
    *,
    translator: Translator = listed_candidates,
    max_attempts: int = MAX_ATTEMPTS,
    accept_claims: bool = False,
    exact_digits: bool = True,
    report_path: str | None = None,
    workers: int = DEFAULT_WORKERS,
    chunk_size: int = STATEMENT_CHUNK_SIZE,
) -> ValidationResult:
    """Run each ``source_query`` once, then try its candidates until one returns the same result.

    ``workload_df`` must have ``question_id`` and ``source_query`` columns. Results are compared using the
    route's tolerance. A failed statement is reported without aborting the run.

    Rows are compared by position, unless a query's ``sort_columns`` lists the 1-based positions of its sort keys
    in the result. Rows that tie on those keys may then appear in any order. If a limit could split a group of
    tied rows, omit it from the source query and provide it as ``row_limit``.

    By default, a match claimed by the translator only consumes an attempt. With ``accept_claims``, the query is
    marked as matched, and the report includes a ``verified`` column that is true only for matches confirmed by
    comparing results.
    """
    tolerance = find_route(route).tolerance
    status_counts = Counter()
    lock = Lock()

    def validate(query: Row) -> _QueryOutcome:
        def compare(expected: QueryResult, actual: QueryResult) -> Comparison:
            if sort_columns := query.asDict().get("sort_columns"):
                return compare_with_ties(
                    expected,
                    actual,
                    tolerance,
                    sort_columns,
                    query.asDict().get("row_limit"),
                )
            return compare_results(expected, actual, tolerance, exact_digits)

        outcome = _validate_query(
            query, source, target, compare, translator, max_attempts, accept_claims
        )
        with lock:
            status_counts[outcome.status] += 1
        return outcome

    schema = (
        f"question_id {workload_df.schema['question_id'].dataType.simpleString()}, source_query string, "
        "converted_query string, status string, verified boolean, attempts int, source_rows bigint, "
        "dest_rows bigint, reason string"
    )
    report_df = _process_in_chunks(workload_df, validate, schema, workers, chunk_size)
    report_df = report_df if accept_claims else report_df.drop("verified")
    validation = ValidationResult(
        report_df, {status: status_counts[status] for status in STATUSES}
    )
    if report_path:
        write_report(validation.report, report_path)
    _log.info("queries per status: %s", validation.totals)
    return validation


def migrate_with_queries(
    route: str | Route,
    source: Database,
    target: Target,
    workload_df: DataFrame,
    work_dir: str,
    *,
    translator: Translator = listed_candidates,
    max_attempts: int = MAX_ATTEMPTS,
) -> tuple[Migration, ValidationResult]:
    """Migrate a database, then validate its workload against the loaded tables.

    A failed migration raises before any query runs. The report is written to the migration folder.
    """
    migration = migrate(route, source, target, work_dir)
    validation = validate_workload(
        workload_df,
        SparkDatabase(source),
        SparkDatabase(migration.database()),
        route,
        translator=translator,
        max_attempts=max_attempts,
        report_path=(migration.folder / REPORT_NAME).path,
    )
    return migration, validation


def run_statements(
    df: DataFrame, engine: QueryEngine, workers: int = DEFAULT_WORKERS
) -> DataFrame:
    """Fully execute each row's ``statement`` and replace that column with the outcome columns.

    The outcome columns are ``failed``, ``row_count``, ``column_count`` and ``error_text``. Duplicate
    statements run only once.
    """

    def execute(row: Row) -> tuple:
        try:
            result_df = run_statement(engine, row.statement)
            # A plain count would prune the select list and hide any errors in it.
            row_count = write_with_count(
                result_df,
                lambda out_df: out_df.write.format("noop").mode("append").save(),
            )
        except STATEMENT_ERRORS as error:
            return row.statement, True, 0, 0, error_text(error)
        return row.statement, False, row_count, len(result_df.columns), None

    schema = "text string, failed boolean, row_count bigint, column_count int, error_text string"
    outcomes_df = _process_in_chunks(
        df.select("statement").distinct(),
        execute,
        schema,
        workers,
        STATEMENT_CHUNK_SIZE,
    )
    return df.join(outcomes_df, df["statement"].eqNullSafe(outcomes_df["text"])).drop(
        "statement", "text"
    )


def _process_in_chunks(
    df: DataFrame,
    process_row: Callable[[Row], tuple],
    schema: str,
    workers: int,
    chunk_size: int,
) -> DataFrame:
    """Fetch one partition at a time and write each chunk's results to shared storage before processing the next."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "verdicts")
    for chunk in batched(df.toLocalIterator(), chunk_size):
        results_df = create_local_df(
            spark, parallel_map(spark, process_row, chunk, workers), schema
        )
        results_df.coalesce(1).write.mode("append").parquet(folder.path)
    return (
        spark.read.schema(schema).parquet(folder.path)
        if folder.exists()
        else create_local_df(spark, [], schema)
    )


def _validate_query(
    query: Row,
    source: QueryEngine,
    target: QueryEngine,
    compare: Callable[[QueryResult, QueryResult], Comparison],
    translator: Translator,
    max_attempts: int,
    accept_claims: bool,
) -> _QueryOutcome:
    try:
        expected = QueryResult.of(run_statement(source, query.source_query))
    except STATEMENT_ERRORS as error:
        reason = f"the source query failed: {error_text(error)}"
        return _QueryOutcome(
            query.question_id,
            query.source_query,
            "",
            UNABLE_TO_MATCH,
            False,
            0,
            0,
            0,
            reason,
        )

    attempts: list[Attempt] = []
    status = None
    verified = False
    reason = "there was no candidate to try"
    while status is None and len(attempts) < max_attempts:
        statement = result = None
        try:
            statement = translator(query, expected, tuple(attempts))
            result = QueryResult.of(run_statement(target, statement))
            verified, reason = compare(expected, result)
            status = MATCHED if verified else None
        except NoMoreCandidates:
            break
        except StopTranslation as stop:
            if stop.status != MATCHED or accept_claims:
                status, reason = stop.status, str(stop)
            else:
                reason = "a match was claimed, but only a comparison can grant one"
        except ModelResponseError as error:
            reason = f"there was no candidate: {error_text(error)}"
        except STATEMENT_ERRORS as error:
            statement, reason = (
                statement or "",
                f"the candidate failed: {error_text(error)}",
            )
        attempts.append(Attempt(statement, result, reason))

    # If the translator stops without proposing a candidate, its status applies to the unmodified source query.
    fallback = Attempt(query.source_query if status else "", None, reason)
    last_attempt = next(
        (attempt for attempt in reversed(attempts) if attempt.statement is not None),
        fallback,
    )
    return _QueryOutcome(
        query.question_id,
        query.source_query,
        converted_query=last_attempt.statement,
        status=status or RETRIES_EXHAUSTED,
        verified=verified,
        attempts=len(attempts),
        source_rows=expected.row_count,
        dest_rows=last_attempt.result.row_count if last_attempt.result else 0,
        reason=reason,
    )
