"""Validate query runs that were executed and logged by other engines.

For each question, attempt 0 is the source run and later attempts are candidate runs on the target.
Rows are joined on question, attempt and row number, so a very large result is distributed across all tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.execution import checkpoint
from tableferry.functions.tolerance import Cell, Tolerance
from tableferry.operators.joins import salted_join
from tableferry.plans.routes import ROUTES
from tableferry.workload.cells import CellPredicate, compare_cells, first_difference
from tableferry.workload.reports import RETRIES_EXHAUSTED, MATCHED, UNABLE_TO_MATCH
from tableferry.workload.validation import MAX_ATTEMPTS

_RUN_KEY = ["question_id", "attempt"]


@dataclass(frozen=True)
class RunLog:
    """A log of query runs and their result rows.

    ``runs`` has the columns ``question_id``, ``attempt``, ``route``, ``query_text``, ``column_names``,
    ``column_types`` and ``error_text``. ``rows`` has ``question_id``, ``attempt``, ``row_no`` and ``cells``.
    """

    runs: DataFrame
    rows: DataFrame

    def compare_shapes(self) -> DataFrame:
        """Compare each candidate's row and column counts with those of its source run.

        The ``verdict`` is ``error``, ``row_count``, ``column_count`` or ``match``.
        """
        count_columns = [
            "source_rows",
            "target_rows",
            "source_columns",
            "target_columns",
        ]
        verdict = F.coalesce(_shape_verdict(F.lit(False)), F.lit("match"))
        return _join_source_runs(self._sized_runs()).select(
            *_RUN_KEY, *count_columns, verdict.alias("verdict")
        )

    def compare(self, tolerance: Tolerance) -> DataFrame:
        """Return each candidate's ``verdict``: a shape verdict, ``cell`` or ``match``.

        For ``cell``, ``diff_row`` and ``diff_column`` locate the first mismatch.
        """
        verdicts_df = self._verdicts(
            self._sized_runs(),
            tolerance.cells_equal,
            F.lit(tolerance.empty_results_match),
        )
        return verdicts_df.select(*_RUN_KEY, "verdict", "diff_row", "diff_column")

    def diff_cells(self, tolerance: Tolerance) -> DataFrame:
        """Return all cell mismatches between each candidate and its source, where both runs succeeded."""
        candidate_rows_df = salted_join(
            self.rows.filter("attempt > 0"),
            self._sound_pairs().select(*_RUN_KEY),
            _RUN_KEY,
        )
        cells_df = compare_cells(
            self._aligned(candidate_rows_df), tolerance.cells_equal
        )
        return cells_df.filter("differs").select(
            *_RUN_KEY, "row_no", "column_no", "source_value", "target_value"
        )

    def compare_unordered(self) -> DataFrame:
        """Classify results as identical, reordered or different, using exact row equality.

        Rows that match by position cancel out, so only the remaining rows are compared as multisets.
        """
        mismatched_rows_df = (
            self._aligned(self.rows.filter("attempt > 0"))
            .filter("NOT source_cells <=> target_cells")
            .selectExpr(
                *_RUN_KEY,
                "stack(2, source_cells, 1, target_cells, -1) AS (cells, weight)",
            )
            .filter("cells IS NOT NULL")
        )
        unmatched_counts_df = (
            mismatched_rows_df.groupBy(*_RUN_KEY, "cells")
            .agg(F.sum("weight").alias("weight"))
            .groupBy(*_RUN_KEY)
            .agg(
                F.expr("sum(greatest(weight, 0)) AS in_source"),
                F.expr("sum(greatest(-weight, 0)) AS in_target"),
            )
        )
        return (
            self._sound_pairs()
            .join(unmatched_counts_df, _RUN_KEY, "left")
            .selectExpr(
                *_RUN_KEY,
                "coalesce(in_source, 0) AS only_in_source",
                "coalesce(in_target, 0) AS only_in_target",
                "CASE WHEN in_source IS NULL THEN 'identical' WHEN in_source + in_target = 0 THEN 'reordered' "
                "ELSE 'different' END AS verdict",
            )
        )

    def judge(self, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
        """Return one report row per question, evaluating candidates in order with each one's route tolerance."""
        runs_df = checkpoint(self._sized_runs())

        def cells_equal(source: Cell, target: Cell) -> Column:
            return _apply_route_tolerance(
                lambda tolerance: tolerance.cells_equal(source, target)
            )

        empty_results_match = _apply_route_tolerance(
            lambda tolerance: F.lit(tolerance.empty_results_match)
        )
        verdicts_df = self._verdicts(runs_df, cells_equal, empty_results_match)
        verdicts_df = verdicts_df.filter(
            ~F.col("source_failed") & (F.col("attempt") <= max_attempts)
        )
        verdict = F.when(F.col("route").isin(*ROUTES), F.col("verdict")).otherwise(
            "unknown_route"
        )
        evaluated_df = runs_df.join(
            verdicts_df.select(
                *_RUN_KEY, "diff_row", "diff_column", verdict.alias("verdict")
            ),
            _RUN_KEY,
            "left",
        )
        run_expr = "struct(attempt, query_text, row_count, error_text, verdict, diff_row, diff_column)"
        questions_df = evaluated_df.groupBy("question_id").agg(
            F.expr(
                f"get(collect_list(if(attempt = 0, {run_expr}, NULL)), 0) AS source"
            ),
            # Only attempts up to max_attempts have a verdict, which bounds the size of the collected list.
            F.expr(
                f"sort_array(collect_list(if(verdict IS NULL, NULL, {run_expr}))) AS candidates"
            ),
        )
        return _build_report(questions_df)

    def _sized_runs(self) -> DataFrame:
        row_counts_df = self.rows.groupBy(*_RUN_KEY).agg(
            F.count("*").alias("row_count")
        )
        row_count = F.expr("if(error_text IS NULL, coalesce(row_count, 0), 0)")
        return self.runs.join(row_counts_df, _RUN_KEY, "left").withColumn(
            "row_count", row_count
        )

    def _sound_pairs(self) -> DataFrame:
        return _join_source_runs(self.runs.withColumn("row_count", F.lit(None))).filter(
            "NOT source_failed AND NOT target_failed"
        )

    def _verdicts(
        self,
        runs_with_counts_df: DataFrame,
        cells_equal: CellPredicate,
        empty_results_match: Column,
    ) -> DataFrame:
        pairs_df = _join_source_runs(runs_with_counts_df).withColumn(
            "shape", _shape_verdict(empty_results_match)
        )
        cells_df = compare_cells(
            self._aligned(self.rows.filter("attempt > 0")), cells_equal
        )
        return pairs_df.join(
            cells_df.groupBy(*_RUN_KEY).agg(first_difference()), _RUN_KEY, "left"
        ).selectExpr(
            "*",
            "coalesce(shape, if(difference IS NULL, 'match', 'cell')) AS verdict",
            "if(shape IS NULL, difference.row_no, NULL) AS diff_row",
            "if(shape IS NULL, difference.column_no, NULL) AS diff_column",
        )

    def _aligned(self, candidate_rows_df: DataFrame) -> DataFrame:
        """Full outer join candidate rows to their source rows on run key and row number.

        The route and column kinds are attached only to source rows, since they do not affect comparisons with null.
        """
        pairs_df = self._sound_pairs().select(
            *_RUN_KEY, "route", "source_kinds", "target_kinds"
        )
        source_rows_df = self.rows.filter("attempt = 0").selectExpr(
            "question_id", "row_no", "cells AS source_cells"
        )
        expected_df = salted_join(source_rows_df, pairs_df, ["question_id"])
        actual_df = candidate_rows_df.selectExpr(
            *_RUN_KEY, "row_no", "cells AS target_cells"
        )
        return expected_df.join(actual_df, [*_RUN_KEY, "row_no"], "full")


def _join_source_runs(runs_df: DataFrame) -> DataFrame:
    """Join each candidate run to its question's source run. A missing source run counts as ``source_failed``."""

    def build_select_exprs(side: str) -> list[str]:
        return [
            f"error_text IS NOT NULL AS {side}_failed",
            f"row_count AS {side}_rows",
            f"coalesce(array_size(column_names), 0) AS {side}_columns",
            f"column_types AS {side}_kinds",
        ]

    sources_df = runs_df.filter("attempt = 0").selectExpr(
        "question_id", *build_select_exprs("source")
    )
    candidates_df = runs_df.filter("attempt > 0").selectExpr(
        *_RUN_KEY, "route", *build_select_exprs("target")
    )
    return candidates_df.join(sources_df, "question_id", "left").fillna(
        {"source_failed": True}
    )


def _shape_verdict(empty_results_match: Column) -> Column:
    check_column_count = ~(empty_results_match & (F.col("source_rows") == 0))
    return (
        F.when(F.expr("source_failed OR target_failed"), "error")
        .when(F.expr("source_rows <> target_rows"), "row_count")
        .when(
            F.expr("source_columns <> target_columns") & check_column_count,
            "column_count",
        )
    )


def _apply_route_tolerance(predicate: Callable[[Tolerance], Column]) -> Column:
    """Evaluate ``predicate`` with the tolerance of each row's route. Unknown routes evaluate to false."""
    routes_by_tolerance = defaultdict(list)
    for route in ROUTES.values():
        routes_by_tolerance[route.tolerance].append(route.name)
    branches = [
        F.when(F.col("route").isin(*names), predicate(tolerance))
        for tolerance, names in routes_by_tolerance.items()
    ]
    return F.coalesce(*branches, F.lit(False))


def _build_report(questions_df: DataFrame) -> DataFrame:
    first_match_expr = "int(array_position(candidates.verdict, 'match'))"
    reason_expr = """
        CASE WHEN source IS NULL THEN 'the source query was not run'
             WHEN source.error_text IS NOT NULL THEN 'the source query failed: ' || source.error_text
             WHEN last IS NULL THEN 'there was no candidate to try'
             WHEN last.verdict = 'match' THEN format_string('all %d rows match', last.row_count)
             WHEN last.verdict = 'error' THEN 'the candidate failed: ' || last.error_text
             WHEN last.verdict = 'cell' THEN format_string('row %d, column %d differs', last.diff_row, last.diff_column)
             WHEN last.verdict = 'unknown_route' THEN 'the route is unknown'
             ELSE format_string('the %ss differ', replace(last.verdict, '_', ' '))
        END"""
    status_expr = f"""
        CASE WHEN source IS NULL OR source.error_text IS NOT NULL THEN '{UNABLE_TO_MATCH}'
             WHEN last.verdict = 'match' THEN '{MATCHED}'
             ELSE '{RETRIES_EXHAUSTED}'
        END"""
    return (
        questions_df.withColumn(
            "attempts",
            F.expr(f"coalesce(nullif({first_match_expr}, 0), size(candidates))"),
        )
        .withColumn("last", F.expr("get(candidates, attempts - 1)"))
        .selectExpr(
            "question_id",
            "coalesce(source.query_text, '') AS source_query",
            "coalesce(last.query_text, '') AS converted_query",
            f"{status_expr} AS status",
            "attempts",
            "coalesce(source.row_count, 0) AS source_rows",
            "coalesce(last.row_count, 0) AS dest_rows",
            f"{reason_expr} AS reason",
        )
    )
