"""Row-by-row comparison of two query results of any size."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import column
from tableferry.functions.rendering import render, result_kind
from tableferry.functions.tolerance import Tolerance
from tableferry.operators.ordering import MaterializedOrder
from tableferry.workload.cells import compare_cells, first_difference

_SAMPLE_ROWS = 5


class Comparison(NamedTuple):
    """Whether two results match, with a human-readable reason."""

    matched: bool
    reason: str


@dataclass(frozen=True)
class QueryResult:
    """A query result materialized as numbered rows of cells rendered to strings."""

    saved: MaterializedOrder
    kinds: list[str]

    @classmethod
    def of(cls, result: DataFrame) -> QueryResult:
        """Materialize the query result, numbering rows in output order."""
        cells = F.array(
            *[render(column(field.name), field.dataType) for field in result.schema]
        )
        materialized = MaterializedOrder.of(
            result.select(cells.alias("cells")), "row_no"
        )
        return cls(
            materialized, [result_kind(field.dataType) for field in result.schema]
        )

    @property
    def rows(self) -> DataFrame:
        return self.saved.numbered

    @property
    def row_count(self) -> int:
        return self.saved.row_count

    @cached_property
    def sample(self) -> list[list[str | None]]:
        """The first and last few rows, for display."""
        sample_df = self.rows.filter(
            ~F.col("row_no").between(_SAMPLE_ROWS + 1, self.row_count - _SAMPLE_ROWS)
        )
        return [
            row.cells for row in sorted(sample_df.collect(), key=lambda row: row.row_no)
        ]


def compare_shape(
    source: QueryResult, target: QueryResult, tolerance: Tolerance
) -> Comparison:
    """Compare row counts, then column counts. Column names are ignored."""
    if source.row_count != target.row_count:
        return Comparison(
            False,
            f"the source has {source.row_count} rows and the target {target.row_count}",
        )
    if len(source.kinds) != len(target.kinds) and (
        source.row_count or not tolerance.empty_results_match
    ):
        return Comparison(
            False,
            f"the source has {len(source.kinds)} columns and the target {len(target.kinds)}",
        )
    return Comparison(True, f"all {source.row_count} rows match")


def compare_results(
    source: QueryResult,
    target: QueryResult,
    tolerance: Tolerance,
    exact_digits: bool = True,
) -> Comparison:
    """Compare the result shapes, then all cells by position.

    Integers and decimals are compared at full precision. If ``exact_digits`` is false, all numbers
    are compared as doubles.
    """
    shape_check = compare_shape(source, target, tolerance)
    if not shape_check.matched or not source.row_count:
        return shape_check
    (mismatch,) = (
        _compare_result_cells(source, target, tolerance, exact_digits)
        .agg(first_difference())
        .first()
    )
    if mismatch is None:
        return shape_check
    details = f"{mismatch.source_value!r} in the source and {mismatch.target_value!r} in the target"
    return Comparison(
        False, f"row {mismatch.row_no}, column {mismatch.column_no} is {details}"
    )


def diff_cells(
    source: QueryResult, target: QueryResult, tolerance: Tolerance
) -> DataFrame:
    """Return ``row_no``, ``column_no`` and both values for each mismatched cell. Missing cells are null."""
    mismatches_df = _compare_result_cells(
        source, target, tolerance, exact_digits=True
    ).filter("differs")
    return mismatches_df.select("row_no", "column_no", "source_value", "target_value")


def _compare_result_cells(
    source: QueryResult, target: QueryResult, tolerance: Tolerance, exact_digits: bool
) -> DataFrame:
    aligned_df = _prefix_result_columns(source, "source").join(
        _prefix_result_columns(target, "target"), "row_no", "full"
    )
    return compare_cells(
        aligned_df, replace(tolerance, exact_digits=exact_digits).cells_equal
    )


def _prefix_result_columns(result: QueryResult, side: str) -> DataFrame:
    kind_literals = ", ".join(f"'{kind}'" for kind in result.kinds)
    return result.rows.selectExpr(
        "row_no", f"cells AS {side}_cells", f"array({kind_literals}) AS {side}_kinds"
    )
