"""Compare sorted query results, allowing for different tie-breaking between engines.

Rows with equal sort keys can be returned in any order, and a limit can keep any subset of them. Each position in
the source result therefore identifies a tie group, not a specific row. The target result is correct if each of
its rows can be matched to a distinct source row from the tie group at that position.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tableferry.execution import checkpoint, run_in_parallel
from tableferry.functions.columns import FLOAT_TYPES, column, quoted
from tableferry.functions.dialects import sort_key as dialect_order
from tableferry.functions.nulls import is_finite
from tableferry.functions.rendering import render, result_kind
from tableferry.functions.tolerance import Tolerance
from tableferry.operators.joins import Lookup
from tableferry.operators.matching import MAX_BLOCK_ROWS, count_max_matches
from tableferry.operators.ordering import with_position
from tableferry.workload.comparison import Comparison, QueryResult, compare_shape


@dataclass(frozen=True)
class TiedResults:
    """Source and target rows joined on ``answer`` (result group) and ``place`` (row position).

    Each position includes the source's ``tie`` group, so the results can be compared under any limit.
    """

    places: DataFrame
    numbers: Sequence[str]
    tolerance: Tolerance

    @classmethod
    def of(
        cls,
        source: DataFrame,
        target: DataFrame,
        sort_key: Sequence[str],
        tolerance: Tolerance,
        *,
        descending: Sequence[str] = (),
        dialect: str = "sqlite",
        groups: Sequence[str] = (),
        target_ties: Sequence[Column] = (),
        target_order: Sequence[Column | str] | None = None,
    ) -> TiedResults:
        """Sort both results and join them by position. See :func:`compare_tied_results` for the parameters."""
        order_by = [
            dialect_order(column(name), dialect, name in descending)
            for name in sort_key
        ]
        field_pairs = [
            (field, target.schema[field.name])
            for field in source.schema
            if field.name not in groups
        ]
        source_row, numeric_names = _build_row_comparison_fields(
            [
                _build_cell_comparison_fields(src, tgt, tolerance)
                for src, tgt in field_pairs
            ]
        )
        target_row, _ = _build_row_comparison_fields(
            [
                _build_cell_comparison_fields(tgt, src, tolerance)
                for src, tgt in field_pairs
            ]
        )
        tie_key = F.struct(*map(quoted, sort_key)).alias("tie")
        numbered_source_df, numbered_target_df = run_in_parallel(
            source.sparkSession,
            lambda: _add_row_positions(
                source, groups, order_by, tie_key, source_row.alias("source")
            ),
            lambda: _add_row_positions(
                target,
                groups,
                target_order or [*order_by, *target_ties],
                target_row.alias("target"),
            ),
        )
        return cls(
            checkpoint(
                numbered_source_df.join(numbered_target_df, ["answer", "place"], "full")
            ),
            numeric_names,
            tolerance,
        )

    def compare(
        self, limit: int | None = None, max_block_rows: int = MAX_BLOCK_ROWS
    ) -> DataFrame:
        """Compare the first ``limit`` rows of each result group, or all rows if ``limit`` is None."""
        is_within_limit = F.lit(True) if limit is None else F.col("place") <= limit

        def select_side(side: str, df: DataFrame) -> DataFrame:
            count_exprs = [
                f"{int(side == name)}L AS {name}s" for name in ("source", "target")
            ]
            value_exprs = f"struct(tie, {side}.label) AS label", *(
                f"{side}.{field}" for field in self.numbers
            )
            return df.filter(f"{side} IS NOT NULL AND tie IS NOT NULL").selectExpr(
                "answer AS scope", *value_exprs, *count_exprs
            )

        combined_df = select_side("source", self.places).union(
            select_side("target", self.places.filter(is_within_limit))
        )
        match_counts_df = count_max_matches(
            combined_df, self.numbers, self.tolerance, max_block_rows
        ).toDF("answer", "paired_rows")
        row_counts = [
            F.count_if(is_within_limit & F.isnotnull(side)).alias(f"{side}_rows")
            for side in ("source", "target")
        ]
        counts_df = (
            self.places.groupBy("answer")
            .agg(*row_counts)
            .join(match_counts_df, "answer", "left")
            .fillna(0, ["paired_rows"])
        )
        matched_expr = (
            "paired_rows = source_rows AND paired_rows = target_rows AS matched"
        )
        return counts_df.selectExpr(
            "answer.*", "source_rows", "target_rows", "paired_rows", matched_expr
        )


def compare_tied_results(
    source: DataFrame,
    target: DataFrame,
    sort_key: Sequence[str],
    tolerance: Tolerance,
    limit: int | None = None,
    **sort_options: Sequence | str,
) -> DataFrame:
    """Check whether the sorted target result matches any valid ordering of the source result.

    ``source`` contains the rows before ``limit`` is applied, and columns are compared by name. The source is sorted
    by ``sort_key``, in descending order for the columns in ``descending``, with the null ordering of ``dialect``.
    The target uses the same order with ``target_ties`` as tie-breakers, unless ``target_order`` (such as a recorded
    row number) overrides it. If ``groups`` is set, each distinct key in those columns is a separate result.

    Returns one row per non-empty result with ``source_rows``, ``target_rows``, ``paired_rows`` (the maximum number
    of matching positions under any single source ordering) and ``matched`` (whether all three counts are equal).
    """
    return TiedResults.of(source, target, sort_key, tolerance, **sort_options).compare(
        limit
    )


def compare_with_ties(
    source: QueryResult,
    target: QueryResult,
    tolerance: Tolerance,
    sort_columns: Sequence[int],
    limit: int | None = None,
) -> Comparison:
    """Run a tie-aware comparison of two results already sorted by ``sort_columns`` (1-based positions).

    ``source`` is the result before ``limit`` is applied, and ``target`` is the result after it.
    """
    row_count = source.row_count if limit is None else min(limit, source.row_count)
    shape_check = compare_shape(
        replace(source, saved=replace(source.saved, row_count=row_count)),
        target,
        tolerance,
    )
    if not shape_check.matched or not row_count:
        return shape_check
    cells = F.col("cells")
    column_kinds = map(set, zip(source.kinds, target.kinds, strict=True))
    row_struct, numeric_names = _build_row_comparison_fields(
        [
            (
                (cells[index], [])
                if kinds == {"int"}
                else tolerance.label_and_numbers(cells[index], kinds)
            )
            for index, kinds in enumerate(column_kinds)
        ]
    )
    tie_key = F.struct(*[cells[position - 1] for position in sort_columns]).alias("tie")
    side_dfs = source.rows.select(
        "row_no", tie_key, row_struct.alias("source")
    ), target.rows.select("row_no", row_struct.alias("target"))
    aligned_df = (
        side_dfs[0]
        .join(side_dfs[1], "row_no", "left")
        .selectExpr("*", "struct() AS answer", "row_no AS place")
    )
    match_count = (
        TiedResults(checkpoint(aligned_df), numeric_names, tolerance)
        .compare(limit)
        .first()
        .paired_rows
    )
    return Comparison(
        match_count == row_count,
        f"{match_count} of {row_count} rows match in the best order of the source's ties",
    )


def _add_row_positions(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    *output_columns: Column,
) -> DataFrame:
    """Add ``place``, the row number within each ``answer``. Sort globally to avoid a single-task sort per group."""
    numbered_df = with_position(df, [*map(column, groups), *order_by], "__position")
    numbered_df = numbered_df.select(
        F.struct(*map(quoted, groups)).alias("answer"), "__position", *output_columns
    )
    group_starts = Lookup.of(
        numbered_df.groupBy("answer").agg(F.min("__position").alias("first"))
    )
    joined_df = group_starts.join_to(numbered_df, ["answer"], "inner").selectExpr(
        "*", "__position - first + 1 AS place"
    )
    return joined_df.drop("__position", "first")


def _build_row_comparison_fields(
    cell_fields: Sequence[tuple[Column, list[Column]]],
) -> tuple[Column, list[str]]:
    """Return a row comparison struct and the names of its numeric fields.

    The struct's ``label`` must match exactly, while the numeric fields must match within tolerance.
    """
    label = F.struct(
        *[
            cell_label.alias(f"cell_{index}")
            for index, (cell_label, _) in enumerate(cell_fields)
        ]
    )
    numeric_fields = {
        f"number_{index}": F.zeroifnull(value)
        for index, value in enumerate(n for _, numbers in cell_fields for n in numbers)
    }
    return F.struct(
        label.alias("label"),
        *[value.alias(name) for name, value in numeric_fields.items()],
    ), list(numeric_fields)


def _build_cell_comparison_fields(
    field: StructField, other_field: StructField, tolerance: Tolerance
) -> tuple[Column, list[Column]]:
    """Return a cell's exact-match label and the numeric values to compare within tolerance.

    Strings, types containing maps and mismatched types are compared in rendered form. Among the
    remaining types, tolerance applies only to floats.
    """
    value = column(field.name)
    type_names = [field.dataType.simpleString(), other_field.dataType.simpleString()]
    if (
        isinstance(field.dataType, StringType)
        or type_names[0] != type_names[1]
        or "map<" in type_names[0]
    ):
        return tolerance.label_and_numbers(
            render(value, field.dataType),
            {result_kind(f.dataType) for f in (field, other_field)},
        )
    if isinstance(field.dataType, FLOAT_TYPES):
        label = F.when(is_finite(value), "finite").otherwise(value.cast("string"))
        return label, [F.when(is_finite(value), value.cast("double"))]
    return value, []
