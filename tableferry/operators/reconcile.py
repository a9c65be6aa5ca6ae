"""Source-to-target reconciliation by checksum, row multiset, aggregate totals and cell-level diff."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tableferry.errors import VerificationError
from tableferry.execution import prepend_literal_columns
from tableferry.functions.columns import FLOAT_TYPES, column, quoted, row_hash
from tableferry.functions.rendering import render, result_kind
from tableferry.functions.tolerance import Cell, Tolerance
from tableferry.operators.digests import find_mismatched_buckets
from tableferry.operators.joins import salted_join
from tableferry.operators.ordering import top_ranked

SIDE = "compared_side"
SIDES = ("source", "target")


def union_sides(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Union two tables, adding a column that labels each row as source or target.

    Aggregating the union replaces a null-safe full outer join, and combines hot keys before the shuffle.
    """
    return prepend_literal_columns(source_df, **{SIDE: "source"}).unionByName(
        prepend_literal_columns(target_df, **{SIDE: "target"})
    )


def on_side(side: str, value: Column) -> Column:
    """Return ``value`` for rows from the given side of :func:`union_sides`, and null otherwise."""
    return F.when(F.col(SIDE) == side, value)


def require_same_rows(source_df: DataFrame, target_df: DataFrame, label: str) -> None:
    """Raise ``VerificationError`` unless two tables have the same columns, types and rows, including duplicates.

    The checksum is a sum of row hashes, so rows do not need to be sorted or shuffled.
    """
    if source_df.dtypes != target_df.dtypes:
        raise VerificationError(
            f"{label}: the columns differ: {source_df.dtypes} against {target_df.dtypes}"
        )
    hashes_df = union_sides(
        *[df.select(row_hash(df).alias("hash")) for df in (source_df, target_df)]
    )
    totals_df = hashes_df.groupBy(SIDE).agg(
        F.count("*"), F.sum(F.col("hash").cast("decimal(28,0)"))
    )
    checksums = {
        side: (count, checksum) for side, count, checksum in totals_df.collect()
    }
    if checksums.get("source") != checksums.get("target"):
        raise VerificationError(
            f"{label}: the rows differ; counts and checksums are {checksums}"
        )


def count_copies(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences as ``source_copies`` and ``target_copies``. Nulls compare equal."""
    count_exprs = [
        F.count_if(F.col(SIDE) == side).alias(f"{side}_copies") for side in SIDES
    ]
    return (
        union_sides(source_df, target_df)
        .groupBy(*map(quoted, source_df.columns))
        .agg(*count_exprs)
    )


def reconcile_totals(
    source_df: DataFrame,
    target_df: DataFrame,
    group_cols: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Return source and target row counts and sums per group, with ``matched`` true if they all agree."""
    required_cols = [*map(quoted, group_cols), *map(quoted, sum_cols)]
    agg_exprs = [
        F.count_if(F.col(SIDE) == side).alias(f"{side}_rows") for side in SIDES
    ]
    agg_exprs += [
        F.sum(on_side(side, column(name))).alias(f"{side}_{name}")
        for name in sum_cols
        for side in SIDES
    ]
    grouped = union_sides(
        source_df.select(*required_cols), target_df.select(*required_cols)
    ).groupBy(*map(quoted, group_cols))
    return grouped.agg(*agg_exprs).withColumn(
        "matched", _metrics_match(["rows", *sum_cols])
    )


def reconcile_top(
    combined_df: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    value_col: str,
    n: int,
    *,
    all_groups_large: bool = False,
) -> DataFrame:
    """Compare the keys and values in each group's top ``n`` ranks between source and target.

    ``combined_df`` has the schema produced by :func:`union_sides`. A key duplicated on one side takes its best rank.
    """
    ranked_df = top_ranked(
        combined_df,
        [*group_cols, SIDE],
        value_col,
        n,
        all_groups_large=all_groups_large,
    )
    agg_exprs = [
        F.min(on_side(side, F.col("rank"))).alias(f"{side}_rank") for side in SIDES
    ]
    agg_exprs += [
        F.max(on_side(side, column(value_col))).alias(f"{side}_{value_col}")
        for side in SIDES
    ]
    return (
        ranked_df.groupBy(*map(quoted, [*group_cols, key_col]))
        .agg(*agg_exprs)
        .withColumn("matched", _metrics_match(["rank", value_col]))
    )


def diff_cells_by_key(
    source_df: DataFrame,
    target_df: DataFrame,
    key_cols: Sequence[str],
    compare_cols: Sequence[str],
    tolerance: Tolerance,
) -> DataFrame:
    """Return all differences between source and target, joined on a key that is unique in the source.

    Each row's ``problem`` is changed (with its ``column_name``), missing or extra. ``target_rows``
    counts the affected target rows, since the target may contain duplicate keys.
    Digests are compared first, so only rows in mismatched buckets are shuffled and joined.
    """
    source_df, target_df = map(
        find_mismatched_buckets(source_df, target_df, key_cols, compare_cols).rows_of,
        (source_df, target_df),
    )
    source_struct_df = source_df.select(
        *map(quoted, key_cols), F.struct(*map(quoted, compare_cols)).alias("__source")
    )
    target_struct_df = target_df.select(
        *map(quoted, key_cols), F.struct(*map(quoted, compare_cols)).alias("__target")
    )
    cell_mismatches = [
        _cell_mismatch(source_df.schema[name], target_df.schema[name], tolerance)
        for name in compare_cols
    ]
    candidate_mismatches = (
        F.when(F.isnull("__target"), F.array(_mismatch_struct("missing")))
        .when(F.isnull("__source"), F.array(_mismatch_struct("extra")))
        .otherwise(F.array(*cell_mismatches))
    )
    rendered_cells = [
        Cell.of(F.col(f"{side}_value"), F.col(f"{side}_kind")) for side in SIDES
    ]
    joined_df = salted_join(target_struct_df, source_struct_df, key_cols, "full")
    if joined_df.schema["__source"].dataType == joined_df.schema["__target"].dataType:
        joined_df = joined_df.filter("NOT __source <=> __target")
    return (
        joined_df.select(*map(quoted, key_cols), F.inline(candidate_mismatches))
        .filter("problem IS NOT NULL")
        .filter(F.isnull("source_kind") | ~tolerance.cells_equal(*rendered_cells))
        .groupBy(*map(quoted, key_cols), "column_name", "problem")
        .agg(
            F.expr("count_if(problem <> 'missing') AS target_rows"),
            F.min("source_value").alias("source_value"),
            F.min("target_value").alias("target_value"),
        )
    )


def _cell_mismatch(
    source_field: StructField, target_field: StructField, tolerance: Tolerance
) -> Column:
    """Return a candidate mismatch struct for a pair of cells, or null if they are known to be equal.

    Non-string cells of the same type are fully compared here. For all others, the struct includes
    their kinds so the caller can compare the rendered strings.
    """
    column_name = source_field.name
    data_types = (source_field.dataType, target_field.dataType)
    source_value = F.col("__source")[column_name]
    target_value = F.col("__target")[column_name]
    rendered = list(map(render, (source_value, target_value), data_types))
    if (
        isinstance(data_types[0], StringType)
        or data_types[0].simpleString() != data_types[1].simpleString()
    ):
        return F.when(
            ~rendered[0].eqNullSafe(rendered[1]),
            _mismatch_struct(
                "changed", column_name, rendered, list(map(result_kind, data_types))
            ),
        )
    is_equal = source_value.eqNullSafe(target_value)
    if isinstance(data_types[0], FLOAT_TYPES):
        is_equal |= tolerance.numbers_close(source_value, target_value).eqNullSafe(True)
    return F.when(~is_equal, _mismatch_struct("changed", column_name, rendered))


def _mismatch_struct(
    mismatch_type: str,
    column_name: str | None = None,
    values: Sequence = (None, None),
    kinds: Sequence = (None, None),
) -> Column:
    field_names = (
        "problem",
        "column_name",
        "source_value",
        "target_value",
        "source_kind",
        "target_kind",
    )
    mismatch = F.struct(*map(F.lit, (mismatch_type, column_name, *values, *kinds)))
    return mismatch.cast(
        f"struct<{', '.join(f'{field}: string' for field in field_names)}>"
    )


def _metrics_match(metric_names: Sequence[str]) -> Column:
    return reduce(
        and_,
        [
            column(f"source_{name}").eqNullSafe(column(f"target_{name}"))
            for name in metric_names
        ],
    )
