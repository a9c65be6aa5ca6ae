"""Comparing rows of printed cells, whether they were just computed or recorded elsewhere."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.tolerance import Cell

CellPredicate = Callable[[Cell, Cell], Column]


def compare_cells(aligned: DataFrame, equal: CellPredicate) -> DataFrame:
    """One row per pair of cells that are not identical, with ``column_no`` from 1 and whether it ``differs``.

    ``aligned`` has the arrays ``source_cells``, ``target_cells``, ``source_kinds`` and
    ``target_kinds``; an absent row or cell counts as null. The cells come back as ``source_value``
    and ``target_value``. Identical rows and cells, the usual case, leave before any text is parsed.
    """
    pairs = (
        "arrays_zip(coalesce(source_cells, array()), coalesce(target_cells, array()))"
    )
    named = (
        f"CAST({pairs} AS array<struct<source_value: string, target_value: string>>)"
    )
    cells = (
        aligned.filter("NOT source_cells <=> target_cells")
        .selectExpr("*", f"posexplode({named}) AS (index, pair)")
        .selectExpr("*", "pair.*", "index + 1 AS column_no")
        .filter("NOT source_value <=> target_value")
    )
    prepared, ready = {}, []
    for side in ("source", "target"):
        cell = Cell.of(F.col(f"{side}_value"), F.expr(f"get({side}_kinds, index)"))
        prepared |= {f"{side}_{part}": value for part, value in cell._asdict().items()}
        ready.append(Cell(*[F.col(f"{side}_{part}") for part in Cell._fields]))
    return cells.withColumns(prepared).withColumn("differs", ~equal(*ready))


def first_difference() -> Column:
    """An aggregate over :func:`compare_cells`: the first differing cell by row, then column, or null."""
    return F.expr(
        "min(if(differs, struct(row_no, column_no, source_value, target_value), NULL)) AS difference"
    )
