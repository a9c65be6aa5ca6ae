"""Checks that a cleaning step preserved all columns and rows, including duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.execution import prepend_literal_columns
from tableferry.functions.columns import quoted
from tableferry.operators.reconcile import count_copies
from tableferry.sources.deliveries import (
    parse_csv_records,
    filter_files_by_name,
    parse_header,
)


def check_preserved(
    before_df: DataFrame, after_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return one row reporting whether two tables have the same columns and the same row count per key."""
    counts_df = count_copies(
        before_df.select(*map(quoted, key_cols)),
        after_df.select(*map(quoted, key_cols)),
    )
    return _with_preserved_flag(
        prepend_literal_columns(
            _aggregate_totals(counts_df),
            same_columns=before_df.columns == after_df.columns,
        )
    )


def check_files_preserved(
    files_df: DataFrame, before_name: str, after_name: str, id_col: str
) -> DataFrame:
    """Compare headers and row counts per ID for each delivery folder that contains both named CSV files."""
    file_dfs = [
        filter_files_by_name(files_df, name) for name in (before_name, after_name)
    ]
    before_df, after_df = (
        df.select("folder", parse_header(F.col("file_text")).alias("header"))
        for df in file_dfs
    )
    headers_df = before_df.join(
        after_df.withColumnRenamed("header", "header_after"), "folder"
    )
    counts_df = count_copies(
        *[
            parse_csv_records(df, [id_col]).select("folder", quoted(id_col))
            for df in file_dfs
        ]
    )
    folders_df = headers_df.selectExpr(
        "folder", "header = header_after AS same_columns"
    )
    return _with_preserved_flag(
        folders_df.join(
            _aggregate_totals(counts_df, "folder"), "folder", "left"
        ).fillna(0)
    )


def _aggregate_totals(counts_df: DataFrame, *group_cols: str) -> DataFrame:
    return counts_df.groupBy(*group_cols).agg(
        F.expr("coalesce(sum(source_copies), 0) AS rows_before"),
        F.expr("coalesce(sum(target_copies), 0) AS rows_after"),
        F.expr("count_if(source_copies <> target_copies) AS ids_changed"),
    )


def _with_preserved_flag(totals_df: DataFrame) -> DataFrame:
    return totals_df.withColumn("preserved", F.expr("same_columns AND ids_changed = 0"))
