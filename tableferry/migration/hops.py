"""Migrate a database through a sequence of engines and measure the resulting data drift."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.execution import union_all
from tableferry.functions.columns import quoted
from tableferry.migration.migrate import Migration, migrate
from tableferry.model import Database
from tableferry.operators.digests import find_matching_columns
from tableferry.sinks.target import Target


def migrate_through(
    source: Database,
    hops: Sequence[tuple[str, Target]],
    work_dir: str,
    *,
    snapshot_format: str = "csv.gz",
) -> Iterator[Migration]:
    """Run one verified migration per (route, target) pair, using each target as the next source.

    Every hop stores a full database snapshot, so the CSV files are compressed by default.
    """
    for route, target in hops:
        migration = migrate(
            route, source, target, work_dir, snapshot_format=snapshot_format
        )
        source = migration.database()
        yield migration


def measure_column_drift(
    source_df: DataFrame, target_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Count the target's rows, nulls and values that differ from the source, for each non-key column.

    ``key`` must be unique. Every value is hashed into a per-column digest, and only columns whose
    digests differ are shuffled and joined.
    """
    value_columns = [name for name in source_df.columns if name not in key]
    matching_columns = find_matching_columns(source_df, target_df, key, value_columns)
    reports = (
        [_aggregate_drift(target_df, matching_columns, lambda _: "false")]
        if matching_columns
        else []
    )
    if changed_columns := [
        name for name in value_columns if name not in matching_columns
    ]:
        original_df = source_df.select(
            *map(quoted, key),
            F.struct(*map(quoted, changed_columns)).alias("__original"),
        )
        joined_df = target_df.join(original_df, list(key), "left")
        reports.append(
            _aggregate_drift(
                joined_df,
                changed_columns,
                lambda col: f"NOT {col} <=> __original.{col}",
            )
        )
    return union_all(reports)


def _aggregate_drift(
    df: DataFrame, columns: Sequence[str], is_changed: Callable[[str], str]
) -> DataFrame:
    metrics = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count(*) - count({quoted(name)}) AS null_cells"),
            F.expr(f"count_if({is_changed(quoted(name))}) AS changed_cells"),
        )
        for name in columns
    ]
    return df.agg(F.array(*metrics).alias("columns")).select(F.inline("columns"))
