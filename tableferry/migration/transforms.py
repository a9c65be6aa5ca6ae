"""Apply user-defined transforms to the tables of a database."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.errors import error_text
from tableferry.execution import parallel_map, create_local_df
from tableferry.functions.columns import row_hash
from tableferry.migration.outcome import record_outcome
from tableferry.model import Database, TableDefinition
from tableferry.operators.reconcile import count_copies
from tableferry.sinks.folder import FolderTarget

Transform = Callable[[DataFrame], DataFrame]

_REPORT_COLUMNS = "table_name string, succeeded boolean, rows_in bigint, rows_out bigint, changed_rows bigint, error_text string"


class _TransformResult(NamedTuple):
    table_name: str
    succeeded: bool
    rows_in: int
    rows_out: int = 0
    changed_rows: int = 0
    error_text: str | None = None


def apply_transforms(
    source: Database, transforms: Mapping[str, Transform], output: FolderTarget
) -> DataFrame:
    """Transform each table, write it to ``output`` under the same name, and return a per-table report.

    A table without a transform is copied unchanged. If a transform raises, its table is not written and
    the run is marked as failed, but the other tables are still processed. ``changed_rows`` counts the
    output rows that have no identical counterpart in the input.
    """

    def transform_table(name: str) -> _TransformResult:
        source_df = source.tables[name]
        try:
            transformed_df = (
                transforms[name](source_df) if name in transforms else source_df
            )
            output_count = output.replace(
                TableDefinition(name, transformed_df.schema), transformed_df
            )
        except Exception as error:
            return _TransformResult(
                name, False, source_df.count(), error_text=error_text(error)
            )
        counts_df = count_copies(_hash_rows(source_df), _hash_rows(output.read(name)))
        changed_count_expr = F.expr("sum(greatest(target_copies - source_copies, 0))")
        input_count, changed_count = counts_df.agg(
            F.sum("source_copies"), changed_count_expr
        ).first()
        return _TransformResult(
            name, True, input_count or 0, output_count, changed_count or 0
        )

    results = parallel_map(source.spark, transform_table, source.tables)
    succeeded = all(result.succeeded for result in results)
    record_outcome(
        (output.root / "_runs").fresh("run"),
        succeeded,
        tables=[result._asdict() for result in results],
    )
    return create_local_df(source.spark, results, _REPORT_COLUMNS)


def _hash_rows(df: DataFrame) -> DataFrame:
    """Hash each row to 128 bits to avoid shuffling full rows."""
    return df.select(
        row_hash(df, seed=1).alias("high"), row_hash(df, seed=2).alias("low")
    )
