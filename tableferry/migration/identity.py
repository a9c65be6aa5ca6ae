"""Auto-increment keys: compute the next value after a load and insert rows that have no ID."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tableferry.errors import MigrationError, VerificationError
from tableferry.execution import stage_with_count
from tableferry.functions.columns import column, quoted, unique_column_name
from tableferry.model import Identity
from tableferry.operators.constraints import REASONS
from tableferry.operators.keys import add_surrogate_key
from tableferry.sinks.folder import FolderTarget
from tableferry.storage import Location


class InsertResult(NamedTuple):
    """The assigned ``ids`` and the quarantined rows (``refused``) with their rejection reasons."""

    ids: range
    refused: DataFrame
    refused_rows: int


def compute_next_identity(df: DataFrame, column_name: str) -> Identity:
    """Return the auto-increment counter for ``df``: the maximum ID plus one, and at least 1."""
    if not isinstance(df.schema[column_name].dataType, IntegralType):
        raise MigrationError(
            f"{column_name} cannot be auto-increment, since it is no integer"
        )
    return Identity(column_name).after(df.agg(F.max(quoted(column_name))).first()[0])


def insert_without_ids(
    target: FolderTarget,
    table: str,
    df: DataFrame,
    quarantine: Location,
    order_by: Sequence[str] = (),
) -> InsertResult:
    """Insert rows that have every column except the primary key, using only the target's persisted state.

    Rows get consecutive IDs in ascending ``order_by`` order, nulls first. IDs are reserved before any row is
    written, so an interrupted run leaves a gap and IDs are never reused. Rows are rejected once the column
    type's ID range is exhausted. All rows are rejected if the key is not auto-increment.
    """
    definition = target.definition(table)
    if len(definition.primary_key) != 1:
        raise MigrationError(f"{table} has no primary key of one column")
    (key,) = definition.primary_key

    def quarantine_rows(rejected_df: DataFrame, reason: str) -> tuple[DataFrame, int]:
        return stage_with_count(
            rejected_df.withColumn(REASONS, F.array(F.lit(f"{reason}:{key}"))),
            quarantine,
        )

    if not definition.identity:
        return InsertResult(range(0), *quarantine_rows(df, "null_key"))
    row_number_col = unique_column_name(df, "place")
    numbered_df = add_surrogate_key(df, order_by, row_number_col)
    ids = target.reserve_ids(table, row_count := numbered_df.count())
    if ids:
        insert_df = numbered_df.filter(column(row_number_col) <= len(ids)).withColumn(
            key, column(row_number_col) + (ids.start - 1)
        )
        if (
            written_count := target.append(table, insert_df.drop(row_number_col))
        ) != len(ids):
            raise VerificationError(
                f"{table} took {written_count} rows for {len(ids)} ids"
            )
    overflow_df = (
        numbered_df.filter(column(row_number_col) > len(ids))
        if len(ids) < row_count
        else numbered_df.limit(0)
    )
    return InsertResult(
        ids, *quarantine_rows(overflow_df.drop(row_number_col), "no_id_left")
    )
