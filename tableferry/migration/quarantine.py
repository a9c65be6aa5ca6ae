"""Load a table using caller-defined validation rules and quarantine the rejected rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tableferry.errors import VerificationError
from tableferry.execution import stage_with_count, run_in_parallel
from tableferry.model import TableDefinition
from tableferry.operators.constraints import REASONS, is_rejected
from tableferry.sinks.target import Target
from tableferry.storage import Location


def load_with_quarantine(
    flagged_df: DataFrame,
    target: Target,
    table: str,
    folder: Location,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Load the valid rows from the output of ``constraints.with_reasons`` and return the rejected rows.

    A database fails on the first invalid row. This finds all of them in one pass and stores them
    in ``folder`` with their values and rejection reasons. ``prepare`` is applied to the valid rows only.
    """
    flagged_df, total_count = stage_with_count(flagged_df, folder / "judged")
    valid_df = prepare(flagged_df.filter(~is_rejected()).drop(REASONS))

    def load_valid_rows() -> int:
        target.replace(TableDefinition(table, valid_df.schema), valid_df)
        return target.count(table)

    def quarantine_rejected_rows() -> tuple[DataFrame, int]:
        return stage_with_count(flagged_df.filter(is_rejected()), folder / "quarantine")

    loaded_count, (rejected_df, rejected_count) = run_in_parallel(
        target.spark, load_valid_rows, quarantine_rejected_rows
    )
    if loaded_count + rejected_count != total_count:
        raise VerificationError(
            f"{loaded_count} loaded and {rejected_count} refused rows do not add up to {total_count}"
        )
    return rejected_df
