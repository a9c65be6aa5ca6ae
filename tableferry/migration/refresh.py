"""Refresh a populated target from a newer snapshot of its source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tableferry.execution import parallel_map, create_local_df
from tableferry.migration.ledger import Ledger
from tableferry.migration.loading import Loader
from tableferry.operators.profiling import profile_table
from tableferry.sinks.target import Target
from tableferry.snapshots.snapshot import Snapshot

_COLUMNS = "table_name string, action string, row_count bigint, column_count int, null_cells bigint"


def refresh(
    snapshot: Snapshot, target: Target, ledger: Ledger, extra_tables: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the data and schema of the snapshot's tables, skipping those already loaded from this snapshot.

    Returns each table's ``action`` and its current row, column and null counts in the target. Any
    ``extra_tables`` outside the snapshot are also profiled and reported as ``untouched``.
    """
    actions = dict.fromkeys(extra_tables, "untouched")
    actions |= {
        load.table_name: load.action
        for load in Loader(target, ledger=ledger).load_snapshot(snapshot)
    }

    def collect_stats(table: str) -> tuple:
        profiles = profile_table(
            target.read(table), ["total_rows", "null_cells"]
        ).collect()
        return (
            table,
            actions[table],
            profiles[0].total_rows,
            len(profiles),
            sum(row.null_cells for row in profiles),
        )

    return create_local_df(
        target.spark, parallel_map(target.spark, collect_stats, actions), _COLUMNS
    )
