"""Load tables into a target in dependency order, with row count verification and resume support."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import (
    STATEMENT_ERRORS,
    MissingInputError,
    VerificationError,
    error_text,
)
from tableferry.execution import (
    DEFAULT_WORKERS,
    checkpoint,
    parallel_map,
    create_local_df,
)
from tableferry.migration.ledger import Ledger, plan_digest
from tableferry.migration.repair import find_missing_rows
from tableferry.model import Database, TableDefinition
from tableferry.operators.dependencies import sort_topologically, iter_table_groups
from tableferry.sinks.target import DEFAULT_BATCH_SIZE, Target
from tableferry.snapshots.snapshot import Snapshot

_log = logging.getLogger(__name__)


class TableLoad(NamedTuple):
    """The result of loading one table. All counts except ``rows_rejected`` refer to the target."""

    table_name: str
    load_order: int
    action: Literal["loaded", "resumed", "skipped"]
    rows_before: int | None
    rows_written: int
    rows_after: int
    rows_rejected: int = 0


def build_load_report(spark: SparkSession, loads: Sequence[TableLoad]) -> DataFrame:
    counts_ddl = "rows_before bigint, rows_written bigint, rows_after bigint, rows_rejected bigint"
    return create_local_df(
        spark, loads, f"table_name string, load_order int, action string, {counts_ddl}"
    )


@dataclass(frozen=True)
class Loader:
    """Loads tables one dependency level at a time, with the tables of each level loaded in parallel.

    ``mode`` selects the write behavior: ``replace`` recreates each table, ``refill`` empties and reloads it, and
    ``append`` adds to it, creating it only if missing. ``recreate_and_append`` is ``replace`` for warehouses,
    which can only load into an existing table. With a ``ledger``, a table is skipped if it was verified under
    the same definition, ``plan_label`` and ``source_labels`` entry, and its row count is unchanged.
    If such a load was interrupted and the target commits in batches, only the missing rows are written.
    """

    target: Target
    mode: Literal["replace", "refill", "append", "recreate_and_append"] = "replace"
    batch_size: int = DEFAULT_BATCH_SIZE
    workers: int = DEFAULT_WORKERS
    ledger: Ledger | None = None
    plan_label: str = ""
    source_labels: Mapping[str, str] = field(default_factory=dict)

    def load_snapshot(self, snapshot: Snapshot) -> list[TableLoad]:
        """Load a snapshot unchanged. Tables are skipped only if the ledger shows they came from this same snapshot."""
        return replace(
            self, plan_label=f"{self.plan_label} {snapshot.identity}"
        ).load_database(snapshot.database())

    def load_database(self, source: Database) -> list[TableLoad]:
        """Load tables unchanged, using their source schemas and keys."""
        definitions = []
        for name, df in source.tables.items():
            spec = source.spec(name)
            foreign_keys = tuple(
                key for key in spec.foreign_keys if key.parent in source.tables
            )
            definitions.append(
                TableDefinition(name, df.schema, spec.primary_key, foreign_keys)
            )
        return self.load(definitions, source.tables)

    def load(
        self, definitions: Sequence[TableDefinition], tables: Mapping[str, DataFrame]
    ) -> list[TableLoad]:
        """Load each defined table present in ``tables`` and return the results in load order."""
        by_name = {table.name: table for table in definitions if table.name in tables}
        parents = {
            name: [key.parent for key in table.foreign_keys]
            for name, table in by_name.items()
        }
        load_order = {
            name: position
            for position, name in enumerate(sort_topologically(parents), 1)
        }
        tables_by_level = defaultdict(list)
        for group in iter_table_groups(parents):
            tables_by_level[group.wave] += group.tables

        def load_one(name: str) -> TableLoad:
            return self._load_table(by_name[name], tables[name], load_order[name])

        loads = []
        with self.target.foreign_keys_suspended(list(by_name.values())):
            for level in sorted(tables_by_level):
                loads += parallel_map(
                    self.target.spark,
                    load_one,
                    sorted(tables_by_level[level], key=load_order.get),
                    self.workers,
                )
        return sorted(loads, key=lambda load: load.load_order)

    def _load_table(
        self, table: TableDefinition, df: DataFrame, load_order: int
    ) -> TableLoad:
        name = table.name
        plan_id = self._plan_id(table)
        rows_before = None
        if self.ledger or self.mode == "append":
            rows_before = self.target.count(name) if self.target.exists(name) else 0
        can_use_ledger = self.ledger is not None and self.target.exists(name)
        if can_use_ledger and self.ledger.verified_rows(name, plan_id) == rows_before:
            _log.info("%s is already complete with %d rows", name, rows_before)
            return TableLoad(name, load_order, "skipped", rows_before, 0, rows_before)

        if (
            can_use_ledger
            and self.ledger.is_filling(name, plan_id)
            and (missing_df := self._rest(table, df, rows_before)) is not None
        ):
            action = "resumed"
            rows_retained = rows_before
            rows_written = self.target.append(name, missing_df, self.batch_size)
        else:
            action = "loaded"
            rows_retained = rows_before if self.mode == "append" else 0
            rows_written = self._start(table, df, plan_id)
        if (rows_after := self.target.count(name)) != rows_retained + rows_written:
            raise VerificationError(
                f"{name} holds {rows_after} rows after the load, not {rows_retained + rows_written}"
            )
        if self.ledger:
            self.ledger.record(name, plan_id, verified_rows=rows_after)
        _log.info("%s is loaded and verified with %d rows", name, rows_after)
        return TableLoad(
            name, load_order, action, rows_before, rows_written, rows_after
        )

    def _rest(
        self, table: TableDefinition, df: DataFrame, existing_count: int
    ) -> DataFrame | None:
        """Return the rows missing from a partially loaded table, or None if it contains unexpected rows."""
        missing_df = checkpoint(
            find_missing_rows(df, self.target.read(table.name), table.primary_key)
        )
        return missing_df if existing_count + missing_df.count() == df.count() else None

    def _start(self, table: TableDefinition, df: DataFrame, plan_id: str) -> int:
        if self.ledger:
            self.ledger.record(table.name, plan_id, verified_rows=None)
        if (
            not (self.ledger and self.target.commits_in_batches)
            or self.mode == "append"
        ):
            return self._write(table, df)
        # Checkpoint first, since the DataFrame may read from the table that is about to be emptied.
        df = checkpoint(df)
        self._write(table, df.limit(0))
        self.ledger.record(table.name, plan_id, verified_rows=None, filling=True)
        return self.target.append(table.name, df, self.batch_size)

    def _write(self, table: TableDefinition, df: DataFrame) -> int:
        if self.mode == "replace":
            return self.target.replace(table, df, self.batch_size)
        if self.mode == "refill":
            return self.target.refill(table.name, df, self.batch_size)
        if self.mode == "recreate_and_append" or not self.target.exists(table.name):
            self.target.create(table)
        return self.target.append(table.name, df, self.batch_size)

    def _plan_id(self, table: TableDefinition) -> str:
        return plan_digest(
            self.plan_label + self.source_labels.get(table.name, ""), table
        )


def verify_row_counts(expected: Mapping[str, int], target: Target) -> DataFrame:
    """Compare expected and actual row counts per table. An unreadable table does not stop the other checks."""

    def check_row_count(table: str) -> tuple[str, int, int | None, str]:
        try:
            actual = target.count(table)
        except (MissingInputError, *STATEMENT_ERRORS) as error:
            _log.warning("%s cannot be read: %s", table, error_text(error))
            return table, expected[table], None, "unreadable"
        return (
            table,
            expected[table],
            actual,
            "match" if actual == expected[table] else "mismatch",
        )

    results = parallel_map(target.spark, check_row_count, expected)
    all_match = all(status == "match" for *_, status in results)
    schema = "table_name string, expected_rows bigint, actual_rows bigint, status string, all_match boolean"
    return create_local_df(
        target.spark, [(*result, all_match) for result in results], schema
    )
