"""Execute a migration plan: convert, validate keys, quarantine, load and verify."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from tableferry.engines import ENGINES
from tableferry.errors import VerificationError
from tableferry.execution import (
    stage_with_count,
    write_with_count,
    parallel_map,
    run_in_parallel,
)
from tableferry.migration.identity import compute_next_identity
from tableferry.migration.integrity import (
    enforce_foreign_keys,
    enforce_primary_key,
    flag_key_violations,
)
from tableferry.migration.ledger import Ledger
from tableferry.migration.loading import Loader
from tableferry.model import ColumnLimits, Database, TableDefinition
from tableferry.operators.constraints import is_rejected
from tableferry.plans.checking import check_plan
from tableferry.plans.conversions import accepted_rows, convert_table
from tableferry.plans.plan import MigrationPlan, TablePlan
from tableferry.sinks.target import Target
from tableferry.snapshots.snapshot import Snapshot, export_snapshot
from tableferry.storage import Location


class TableResult(NamedTuple):
    """Reconciled row counts for one table: every source row was either loaded or rejected."""

    table_name: str
    load_order: int
    source_rows: int
    loaded_rows: int
    rejected_rows: int


@dataclass(frozen=True)
class Conversion:
    """Converted tables with every row flagged as accepted or rejected, not yet loaded into a target."""

    plan: MigrationPlan
    folder: Location
    tables: Mapping[str, DataFrame]
    row_counts: Mapping[str, int]
    source_identity: str

    def quarantine(self, table: str) -> DataFrame:
        """Read the rows quarantined by :meth:`load`, with their values and rejection reasons."""
        return self.folder.spark.read.schema(self.tables[table].schema).parquet(
            self._quarantine_path(table)
        )

    def load(
        self, target: Target, csv_handoff: bool = False, ledger: Ledger | None = None
    ) -> list[TableResult]:
        """Replace the planned tables in ``target`` with the accepted rows and quarantine the rejected rows.

        With ``csv_handoff``, the accepted rows are also exported as CSV with ISO timestamps for bulk
        import tools, and the target is loaded from those files. With a ``ledger``, tables already
        verified for the same plan and snapshot are skipped.
        """
        spark = self.folder.spark
        engine = ENGINES[self.plan.engine]
        accepted_tables = {name: accepted_rows(df) for name, df in self.tables.items()}
        definitions = [
            self._definition(table, accepted_tables[table.name])
            for table in self.plan.tables
        ]
        (self.folder / "schema.sql").write_text(engine.schema_script(definitions))

        def load_accepted() -> dict[str, int]:
            tables = accepted_tables
            if csv_handoff:
                tables = (
                    export_snapshot(
                        Database(accepted_tables), (self.folder / "handoff").path
                    )
                    .database()
                    .tables
                )
            mode = "recreate_and_append" if engine.appends_only else "replace"
            label = repr((self.source_identity, self.plan))
            loader = Loader(
                target, mode, engine.batch_size, ledger=ledger, plan_label=label
            )
            return {
                load.table_name: load.rows_after
                for load in loader.load(definitions, tables)
            }

        def quarantine_rejected() -> dict[str, int]:
            return dict(
                zip(
                    self.tables,
                    parallel_map(spark, self._set_aside, self.tables),
                    strict=True,
                )
            )

        loaded_counts, rejected_counts = run_in_parallel(
            spark, load_accepted, quarantine_rejected
        )
        results = [
            TableResult(
                name, load_order, self.row_counts[name], count, rejected_counts[name]
            )
            for load_order, (name, count) in enumerate(loaded_counts.items(), 1)
        ]
        for result in results:
            if result.loaded_rows + result.rejected_rows != result.source_rows:
                raise VerificationError(
                    f"loaded and rejected rows do not add up: {result}"
                )
        return results

    def _set_aside(self, table: str) -> int:
        rejected_df = self.tables[table].filter(is_rejected())
        # This check reads one small column and avoids scanning the others when no rows were rejected.
        if rejected_df.isEmpty():
            rejected_df = rejected_df.limit(0)
        return write_with_count(
            rejected_df, lambda df: df.write.parquet(self._quarantine_path(table))
        )

    def _quarantine_path(self, table: str) -> str:
        return (self.folder / "quarantine").named(table).path

    def _definition(self, table: TablePlan, df: DataFrame) -> TableDefinition:
        native_types = {
            rule.name: rule.native_type for rule in table.columns if rule.native_type
        }
        limits = {
            rule.name: rule.limits
            for rule in table.columns
            if rule.limits != ColumnLimits()
        }
        keys = (table.primary_key, table.foreign_keys)
        collation = self.plan.key_collation.name
        identity = (
            compute_next_identity(df, *table.primary_key)
            if table.auto_increment
            else None
        )
        return TableDefinition(
            table.name,
            df.schema,
            *keys,
            self.plan.engine,
            native_types,
            limits,
            collation,
            identity,
        )


class Converter:
    """Converts a source according to a plan, caching results so a revised plan reconverts only changed tables.

    Conversion must preserve every column and match the row counts in ``expected_counts``, if given.
    """

    def __init__(
        self,
        source: Database,
        expected_counts: Mapping[str, int] | None = None,
        identity: str | None = None,
    ) -> None:
        self._source = source
        self._identity = identity or uuid.uuid4().hex
        self._expected_rows = expected_counts or {}
        self._done: dict[TablePlan, tuple[DataFrame, int]] = {}

    @classmethod
    def of_snapshot(cls, snapshot: Snapshot) -> Converter:
        row_counts = {name: table.row_count for name, table in snapshot.tables.items()}
        return cls(snapshot.database(), row_counts, snapshot.identity)

    def convert(self, plan: MigrationPlan, folder: Location) -> Conversion:
        """Convert every planned table into ``folder`` and flag each row as accepted or rejected.

        The source is parsed once. The converted files are columnar, so key checks scan only key columns.
        """
        tables, row_counts = self._converted(plan, folder)

        def apply_primary_key(table: TablePlan) -> tuple[str, DataFrame]:
            return table.name, enforce_primary_key(
                tables[table.name], table, plan.key_collation
            )

        flagged_tables = enforce_foreign_keys(
            dict(parallel_map(folder.spark, apply_primary_key, plan.tables)), plan
        )
        return Conversion(plan, folder, flagged_tables, row_counts, self._identity)

    def diagnose(self, plan: MigrationPlan, folder: Location) -> dict[str, DataFrame]:
        """Like :meth:`convert`, but flag only direct violations, without cascading rejections to child rows."""
        tables, _ = self._converted(plan, folder)
        flagged_dfs = parallel_map(
            folder.spark, lambda name: flag_key_violations(tables, plan, name), tables
        )
        return dict(zip(tables, flagged_dfs, strict=True))

    def _converted(
        self, plan: MigrationPlan, folder: Location
    ) -> tuple[dict[str, DataFrame], dict[str, int]]:
        check_plan(plan, {name: df.columns for name, df in self._source.tables.items()})
        plans_without_fks = {
            table.name: replace(table, foreign_keys=(), lenient_keys=())
            for table in plan.tables
        }
        changed = [
            table for table in plans_without_fks.values() if table not in self._done
        ]
        converted = parallel_map(
            folder.spark,
            lambda table: self._convert_table(table, folder / "converted"),
            changed,
        )
        self._done.update(zip(changed, converted, strict=True))
        tables = {
            name: self._done[table][0] for name, table in plans_without_fks.items()
        }
        return tables, {
            name: self._done[table][1] for name, table in plans_without_fks.items()
        }

    def _convert_table(
        self, table: TablePlan, folder: Location
    ) -> tuple[DataFrame, int]:
        df, count = stage_with_count(
            convert_table(self._source.tables[table.source], table),
            folder.named(table.name),
        )
        if count != (expected := self._expected_rows.get(table.source, count)):
            raise VerificationError(
                f"{table.source} gave {count} converted rows, not {expected}"
            )
        return df, count
