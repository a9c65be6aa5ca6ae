"""Migrate a database along a route, or replay a saved migration.

A migration folder contains everything needed for a replay, and no credentials::

    config.json     the route and the tables
    plan.json       names, cleaning steps, types and keys
    snapshot/       the exported source
    run-<stamp>/    one per load: schema.sql, converted/ and quarantine/
    SUCCESS         or FAILED, with the row counts or the error
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tableferry.execution import create_local_df
from tableferry.migration.ledger import Ledger
from tableferry.migration.outcome import recorded_run
from tableferry.migration.runner import Conversion, Converter, TableResult
from tableferry.model import Database, TableSpec
from tableferry.plans.drafting import draft_plan, get_required_measures
from tableferry.plans.plan import MigrationPlan
from tableferry.plans.routes import Route, find_route
from tableferry.sinks.target import Target
from tableferry.snapshots.snapshot import Snapshot, export_snapshot, open_snapshot
from tableferry.storage import Location

CONFIG_FILE = "config.json"
PLAN_FILE = "plan.json"
SNAPSHOT_FOLDER = "snapshot"


@dataclass(frozen=True)
class Migration:
    """A migration that has been loaded and verified."""

    folder: Location
    target: Target
    conversion: Conversion
    results: Sequence[TableResult]

    @property
    def plan(self) -> MigrationPlan:
        return self.conversion.plan

    def database(self) -> Database:
        """Read the loaded tables from the target, along with their target key definitions."""
        specs = {
            table.name: TableSpec(
                table.primary_key,
                table.foreign_keys,
                row_number=table.row_number,
                auto_increment=table.primary_key[0] if table.auto_increment else None,
            )
            for table in self.plan.tables
        }
        return Database({name: self.target.read(name) for name in specs}, specs)

    def report(self) -> DataFrame:
        """Return one row per table with its load order and its source, loaded and rejected row counts."""
        counts_ddl = "source_rows bigint, loaded_rows bigint, rejected_rows bigint"
        return create_local_df(
            self.target.spark,
            self.results,
            f"table_name string, load_order int, {counts_ddl}",
        )


def migrate(
    route: str | Route,
    source: Database | Snapshot,
    target: Target,
    work_dir: str,
    *,
    plan: MigrationPlan | None = None,
    collation: str | None = None,
    snapshot_format: str = "csv",
    csv_handoff: bool = False,
    ledger: Ledger | None = None,
    verify: Callable[[Migration], None] | None = None,
) -> Migration:
    """Export, profile, plan, convert, load and verify a database, using a new folder under ``work_dir``.

    Rows that the target would reject are quarantined. Any other error is recorded in the folder and
    re-raised. Pass ``plan`` to use it instead of a generated plan. A source that is already a snapshot
    is read in place. ``verify`` is an additional check that fails the run by raising.
    Keys are compared as in the target: under ``collation``, which defaults to that of the target engine.
    """
    route = find_route(route)
    folder = Location(target.spark, work_dir).fresh(route.name)
    with recorded_run(folder) as details:
        if isinstance(source, Snapshot):
            snapshot = source
        else:
            measures = () if plan else get_required_measures(route)
            snapshot = export_snapshot(
                source, (folder / SNAPSHOT_FOLDER).path, snapshot_format, measures
            )
        plan = plan or draft_plan(route, snapshot)
        plan = replace(plan, collation=collation or plan.collation)
        save_plan(folder, route, plan, snapshot, csv_handoff)
        conversion = Converter.of_snapshot(snapshot).convert(plan, folder.fresh("run"))
        results = conversion.load(target, csv_handoff, ledger)
        details["tables"] = [result._asdict() for result in results]
        migration = Migration(folder, target, conversion, results)
        if verify:
            verify(migration)
    return migration


def replay(
    migration_dir: str, target: Target, ledger: Ledger | None = None
) -> Migration:
    """Rebuild the same tables from a migration folder, without accessing the source or profiling again.

    Pass the ``ledger`` of an interrupted run to resume it.
    """
    folder = Location(target.spark, migration_dir)
    config = (folder / CONFIG_FILE).read_json()
    plan = MigrationPlan.from_dict((folder / PLAN_FILE).read_json())
    snapshot = open_snapshot(
        target.spark, config.get("snapshot", (folder / SNAPSHOT_FOLDER).path)
    )
    run_folder = folder.fresh("run")
    with recorded_run(run_folder) as details:
        conversion = Converter.of_snapshot(snapshot).convert(plan, run_folder)
        results = conversion.load(target, config["csv_handoff"], ledger)
        details["tables"] = [result._asdict() for result in results]
    return Migration(folder, target, conversion, results)


def save_plan(
    folder: Location,
    route: Route,
    plan: MigrationPlan,
    snapshot: Snapshot,
    csv_handoff: bool = False,
) -> None:
    """Write the config and plan files that :func:`replay` needs in addition to the snapshot."""
    config = {
        "route": route.name,
        "tables": [table.source for table in plan.tables],
        "csv_handoff": csv_handoff,
    }
    if snapshot.folder != folder / SNAPSHOT_FOLDER:
        config["snapshot"] = snapshot.folder.path
    (folder / CONFIG_FILE).write_json(config)
    (folder / PLAN_FILE).write_json(plan.to_dict())
