"""The command line: move a database, find its keys, and check or repair what arrived."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tableferry.endpoints import open_engine, open_source, open_target
from tableferry.engines import MYSQL
from tableferry.errors import MigrationError
from tableferry.execution import prepend_literal_columns, parallel_map, stage, union_all
from tableferry.functions.collations import COLLATIONS
from tableferry.migration.direct_copy import copy_database
from tableferry.migration.ledger import Ledger
from tableferry.migration.loading import build_load_report
from tableferry.migration.migrate import migrate, replay
from tableferry.migration.refine import refine_migration
from tableferry.migration.repair import sync_target
from tableferry.migration.root_causes import trace_rejections
from tableferry.model import Database, TableSpec
from tableferry.operators.minimal_keys import build_key_report
from tableferry.plans.routes import ROUTES
from tableferry.session import get_session
from tableferry.sinks.target import DEFAULT_BATCH_SIZE
from tableferry.snapshots.snapshot import CSV_FORMATS, export_snapshot, open_snapshot
from tableferry.sources.deliveries import read_deliveries
from tableferry.sources.statements import SparkDatabase
from tableferry.storage import Location
from tableferry.streaming.database_copy import (
    BATCH_ROWS,
    stream_database,
    build_stream_report,
)
from tableferry.workload.files import read_workloads
from tableferry.workload.reports import summarize_status
from tableferry.workload.translation import RemedyTranslator
from tableferry.workload.validation import (
    MAX_ATTEMPTS,
    listed_candidates,
    validate_workload,
)

_SOURCE_FORMATS = "parquet:DIR, csv:DIR, snapshot:DIR, folder:DIR, sqlite:FILE[,FILE], jdbc:URL or connector:FORMAT:PREFIX#TABLES"
_TARGET_FORMATS = "folder:DIR, sqlite:FILE, jdbc:URL or connector:FORMAT:PREFIX"


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return the exit code, which is 0 only for full success."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tableferry").setLevel(logging.INFO)
    try:
        return 0 if options.run(spark or get_session(), options) else 1
    except MigrationError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1


def _export(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Write a database to a new snapshot folder."""
    return _show_report(
        export_snapshot(
            _source(spark, options), options.output, options.snapshot_format
        ).verify()
    )


def _migrate(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Export, plan, convert, load and verify a database."""
    settings = {
        "snapshot_format": options.snapshot_format,
        "collation": options.collation,
    }
    places = open_target(spark, options.target), options.work_dir
    if options.refine:
        migration = refine_migration(
            options.route, _source(spark, options), *places, **settings
        ).migration
    else:
        as_it_is = options.source.startswith("snapshot:") and not (
            options.tables or options.specs
        )
        source = (
            open_snapshot(spark, options.source.split(":", 1)[1])
            if as_it_is
            else _source(spark, options)
        )
        migration = migrate(
            options.route,
            source,
            *places,
            **settings,
            ledger=_open_ledger(spark, options),
        )
    print(f"migration folder: {migration.folder.path}")
    if options.root_causes:
        causes = stage(
            trace_rejections(migration).summary(), migration.folder / "root_causes"
        )
        causes.sort(causes.rows_lost.desc(), "root_table", "root_key").show(
            truncate=False
        )
    return _show_report(migration.report())


def _replay(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Build a target again from a saved migration folder."""
    return _show_report(
        replay(
            options.migration_dir,
            open_target(spark, options.target),
            _open_ledger(spark, options),
        ).report()
    )


def _copy(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Copy typed tables directly; a rerun skips those that are complete."""
    loads = copy_database(
        _source(spark, options),
        open_target(spark, options.target),
        options.work_dir,
        batch_size=options.batch_size,
        skip_schema=options.skip_schema,
        zone=options.zone,
        collation=options.collation or MYSQL.collation.name,
    )
    return _show_report(build_load_report(spark, loads)) and not any(
        load.rows_rejected for load in loads
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Copy tables unchanged, batch by batch; a rerun goes on inside the table where the last one stopped."""
    places = open_target(spark, options.target), options.work_dir
    streams = stream_database(
        _source(spark, options),
        *places,
        options.batch_rows,
        transaction_rows=options.batch_size,
    )
    return _show_report(build_stream_report(spark, streams))


def _sync(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Insert, replace and delete rows by primary key until the target's tables equal the source's."""
    source = _source(spark, options)
    target = open_target(spark, options.target)
    if keyless := [name for name in source.tables if not source.spec(name).primary_key]:
        raise MigrationError(
            f"name a primary key for {', '.join(keyless)} with --specs"
        )

    def actions(name: str) -> DataFrame:
        rows = source.tables[name]
        key = source.spec(name).primary_key
        synced = sync_target(
            rows,
            target,
            name,
            key,
            [column for column in rows.columns if column not in key],
        )
        return prepend_literal_columns(
            synced.groupBy("action").count(), table_name=name
        )

    return _show_report(union_all(map(actions, source.tables)))


def _keys(spark: SparkSession, options: argparse.Namespace) -> bool:
    """List every minimal key of each table, and propose one."""
    tables = _source(spark, options).tables
    return _show_report(
        union_all(
            parallel_map(
                spark,
                lambda name: prepend_literal_columns(
                    build_key_report(tables[name]), table_name=name
                ),
                tables,
            )
        )
    )


def _validate(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a workload on both sides and compare the answers."""
    source = open_engine(spark, options.source, "source")
    target = open_engine(spark, options.target, "target")
    if options.queries.endswith(".parquet"):
        workload = spark.read.parquet(options.queries)
        translator = listed_candidates
    else:
        workload = read_workloads(read_deliveries(spark, options.queries))
        on_spark = isinstance(target, SparkDatabase)
        translator = (
            RemedyTranslator.from_sqlite(target.database)
            if on_spark
            else RemedyTranslator(())
        )
    validation = validate_workload(
        workload,
        source,
        target,
        options.route,
        translator=translator,
        max_attempts=options.max_attempts,
        report_path=options.report,
    )
    return _show_report(summarize_status(validation.report)) and validation.succeeded


def _source(spark: SparkSession, options: argparse.Namespace) -> Database:
    source = open_source(spark, options.source).only(options.tables)
    declared = Location(spark, options.specs).read_json() if options.specs else {}
    specs = {name: TableSpec.from_dict(spec) for name, spec in declared.items()}
    return Database(source.tables, {**source.specs, **specs})


def _open_ledger(spark: SparkSession, options: argparse.Namespace) -> Ledger | None:
    return Ledger(Location(spark, options.ledger)) if options.ledger else None


def _show_report(report: DataFrame) -> bool:
    report.show(report.count(), truncate=False)
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tableferry", description=__doc__)
    commands = parser.add_subparsers(required=True)
    parsers = {}
    for run in (_export, _migrate, _replay, _copy, _stream, _sync, _keys, _validate):
        parsers[run] = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        parsers[run].set_defaults(run=run)

    def option(name: str, *used_by: object, **settings: object) -> None:
        for run in used_by:
            parsers[run].add_argument(name, **settings)

    readers = (_export, _migrate, _copy, _stream, _sync, _keys)
    option("--route", _migrate, _validate, required=True, choices=ROUTES)
    option("--source", *readers, _validate, required=True, help=_SOURCE_FORMATS)
    option(
        "--target",
        _migrate,
        _replay,
        _copy,
        _stream,
        _sync,
        _validate,
        required=True,
        help=_TARGET_FORMATS,
    )
    option("--output", _export, required=True, help="the new snapshot folder")
    option(
        "--work-dir",
        _migrate,
        _copy,
        _stream,
        required=True,
        help="a shared folder for all that a run keeps",
    )
    option(
        "--migration-dir", _replay, required=True, help="the folder that migrate made"
    )
    option(
        "--queries",
        _validate,
        required=True,
        help="a .csv or text workload, or a .parquet one with candidates",
    )
    option("--tables", *readers, nargs="+", help="only these tables")
    option("--specs", *readers, help="a JSON file with keys and column kinds per table")
    option(
        "--snapshot-format",
        _export,
        _migrate,
        default="csv",
        choices=[*CSV_FORMATS, "parquet"],
    )
    option(
        "--refine",
        _migrate,
        action="store_true",
        help="infer types and revise the plan until every row loads",
    )
    option(
        "--root-causes",
        _migrate,
        action="store_true",
        help="save the faults that cost other rows; show the worst",
    )
    option(
        "--ledger",
        _migrate,
        _replay,
        help="a folder that records verified tables, so that a rerun skips them",
    )
    option(
        "--collation",
        _migrate,
        _copy,
        choices=COLLATIONS,
        help="how the target compares text keys",
    )
    option(
        "--batch-rows",
        _stream,
        type=int,
        default=BATCH_ROWS,
        help="rows between two points of restart",
    )
    option(
        "--batch-size",
        _copy,
        _stream,
        type=int,
        default=DEFAULT_BATCH_SIZE,
        help="rows per transaction",
    )
    option(
        "--skip-schema",
        _copy,
        action="store_true",
        help="fill existing tables instead of creating them",
    )
    option("--zone", _copy, default="UTC", help="the source session's time zone")
    option(
        "--max-attempts",
        _validate,
        type=int,
        default=MAX_ATTEMPTS,
        help="candidates to try per query",
    )
    option(
        "--report",
        _validate,
        help="a new folder for the report: CSV if it ends in .csv, else JSON",
    )
    return parser
