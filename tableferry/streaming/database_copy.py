"""Stream a whole database into a target, so that a restart reprocesses at most the in-flight batch.

The work directory contains, for each table::

    <table>/files-<stamp>/   snapshot of the table at the start of its first run, in small Parquet files
    <table>/started.json     location and row count of the snapshot
    <table>/progress/        streaming checkpoint, tracking the input files of each batch
    <table>/batches/         markers tracking which batches were written to the target
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import MigrationError, VerificationError
from tableferry.execution import write_with_count, create_local_df
from tableferry.migration.ledger import Ledger, plan_digest
from tableferry.model import Database, TableDefinition
from tableferry.sinks.target import DEFAULT_BATCH_SIZE, Target
from tableferry.storage import Location
from tableferry.streaming.batch_sink import BatchSink
from tableferry.streaming.runs import read_parquet_stream

BATCH_ROWS = 100_000_000
MAX_FILE_ROWS = 1_000_000

_log = logging.getLogger(__name__)


class TableStreamResult(NamedTuple):
    """The result of one run for one table. ``rows_after`` is the verified row count in the target."""

    table_name: str
    action: Literal["streamed", "continued", "skipped"]
    batches: int
    rows_written: int
    rows_after: int
    rows_per_second: float


class _InitialState(NamedTuple):
    plan_id: str
    files_folder: str
    file_count: int
    row_count: int


def build_stream_report(
    spark: SparkSession, results: Sequence[TableStreamResult]
) -> DataFrame:
    metrics_schema = (
        "batches int, rows_written bigint, rows_after bigint, rows_per_second double"
    )
    return create_local_df(
        spark, results, f"table_name string, action string, {metrics_schema}"
    )


def stream_database(
    source: Database,
    target: Target,
    work_dir: str,
    batch_rows: int | Mapping[str, int] = BATCH_ROWS,
    *,
    convert: Callable[[DataFrame], DataFrame] = lambda df: df,
    transaction_rows: int = DEFAULT_BATCH_SIZE,
) -> list[TableStreamResult]:
    """Copy the tables in order, in batches of about ``batch_rows`` rows (one size or a per-table mapping).

    Call again with the same ``work_dir`` to resume after an interruption. A table's first run snapshots it, since
    a live source may not replay the same batches, and recreates it in the target with its primary key.
    After that, committed rows are never deleted or rewritten. A table is skipped only if its row count was
    verified and the target's count still matches.
    """
    work_location = Location(source.spark, work_dir)
    ledger = Ledger(work_location / "_ledger")
    results = []
    for name, df in source.tables.items():
        table = TableDefinition(name, convert(df).schema, source.spec(name).primary_key)
        sink = BatchSink(
            target,
            name,
            work_location.named(name),
            table.primary_key,
            convert,
            transaction_rows,
        )
        batch_size = (
            batch_rows.get(name, BATCH_ROWS)
            if isinstance(batch_rows, Mapping)
            else batch_rows
        )
        results.append(result := _stream_table(df, table, sink, ledger, batch_size))
        _log.info(
            "%s %s: %d rows, %.0f a second",
            name,
            result.action,
            result.rows_after,
            result.rows_per_second,
        )
    return results


def _stream_table(
    df: DataFrame,
    table: TableDefinition,
    sink: BatchSink,
    ledger: Ledger,
    batch_size: int,
) -> TableStreamResult:
    name = table.name
    plan_id = plan_digest("stream", table)
    state_file = sink.folder / "started.json"
    if (
        verified_count := ledger.verified_rows(name, plan_id)
    ) is not None and verified_count == sink.target.count(name):
        return TableStreamResult(name, "skipped", 0, 0, verified_count, 0.0)

    if is_first_run := not state_file.exists():
        state_file.write_json(_start(df, table, sink, plan_id, batch_size)._asdict())
    if (state := _InitialState(**state_file.read_json())).plan_id != plan_id:
        raise MigrationError(
            f"{name} was begun with other columns or another key; use a new work folder"
        )
    files_per_batch = max(
        1,
        min(batch_size, state.row_count) * state.file_count // max(state.row_count, 1),
    )
    snapshot_dir = sink.folder / state.files_folder
    run = sink.run(
        read_parquet_stream(
            snapshot_dir.spark, snapshot_dir.path, df.schema, files_per_batch
        )
    )
    if (target_count := sink.target.count(name)) != state.row_count:
        raise VerificationError(
            f"{name} holds {target_count} rows in the target and {state.row_count} in the source"
        )
    ledger.record(name, plan_id, verified_rows=target_count)
    return TableStreamResult(
        name,
        "streamed" if is_first_run else "continued",
        run.batches,
        run.rows,
        target_count,
        run.rows_per_second,
    )


def _start(
    df: DataFrame,
    table: TableDefinition,
    sink: BatchSink,
    plan_id: str,
    batch_size: int,
) -> _InitialState:
    snapshot_dir = sink.folder.fresh("files")
    options = {"maxRecordsPerFile": min(batch_size, MAX_FILE_ROWS)}
    row_count = write_with_count(
        df,
        lambda counted_df: counted_df.write.options(**options).parquet(
            snapshot_dir.path
        ),
    )
    file_count = sum(name.startswith("part-") for name in snapshot_dir.children())
    sink.target.create(table)
    return _InitialState(
        plan_id, snapshot_dir.path.rpartition("/")[2], file_count, row_count
    )
