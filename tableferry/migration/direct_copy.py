"""Copy typed tables directly to a MySQL-compatible target, without staging files or shuffling rows."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tableferry.engines import MYSQL
from tableferry.errors import VerificationError
from tableferry.execution import DEFAULT_WORKERS, stage_with_count, parallel_map
from tableferry.functions.collations import Collation, find_collation
from tableferry.functions.columns import columns_of_type, quoted
from tableferry.migration.integrity import enforce_primary_key
from tableferry.migration.ledger import Ledger
from tableferry.migration.loading import Loader, TableLoad
from tableferry.migration.outcome import recorded_run
from tableferry.model import ColumnLimits, Database, TableDefinition
from tableferry.operators.cleaning import conform_direct
from tableferry.operators.constraints import is_rejected
from tableferry.plans.conversions import accepted_rows, convert_table
from tableferry.plans.plan import ColumnPlan, TablePlan
from tableferry.plans.type_map import map_table_types
from tableferry.sinks.target import DEFAULT_BATCH_SIZE, Target
from tableferry.storage import Location

# Exact numerics and JSON have no reader here because the type map keeps them as text.
_READERS = {
    "integer": "integer",
    "number": "float",
    "boolean": "flag",
    "date": "date",
    "timestamp": "instant",
    "binary": "hex",
}


class _TableCopy(NamedTuple):
    definition: TableDefinition
    judged: DataFrame
    source_rows: int


def copy_database(
    source: Database,
    target: Target,
    work_dir: str,
    *,
    tables: Sequence[str] | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    skip_schema: bool = False,
    zone: str = "UTC",
    collation: str = MYSQL.collation.name,
    workers: int = DEFAULT_WORKERS,
) -> list[TableLoad]:
    """Copy the given tables (all by default) and verify their row counts.

    Primary keys are preserved and foreign keys are dropped. With ``skip_schema``, the tables must already exist
    and keep their definitions. ``zone`` is the source session's time zone. A rerun with the same
    ``work_dir`` skips tables that were verified as complete and whose source row count is unchanged.

    String columns with a declared kind are converted to that type. A row is quarantined and counted in
    ``rows_rejected`` if a value fails conversion, or if its key is null, is too long to index, or is a string
    that collides with another row's key under ``collation``. Loaded and rejected counts must sum to the source count.
    """
    source, folder, key_collation = (
        source.only(tables),
        Location(source.spark, work_dir),
        find_collation(collation),
    )
    prepared = parallel_map(
        source.spark,
        lambda name: _prepare_table_copy(name, source, zone, key_collation),
        source.tables,
        workers,
    )
    copies = dict(zip(source.tables, prepared, strict=True))
    definitions = [copy.definition for copy in prepared]
    offsets = {
        name: spec.utc_offsets
        for name, spec in source.specs.items()
        if spec.utc_offsets
    }
    loader = Loader(
        target,
        mode="refill" if skip_schema else "replace",
        batch_size=batch_size,
        workers=workers,
        ledger=Ledger(folder / "ledger"),
        plan_label=json.dumps(["direct copy", zone, offsets], sort_keys=True),
        source_labels={
            name: f"{copy.source_rows} rows" for name, copy in copies.items()
        },
    )
    run_folder = folder.fresh("run")

    def quarantine_and_reconcile(load: TableLoad) -> TableLoad:
        """Quarantine rejected rows and reconcile counts, rereading the source only if the target has fewer rows."""
        copy, rejected_count = copies[load.table_name], 0
        if load.rows_after < copy.source_rows:
            _, rejected_count = stage_with_count(
                copy.judged.filter(is_rejected()),
                (run_folder / "quarantine").named(load.table_name),
            )
        if load.rows_after + rejected_count != copy.source_rows:
            counts = f"{load.rows_after} loaded and {rejected_count} rejected rows"
            raise VerificationError(
                f"{load.table_name}: {counts} do not add up to {copy.source_rows}"
            )
        return load._replace(rows_rejected=rejected_count)

    with recorded_run(run_folder) as details:
        (run_folder / "schema.sql").write_text(MYSQL.schema_script(definitions))
        valid_tables = {
            name: conform_direct(accepted_rows(copy.judged))
            for name, copy in copies.items()
        }
        loads = parallel_map(
            source.spark,
            quarantine_and_reconcile,
            loader.load(definitions, valid_tables),
            workers,
        )
        details["tables"] = [load._asdict() for load in loads]
    return loads


def _prepare_table_copy(
    name: str, source: Database, zone: str, collation: Collation
) -> _TableCopy:
    spec = source.spec(name)
    df = conform_direct(source.tables[name], zone, spec.utc_offsets)
    readers = {
        col: _READERS.get(spec.kinds.get(col))
        for col in columns_of_type(source.tables[name], StringType)
    }
    string_key_columns = [
        col
        for col in columns_of_type(df, StringType)
        if col in spec.primary_key and not readers.get(col)
    ]
    row_count, *max_lengths = df.agg(
        F.count("*"),
        *[F.zeroifnull(F.max(F.length(quoted(col)))) for col in string_key_columns],
    ).first()
    key_lengths = MYSQL.key_lengths(
        dict(zip(string_key_columns, max_lengths, strict=True))
    )
    column_plans = tuple(
        ColumnPlan(
            col,
            col,
            reader=readers.get(col),
            limits=ColumnLimits(max_length=key_lengths.get(col)),
        )
        for col in df.columns
    )
    plan = TablePlan(
        name, name, column_plans, spec.primary_key, row_number=spec.row_number
    )
    flagged_df = convert_table(df, plan)
    # Keys unaffected by the collation are as unique in the target as they were in the source.
    if collation.affects(flagged_df, spec.primary_key):
        flagged_df = enforce_primary_key(flagged_df, plan, collation)
    types = map_table_types(source.tables[name].schema, spec, key_lengths)
    types |= {
        col: native_type
        for col, native_type in map_table_types(flagged_df.schema, spec, {}).items()
        if readers.get(col)
    }
    schema = conform_direct(accepted_rows(flagged_df)).schema
    definition = TableDefinition(
        name, schema, spec.primary_key, (), MYSQL.name, types, collation=collation.name
    )
    return _TableCopy(definition, flagged_df, row_count)
