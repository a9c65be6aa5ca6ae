"""Generate a migration plan from a route's conventions and a full profile of the snapshot."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, LongType, StructField, StructType

from tableferry.engines import Engine, type_family
from tableferry.execution import checkpoint, parallel_map
from tableferry.functions.columns import NESTED_TYPES
from tableferry.model import ColumnLimits, Database, ForeignKey, TableSpec
from tableferry.operators.dependencies import sort_topologically
from tableferry.operators.keys import propose_key
from tableferry.operators.minimal_keys import minimal_keys
from tableferry.operators.naming import sanitize_identifiers
from tableferry.operators.sizing import SIZING_MEASURES, TEXT_LIMIT_BYTES, sized_type
from tableferry.plans.conversions import READERS, VALIDATION_COLUMNS, convert_table
from tableferry.plans.plan import ColumnPlan, MigrationPlan, TablePlan
from tableferry.plans.routes import Route
from tableferry.snapshots.snapshot import Snapshot

GENERATED_KEY = "generated_id"

# A (table, column) pair, using target names.
_ColumnRef = tuple[str, str]


class NameMapping(NamedTuple):
    """Target names for a source table and its columns."""

    table: str
    columns: Mapping[str, str]

    def of(self, columns: Sequence[str]) -> tuple[str, ...]:
        return tuple(self.columns[name] for name in columns)


def get_required_measures(route: Route) -> tuple[str, ...]:
    """Return the profile measures that :func:`draft_plan` uses for this route."""
    sizing_measures = (
        (*SIZING_MEASURES, "geometry_cells", "ten_digit_cells") if route.sizing else ()
    )
    return (*sizing_measures, "null_cells") if route.infers_keys else sizing_measures


def draft_plan(route: Route, snapshot: Snapshot) -> MigrationPlan:
    """Choose names, cleaning steps, types and keys for every table, and sort the tables in dependency order."""
    names = resolve_target_names(route.engine, snapshot)
    sized_types = _infer_sized_types(route, snapshot)
    tables = [
        _draft_table(route, snapshot, table, names, sized_types)
        for table in snapshot.tables
    ]
    if route.infers_keys:
        tables = _with_inferred_keys(tables, snapshot, route.infers_composite_keys)
    if route.engine.requires_primary_key:
        tables = [
            table if table.primary_key else with_generated_key(table)
            for table in tables
        ]
    tables = _with_aligned_keys(tables)
    if route.engine.max_key_length:
        tables = _with_indexable_keys(tables, snapshot, route.engine)
    return _build_ordered_plan(tables, route.engine)


def build_passthrough_plan(source: Database, engine: Engine) -> MigrationPlan:
    """Build a plan that preserves all names, types, values, keys and column constraints."""
    tables = []
    for name, df in source.tables.items():
        spec = source.spec(name)
        columns = tuple(
            ColumnPlan(col, col, limits=spec.limits.get(col, ColumnLimits()))
            for col in df.columns
        )
        foreign_keys = tuple(
            fk for fk in spec.foreign_keys if fk.parent in source.tables
        )
        table = TablePlan(
            name,
            name,
            columns,
            spec.primary_key,
            foreign_keys,
            row_number=spec.row_number,
        )
        tables.append(
            replace(
                table, auto_increment=_stays_auto_increment(spec, df.schema, engine)
            )
        )
    return _build_ordered_plan(tables, engine)


def draft_column(
    route: Route, field: StructField, kind: str | None = None, name: str | None = None
) -> ColumnPlan:
    """Build a column plan from the route's conventions. A declared ``kind`` applies to text and to integer flags."""
    family = type_family(field.dataType)
    steps, reader = route.steps.get(family, ()), None
    if family == "string":
        steps = steps + route.kind_steps.get(kind, ())
        reader = route.readers.get(kind)
    elif kind == "boolean" and family != "boolean":
        steps, reader = ("to_text",), route.readers[kind]

    if reader:
        native_type = route.engine.types[READERS[reader].family]
    elif kind == "json":
        native_type = route.engine.types["nested"]
    elif family == "nested":
        native_type = None
    else:
        native_type = route.engine.native_type(
            LongType() if "widen_integer" in steps else field.dataType
        )
    return ColumnPlan(
        field.name, name or field.name, steps, reader, native_type=native_type
    )


def conform_to_route(
    df: DataFrame, route: Route, kinds: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply a route's names, types and conventions to a batch or streaming DataFrame, adding validation columns."""
    names = (
        sanitize_identifiers(df.columns)
        if route.engine.plain_names_only
        else df.columns
    )
    columns = tuple(
        draft_column(route, field, (kinds or {}).get(field.name), name)
        for field, name in zip(df.schema, names, strict=True)
    )
    return convert_table(df, TablePlan("rows", "rows", columns))


def resolve_target_names(engine: Engine, snapshot: Snapshot) -> dict[str, NameMapping]:
    """Map the snapshot's table and column names to their names on the target engine."""

    def map_names(names: Sequence[str]) -> dict[str, str]:
        return dict(
            zip(
                names,
                sanitize_identifiers(names) if engine.plain_names_only else names,
                strict=True,
            )
        )

    tables = map_names(list(snapshot.tables))
    return {
        name: NameMapping(tables[name], map_names(table.schema.names))
        for name, table in snapshot.tables.items()
    }


def _build_ordered_plan(tables: Sequence[TablePlan], engine: Engine) -> MigrationPlan:
    by_name = {table.name: table for table in tables}
    order = sort_topologically(
        {
            name: [fk.parent for fk in table.foreign_keys]
            for name, table in by_name.items()
        }
    )
    return MigrationPlan(engine.name, tuple(by_name[name] for name in order))


def _infer_sized_types(route: Route, snapshot: Snapshot) -> dict[tuple[str, str], str]:
    """Infer native types for text and integer columns using the route's sizing policy."""
    if not route.sizing:
        return {}
    engine_types = {
        "INT": route.engine.types["int"],
        "LONGTEXT": route.engine.types["string"],
    }
    needs_long_text = (F.col("geometry_cells") > 0) | (
        F.col("max_bytes") > TEXT_LIMIT_BYTES
    )
    raw_expr = F.when(needs_long_text, "LONGTEXT").otherwise(sized_type(route.sizing))
    int_expr = F.when(
        F.col("ten_digit_cells") + F.col("wide_integers") > 0, "BIGINT"
    ).otherwise("INT")
    profile = snapshot.profile(get_required_measures(route)).filter(
        "data_type IN ('string', 'long')"
    )
    sized_types = {}
    for table, name, raw_type, int_type in profile.select(
        "table_name", "column_name", raw_expr, int_expr
    ).collect():
        if native_type := {None: raw_type, "integer": int_type}.get(
            snapshot.tables[table].spec.kinds.get(name)
        ):
            sized_types[table, name] = engine_types.get(native_type, native_type)
    return sized_types


def _draft_table(
    route: Route,
    snapshot: Snapshot,
    table: str,
    names: Mapping[str, NameMapping],
    types: Mapping[tuple[str, str], str],
) -> TablePlan:
    spec = snapshot.tables[table].spec
    schema = snapshot.tables[table].schema
    target_names = names[table]
    columns = []
    for field in schema:
        col_plan = draft_column(
            route, field, spec.kinds.get(field.name), target_names.columns[field.name]
        )
        # Identity values keep growing after the migration, so don't size the column from existing data.
        native_type = (
            field.name != spec.identity_column and types.get((table, field.name))
        ) or col_plan.native_type
        limits = spec.limits.get(field.name, ColumnLimits())
        limits = replace(limits, required=limits.required and route.keeps_required)
        if col_plan.reader:
            limits = replace(limits, max_length=None)
        elif limits.max_length:
            native_type = route.engine.native_type(field.dataType, limits.max_length)
        columns.append(replace(col_plan, native_type=native_type, limits=limits))
    foreign_keys = tuple(
        ForeignKey(
            target_names.of(fk.columns),
            names[fk.parent].table,
            names[fk.parent].of(fk.parent_columns),
        )
        for fk in spec.foreign_keys
        if route.engine.keeps_foreign_keys and fk.parent in names
    )
    return TablePlan(
        table,
        target_names.table,
        tuple(columns),
        target_names.of(spec.primary_key),
        foreign_keys,
        row_number=target_names.columns.get(spec.row_number),
        auto_increment=_stays_auto_increment(spec, schema, route.engine),
    )


def _stays_auto_increment(spec: TableSpec, schema: StructType, engine: Engine) -> bool:
    if not (engine.identity_clause and (name := spec.identity_column)):
        return False
    return (
        isinstance(schema[name].dataType, IntegralType)
        or spec.kinds.get(name) == "integer"
    )


def _with_inferred_keys(
    tables: Sequence[TablePlan], snapshot: Snapshot, allow_composite: bool
) -> list[TablePlan]:
    """Infer missing primary keys from cleaned data. Cleaning never fills nulls, so columns with nulls are skipped."""
    non_null_df = (
        snapshot.profile(["null_cells"])
        .filter("null_cells = 0")
        .select("table_name", "column_name")
    )
    non_null_cols = set(map(tuple, non_null_df.collect()))

    def infer_primary_key(table: TablePlan) -> TablePlan:
        schema = snapshot.tables[table.source].schema
        candidates = tuple(
            col
            for col in table.columns
            if (table.source, col.source) in non_null_cols
            and not isinstance(schema[col.source].dataType, NESTED_TYPES)
        )
        if table.primary_key or not candidates:
            return table
        cleaned_df = checkpoint(
            convert_table(
                snapshot.read(table.source), replace(table, columns=candidates)
            )
        )
        if key := propose_key(cleaned_df, [col.name for col in candidates]):
            return replace(table, primary_key=(key,))
        keys = (
            minimal_keys(cleaned_df.drop(*VALIDATION_COLUMNS))
            if allow_composite
            else []
        )
        return replace(table, primary_key=keys[0]) if keys else table

    return parallel_map(snapshot.folder.spark, infer_primary_key, tables)


def with_generated_key(table: TablePlan) -> TablePlan:
    """Return a copy of the table plan with a surrogate primary key."""
    name = sanitize_identifiers([*(col.name for col in table.columns), GENERATED_KEY])[
        -1
    ]
    return replace(table, primary_key=(name,), generated_key=name)


def _foreign_key_column_pairs(
    tables: Sequence[TablePlan],
) -> list[tuple[_ColumnRef, _ColumnRef]]:
    return [
        ((table.name, child), (fk.parent, parent))
        for table in tables
        for fk in table.foreign_keys
        for child, parent in zip(fk.columns, fk.parent_columns, strict=True)
    ]


def _replace_column_plans(
    tables: Sequence[TablePlan], col_plans: Mapping[_ColumnRef, ColumnPlan]
) -> list[TablePlan]:
    return [
        replace(
            table,
            columns=tuple(col_plans[table.name, col.name] for col in table.columns),
        )
        for table in tables
    ]


def _with_aligned_keys(tables: Sequence[TablePlan]) -> list[TablePlan]:
    """Widen each foreign key column and the column it references to a common type."""
    col_plans = {
        (table.name, col.name): col for table in tables for col in table.columns
    }
    pairs = _foreign_key_column_pairs(tables)
    while mismatched := [
        pair
        for pair in pairs
        if col_plans[pair[0]].native_type != col_plans[pair[1]].native_type
    ]:
        for pair in mismatched:
            widest_type = max(
                (col_plans[ref].native_type or "" for ref in pair),
                key=_type_width_sort_key,
            )
            col_plans |= {
                ref: replace(col_plans[ref], native_type=widest_type) for ref in pair
            }
    return _replace_column_plans(tables, col_plans)


def _with_indexable_keys(
    tables: Sequence[TablePlan], snapshot: Snapshot, engine: Engine
) -> list[TablePlan]:
    """Resize text keys that exceed the index limit using profiled lengths. Rows with longer values are rejected."""
    col_plans = {
        (table.name, col.name): col for table in tables for col in table.columns
    }
    profile = snapshot.profile(["max_text_length"]).collect()
    max_lens = {
        (row.table_name, row.column_name): row.max_text_length or 0 for row in profile
    }
    sources, lengths = {table.name: table.source for table in tables}, {}
    primary_keys = [(table.name, table.primary_key) for table in tables]
    for table, key in primary_keys + [
        (fk.parent, fk.parent_columns) for table in tables for fk in table.foreign_keys
    ]:
        widths = {
            name: _type_width_sort_key(col_plans[table, name].native_type or "")
            for name in key
        }
        text = {
            name: size if rank == 1 else math.inf
            for name, (rank, size, _) in widths.items()
            if rank
        }
        if sum(text.values()) > engine.max_key_length:
            sizes = engine.key_lengths(
                {
                    name: max_lens[sources[table], col_plans[table, name].source]
                    for name in text
                }
            )
            lengths |= {
                (table, name): min(size, lengths.get((table, name), size))
                for name, size in sizes.items()
            }
    lengths |= {
        child: lengths[parent]
        for child, parent in _foreign_key_column_pairs(tables)
        if parent in lengths
    }
    for ref, length in lengths.items():
        limits = replace(
            col_plans[ref].limits,
            max_length=min(length, col_plans[ref].limits.max_length or length),
        )
        col_plans[ref] = replace(
            col_plans[ref],
            native_type=engine.bounded_text.format(length),
            limits=limits,
        )
    return _replace_column_plans(tables, col_plans)


def _type_width_sort_key(native_type: str) -> tuple[int, int, str]:
    """Return a sort key that orders native types by width: integers, then bounded text, then unbounded text."""
    if varchar_match := re.fullmatch(r"VARCHAR\((\d+)\)", native_type):
        return 1, int(varchar_match[1]), native_type
    if native_type.endswith("TEXT"):
        return 2, len(native_type), native_type
    return (
        0,
        {"SMALLINT": 1, "INT": 2, "INTEGER": 2, "BIGINT": 3}.get(native_type, 0),
        native_type,
    )
