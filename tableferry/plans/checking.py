"""Validation of migration plans before execution. Plans may be handwritten or generated by a language model."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from tableferry.engines import ENGINES
from tableferry.errors import MigrationError
from tableferry.functions.collations import COLLATIONS
from tableferry.plans.conversions import READERS, STEPS
from tableferry.plans.plan import MigrationPlan, TablePlan

# Native types are inserted into DDL verbatim, so allow only a type name and an optional size.
_NATIVE_TYPE = r"[A-Za-z][A-Za-z0-9 ]*(\((\d+(, ?\d+)?|MAX)\))?"


def check_plan(
    plan: MigrationPlan, source_columns: Mapping[str, Sequence[str]]
) -> None:
    """Validate the plan against each source table's columns, raising ``MigrationError`` with all errors found."""
    errors = [] if plan.engine in ENGINES else [f"there is no engine {plan.engine}"]
    errors += (
        []
        if plan.collation in (None, *COLLATIONS)
        else [f"there is no collation {plan.collation}"]
    )
    errors += [
        f"the table {name} is planned twice"
        for name in _find_duplicate_names([table.name for table in plan.tables])
    ]
    for table in plan.tables:
        if table.source in source_columns:
            table_errors = [
                *_iter_column_errors(table, source_columns[table.source]),
                *_iter_key_errors(table, plan),
            ]
        else:
            table_errors = [f"the source has no data for {table.source}"]
        errors += [f"{table.name}: {error}" for error in table_errors]
    if errors:
        raise MigrationError("; ".join(errors))


def _iter_column_errors(
    table: TablePlan, source_columns: Sequence[str]
) -> Iterator[str]:
    mapped_columns = {column_plan.source for column_plan in table.columns}
    yield from (
        f"the column {name} would be lost"
        for name in source_columns
        if name not in mapped_columns
    )
    yield from (
        f"the name {name} is used twice"
        for name in _find_duplicate_names(table.target_columns)
    )
    for column_plan in table.columns:
        if column_plan.source not in source_columns:
            yield f"the source has no column {column_plan.source}"
        yield from (
            f"there is no step {step}"
            for step in column_plan.steps
            if step not in STEPS
        )
        if column_plan.reader and column_plan.reader not in READERS:
            yield f"there is no reader {column_plan.reader}"
        if column_plan.native_type and not re.fullmatch(
            _NATIVE_TYPE, column_plan.native_type
        ):
            yield f"{column_plan.native_type!r} is not a type"
        if not isinstance(column_plan.limits.max_length, int | None) or not isinstance(
            column_plan.limits.default, str | None
        ):
            yield f"the length of {column_plan.name} must be a whole number, and its default text"


def _iter_key_errors(table: TablePlan, plan: MigrationPlan) -> Iterator[str]:
    columns_by_table = {
        table_plan.name: table_plan.target_columns for table_plan in plan.tables
    }
    key_columns = [
        (table.name, name) for name in (*table.primary_key, table.row_number) if name
    ]
    if table.auto_increment and len(table.primary_key) != 1:
        yield "only a primary key of one column can be auto-increment"
    for key in (*table.foreign_keys, *table.lenient_keys):
        key_columns += [(table.name, name) for name in key.columns] + [
            (key.parent, name) for name in key.parent_columns
        ]
        if len(key.columns) != len(key.parent_columns) or not key.columns:
            yield f"the key to {key.parent} needs as many columns at both ends"
    yield from (
        f"there is no key column {table_name}.{name}"
        for table_name, name in key_columns
        if name not in columns_by_table.get(table_name, ())
    )


def _find_duplicate_names(names: Sequence[str]) -> list[str]:
    return [
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    ]
