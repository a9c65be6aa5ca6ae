"""Plan outlines: a compact plan format that can be written by hand or by a language model::

    {"tables": {"sales": {
        "nulls": "marker",
        "columns": {"total": {"form": "number", "lenient": true}, "note": {"max_length": 80, "required": true}},
        "primary_key": ["sale_id"],
        "foreign_keys": [{"columns": ["shop_code"], "parent": "shops", "lenient": false}]}}}

Table and column names are preserved. ``nulls`` applies to all string columns, ``form`` selects a column's
parser, and a foreign key references the parent table's primary key.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql.types import StringType, StructField, StructType

from tableferry.errors import ModelResponseError
from tableferry.model import ColumnLimits, ForeignKey
from tableferry.plans.plan import ColumnPlan, MigrationPlan, TablePlan

FORMAT_READERS = {
    "integer": "integer",
    "number": "number",
    "date": "date",
    "timestamp": "instant",
    "JSON": "json",
}


def plan_from_outline(
    outline: Mapping[str, Any], schemas: Mapping[str, StructType], engine: str
) -> MigrationPlan:
    """Expand an outline into a full plan. The outline must list exactly the tables in ``schemas``."""
    tables = outline["tables"]
    if set(tables) != set(schemas):
        raise ModelResponseError(
            f"the plan must have exactly the tables {sorted(schemas)}"
        )
    plans = []
    for name, schema in schemas.items():
        rules, fk_specs = tables[name].get("columns", {}), tables[name].get(
            "foreign_keys", ()
        )
        if unknown_cols := sorted(set(rules) - set(schema.names)):
            raise ModelResponseError(f"{name} has no column {', '.join(unknown_cols)}")
        columns = tuple(
            _build_column_plan(field, rules.get(field.name, {}), tables[name]["nulls"])
            for field in schema
        )
        foreign_keys = tuple(
            ForeignKey(
                tuple(spec["columns"]),
                spec["parent"],
                tuple(tables[spec["parent"]]["primary_key"]),
            )
            for spec in fk_specs
        )
        lenient_keys = tuple(
            fk
            for fk, spec in zip(foreign_keys, fk_specs, strict=True)
            if spec.get("lenient")
        )
        primary_key = tuple(tables[name].get("primary_key", ()))
        plans.append(
            TablePlan(
                name,
                name,
                columns,
                primary_key,
                foreign_keys,
                lenient_keys=lenient_keys,
            )
        )
    return MigrationPlan(engine, tuple(plans))


def _build_column_plan(
    field: StructField, rule: Mapping[str, Any], null_policy: str
) -> ColumnPlan:
    steps = (f"null_{null_policy}",) if isinstance(field.dataType, StringType) else ()
    reader = FORMAT_READERS[rule["form"]] if rule.get("form") else None
    limits = ColumnLimits(bool(rule.get("required")), rule.get("max_length"))
    return ColumnPlan(
        field.name, field.name, steps, reader, bool(rule.get("lenient")), limits=limits
    )
