"""Reject converted rows that would violate the plan's primary and foreign key constraints."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.execution import parallel_map, union_all
from tableferry.functions.collations import EXACT, Collation
from tableferry.functions.columns import any_null, column, quoted
from tableferry.functions.rendering import render
from tableferry.model import ForeignKey
from tableferry.operators.collisions import find_key_collisions, resolve_references
from tableferry.operators.constraints import (
    add_reason,
    check_foreign_key,
    check_primary_key,
    is_rejected,
    flag_duplicates,
)
from tableferry.operators.dependencies import iter_table_groups
from tableferry.operators.joins import Lookup
from tableferry.operators.keys import add_surrogate_key, has_duplicates
from tableferry.operators.reachability import reachable
from tableferry.plans.conversions import COLLIDES_WITH
from tableferry.plans.plan import MigrationPlan, TablePlan


class _CyclicForeignKey(NamedTuple):
    """A foreign key in a dependency cycle, whose values are cast to common types and serialized as graph nodes.

    Foreign keys that reference the same columns with the same types share a ``number``, and therefore their nodes.
    """

    number: int
    child: str
    key: ForeignKey
    types: StructType

    def node(self, columns: Sequence[str], prefix: str = "") -> Column:
        """Return the node ID, or null if any key column is null, since such references are not checked."""
        values = [F.col(prefix + quoted(name)) for name in columns]
        parts = [
            render(value.cast(field.dataType), field.dataType)
            for value, field in zip(values, self.types)
        ]
        return F.when(
            F.concat(*parts).isNotNull(),
            F.to_json(F.array(F.lit(str(self.number)), *parts)),
        )


def enforce_primary_key(
    rows: DataFrame, plan: TablePlan, collation: Collation = EXACT
) -> DataFrame:
    """Generate a surrogate key, or reject all but the first valid row for each key under ``collation``.

    Export order determines which row is first. If it is unavailable, only the rows with duplicate keys
    are sorted, by their content. A row whose key matches an earlier one only under the collation
    is rejected as a ``key_collision`` and records the key it collides with.
    """
    if plan.generated_key and plan.row_number:
        return rows.select(
            column(plan.row_number).cast("bigint").alias(plan.generated_key), "*"
        )
    if plan.generated_key:
        return add_surrogate_key(rows, name=plan.generated_key)
    if not plan.primary_key:
        return rows
    rows = _reject_duplicate_keys(rows, plan)
    return (
        _reject_key_collisions(rows, plan, collation)
        if collation.affects(rows, plan.primary_key)
        else rows
    )


def enforce_foreign_keys(
    tables: Mapping[str, DataFrame], plan: MigrationPlan
) -> dict[str, DataFrame]:
    """Reject rows whose parent row is missing or rejected, matching keys under the target's collation.

    Only key columns are processed. The tables are joined with the result and never rewritten.
    """
    tables = dict(tables)
    spark = next(iter(tables.values())).sparkSession
    groups = list(
        iter_table_groups(
            {
                table.name: [key.parent for key in table.foreign_keys]
                for table in plan.tables
            }
        )
    )
    for level in sorted({group.wave for group in groups}):
        level_groups = [
            [plan.table(name) for name in group.tables]
            for group in groups
            if group.wave == level
        ]
        for checked_tables in parallel_map(
            spark,
            lambda group: _enforce_group_foreign_keys(
                group, tables, plan.key_collation
            ),
            level_groups,
        ):
            tables.update(checked_tables)
    return tables


def flag_key_violations(
    tables: Mapping[str, DataFrame], plan: MigrationPlan, name: str
) -> DataFrame:
    """Add a rejection reason to each row of a table that directly violates a key, for plan validation.

    Violations are not resolved: all rows sharing a key are flagged, and an invalid parent still counts as present.
    """
    table, rows, collation = plan.table(name), tables[name], plan.key_collation

    def flag_matching_rows(
        rows: DataFrame, violations_df: DataFrame, key: Sequence[str], reason: str
    ) -> DataFrame:
        invalid_keys = Lookup.of(
            violations_df.select(*map(quoted, key), F.lit(1).alias("__faulty"))
        )
        if not invalid_keys.row_count:
            return rows
        return _reject_marked_rows(
            invalid_keys.join_to(rows, key, "left"), reason, "__faulty", rows.columns
        )

    if key := () if table.generated_key else table.primary_key:
        rows = flag_matching_rows(
            rows,
            check_primary_key(tables[name].filter(~any_null(key)), key),
            key,
            "duplicate_key",
        )
        if collation.affects(rows, key):
            rows = flag_matching_rows(
                rows,
                find_key_collisions(tables[name], key, collation).select("spelling.*"),
                key,
                "key_collision",
            )
    for fk in (fk for fk in table.foreign_keys if fk not in table.lenient_keys):
        orphans_df = check_foreign_key(tables[name], tables[fk.parent], fk, collation)
        rows = flag_matching_rows(rows, orphans_df, fk.columns, _no_parent_reason(fk))
    return rows


def _reject_duplicate_keys(rows: DataFrame, plan: TablePlan) -> DataFrame:
    key, is_valid = plan.primary_key, ~is_rejected()

    def reject_all_but_first(numbered_df: DataFrame, row_number_col: str) -> DataFrame:
        marked_df = flag_duplicates(
            numbered_df, key, row_number_col, "__repeat", among=is_valid
        )
        return add_reason(marked_df, "duplicate_key", F.col("__repeat")).drop(
            "__repeat"
        )

    if plan.row_number:
        return reject_all_but_first(rows, plan.row_number)
    duplicate_keys = Lookup.of(
        check_primary_key(rows.filter(is_valid), key).select(
            *map(quoted, key), F.lit(1).alias("__twice")
        )
    )
    if not duplicate_keys.row_count:
        return rows
    marked_df = duplicate_keys.join_to(rows, key, "left")
    columns = list(map(quoted, rows.columns))
    unique_df = marked_df.filter("__twice IS NULL").select(columns)
    duplicates_df = marked_df.filter("__twice = 1").select(columns)
    return unique_df.unionByName(
        reject_all_but_first(
            add_surrogate_key(duplicates_df, name="__place"), "__place"
        ).drop("__place")
    )


def _reject_key_collisions(
    rows: DataFrame, plan: TablePlan, collation: Collation
) -> DataFrame:
    collisions_df = find_key_collisions(
        rows.filter(~is_rejected()), plan.primary_key, collation, plan.row_number
    )
    rejected_keys = Lookup.of(
        collisions_df.filter("spelling <> kept").selectExpr(
            "spelling.*", f"kept AS {COLLIDES_WITH}"
        )
    )
    marked_df = rejected_keys.join_to(rows, plan.primary_key, "left").select(
        *map(quoted, rows.columns), COLLIDES_WITH
    )
    return add_reason(marked_df, "key_collision", F.isnotnull(COLLIDES_WITH))


def _enforce_group_foreign_keys(
    group: list[TablePlan], tables: Mapping[str, DataFrame], collation: Collation
) -> dict[str, DataFrame]:
    primary_keys, updated_tables = {
        table.name: table.primary_key for table in group
    }, dict(tables)
    strict_fks = [
        (table.name, key)
        for table in group
        for key in table.foreign_keys
        if key not in table.lenient_keys
    ]
    for name, key in strict_fks:
        if (
            key.parent not in primary_keys
            and (
                orphans := Lookup.of(
                    _find_orphans(updated_tables, name, key, collation)
                )
            ).row_count
        ):
            marked_df = orphans.join_to(updated_tables[name], key.columns, "left")
            updated_tables[name] = _reject_marked_rows(
                marked_df,
                _no_parent_reason(key),
                "orphan_rows",
                updated_tables[name].columns,
            )
    if cyclic_fks := [
        (name, key) for name, key in strict_fks if key.parent in primary_keys
    ]:
        updated_tables = _propagate_cycle_rejections(
            _build_cyclic_foreign_keys(cyclic_fks, updated_tables),
            primary_keys,
            updated_tables,
            collation,
        )
    for table in group:
        for key in table.lenient_keys:
            orphans = Lookup.of(
                _find_orphans(updated_tables, table.name, key, collation)
            )
            marked_df = orphans.join_to(updated_tables[table.name], key.columns, "left")
            nullified_df = marked_df.withColumns(
                {
                    name: F.when(F.isnull("orphan_rows"), column(name))
                    for name in key.columns
                }
            )
            updated_tables[table.name] = nullified_df.select(
                *map(quoted, updated_tables[table.name].columns)
            )
    return {name: updated_tables[name] for name in primary_keys}


def _build_cyclic_foreign_keys(
    keys: Sequence[tuple[str, ForeignKey]], tables: Mapping[str, DataFrame]
) -> list[_CyclicForeignKey]:
    cyclic_fks, key_ids = [], {}
    for child, key in keys:
        parent_keys_df = tables[key.parent].select(*map(quoted, key.parent_columns))
        key_schema = parent_keys_df.union(
            tables[child].select(*map(quoted, key.columns))
        ).schema
        cyclic_fks.append(
            _CyclicForeignKey(
                key_ids.setdefault(
                    (key.parent, key_schema.simpleString()), len(key_ids)
                ),
                child,
                key,
                key_schema,
            )
        )
    return cyclic_fks


def _propagate_cycle_rejections(
    cyclic_fks: Sequence[_CyclicForeignKey],
    primary_keys: Mapping[str, Sequence[str]],
    tables: dict[str, DataFrame],
    collation: Collation,
) -> dict[str, DataFrame]:
    """Cascade rejections through a foreign key cycle using graph reachability.

    Each row adds edges from the values it references to the values it can be referenced by. Any value
    reachable from a missing value is also missing. This holds only for unique values, so if any
    referenced columns contain duplicates, the tables are rechecked until nothing changes.
    """

    def is_parent_key_unique(key: ForeignKey) -> bool:
        parent_df = tables[key.parent]
        columns = key.parent_columns
        keys_df = parent_df.filter(~is_rejected() & ~any_null(columns)).select(
            collation.key(parent_df, columns)
        )
        return set(columns) == set(primary_keys[key.parent]) or not has_duplicates(
            keys_df.toDF(*columns), columns
        )

    def find_missing_nodes(fk: _CyclicForeignKey) -> DataFrame:
        node = fk.node(fk.key.columns).alias("node")
        return _find_orphans(tables, fk.child, fk.key, collation).select(
            node, F.lit(1).alias("reached")
        )

    unique_parent_fks = [fk for fk in cyclic_fks if is_parent_key_unique(fk.key)]
    while (
        missing_nodes := Lookup.of(
            union_all(map(find_missing_nodes, cyclic_fks)).distinct()
        )
    ).row_count:
        if unique_parent_fks:
            missing_nodes = reachable(
                missing_nodes,
                union_all(
                    _edges(cyclic_fks, unique_parent_fks, tables, collation)
                ).dropna(),
            ).nodes
        missing_nodes = replace(
            missing_nodes, rows=missing_nodes.rows.toDF("__node", "__missing")
        )
        for fk in cyclic_fks:
            rows = tables[fk.child]
            marked_df = missing_nodes.join_to(
                rows.withColumn("__node", fk.node(fk.key.columns)), ["__node"], "left"
            )
            tables[fk.child] = _reject_marked_rows(
                marked_df, _no_parent_reason(fk.key), "__missing", rows.columns
            )
        if unique_parent_fks == cyclic_fks:
            break
    return tables


def _edges(
    cyclic_fks: Sequence[_CyclicForeignKey],
    unique_parent_fks: Sequence[_CyclicForeignKey],
    tables: Mapping[str, DataFrame],
    collation: Collation,
) -> Iterator[DataFrame]:
    """Yield edges from each parent row's foreign keys to its key, and from that key to collation-equivalent references."""

    def select_edges(rows: DataFrame, src: Column, dst: Column, kind: int) -> DataFrame:
        return rows.select(
            src.alias("node"), dst.alias("next"), F.lit(kind).alias("kind")
        )

    valid_tables = {name: rows.filter(~is_rejected()) for name, rows in tables.items()}
    for fk in {fk.number: fk for fk in unique_parent_fks}.values():
        parent_node = fk.node(fk.key.parent_columns)
        for kind, outgoing_fk in enumerate(
            other for other in cyclic_fks if other.child == fk.key.parent
        ):
            yield select_edges(
                valid_tables[outgoing_fk.child],
                outgoing_fk.node(outgoing_fk.key.columns),
                parent_node,
                kind,
            )
    for fk in unique_parent_fks:
        if collation.affects(tables[fk.child], fk.key.columns):
            resolved_df = resolve_references(
                valid_tables[fk.child], valid_tables[fk.key.parent], fk.key, collation
            )
            endpoints = fk.node(fk.key.parent_columns, "parent."), fk.node(
                fk.key.columns, "spelling."
            )
            yield select_edges(
                resolved_df.filter(endpoints[0] != endpoints[1]), *endpoints, 0
            )


def _find_orphans(
    tables: Mapping[str, DataFrame], child: str, key: ForeignKey, collation: Collation
) -> DataFrame:
    return check_foreign_key(
        *(tables[name].filter(~is_rejected()) for name in (child, key.parent)),
        key,
        collation,
    )


def _no_parent_reason(key: ForeignKey) -> str:
    return f"no_parent:{','.join(key.columns)}"


def _reject_marked_rows(
    marked_df: DataFrame, reason: str, marker_col: str, columns: Sequence[str]
) -> DataFrame:
    return add_reason(marked_df, reason, F.isnotnull(marker_col)).select(
        *map(quoted, columns)
    )
