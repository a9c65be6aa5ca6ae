"""Compute table load order from foreign key dependencies.

The order is defined by a sequential depth-first search (DFS), so Spark runs many traversals in parallel: one per
database or, for a database over the size limit, one per connected component. In large databases, leaf tables with
the same parents are deduplicated before traversal, so a heavily referenced parent does not cause task skew.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tableferry.execution import checkpoint, union_all
from tableferry.operators.components import MAX_EDGES_PER_TASK, connected_components
from tableferry.operators.joins import Lookup, split_large_groups, salted_join
from tableferry.operators.ordering import with_position

Parents = Mapping[str, Iterable[str]]

_TABLE = ["db_id", "table_name"]
_WALK_SCHEMA = "db_id string, table_name string, start string, step int"
_WAVE_SCHEMA = "db_id string, table_name string, ancestor_count int, group_name string, group_size int, wave int"


class TableGroup(NamedTuple):
    """A strongly connected component: mutually dependent tables, or a single table that is not in a cycle."""

    tables: list[str]
    wave: int
    ancestor_count: int


def sort_topologically(parents: Parents) -> list[str]:
    """Return one database's tables, each after its parents unless a cycle prevents it."""
    return [
        table
        for _, table in _dfs_postorder(sorted(parents), _filter_known_parents(parents))
    ]


def iter_table_groups(parents: Parents) -> Iterator[TableGroup]:
    """Yield one database's table groups in topological order. Groups in the same wave can load in parallel."""
    parents = _filter_known_parents(parents)
    groups = _strongly_connected_components(parents)
    table_to_group = {
        table: group_id for group_id, tables in enumerate(groups) for table in tables
    }
    parent_groups = [
        {table_to_group[parent] for table in tables for parent in parents[table]}
        - {group_id}
        for group_id, tables in enumerate(groups)
    ]
    pending_children = Counter(
        parent for parent_ids in parent_groups for parent in parent_ids
    )

    # Track ancestors as bitmasks. Only groups with children get bits, and each mask is freed after its last child.
    ancestor_masks: dict[int, int] = {}
    waves: list[int] = []
    bits_used = 0
    for group_id, tables in enumerate(groups):
        inherited_mask = 0
        for parent in parent_groups[group_id]:
            pending_children[parent] -= 1
            inherited_mask |= (
                ancestor_masks[parent]
                if pending_children[parent]
                else ancestor_masks.pop(parent)
            )
        if pending_children[group_id]:
            ancestor_masks[group_id] = (
                inherited_mask | (2 ** len(tables) - 1) << bits_used
            )
            bits_used += len(tables)
        waves.append(
            1 + max((waves[parent] for parent in parent_groups[group_id]), default=0)
        )
        yield TableGroup(
            tables, waves[group_id], inherited_mask.bit_count() + len(tables) - 1
        )


def load_order(
    tables: DataFrame,
    foreign_keys: DataFrame,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Number each database's tables from 1 in the order given by :func:`sort_topologically`.

    ``tables`` has ``db_id`` and ``table_name``; ``foreign_keys`` also has ``foreign_table_name``.
    Foreign keys from or to a table missing from ``tables`` are ignored.
    """
    small_df, large_df = split_large_groups(
        _build_dependency_edges(tables, foreign_keys), "db_id", max_edges_per_task
    )
    traversal = small_df.groupBy("db_id").applyInArrow(
        _traverse_component, _WALK_SCHEMA
    )
    ordered = traversal.selectExpr("db_id", "table_name", "step AS load_order")
    if large_df is None:
        return ordered

    components, equivalent_leaves = _group_by_component(large_df, max_edges_per_task)
    # An equivalent leaf's parents were already visited via its representative, so it forms a single-node DFS tree.
    singletons = equivalent_leaves.selectExpr(
        "db_id", "table_name", "table_name AS start", "1 AS step"
    )
    traversal = checkpoint(
        components.applyInArrow(_traverse_component, _WALK_SCHEMA).unionByName(
            singletons
        )
    )
    # Components are disjoint, so merging their traversals by DFS root reproduces the full traversal.
    ranked = with_position(traversal, ["db_id", "start", "step"], "place")
    db_offsets = Lookup.of(
        ranked.groupBy("db_id").agg(F.min("place").alias("first_place"))
    )
    merged = db_offsets.join_to(ranked, ["db_id"], "inner")
    return ordered.unionByName(
        merged.selectExpr(
            "db_id", "table_name", "int(place - first_place + 1) AS load_order"
        )
    )


def load_waves(
    tables: DataFrame,
    foreign_keys: DataFrame,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Compute each table's ``ancestor_count``, ``group_name``, ``group_size`` and ``wave``.

    Takes the same inputs as :func:`load_order`. Each group is named after its lexicographically first table.
    """
    small_df, large_df = split_large_groups(
        _build_dependency_edges(tables, foreign_keys), "db_id", max_edges_per_task
    )
    waves = small_df.groupBy("db_id").applyInArrow(
        _assign_component_waves, _WAVE_SCHEMA
    )
    if large_df is None:
        return waves
    components, equivalent_leaves = _group_by_component(large_df, max_edges_per_task)
    large_waves = checkpoint(
        components.applyInArrow(_assign_component_waves, _WAVE_SCHEMA)
    )
    leaf_waves = salted_join(
        equivalent_leaves,
        large_waves.withColumnRenamed("table_name", "model"),
        ["db_id", "model"],
    )
    return union_all(
        [
            waves,
            large_waves,
            leaf_waves.withColumn("group_name", F.col("table_name")).drop("model"),
        ]
    )


def _build_dependency_edges(tables: DataFrame, foreign_keys: DataFrame) -> DataFrame:
    """Return one row per table, with a null parent, plus one row per distinct foreign key edge."""
    table_rows = tables.selectExpr("db_id", "table_name", "string(NULL) AS parent")
    edges = foreign_keys.selectExpr(
        "db_id", "table_name", "foreign_table_name AS parent"
    )
    return table_rows.unionByName(edges).distinct()


def _group_by_component(
    entries: DataFrame, max_edges_per_task: int
) -> tuple[GroupedData, DataFrame]:
    """Return the entries grouped by connected component, and the equivalent leaves excluded from those groups."""
    entries = checkpoint(entries)
    equivalent_leaves = checkpoint(_find_equivalent_leaves(entries))
    deduped = checkpoint(entries.join(equivalent_leaves, _TABLE, "left_anti"))
    edges = deduped.selectExpr(
        "db_id AS scope",
        "table_name AS node",
        "coalesce(parent, table_name) AS neighbour",
    )
    labels = connected_components(edges, max_edges_per_task).toDF(*_TABLE, "component")
    return (
        salted_join(deduped, labels, _TABLE).groupBy("db_id", "component"),
        equivalent_leaves,
    )


def _find_equivalent_leaves(entries: DataFrame) -> DataFrame:
    """Find leaf tables with the same parents as an earlier leaf, and map them to that representative (``model``)."""
    fingerprint = F.struct(
        *[F.bit_xor(F.xxhash64(F.lit(seed), "parent")) for seed in (1, 2)]
    )
    tables = entries.groupBy(_TABLE).agg(
        fingerprint.alias("parents"), F.bool_or(F.isnull("parent")).alias("listed")
    )
    parent_tables = entries.selectExpr("db_id", "parent AS table_name").distinct()
    leaves = checkpoint(
        tables.filter("listed").join(parent_tables, _TABLE, "left_anti")
    )
    canonical = leaves.groupBy("db_id", "parents").agg(
        F.min("table_name").alias("model")
    )
    return (
        salted_join(leaves, canonical, ["db_id", "parents"])
        .filter("table_name <> model")
        .select(*_TABLE, "model")
    )


def _traverse_component(key: tuple[pa.Scalar, ...], entries: pa.Table) -> pa.Table:
    parents = _filter_known_parents(_build_parent_map(entries))
    rows = [
        (table, root, step)
        for step, (root, table) in enumerate(
            _dfs_postorder(sorted(parents), parents), 1
        )
    ]
    return _to_arrow_table(
        key[0], rows, table_name=pa.string(), start=pa.string(), step=pa.int32()
    )


def _assign_component_waves(key: tuple[pa.Scalar, ...], entries: pa.Table) -> pa.Table:
    rows = [
        (table, group.ancestor_count, group.tables[0], len(group.tables), group.wave)
        for group in iter_table_groups(_build_parent_map(entries))
        for table in group.tables
    ]
    string, int32 = pa.string(), pa.int32()
    return _to_arrow_table(
        key[0],
        rows,
        table_name=string,
        ancestor_count=int32,
        group_name=string,
        group_size=int32,
        wave=int32,
    )


def _to_arrow_table(
    db_id: pa.Scalar, rows: list[tuple], **types: pa.DataType
) -> pa.Table:
    table = pa.Table.from_struct_array(pa.array(rows, pa.struct(types)))
    return table.add_column(0, "db_id", pa.repeat(db_id, len(rows)))


def _build_parent_map(entries: pa.Table) -> Parents:
    pairs = list(
        zip(
            entries["table_name"].to_pylist(),
            entries["parent"].to_pylist(),
            strict=True,
        )
    )
    parents: dict[str, list[str]] = {
        table: [] for table, parent in pairs if parent is None
    }
    for table, parent in pairs:
        if parent is not None and table in parents:
            parents[table].append(parent)
    return parents


def _filter_known_parents(parents: Parents) -> dict[str, list[str]]:
    return {
        table: sorted({parent for parent in names if parent in parents})
        for table, names in parents.items()
    }


def _dfs_postorder(
    roots: Iterable[str], neighbours: Parents
) -> Iterator[tuple[str, str]]:
    """Run a DFS from each unvisited root, yielding (root, table) pairs in postorder."""
    visited: set[str] = set()
    for root in roots:
        if root in visited:
            continue
        visited.add(root)
        stack = [(root, iter(neighbours[root]))]
        while stack:
            next_table = next(
                (table for table in stack[-1][1] if table not in visited), None
            )
            if next_table is None:
                yield root, stack.pop()[0]
            else:
                visited.add(next_table)
                stack.append((next_table, iter(neighbours[next_table])))


def _strongly_connected_components(parents: Parents) -> list[list[str]]:
    """Return the strongly connected components, parents first, using Kosaraju's algorithm."""
    children = defaultdict(list)
    for table, parent_names in parents.items():
        for parent in parent_names:
            children[parent].append(table)
    postorder = [table for _, table in _dfs_postorder(sorted(parents), children)]
    dfs_trees = groupby(_dfs_postorder(reversed(postorder), parents), key=itemgetter(0))
    return [sorted(table for _, table in tree) for _, tree in dfs_trees]
