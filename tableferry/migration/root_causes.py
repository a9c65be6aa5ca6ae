"""Trace rows quarantined for a missing parent back to their root cause.

One missing or malformed row can cascade to thousands of rejections across any number of tables, and their
rejection reasons only identify the immediate foreign key. Only quarantined rows are traversed, so the cost
scales with the number of rejections rather than the size of the database.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.execution import (
    prepend_literal_columns,
    parallel_map,
    create_local_df,
    union_all,
)
from tableferry.functions.columns import quoted
from tableferry.functions.rendering import render
from tableferry.migration.migrate import Migration
from tableferry.model import ForeignKey
from tableferry.operators.collisions import resolve_references
from tableferry.operators.constraints import REASONS, check_foreign_key
from tableferry.operators.joins import Lookup
from tableferry.operators.reachability import find_nearest_origins

ROOT_CAUSE = "root_cause"

_ABSENT = "absent"
_ORIGIN = "struct<root_table: string, root_key: string, root_reason: string>"
_PATH = f"struct<steps: bigint, origin: {_ORIGIN}>"

# Maps (child table, foreign key) to the key values with no loaded parent, each with its ``__lost`` node and origin.
_MissingKeyLookups = Mapping[tuple[str, ForeignKey], Lookup]


@dataclass(frozen=True)
class RootCauses:
    """The result of :func:`trace_rejections`. ``paths`` maps each missing key's ``__node`` to its ``__path``."""

    migration: Migration
    lost: _MissingKeyLookups
    paths: Lookup

    def rows(self, table: str) -> DataFrame:
        """Return the table's rows quarantined only for a missing parent, each with a ``root_cause`` struct.

        ``root_table`` and ``root_key`` (comma-separated if composite) identify the nearest missing or directly
        rejected ancestor, and ``steps`` counts the foreign key hops to it. ``root_reason`` is ``absent`` if the
        source has no such row, otherwise its first rejection reason. Ties in distance go to the smallest origin.
        """
        orphans_df = self.migration.conversion.quarantine(table).filter(
            _first_direct_reason().isNull()
        )
        df = orphans_df.withColumn("__nearest", F.lit(None).cast(_PATH))
        for fk, lookup in _iter_table_lookups(table, self.lost):
            with_node_df = lookup.join_to(df, fk.columns, "left").withColumn(
                "__node", F.col("__lost.node")
            )
            df = self.paths.join_to(with_node_df, ["__node"], "left")
            df = df.withColumn("__nearest", F.least("__nearest", "__path")).drop(
                "__lost", "__node", "__path"
            )
        cause = F.col("__nearest.origin").withField(
            "steps", F.col("__nearest.steps") + 1
        )
        return df.select(*map(quoted, orphans_df.columns), cause.alias(ROOT_CAUSE))

    def summary(self) -> DataFrame:
        """Return one row per root cause with its ``rows_lost``, affected ``tables`` and ``longest_chain``."""
        names = [table.name for table in self.migration.plan.tables]
        causes_df = union_all(
            prepend_literal_columns(
                self.rows(name).select(f"{ROOT_CAUSE}.*"), table_name=name
            )
            for name in names
        )
        return causes_df.groupBy("root_table", "root_key", "root_reason").agg(
            F.count("*").alias("rows_lost"),
            F.sort_array(F.collect_set("table_name")).alias("tables"),
            F.max("steps").alias("longest_chain"),
        )


def trace_rejections(migration: Migration) -> RootCauses:
    """Traverse the foreign keys of quarantined rows using the target's collation, handling chains and cycles."""
    spark = migration.target.spark
    references = [
        (table.name, fk) for table in migration.plan.tables for fk in table.foreign_keys
    ]
    lookups = dict(
        zip(
            references,
            parallel_map(
                spark,
                lambda ref: _build_missing_key_lookup(migration, *ref),
                references,
            ),
            strict=True,
        )
    )
    origin_dfs = [create_local_df(spark, [], f"node string, origin {_ORIGIN}")]
    origin_dfs += [lookup.rows.select("__lost.*") for lookup in lookups.values()]
    edge_dfs = [create_local_df(spark, [], "node string, next string, kind int")]
    for table, columns in dict.fromkeys(
        (fk.parent, fk.parent_columns) for _, fk in references
    ):
        parents_df = _get_rejected_parents(migration, table, columns)
        key_parts = _render_key_parts(
            F.struct(*map(quoted, columns)),
            parents_df.select(*map(quoted, columns)).schema,
        )
        node = _encode_node(table, columns, key_parts)
        invalid_df = parents_df.filter(_first_direct_reason().isNotNull())
        orphans_df = parents_df.filter(_first_direct_reason().isNull())
        origin_dfs.append(
            invalid_df.select(
                node.alias("node"),
                _build_origin(table, key_parts, _first_direct_reason()).alias("origin"),
            )
        )
        for fk_index, (fk, lookup) in enumerate(_iter_table_lookups(table, lookups)):
            joined_df = lookup.join_to(orphans_df, fk.columns, "inner")
            edge_dfs.append(
                joined_df.select(
                    "__lost.node", node.alias("next"), F.lit(fk_index).alias("kind")
                )
            )
    nearest_origins = find_nearest_origins(
        union_all(origin_dfs).dropna(), union_all(edge_dfs).dropna()
    ).nodes
    paths_df = nearest_origins.rows.selectExpr(
        "node AS __node", "struct(steps, origin) AS __path"
    )
    return RootCauses(migration, lookups, replace(nearest_origins, rows=paths_df))


def _build_missing_key_lookup(
    migration: Migration, child_table: str, fk: ForeignKey
) -> Lookup:
    """Map each orphaned key value to its quarantined parent's node, or mark it as an origin if none matches."""
    rejected_df = migration.conversion.quarantine(child_table)
    collation = migration.plan.key_collation
    fk_check = check_foreign_key(
        rejected_df, migration.target.read(fk.parent), fk, collation
    )
    resolved_df = resolve_references(
        fk_check,
        _get_rejected_parents(migration, fk.parent, fk.parent_columns),
        fk,
        collation,
    )
    child_parts, parent_parts = (
        _render_key_parts(F.col(name), resolved_df.schema[name].dataType)
        for name in ("spelling", "parent")
    )
    node = F.coalesce(
        *[
            _encode_node(fk.parent, fk.parent_columns, parts)
            for parts in (parent_parts, child_parts)
        ]
    )
    origin = F.when(
        F.isnull("parent"), _build_origin(fk.parent, child_parts, F.lit(_ABSENT))
    )
    return Lookup.of(
        resolved_df.select(
            "spelling.*",
            F.struct(node.alias("node"), origin.alias("origin")).alias("__lost"),
        )
    )


def _get_rejected_parents(
    migration: Migration, table: str, columns: Sequence[str]
) -> DataFrame:
    """Return the quarantined rows that could explain a missing parent key.

    Rows dropped by deduplication on that key are excluded, since they are never the reason it is missing.
    """
    rejected_df = migration.conversion.quarantine(table)
    if set(columns) != set(migration.plan.table(table).primary_key):
        return rejected_df
    return rejected_df.filter(
        ~_first_direct_reason().isin("duplicate_key", "key_collision").eqNullSafe(True)
    )


def _iter_table_lookups(
    table: str, lookups: _MissingKeyLookups
) -> Iterator[tuple[ForeignKey, Lookup]]:
    return (
        (fk, lookup)
        for (child_table, fk), lookup in lookups.items()
        if child_table == table and lookup.row_count
    )


def _first_direct_reason() -> Column:
    return F.get(F.filter(REASONS, lambda reason: ~reason.startswith("no_parent:")), 0)


def _render_key_parts(key: Column, key_schema: StructType) -> list[Column]:
    return [render(key[field.name], field.dataType) for field in key_schema]


def _encode_node(
    table: str, columns: Sequence[str], key_parts: Sequence[Column]
) -> Column:
    """Encode a key as a JSON node ID, or null if any part is null, since such a key cannot be referenced."""
    return F.when(
        F.concat(*key_parts).isNotNull(),
        F.to_json(F.array(*map(F.lit, (table, *columns)), *key_parts)),
    )


def _build_origin(table: str, key_parts: Sequence[Column], reason: Column) -> Column:
    return F.struct(F.lit(table), F.concat_ws(",", *key_parts), reason).cast(_ORIGIN)
