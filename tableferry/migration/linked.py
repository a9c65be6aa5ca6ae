"""Migrate tables with arbitrary foreign key relationships, preserving all keys and values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.errors import VerificationError
from tableferry.execution import checkpoint, parallel_map
from tableferry.functions.columns import quoted
from tableferry.migration.migrate import Migration, migrate
from tableferry.model import Database, ForeignKey
from tableferry.operators.collisions import resolve_references
from tableferry.operators.constraints import (
    REASONS,
    check_foreign_key,
    check_foreign_keys,
    check_primary_key,
)
from tableferry.operators.joins import Lookup
from tableferry.plans.conversions import COLLIDES_WITH
from tableferry.plans.drafting import build_passthrough_plan
from tableferry.plans.routes import Route, find_route
from tableferry.sinks.target import Target


def migrate_linked(
    source: Database,
    target: Target,
    work_dir: str,
    route: str | Route = "sqlite_to_pg",
    collation: str | None = None,
) -> Migration:
    """Load the largest set of rows that satisfies all key constraints, then revalidate the keys on the target.

    Keys are compared under ``collation``, which defaults to that of the route's engine.
    """
    options = {
        "collation": collation,
        "snapshot_format": "parquet",
        "verify": require_sound_keys,
    }
    return migrate(
        route,
        source,
        target,
        work_dir,
        plan=build_passthrough_plan(source, find_route(route).engine),
        **options,
    )


def require_sound_keys(migration: Migration) -> None:
    """Raise if the loaded tables violate a primary or foreign key under the target's collation."""
    target_db = migration.database()
    collation = migration.plan.key_collation
    checks = {"rows without a parent": check_foreign_keys(target_db, collation)} | {
        f"a broken key in {name}": check_primary_key(
            target_db.tables[name], spec.primary_key, collation
        )
        for name, spec in target_db.specs.items()
        if spec.primary_key
    }
    for description, violation in zip(
        checks,
        parallel_map(target_db.spark, lambda df: df.first(), checks.values()),
        strict=True,
    ):
        if violation:
            raise VerificationError(f"the target holds {description}: {violation}")


def get_parent_outcomes(migration: Migration, child: str, key: ForeignKey) -> DataFrame:
    """Report how the collation reassigned child rows, for each loaded or colliding row in the parent table of ``key``.

    ``outcome`` is ``loaded`` or ``collision``, and ``kept_key`` is the surviving primary key in the target.
    ``source_children`` counts the loaded child rows that match the row's key exactly, and ``target_children``
    counts those that resolve to it in the target.
    """
    primary_key = F.struct(*map(quoted, migration.plan.table(key.parent).primary_key))
    loaded_df = migration.target.read(key.parent)
    rejected_df = migration.conversion.quarantine(key.parent)
    parents_df = loaded_df.select(
        "*", F.lit("loaded").alias("outcome"), primary_key.alias("kept_key")
    )
    if COLLIDES_WITH in rejected_df.columns:
        collisions_df = rejected_df.filter(F.isnotnull(COLLIDES_WITH))
        parents_df = parents_df.union(
            collisions_df.select(
                *map(quoted, loaded_df.columns), F.lit("collision"), COLLIDES_WITH
            )
        )
    resolved_df = checkpoint(
        resolve_references(
            migration.target.read(child), loaded_df, key, migration.plan.key_collation
        )
    )
    count_columns = ["source_children", "target_children"]
    child_counts_df = (
        resolved_df.selectExpr("spelling.*", "row_count", "0L")
        .union(resolved_df.selectExpr("parent.*", "0L", "row_count"))
        .toDF(*key.parent_columns, *count_columns)
        .groupBy(*map(quoted, key.parent_columns))
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    )
    return parents_df.join(child_counts_df, list(key.parent_columns), "left").fillna(
        0, count_columns
    )


def get_row_outcomes(migration: Migration, table: str) -> DataFrame:
    """Return the table's loaded and quarantined rows with an ``outcome`` column.

    A rejected row is an ``orphan`` if it references a row missing from the source, ``parent_rejected``
    if all its missing parents were rejected, and ``rejected`` if it only failed its own validation.
    """
    loaded_df = migration.target.read(table)
    rejected_df = migration.conversion.quarantine(table)
    has_missing_parent = F.exists(
        REASONS, lambda reason: reason.startswith("no_parent:")
    )
    classified_df = rejected_df.withColumn(
        "outcome", F.when(has_missing_parent, "parent_rejected").otherwise("rejected")
    )
    for key in migration.plan.table(table).foreign_keys:
        parent_dfs = migration.target.read(key.parent), migration.conversion.quarantine(
            key.parent
        )
        all_parents_df = parent_dfs[0].unionByName(
            parent_dfs[1], allowMissingColumns=True
        )
        orphans = Lookup.of(
            check_foreign_key(
                rejected_df, all_parents_df, key, migration.plan.key_collation
            )
        )
        outcome = F.when(F.isnotnull("orphan_rows"), "orphan").otherwise(
            F.col("outcome")
        )
        classified_df = (
            orphans.join_to(classified_df, key.columns, "left")
            .withColumn("outcome", outcome)
            .drop("orphan_rows")
        )
    return loaded_df.withColumn("outcome", F.lit("loaded")).union(
        classified_df.select(*map(quoted, loaded_df.columns), "outcome")
    )
