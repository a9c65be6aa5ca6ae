"""End-to-end migration jobs, one per route. Each returns data read back from its target."""

from __future__ import annotations

from dataclasses import replace
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tableferry.engines import POSTGRESQL
from tableferry.execution import (
    DEFAULT_WORKERS,
    prepend_literal_columns,
    parallel_map,
    create_local_df,
    union_all,
)
from tableferry.functions.columns import columns_of_type
from tableferry.jobs.estate import (
    SCHOOL_TABLES,
    TABLE_SPECS,
    STAFF_SPECS,
    Workspace,
    database,
)
from tableferry.language_model import LanguageModel, make_replay_model
from tableferry.migration import direct_copy, root_causes
from tableferry.migration.hops import measure_column_drift, migrate_through
from tableferry.migration.linked import migrate_linked, get_row_outcomes
from tableferry.migration.migrate import Migration, migrate, replay
from tableferry.migration.refine import (
    HISTORY_COLUMNS,
    PlanAttemptsExhausted,
    refine_migration,
)
from tableferry.model import Database
from tableferry.operators.profiling import profile_tables
from tableferry.operators.reconcile import require_same_rows
from tableferry.plans.advisors import OutlineAdvisor
from tableferry.plans.plan import ColumnPlan, MigrationPlan, TablePlan
from tableferry.snapshots import snapshot
from tableferry.sources.tables import read_table, read_tables

_ROSTER_KINDS = {
    "enrol_id": "integer",
    "days_present": "integer",
    "score": "number",
    "is_boarder": "boolean",
    "enrolled_on": "date",
    "updated_at": "timestamp",
    "extras": "json",
}
_STAFF_KEYS = {
    "staff": ("staff_id AS key_1", "0L AS key_2"),
    "teams": ("district_id AS key_1", "team_no AS key_2"),
}


def export_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the school and claims tables to CSV and return the manifest, verified against the exported files."""
    source = database(spark, data_dir, *SCHOOL_TABLES, "meal_claims")
    path = Workspace.create(spark, "export").path("snapshot")
    snapshot.export_snapshot(source, path)
    return snapshot.open_snapshot(spark, path).verify()


def migrate_sqlite_to_pg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the school tables and their keys in dependency order, and return a per-table report."""
    workspace = Workspace.create(spark, "migration")
    migration = migrate(
        "sqlite_to_pg",
        database(spark, data_dir, *SCHOOL_TABLES),
        workspace.target(),
        workspace.path(),
    )
    stats_df = (
        profile_tables(migration.database().tables, ["null_cells", "true_cells"])
        .groupBy("table_name")
        .agg(
            F.sum("null_cells").alias("null_cells"),
            F.sum("true_cells").alias("true_flags"),
        )
    )
    return migration.report().join(stats_df, "table_name")


def migrate_sqlite_to_mysql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the roster, converting a broad set of null markers to null and storing booleans as 0/1."""
    source = _read_roster_database(
        spark,
        data_dir,
        "enrol_id",
        "days_present",
        "score",
        "is_boarder",
        "enrolled_on",
        "updated_at",
    )
    workspace = Workspace.create(spark, "migration")
    loaded_df = migrate(
        "sqlite_to_mysql", source, workspace.target(), workspace.path()
    ).target.read("roster_export")
    return loaded_df.drop("extras", "home_area", "badge")


def migrate_sqlite_to_spanner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the keyless roster in small batches, generating the surrogate primary key that the target requires."""
    source = _read_roster_database(
        spark,
        data_dir,
        "enrol_id",
        "days_present",
        "score",
        "is_boarder",
        "enrolled_on",
    )
    workspace = Workspace.create(spark, "migration")
    loaded_df = migrate(
        "sqlite_to_spanner", source, workspace.batch_target(), workspace.path()
    ).target.read("roster_export")
    pupil_columns = [
        "enrol_id",
        "cds_code",
        "pupil_name",
        "days_present",
        "score",
        "is_boarder",
        "enrolled_on",
    ]
    return loaded_df.select("row_no", "generated_id", *pupil_columns)


def migrate_pg_to_mysql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the roster, converting only strict null markers to null and adding no keys or columns."""
    source = _read_roster_database(
        spark, data_dir, "enrol_id", "score", "is_boarder", "updated_at", "extras"
    )
    workspace = Workspace.create(spark, "migration")
    loaded_df = migrate(
        "pg_to_mysql", source, workspace.target(), workspace.path()
    ).target.read("roster_export")
    return loaded_df.drop("cds_code", "days_present", "enrolled_on", "badge")


def migrate_pg_to_spanner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the roster with ``enrol_id`` as the primary key, converting timestamps to UTC and validating JSON."""
    source = _read_roster_database(
        spark,
        data_dir,
        "enrol_id",
        "is_boarder",
        "updated_at",
        "extras",
        primary_key=("enrol_id",),
    )
    workspace = Workspace.create(spark, "migration")
    migration = migrate(
        "pg_to_spanner",
        source,
        workspace.batch_target(),
        workspace.path(),
        csv_handoff=True,
    )
    loaded_df = migration.target.read("roster_export")
    return loaded_df.select(
        "enrol_id",
        "row_no",
        "cds_code",
        "pupil_name",
        "is_boarder",
        "updated_at",
        "extras",
    )


def migrate_pg_to_bigquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the claims, including complex types, as CSV and append them to a table with a strict JSON column."""
    spec = replace(TABLE_SPECS["meal_claims"], kinds={"details": "json"})
    source = Database(
        read_tables(spark, data_dir, "meal_claims"), {"meal_claims": spec}
    )
    workspace = Workspace.create(spark, "migration")
    loaded_df = migrate(
        "pg_to_bigquery", source, workspace.target(), workspace.path()
    ).target.read("meal_claims")
    return loaded_df.drop("claim_uuid", "utc_offset_min", "daily_counts", "kitchen")


def migrate_bigquery_to_pg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate four tables that declare no keys, and report the primary key inferred for each."""
    source = Database(read_tables(spark, data_dir, *SCHOOL_TABLES, "claims_target"))
    workspace = Workspace.create(spark, "migration")
    migration = migrate("bigquery_to_pg", source, workspace.target(), workspace.path())
    primary_keys = [
        (table.name, ",".join(table.primary_key) or None)
        for table in migration.plan.tables
    ]
    stats_df = (
        profile_tables(migration.database().tables, ["total_rows", "null_cells"])
        .groupBy("table_name")
        .agg(
            F.max("total_rows").alias("row_count"),
            F.sum("null_cells").alias("null_cells"),
            F.count_if(F.col("data_type") == "long")
            .cast("int")
            .alias("bigint_columns"),
        )
    )
    return create_local_df(
        spark, primary_keys, "table_name string, primary_key string"
    ).join(stats_df, "table_name")


def copy_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the schools and claims tables directly using the fixed type mapping, and return the copied claims."""
    workspace = Workspace.create(spark, "copy")
    direct_copy.copy_database(
        database(spark, data_dir, "schools", "meal_claims"),
        workspace.target(),
        workspace.path(),
    )
    return workspace.target().read("meal_claims").drop("utc_offset_min", "meal_type")


def replay_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the roster with a hand-written plan, replay the saved migration to a second target, and reconcile."""
    source = Database(read_tables(spark, data_dir, "roster_export"))
    workspace = Workspace.create(spark, "replay")
    plan = _build_lenient_roster_plan(source.tables["roster_export"])
    migration = migrate(
        "sqlite_to_pg", source, workspace.target("first"), workspace.path(), plan=plan
    )
    replayed_df = replay(migration.folder.path, workspace.target("second")).target.read(
        "roster_export"
    )
    require_same_rows(
        migration.target.read("roster_export"), replayed_df, "the replayed roster"
    )
    return replayed_df.select(
        "row_no",
        "enrol_id",
        "cds_code",
        "full_name",
        "days_present",
        "score",
        "enrolled_on",
        "remarks",
    )


def multi_hop_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the claims through three consecutive hops and report drift from the source per hop and column."""
    claims_df = read_table(spark, data_dir, "meal_claims")
    workspace = Workspace.create(spark, "hops")
    hops = [
        (route, workspace.target(route))
        for route in ("sqlite_to_pg", "pg_to_bigquery", "bigquery_to_pg")
    ]
    migrations = migrate_through(
        Database({"meal_claims": claims_df}, TABLE_SPECS), hops, workspace.path()
    )
    return union_all(
        prepend_literal_columns(
            measure_column_drift(
                claims_df, migration.target.read("meal_claims"), ["claim_id"]
            ),
            hop=hop,
        )
        for hop, migration in enumerate(migrations, 1)
    )


def refine_migration_plan(
    spark: SparkSession, data_dir: str, model: LanguageModel | None = None
) -> DataFrame:
    """Plan each migration in ``plan_sessions`` with a language model and return the attempt history.

    Each plan is revised up to ten times, until no rows are rejected. If ``model`` is omitted, each migration's
    recorded responses are replayed.
    """
    workspace = Workspace.create(spark, "refinement")

    def refine_plan(plan_session: Row) -> DataFrame:
        source = database(spark, data_dir, *plan_session.source_tables)
        target_and_work_dir = (
            workspace.target(f"target-{plan_session.migration_id}"),
            workspace.path(),
        )
        advisor = OutlineAdvisor(model or make_replay_model(plan_session.replies or []))
        try:
            result = refine_migration(
                "sqlite_to_pg",
                source,
                *target_and_work_dir,
                advisor=advisor,
                snapshot_format="parquet",
            )
            history_df = result.history()
        except PlanAttemptsExhausted as exc:
            history_df = exc.history
        return history_df.select(
            F.lit(plan_session.migration_id).cast("bigint").alias("migration_id"), "*"
        )

    for batch in batched(
        read_table(spark, data_dir, "plan_sessions").toLocalIterator(), DEFAULT_WORKERS
    ):
        union_all(parallel_map(spark, refine_plan, batch)).coalesce(1).write.mode(
            "append"
        ).parquet(workspace.path("history"))
    if not workspace.folder.exists():
        return create_local_df(spark, [], f"migration_id bigint, {HISTORY_COLUMNS}")
    return spark.read.parquet(workspace.path("history"))


def migrate_linked_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the staff and teams tables, which have circular foreign keys, and report each row's outcome."""
    migration = _migrate_staff(spark, data_dir)

    def get_table_outcomes(table: str) -> DataFrame:
        return prepend_literal_columns(
            get_row_outcomes(migration, table).selectExpr(
                *_STAFF_KEYS[table], "outcome"
            ),
            table_name=table,
        )

    return union_all(parallel_map(spark, get_table_outcomes, _STAFF_KEYS))


def trace_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the staff and teams tables and trace each rejected row to its root cause, a missing parent row."""
    causes = root_causes.trace_rejections(_migrate_staff(spark, data_dir))
    return union_all(
        prepend_literal_columns(
            causes.rows(table).selectExpr(*key_exprs, f"{root_causes.ROOT_CAUSE}.*"),
            table_name=table,
        )
        for table, key_exprs in _STAFF_KEYS.items()
    )


def _migrate_staff(spark: SparkSession, data_dir: str) -> Migration:
    workspace = Workspace.create(spark, "migration")
    source = Database(read_tables(spark, data_dir, *STAFF_SPECS), STAFF_SPECS)
    return migrate_linked(source, workspace.target(), workspace.path())


def _read_roster_database(
    spark: SparkSession, data_dir: str, *typed: str, primary_key: tuple[str, ...] = ()
) -> Database:
    """Read the roster export into a ``Database``, marking only the ``typed`` columns for parsing."""
    spec = replace(
        TABLE_SPECS["roster_export"],
        primary_key=primary_key,
        kinds={name: _ROSTER_KINDS[name] for name in typed},
    )
    return Database(
        read_tables(spark, data_dir, "roster_export"), {"roster_export": spec}
    )


def _build_lenient_roster_plan(roster_df: DataFrame) -> MigrationPlan:
    """Build a plan that renames one column and parses three, nulling malformed values instead of rejecting rows."""
    string_columns = columns_of_type(roster_df, StringType)
    renames = {"pupil_name": "full_name"}
    parsers = {"days_present": "integer", "score": "number", "enrolled_on": "date"}
    column_plans = tuple(
        ColumnPlan(
            name,
            renames.get(name, name),
            ("null_empty",) if name in string_columns else (),
            parsers.get(name),
            lenient=True,
        )
        for name in roster_df.columns
    )
    return MigrationPlan(
        POSTGRESQL.name, (TablePlan("roster_export", "roster_export", column_plans),)
    )
