"""Jobs that ingest files, load target tables and repair incomplete or out-of-sync loads."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.engines import MYSQL, SPANNER
from tableferry.functions.nulls import null_empty
from tableferry.functions.parsing import parse_date, parse_integer, parse_number
from tableferry.jobs.estate import (
    CLAIM_VALUE_COLUMNS,
    INSPECTION_COLUMNS,
    INSPECTIONS,
    SCHOOL_TABLES,
    TABLE_SPECS,
    Workspace,
    database,
    read_delivered_files,
)
from tableferry.migration import quarantine, repair
from tableferry.migration.loading import Loader, build_load_report
from tableferry.migration.runner import Converter
from tableferry.model import Database, TableDefinition
from tableferry.operators.cleaning import normalize_nulls, null_special_floats
from tableferry.operators.constraints import REASONS, flag_duplicates, with_reasons
from tableferry.operators.ordering import with_position
from tableferry.plans.plan import MigrationPlan
from tableferry.sinks.connector import ConnectorTarget
from tableferry.sinks.folder import FolderTarget
from tableferry.sinks.jdbc import JdbcTarget
from tableferry.sinks.sqlite import SqliteFileTarget
from tableferry.snapshots import csv_files
from tableferry.sources import deliveries as delivered
from tableferry.sources.connector import Connector
from tableferry.sources.jdbc import embedded_database
from tableferry.sources.tables import read_table, read_tables

_CLAIMS_TABLE = "claims"
_CONSTRAINED_CLAIMS_DDL = f"""
CREATE TABLE {_CLAIMS_TABLE} (
  claim_id BIGINT,
  cds_code TEXT,
  meals INTEGER CHECK (meals <= 2000),
  signature BLOB CHECK (length(signature) <= 255),
  note TEXT CHECK (length(CAST(note AS BLOB)) <= 65535)
)"""


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all inspection records as strings from each folder's raw file, falling back to its cleaned file."""
    files_df = delivered.select_table_files(
        read_table(spark, data_dir, "inbox_files"), "inspections"
    )
    records_df = delivered.parse_csv_records(files_df, INSPECTION_COLUMNS)
    return records_df.select("folder", "record_no", "file_name", *INSPECTION_COLUMNS)


def fit_row_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad or truncate each inspection record to the number of columns in its file's header."""
    return delivered.normalize_row_width(
        read_delivered_files(spark, data_dir, "inspections.csv")
    )


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the roster, including its edge-case strings, to CSV and return the rows read back."""
    roster_df = read_table(spark, data_dir, "roster_export")
    path = Workspace.create(spark, "csv").path("roster_export")
    csv_files.write_csv(roster_df, path)
    round_trip_df = csv_files.read_csv(spark, path, roster_df.schema)
    return round_trip_df.select(
        "row_no",
        "enrol_id",
        "pupil_name",
        "score",
        "extras",
        "home_area",
        "badge",
        "remarks",
    )


def load_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all inspection records into one typed table, quarantining malformed records."""
    records_df = delivered.parse_csv_records(
        read_delivered_files(spark, data_dir, "inspections.csv"), INSPECTION_COLUMNS
    )
    workspace = Workspace.create(spark, "load")
    plan = MigrationPlan(MYSQL.name, (INSPECTIONS,))
    Converter(Database({INSPECTIONS.source: records_df})).convert(
        plan, workspace.folder
    ).load(workspace.target())
    return workspace.target().read(INSPECTIONS.name).drop("file_name")


def load_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load ``satscores`` and ``frpm`` into an embedded database and return the loaded ``frpm`` rows."""
    tables = read_tables(spark, data_dir, "satscores", "frpm")
    target = JdbcTarget(embedded_database(Workspace.create(spark, "database").folder))
    Loader(target).load_database(
        Database(
            {name: null_special_floats(df) for name, df in tables.items()}, TABLE_SPECS
        )
    )
    school_columns = [
        "cds_code",
        "academic_year",
        "district_code",
        "school_name",
        "charter_yn",
        "low_grade",
    ]
    return target.read("frpm").select(*school_columns, "enrollment_k12", "frpm_k12")


def load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``satscores`` in batches of 500 rows, committing each batch once, and return the loaded rows."""
    target = Workspace.create(spark, "batches").batch_target()
    Loader(target, batch_size=SPANNER.batch_size).load_database(
        database(spark, data_dir, "satscores")
    )
    return target.read("satscores")


def load_with_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the claims into a table with CHECK constraints and report each claim as loaded or rejected."""
    workspace = Workspace.create(spark, "refusals")
    target = SqliteFileTarget(spark, workspace.path("claims.sqlite"))
    target.execute(_CONSTRAINED_CLAIMS_DDL)
    value_columns = ["cds_code", "meals", "signature", "note"]
    claims_df = read_table(spark, data_dir, "meal_claims").select(
        "claim_id", *value_columns
    )
    claims_df = with_position(claims_df, ["claim_id"], "row_no")
    rejected_df = target.append_or_refuse(
        _CLAIMS_TABLE,
        claims_df,
        "row_no",
        workspace.folder / "quarantine",
        batch_size=1000,
    )
    loaded_df = target.read(_CLAIMS_TABLE).withColumn(
        "meals", F.col("meals").cast("int")
    )
    combined_df = loaded_df.join(
        claims_df.select("claim_id", "row_no"), "claim_id"
    ).unionByName(rejected_df, allowMissingColumns=True)
    return combined_df.select(
        "claim_id",
        "row_no",
        F.isnull("error_text").alias("loaded"),
        *value_columns,
        "error_text",
    )


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append ``frpm`` through a connector using the table's own schema, and return the target table."""
    target = ConnectorTarget(
        Connector(spark, "orc", Workspace.create(spark, "warehouse").path(""))
    )
    Loader(target, mode="append").load_database(database(spark, data_dir, "frpm"))
    return target.read("frpm")


def load_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load four tables unchanged in dependency order, and report each table's load order and verified row count."""
    source = database(spark, data_dir, *SCHOOL_TABLES, "meal_claims")
    load_results = Loader(Workspace.create(spark, "load").target()).load_database(
        source
    )
    return build_load_report(spark, load_results).selectExpr(
        "table_name", "load_order", "rows_after AS row_count"
    )


def isolate_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the roster rows that pass validation and return the quarantined rows with all their rejection reasons."""
    roster_df = read_table(spark, data_dir, "roster_export")
    flagged_df = flag_duplicates(
        roster_df.withColumn("key", parse_integer(F.col("enrol_id"))),
        ["key"],
        "row_no",
        "repeated",
    )

    def is_malformed(name: str, parsed: Column) -> Column:
        return (F.col(name) != "") & parsed.isNull()

    rules = {
        "null_id": null_empty(F.col("enrol_id")).isNull(),
        "bad_id": is_malformed("enrol_id", F.col("key")),
        "duplicate_id": F.col("repeated"),
        "long_name": F.length("pupil_name") > 40,
        "bad_score": is_malformed("score", parse_number(F.col("score"))),
        "bad_date": is_malformed("enrolled_on", parse_date(F.col("enrolled_on"))),
    }
    workspace = Workspace.create(spark, "load")
    checked_df = with_reasons(flagged_df, rules).drop("key", "repeated")
    rejected_df = quarantine.load_with_quarantine(
        checked_df,
        workspace.target(),
        "roster_export",
        workspace.folder,
        prepare=lambda df: normalize_nulls(df, "empty"),
    )
    is_first = F.col("row_no") == rejected_df.select(F.min("row_no")).scalar()
    return rejected_df.select(
        "row_no",
        "enrol_id",
        F.col(REASONS).alias("reasons"),
        is_first.alias("is_first"),
    )


def resume_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the interrupted claims load and return the appended rows as read back from the target."""
    claims_df, existing_df = read_tables(
        spark, data_dir, "meal_claims", "claims_target"
    ).values()
    target = _create_working_copy(existing_df)
    now = F.lit(datetime.now(UTC))
    repair.resume_rows(
        claims_df.select("claim_id", *CLAIM_VALUE_COLUMNS, now.alias("loaded_at")),
        target,
        _CLAIMS_TABLE,
        ["claim_id"],
    )
    return (
        target.read(_CLAIMS_TABLE).filter(F.col("loaded_at") == now).drop("loaded_at")
    )


def resume_rows_keyless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the load of a (school, date, meal type) table that has duplicate rows and no primary key."""
    columns = ["cds_code", "served_on", "meal_type"]
    claims_df, existing_df = (
        df.select(columns)
        for df in read_tables(spark, data_dir, "meal_claims", "claims_target").values()
    )
    target = _create_working_copy(existing_df)
    appended_df = repair.resume_rows_keyless(claims_df, target, _CLAIMS_TABLE)
    final_counts_df = (
        target.read(_CLAIMS_TABLE)
        .groupBy(F.struct(*columns).alias("row"))
        .agg(F.count("*").alias("copies_after"))
    )
    return appended_df.join(
        final_counts_df, F.struct(*columns) == F.col("row"), "left"
    ).drop("row")


def sync_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the claims into an out-of-sync target and report the merge action for each claim ID."""
    claims_df, existing_df = read_tables(
        spark, data_dir, "meal_claims", "claims_target"
    ).values()
    target = _create_working_copy(existing_df)
    source_df = claims_df.select(
        "claim_id", *CLAIM_VALUE_COLUMNS, F.lit(datetime.now(UTC)).alias("loaded_at")
    )
    actions_df = repair.sync_target(
        source_df, target, _CLAIMS_TABLE, ["claim_id"], CLAIM_VALUE_COLUMNS
    )
    # The merge has already verified that claim_id is unique in the target.
    merged_df = target.read(_CLAIMS_TABLE).selectExpr(
        "claim_id", "1L AS rows_after", "meal_type", "meals", "amount"
    )
    return actions_df.join(merged_df, "claim_id", "left").fillna(0, ["rows_after"])


def _create_working_copy(existing_df: DataFrame) -> FolderTarget:
    """Copy the existing rows to a scratch target so that repairs never write to the data directory."""
    target = Workspace.create(existing_df.sparkSession, "repair").target()
    target.replace(TableDefinition(_CLAIMS_TABLE, existing_df.schema), existing_df)
    return target
