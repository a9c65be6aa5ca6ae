"""Jobs that collect and run query workloads and evaluate externally recorded runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.execution import checkpoint, parallel_map
from tableferry.functions.parsing import parse_integer
from tableferry.functions.tolerance import (
    ABS_1E6,
    ABS_1E9,
    ABS_1E9_BOOL,
    REL_1E4,
    TYPED_1E6,
)
from tableferry.jobs.estate import (
    SCHOOL_TABLES,
    TABLE_SPECS,
    Workspace,
    database,
    read_delivered_files,
)
from tableferry.language_model import LanguageModel
from tableferry.model import Database, TableSpec
from tableferry.operators.cleaning import convert_columns
from tableferry.operators.reconcile import require_same_rows
from tableferry.plans.routes import ROUTES
from tableferry.snapshots.csv_files import read_csv, write_csv
from tableferry.sources.sqlite_dialect import SqliteOnSpark
from tableferry.sources.statements import SparkDatabase
from tableferry.sources.tables import read_table, read_tables
from tableferry.workload import files, reports, validation
from tableferry.workload.recorded import RunLog
from tableferry.workload.translation import ModelTranslator, RecordedTranslator


def read_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all queries from the delivered CSV and plain-text workload files."""
    return files.read_workloads(
        read_delivered_files(spark, data_dir, "queries.csv", "queries.sql")
    )


def extract_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the school meals questions from all question sets as one workload, and report unreadable files."""
    question_files_df = read_delivered_files(spark, data_dir, "questions.json")
    workspace = Workspace.create(spark, "workload")
    write_csv(
        files.find_unreadable_question_files(question_files_df),
        workspace.path("unreadable_files"),
    )
    return _round_trip_csv(
        files.extract_workload(files.read_questions(question_files_df), "school_meals"),
        workspace.path("workload"),
    )


def workload_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count questions by database and difficulty."""
    return files.compute_workload_stats(
        files.read_questions(read_delivered_files(spark, data_dir, "questions.json"))
    )


def chain_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the matched queries from the delivered reports as the workload for the next migration step."""
    workload_df = reports.build_next_workload(
        reports.parse_delivered_reports(
            read_delivered_files(spark, data_dir, "report.csv")
        ),
        ["folder"],
    )
    return _round_trip_csv(
        workload_df, Workspace.create(spark, "workload").path("next_hop")
    )


def summarize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of each status per delivered report."""
    records_df = reports.parse_delivered_reports(
        read_delivered_files(spark, data_dir, "report.csv")
    )
    return reports.summarize_status(records_df, ["folder"], counted="record_no")


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all delivered reports into one typed JSON report, write it and read it back."""
    records_df = reports.parse_delivered_reports(
        read_delivered_files(spark, data_dir, "report.csv")
    ).filter("record_no IS NOT NULL")
    report_df = convert_columns(
        records_df.drop("file_name"),
        ["attempts", "source_rows", "dest_rows"],
        parse_integer,
    )
    path = Workspace.create(spark, "verdicts").path("report.json")
    reports.write_report(report_df, path)
    return reports.read_report(spark, path, report_df.schema)


def scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every source and candidate query against the school tables and return the outcomes as rows."""
    statements_df = read_table(spark, data_dir, "query_pairs").selectExpr(
        "pair_id",
        "posexplode(concat(array(source_query), coalesce(candidates, array()))) AS (attempt, statement)",
    )
    return validation.run_statements(
        statements_df, SparkDatabase(database(spark, data_dir, *SCHOOL_TABLES))
    )


def validate_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each query's candidate translations against the school tables and write the report."""
    schools_db = SparkDatabase(database(spark, data_dir, *SCHOOL_TABLES))
    path = Workspace.create(spark, "validation").path(validation.REPORT_NAME)
    result = validation.validate_workload(
        _read_query_pairs(spark, data_dir),
        schools_db,
        schools_db,
        "sqlite_to_pg",
        report_path=path,
    )
    return result.report.withColumnRenamed("question_id", "pair_id")


def migrate_with_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the school tables with keys and types unchanged, then check which query results still match."""
    key_specs = {
        name: TableSpec(spec.primary_key, spec.foreign_keys)
        for name, spec in TABLE_SPECS.items()
    }
    source_db = Database(read_tables(spark, data_dir, *SCHOOL_TABLES), key_specs)
    workspace = Workspace.create(spark, "migration")
    _, result = validation.migrate_with_queries(
        "sqlite_to_pg",
        source_db,
        workspace.target(),
        _read_query_pairs(spark, data_dir),
        workspace.path(),
    )
    return result.report.selectExpr(
        "question_id AS pair_id", "status", "attempts", "source_rows", "dest_rows"
    )


def translate_workload(
    spark: SparkSession, data_dir: str, model: LanguageModel | None = None
) -> DataFrame:
    """Translate each SQLite query to standard SQL with a model, in up to five attempts with mismatch feedback.

    If ``model`` is omitted, each query's recorded responses are replayed. A match that is claimed but not confirmed
    is reported as not ``verified``.
    """
    schools_db = database(spark, data_dir, *SCHOOL_TABLES)
    route = ROUTES["sqlite_to_pg"]
    translator_args = schools_db, schools_db, route.source_dialect, "standard SQL"
    result = validation.validate_workload(
        read_table(spark, data_dir, "dialect_queries").withColumnRenamed(
            "query_id", "question_id"
        ),
        SqliteOnSpark(schools_db),
        SparkDatabase(schools_db),
        route,
        translator=(
            ModelTranslator(model, *translator_args)
            if model
            else RecordedTranslator(*translator_args)
        ),
        accept_claims=True,
        exact_digits=False,
        report_path=Workspace.create(spark, "translation").path(validation.REPORT_NAME),
    )
    return result.report.withColumnRenamed("question_id", "query_id")


def compare_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row and column counts of each recorded candidate result with its source result."""
    return _read_run_log(spark, data_dir).compare_shapes()


def compare_results_abs_1e9(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recorded results with an absolute tolerance of 1e-9, ignoring case."""
    return _read_run_log(spark, data_dir).compare(ABS_1E9)


def compare_results_abs_1e9_bool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recorded results with an absolute tolerance of 1e-9, ignoring case and matching booleans to 0/1."""
    return _read_run_log(spark, data_dir).compare(ABS_1E9_BOOL)


def compare_results_abs_1e6(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recorded results case-sensitively with an absolute tolerance of 1e-6."""
    return _read_run_log(spark, data_dir).compare(ABS_1E6)


def compare_results_rel_1e4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recorded results with a relative tolerance of 0.01%, ignoring case."""
    return _read_run_log(spark, data_dir).compare(REL_1E4)


def compare_results_typed_1e6(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recorded results, applying a tolerance only to columns that are numeric in both engines."""
    return _read_run_log(spark, data_dir).compare(TYPED_1E6)


def diff_cells_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell that differs between a recorded candidate result and its source result."""
    return _read_run_log(spark, data_dir).diff_cells(ABS_1E9)


def compare_unordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recorded results as multisets of rows to distinguish ordering differences from data differences."""
    return _read_run_log(spark, data_dir).compare_unordered()


def judge_recorded_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one verdict per logged question to CSV and JSON, and verify that both files read back the same rows."""
    report_df = checkpoint(_read_run_log(spark, data_dir).judge())
    workspace = Workspace.create(spark, "verdicts")
    paths = [workspace.path("report.csv"), workspace.path("report.json")]
    parallel_map(spark, lambda path: reports.write_report(report_df, path), paths)
    csv_df, json_df = (
        reports.read_report(spark, path, report_df.schema) for path in paths
    )
    require_same_rows(csv_df, json_df, "the two report files")
    return csv_df


def _read_query_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_pairs").withColumnRenamed(
        "pair_id", "question_id"
    )


def _read_run_log(spark: SparkSession, data_dir: str) -> RunLog:
    return RunLog(*read_tables(spark, data_dir, "query_runs", "result_rows").values())


def _round_trip_csv(rows: DataFrame, path: str) -> DataFrame:
    write_csv(rows, path)
    return read_csv(rows.sparkSession, path, rows.schema)
