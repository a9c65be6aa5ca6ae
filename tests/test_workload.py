"""Tests for query execution, result comparison and SQL translation."""

from __future__ import annotations

import json
import sqlite3
from datetime import date

import pytest

from tableferry.errors import STATEMENT_ERRORS, MigrationError
from tableferry.functions.tolerance import ABS_1E9, TYPED_1E6
from tableferry.model import Database
from tableferry.session import session_settings
from tableferry.sources.sqlite import scan_sqlite
from tableferry.sources.sqlite_dialect import SqliteOnSpark
from tableferry.sources.sqlite_queries import SqliteEngine
from tableferry.sources.statements import SparkDatabase
from tableferry.workload import files, reports
from tableferry.workload.comparison import QueryResult, compare_results, diff_cells
from tableferry.workload.translation import ModelTranslator, RemedyTranslator
from tableferry.workload.validation import (
    migrate_with_queries,
    run_statements,
    validate_workload,
)
from tests.helpers import assert_rows_equal, create_sqlite_file, table


def create_workload_df(spark, *queries):
    return table(spark, "question_id int, source_query string", *enumerate(queries))


@pytest.fixture
def numbers(spark):
    return Database({"my numbers": spark.range(10)})


def test_run_statements_rejects_non_queries_and_reports_errors_in_any_column(
    spark, numbers, tmp_path
):
    invalid_statements = [
        "DROP VIEW `my numbers`",
        "SET spark.sql.ansi.enabled = false",
        f"WITH n AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{tmp_path}/stolen' USING csv SELECT * FROM n",
        "SELECT 1; DROP VIEW `my numbers`",
        "SELECT 1 / (id - 9) FROM `my numbers`",
        "",
        None,
    ]
    valid_sql = (
        "-- twice\nWITH n AS (SELECT id FROM `my numbers`) SELECT id, id FROM n;"
    )
    statements_df = table(
        spark,
        "place int, statement string",
        *enumerate([*invalid_statements, valid_sql, valid_sql]),
    )
    results_df = run_statements(statements_df, SparkDatabase(numbers), workers=1).drop(
        "place", "error_text"
    )
    assert_rows_equal(
        results_df, [(True, 0, 0)] * len(invalid_statements) + [(False, 10, 2)] * 2
    )
    assert list(tmp_path.iterdir()) == []


def test_spark_database_isolates_views_and_inherits_session_settings(spark, numbers):
    spark.range(1).createOrReplaceTempView("private_view")
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        engine = SparkDatabase(numbers)
    assert_rows_equal(engine.query("SELECT current_timezone()"), [("Asia/Tokyo",)])
    assert not spark.catalog.tableExists("`my numbers`")
    with pytest.raises(STATEMENT_ERRORS):
        engine.query("SELECT * FROM private_view")


def test_compares_results_by_position_regardless_of_partitioning(spark):
    source = QueryResult.of(
        spark.range(5000, numPartitions=3).selectExpr("id", "id / 7 AS rate")
    )
    target_df = spark.range(5000, numPartitions=7)
    assert compare_results(
        source,
        QueryResult.of(target_df.selectExpr("id", "id / 7 + 1e-12 AS r")),
        ABS_1E9,
    ).matched
    comparison = compare_results(
        source,
        QueryResult.of(target_df.selectExpr("id", "if(id < 4900, id / 7, NULL) AS r")),
        ABS_1E9,
    )
    assert comparison == (
        False,
        "row 4901, column 2 is '700.0' in the source and None in the target",
    )


@pytest.mark.parametrize(
    ("source", "target", "matched"),
    [
        ("9007199254740993", "9007199254740992", False),
        ("'9007199254740993'", "'9007199254740992'", False),
        ("12345678901234567.0001", "12345678901234567.9999", False),
        ("12345678901234567.0000", "12345678901234567", True),
        ("-0.99999999999", "-1", True),
        ("-0.5", "0.5", False),
        ("0.1 + 0.2", "0.1D + 0.2D", True),
        ('max("id")', "max(id)", True),
        ('max("id")', "max('id')", False),
    ],
)
def test_preserves_numeric_precision_and_supports_double_quoted_identifiers(
    numbers, source, target, matched
):
    engine = SparkDatabase(numbers)
    results = [
        QueryResult.of(engine.query(f'SELECT {expr} AS cell FROM "my numbers"'))
        for expr in (source, target)
    ]
    assert compare_results(*results, ABS_1E9).matched == matched


def test_validates_workload_in_chunks(spark, numbers):
    engine = SparkDatabase(numbers)
    queries_df = create_workload_df(spark, "SELECT 1", "SELECT 2", "SELEC 3")
    options = {"translator": lambda *_: "SELECT 2", "max_attempts": 1, "chunk_size": 2}
    validation = validate_workload(
        queries_df, engine, engine, "sqlite_to_pg", **options
    )
    expected = [(0, "exhausted_retry"), (1, "result_matched"), (2, "unable_to_match")]
    assert_rows_equal(validation.report.select("question_id", "status"), expected)
    assert len(validation.report.inputFiles()) == 2
    assert (
        validate_workload(
            create_workload_df(spark), engine, engine, "sqlite_to_pg"
        ).report.count()
        == 0
    )


def test_diff_cells_returns_all_mismatches(spark):
    source = QueryResult.of(
        table(spark, "a string, b int", ("X", 1), ("y", 2), ("z", None))
    )
    target = QueryResult.of(table(spark, "c string, d double", ("x ", 1.0), ("y", 2.5)))
    assert_rows_equal(
        diff_cells(source, target, ABS_1E9), [(2, 2, "2", "2.5"), (3, 1, "z", None)]
    )


def test_only_warehouse_profile_ignores_column_count_for_empty_results(spark):
    narrow = QueryResult.of(table(spark, "a int"))
    wide = QueryResult.of(table(spark, "a int, b int"))
    assert [
        compare_results(narrow, wide, profile).matched
        for profile in (TYPED_1E6, ABS_1E9)
    ] == [True, False]


@pytest.mark.parametrize(
    ("name", "status_column"),
    [("report.csv", "conversion_result"), ("report.json", '"status"')],
)
def test_infers_report_format_from_file_extension(
    spark, numbers, tmp_path, name, status_column
):
    queries_df = table(
        spark,
        "question_id string, source_query string, candidates array<string>",
        ("a", "SELECT 'x,\n\"y\"'", ["SELECT 2", "SELECT 'X,\n\"Y\" '"]),
        ("b", "SELECT 1", ["SELECT 2", "SELECT 3", "SELECT 1"]),
    )
    engine = SparkDatabase(numbers)
    path = tmp_path / name
    validation = validate_workload(
        queries_df,
        engine,
        engine,
        "sqlite_to_pg",
        max_attempts=2,
        report_path=str(path),
    )
    assert validation.totals == {
        "result_matched": 1,
        "unable_to_match": 0,
        "exhausted_retry": 1,
    }
    assert not validation.succeeded
    assert any(
        status_column in part_file.read_text() for part_file in path.glob("part-*")
    )
    assert_rows_equal(
        reports.read_report(spark, str(path), validation.report.schema),
        validation.report,
    )


def test_translates_sqlite_queries_to_spark_sql(spark, tmp_path):
    script = """
        CREATE TABLE shops (name TEXT, `open (y/n)` INT, since DATE, staff INT);
        INSERT INTO shops
        VALUES ('LIMIT 1, 2', 1, '1999-12-31', 16777217), ('b', 0, '2001-01-01', 3), ('c', 1, NULL, 5);"""
    source = SqliteEngine(spark, create_sqlite_file(tmp_path / "shops.db", script))
    rows = [
        ("LIMIT 1, 2", True, date(1999, 12, 31), 16777217),
        ("b", False, date(2001, 1, 1), 3),
        ("c", True, None, 5),
    ]
    target = Database(
        {
            "shops": table(
                spark, "name string, `open (y/n)` boolean, since date, staff int", *rows
            )
        }
    )
    queries_df = create_workload_df(
        spark,
        "SELECT name FROM shops WHERE name <> 'LIMIT 1, 2' ORDER BY name LIMIT 1, 1",
        "SELECT strftime('%Y', since), CAST(staff AS REAL) / 2 FROM shops WHERE `open (y/n)` = 1 ORDER BY name",
        "SELECT staff / 2 FROM shops ORDER BY name",
        "DELETE FROM shops",
    )
    translator = RemedyTranslator.from_sqlite(target)
    report = validate_workload(
        queries_df, source, SparkDatabase(target), "sqlite_to_pg", translator=translator
    ).report
    expected = [
        (0, "result_matched", 2),
        (1, "result_matched", 4),
        (2, "exhausted_retry", 1),
        (3, "unable_to_match", 0),
    ]
    assert_rows_equal(report.select("question_id", "status", "attempts"), expected)


def test_translation_preserves_text_affinity_and_case_insensitive_like(spark, tmp_path):
    script = "CREATE TABLE t (`low grade` TEXT); INSERT INTO t VALUES ('9'), ('09'), ('K'), ('12'), ('2022-2023');"
    path = create_sqlite_file(tmp_path / "codes.db", script)
    target = Database({"t": scan_sqlite(spark, [path], "t")})
    predicates = ["= 9", "< 8", "BETWEEN 2022 AND 2023", "LIKE 'k%'"]
    df = create_workload_df(
        spark,
        *[
            f"SELECT * FROM t WHERE t.`low grade` {pred} ORDER BY 1"
            for pred in predicates
        ],
    )
    engines = SqliteEngine(spark, path), SparkDatabase(target)
    validation = validate_workload(
        df, *engines, "sqlite_to_pg", translator=RemedyTranslator.from_sqlite(target)
    )
    assert validation.succeeded
    assert_rows_equal(validation.report.select("attempts"), [(2,)] * len(predicates))


def test_sqlite_on_spark_matches_sqlite_semantics(spark):
    rows = [
        ("Middle", "9", 7, 0.5, date(1999, 12, 31)),
        ("a\\b/c", "09", -7, None, None),
        ("É's", "K", 0, 2.0, None),
    ]
    df = table(
        spark, "name string, `low grade` string, n int, rate double, since date", *rows
    )
    engine = SqliteOnSpark(Database({"t": df}))
    conn = sqlite3.connect(":memory:")
    conn.execute(
        "CREATE TABLE t (name TEXT, `low grade` TEXT, n INT, rate REAL, since TEXT)"
    )
    conn.executemany(
        "INSERT INTO t VALUES (?, ?, ?, ?, ?)",
        [(*row[:4], row[4] and str(row[4])) for row in rows],
    )
    projections = [
        "n / 2, n / 2.0, rate / 2, 7 / n, n * 100 / 3 / rate, CAST(n AS REAL) / 3, n * 2147483647, CAST(rate AS INT)",
        "name LIKE '%MIDD_E', name LIKE 'é''s', name NOT LIKE 'a\\b/%', 'it''s LIMIT 1, 2 / 3.5' || \"name\"",
        "`low grade` = 9, t.\"low grade\" < 8, IIF(n > 0, 'x', IFNULL(since, '?')), strftime('%Y/%m', since)",
    ]
    for statement in [
        *(f"SELECT {exprs} FROM t" for exprs in projections),
        "SELECT n FROM t ORDER BY rate LIMIT 1, 1",
    ]:
        assert_rows_equal(
            engine.query(statement).collect(), conn.execute(statement).fetchall()
        )
    conn.close()


def test_model_receives_mismatch_feedback_and_cannot_bypass_validation(spark, numbers):
    # These model responses are synthetic test data.
    responses = iter(
        [
            '{"conversion_finished": "result_matched"}',
            '{"converted_query": "SELECT 8"}',
            '{"converted_query": "SELECT 9"}',
            '{"conversion_finished": "unable_to_match", "notes": "it is gone"}',
        ]
    )
    prompts = []

    def mock_model(prompt):
        prompts.append(prompt)
        return next(responses)

    engine = SparkDatabase(numbers)
    translator = ModelTranslator(mock_model, numbers, numbers, "sqlite", "Spark SQL")
    queries_df = create_workload_df(
        spark, "SELECT max(id) FROM `my numbers`", "SELECT 1"
    )
    report = validate_workload(
        queries_df, engine, engine, "sqlite_to_pg", translator=translator, workers=1
    ).report
    expected = [
        ("SELECT 9", "result_matched", 3, "all 1 rows match"),
        ("SELECT 1", "unable_to_match", 1, "it is gone"),
    ]
    assert_rows_equal(
        report.select("converted_query", "status", "attempts", "reason"), expected
    )
    assert "row 1, column 1 is '9' in the source and '8' in the target" in prompts[2]


def test_skips_queries_when_migration_fails(spark, numbers, target, tmp_path):
    def raise_migration_error(*args):
        raise MigrationError("the target is full")

    target.replace, translator_calls = raise_migration_error, []
    with pytest.raises(MigrationError, match="full"):
        migrate_with_queries(
            "sqlite_to_pg",
            numbers,
            target,
            create_workload_df(spark, "SELECT 1"),
            str(tmp_path),
            translator=lambda *args: translator_calls.append(args),
        )
    assert translator_calls == []


def test_reports_unreadable_question_files(spark):
    contents = {
        "sound": json.dumps([{"n" * 60_000: "deep", "db_id": "d"}]).replace(
            '"deep"', "[" * 5000 + "]" * 5000
        ),
        "empty": " []",
        "cut": '[{"db_id": "d"}',
        "object": '{"db_id": "d"}',
    }
    files_df = table(
        spark,
        "folder string, file_name string, file_text string",
        *[(k, "q.json", v) for k, v in contents.items()],
    )
    assert_rows_equal(
        files.find_unreadable_question_files(files_df),
        [("cut", "q.json"), ("object", "q.json")],
    )
    assert_rows_equal(
        files.read_questions(files_df), [("sound", None, "d", None, "", None, "")]
    )
