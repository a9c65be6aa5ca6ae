"""Test the two LLM-assisted jobs against reference implementations that replay the same recorded responses."""

from __future__ import annotations

import json
import sqlite3
from collections import Counter
from contextlib import closing, suppress
from datetime import date

from tableferry.jobs import forms_sql, migrations, workloads
from tableferry.jobs.estate import SCHOOL_TABLES
from tableferry.workload.reports import STATUSES
from tests.helpers import assert_rows_equal, connect_duckdb
from tests.jobs.test_against_brute_force import try_query, same_cell

NULL_POLICIES = {
    "empty": "nullif({}, '')".format,
    "empty_or_word": "nullif(nullif({}, ''), 'NULL')".format,
    "marker": lambda expr: forms_sql.null_if_marker(forms_sql.strip(expr)),
    "broad": forms_sql.unless_broad_marker,
}
SQL_CONVERTERS = {
    "integer": forms_sql.integer,
    "number": forms_sql.number,
    "date": forms_sql.date,
    "timestamp": forms_sql.utc_clock,
    "JSON": lambda expr: f"CASE WHEN {forms_sql.is_json(expr)} THEN {expr} END",
}


def parse_attempts(responses, max_attempts):
    """Yield each attempt number with its parsed response, or an empty dict if it is not a JSON object."""
    for attempt, response in enumerate(
        [*(responses or []), *[None] * max_attempts][:max_attempts], 1
    ):
        parsed = None
        with suppress(TypeError, ValueError):
            parsed = json.loads(response)
        yield attempt, parsed if isinstance(parsed, dict) else {}


def reference_translation(source, target, query, responses):
    """Return the last query tried, status, verified flag, attempt count, and source and target row counts."""
    if (expected := try_query(source, query)) is None:
        return "", "unable_to_match", False, 0, 0, 0
    last_query, n_rows = None, 0
    for attempt, response in parse_attempts(responses, 5):
        if (status := response.get("conversion_finished")) in STATUSES:
            return last_query or query, status, False, attempt, len(expected[1]), n_rows
        if not status and (candidate := response.get("converted_query")):
            n_cols, actual_rows = try_query(target, candidate) or (0, [])
            last_query, n_rows = candidate, len(actual_rows)
            cells = [
                pair
                for row_pair in zip(expected[1], actual_rows)
                for pair in zip(*row_pair)
            ]
            if (n_cols, n_rows) == (expected[0], len(expected[1])) and all(
                same_cell(*pair, float) for pair in cells
            ):
                return last_query, "result_matched", True, attempt, n_rows, n_rows
    return last_query or "", "exhausted_retry", False, 5, len(expected[1]), n_rows


def test_translation_statuses_match_sqlite_duckdb_comparison(spark, data_root):
    target = connect_duckdb(data_root / "sf0.01")
    with closing(sqlite3.connect(":memory:")) as source:
        for name in SCHOOL_TABLES:
            schema, rows = (
                try_query(target, f"{keyword} {name}")[1]
                for keyword in ("DESCRIBE", "FROM")
            )
            columns = [
                f"{column} {dtype.replace('DATE', 'TEXT')}"
                for column, dtype, *_ in schema
            ]
            source.execute(f"CREATE TABLE {name} ({', '.join(columns)})")
            source.executemany(
                f"INSERT INTO {name} VALUES ({', '.join('?' * len(columns))})",
                [
                    [str(cell) if isinstance(cell, date) else cell for cell in row]
                    for row in rows
                ],
            )
        queries = try_query(target, "FROM dialect_queries")[1]
        expected = [
            (query_id, query, *reference_translation(source, target, query, responses))
            for query_id, query, responses in queries
        ]
    assert {row[3:5] for row in expected} == {
        (status, False) for status in STATUSES
    } | {("result_matched", True)}
    assert_rows_equal(
        workloads.translate_workload(spark, str(data_root / "sf0.01")).drop("reason"),
        expected,
    )


def apply_plan(conn, table_name, plan):
    """Return each converted row as a dict, paired with whether it violates a column-level constraint."""
    exprs, violations = {}, ["false"]
    for column, dtype, *_ in try_query(conn, f"DESCRIBE {table_name}")[1]:
        rule = plan.get("columns", {}).get(column, {})
        exprs[column] = cleaned = (
            NULL_POLICIES[plan["nulls"]](column) if dtype == "VARCHAR" else column
        )
        if target_type := rule.get("form"):
            exprs[column] = SQL_CONVERTERS[target_type](f"({cleaned})")
            violations += (
                []
                if rule.get("lenient")
                else [f"({cleaned}) IS NOT NULL AND ({exprs[column]}) IS NULL"]
            )
        violations += (
            [f"({exprs[column]}) IS NULL"]
            if rule.get("required") or column in plan["primary_key"]
            else []
        )
        violations += (
            [f"length({cleaned}) > {rule['max_length']}"]
            if "max_length" in rule
            else []
        )
    select_clause = f"SELECT {' OR '.join(violations)}, {', '.join(f'({expr})::VARCHAR' for expr in exprs.values())}"
    return [
        (dict(zip(exprs, row)), is_invalid)
        for is_invalid, *row in conn.execute(
            f"{select_clause} FROM {table_name}"
        ).fetchall()
    ]


def evaluate_plans(conn, plans):
    """Yield each table's name, invalid row count, total row count and null value count."""
    tables = {name: apply_plan(conn, name, plan) for name, plan in plans.items()}
    pk_counts = {
        name: Counter(
            tuple(map(row.get, plans[name]["primary_key"])) for row, _ in tables[name]
        )
        for name in plans
    }
    for name, plan in plans.items():
        n_invalid = 0
        for row, is_invalid in tables[name]:
            is_invalid = is_invalid or (
                plan["primary_key"]
                and pk_counts[name][tuple(map(row.get, plan["primary_key"]))] > 1
            )
            for fk in plan["foreign_keys"]:
                if (
                    None not in (values := tuple(map(row.get, fk["columns"])))
                    and values not in pk_counts[fk["parent"]]
                ):
                    is_invalid = is_invalid or not fk.get("lenient")
                    row |= dict.fromkeys(fk["columns"] if fk.get("lenient") else ())
            n_invalid += bool(is_invalid)
        yield name, n_invalid, len(tables[name]), sum(
            cell is None for row, _ in tables[name] for cell in row.values()
        )


def are_valid_plans(conn, plans, table_names):
    def get_plan_columns(plan):
        return {*plan.get("columns", ()), *plan["primary_key"]}.union(
            *(fk["columns"] for fk in plan["foreign_keys"])
        )

    if not isinstance(plans, dict) or set(plans) != set(table_names):
        return False
    return all(
        get_plan_columns(plans[name])
        <= {row[0] for row in try_query(conn, f"DESCRIBE {name}")[1]}
        for name in table_names
    )


def test_migration_plan_violations_match_reference(spark, data_root):
    conn, expected = connect_duckdb(data_root / "sf0.01"), []
    for session, table_names, responses in try_query(conn, "FROM plan_sessions")[1]:
        for attempt, response in parse_attempts(responses, 10):
            if not are_valid_plans(conn, response.get("tables"), table_names):
                expected += [
                    (session, attempt, name, "no_plan", None, None, None, True)
                    for name in table_names
                ]
                continue
            stats = list(evaluate_plans(conn, response["tables"]))
            if any(n_invalid for _, n_invalid, *_ in stats):
                expected += [
                    (session, attempt, name, "failed", n_invalid, None, None, True)
                    for name, n_invalid, *_ in stats
                ]
            else:
                expected += [
                    (session, attempt, name, "loaded", *counts, False)
                    for name, *counts in stats
                ]
                break
    assert {row[3] for row in expected} == {"no_plan", "failed", "loaded"}
    history = migrations.refine_migration_plan(spark, str(data_root / "sf0.01"))
    assert_rows_equal(
        history.withColumn("error_text", history.error_text.isNotNull()), expected
    )
