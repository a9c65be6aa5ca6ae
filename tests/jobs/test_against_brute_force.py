"""Test jobs that cannot be expressed in SQL against brute-force reference implementations."""

from __future__ import annotations

import csv
import io
import re
import sqlite3
from collections import defaultdict
from decimal import Decimal
from itertools import count, groupby, islice, product

import duckdb

from tableferry.functions.text import WHITESPACE
from tableferry.jobs import catalogs, checks, loads, profiles, profiles_sql, workloads
from tableferry.jobs.estate import INSPECTION_COLUMNS
from tests.helpers import (
    REFERENCE_COLLATIONS,
    assert_rows_equal,
    connect_duckdb,
    reference_candidate_keys,
    reference_max_matching_size,
)

USER_COLUMNS_SQL = (
    "FROM catalog_columns WHERE table_schema = 'public' AND table_type = 'BASE TABLE'"
)


def test_load_order_matches_depth_first_traversal(spark, data_dir):
    conn = connect_duckdb(data_dir)
    tables = set(
        conn.execute(f"SELECT db_id, table_name {USER_COLUMNS_SQL}").fetchall()
    )
    parents = defaultdict(set)
    foreign_keys = conn.execute(
        "SELECT db_id, table_name, foreign_table_name FROM catalog_fks"
    ).fetchall()
    for db_id, child, parent in foreign_keys:
        parents[db_id, child].add((db_id, parent))
    visited = set()
    counters = defaultdict(lambda: count(1))
    expected = []

    def visit(table):
        if table in tables and table not in visited:
            visited.add(table)
            for parent in sorted(parents[table]):
                visit(parent)
            expected.append((*table, next(counters[table[0]])))

    for table in sorted(tables):
        visit(table)
    assert_rows_equal(catalogs.load_order(spark, str(data_dir)), expected)


def test_sanitize_columns_uses_first_available_name(spark, data_dir):
    query = f"SELECT db_id, table_name, column_name {USER_COLUMNS_SQL} ORDER BY ordinal_position, column_name"
    used_names, expected = set(), []
    for db_id, table, name in connect_duckdb(data_dir).execute(query).fetchall():
        base = re.sub("[^A-Za-z0-9_]", "_", name)
        base = f"col_{base}" if not base or base[0].isdigit() else base
        candidates = (f"{base}_{suffix}" if suffix > 1 else base for suffix in count(1))
        new_name = next(
            candidate
            for candidate in candidates
            if (db_id, table, candidate.lower()) not in used_names
        )
        used_names.add((db_id, table, new_name.lower()))
        expected.append((db_id, table, name, new_name, new_name != name))
    assert_rows_equal(catalogs.sanitize_columns(spark, str(data_dir)), expected)


def test_read_snapshot_matches_csv_module(spark, data_dir):
    csv.field_size_limit(2**31 - 1)
    query = """
        SELECT folder, min(file_name), arg_min(file_text, file_name) FROM inbox_files
        WHERE file_name IN ('inspections.csv', 'inspections_cleaned.csv') GROUP BY folder"""
    expected = []
    for folder, file_name, text in connect_duckdb(data_dir).execute(query).fetchall():
        header, *records = [
            record for record in csv.reader(io.StringIO(text, newline="")) if record
        ] or [[]]
        for row_number, record in enumerate(records, 1):
            fields = dict(zip(header, record))
            expected.append(
                (
                    folder,
                    row_number,
                    file_name,
                    *(fields.get(name) or None for name in INSPECTION_COLUMNS),
                )
            )
    assert_rows_equal(loads.read_snapshot(spark, str(data_dir)), expected)


def test_shortlist_approximates_distinct_counts_and_includes_all_keys(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in connect_duckdb(data_dir)
        .execute(profiles_sql.EXACT_DISTINCT_VALUES)
        .fetchall()
    }
    estimates = profiles.shortlist_keys(spark, str(data_dir)).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for row in estimates:
        total, nulls, distinct = exact[row[:2]]
        assert (row.total_rows, row.null_cells) == (total, nulls)
        assert abs(row.distinct_estimate - distinct) <= max(2, distinct / 10)
        assert row.shortlisted == (
            total > 0 and nulls == 0 and row.distinct_estimate >= 0.9 * total - 2
        )
        assert row.shortlisted or distinct < total


def try_query(conn, statement):
    """Return the statement's column count and rows, or None if it fails."""
    try:
        result = conn.execute(statement or "no statement")
        return len(result.description), result.fetchall()
    except (duckdb.Error, sqlite3.Error):
        return None


def same_cell(source, target, exact=Decimal):
    """Compare two values, parsing numeric strings as type ``exact``, or as float if either value is a float."""
    texts = [str(cell).strip(WHITESPACE) for cell in (source, target)]
    if all(
        re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text) for text in texts
    ):
        numeric_type = float if float in (type(source), type(target)) else exact
        return (
            texts[0] == texts[1]
            or abs(numeric_type(texts[0]) - numeric_type(texts[1])) < 1e-9
        )
    return (source is None) == (target is None) and texts[0].lower() == texts[1].lower()


def reference_outcomes(source, target):
    for pair_id, query, candidates in source.execute("FROM query_pairs").fetchall():
        if (expected := try_query(source, query)) is None:
            yield pair_id, query, "", "unable_to_match", 0, 0, 0
            continue
        status, attempts, candidate, actual = "exhausted_retry", 0, None, None
        for candidate in (candidates or [])[:5]:
            attempts, actual = attempts + 1, try_query(target, candidate)
            same_shape = actual and (actual[0], len(actual[1])) == (
                expected[0],
                len(expected[1]),
            )
            if same_shape and all(
                all(map(same_cell, left, right))
                for left, right in zip(expected[1], actual[1])
            ):
                status = "result_matched"
                break
        yield pair_id, query, candidate or "", status, attempts, len(expected[1]), (
            len(actual[1]) if actual else 0
        )


def test_statement_outcomes_match_duckdb(spark, data_dir):
    conn, expected = connect_duckdb(data_dir), []
    for pair_id, query, candidates in conn.execute("FROM query_pairs").fetchall():
        for attempt, statement in enumerate([query, *(candidates or [])]):
            column_count, rows = try_query(conn, statement) or (0, [])
            expected.append(
                (
                    pair_id,
                    attempt,
                    column_count == 0,
                    len(rows),
                    column_count,
                    column_count == 0,
                )
            )
    outcomes_df = workloads.scan_query(spark, str(data_dir))
    assert_rows_equal(
        outcomes_df.withColumn("error_text", outcomes_df.error_text.isNotNull()),
        expected,
    )


def test_workload_validation_matches_duckdb(spark, data_dir):
    expected = list(
        reference_outcomes(connect_duckdb(data_dir), connect_duckdb(data_dir))
    )
    assert {row[3] for row in expected} == {
        "result_matched",
        "unable_to_match",
        "exhausted_retry",
    }
    assert_rows_equal(
        workloads.validate_workload(spark, str(data_dir)).drop("reason"), expected
    )


def test_post_migration_validation_matches_duckdb(spark, data_dir):
    target = duckdb.connect()
    row_filters = {
        "schools": "cds_code IS NOT NULL",
        "frpm": "cds_code IS NULL OR cds_code IN (SELECT cds_code FROM schools)",
        "satscores": "cds IN (SELECT cds_code FROM schools)",
    }
    for table, condition in row_filters.items():
        source_path = f"'{data_dir / table}.parquet'"
        schema = target.execute(f"DESCRIBE FROM {source_path}").fetchall()
        exprs = ", ".join(
            f"nullif({name}, '') AS {name}" if dtype == "VARCHAR" else name
            for name, dtype, *_ in schema
        )
        target.execute(
            f"CREATE TABLE {table} AS FROM (SELECT {exprs} FROM {source_path}) WHERE {condition}"
        )
    expected = [
        (row[0], *row[3:])
        for row in reference_outcomes(connect_duckdb(data_dir), target)
    ]
    assert_rows_equal(workloads.migrate_with_queries(spark, str(data_dir)), expected)


def test_infers_lossless_types_for_roster_columns(spark, data_root):
    inferred_df = profiles.infer_column_kinds(spark, str(data_root / "sf0.01")).filter(
        "table_name = 'roster_export'"
    )
    columns = {row.column_name: row for row in inferred_df.collect()}
    assert {name: row.kind for name, row in columns.items() if row.kind != "text"} == {
        "score": "number",
        "is_boarder": "boolean",
        "enrolled_on": "date",
        "updated_at": "timestamp",
        "extras": "json",
    }
    # Both columns would be inferred as integers if not for values such as 007 and IDs that overflow 64 bits.
    assert columns["days_present"].lossy_cells == 4
    assert columns["enrol_id"].lossy_cells > 0


def test_tied_results_match_reference_maximum_matching(spark, data_dir):
    def rows_match(source, target):
        rates = source[2], target[2]
        is_close = repr(rates[0]) == repr(rates[1]) or (
            None not in rates and abs(rates[0] - rates[1]) < 1e-9
        )
        return (
            source[1] == target[1]
            and is_close
            and same_cell(source[0], target[0], float)
        )

    conn = connect_duckdb(data_dir)
    sides = [defaultdict(list), defaultdict(list)]
    expected = []
    order_by = "meal_type NULLS FIRST, meals DESC NULLS LAST, unit_rate DESC NULLS LAST"
    for rows_by_code, table in zip(sides, ("meal_claims", "claims_target")):
        query = f"SELECT cds_code, meal_type, meals, unit_rate FROM {table} ORDER BY {order_by}"
        for code, *row in conn.execute(query).fetchall():
            rows_by_code[code].append(row)
    for code, (question, limit) in product(
        {*sides[0], *sides[1]}, [("all", None), ("first_3", 3)]
    ):
        target_rows = iter(sides[1][code][:limit])
        match_count = 0
        for tie_group in (
            list(rows) for _, rows in groupby(sides[0][code], key=lambda row: row[0])
        ):
            match_count += reference_max_matching_size(
                tie_group, list(islice(target_rows, len(tie_group))), rows_match
            )
        counts = len(sides[0][code][:limit]), len(sides[1][code][:limit]), match_count
        expected.append((code, question, *counts, len(set(counts)) == 1))
    assert_rows_equal(checks.compare_tied_results(spark, str(data_dir)), expected)


def test_discovered_keys_match_exhaustive_search(spark, data_dir):
    conn, expected = connect_duckdb(data_dir), []
    for table in ("schools", "frpm", "teams", "catalog_columns", "lineitem"):
        rows = conn.execute(f"FROM {table}").fetchall()
        keys = reference_candidate_keys(
            [column[0] for column in conn.description], rows
        )
        expected += [(table, ",".join(key), len(key), key == keys[0]) for key in keys]
    assert_rows_equal(profiles.discover_minimal_keys(spark, str(data_dir)), expected)


def test_key_collisions_match_reference_collations(spark, data_dir):
    conn = connect_duckdb(data_dir)
    groups = defaultdict(dict)
    columns = {
        "schools": "city",
        "roster_export": "pupil_name",
        "meal_claims": "meal_type",
        "staff": "full_name",
    }
    for (table, column), collation in product(
        columns.items(), REFERENCE_COLLATIONS.keys() - {"exact"}
    ):
        query = f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY 1"
        for text, row_count in conn.execute(query).fetchall():
            groups[collation, table, column, REFERENCE_COLLATIONS[collation](text)][
                text
            ] = row_count
    expected = [
        (*key[:3], *item, min(group), len(group))
        for key, group in groups.items()
        for item in group.items()
    ]
    assert_rows_equal(
        checks.check_key_collisions(spark, str(data_dir)),
        [row for row in expected if row[-1] > 1],
    )
