"""Tests for predicate pushdown from Spark to SQLite."""

from __future__ import annotations

import pytest

from tableferry.execution import prepend_literal_columns, union_all
from tableferry.sources.sqlite import scan_sqlite
from tests.helpers import assert_rows_equal, count_scanned_rows, create_sqlite_file

CONDITIONS = [
    *[
        "id = 3",
        "id IN (1, 4)",
        "id <> 2 AND id <= 5",
        "id % 2 = 0 AND id > 2",
        "NOT id IN (1, NULL)",
    ],
    *[
        "name = 'ab'",
        "name <> 'ab'",
        "name > 'B'",
        "name LIKE 'a%'",
        "NOT name <=> 'ab'",
        r"name = '\\x6162'",
    ],
    *[
        "name IS NULL",
        "name = '7'",
        "rate >= 0.5",
        "rate < double('NaN')",
        "rate = -0.0D",
        "day > '2'",
        "day = '7'",
    ],
    "raw = X'00'",
]


@pytest.fixture
def many(tmp_path):
    script = """
        CREATE TABLE t (id INTEGER PRIMARY KEY, "a.code" TEXT UNIQUE);
        WITH RECURSIVE up(n) AS (SELECT 0 UNION ALL SELECT n + 1 FROM up WHERE n < 9999)
        INSERT INTO t SELECT n, printf('%04d', n) FROM up;"""
    return [create_sqlite_file(tmp_path / "many.db", script)]


@pytest.mark.parametrize(
    ("where", "rows"),
    [
        ("id BETWEEN 4990 AND 5009", 20),
        ("`a.code` = '0040'", 1),
        ("`a.code` LIKE '12%'", 100),
    ],
)
def test_pushdown_fetches_only_matching_rows(spark, many, where, rows):
    df = scan_sqlite(spark, many, "t", where=where, readers_per_file=4)
    assert count_scanned_rows(df) == df.count() == rows


@pytest.mark.parametrize(("where", "rows"), [(None, 10_000), ("id < 100", 100)])
def test_downstream_filter_does_not_affect_reused_scan(spark, many, where, rows):
    df = scan_sqlite(spark, many, "t", where=where)
    assert df.filter("id = 3").union(df.filter("id = 4")).union(df).count() == rows + 2
    assert df.count() == rows


@pytest.mark.parametrize(
    ("encoding", "layout"), [("UTF-8", ""), ("UTF-16le", "WITHOUT ROWID")]
)
def test_pushdown_matches_spark_filtering(spark, tmp_path, encoding, layout):
    script = f"""
        PRAGMA encoding = '{encoding}';
        CREATE TABLE t (id INTEGER PRIMARY KEY, name TEXT COLLATE NOCASE, rate REAL, day DATE, raw BLOB) {layout};
        INSERT INTO t VALUES (1, 'ab', 0.5, '2024-01-01', x'00'), (2, 'AB', 0, 7, NULL), (3, x'6162', 9e999, 10, x''),
                             (4, NULL, NULL, NULL, x'0000'), (5, 7, -1, '7 ', NULL), (6, 'Āb', 2, 'x', NULL);"""
    paths = [create_sqlite_file(tmp_path / "odd.db", script)]
    unfiltered_df = spark.createDataFrame(scan_sqlite(spark, paths, "t").toArrow())
    pushdown_dfs = [
        prepend_literal_columns(
            scan_sqlite(spark, paths, "t", where=condition, readers_per_file=2),
            test=condition,
        )
        for condition in CONDITIONS
    ]
    assert_rows_equal(
        union_all(pushdown_dfs),
        union_all(
            prepend_literal_columns(unfiltered_df.filter(condition), test=condition)
            for condition in CONDITIONS
        ),
    )
