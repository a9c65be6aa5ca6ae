"""Helpers for building small test tables and comparing results against DuckDB."""

from __future__ import annotations

import math
import sqlite3
import unicodedata
from collections import Counter
from collections.abc import Callable, Sequence
from contextlib import closing
from itertools import combinations
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.execution import create_local_df


def table(spark: SparkSession, schema: str, *rows: Sequence[Any]) -> DataFrame:
    return create_local_df(spark, rows, schema)


def evaluate(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Sequence[Any],
    data_type: str = "string",
) -> list:
    """Apply a column function to each value, using Spark code generation as it would on a real table."""
    df = create_local_df(
        spark, enumerate(values), f"place int, value {data_type}"
    ).coalesce(1)
    return df.select(function(F.col("value"))).toArrow().column(0).to_pylist()


def comparable(value: Any) -> Any:
    """Normalize a value to a hashable form in which NaNs compare equal and floats have 13 significant digits."""
    if isinstance(value, float):
        return "not a number" if math.isnan(value) else float(f"{value:.13g}")
    if isinstance(value, dict):
        return tuple(map(comparable, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(comparable, value))
    return value


def row_multiset(rows: DataFrame | pa.Table | Sequence[Sequence[Any]]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return Counter(
        map(comparable, rows.to_pylist() if isinstance(rows, pa.Table) else rows)
    )


def assert_rows_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | Sequence[Sequence[Any]],
) -> None:
    actual_counts = row_multiset(actual)
    expected_counts = row_multiset(expected)
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    if extra or missing:
        raise AssertionError(
            f"{extra.total()} unexpected: {list(extra)[:3]!s:.900}\n"
            f"{missing.total()} missing: {list(missing)[:3]!s:.900}"
        )


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet dataset in ``data_dir``."""
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(
    actual: pa.Table, sql: str, data_dir: Path, unstated: Sequence[str] = ()
) -> None:
    """Assert that the rows and ordered columns match the SQL result, ignoring the free-text ``unstated`` columns."""
    expected = pa.table(connect_duckdb(data_dir).sql(sql))
    projected = actual.drop_columns(list(unstated))
    assert projected.column_names == expected.column_names
    assert_rows_equal(projected, expected)


def create_sqlite_file(path: Path, script: str) -> str:
    with closing(sqlite3.connect(path)) as connection:
        connection.executescript(script)
    return str(path)


def folded(text: str, keep_accents: bool = False) -> str:
    """Fold case and character width, and strip invisible characters and (unless ``keep_accents``) accents."""
    ignored = {"Cf", "Cc"} if keep_accents else {"Cf", "Cc", "Mn"}
    normalized = unicodedata.normalize("NFKD", text.casefold()).replace(
        "ø", "ø" if keep_accents else "o"
    )
    return "".join(
        char
        for char in normalized
        if unicodedata.category(char) not in ignored or char in "\t\n\v\f\r\x85"
    )


REFERENCE_COLLATIONS = {
    "exact": lambda text: text,
    "utf8mb4_bin": lambda text: text.rstrip(" "),
    "utf8mb4_0900_as_ci": lambda text: folded(text, keep_accents=True),
    "utf8mb4_0900_ai_ci": folded,
    "utf8mb4_unicode_ci": lambda text: folded(text).rstrip(" "),
}


def reference_max_matching_size(
    sources: Sequence, targets: Sequence, equal: Callable[[Any, Any], bool]
) -> int:
    """Return the size of a maximum bipartite matching, using augmenting paths over all row pairs."""
    adjacency = [
        [index for index, target in enumerate(targets) if equal(source, target)]
        for source in sources
    ]
    source_by_target: dict[int, int] = {}

    def augment(source: int, visited: set[int]) -> bool:
        for target in sorted(adjacency[source], key=source_by_target.__contains__):
            if target not in visited:
                visited.add(target)
                if target not in source_by_target or augment(
                    source_by_target[target], visited
                ):
                    source_by_target[target] = source
                    return True
        return False

    return sum(augment(source, set()) for source in range(len(sources)))


def reference_candidate_keys(
    column_names: Sequence[str], rows: Sequence[Sequence]
) -> list[tuple[str, ...]]:
    """Return all minimal keys, best first, by testing combinations of non-null columns in increasing size."""
    columns = {
        name: values
        for name, values in zip(column_names, zip(*rows))
        if None not in values
    }
    columns = {
        name: [value if value == value else "not a number" for value in col]
        for name, col in columns.items()
    }

    def is_unique(key: Sequence[str]) -> bool:
        seen: set[tuple] = set()
        return not any(
            values in seen or seen.add(values) for values in zip(*map(columns.get, key))
        )

    keys: list[tuple[str, ...]] = []
    for size in range(1, len(columns) + 1 if is_unique(list(columns)) else 0):
        candidates = [
            key
            for key in combinations(columns, size)
            if not any(set(known) <= set(key) for known in keys)
        ]
        keys += filter(is_unique, candidates)
    return sorted(
        keys,
        key=lambda key: (
            len(key),
            -sum(name.lower().endswith(("id", "code")) for name in key),
        ),
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Run a shuffle-free query and return the total number of rows output by its scan nodes."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply("numOutputRows").value()
        for index in range(scans.size())
    )
