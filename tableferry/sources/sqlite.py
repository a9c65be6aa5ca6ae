"""Parallel reads of SQLite files, partitioned by file and rowid range.

The files must be on a path mounted on every executor. They are opened read-only.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator, Sequence
from contextlib import closing
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tableferry.errors import MissingInputError
from tableferry.model import (
    BOOKKEEPING_TABLES,
    ColumnLimits,
    Database,
    ForeignKey,
    TableSpec,
)
from tableferry.sources.sqlite_reader import SqliteSource, connect_read_only

BYTES_PER_READER = 128 * 2**20

# Maps a declared type to a column kind. The first rule with a matching substring applies.
_TYPE_AFFINITY_RULES = (
    (("INT",), "integer"),
    (("CHAR", "CLOB", "TEXT"), "text"),
    (("BLOB",), "binary"),
    (("REAL", "FLOA", "DOUB"), "number"),
    (("NUMERIC", "DECIMAL"), "exact_number"),
    (("BOOL",), "boolean"),
    (("DATETIME", "TIMESTAMP"), "timestamp"),
    (("DATE",), "date"),
)
_STORAGE_TYPES = {"integer": LongType(), "number": DoubleType(), "binary": BinaryType()}

_registered_sessions: WeakSet[SparkSession] = WeakSet()


def list_sqlite_tables(path: str) -> list[str]:
    """List user tables, excluding SQLite's internal tables and bookkeeping tables from previous loads."""
    query = r"SELECT name FROM sqlite_master WHERE type = 'table' AND name NOT LIKE 'sqlite\_%' ESCAPE '\'"
    return sorted(
        name for (name,) in _run_query(path, query) if name not in BOOKKEEPING_TABLES
    )


def scan_sqlite(
    spark: SparkSession,
    paths: Sequence[str],
    table: str,
    *,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
    readers_per_file: int | None = None,
    as_text: bool = False,
) -> DataFrame:
    """Read ``table`` from all the files, deriving the schema from the declared column types.

    SQLite is dynamically typed, and a value that does not match its column type fails the read.
    ``as_text`` reads every value as a string instead, with BLOBs hex-encoded, for a migration to parse.

    ``where`` is a Spark filter that may reference the selected ``columns``. Its simple predicates are pushed down
    to SQLite, and passing it enables ``spark.sql.python.filterPushdown.enabled`` in the session. Filters applied
    to the returned DataFrame are not pushed down.
    """
    kinds = _get_declared_kinds(paths[0], table)
    storage_types = (
        {}
        if as_text
        else {
            name: _STORAGE_TYPES[kind]
            for name, kind in kinds.items()
            if kind in _STORAGE_TYPES
        }
    )
    schema = StructType(
        [
            StructField(name, storage_types.get(name, StringType()))
            for name in columns or kinds
        ]
    )
    files = [Path(path).resolve() for path in paths]
    partition_counts = [
        readers_per_file or max(1, math.ceil(file.stat().st_size / BYTES_PER_READER))
        for file in files
    ]
    scan_options = {
        "table": table,
        "readers": list(zip(map(str, files), partition_counts, strict=True)),
    }
    if spark not in _registered_sessions:
        spark.dataSource.register(SqliteSource)
        _registered_sessions.add(spark)
    reader = spark.read.format(SqliteSource.name()).option("schema", schema.json())
    if where is None:
        return reader.load(scan=json.dumps(scan_options))

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    df = reader.load(
        scan=json.dumps(
            {
                **scan_options,
                "comparable": [*storage_types, *_get_plain_text_columns(paths, table)],
            }
        )
    )
    # Spark shares one set of pushed filters across all uses of a loaded table, so a downstream filter would also
    # drop rows from its other uses. A nondeterministic predicate acts as a barrier to further pushdown.
    return df.filter(where).filter(F.spark_partition_id() >= 0)


def read_sqlite_database(spark: SparkSession, paths: Sequence[str]) -> Database:
    """Read the files as a migration source, taking keys, column kinds and limits from the declared schema.

    Columns are read as strings so that values that violate their declared type can be quarantined.
    """
    table_names = list_sqlite_tables(paths[0])
    tables = {
        name: scan_sqlite(spark, paths, name, as_text=True) for name in table_names
    }
    specs = {
        name: TableSpec(
            primary_key=_get_primary_key(paths[0], name),
            foreign_keys=tuple(_get_foreign_keys(paths[0], name, table_names)),
            kinds={
                column: kind
                for column, kind in _get_declared_kinds(paths[0], name).items()
                if kind != "text"
            },
            limits=dict(_get_declared_limits(paths[0], name)),
            auto_increment=_get_row_id_alias(paths[0], name),
        )
        for name in table_names
    }
    return Database(tables, specs)


def _run_query(path: str, query: str, *parameters: str) -> list[tuple]:
    with closing(connect_read_only(path)) as connection:
        return connection.execute(query, parameters).fetchall()


def _get_declared_kinds(path: str, table: str) -> dict[str, str]:
    column_types = _run_query(
        path,
        "SELECT name, upper(type) FROM pragma_table_xinfo(?) WHERE hidden <> 1 ORDER BY cid",
        table,
    )
    if not column_types:
        raise MissingInputError(f"{path} has no table {table}")
    return {
        name: next(
            (
                kind
                for keywords, kind in _TYPE_AFFINITY_RULES
                if any(keyword in sql_type for keyword in keywords)
            ),
            "text",
        )
        for name, sql_type in column_types
    }


def _get_plain_text_columns(paths: Sequence[str], table: str) -> list[str]:
    """Return the columns that have TEXT affinity and sort by code point, as Spark does."""
    if any(_run_query(path, "PRAGMA encoding") != [("UTF-8",)] for path in paths):
        return []
    column_types = _run_query(
        paths[0], "SELECT name, upper(type) FROM pragma_table_xinfo(?)", table
    )
    return [
        name
        for name, sql_type in column_types
        if re.search("CHAR|CLOB|TEXT", sql_type) and "INT" not in sql_type
    ]


def _get_declared_limits(path: str, table: str) -> Iterator[tuple[str, ColumnLimits]]:
    query = 'SELECT name, upper(type), "notnull", dflt_value FROM pragma_table_info(?)'
    for name, sql_type, not_null, default in _run_query(path, query, table):
        length_match = re.search(r"(?:CHAR|CLOB|TEXT)[A-Z ]*\(\s*(\d+)\s*\)", sql_type)
        if (
            limits := ColumnLimits.declared(
                bool(not_null), length_match and int(length_match[1]), default
            )
        ) != ColumnLimits():
            yield name, limits


def _get_primary_key(path: str, table: str) -> tuple[str, ...]:
    return tuple(
        name
        for (name,) in _run_query(
            path, "SELECT name FROM pragma_table_info(?) WHERE pk ORDER BY pk", table
        )
    )


def _get_row_id_alias(path: str, table: str) -> str | None:
    """Return the column that aliases SQLite's auto-assigned rowid, if any: a primary key with no index."""
    has_pk_index = _run_query(
        path, "SELECT 1 FROM pragma_index_list(?) WHERE origin = 'pk'", table
    )
    return None if has_pk_index else next(iter(_get_primary_key(path, table)), None)


def _get_foreign_keys(
    path: str, table: str, table_names: Sequence[str]
) -> Iterator[ForeignKey]:
    """Yield foreign keys, resolving names case-insensitively. Omitted parent columns default to its primary key."""
    query = 'SELECT id, lower("table"), "from", lower("to") FROM pragma_foreign_key_list(?) ORDER BY id, seq'
    table_lookup = {name.lower(): name for name in table_names}
    for (_, declared_parent), fk_rows in groupby(
        _run_query(path, query, table), key=itemgetter(0, 1)
    ):
        if parent := table_lookup.get(declared_parent.lower()):
            _, _, columns, ref_columns = zip(*fk_rows)
            column_lookup = {
                name.lower(): name for name in _get_declared_kinds(path, parent)
            }
            parent_columns = (
                _get_primary_key(path, parent)
                if None in ref_columns
                else tuple(column_lookup.get(name.lower()) for name in ref_columns)
            )
            if len(parent_columns) == len(columns) and None not in parent_columns:
                yield ForeignKey(columns, parent, parent_columns)
