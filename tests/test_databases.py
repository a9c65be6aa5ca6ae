"""Tests for SQLite, JDBC and connector sources and targets."""

from __future__ import annotations

import math
import os
import sqlite3
from dataclasses import replace
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from tableferry.errors import (
    STATEMENT_ERRORS,
    MigrationError,
    RejectedRowError,
    error_text,
)
from tableferry.jobs.estate import Workspace
from tableferry.migration.direct_copy import copy_database
from tableferry.migration.loading import Loader
from tableferry.migration.migrate import migrate
from tableferry.model import ForeignKey, TableDefinition, TableSpec
from tableferry.sinks.connector import ConnectorTarget
from tableferry.sinks.folder import BatchFileTarget
from tableferry.sinks.sqlite import SqliteFileTarget, write_sqlite
from tableferry.sources.connector import Connector
from tableferry.sources.sqlite import (
    scan_sqlite,
    read_sqlite_database,
    list_sqlite_tables,
)
from tableferry.storage import Location
from tests.helpers import assert_rows_equal, create_sqlite_file, table

ITEMS_SCHEMA = "id bigint, name string"


@pytest.mark.parametrize("readers", [None, 3, 20])
def test_sqlite_scan_returns_all_rows_for_any_reader_count(spark, tmp_path, readers):
    script = f"""
        CREATE TABLE "my table" (id INTEGER PRIMARY KEY, "a.code" VARCHAR(4), rate DOUBLE, raw BLOB);
        INSERT INTO "my table"
        VALUES ({-(2**63)}, '0040', 1, x'00'), (0, '', NULL, x''), ({2**63 - 1}, NULL, 9e999, NULL);
        CREATE TABLE clustered (code TEXT PRIMARY KEY) WITHOUT ROWID;
        INSERT INTO clustered VALUES ('a'), ('b');"""
    paths = [
        create_sqlite_file(tmp_path / name, script) for name in ("one #1.db", "two?.db")
    ]
    original_contents = {path: path.read_bytes() for path in tmp_path.iterdir()}
    expected = [
        (-(2**63), "0040", 1.0, b"\0"),
        (0, "", None, b""),
        (2**63 - 1, None, math.inf, None),
    ]
    assert_rows_equal(
        scan_sqlite(spark, paths, "my table", readers_per_file=readers), expected * 2
    )
    assert_rows_equal(
        scan_sqlite(spark, paths, "clustered", readers_per_file=readers),
        [("a",), ("b",)] * 2,
    )
    assert {path: path.read_bytes() for path in tmp_path.iterdir()} == original_contents


@pytest.mark.parametrize("stray", ["'n/a'", "1.5"])
def test_sqlite_scan_does_not_coerce_mismatched_types(spark, tmp_path, stray):
    path = create_sqlite_file(
        tmp_path / "mixed.db",
        f"CREATE TABLE t (n INT); INSERT INTO t VALUES (1), ({stray});",
    )
    assert_rows_equal(
        scan_sqlite(spark, [path], "t", as_text=True), [("1",), (stray.strip("'"),)]
    )
    with pytest.raises(STATEMENT_ERRORS, match="read it as text"):
        scan_sqlite(spark, [path], "t").collect()


def test_table_spec_is_derived_from_sqlite_schema(spark, tmp_path):
    script = """
        CREATE TABLE Shops (Id INTEGER PRIMARY KEY AUTOINCREMENT);
        CREATE TABLE sqliteish (day DATE, open BOOLEAN, shop INT REFERENCES shops, lost INT REFERENCES gone,
                                PRIMARY KEY (shop, day));"""
    path = create_sqlite_file(tmp_path / "keys.db", script)
    assert list_sqlite_tables(path) == ["Shops", "sqliteish"]
    column_types = {
        "day": "date",
        "open": "boolean",
        "shop": "integer",
        "lost": "integer",
    }
    expected = TableSpec(
        ("shop", "day"), (ForeignKey(("shop",), "Shops", ("Id",)),), column_types
    )
    assert read_sqlite_database(spark, [path]).spec("sqliteish") == expected


def test_sqlite_migration_does_not_silently_alter_values(spark, target, tmp_path):
    script = f"""
        CREATE TABLE t (raw BLOB, price NUMERIC, rate REAL);
        INSERT INTO t VALUES (x'', 10.5, 0.1 + 0.2), (NULL, 7, -9e999), (x'00', {2**53 + 1}, 1);"""
    source = read_sqlite_database(
        spark, [create_sqlite_file(tmp_path / "prices.db", script)]
    )
    migration = migrate("sqlite_to_pg", source, target, str(tmp_path / "work"))
    assert set(target.read("t").collect()) == {
        (b"", 10.5, 0.1 + 0.2),
        (None, 7.0, -math.inf),
    }
    assert_rows_equal(
        migration.conversion.quarantine("t").select("malformed_values"),
        [(f'{{"price":"{2**53 + 1}"}}',)],
    )


def test_batch_files_preserve_data_types(spark, folder):
    schema = "n smallint, rate double, flag boolean, day date, at timestamp, price decimal(24,4), tags array<string>"
    values = (
        1,
        math.nan,
        True,
        date(1, 1, 1),
        datetime(2024, 3, 10, 2, 30, 0, 1, tzinfo=UTC),
        Decimal("-0.5"),
        ["a", None],
    )
    df = table(spark, schema, values, [None] * len(values))
    target = BatchFileTarget(spark, folder.path)
    target.replace(TableDefinition("t", df.schema), df)
    assert target.read("t").dtypes == df.dtypes
    assert_rows_equal(target.read("t"), df)


def test_failed_overwrite_preserves_existing_table(spark, target):
    df = spark.range(100, numPartitions=4)
    target.replace(TableDefinition("t", df.schema), df)
    with pytest.raises(STATEMENT_ERRORS):
        target.refill(
            "t", df.selectExpr("if(id < 99, -id, raise_error('broken')) AS id")
        )
    assert_rows_equal(target.read("t"), df)


def test_connector_target_enforces_schema_on_append_and_overwrites_it_on_replace(
    spark, folder
):
    target = ConnectorTarget(Connector(spark, "orc", f"{folder.path}/"))
    df = table(spark, ITEMS_SCHEMA, (1, "a"))
    target.create(TableDefinition("items", df.schema))
    target.append("items", df.select("name", F.col("id").cast("int")))
    assert target.read("items").dtypes == df.dtypes
    with pytest.raises(MigrationError, match="columns"):
        target.append("items", df.drop("name"))
    assert_rows_equal(target.read("items"), df)
    renamed_df = target.read("items").selectExpr("name AS label")
    target.replace(TableDefinition("items", renamed_df.schema), renamed_df)
    assert target.read("items").toArrow().to_pylist() == [{"label": "a"}]


def test_batches_are_committed_on_unmounted_storage(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.remote.link./shared", tmp_path.as_uri()
    )
    workspace = Workspace(Location(spark, "viewfs://remote/shared/run"))
    assert workspace.folder.mounted_path() is None

    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is lost")

    target = workspace.batch_target()
    df = spark.range(1200, numPartitions=2)
    target.replace(
        TableDefinition("t", df.schema, ("id",)),
        df.mapInArrow(fail_on_first_attempt, df.schema),
        500,
    )
    assert_rows_equal(
        target.batches("t").select("row_count"), [(500,), (100,), (500,), (100,)]
    )
    with pytest.raises(RejectedRowError, match="id=7"):
        target.append("t", spark.range(7, 8))
    assert_rows_equal(target.read("t"), df)


def test_direct_copy_from_sqlite_preserves_numeric_and_binary_values(
    spark, target, tmp_path
):
    script = """
        CREATE TABLE t (id INTEGER PRIMARY KEY, rate REAL, raw BLOB, day DATE);
        INSERT INTO t VALUES (1, 0.5, x'00ff', '2024-02-29'), (2, 'n/a', NULL, NULL);"""
    source = read_sqlite_database(
        spark, [create_sqlite_file(tmp_path / "typed.db", script)]
    )
    (load_result,) = copy_database(source, target, str(tmp_path / "work"))
    assert (load_result.rows_after, load_result.rows_rejected) == (1, 1)
    assert_rows_equal(target.read("t"), [(1, 0.5, b"\0\xff", date(2024, 2, 29))])
    assert list(target.definition("t").native_types.values()) == [
        "BIGINT",
        "DOUBLE",
        "LONGBLOB",
        "DATE",
    ]


@pytest.mark.skipif(
    not os.path.isdir("/proc/self/fd"),
    reason="needs a path that only one process can follow",
)
def test_driver_local_directory_is_rejected_before_writing(spark, tmp_path):
    df = table(spark, ITEMS_SCHEMA, (1, "a"))
    descriptor = os.open(tmp_path, os.O_RDONLY)
    driver_local_dir = Location(spark, f"/proc/self/fd/{descriptor}")
    with pytest.raises(MigrationError, match="is not shared"):
        write_sqlite(df, driver_local_dir, TableDefinition("items", df.schema), 10)
    with pytest.raises(MigrationError, match="is not shared"):
        SqliteFileTarget(spark, (driver_local_dir / "shop.sqlite").path)
    os.close(descriptor)
    assert not list(tmp_path.iterdir())
