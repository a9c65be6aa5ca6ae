"""Tests for auto-increment keys, from the source declaration to inserting rows without an ID."""

from __future__ import annotations

import sqlite3
from dataclasses import replace

import pytest
from tableferry.migration.identity import insert_without_ids
from tableferry.migration.migrate import migrate
from tableferry.model import Database, ForeignKey, Identity, TableDefinition, TableSpec
from tableferry.sinks.folder import FolderTarget
from tableferry.sources.sqlite import read_sqlite_database
from tests.helpers import assert_rows_equal, create_sqlite_file, table

ITEMS_SCHEMA = "id bigint, name string"
SERIAL_KEY_SPEC = TableSpec(("id",), declared_types={"id": "BigSerial"})


@pytest.fixture
def unnumbered(spark):
    return table(spark, "name string", ("y",), (None,), ("x",), ("x",)).repartition(3)


@pytest.mark.parametrize(
    ("route", "fragments"),
    [
        (
            "pg_to_mysql",
            [
                "`id` BIGINT NOT NULL AUTO_INCREMENT",
                ") AUTO_INCREMENT=8",
                "`item` BIGINT",
                "ON_ZERO",
            ],
        ),
        (
            "sqlite_to_pg",
            ['"id" BIGINT NOT NULL GENERATED BY DEFAULT AS IDENTITY (START WITH 8)'],
        ),
        ("pg_to_spanner", ["`id` INT64 NOT NULL,"]),
    ],
)
def test_identity_starts_after_max_loaded_id_and_keeps_declared_width(
    spark, target, folder, route, fragments
):
    items_df = table(
        spark, "id bigint, n string", (-3, "1"), (0, "2"), (7, "3"), (90, "no number")
    )
    uses_spec = TableSpec(("id",), (ForeignKey(("item",), "items", ("id",)),))
    source = Database(
        {"items": items_df, "uses": table(spark, "id bigint, item bigint", (1, 7))},
        {"items": replace(SERIAL_KEY_SPEC, kinds={"n": "integer"}), "uses": uses_spec},
    )
    ddl = (
        migrate(route, source, target, folder.path).conversion.folder / "schema.sql"
    ).read_text()
    assert [fragment for fragment in fragments if fragment not in ddl] == []
    assert_rows_equal(target.read("items"), [(-3, 1), (0, 2), (7, 3)])
    assert target.definition("items").identity == (
        None if route == "pg_to_spanner" else Identity("id", 8)
    )
    assert target.definition("uses").identity is None


def test_only_rowid_aliases_are_auto_increment_in_sqlite(spark, tmp_path):
    ddl = """
        CREATE TABLE plain (id INTEGER PRIMARY KEY); CREATE TABLE marked (id integer PRIMARY KEY AUTOINCREMENT);
        CREATE TABLE short (id INT PRIMARY KEY); CREATE TABLE pair (id INTEGER, n INTEGER, PRIMARY KEY (id, n));
        CREATE TABLE clustered (id INTEGER PRIMARY KEY) WITHOUT ROWID; CREATE TABLE keyless (id INTEGER);"""
    specs = read_sqlite_database(
        spark, [create_sqlite_file(tmp_path / "ids.db", ddl)]
    ).specs
    assert sorted(name for name, spec in specs.items() if spec.identity_column) == [
        "marked",
        "plain",
    ]


def test_generated_ids_are_consecutive_and_never_reused(
    spark, target, folder, unnumbered
):
    class FailingTarget(FolderTarget):
        def append(self, *args):
            raise ConnectionError("the application is lost")

    def insert(sink):
        return insert_without_ids(
            sink, "t", unnumbered, folder.fresh("refused"), ["name"]
        )

    migrate(
        "pg_to_mysql",
        Database({"t": table(spark, ITEMS_SCHEMA, (-5, "a"))}, {"t": SERIAL_KEY_SPEC}),
        target,
        folder.path,
    )
    assert insert(target).ids == range(1, 5)
    assert_rows_equal(
        target.read("t"), [(-5, "a"), (1, None), (2, "x"), (3, "x"), (4, "y")]
    )
    with pytest.raises(ConnectionError):
        insert(FailingTarget(spark, target.root.path))
    assert insert(target).ids == range(9, 13)
    target.append("t", table(spark, ITEMS_SCHEMA, (100, "its own id")))
    target.refill("t", table(spark, ITEMS_SCHEMA, (1, "all that is left")))
    assert insert(target).ids == range(101, 105)


@pytest.mark.parametrize(
    ("kind", "last"), [("bigint", 2**63 - 1), ("smallint", 2**15 - 1)]
)
def test_rejects_rows_when_id_range_is_exhausted(
    spark, target, folder, unnumbered, kind, last
):
    schema = table(spark, f"id {kind}, name string").schema
    target.create(
        TableDefinition("t", schema, ("id",), identity=Identity("id", last - 1))
    )
    first, second = (
        insert_without_ids(target, "t", unnumbered, folder.fresh("refused"), ["name"])
        for _ in range(2)
    )
    assert_rows_equal(target.read("t"), [(last - 1, None), (last, "x")])
    assert_rows_equal(
        first.refused, [("x", ["no_id_left:id"]), ("y", ["no_id_left:id"])]
    )
    assert (len(second.ids), second.refused_rows) == (0, 4)


def test_non_identity_key_rejects_rows_without_ids(spark, target, folder, unnumbered):
    target.create(TableDefinition("t", table(spark, ITEMS_SCHEMA).schema, ("id",)))
    result = insert_without_ids(target, "t", unnumbered, folder / "refused")
    assert (result.refused_rows, target.count("t")) == (4, 0)
    assert result.refused.first().rejection_reasons == ["null_key:id"]
