"""Tests for keys that are distinct in the source but collide under the target's collation."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tableferry.errors import MigrationError, VerificationError
from tableferry.functions.collations import COLLATIONS, UNICODE_CI
from tableferry.migration.direct_copy import copy_database
from tableferry.migration.linked import (
    migrate_linked,
    get_parent_outcomes,
    require_sound_keys,
)
from tableferry.migration.migrate import replay
from tableferry.model import Database, ForeignKey, TableSpec
from tableferry.operators.collisions import find_key_collisions
from tableferry.operators.constraints import check_primary_key
from tableferry.operators.joins import salted_join
from tests.helpers import REFERENCE_COLLATIONS, assert_rows_equal, table

ACUTE, NO_BREAK, WIDE_SPACE, ZERO_WIDTH = map(chr, (0x301, 0xA0, 0x3000, 0x200B))
TEXTS = [
    *[
        "a",
        "a",
        "A",
        "a ",
        " a",
        "a\t",
        "a\n",
        f"A{NO_BREAK}{WIDE_SPACE}",
        f"a {ZERO_WIDTH}",
        "",
        "  ",
        None,
        None,
    ],
    *[
        "e",
        "é",
        "É",
        f"e{ACUTE}",
        "a b",
        f"A{NO_BREAK}B",
        "ab",
        "a-b",
        "a  b",
        "Жук",
        "жук",
    ],
]


@pytest.fixture
def shop(spark):
    shops_df = table(
        spark,
        "code string, row_no int",
        ("é", 1),
        ("a", 2),
        ("A", 3),
        ("e", 4),
        ("a", 5),
        ("a ", 6),
    )
    sales_df = table(
        spark, "shop string", ("A",), ("A",), ("a",), ("E",), ("x",), (None,)
    )
    foreign_key = ForeignKey(("shop",), "shops", ("code",))
    specs = {
        "shops": TableSpec(("code",), row_number="row_no"),
        "sales": TableSpec(foreign_keys=(foreign_key,)),
    }
    return Database({"shops": shops_df, "sales": sales_df}, specs)


@pytest.mark.parametrize("name", REFERENCE_COLLATIONS)
def test_key_collisions_match_reference_collation(spark, spread_out, name):
    rows = [
        (part, text, row_no)
        for part in (1, 2)
        for row_no, text in enumerate(TEXTS[:: 3 - 2 * part])
    ]
    key_groups = defaultdict(Counter)
    for part, text, _ in rows:
        if text is not None:
            key_groups[part, REFERENCE_COLLATIONS[name](text)][part, text] += 1
    df = table(spark, "part int, `the text` string, row_no int", *rows).repartition(3)
    collisions = [group for group in key_groups.values() if len(group) > 1]
    expected = [
        (key, count, next(iter(group)), len(group))
        for group in collisions
        for key, count in group.items()
    ]
    assert_rows_equal(
        find_key_collisions(df, ["part", "the text"], COLLATIONS[name], "row_no"),
        expected,
    )
    duplicates = [
        (*min(group), "duplicate", group.total())
        for group in key_groups.values()
        if group.total() > 1
    ]
    nulls = [(part, None, "null_key", 2) for part in (1, 2)]
    assert_rows_equal(
        check_primary_key(df, ["part", "the text"], COLLATIONS[name]),
        duplicates + nulls,
    )


def test_salted_join_matches_skewed_key_under_collation(spark, spread_out):
    skewed_df = spark.range(500).select(
        UNICODE_CI.compared(F.expr("if(id < 499, 'A', 'b')")).alias("key")
    )
    lookup_df = table(spark, "key string", ("a",)).select(
        UNICODE_CI.compared(F.col("key")).alias("key")
    )
    assert salted_join(skewed_df, lookup_df, ["key"], min_piece_rows=10).count() == 499


def test_mysql_migration_keeps_first_colliding_key_and_matching_child_rows(
    shop, target, folder
):
    migration = migrate_linked(shop, target, folder.path, "pg_to_mysql")
    assert_rows_equal(target.read("shops"), [("é", 1), ("a", 2)])
    assert_rows_equal(target.read("sales"), [("A",), ("A",), ("a",), ("E",), (None,)])
    rejected = [
        ("A", ["key_collision"], ("a",)),
        ("e", ["key_collision"], ("é",)),
        ("a ", ["key_collision"], ("a",)),
    ]
    quarantine_df = migration.conversion.quarantine("shops").select(
        "code", "rejection_reasons", "collides_with"
    )
    assert_rows_equal(quarantine_df, [*rejected, ("a", ["duplicate_key"], None)])
    assert (
        "CHARSET=utf8mb4 COLLATE=utf8mb4_unicode_ci"
        in (migration.conversion.folder / "schema.sql").read_text()
    )

    outcomes_df = get_parent_outcomes(
        migration, "sales", *shop.spec("sales").foreign_keys
    ).drop("row_no")
    collisions = [
        ("A", "collision", ("a",), 2, 0),
        ("e", "collision", ("é",), 0, 0),
        ("a ", "collision", ("a",), 0, 0),
    ]
    assert_rows_equal(
        outcomes_df,
        [("é", "loaded", ("é",), 0, 1), ("a", "loaded", ("a",), 1, 3), *collisions],
    )
    target.append("shops", table(target.spark, "code string, row_no int", ("É", 9)))
    with pytest.raises(VerificationError, match="a broken key in shops"):
        require_sound_keys(migration)


def test_explicit_collation_overrides_engine_default_and_is_replayed(
    shop, target, folder
):
    migration = migrate_linked(shop, target, folder.path, "pg_to_mysql", "utf8mb4_bin")
    assert [
        result.loaded_rows for result in replay(migration.folder.path, target).results
    ] == [4, 4]
    assert (
        "COLLATE=utf8mb4_bin"
        in (migration.conversion.folder / "schema.sql").read_text()
    )
    with pytest.raises(MigrationError, match="no collation klingon"):
        migrate_linked(shop, target, folder.path, "pg_to_mysql", "klingon")


def test_rejection_cascades_through_foreign_keys_under_collation(spark, target, folder):
    valid_rows = [("boss", "BOSS"), ("aide", "Boss ")]
    staff_df = table(
        spark,
        "name string, mentor string",
        *valid_rows,
        ("ann", "gone"),
        ("bob", "ANN"),
        ("cy", "Böb"),
    )
    spec = TableSpec(("name",), (ForeignKey(("mentor",), "staff", ("name",)),))
    migrate_linked(
        Database({"staff": staff_df}, {"staff": spec}),
        target,
        folder.path,
        "pg_to_mysql",
    )
    assert_rows_equal(target.read("staff"), valid_rows)


def test_direct_copy_rejects_colliding_keys(shop, target, folder):
    (load_result,) = copy_database(shop, target, folder.path, tables=["shops"])
    assert (
        load_result.rows_after,
        load_result.rows_rejected,
        target.definition("shops").collation,
    ) == (2, 4, UNICODE_CI.name)
    assert_rows_equal(target.read("shops"), [("é", 1), ("a", 2)])
