"""Tests for tracing quarantined rows to the root cause of their rejection."""

from __future__ import annotations

from tableferry.migration.linked import migrate_linked
from tableferry.migration.migrate import migrate
from tableferry.migration.root_causes import trace_rejections
from tableferry.model import Database, ForeignKey, TableSpec
from tests.helpers import assert_rows_equal, table


def test_traces_rows_across_tables_and_key_variants_to_malformed_or_missing_parent(
    spark, target, folder
):
    # Synthetic data: one region has a malformed date, and one has a duplicate key.
    regions = [("north", "2020-01-01"), ("north", "2021-01-01"), ("south", "some day")]
    shops = [(1, "North"), (2, "SOUTH"), (3, "west"), (4, None)]
    sales = [
        (1, None),
        (2, None),
        (2, None),
        (3, "north"),
        (3, "Soúth"),
        (9, "south"),
        (None, None),
    ]
    tables = {
        "regions": table(spark, "code string, opened string", *regions),
        "shops": table(spark, "id bigint, region string", *shops),
        "sales": table(spark, "shop int, steps string", *sales),
    }
    sales_foreign_keys = ForeignKey(("shop",), "shops", ("id",)), ForeignKey(
        ("steps",), "regions", ("code",)
    )
    specs = {
        "regions": TableSpec(("code",), kinds={"opened": "date"}),
        "shops": TableSpec(("id",), (ForeignKey(("region",), "regions", ("code",)),)),
        "sales": TableSpec(foreign_keys=sales_foreign_keys),
    }
    causes = trace_rejections(
        migrate("pg_to_mysql", Database(tables, specs), target, folder.path)
    )
    (reason,) = (
        causes.migration.conversion.quarantine("regions")
        .filter("code = 'south'")
        .first()
        .rejection_reasons
    )
    south = ("regions", "south", reason)
    west = ("regions", "west", "absent")
    assert_rows_equal(
        causes.rows("shops").select("id", "root_cause"),
        [(2, (*south, 1)), (3, (*west, 1))],
    )
    expected = [(2, None, (*south, 2))] * 2 + [
        (3, "north", (*west, 2)),
        (3, "Soúth", (*south, 1)),
    ]
    assert_rows_equal(
        causes.rows("sales").select("shop", "steps", "root_cause"),
        [*expected, (9, "south", (*south, 1))],
    )
    assert_rows_equal(
        causes.summary(),
        [(*south, 5, ["sales", "shops"], 2), (*west, 2, ["sales", "shops"], 2)],
    )


def test_duplicate_or_colliding_key_does_not_mask_root_cause_of_deduplicated_row(
    spark, target, folder
):
    rows = [("a", "gone"), ("B", "a"), ("B", "a"), ("b", None), ("c", "b")]
    spec = TableSpec(("name",), (ForeignKey(("boss",), "staff", ("name",)),))
    source = Database(
        {"staff": table(spark, "name string, boss string", *rows)}, {"staff": spec}
    )
    causes = trace_rejections(
        migrate_linked(source, target, folder.path, "pg_to_mysql")
    )
    expected = [
        (name, ("staff", "gone", "absent", depth))
        for depth, name in enumerate("aBc", 1)
    ]
    assert_rows_equal(causes.rows("staff").select("name", "root_cause"), expected)


def test_valid_database_has_no_root_causes_with_or_without_foreign_keys(
    spark, target, folder
):
    staff_df = table(spark, "id bigint, boss bigint", (1, 2), (2, 1), (3, None))
    for foreign_keys in [(ForeignKey(("boss",), "staff", ("id",)),), ()]:
        source = Database(
            {"staff": staff_df}, {"staff": TableSpec(("id",), foreign_keys)}
        )
        assert_rows_equal(
            trace_rejections(migrate_linked(source, target, folder.path)).summary(), []
        )
