"""End-to-end migration tests on a small shop database with synthetic malformed values."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tableferry.errors import (
    STATEMENT_ERRORS,
    MigrationError,
    MissingInputError,
    VerificationError,
)
from tableferry.migration import integrity, repair
from tableferry.migration.direct_copy import copy_database
from tableferry.migration.ledger import Ledger
from tableferry.migration.loading import Loader, verify_row_counts
from tableferry.migration.migrate import migrate, replay
from tableferry.migration.refine import PlanAttemptsExhausted, refine_migration
from tableferry.migration.transforms import apply_transforms
from tableferry.model import Database, ForeignKey, TableDefinition, TableSpec
from tableferry.operators.keys import add_surrogate_key
from tableferry.plans.advisors import ModelAdvisor
from tableferry.plans.checking import check_plan
from tableferry.plans.plan import ColumnPlan, MigrationPlan, TablePlan
from tableferry.plans.routes import ROUTES
from tableferry.sinks.folder import BatchFileTarget, FolderTarget
from tests.helpers import assert_rows_equal, table


@pytest.fixture
def shop(spark):
    shops_df = table(
        spark,
        "code string, open int",
        ("01", 1),
        ("02", 7),
        ("", 0),
        ("03", 0),
        ("03", 0),
    )
    sales_df = table(
        spark,
        "shop_code string, `2024 total` string",
        ("01", " 5 "),
        ("01", "x"),
        ("02", "1"),
        ("9" * 60, ""),
        (None, "2"),
    )
    specs = {
        "shops": TableSpec(("code",), kinds={"open": "boolean"}),
        "day sales": TableSpec(
            foreign_keys=(ForeignKey(("shop_code",), "shops", ("code",)),),
            kinds={"2024 total": "integer"},
        ),
    }
    return Database({"day sales": sales_df, "shops": shops_df}, specs)


@pytest.fixture
def work_dir(tmp_path):
    return str(tmp_path / "work")


def test_rejected_rows_are_quarantined_with_their_reasons(shop, target, work_dir):
    migration = migrate("sqlite_to_pg", shop, target, work_dir)
    assert_rows_equal(
        migration.report(), [("shops", 1, 5, 2, 3), ("day sales", 2, 5, 2, 3)]
    )
    assert_rows_equal(target.read("shops"), [("01", True), ("03", False)])
    assert_rows_equal(target.read("day sales"), [("01", 5), (None, 2)])
    rejected_shops = [
        ("02", None, ["malformed:open"], '{"open":7}'),
        (None, False, ["null_key:code"], "{}"),
        ("03", False, ["duplicate_key"], None),
    ]
    assert_rows_equal(migration.conversion.quarantine("shops"), rejected_shops)
    reasons_df = migration.conversion.quarantine("day sales").select(
        "shop_code", F.explode("rejection_reasons")
    )
    assert_rows_equal(
        reasons_df,
        [
            ("01", "malformed:2024 total"),
            ("02", "no_parent:shop_code"),
            ("9" * 60, "no_parent:shop_code"),
        ],
    )
    assert (migration.folder / "SUCCESS").exists()


@pytest.mark.parametrize("route", ROUTES)
def test_replay_reproduces_target_on_every_route(
    spark, shop, target, work_dir, tmp_path, route
):
    original = migrate(route, shop, target, work_dir)
    replayed = replay(
        original.folder.path, FolderTarget(spark, str(tmp_path / "second"))
    )
    assert (replayed.plan, replayed.results) == (original.plan, original.results)
    for name, df in original.database().tables.items():
        assert replayed.target.definition(name) == target.definition(name)
        assert_rows_equal(replayed.target.read(name), df)


def test_replay_into_populated_target_does_not_duplicate_rows(shop, target, work_dir):
    original = migrate("pg_to_bigquery", shop, target, work_dir)
    assert replay(original.folder.path, target).results == original.results


@pytest.mark.parametrize("lost", ["config.json", "plan.json", "snapshot/manifest.json"])
def test_replay_fails_when_required_file_is_missing(shop, target, work_dir, lost):
    migration_dir = migrate(
        "sqlite_to_pg", shop.only(["shops"]), target, work_dir
    ).folder.path
    Path(migration_dir, lost).unlink()
    with pytest.raises(MissingInputError, match=lost):
        replay(migration_dir, target)


@pytest.mark.parametrize(
    ("route", "fragments"),
    [
        (
            "sqlite_to_pg",
            [
                '"code" VARCHAR(120) NOT NULL',
                '"shop_code" VARCHAR(120)',
                '"open" BOOLEAN',
                'REFERENCES "shops"',
            ],
        ),
        (
            "pg_to_mysql",
            [
                "`code` VARCHAR(110) NOT NULL",
                "`shop_code` VARCHAR(110)",
                "`open` TINYINT(1)",
                "`2024 total` INT",
            ],
        ),
        (
            "sqlite_to_spanner",
            [
                "CREATE TABLE `day_sales`",
                "`col_2024_total` INT64",
                ") PRIMARY KEY (`generated_id`)",
            ],
        ),
    ],
)
def test_saved_schema_uses_target_dialect(shop, target, work_dir, route, fragments):
    ddl = (
        migrate(route, shop, target, work_dir).conversion.folder / "schema.sql"
    ).read_text()
    assert [fragment for fragment in fragments if fragment not in ddl] == []
    assert ("FOREIGN KEY" in ddl) == ROUTES[route].engine.keeps_foreign_keys


def test_text_key_gets_indexable_type(spark, target, work_dir):
    source = Database(
        {"t": table(spark, "title string, body string", ("a", "b"))},
        {"t": TableSpec(("title",))},
    )
    column_plans = (
        migrate("pg_to_mysql", source, target, work_dir).plan.table("t").columns
    )
    assert [column_plan.native_type for column_plan in column_plans] == [
        "VARCHAR(255)",
        "TEXT",
    ]


def test_long_key_widens_column_or_is_quarantined(spark, target, work_dir):
    tables = {
        name: table(spark, "title string", ("a",), ("b" * n,))
        for name, n in (("fits", 300), ("over", 800))
    }
    source = Database(tables, dict.fromkeys(tables, TableSpec(("title",))))
    migration = migrate("pg_to_mysql", source, target, work_dir)
    assert [target.definition(name).native_types["title"] for name in tables] == [
        "VARCHAR(300)",
        "VARCHAR(768)",
    ]
    assert [result.rejected_rows for result in migration.results] == [0, 1]
    assert_rows_equal(
        migration.conversion.quarantine("over").select("rejection_reasons"),
        [(["too_long:title"],)],
    )
    loads = copy_database(source, target, work_dir)
    assert [(load.rows_after, load.rows_rejected) for load in loads] == [(2, 0), (1, 1)]
    assert [target.definition(name).native_types["title"] for name in tables] == [
        "VARCHAR(300)",
        "VARCHAR(768)",
    ]


def test_ledger_skips_replay_but_reloads_changed_source(
    spark, target, folder, work_dir
):
    ledger = Ledger(folder / "ledger")
    for value in (1, 2):
        source = Database({"t": table(spark, "n int", (value,))})
        migration = migrate("sqlite_to_pg", source, target, work_dir, ledger=ledger)
        assert_rows_equal(target.read("t"), [(value,)])
    location_before = target.location("t")
    replay(migration.folder.path, target, ledger)
    assert target.location("t") == location_before


@pytest.mark.parametrize(("primary_key", "length"), [(("id",), 400), ((), 5)])
def test_table_with_orphan_chain_is_written_once(
    spark, target, work_dir, primary_key, length
):
    staff_df = table(
        spark,
        "id bigint, boss int",
        (-1, -2),
        (-2, -1),
        *[(n + 1, n) for n in range(length)],
    )
    spec = TableSpec(primary_key, (ForeignKey(("boss",), "staff", ("id",)),))
    migration = migrate(
        "sqlite_to_pg", Database({"staff": staff_df}, {"staff": spec}), target, work_dir
    )
    assert_rows_equal(target.read("staff"), [(-1, -2), (-2, -1)])
    assert migration.conversion.folder.children() == [
        "converted",
        "quarantine",
        "schema.sql",
    ]


def test_only_rows_with_duplicate_keys_are_sorted(spark, target, work_dir, monkeypatch):
    sorted_row_counts = []

    def record_row_count(df, name):
        sorted_row_counts.append(df.count())
        return add_surrogate_key(df, name=name)

    monkeypatch.setattr(integrity, "add_surrogate_key", record_row_count)
    source = Database(
        {"t": spark.range(1000).selectExpr("greatest(id, 1) AS id")},
        {"t": TableSpec(("id",))},
    )
    assert (
        migrate("sqlite_to_pg", source, target, work_dir).results[0].rejected_rows == 1
    )
    assert sorted_row_counts == [2]


def test_nested_columns_are_preserved_only_if_target_supports_them(
    spark, target, work_dir
):
    source = Database({"t": table(spark, "tags array<struct<n: int>>", ([{"n": 1}],))})
    for route, native_type, value in [
        ("pg_to_bigquery", "ARRAY<STRUCT<`n` INT64>>", [(1,)]),
        ("pg_to_mysql", "LONGTEXT", '[{"n": 1}]'),
    ]:
        assert (
            native_type
            in (
                migrate(route, source, target, work_dir).conversion.folder
                / "schema.sql"
            ).read_text()
        )
        assert_rows_equal(target.read("t"), [(value,)])


def test_rejections_cascade_in_self_referencing_table(spark, target, work_dir):
    staff_df = table(
        spark, "id int, boss int", (1, None), (2, 1), (3, 99), (4, 3), (5, 4)
    )
    spec = TableSpec(("id",), (ForeignKey(("boss",), "staff", ("id",)),))
    migrate(
        "sqlite_to_pg", Database({"staff": staff_df}, {"staff": spec}), target, work_dir
    )
    assert_rows_equal(target.read("staff"), [(1, None), (2, 1)])


def test_spanner_route_uses_small_batches_and_iso_timestamps(spark, tmp_path, work_dir):
    df = spark.range(1200, numPartitions=1).withColumn(
        "at", F.lit("2024-03-10 02:30:00.5+01:00")
    )
    source = Database({"t": df}, {"t": TableSpec(("id",), kinds={"at": "timestamp"})})
    target = BatchFileTarget(spark, str(tmp_path / "target"))
    migration = migrate("pg_to_spanner", source, target, work_dir, csv_handoff=True)
    assert_rows_equal(target.batches("t").select("row_count"), [(500,), (500,), (200,)])
    assert (
        "2024-03-10T01:30:00.500000Z"
        in next(Path(migration.folder.path).glob("run-*/handoff/t/*.csv")).read_text()
    )


def test_load_that_drops_rows_is_marked_failed(spark, shop, tmp_path, work_dir):
    class RowDroppingTarget(FolderTarget):
        def replace(self, definition, df, batch_size):
            return super().replace(definition, df.limit(1), batch_size)

    with pytest.raises(VerificationError):
        migrate(
            "sqlite_to_pg",
            shop,
            RowDroppingTarget(spark, str(tmp_path / "target")),
            work_dir,
        )
    assert [marker.name for marker in Path(work_dir).glob("*/[SF]*")] == ["FAILED"]


@pytest.mark.parametrize(
    ("change", "fault"),
    [
        ({"source": "b"}, "the column a would be lost"),
        ({"steps": ("polish",)}, "no step polish"),
        ({"reader": "money"}, "no reader money"),
        ({"name": "b"}, "no key column t.a"),
        ({"native_type": "INT); DROP TABLE t"}, "is not a type"),
    ],
)
def test_invalid_plan_is_rejected(change, fault):
    plan = MigrationPlan(
        "mysql",
        (TablePlan("t", "t", (replace(ColumnPlan("a", "a"), **change),), ("a",)),),
    )
    with pytest.raises(MigrationError, match=fault):
        check_plan(plan, {"t": ["a"]})


def test_only_tables_verified_under_the_same_plan_are_skipped(spark, target, folder):
    def run_load(plan_label, b_df):
        loader = Loader(
            target, workers=1, ledger=Ledger(folder / "ledger"), plan_label=plan_label
        )
        return [
            load.action
            for load in loader.load_database(Database({"a": spark.range(3), "b": b_df}))
        ]

    df = spark.range(5).selectExpr("nullif(id, 0) AS id")
    with pytest.raises(STATEMENT_ERRORS):
        run_load("first", df.selectExpr("if(id < 4, id, raise_error('stop')) AS id"))
    assert run_load("first", df) == ["skipped", "loaded"]
    assert run_load("first", df) == ["skipped", "skipped"]
    target.append("b", df)
    assert run_load("first", df) == ["skipped", "loaded"]
    assert run_load("second", df) == run_load("first", df) == ["loaded", "loaded"]
    assert_rows_equal(target.read("b"), df)


def test_loader_omits_defined_table_without_data(spark, target):
    df = spark.range(2)
    loads = Loader(target).load(
        [TableDefinition(name, df.schema) for name in "ab"], {"b": df}
    )
    assert [(load.table_name, load.rows_after) for load in loads] == [("b", 2)]
    assert_rows_equal(
        verify_row_counts({"a": 0, "b": 2}, target),
        [("a", 0, None, "unreadable", False), ("b", 2, 2, "match", False)],
    )


def test_direct_copy_loads_selected_tables_and_resumes(spark, shop, target, work_dir):
    visits_df = table(
        spark, "at timestamp, paid boolean", (datetime(2024, 1, 1, 8, tzinfo=UTC), True)
    )
    source = Database({**shop.tables, "visits": visits_df}, shop.specs)
    with pytest.raises(MissingInputError, match="no table visits"):
        copy_database(source, target, work_dir, tables=["visits"], skip_schema=True)
    copy_database(source, target, work_dir, tables=["visits"], zone="+02:00")
    assert_rows_equal(target.read("visits"), [(datetime(2024, 1, 1, 10), 1)])
    assert target.definition("visits").native_types == {
        "at": "DATETIME(6)",
        "paid": "TINYINT(1)",
    }
    assert not target.exists("shops")
    actions = {
        load.table_name: load.action
        for load in copy_database(source, target, work_dir, zone="+02:00")
    }
    assert actions == {"visits": "skipped", "shops": "loaded", "day sales": "loaded"}
    assert (
        target.definition("shops").primary_key,
        target.definition("day sales").foreign_keys,
    ) == (("code",), ())


@pytest.mark.parametrize("length", [1, 2000])
def test_direct_copy_validates_each_row_independently(spark, target, work_dir, length):
    df = table(spark, "code string", ("a",), (None,), ("b" * length,))
    (load,) = copy_database(
        Database({"t": df}, {"t": TableSpec(("code",))}), target, work_dir
    )
    assert_rows_equal(target.read("t"), [("a",), ("b",)] if length == 1 else [("a",)])
    assert load.rows_after + load.rows_rejected == 3


def test_direct_copy_reloads_when_source_grows(spark, target, work_dir):
    loads = [
        copy_database(Database({"t": spark.range(size)}), target, work_dir)[0]
        for size in (3, 3, 4)
    ]
    assert [(load.action, load.rows_after) for load in loads] == [
        ("loaded", 3),
        ("skipped", 3),
        ("loaded", 4),
    ]


def test_resume_by_key_appends_each_missing_row_once(spark, target):
    partial_df = table(
        spark, "id int, text string", (1, "changed"), (1, "twice"), (None, "no id")
    )
    target.replace(TableDefinition("t", partial_df.schema), partial_df)
    source_df = table(spark, "id int, text string", (1, "a"), (2, "b"))
    assert [repair.resume_rows(source_df, target, "t", ["id"]) for _ in range(2)] == [
        1,
        0,
    ]
    assert_rows_equal(target.read("t"), [*partial_df.collect(), (2, "b")])


def test_resume_without_key_restores_all_duplicates(spark, target):
    partial_df = table(spark, "text string", ("a",), ("surplus",))
    target.replace(TableDefinition("t", partial_df.schema), partial_df)
    source_df = table(spark, "text string", *[("a",)] * 24, *[(None,)] * 10, ("b",))
    report_df = repair.resume_rows_keyless(source_df, target, "t", copies_per_piece=5)
    assert_rows_equal(report_df, [("a", 24, 1, 23), (None, 10, 0, 10), ("b", 1, 0, 1)])
    assert_rows_equal(repair.resume_rows_keyless(source_df, target, "t"), [])
    assert_rows_equal(target.read("t"), [*source_df.collect(), ("surplus",)])


def test_sync_preserves_matching_rows_and_is_idempotent(spark, target):
    schema = "id int, text string, stamp string"
    drifted_df = table(
        spark,
        schema,
        (1, None, "old"),
        (2, "B", "old"),
        (3, "c", "old"),
        (3, "c", "old"),
        (None, "x", "old"),
    )
    target.replace(TableDefinition("t", drifted_df.schema), drifted_df)
    source_df = table(
        spark,
        schema,
        (1, None, "new"),
        (2, "b", "new"),
        (3, "c", "new"),
        (4, "d", "new"),
    )
    expected_actions = [
        (1, "keep", 1),
        (2, "replace", 1),
        (3, "replace", 2),
        (4, "insert", 0),
        (None, "delete", 1),
    ]
    assert_rows_equal(
        repair.sync_target(source_df, target, "t", ["id"], ["text"]), expected_actions
    )
    assert_rows_equal(
        repair.sync_target(source_df, target, "t", ["id"], ["text"]),
        [(key, "keep", 1) for key in (1, 2, 3, 4)],
    )
    assert_rows_equal(
        target.read("t"), [(1, None, "old"), *source_df.filter("id > 1").collect()]
    )


def test_failed_transform_is_not_published_and_fails_the_run(spark, target):
    transforms = {
        "bad": lambda df: df.selectExpr("if(id < 9, id, raise_error('nine')) AS id"),
        "good": lambda df: df.selectExpr("least(id, 6) AS id"),
    }
    report_df = apply_transforms(
        Database(dict.fromkeys(["bad", "good", "plain"], spark.range(10))),
        transforms,
        target,
    )
    assert_rows_equal(
        report_df.drop("error_text"),
        [
            ("bad", False, 10, 0, 0),
            ("good", True, 10, 10, 3),
            ("plain", True, 10, 10, 0),
        ],
    )
    assert "nine" in report_df.filter("NOT succeeded").first().error_text
    assert sorted(target.database().tables) == ["good", "plain"]
    assert [marker.name for marker in Path(target.root.path).glob("_runs/*/[SF]*")] == [
        "FAILED"
    ]


def test_refinement_relaxes_plan_until_all_rows_load(shop, target, work_dir):
    migration, trials = refine_migration("sqlite_to_pg", shop, target, work_dir)
    assert len(trials) == 3
    assert [
        (result.loaded_rows, result.rejected_rows) for result in migration.results
    ] == [(5, 0), (5, 0)]
    assert replay(migration.folder.path, target).results == migration.results


def test_model_advisor_receives_failures_and_cannot_target_other_tables(
    spark, target, work_dir
):
    prompts = []

    def fake_model(prompt):
        """Record the prompt and return a synthetic model response."""
        prompts.append(prompt)
        plan = json.loads(prompt[prompt.index("{") :])["latest_plan"]
        plan["tables"][0]["name"] = "payroll" if len(prompts) == 2 else "t"
        plan["tables"][0]["columns"][0].update(
            reader="integer", steps=["null_broad"] if "malformed:n" in prompt else []
        )
        return (
            "I would rather not."
            if len(prompts) == 1
            else f"Here it is:\n```json\n{json.dumps(plan)}\n```"
        )

    source = Database({"t": table(spark, "n string", ("1",), ("N/A",))})
    _, trials = refine_migration(
        "sqlite_to_pg", source, target, work_dir, advisor=ModelAdvisor(fake_model)
    )
    assert [bool(trial.error) for trial in trials] == [True, True, False, False]
    assert trials[2].findings == [("t", "malformed:n", 1, '{"n":"N/A"}')]
    assert_rows_equal(target.read("t"), [(1,), (None,)])
    assert not target.exists("payroll")


def test_trial_counts_all_duplicate_key_rows_but_not_children_of_invalid_parents(
    shop, target, work_dir
):
    with pytest.raises(PlanAttemptsExhausted) as exc_info:
        refine_migration(
            "sqlite_to_pg",
            shop,
            target,
            work_dir,
            advisor=lambda context, _: context.draft,
            max_attempts=1,
        )
    history_df = exc_info.value.history.drop("error_text")
    assert_rows_equal(
        history_df,
        [
            (1, "shops", "failed", 4, None, None),
            (1, "day sales", "failed", 2, None, None),
        ],
    )
    (log_path,) = Path(work_dir).glob("*/attempts/*.json")
    assert (
        "shops: duplicate_key in 2 rows" in json.loads(log_path.read_text())["problem"]
    )


def test_refinement_stops_at_max_attempts_without_modifying_target(
    shop, target, work_dir
):
    with pytest.raises(MigrationError, match="in 2 attempts"):
        refine_migration(
            "sqlite_to_pg",
            shop,
            target,
            work_dir,
            advisor=lambda context, _: context.draft,
            max_attempts=2,
        )
    assert not target.exists("shops")
