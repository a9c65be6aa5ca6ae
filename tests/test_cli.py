"""End-to-end CLI tests, from a SQLite source to validated query results."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime

import pytest

from tableferry.cli import main
from tableferry.sinks.folder import FolderTarget
from tests.helpers import assert_rows_equal, create_sqlite_file, table


@pytest.fixture
def run(spark, tmp_path):
    script = """
        CREATE TABLE shops (code TEXT PRIMARY KEY, since DATE, staff INTEGER);
        INSERT INTO shops VALUES ('0040', '1999-12-31', 3), ('0041', NULL, 'many');"""
    create_sqlite_file(tmp_path / "shops.db", script)
    return lambda command: main(
        [arg.replace("HERE", str(tmp_path)) for arg in command.split()], spark
    )


def test_migrate_replay_and_validate(spark, run, tmp_path):
    endpoint_args = "--source sqlite:HERE/shops.db --target folder:HERE/one"
    assert (
        run(
            f"migrate --route sqlite_to_pg {endpoint_args} --work-dir HERE/work --root-causes"
        )
        == 0
    )
    (migration_dir,) = (tmp_path / "work").iterdir()
    assert_rows_equal(spark.read.parquet(str(migration_dir / "root_causes")), [])
    assert (
        run(
            f"replay --migration-dir HERE/work/{migration_dir.name} --target folder:HERE/two"
        )
        == 0
    )
    assert_rows_equal(
        FolderTarget(spark, str(tmp_path / "two")).read("shops"),
        [("0040", date(1999, 12, 31), 3)],
    )

    validate_cmd = "validate --route sqlite_to_pg --source sqlite:HERE/shops.db --target folder:HERE/two --queries HERE/"
    (tmp_path / "kept.sql").write_text(
        "-- the year\nSELECT strftime('%Y', since) FROM shops WHERE staff = 3;\n"
    )
    (tmp_path / "lost.csv").write_text(
        "question_id,source_query\n7,SELECT count(*) FROM shops\n"
    )
    assert run(validate_cmd + "kept.sql") == 0
    assert run(validate_cmd + "lost.csv --report HERE/report.json") == 1
    report_df = spark.read.json(str(tmp_path / "report.json"))
    assert_rows_equal(
        report_df.select("question_id", "status"), [("7", "exhausted_retry")]
    )


def test_export_and_copy_with_declared_keys(spark, run, tmp_path):
    (tmp_path / "specs.json").write_text(
        json.dumps({"shops": {"primary_key": ["staff"]}})
    )
    assert (
        run(
            "export --source sqlite:HERE/shops.db --output HERE/snapshot --specs HERE/specs.json"
        )
        == 0
    )
    assert (
        run(
            "copy --source snapshot:HERE/snapshot --target folder:HERE/copy --work-dir HERE/work"
        )
        == 0
    )
    target = FolderTarget(spark, str(tmp_path / "copy"))
    assert (target.count("shops"), target.definition("shops").primary_key) == (
        2,
        ("staff",),
    )


def test_migrate_reads_snapshot_in_place_and_replay_resumes(spark, run, tmp_path):
    load_args = "--target folder:HERE/target --ledger HERE/ledger"
    assert run("export --source sqlite:HERE/shops.db --output HERE/snapshot") == 0
    assert (
        run(
            f"migrate --route sqlite_to_mysql --source snapshot:HERE/snapshot --work-dir HERE/work {load_args}"
        )
        == 0
    )
    (migration_dir,) = (tmp_path / "work").iterdir()
    assert not (migration_dir / "snapshot").exists()
    assert (
        run(f"replay --migration-dir HERE/work/{migration_dir.name} {load_args}") == 0
    )
    assert [version.name for version in (tmp_path / "target" / "shops").iterdir()] == [
        "v00001"
    ]


def test_validate_tries_candidate_queries_with_csv_source_and_parquet_target(
    spark, run, tmp_path
):
    (tmp_path / "t.csv").write_text("at,raw\n2024-03-10 02:30:00,00ff\n")
    typed_df = table(
        spark,
        "at timestamp, raw binary",
        (datetime(2024, 3, 10, 2, 30, tzinfo=UTC), b"\x00\xff"),
    )
    typed_df.write.parquet(str(tmp_path / "typed" / "u.parquet"))
    query_row = (1, "SELECT * FROM t", ["SELECT * FROM t", "SELECT * FROM u"])
    queries_df = table(
        spark,
        "question_id int, source_query string, candidates array<string>",
        query_row,
    )
    queries_df.write.parquet(str(tmp_path / "queries.parquet"))
    endpoint_args = "--source csv:HERE --target parquet:HERE/typed"
    assert (
        run(
            f"validate --route pg_to_mysql {endpoint_args} --queries HERE/queries.parquet"
        )
        == 0
    )
    assert (
        run(
            f"validate --route pg_to_mysql {endpoint_args} --queries HERE/queries.parquet --max-attempts 1"
        )
        == 1
    )


def test_discover_key_then_stream_and_sync(spark, run, tmp_path, capsys):
    for name, rows in {
        "old": [(1, "a"), (2, "A"), (3, "a")],
        "new": [(1, "a"), (2, "b"), (4, "A")],
    }.items():
        table(spark, "n int, code string", *rows).write.parquet(
            str(tmp_path / name / "t.parquet")
        )
    assert run("keys --source parquet:HERE/old") == 0
    assert "|t|n|1|true|" in capsys.readouterr().out.replace(" ", "")
    assert (
        run(
            "stream --source parquet:HERE/old --target folder:HERE/copy --work-dir HERE/work --batch-rows 2"
        )
        == 0
    )
    sync_cmd = "sync --source parquet:HERE/new --target folder:HERE/copy"
    assert run(sync_cmd) == 1
    for key in ("n", "code"):
        (tmp_path / f"{key}.json").write_text(json.dumps({"t": {"primary_key": [key]}}))
    assert run(f"{sync_cmd} --specs HERE/n.json") == 0
    assert_rows_equal(FolderTarget(spark, str(tmp_path / "copy")).read("t"), rows)
    copy_cmd = "copy --source parquet:HERE/new --specs HERE/code.json --target folder:HERE/mysql --work-dir HERE/work"
    assert (run(copy_cmd), run(f"{copy_cmd} --collation utf8mb4_bin")) == (1, 0)


def test_unknown_table_prints_error_and_exits_nonzero(run, capsys):
    assert (
        run(
            "export --source sqlite:HERE/shops.db --tables stores --output HERE/snapshot"
        )
        == 1
    )
    assert "the source has no table stores" in capsys.readouterr().err
