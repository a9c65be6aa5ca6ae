"""Tests for multi-hop migrations: snapshot storage and column drift measurement."""

from __future__ import annotations

import gzip

from tableferry.migration.hops import measure_column_drift, migrate_through
from tableferry.model import Database
from tests.helpers import assert_rows_equal, table


def test_hop_stores_snapshot_as_compressed_csv(spark, target, tmp_path):
    df = table(spark, "id bigint, note string", (1, "two\nlines"), (2, None)).coalesce(
        1
    )
    (migration,) = migrate_through(
        Database({"t": df}), [("sqlite_to_pg", target)], str(tmp_path / "work")
    )
    (file,) = tmp_path.glob("work/*/snapshot/t/part-*")
    assert gzip.decompress(file.read_bytes()) == b'id,note\n1,"two\nlines"\n2,\n'
    assert_rows_equal(migration.target.read("t"), df)


def test_only_changed_columns_are_shuffled(spark, spread_out, capsys):
    source_df = spark.range(100).selectExpr(
        "id",
        "sha2(string(id), 256) AS payload",
        "int(nullif(id, 7)) AS widened",
        "if(id < 3, '', 'x') AS note",
    )
    target_df = source_df.selectExpr(
        "id", "payload", "bigint(widened) AS widened", "nullif(note, '') AS note"
    )
    drift_df = measure_column_drift(source_df, target_df, ["id"])
    drift_df.explain("formatted")
    shuffles = "".join(
        node
        for node in capsys.readouterr().out.split("\n\n")
        if "hashpartitioning" in node
    )
    assert "note" in shuffles
    assert "payload" not in shuffles and "widened" not in shuffles
    assert_rows_equal(
        drift_df, [("payload", 100, 0, 0), ("widened", 100, 1, 0), ("note", 100, 3, 3)]
    )


def test_detects_values_swapped_between_rows_or_reordered_in_arrays(spark):
    schema = "id int, `a.b` string, items array<int>, zero double"
    source_df = table(
        spark, schema, (1, "x", [1, None], 0.0), (2, None, [], float("nan"))
    )
    target_df = table(
        spark, schema, (1, None, [None, 1], -0.0), (2, "x", [], float("nan"))
    )
    assert_rows_equal(
        measure_column_drift(source_df, target_df, ["id"]),
        [("a.b", 2, 1, 2), ("items", 2, 0, 1), ("zero", 2, 0, 0)],
    )


def test_null_keys_are_unmatched_and_empty_tables_have_no_drift(spark):
    df = table(spark, "id int, note string", (1, "x"), (None, "y"))
    assert_rows_equal(measure_column_drift(df, df, ["id"]), [("note", 2, 0, 1)])
    assert_rows_equal(
        measure_column_drift(df.limit(0), df.limit(0), ["id"]), [("note", 0, 0, 0)]
    )
