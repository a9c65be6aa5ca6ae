"""Tests for CSV files, snapshots and the underlying storage layer. The corrupted files are synthetic."""

from __future__ import annotations

import csv
import math
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import product
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tableferry.errors import (
    STATEMENT_ERRORS,
    MigrationError,
    MissingInputError,
    VerificationError,
)
from tableferry.model import Database, ForeignKey, TableSpec
from tableferry.session import session_settings
from tableferry.snapshots.csv_files import read_csv, write_csv
from tableferry.snapshots.snapshot import export_snapshot, open_snapshot
from tableferry.sources.csv_folder import read_csv_folder
from tableferry.sources.deliveries import parse_csv_records, read_deliveries
from tableferry.sources.split_csv import read_data_records
from tableferry.storage import create_scratch_folder, get_shared_folder, unescaped
from tests.helpers import assert_rows_equal, table

EDGE_CASE_TEXT = st.none() | st.lists(
    st.sampled_from([*' \t\r\n",\\#\x00aé🥣', "\\N", "NULL"]), max_size=4
).map("".join)


def round_trip_csv(df, folder):
    path = folder.fresh("csv").path
    assert write_csv(df, path) == df.count()
    return read_csv(df.sparkSession, path, df.schema)


@pytest.mark.parametrize("width", [1, 3])
@given(data=st.data())
def test_csv_round_trips_arbitrary_text(spark, folder, width, data):
    values = data.draw(st.lists(st.tuples(*[EDGE_CASE_TEXT] * width), min_size=150))
    df = table(spark, ", ".join(f"c{i} string" for i in range(width)), *values)
    assert_rows_equal(round_trip_csv(df, folder), values)


def test_csv_round_trips_all_short_special_character_sequences(spark, folder):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(' \r\n",\\\x00N', repeat=length)
    ]
    values = list(zip(texts, reversed(texts)))
    assert_rows_equal(
        round_trip_csv(table(spark, "a string, b string", *values), folder), values
    )


def test_csv_round_trips_all_data_types(spark, folder):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 123_456)
    values_by_type = {
        "double": [math.nan, -math.inf, 5e-324],
        "decimal(38,10)": [Decimal("1e-10"), Decimal(0), Decimal("9" * 28)],
        "date": [date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)],
        "timestamp": [
            dst_gap_time.replace(tzinfo=UTC),
            datetime(1, 1, 2, tzinfo=UTC),
            None,
        ],
        "timestamp_ntz": [dst_gap_time, None, None],
        "binary": [b"", b"\x00\xff", None],
        "array<string>": [[], [None, "", '"\n'], None],
        "map<string,double>": [{"a": math.inf}, {"": None}, {}],
        "struct<at: timestamp, raw: binary>": [
            {"at": dst_gap_time.replace(tzinfo=UTC), "raw": b"a"},
            {},
            None,
        ],
    }
    schema = ", ".join(
        f"c{i} {data_type}" for i, data_type in enumerate(values_by_type)
    )
    df = table(
        spark, schema, *zip(*values_by_type.values()), [None] * len(values_by_type)
    )
    df = df.toDF(*[f' "{name}", a.b ' for name in df.columns])
    assert_rows_equal(round_trip_csv(df, folder), df)


def test_csv_is_quoted_only_where_needed(spark, tmp_path):
    df = table(
        spark, "a string, b string", ("plain", None), ("", 'say "hi"'), ("\\N", "a,b")
    )
    write_csv(df.coalesce(1), str(tmp_path / "out"))
    assert (
        next(tmp_path.glob("out/*.csv")).read_text()
        == 'a,b\nplain,\n"","say ""hi"""\n\\N,"a,b"\n'
    )


@pytest.fixture
def shop(spark):
    tables = {
        "_items/[1]": table(spark, "id int, name string", (1, ""), (1, None)),
        "empty": table(spark, "id int"),
    }
    return Database(
        tables,
        {"empty": TableSpec(("id",), (ForeignKey(("id",), "_items/[1]", ("id",)),))},
    )


@pytest.mark.parametrize("file_format", ["csv", "csv.gz", "csv.lz4", "parquet"])
def test_snapshot_preserves_schemas_and_keys(spark, shop, folder, file_format):
    export_snapshot(shop, folder.path, file_format, measures=["null_cells"])
    snapshot = open_snapshot(spark, folder.path)
    assert_rows_equal(
        snapshot.verify(), [("_items/[1]", 2, 2, 1, 2, 2), ("empty", 0, 1, 0, 2, 2)]
    )
    assert snapshot.database().spec("empty") == shop.spec("empty")
    assert_rows_equal(
        snapshot.profile(["null_cells"]),
        snapshot.profile(["null_cells", "total_rows"]).drop("total_rows"),
    )


def test_export_does_not_overwrite_existing_snapshot(shop, folder):
    export_snapshot(shop, folder.path)
    with pytest.raises(STATEMENT_ERRORS, match="already exists"):
        export_snapshot(shop, folder.path)


@pytest.mark.parametrize(
    ("stray_file", "error"),
    [
        ("id\n5\n", VerificationError),
        ("other\n5\n", STATEMENT_ERRORS),
        ("id\nfive\n", STATEMENT_ERRORS),
    ],
)
def test_tampered_snapshot_fails_verification(shop, tmp_path, stray_file, error):
    snapshot = export_snapshot(shop, str(tmp_path))
    (tmp_path / "empty" / "part-stray.csv").write_text(stray_file)
    with pytest.raises(error):
        snapshot.verify()


def test_reading_table_without_data_files_raises(shop, tmp_path):
    snapshot = export_snapshot(shop, str(tmp_path))
    for part_file in tmp_path.glob("empty/part-*"):
        part_file.unlink()
    with pytest.raises(MissingInputError, match="no data file"):
        snapshot.read("empty")


def test_csv_folder_is_read_as_strings_with_ragged_rows_padded_or_truncated(
    spark, tmp_path
):
    (tmp_path / "codes [1].csv").write_text('a,b,c\n0040,"x\ny"\n1,2,3,4\n')
    (tmp_path / "codes [1]_cleaned.csv").write_text("a\nignored\n")
    (tmp_path / "names_cleaned.csv").write_text("name\n Zeb \n")
    tables = read_csv_folder(spark, str(tmp_path)).tables
    assert_rows_equal(tables["codes [1]"], [("0040", "x\ny", None), ("1", "2", "3")])
    assert_rows_equal(tables["names"], [(" Zeb ",)])


def use_small_blocks(spark, max_bytes):
    return session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(max_bytes),
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        },
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_is_split_across_partitions(spark, tmp_path, line_end):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product('\r\n",é', repeat=length)
    ]
    values = [
        *zip(texts, reversed(texts)),
        ('a,"b"\n' * 2000, "c" * 5000),
        *[("last", "\x00\\")] * 2,
    ]
    with (tmp_path / "notes.csv").open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([("cells", "a.b"), *values])
    with use_small_blocks(spark, 2000):
        notes_df = read_csv_folder(spark, str(tmp_path)).tables["notes"]
        assert notes_df.selectExpr("spark_partition_id()").distinct().count() > 4
        assert_rows_equal(
            notes_df, [(first or None, second or None) for first, second in values]
        )
    assert (notes_df.columns, notes_df.count()) == (["cells", "a.b"], len(values))


def test_header_is_skipped_per_file_and_mid_field_quote_is_literal(spark, tmp_path):
    (tmp_path / "first.csv").write_bytes(
        b"\n" * 12 + b'"a long\nand broken\nname",b\n5" nail,1\n\r\n2,"x\n\ny"'
    )
    (tmp_path / "second.csv").write_bytes(b"a,b\r\na,b\r\n")
    (tmp_path / "third.csv").write_bytes(b"")
    expected = [('5" nail,1',), ('2,"x\n\ny"',), ("a,b",)]
    assert_rows_equal(read_data_records(spark, str(tmp_path)), expected)
    with use_small_blocks(spark, 8):
        assert_rows_equal(read_data_records(spark, str(tmp_path)), expected)


def test_reads_all_records_with_cr_line_endings_and_part_files(spark, tmp_path):
    (tmp_path / "parts.csv").mkdir()
    contents = {
        "old.csv": b'"a",b\r1,2\r3,4\r',
        "parts.csv/0": b"a,b\r1,2\r",
        "parts.csv/1": b"a,b\n3,4\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    tables = read_csv_folder(spark, str(tmp_path)).tables
    for name in ("old", "parts"):
        assert_rows_equal(tables[name], [("1", "2"), ("3", "4")])


def test_csv_truncated_inside_quoted_field_raises(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('a,b\n1,"never closed\n2,3\n')
    with pytest.raises(MigrationError, match="ends inside a quoted cell"):
        read_csv_folder(spark, str(tmp_path))


def test_delivered_files_are_parsed_with_their_own_headers(spark, tmp_path):
    large_field = 'x""\n' * 100_000
    for name, text in {
        "one": f'a,b\r\n1,"{large_field}"\r\n\r\n5" nail\r\n',
        "two": "b,c\n2,3",
    }.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "t.csv").write_bytes(text.encode())
    records_df = parse_csv_records(
        read_deliveries(spark, str(tmp_path)), ["a", "b"]
    ).drop("folder", "file_name")
    assert_rows_equal(
        records_df,
        [
            (1, "1", large_field.replace('""', '"')),
            (2, '5" nail', None),
            (1, None, "2"),
        ],
    )


def test_read_deliveries_includes_zero_byte_files(spark, tmp_path):
    contents = {
        "empty.csv": "",
        "a+b 100%.csv": "a\n1",
        "größe #1?.csv": "",
        "[x]%20.csv": "b",
    }
    (folder := tmp_path / "first + second").mkdir()
    for name, text in {**contents, "_SUCCESS": ""}.items():
        (folder / name).write_text(text)
    files_df = read_deliveries(spark, str(tmp_path)).drop("written_at")
    assert_rows_equal(
        files_df, [(f"file:{folder}", name, text) for name, text in contents.items()]
    )


@pytest.mark.parametrize("name", ["..", "_hidden", "a/b", "a*[b]", "~2e~", "größe"])
def test_table_names_cannot_escape_their_folder(folder, name):
    (folder.named(name) / "file").write_text(name)
    assert [unescaped(child) for child in folder.children()] == [name]
    with pytest.raises(FileExistsError):
        (folder.named(name) / "file").write_text("again")


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first_path = create_scratch_folder(spark, "job").path
    second_path = create_scratch_folder(spark, "job").path
    assert first_path != second_path
    assert second_path.startswith(
        spark.conf.get("spark.checkpoint.dir", None) or get_shared_folder(spark).path
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_raises(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(MigrationError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize(("options", "files"), [({}, 1), ({"rows_per_file": 4000}, 3)])
def test_output_is_split_only_when_rows_per_file_is_set(
    spark, tmp_path, options, files
):
    spark.range(12_000, numPartitions=1).write.parquet(str(tmp_path / "small"))
    write_csv(
        spark.read.parquet(str(tmp_path / "small")), str(tmp_path / "out"), **options
    )
    assert len(list(tmp_path.glob("out/*.csv"))) == files
