"""Tests that streams and loads interrupted mid-table resume without writing duplicate rows."""

from __future__ import annotations

from dataclasses import replace
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tableferry.endpoints import open_target
from tableferry.errors import MigrationError, VerificationError
from tableferry.migration.loading import Loader
from tableferry.model import Database, TableSpec
from tableferry.streaming.database_copy import stream_database
from tests.helpers import assert_rows_equal


@pytest.fixture
def source(spark):
    keyed_df = spark.range(12, numPartitions=1).selectExpr(
        "id", "nullif(string(id % 3), '0') AS text"
    )
    return Database(
        {"keyed": keyed_df, "re peats": keyed_df.drop("id")},
        {"keyed": TableSpec(("id",))},
    )


def inject_append_failures(target, failure_points):
    """Patch ``target.append`` to fail on selected calls.

    ``failure_points`` maps a 1-based call number to the number of rows to write before raising.
    Returns a list that records the number of rows written by each call.
    """
    original_append = target.append
    call_counter = count(1)
    written_counts = []

    def flaky_append(name, rows, batch_size):
        row_limit = failure_points.get(next(call_counter))
        written_counts.append(
            original_append(
                name, rows if row_limit is None else rows.limit(row_limit), batch_size
            )
        )
        if row_limit is not None:
            raise ConnectionError("the application is lost")
        return written_counts[-1]

    target.append = flaky_append
    return written_counts


@pytest.mark.parametrize(
    "address", ["connector:json:{}/warehouse/", "sqlite:{}/own.db"]
)
def test_stream_writes_exactly_once_with_failures_before_during_and_after_commit(
    spark, source, tmp_path, address
):
    target = open_target(spark, address.format(tmp_path))
    work_dir = str(tmp_path / "work dir")
    written_counts = inject_append_failures(target, {1: 0, 2: 4, 3: 1, 7: 3, 9: 4})
    for _ in range(5):
        with pytest.raises(StreamingQueryException, match="is lost"):
            stream_database(source, target, work_dir, 4)
    assert [
        stream.action for stream in stream_database(source, target, work_dir, 4)
    ] == ["skipped", "continued"]
    assert [
        stream.action for stream in stream_database(source, target, work_dir, 4)
    ] == ["skipped", "skipped"]
    assert written_counts == [0, 4, 1, 3, 4, 4, 3, 1, 4]
    for name, df in source.tables.items():
        assert_rows_equal(target.read(name), df)


def test_replayed_batch_is_not_rewritten(source, target, tmp_path):
    source = source.only(["re peats"])
    work_dir = tmp_path / "work"
    (stream,) = stream_database(
        source,
        target,
        str(work_dir),
        5,
        convert=lambda df: df.selectExpr("int(text) AS n"),
    )
    assert (stream.action, stream.batches, stream.rows_written) == (
        "streamed",
        3,
        12,
    ) and stream.rows_per_second > 0
    files = target.files("re peats")
    for commit_file in [
        *work_dir.glob("*/progress/commits/*2*"),
        *work_dir.glob("_ledger/*/*"),
    ]:
        commit_file.unlink()
    (stream,) = stream_database(
        source,
        target,
        str(work_dir),
        5,
        convert=lambda df: df.selectExpr("int(text) AS n"),
    )
    assert (stream.action, stream.rows_written, target.files("re peats")) == (
        "continued",
        0,
        files,
    )
    with pytest.raises(MigrationError, match="other columns"):
        stream_database(source, target, str(work_dir), 5)


def test_empty_table_is_created_and_modified_target_fails_verification(
    spark, target, folder
):
    source = Database({"t": spark.range(0)})
    assert stream_database(source, target, (folder / "work").path)[0][1:5] == (
        "streamed",
        0,
        0,
        0,
    )
    target.append("t", spark.range(1))
    with pytest.raises(VerificationError, match="holds 1 rows"):
        stream_database(source, target, (folder / "work").path)
