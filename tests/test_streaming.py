"""Tests for streaming crash recovery and late-arriving files. The malformed records are synthetic."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tableferry.errors import VerificationError
from tableferry.jobs.estate import INSPECTIONS
from tableferry.sources.deliveries import stream_deliveries
from tableferry.streaming.file_loads import FileLoader
from tableferry.streaming.progress import LoadMonitor
from tableferry.streaming.runs import read_parquet_stream
from tableferry.streaming.table_copy import StreamCopy
from tests.helpers import assert_rows_equal, table


@pytest.fixture
def places(tmp_path):
    return [str(tmp_path / name) for name in ("arrivals", "output", "progress")]


def append_input_file(df, input_dir):
    df.coalesce(1).write.mode("append").parquet(input_dir)


def delete_last_commit(tmp_path):
    """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(tmp_path.glob("progress/commits/[0-9]*"))
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


def test_copy_resumes_after_crash_without_data_loss_or_duplicates(
    spark, places, tmp_path
):
    input_dir, output_dir, checkpoint_dir = places
    for start in (0, 10, 20):
        append_input_file(spark.range(start, start + 10), input_dir)
    stream_copy = StreamCopy(
        spark, input_dir, spark.range(1).schema, output_dir, checkpoint_dir
    )
    failing_copy = replace(
        stream_copy,
        convert=lambda df: df.selectExpr("if(id = 25, raise_error('crash'), id) AS id"),
    )
    with pytest.raises(StreamingQueryException):
        failing_copy.run(files_per_batch=1)
    with pytest.raises(VerificationError, match="20 rows"):
        stream_copy.verified_target()

    resumed_run = stream_copy.run(files_per_batch=5)
    assert (resumed_run.batches, resumed_run.rows) == (1, 10)
    assert resumed_run.rows_per_second > 0
    delete_last_commit(tmp_path)
    existing_files = set(tmp_path.glob("arrivals/*.parquet"))
    append_input_file(spark.range(30, 35), input_dir)
    for late_file in set(tmp_path.glob("arrivals/*.parquet")) - existing_files:
        os.utime(late_file, (86_400, 86_400))
    stream_copy.run()
    stream_copy.run()
    assert_rows_equal(stream_copy.verified_target(), spark.range(35))


def test_each_file_is_loaded_once_and_malformed_records_are_quarantined(
    spark, places, tmp_path
):
    input_dir, output_dir, checkpoint_dir = places
    loader = FileLoader(spark, INSPECTIONS, output_dir, checkpoint_dir)
    contents = {
        "a": "visited_on,inspection_id\n2024-01-31,1\nsoon,2\n,x\n",
        "b": "",
        "c": "score\nNaN\n",
    }
    for folder, text in contents.items():
        delivery_df = table(
            spark,
            "folder string, file_name string, file_text string",
            (folder, "inspections.csv", text),
        )
        append_input_file(delivery_df, input_dir)
        loader.run(read_parquet_stream(spark, input_dir, delivery_df.schema, 1))
    delete_last_commit(tmp_path)
    loader.run(read_parquet_stream(spark, input_dir, delivery_df.schema, 1))

    assert_rows_equal(
        loader.ledger().drop("file_name"),
        [("a", 3, 1, 2, 2), ("b", 0, 0, 0, None), ("c", 1, 1, 0, None)],
    )
    assert_rows_equal(
        loader.target().select("inspection_id", "visited_on", "score"),
        [(1, date(2024, 1, 31), None), (None,) * 3],
    )
    rejected_df = loader.quarantine().select(
        "record_no", "rejection_reasons", "malformed_values"
    )
    expected = [
        (2, ["malformed:visited_on"], '{"visited_on":"soon"}'),
        (3, ["malformed:inspection_id"], '{"inspection_id":"x"}'),
    ]
    assert_rows_equal(rejected_df, expected)


def test_csv_folder_is_loaded_incrementally(spark, places, tmp_path):
    input_dir, output_dir, checkpoint_dir = places
    loader = FileLoader(spark, INSPECTIONS, output_dir, checkpoint_dir)
    for number in (1, 2):
        folder = tmp_path / "arrivals" / f"delivery {number}"
        folder.mkdir(parents=True)
        (folder / "inspections.csv").write_text(f"inspection_id\n{number}\n")
        assert loader.run(stream_deliveries(spark, input_dir)).rows == 1
    assert_rows_equal(loader.target().select("inspection_id"), [(1,), (2,)])


def test_follow_records_zero_byte_file_in_ledger_once(spark, places, tmp_path):
    input_dir, output_dir, checkpoint_dir = places
    loader = FileLoader(spark, INSPECTIONS, output_dir, checkpoint_dir)
    (tmp_path / "arrivals").mkdir()
    for name, text in {"empty.csv": "", "filled.csv": "inspection_id\n1\n"}.items():
        (tmp_path / "arrivals" / name).write_text(text)
        loader.follow(input_dir)
    assert_rows_equal(
        loader.ledger().drop("folder"),
        [("empty.csv", 0, 0, 0, None), ("filled.csv", 1, 1, 0, None)],
    )
    assert_rows_equal(loader.target().select("inspection_id"), [(1,)])


def test_monitor_counts_late_rows_without_double_counting_batches(
    spark, places, tmp_path
):
    def make_timestamp(minute, second=0):
        return datetime(2024, 3, 10, 9, minute, second, tzinfo=UTC)

    input_dir, _, checkpoint_dir = places
    monitor = LoadMonitor(spark, checkpoint_dir)
    assert_rows_equal(monitor.report(), [])
    for event_times in (
        [make_timestamp(3, 59), make_timestamp(3)],
        [make_timestamp(0, 30), make_timestamp(3, 1)],
    ):
        df = table(spark, "at timestamp", *zip(event_times))
        append_input_file(df, input_dir)
        monitor.run(read_parquet_stream(spark, input_dir, df.schema, 1), "at")
    delete_last_commit(tmp_path)
    monitor.run(read_parquet_stream(spark, input_dir, df.schema, 1), "at")
    assert_rows_equal(
        monitor.report(),
        [(make_timestamp(0), 1, 1, 1 / 60), (make_timestamp(3), 3, 4, 4 / 240)],
    )
