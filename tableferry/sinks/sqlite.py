"""SQLite sinks: a serverless single-file target, and a writer that produces one file per partition."""

from __future__ import annotations

import socket
import sqlite3
import tempfile
import uuid
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegralType,
    StringType,
    StructField,
    TimestampType,
)

from tableferry.engines import SQLITE
from tableferry.errors import MigrationError
from tableferry.functions.columns import FLOAT_TYPES, column
from tableferry.functions.rendering import render
from tableferry.functions.temporal import iso_text
from tableferry.model import TableDefinition
from tableferry.sinks.batches import (
    CREATE_RECEIPTS,
    BatchTarget,
    BatchWriter,
    insert_statement,
    load_batches,
)
from tableferry.sources.sqlite import scan_sqlite
from tableferry.storage import Location

# SQLite stores all other types as text.
_PASSTHROUGH_TYPES = (IntegralType, StringType, BinaryType, *FLOAT_TYPES, BooleanType)
_LOCK_WAIT_SECONDS = 600


class SqliteFileTarget(BatchTarget):
    """A single-file target. Every executor must mount it with working file locks. NaN is stored as null."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(_to_mounted_path(Location(spark, path)))
        _ensure_shared_directory(spark, Path(self.path).parent)
        connect = partial(sqlite3.connect, self.path, timeout=_LOCK_WAIT_SECONDS)
        super().__init__(
            spark, connect, SQLITE, partial(scan_sqlite, spark, [self.path])
        )

    def _encoded(self, df: DataFrame) -> DataFrame:
        fields_to_encode = [
            field
            for field in df.schema
            if not isinstance(field.dataType, _PASSTHROUGH_TYPES)
        ]
        return df.withColumns(
            {field.name: _as_text(field) for field in fields_to_encode}
        )


def write_sqlite(
    df: DataFrame, folder: Location, table: TableDefinition, batch_size: int
) -> DataFrame:
    """Add one SQLite file per partition to a mounted folder and return the :func:`load_batches` summary."""
    directory = _to_mounted_path(folder)
    load_id = uuid.uuid4().hex
    _ensure_shared_directory(folder.spark, directory)
    create_sql = SQLITE.create_table(table).replace(
        "CREATE TABLE", "CREATE TABLE IF NOT EXISTS", 1
    )

    def connect(partition_id: int) -> sqlite3.Connection:
        connection = sqlite3.connect(
            directory / f"part-{partition_id:05d}-{load_id}.sqlite",
            timeout=_LOCK_WAIT_SECONDS,
        )
        connection.executescript(f"BEGIN; {create_sql}; {CREATE_RECEIPTS}; COMMIT")
        return connection

    # Create the first file on the driver so that even an empty table has one.
    connect(0).close()
    writer = BatchWriter(connect, insert_statement(SQLITE, table.name, df.columns))
    return load_batches(df, writer, batch_size, table.primary_key)


def list_sqlite_files(folder: Location) -> list[str]:
    return sorted(map(str, _to_mounted_path(folder).glob("*.sqlite")))


def _to_mounted_path(folder: Location) -> Path:
    if (path := folder.mounted_path()) is None:
        raise MigrationError(
            f"SQLite files need a mounted folder, which {folder.path} is not"
        )
    return Path(path)


def _ensure_shared_directory(spark: SparkSession, directory: Path) -> None:
    """Create a directory and check that one task per core can see a probe file, as the path may be a local disk."""
    directory.mkdir(parents=True, exist_ok=True)
    num_tasks = spark.sparkContext.defaultParallelism
    with tempfile.NamedTemporaryFile(dir=directory, prefix=".probe-") as probe:
        check_probe = partial(_host_if_missing, path=probe.name)
        if (
            failures := spark.range(num_tasks, numPartitions=num_tasks)
            .mapInArrow(check_probe, "host string")
            .collect()
        ):
            raise MigrationError(
                f"{directory} is not shared: a task on {failures[0].host} does not see its files"
            )


def _host_if_missing(
    batches: Iterator[pa.RecordBatch], path: str
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"host": [socket.gethostname()]})
        for _ in batches
        if not Path(path).exists()
    )


def _as_text(field: StructField) -> Column:
    value = column(field.name)
    return (
        iso_text(value)
        if isinstance(field.dataType, TimestampType)
        else render(value, field.dataType)
    )
