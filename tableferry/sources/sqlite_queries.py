"""Run queries directly in SQLite, so that a workload's expected results come from the source engine."""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.errors import StatementError
from tableferry.execution import checkpoint_with_metrics
from tableferry.sources.sqlite_reader import (
    ROWS_PER_FETCH,
    cell_text,
    connect_read_only,
)

# Ordered from narrowest to widest. Each result column is cast to the widest type among its values.
_TYPE_WIDENING_ORDER = ("bigint", "double", "string")
_TYPE_RANKS = {type(None): 0, int: 0, float: 1}


@dataclass(frozen=True)
class SqliteEngine:
    """Runs queries in the SQLite dialect against a single file.

    Each query runs single-threaded inside one Spark task. For larger datasets, load the
    files with ``scan_sqlite`` and query them through a ``SqliteOnSpark``.
    """

    spark: SparkSession
    path: str

    def query(self, statement: str) -> DataFrame:
        path = self.path
        num_columns = self._column_count(statement)

        def fetch_batches(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with closing(connect_read_only(path)) as connection:
                cursor = connection.execute(statement)
                while rows := cursor.fetchmany(ROWS_PER_FETCH):
                    cells = pa.array(
                        [list(map(_format_value, row)) for row in rows],
                        pa.list_(pa.string()),
                    )
                    type_ranks = [
                        [_TYPE_RANKS.get(type(value), 2) for value in row]
                        for row in rows
                    ]
                    yield pa.record_batch({"cells": cells, "widths": type_ranks})

        raw_df = self.spark.range(1, numPartitions=1).mapInArrow(
            fetch_batches, "cells array<string>, widths array<bigint>"
        )
        max_type_ranks = F.array(
            *[F.max(F.col("widths")[i]) for i in range(num_columns)]
        )
        checkpointed_df, metrics = checkpoint_with_metrics(
            raw_df, widths=max_type_ranks
        )
        return checkpointed_df.select(
            *[
                F.col("cells")[i].cast(_TYPE_WIDENING_ORDER[rank or 0])
                for i, rank in enumerate(metrics["widths"])
            ]
        )

    def _column_count(self, statement: str) -> int:
        """Return the number of result columns. Wrapping the statement in a subquery also rejects non-queries."""
        try:
            with closing(connect_read_only(self.path)) as connection:
                cursor = connection.execute(
                    f"SELECT * FROM ({statement.strip().rstrip(';')}\n) LIMIT 0"
                )
                return len(cursor.description)
        except sqlite3.Error as error:
            raise StatementError(str(error)) from error


def _format_value(value: object) -> str | None:
    return value.hex() if isinstance(value, bytes) else cell_text(value)
