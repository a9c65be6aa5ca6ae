"""A Spark data source that reads one table from SQLite files, partitioned by file and rowid range."""

from __future__ import annotations

import json
import math
import sqlite3
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.engines import SQLITE

ROWS_PER_FETCH = 10_000

_MAX_IN_LIST_VALUES = 500
_PYTHON_TYPES = {"int64": int, "double": float, "binary": bytes, "string": str}
_COMPARISON_OPERATORS = {
    datasource.EqualTo: "=",
    datasource.EqualNullSafe: "IS",
    datasource.LessThan: "<",
    datasource.LessThanOrEqual: "<=",
    datasource.GreaterThan: ">",
    datasource.GreaterThanOrEqual: ">=",
}


class SqliteSource(datasource.DataSource):
    """Data source behind ``scan_sqlite``. Takes two JSON options: ``schema`` and ``scan`` (the other reader fields)."""

    @classmethod
    def name(cls) -> str:
        return "tableferry_sqlite"

    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.options["schema"]))

    def reader(self, schema: StructType) -> datasource.DataSourceReader:
        scan_options = json.loads(self.options["scan"])
        return (_PushdownReader if "comparable" in scan_options else _Reader)(
            to_arrow_schema(schema), **scan_options
        )


class _Condition(NamedTuple):
    sql: str
    values: Sequence = ()


@dataclass
class _Reader(datasource.DataSourceReader):
    """Reads a table as Arrow batches. ``readers`` pairs each file path with its number of partitions."""

    schema: pa.Schema
    table: str
    readers: Sequence[tuple[str, int]]
    conditions: list[_Condition] = field(default_factory=list)

    def partitions(self) -> list[datasource.InputPartition]:
        return [
            datasource.InputPartition((path, i, count))
            for path, count in self.readers
            for i in range(count)
        ]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        path, partition_index, num_partitions = partition.value
        predicate = (
            " AND ".join(f"({condition.sql})" for condition in self.conditions) or "1"
        )
        with closing(connect_read_only(path)) as connection:
            cursor = connection.execute(
                f"SELECT {SQLITE.quote(*self.schema.names)} "
                f"FROM (SELECT * FROM {SQLITE.quote(self.table)} {self._share(connection, partition_index, num_partitions)}) "
                f"WHERE {predicate}",
                [value for condition in self.conditions for value in condition.values],
            )
            while rows := cursor.fetchmany(ROWS_PER_FETCH):
                yield pa.record_batch(
                    list(map(self._as_array, zip(*rows), self.schema)), self.schema
                )

    def _share(
        self, connection: sqlite3.Connection, partition_index: int, num_partitions: int
    ) -> str:
        """Return the SQL clause selecting one partition. WITHOUT ROWID tables are split by offset in key order."""
        table = SQLITE.quote(self.table)
        try:
            bounds_cursor = connection.execute(
                f"SELECT (SELECT min(_rowid_) FROM {table}), (SELECT max(_rowid_) FROM {table})"
            )
        except sqlite3.OperationalError as error:
            if "_rowid_" not in str(error):
                raise
            key_columns = connection.execute(
                "SELECT name FROM pragma_table_info(?) WHERE pk ORDER BY pk",
                [self.table],
            )
            order_by = SQLITE.quote(*[name for (name,) in key_columns])
            (row_count,) = connection.execute(
                f"SELECT count(*) FROM {table}"
            ).fetchone()
            start, stop = (
                row_count * i // num_partitions
                for i in (partition_index, partition_index + 1)
            )
            return f"ORDER BY {order_by} LIMIT {stop - start} OFFSET {start}"
        min_rowid, max_rowid = bounds_cursor.fetchone()
        if min_rowid is None:
            return "LIMIT 0"
        start, stop = (
            min_rowid + (max_rowid - min_rowid + 1) * i // num_partitions
            for i in (partition_index, partition_index + 1)
        )
        return (
            f"WHERE _rowid_ BETWEEN {start} AND {stop - 1}"
            if start < stop
            else "LIMIT 0"
        )

    def _as_array(self, values: Sequence, field: pa.Field) -> pa.Array:
        if not set(map(type, values)) <= {_PYTHON_TYPES[str(field.type)], type(None)}:
            if field.type != pa.string():
                raise ValueError(
                    f"{self.table}.{field.name} holds a value that is no {field.type}; read it as text"
                )
            values = list(map(cell_text, values))
        return pa.array(values, field.type)


@dataclass
class _PushdownReader(_Reader):
    """Pushes filters down to SQLite, where they can use indexes. The ``comparable`` columns are read as stored."""

    comparable: Sequence[str] = ()

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        """Push down supported filters and return all of them for Spark to re-evaluate.

        A pushed condition may therefore return extra rows, but must never drop a matching row.
        """
        self.conditions = [
            condition
            for spark_filter in filters
            if (condition := self._condition(spark_filter))
        ]
        return filters

    def _condition(self, spark_filter: datasource.Filter) -> _Condition | None:
        negation, predicate = (
            ("NOT ", spark_filter.child)
            if isinstance(spark_filter, datasource.Not)
            else ("", spark_filter)
        )
        name = SQLITE.quote(*predicate.attribute)
        if isinstance(predicate, datasource.IsNull | datasource.IsNotNull):
            return _Condition(
                f"{negation}{name} {'ISNULL' if isinstance(predicate, datasource.IsNull) else 'NOTNULL'}"
            )
        if predicate.attribute[0] not in self.comparable or not (
            comparison := _build_comparison(f"{name} COLLATE BINARY", predicate)
        ):
            return None
        # BLOBs in a text column are hex-encoded on read, so only Spark can filter them. They sort after all text.
        blob_clause = (
            f" OR {name} >= x''"
            if self.schema.field(predicate.attribute[0]).type == pa.string()
            else ""
        )
        return comparison._replace(sql=f"{negation}({comparison.sql}){blob_clause}")


def cell_text(value: object) -> str | None:
    """Serialize a value of any storage class to text that the migration readers can parse losslessly."""
    if isinstance(value, bytes):
        return "\\x" + value.hex()
    return {None: None, math.inf: "Infinity", -math.inf: "-Infinity"}.get(
        value, str(value)
    )


def connect_read_only(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"{Path(path).resolve().as_uri()}?mode=ro", uri=True)


def _build_comparison(value: str, predicate: datasource.Filter) -> _Condition | None:
    operands = (
        predicate.value if isinstance(predicate, datasource.In) else [predicate.value]
    )
    # SQLite does not support NaN and would treat it as null.
    is_supported = all(
        isinstance(operand, int | float | str | bytes) and operand == operand
        for operand in operands
    )
    if not is_supported or len(operands) > _MAX_IN_LIST_VALUES:
        return None
    if isinstance(predicate, datasource.In):
        return _Condition(f"{value} IN ({', '.join('?' * len(operands))})", operands)
    if isinstance(predicate, datasource.StringStartsWith) and "" < predicate.value[
        -1:
    ] < chr(0xD7FF):
        upper_bound = predicate.value[:-1] + chr(ord(predicate.value[-1]) + 1)
        return _Condition(
            f"{value} >= ? AND {value} < ?", [predicate.value, upper_bound]
        )
    return (
        _Condition(f"{value} {_COMPARISON_OPERATORS[type(predicate)]} ?", operands)
        if type(predicate) in _COMPARISON_OPERATORS
        else None
    )
