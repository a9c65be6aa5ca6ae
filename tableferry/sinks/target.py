"""The base interface and shared helpers for migration targets."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.errors import MigrationError
from tableferry.functions.columns import quoted, unique_column_name
from tableferry.model import TableDefinition
from tableferry.operators.joins import Lookup

DEFAULT_BATCH_SIZE = 1000


class Target(ABC):
    """A set of named tables. Each operation affects only the specified table.

    ``batch_size`` is the number of rows per transaction on transactional targets. If ``commits_in_batches``
    is true, an interrupted load leaves the already committed rows in place.
    """

    spark: SparkSession
    commits_in_batches = False

    @abstractmethod
    def exists(self, table: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read all rows of the table."""

    @abstractmethod
    def replace(
        self,
        table: TableDefinition,
        rows: DataFrame,
        batch_size: int = DEFAULT_BATCH_SIZE,
    ) -> int:
        """Create or replace the table with ``rows`` and return the input row count."""

    @abstractmethod
    def refill(
        self, table: str, rows: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
    ) -> int:
        """Like :meth:`replace`, but keep the existing table's definition."""

    @abstractmethod
    def append(
        self, table: str, rows: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
    ) -> int:
        """Append rows using the existing table's schema and return the input row count."""

    def create(self, table: TableDefinition) -> None:
        """Create an empty table, replacing any existing one."""
        self.replace(table, self.spark.range(0).select().to(table.schema.toNullable()))

    def patch(
        self,
        table: str,
        delete_keys: Lookup,
        rows: DataFrame,
        batch_size: int = DEFAULT_BATCH_SIZE,
    ) -> None:
        """Delete all rows matching the distinct ``delete_keys`` (null-safe), then insert ``rows``."""
        if not delete_keys.row_count:
            self.append(table, rows, batch_size)
        else:
            self.refill(
                table,
                exclude_keys(self.read(table), delete_keys).unionByName(rows),
                batch_size,
            )

    def count(self, table: str) -> int:
        return self.read(table).count()

    @contextmanager
    def foreign_keys_suspended(
        self, tables: Sequence[TableDefinition]
    ) -> Iterator[None]:
        """Disable the tables' foreign key constraints during a load, on targets that enforce them."""
        yield


def conform_to(rows: DataFrame, schema: StructType) -> DataFrame:
    """Align rows with an existing table's schema by column name. Raise on missing or extra columns."""
    if sorted(rows.columns) != sorted(schema.names):
        raise MigrationError(
            f"the rows have the columns {rows.columns}, but the table has {schema.names}"
        )
    return rows.to(schema.toNullable())


def exclude_keys(rows: DataFrame, keys: Lookup) -> DataFrame:
    """Anti-join ``rows`` against the distinct ``keys`` using null-safe equality."""
    flag_col = unique_column_name(rows, "listed")
    flagged_keys = replace(keys, rows=keys.rows.withColumn(flag_col, F.lit(True)))
    return (
        flagged_keys.join_to(rows, keys.rows.columns, "left", null_safe=True)
        .filter(F.isnull(flag_col))
        .drop(flag_col)
    )


def split_by_null_pattern(keys_df: DataFrame) -> Iterator[tuple[DataFrame, list[str]]]:
    """For each set of columns that are null together: the other columns of those keys, and that set.

    A database can then match the filled ones with plain equality, for which it has indexes.
    """
    null_mask = F.array(*[F.isnull(quoted(name)) for name in keys_df.columns])
    for (pattern,) in keys_df.select(null_mask).distinct().collect():
        null_columns = [
            name
            for name, is_null in zip(keys_df.columns, pattern, strict=True)
            if is_null
        ]
        yield keys_df.filter(null_mask == F.lit(pattern)).drop(
            *null_columns
        ), null_columns
