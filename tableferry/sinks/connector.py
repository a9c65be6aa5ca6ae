"""A target that writes to a data warehouse through a Spark connector."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tableferry.errors import STATEMENT_ERRORS
from tableferry.execution import stage_with_count, write_with_count
from tableferry.model import TableDefinition
from tableferry.sinks.target import DEFAULT_BATCH_SIZE, Target, conform_to
from tableferry.sources.connector import Connector
from tableferry.storage import Location, create_scratch_folder


class ConnectorTarget(Target):
    """Overwrites or appends to the specified tables, leaving all other tables unchanged."""

    def __init__(self, connector: Connector) -> None:
        self.spark = connector.spark
        self.connector = connector

    def exists(self, table: str) -> bool:
        """Check the path for file-based tables. Warehouses have no common existence check, so try to read the schema."""
        if self.connector.holds_files:
            return Location(self.spark, self.connector.address(table)).exists()
        try:
            return bool(self.read(table).columns)
        except STATEMENT_ERRORS:
            return False

    def read(self, table: str) -> DataFrame:
        return self.connector.scan(table)

    def replace(
        self,
        table: TableDefinition,
        rows: DataFrame,
        batch_size: int = DEFAULT_BATCH_SIZE,
    ) -> int:
        return self._write(table.name, conform_to(rows, table.schema), "overwrite")

    def refill(
        self, table: str, rows: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
    ) -> int:
        return self._write(
            table, conform_to(rows, self.read(table).schema), "overwrite"
        )

    def append(
        self, table: str, rows: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
    ) -> int:
        return self._write(table, conform_to(rows, self.read(table).schema), "append")

    def _write(self, table: str, rows: DataFrame, mode: str) -> int:
        """Write and count the rows, evaluating them only once.

        Warehouse writes are staged first because not every connector supports counting rows during the write.
        """
        if self.connector.holds_files:
            return write_with_count(
                rows, lambda df: self.connector.write(table, df, mode)
            )
        staged_df, row_count = stage_with_count(
            rows, create_scratch_folder(self.spark, "handover")
        )
        self.connector.write(table, staged_df, mode)
        return row_count
