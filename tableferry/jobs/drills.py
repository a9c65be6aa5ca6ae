"""Fault-injection drills that verify recovery after a restart."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.errors import VerificationError
from tableferry.execution import prepend_literal_columns, parallel_map, union_all
from tableferry.functions.columns import quoted
from tableferry.jobs.estate import Workspace, database
from tableferry.sinks.connector import ConnectorTarget
from tableferry.sinks.target import DEFAULT_BATCH_SIZE
from tableferry.sources.connector import Connector
from tableferry.streaming import database_copy


class _ConnectionLossTarget(ConnectorTarget):
    """Target that commits the given table's second (or only) batch, then fails before acknowledging it."""

    def __init__(self, connector: Connector, table: str, row_count: int) -> None:
        super().__init__(connector)
        self._table = table
        self._batches_left = min(2, row_count)
        self.has_failed = False

    def append(
        self, table: str, rows: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
    ) -> int:
        if (
            rows_written := super().append(table, rows, batch_size)
        ) and table == self._table:
            self._batches_left -= 1
            if not self._batches_left:
                self.has_failed = True
                raise ConnectionError(
                    f"the connection was dropped on purpose after a batch of {table}"
                )
        return rows_written


def stream_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream three tables to a warehouse with two injected failures, then count loaded rows and nulls per school."""
    source = database(spark, data_dir, "schools", "frpm", "meal_claims")
    workspace = Workspace.create(spark, "stream")
    warehouse = Connector(
        spark, "parquet", workspace.path("warehouse/"), {"compression": "snappy"}
    )
    row_counts = dict(
        zip(
            source.tables,
            parallel_map(spark, lambda df: df.count(), source.tables.values()),
            strict=True,
        )
    )
    # A batch size below half the table's row count yields at least three batches.
    batch_sizes = {
        name: max(1, (row_count - 1) // 2) for name, row_count in row_counts.items()
    }

    def run_streams(target: ConnectorTarget) -> list[database_copy.TableStreamResult]:
        return database_copy.stream_database(
            source, target, workspace.path(), batch_sizes
        )

    for failing_target in (
        _ConnectionLossTarget(warehouse, name, row_counts[name])
        for name in ("frpm", "meal_claims")
    ):
        try:
            run_streams(failing_target)
        except StreamingQueryException:
            if not failing_target.has_failed:
                raise
    run_streams(ConnectorTarget(warehouse))
    if reprocessed := [
        result
        for result in run_streams(ConnectorTarget(warehouse))
        if result.action != "skipped"
    ]:
        raise VerificationError(
            f"a run after the end did more than skip: {reprocessed}"
        )

    def count_by_school(name: str) -> DataFrame:
        null_count_sql = " + ".join(
            f"int({quoted(column)} IS NULL)" for column in source.tables[name].columns
        )
        aggregations = F.count("*").alias("row_count"), F.expr(
            f"sum({null_count_sql}) AS null_cells"
        )
        return prepend_literal_columns(
            warehouse.scan(name).groupBy("cds_code").agg(*aggregations), table_name=name
        )

    return union_all(map(count_by_school, source.tables))
