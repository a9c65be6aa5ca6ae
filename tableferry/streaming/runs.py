"""Read a directory as a stream and run streaming queries until all available data is processed."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tableferry.sources.deliveries import MAX_FILE_AGE_OPTIONS

_REPORT_INTERVAL_SECONDS = 5

_log = logging.getLogger(__name__)


class StreamRun(NamedTuple):
    """Metrics for one run of a streaming query."""

    batches: int
    rows: int
    seconds: float

    @property
    def rows_per_second(self) -> float:
        return self.rows / self.seconds if self.seconds else 0.0


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory with an explicit schema, regardless of file age."""
    options = {"maxFilesPerTrigger": files_per_batch, **MAX_FILE_AGE_OPTIONS}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def start(writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
    """Start a query that resumes from ``checkpoint_dir`` and processes all available data in micro-batches."""
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def await_stream(query: StreamingQuery) -> StreamRun:
    """Wait for a streaming query to terminate, periodically logging its row count and throughput."""
    batches, finished = {}, False
    try:
        while not finished:
            finished = query.awaitTermination(_REPORT_INTERVAL_SECONDS)
            batches |= {
                batch.batchId: batch
                for batch in query.recentProgress
                if batch.numInputRows
            }
            row_count = sum(batch.numInputRows for batch in batches.values())
            run = StreamRun(
                len(batches),
                row_count,
                sum(batch.batchDuration for batch in batches.values()) / 1000,
            )
            _log.info(
                "%d rows in %d batches, %.0f rows per second",
                run.rows,
                run.batches,
                run.rows_per_second,
            )
    finally:
        query.stop()
    return run
