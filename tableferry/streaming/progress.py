"""Monitor the per-minute progress of a running load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.execution import checkpoint, create_local_df
from tableferry.functions.columns import column
from tableferry.functions.temporal import truncate_to_minute
from tableferry.operators.ordering import with_running_total
from tableferry.session import session_settings
from tableferry.storage import Location
from tableferry.streaming.runs import StreamRun, await_stream, start


@dataclass(frozen=True)
class LoadMonitor:
    """Counts a stream's rows by the minute in which they were committed.

    The counts are kept in the state store, which Spark checkpoints to ``progress_dir`` with every batch,
    and reports are read from that checkpoint. There is no watermark, so late rows are always counted;
    the state holds one count per minute of the load.
    """

    spark: SparkSession
    progress_dir: str
    state_stores: int = 4

    def run(self, stream_df: DataFrame, commit_time_column: str) -> StreamRun:
        """Count the rows that previous runs have not processed."""
        counts_df = stream_df.groupBy(
            truncate_to_minute(column(commit_time_column)).alias("minute_start")
        ).count()
        # This setting determines the number of state stores, and the session's value is sized for full tables.
        with session_settings(
            self.spark, {"spark.sql.shuffle.partitions": str(self.state_stores)}
        ):
            query = start(
                counts_df.writeStream.outputMode("update").format("noop"),
                self.progress_dir,
            )
        return await_stream(query)

    def report(self) -> DataFrame:
        """Return each minute's row count, running total and average throughput since the first minute began."""
        counts_df = self._committed_counts()
        start_seconds = counts_df.agg(F.min(F.unix_seconds("minute_start"))).scalar()
        throughput = F.col("rows_so_far") / (
            F.unix_seconds("minute_start") + 60 - start_seconds
        )
        totals_df = with_running_total(
            counts_df, ["minute_start"], "rows_loaded", "rows_so_far"
        )
        return totals_df.withColumn("rows_per_second", throughput)

    def _committed_counts(self) -> DataFrame:
        if not (Location(self.spark, self.progress_dir) / "commits").holds("[0-9]*"):
            return create_local_df(
                self.spark, [], "minute_start timestamp, rows_loaded bigint"
            )
        state_df = self.spark.read.format("statestore").load(self.progress_dir)
        return checkpoint(
            state_df.select("key.*", "value.*").toDF("minute_start", "rows_loaded")
        )
