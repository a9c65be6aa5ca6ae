"""Resumable table copy using Structured Streaming micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.errors import VerificationError
from tableferry.operators.cleaning import conform_direct
from tableferry.streaming.runs import (
    StreamRun,
    await_stream,
    read_parquet_stream,
    start,
)


@dataclass(frozen=True)
class StreamCopy:
    """Converts the Parquet files in ``source_dir`` and writes them to ``target_dir``.

    The file sink commits each batch to its metadata log, so writes are exactly-once even if a run is
    interrupted. The stream is stateless apart from the list of processed files.
    """

    spark: SparkSession
    source_dir: str
    schema: StructType
    target_dir: str
    progress_dir: str
    convert: Callable[[DataFrame], DataFrame] = conform_direct

    def run(self, files_per_batch: int = 1000) -> StreamRun:
        """Copy the files that no earlier run has committed."""
        stream_df = read_parquet_stream(
            self.spark, self.source_dir, self.schema, files_per_batch
        )
        writer = (
            self.convert(stream_df)
            .writeStream.format("parquet")
            .option("path", self.target_dir)
        )
        return await_stream(start(writer, self.progress_dir))

    def verified_target(self) -> DataFrame:
        """Return the committed target rows after verifying that the source and target row counts match."""
        source_df = self.spark.read.schema(self.schema).parquet(self.source_dir)
        target_df = self.spark.read.schema(self.convert(source_df).schema).parquet(
            self.target_dir
        )
        if (target_count := target_df.count()) != (source_count := source_df.count()):
            raise VerificationError(
                f"the target holds {target_count} rows and the source {source_count}"
            )
        return target_df
