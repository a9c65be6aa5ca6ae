"""Append micro-batches to any target with exactly-once semantics.

On restart, Structured Streaming replays its last batch with the same batch ID and input files. The target does
not need transactions or a batch ID column. Instead, a marker file is written before and after each batch, and
a batch with only the first marker is reconciled against the rows already in the target.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.errors import VerificationError
from tableferry.execution import checkpoint
from tableferry.migration.repair import find_missing_rows
from tableferry.sinks.target import DEFAULT_BATCH_SIZE, Target
from tableferry.storage import Location
from tableferry.streaming.runs import StreamRun, await_stream, start

_SOURCE_FILE_COLUMN = "__source_file"


@dataclass(frozen=True)
class BatchSink:
    """Appends to an existing ``table``, which must have no concurrent writers, and tracks progress in ``folder``.

    ``convert`` must be a deterministic, row-wise transformation. The optional ``key`` must be non-null and
    unique, and is only used to recover a partially written batch.
    """

    target: Target
    table: str
    folder: Location
    key: Sequence[str] = ()
    convert: Callable[[DataFrame], DataFrame] = lambda df: df
    transaction_rows: int = DEFAULT_BATCH_SIZE

    def run(self, stream_df: DataFrame) -> StreamRun:
        """Commit all available data from a Parquet file stream and return this run's write metrics."""
        written_counts = []

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            written_counts.append(self._commit(batch_df, batch_id))

        writer = stream_df.withColumn(
            _SOURCE_FILE_COLUMN, F.col("_metadata.file_path")
        ).writeStream.foreachBatch(commit_batch)
        seconds = await_stream(start(writer, (self.folder / "progress").path)).seconds
        return StreamRun(sum(map(bool, written_counts)), sum(written_counts), seconds)

    def _commit(self, batch_df: DataFrame, batch_id: int) -> int:
        start_marker = self._note(batch_id, "begun")
        commit_marker = self._note(batch_id, "done")
        if commit_marker.exists():
            return 0
        df = self.convert(batch_df.drop(_SOURCE_FILE_COLUMN))
        if start_marker.exists():
            target_count = self.target.count(self.table)
            df = self._unwritten(df, batch_df, batch_id, target_count)
        else:
            target_count = (
                self._note(batch_id - 1, "done").read_json()["rows"]
                if batch_id
                else self.target.count(self.table)
            )
            files = [
                unquote(file)
                for (file,) in batch_df.select(_SOURCE_FILE_COLUMN).distinct().collect()
            ]
            start_marker.write_json({"rows": target_count, "files": files})
        written_count = (
            0
            if df is None
            else self.target.append(self.table, df, self.transaction_rows)
        )
        commit_marker.write_json({"rows": target_count + written_count})
        return written_count

    def _unwritten(
        self, df: DataFrame, batch_df: DataFrame, batch_id: int, target_count: int
    ) -> DataFrame | None:
        """Return the rows of a replayed batch that are missing from the target, or None if it was fully written.

        A batch is partially written if it was interrupted between transactions.
        """
        written_count = target_count - self._note(batch_id, "begun").read_json()["rows"]
        if not written_count:
            return df
        if not (expected_missing := df.count() - written_count):
            return None
        if not self.key:
            # Earlier batches may contain identical rows, so count duplicates across all batches.
            markers = [self._note(i, "begun").read_json() for i in range(batch_id + 1)]
            files = [file for marker in markers for file in marker["files"]]
            df = self.convert(
                self.target.spark.read.schema(
                    batch_df.drop(_SOURCE_FILE_COLUMN).schema
                ).parquet(*files)
            )
        missing_df = checkpoint(
            find_missing_rows(df, self.target.read(self.table), self.key)
        )
        if (actual_missing := missing_df.count()) != expected_missing:
            raise VerificationError(
                f"{self.table} should lack {expected_missing} rows of batch {batch_id}, but lacks {actual_missing}"
            )
        return missing_df

    def _note(self, batch_id: int, state: str) -> Location:
        return self.folder / "batches" / f"{batch_id:08d}-{state}.json"
