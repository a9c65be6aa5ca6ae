"""Split CSV files into records in parallel, even when quoted cells contain line breaks.

Spark reads such a file in one task, because a task starting mid-file cannot tell whether it is inside a
quoted cell. This module computes each block's ending quote state for both cases, then chains the results
to resolve each block's actual starting state (Ge et al., "Speculative Distributed CSV Data Parsing",
2019). Only records that span block boundaries are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.errors import MigrationError
from tableferry.execution import checkpoint

# Match complete cells followed by an unterminated quoted cell. A quote only opens a cell at its start.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)
_BARE_CR_PATTERN = r'\A(?:"[^"]*+"|[^\r])*+\r(?!\z)'
_BLANK_LINES = ("", "\r")
_BLOCK_SUMMARY_SCHEMA = (
    "file bigint, block bigint, ends_open array<boolean>, begins_record array<boolean>"
)
_FRAGMENT_SCHEMA = "file bigint, block bigint, origin bigint, text string"

# The file path hash and the byte offset at which the input split starts.
BlockId = tuple[int, int]


def is_splittable(spark: SparkSession, path: str) -> bool:
    """Return whether a file's records end in LF or CRLF, rather than the bare CR of legacy spreadsheet exports."""
    return (
        spark.read.text(path, lineSep="\n")
        .limit(1)
        .filter(F.col("value").rlike(_BARE_CR_PATTERN))
        .isEmpty()
    )


def read_data_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all UTF-8 CSV files at ``path`` into a ``record`` column, dropping headers and record terminators.

    Records end in LF or CRLF, and blank lines are skipped. Raise if a file ends inside a quoted cell.
    """
    line = F.col("value")
    has_quote = F.col("value").contains('"')
    # Input splits can change between reads as executors are added or removed. Checkpoint to keep the blocks stable.
    lines_df = checkpoint(
        spark.read.text(path, lineSep="\n").select(
            F.xxhash64("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            (has_quote & line.rlike(_ENDS_IN_QUOTES_PATTERN)).alias("opens"),
            (
                ~has_quote | F.concat(F.lit('"'), line).rlike(_ENDS_IN_QUOTES_PATTERN)
            ).alias("stays_open"),
            line.isin(*_BLANK_LINES).alias("blank"),
            line.alias("text"),
        )
    )
    layout = _BlockLayout.of(
        lines_df.drop("text").mapInArrow(_summarize_blocks, _BLOCK_SUMMARY_SCHEMA), path
    )
    fragments_df = lines_df.mapInArrow(layout.cut, _FRAGMENT_SCHEMA)
    records_df = fragments_df.filter("origin IS NULL").select("text")
    if layout.origins:
        records_df = records_df.union(
            _merge_record_fragments(fragments_df.filter("origin IS NOT NULL"))
        )
    return records_df.selectExpr(
        "if(endswith(text, chr(13)), left(text, length(text) - 1), text) AS record"
    )


@dataclass(frozen=True)
class _BlockLayout:
    """The blocks where a header starts and, for each block that starts mid-record, that record's first block."""

    headers: set[BlockId]
    origins: dict[BlockId, int]

    @classmethod
    def of(cls, summaries_df: DataFrame, path: str) -> _BlockLayout:
        layout = cls(set(), {})
        for file_hash, summaries in groupby(
            sorted(summaries_df.collect()), key=lambda summary: summary.file
        ):
            in_quotes, origin = False, None
            for _, offset, ends_in_quotes, begins_record in summaries:
                if in_quotes:
                    layout.origins[file_hash, offset] = origin
                if begins_record[in_quotes]:
                    if origin is None:
                        layout.headers.add((file_hash, offset))
                    origin = offset
                in_quotes = ends_in_quotes[in_quotes]
            if in_quotes:
                raise MigrationError(
                    f"a file at {path} ends inside a quoted cell that begins after byte {origin}"
                )
        return layout

    def cut(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield complete records (with a null ``origin``) and fragments of records that span blocks."""
        for block_id, block_batches in _iter_blocks(batches):
            for origin, texts in self._cut_block(block_id, block_batches):
                id_columns = [
                    pa.repeat(pa.scalar(value, pa.int64()), len(texts))
                    for value in (*block_id, origin)
                ]
                yield pa.record_batch(
                    [*id_columns, texts], names=["file", "block", "origin", "text"]
                )

    def _cut_block(
        self, block_id: BlockId, block_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, pa.Array]]:
        origin = self.origins.get(block_id)
        skip_header = block_id in self.headers
        in_quotes = origin is not None
        pending = pa.array([], pa.string())
        for lines in block_batches:
            states = _compute_quote_states(lines, in_quotes)
            texts = pa.concat_arrays([pending, lines["text"].cast(pa.string())])
            bounds = np.append(0, len(pending) + 1 + np.flatnonzero(~states[1:]))
            records = _join_lines(texts, bounds)
            pending = texts[bounds[-1] :]
            in_quotes = states[-1]
            if origin is not None and len(records):
                yield origin, records[:1]
                origin, records = None, records[1:]
            records = records.filter(
                pc.invert(pc.is_in(records, pa.array(_BLANK_LINES)))
            )
            if skip_header and len(records):
                skip_header, records = False, records[1:]
            yield None, records
        if len(pending):
            fragment = (
                pa.nulls(1, pa.string())
                if skip_header
                else _join_lines(pending, np.array([0, len(pending)]))
            )
            yield block_id[1] if origin is None else origin, fragment


def _merge_record_fragments(fragments_df: DataFrame) -> DataFrame:
    """Reassemble records that span blocks, dropping headers, which are marked by a null first fragment."""
    sorted_texts = F.sort_array(F.collect_list(F.struct("block", "text")))["text"]
    grouped_df = fragments_df.groupBy("file", "origin").agg(sorted_texts.alias("texts"))
    return grouped_df.filter("texts[0] IS NOT NULL").select(
        F.array_join("texts", "\n").alias("text")
    )


def _summarize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What holds for each block if it starts between records, and what if it starts inside a quoted cell."""
    for (file_hash, offset), block_batches in _iter_blocks(batches):
        ends_in_quotes = [False, True]
        begins_record = [False, False]
        for lines in block_batches:
            for start_state in (0, 1):
                states = _compute_quote_states(lines, ends_in_quotes[start_state])
                begins_record[start_state] |= not (
                    states[:-1] | np.asarray(lines["blank"])
                ).all()
                ends_in_quotes[start_state] = bool(states[-1])
        summary = {
            "file": file_hash,
            "block": offset,
            "ends_open": ends_in_quotes,
            "begins_record": begins_record,
        }
        yield pa.RecordBatch.from_pylist([summary])


def _compute_quote_states(lines: pa.RecordBatch, in_quotes: bool) -> np.ndarray:
    """Return whether a quoted cell is open before each line and after the last one.

    Each line preserves, toggles or overwrites the state. Toggles are counted from the last line that overwrote it.
    """
    opens, stays_open = (
        np.append(in_quotes, np.asarray(lines[name]))
        for name in ("opens", "stays_open")
    )
    toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
    last_set_index = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(opens)), 0)
    )
    return opens[last_set_index] ^ toggle_parity[last_set_index] ^ toggle_parity


def _iter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[BlockId, Iterator[pa.RecordBatch]]]:
    """Group a task's batches by block, preserving line order."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = (
                np.flatnonzero(
                    np.diff(batch["file"].to_numpy())
                    | np.diff(batch["block"].to_numpy())
                )
                + 1
            )
            yield from (
                batch[start:stop]
                for start, stop in pairwise([0, *boundaries.tolist(), len(batch)])
            )

    return groupby(
        split_batches(),
        key=lambda lines: (lines["file"][0].as_py(), lines["block"][0].as_py()),
    )


def _join_lines(lines: pa.Array, bounds: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), lines), "\n"
    )
