"""Store a tokenized corpus as a directory of binary files with random access by token position.

Each ``files/part=<range>/offset=<token offset within the range>/tokens=<count>/`` directory contains one
:class:`TokenFile`. Parts are range partitions in ascending document id order. ``manifest.json`` records the
start position of each part and is written last, so its presence marks the store as complete.

Files are written through Spark's writers and commit protocol, so they work on any file system and are
committed exactly once even if tasks are retried.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.execution import checkpoint, create_local_df
from tableferry.functions.columns import integer_array_literal
from tableferry.llm.addressable_codes import AddressableCodes, TokenFile
from tableferry.llm.arrays import lengths_to_offsets, slice_by_size
from tableferry.llm.staging import broadcast
from tableferry.llm.texts import split_batches, text_or_empty
from tableferry.llm.tokenizing import TextEncoder
from tableferry.operators.ordering import compute_range_offsets
from tableferry.storage import Location

TOKENS_PER_FILE = 2**22

_TEXT_BYTES_PER_BATCH = 2**22
_TOKENS_PER_BATCH = 2**20
_PAGE_BITS = 20
_PARTITION_SCHEMA = "part int, offset bigint, tokens bigint"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class TokenStore:
    folder: Location

    def files(self) -> DataFrame:
        """Return ``path``, ``first_position``, ``tokens`` and ``content`` for each file.

        Files are opened only if ``content`` is selected.
        """
        part_starts = integer_array_literal(
            (self.folder / "manifest.json").read_json()["part_starts"]
        )
        first_position = part_starts[F.col("part")] + F.col("offset")
        return _scan_token_files(self.folder).select(
            "path", first_position.alias("first_position"), "tokens", "content"
        )

    def documents(self) -> DataFrame:
        """Decode the files into ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""
        files_df = self.files().select("first_position", "content")
        return files_df.mapInArrow(
            _decode_token_files,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return ``position`` and ``token_id`` for each distinct ``position`` that exists in the store.

        Only files containing a requested position are opened.
        """
        first_position = F.col("first_position")
        position = F.col("position").cast("bigint")
        last_position = first_position + F.col("tokens") - 1
        # Match positions to files with an equi-join on the pages that each file spans.
        pages = F.explode(
            F.sequence(
                F.shiftright(first_position, _PAGE_BITS),
                F.shiftright(last_position, _PAGE_BITS),
            )
        )
        positions_by_file = checkpoint(
            positions.select(
                position.alias("position"),
                F.shiftright(position, _PAGE_BITS).alias("page"),
            )
            .distinct()
            .join(
                self.files().select("first_position", "tokens", pages.alias("page")),
                "page",
            )
            .filter(position.between(first_position, last_position))
            .groupBy("first_position")
            .agg(F.collect_list("position").alias("positions"))
        )
        files_df = self.files().filter(
            first_position.isin(
                [
                    start
                    for (start,) in positions_by_file.select(first_position).collect()
                ]
            )
        )
        lookups_df = positions_by_file.join(files_df, "first_position").select(
            "first_position", "positions", "content"
        )
        return lookups_df.mapInArrow(
            _look_up_tokens, "position bigint, token_id bigint"
        )


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    *,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> TokenStore:
    """Tokenize each text without truncation, append ``eos_id``, and write a new store sorted by ``doc_id``.

    A file is closed after the first document that brings it to at least ``tokens_per_file`` tokens. A null
    or empty text is stored as just the EOS token. Null ids sort first, and rows with duplicate ids are all
    stored, ordered by text hash. A document is never split across files, regardless of its length. Empty
    input produces a store with no token files.
    """
    spark = docs.sparkSession
    store = TokenStore(Location(spark, folder))
    encoder = broadcast(spark, TextEncoder(Location(spark, tokenizer_file).read_text()))
    # Use the input partition id as the final tiebreaker so heavily duplicated rows can span range partitions.
    sorted_df = (
        docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .orderBy("doc_id", "text_hash", "origin")
    )
    encoded_df = sorted_df.mapInArrow(
        lambda batches: _encode_token_files(
            batches, encoder.value, eos_id, tokens_per_file
        ),
        "offset bigint, tokens bigint, content binary",
    )
    # Spark has no binary writer, but its text writer writes a value's bytes unchanged and appends a line feed.
    files_df = encoded_df.withColumns(
        {"part": F.spark_partition_id(), "content": F.col("content").cast("string")}
    )
    files_df.write.partitionBy("part", "offset", "tokens").text(
        (store.folder / "files").path, compression="none"
    )
    part_starts = compute_range_offsets(
        _scan_token_files(store.folder), "part", F.sum("tokens")
    )
    (store.folder / "manifest.json").write_json(
        {"end_id": eos_id, "part_starts": part_starts}
    )
    return store


def _scan_token_files(folder: Location) -> DataFrame:
    files_dir = folder / "files"
    schema = f"{_BINARY_FILE_SCHEMA}, {_PARTITION_SCHEMA}"
    if not files_dir.holds("part=*"):
        return create_local_df(folder.spark, [], schema)
    return folder.spark.read.format("binaryFile").schema(schema).load(files_dir.path)


def _encode_token_files(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    eos_id: int,
    tokens_per_file: int,
) -> Iterator[pa.RecordBatch]:
    chunks, buffered_tokens, offset = [], 0, 0
    for batch in split_batches(batches, _TEXT_BYTES_PER_BATCH):
        ids, bounds = encoder.encode(batch["text"])
        ids = np.insert(ids, bounds[1:], eos_id)
        bounds = bounds + np.arange(len(bounds))
        start = 0
        while start < len(batch):
            stop = min(
                int(
                    np.searchsorted(
                        bounds,
                        bounds[start] + max(tokens_per_file - buffered_tokens, 1),
                    )
                ),
                len(batch),
            )
            doc_bounds = bounds[start : stop + 1]
            chunks.append(
                (
                    batch["doc_id"][start:stop].to_pylist(),
                    np.diff(doc_bounds),
                    ids[doc_bounds[0] : doc_bounds[-1]],
                )
            )
            start = stop
            buffered_tokens = buffered_tokens + int(doc_bounds[-1] - doc_bounds[0])
            if buffered_tokens >= tokens_per_file:
                yield _serialize_token_file(chunks, offset)
                chunks, buffered_tokens, offset = [], 0, offset + buffered_tokens
    if chunks:
        yield _serialize_token_file(chunks, offset)


def _serialize_token_file(
    chunks: list[tuple[list[int | None], np.ndarray, np.ndarray]], offset: int
) -> pa.RecordBatch:
    doc_ids, lengths, ids = zip(*chunks, strict=True)
    doc_ids = pa.chunked_array(doc_ids, pa.int64())
    file = TokenFile(
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(),
        lengths_to_offsets(np.concatenate(lengths)),
        AddressableCodes.of(np.concatenate(ids)),
    )
    return pa.record_batch(
        {"offset": [offset], "tokens": [len(file.tokens)], "content": [file.to_bytes()]}
    )


def _decode_token_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first_position, content in zip(
            batch["first_position"].to_pylist(), batch["content"], strict=True
        ):
            file = TokenFile.from_buffer(content.as_py(), verify=True)
            ids = file.tokens.decode()
            lengths = np.diff(file.bounds)
            for doc_slice in slice_by_size(lengths, _TOKENS_PER_BATCH):
                offsets = (4 * lengths_to_offsets(lengths[doc_slice])).astype(np.int32)
                values = ids[file.bounds[doc_slice.start] : file.bounds[doc_slice.stop]]
                buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            file.doc_ids[doc_slice], mask=file.id_is_null[doc_slice]
                        ),
                        "start": first_position + file.bounds[doc_slice],
                        "n_tokens": lengths[doc_slice],
                        "ids": pa.Array.from_buffers(
                            pa.binary(), len(offsets) - 1, buffers
                        ),
                    }
                )


def _look_up_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first_position, positions, content in zip(*batch.columns, strict=True):
            tokens = TokenFile.from_buffer(content.as_buffer()).tokens
            ids = tokens.take(positions.values.to_numpy() - first_position.as_py())
            yield pa.record_batch(
                {"position": positions.values, "token_id": ids.astype(np.int64)}
            )
