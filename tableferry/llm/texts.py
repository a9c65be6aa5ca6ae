"""Utilities for processing whole texts within Spark tasks, in size-limited batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.llm.arrays import lengths_to_offsets, slice_by_size

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")

# Intermediate arrays are tens of times larger than the input text.
TEXT_BYTES_PER_BATCH = 2**20


def text_or_empty(column_name: str = "text") -> Column:
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = TEXT_BYTES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds at most ``max_bytes`` of ``text``, or a single row."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch["text"]) + 1, max_bytes):
            yield batch[row_slice]
            # Arrow would otherwise retain this batch's memory while NumPy allocates for the next one.
            pa.default_memory_pool().release_unused()


def map_text_batches(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column_name: str = "text",
    piece_bytes: int = TEXT_BYTES_PER_BATCH,
) -> Column:
    """Apply ``func`` to batches of whole texts in an Arrow UDF, treating nulls as empty strings."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        # Add a fixed per-row overhead, since even an empty text has a cost.
        row_slices = slice_by_size(byte_lengths(texts) + 64, piece_bytes)
        results = pa.concat_arrays([func(texts[row_slice]) for row_slice in row_slices])
        pa.default_memory_pool().release_unused()
        return results

    # The UDF is deterministic; asNondeterministic() only stops Spark from re-evaluating it for each reference.
    return F.arrow_udf(apply_in_batches, return_type).asNondeterministic()(
        text_or_empty(column_name)
    )


def build_normalization_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z, then maps matches of ``separator_pattern`` to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


@dataclass(frozen=True)
class WordBuffer:
    """The words of a batch of texts in one buffer, with exactly one space before and after each word.

    Word ``i`` lies between the spaces at offsets ``gaps[i]`` and ``gaps[i + 1]``. Text ``t`` contains the
    words from ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    data: bytes
    gaps: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes) -> WordBuffer:
        joined = b" ".join(
            [b"", *texts.cast(pa.large_binary()).to_pylist(), b""]
        ).translate(table)
        raw = np.frombuffer(joined, np.uint8)
        is_space = raw == SPACE
        spaces_before_words = np.flatnonzero(is_space[:-1] & ~is_space[1:])
        data = raw[np.concatenate(([True], ~(is_space[:-1] & is_space[1:])))]
        offsets = np.searchsorted(
            spaces_before_words, lengths_to_offsets(byte_lengths(texts) + 1)
        )
        return cls(data.tobytes(), np.flatnonzero(data == SPACE), offsets)


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """The whitespace-separated words of a batch of texts, stored as ``codes`` that index the ``distinct`` words."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> DictionaryEncodedWords:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten()
        offsets = word_lists.offsets.to_numpy().astype(np.int64)
        # Drop the empty strings produced by leading and trailing whitespace.
        is_word = byte_lengths(words) > 0
        if not is_word.all():
            words = words.filter(is_word)
            offsets = offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
        dict_encoded = words.dictionary_encode()
        return cls(dict_encoded.dictionary, dict_encoded.indices.to_numpy(), offsets)


def find_vocabulary_indices(
    vocabulary: pa.Array, distinct_words: pa.Array
) -> np.ndarray:
    """Return the index of each distinct word in a larger vocabulary, or -1 if it is missing."""
    # Do the lookup in reverse so that the hash table is built on the smaller side.
    word_indices = (
        pc.index_in(vocabulary, value_set=distinct_words).fill_null(-1).to_numpy()
    )
    matched_indices = np.flatnonzero(word_indices >= 0)
    vocab_indices = np.full(len(distinct_words), -1)
    vocab_indices[word_indices[matched_indices]] = matched_indices
    return vocab_indices
