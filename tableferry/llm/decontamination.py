"""Detect benchmark contamination in a corpus and remove documents with too much overlap.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
a word n-gram from one benchmark item, or the entire item if it is shorter. Every window is matched
against the full text of every document.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.execution import union_all
from tableferry.functions.columns import quoted, unique_column_name
from tableferry.llm.arrays import (
    lengths_to_offsets,
    list_array,
    concat_ranges,
    find_row_indices,
    slice_by_size,
    struct_array,
)
from tableferry.llm.staging import broadcast, document_key, saved
from tableferry.llm.texts import (
    WordBuffer,
    build_normalization_table,
    map_text_batches,
    text_or_empty,
)
from tableferry.llm.wu_manber import WuManber
from tableferry.operators.joins import Lookup

WINDOW_WORDS = 13
MAX_SHARD_BYTES = 2**23

_NORMALIZATION_TABLE = build_normalization_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
_MATCHES_SCHEMA = "n_words bigint, spans array<struct<start: bigint, end: bigint>>, item_ids array<string>"
_PAIRS_PER_BATCH = 2**20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    min_percent: int = 5,
    max_shard_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Report each document's overlap with ``benchmark``, which must have ``item_id`` and ``text`` columns.

    Returns ``doc_id``, ``n_words``, ``spans`` (zero-based, end-exclusive word ranges covered by matching
    windows), ``n_hit`` (matched word count), ``item_ids`` (distinct, sorted as strings) and
    ``contaminated``, which is true if at least one word and at least ``min_percent`` percent of words match.

    Null text is treated as empty. Items with a null id are matched but not listed, and duplicate rows
    are reported separately. A benchmark larger than ``max_shard_bytes`` is broadcast one shard at a time,
    with one corpus scan per shard; spans from different shards may overlap.
    Each text is searched in a single task regardless of length. An empty corpus returns no rows.
    """
    matches_df = _with_matches(
        docs.select("doc_id", "text"),
        benchmark,
        "found",
        window,
        max_shard_bytes,
        ["doc_id"],
    )
    matches = F.col("found")
    return matches_df.select(
        "doc_id",
        "found.n_words",
        "found.spans",
        _count_matched_words(matches).alias("n_hit"),
        F.array_sort(F.array_distinct(F.array_compact("found.item_ids"))).alias(
            "item_ids"
        ),
        _is_contaminated(matches, min_percent).alias("contaminated"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    min_percent: int = 5,
    max_shard_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, leaving the rest unchanged."""
    match_col = unique_column_name(docs, "found")
    matches_df = _with_matches(
        docs, benchmark, match_col, window, max_shard_bytes, docs.columns
    )
    return matches_df.filter(~_is_contaminated(F.col(match_col), min_percent)).drop(
        match_col
    )


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    match_col: str,
    window: int,
    max_shard_bytes: int,
    keep_cols: list[str],
) -> DataFrame:
    """Select ``keep_cols`` and add a ``match_col`` struct with each row's matches across all shards."""
    if window < 1:
        raise ValueError("a window has at least one word")
    *prior_shards, last_shard = _shard_benchmark(benchmark, max_shard_bytes)
    keep_cols = list(map(quoted, keep_cols))
    if not prior_shards:
        return docs.select(
            *keep_cols, _build_match_column(last_shard, window).alias(match_col)
        )

    join_key = unique_column_name(docs, "document_key")
    prior_col = unique_column_name(docs, "earlier_matches")
    shard_results = (
        docs.select(
            document_key().alias(join_key),
            _build_match_column(shard, window).alias(prior_col),
        )
        for shard in prior_shards
    )
    hits_df = union_all(
        saved(df.filter(f"size({prior_col}.spans) > 0").distinct(), "benchmark-hits")
        for df in shard_results
    )
    agg_exprs = [
        F.flatten(F.collect_list(f"{prior_col}.{field}")).alias(field)
        for field in ("spans", "item_ids")
    ]
    matches_df = docs.select(
        *keep_cols,
        document_key().alias(join_key),
        _build_match_column(last_shard, window).alias(match_col),
    )
    joined_df = Lookup.of(
        hits_df.groupBy(join_key).agg(F.struct(*agg_exprs).alias(prior_col))
    ).join_to(matches_df, [join_key], "left")
    merged = F.col(match_col)
    for field in ("spans", "item_ids"):
        combined = F.sort_array(
            F.concat(f"{match_col}.{field}", f"{prior_col}.{field}")
        )
        merged = merged.withField(field, F.coalesce(combined, f"{match_col}.{field}"))
    return joined_df.select(*keep_cols, merged.alias(match_col))


def _shard_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split distinct items into shards whose measured size is at most ``max_bytes`` plus one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    item_bytes, num_shards = F.octet_length(F.concat_ws(" ", "item_id", "text")), 1
    while True:
        shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
        shard_sizes = items.groupBy(shard_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        if (
            largest_size := shard_sizes.agg(F.max("bytes")).first()[0] or 0
        ) <= max_bytes:
            return [items.filter(shard_id == i) for i in range(num_shards)]
        num_shards = math.ceil(num_shards * largest_size / max_bytes)


def _build_match_column(items: DataFrame, window: int) -> Column:
    index = broadcast(items.sparkSession, _WindowIndex(items.toArrow(), window))
    return map_text_batches(lambda texts: index.value.search(texts), _MATCHES_SCHEMA)


def _count_matched_words(matches: Column) -> Column:
    """Count the words in the union of the spans, which must be sorted by start."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        word_count = acc["words"] + max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(word_count.alias("words"), max_end.alias("reach"))

    return F.aggregate(
        matches["spans"], F.expr("named_struct('words', 0L, 'reach', 0L)"), add_span
    )["words"]


def _is_contaminated(matches: Column, min_percent: int) -> Column:
    return (F.size(matches["spans"]) > 0) & (
        100 * _count_matched_words(matches) >= min_percent * matches["n_words"]
    )


class _WindowIndex:
    """Inverted index from distinct windows to the benchmark items that contain them.

    Patterns include their surrounding spaces so that they only match whole words.
    """

    def __init__(self, items: pa.Table, window: int) -> None:
        words = WordBuffer.of(items["text"].combine_chunks(), _NORMALIZATION_TABLE)
        lengths = np.diff(words.bounds)
        counts = np.where(lengths > 0, np.maximum(lengths - window + 1, 1), 0)
        item_indices = np.repeat(np.arange(len(counts)), counts)
        first_words = concat_ranges(words.bounds[:-1], counts)
        sizes = np.minimum(lengths, window)[item_indices]
        starts = words.gaps[first_words]
        ends = words.gaps[first_words + sizes] + 1

        digests = (
            xxhash.xxh3_128_digest(words.data[start:end])
            for start, end in zip(starts, ends, strict=True)
        )
        _, unique_indices, pattern_ids = np.unique(
            np.fromiter(digests, "S16"), return_index=True, return_inverse=True
        )
        self.matcher = WuManber(
            words.data, starts[unique_indices], ends[unique_indices]
        )
        self.sizes = sizes[unique_indices]
        self.owners = item_indices[np.argsort(pattern_ids)]
        self.owner_bounds = lengths_to_offsets(np.bincount(pattern_ids))
        self.item_ids = items["item_id"].combine_chunks()

    def search(self, texts: pa.Array) -> pa.StructArray:
        words = WordBuffer.of(texts, _NORMALIZATION_TABLE)
        byte_offsets, pattern_ids = self.matcher.find(words.data)
        order = np.argsort(byte_offsets)
        starts = np.searchsorted(words.gaps, byte_offsets[order])
        pattern_ids = pattern_ids[order]
        ends = starts + self.sizes[pattern_ids]
        rows = find_row_indices(words.bounds, starts)
        in_bounds = ends <= words.bounds[rows + 1]
        return struct_array(
            n_words=np.diff(words.bounds),
            spans=_merge_spans(
                starts[in_bounds], ends[in_bounds], rows[in_bounds], words.bounds
            ),
            item_ids=self._items(rows[in_bounds], pattern_ids[in_bounds], len(texts)),
        )

    def _items(
        self, rows: np.ndarray, pattern_ids: np.ndarray, num_texts: int
    ) -> pa.ListArray:
        rows, pattern_ids = np.divmod(np.unique(rows << 32 | pattern_ids), 2**32)
        starts = self.owner_bounds[pattern_ids]
        counts = self.owner_bounds[pattern_ids + 1] - starts
        packed_pairs = [rows[:0]]
        for batch in slice_by_size(counts, _PAIRS_PER_BATCH):
            items = self.owners[concat_ranges(starts[batch], counts[batch])]
            packed_pairs.append(
                np.unique(np.repeat(rows[batch], counts[batch]) << 32 | items)
            )
        rows, items = np.divmod(np.unique(np.concatenate(packed_pairs)), 2**32)
        return list_array(
            self.item_ids.take(items), np.searchsorted(rows, np.arange(num_texts + 1))
        )


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Merge overlapping matches, already sorted by start, into spans of word offsets relative to each text."""
    max_ends = np.maximum.accumulate(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] >= max_ends[:-1]
    text_offsets = bounds[rows[is_span_start]]
    spans = struct_array(
        start=starts[is_span_start] - text_offsets,
        end=max_ends[np.roll(is_span_start, -1)] - text_offsets,
    )
    return list_array(
        spans, np.searchsorted(rows[is_span_start], np.arange(len(bounds)))
    )
