"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints are deduplicated before comparison. If two fingerprints are within Hamming distance ``r``
and their bits are split into ``r + 1`` blocks, at least one block matches exactly. Fingerprints are
therefore bucketed by block and compared only within a bucket. Oversized buckets are split recursively
on their remaining bits in the same way. No match is missed, regardless of corpus or group size.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.execution import union_all
from tableferry.functions.columns import quoted, row_hash, unique_column_name
from tableferry.llm.arrays import concat_ranges, mark_run_starts
from tableferry.llm.bit_slices import find_close_pairs
from tableferry.llm.clusters import (
    UnionFind,
    find_connected_components,
    find_links_by_group,
)
from tableferry.llm.staging import document_key, saved
from tableferry.llm.texts import WordBuffer, build_normalization_table, map_text_batches
from tableferry.operators.joins import Lookup, split_large_groups

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET_SIZE = 2**14

_SEED = 42
_NORMALIZATION_TABLE = build_normalization_table(rb"[\x09-\x0D]")


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of ``text`` as a signed 64-bit integer.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the XXH64 hash
    of more than half of the shingles, counting duplicates. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a text with no words hashes to 0.
    """
    return map_text_batches(
        lambda texts: _compute_fingerprints(texts, shingle_words), "bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Rows are linked if their fingerprints differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest id in the connected component. Null and empty texts are duplicates of each other.
    Rows with a null id are linked normally; ``component_id`` is null only if every id in the group is null.
    ``max_bucket_size`` limits the work per task and does not affect the result. Each text is
    fingerprinted in full by a single task, regardless of length. Empty input returns no rows.
    """
    fingerprints_df = saved(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    grouped_df = _with_group_minimum(
        fingerprints_df, F.col("doc_id"), max_distance, max_bucket_size
    )
    return grouped_df.select(
        "doc_id", "fingerprint", F.col("minimum").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return exactly one row of ``docs``, unchanged, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by row content.
    """
    fingerprints_df = docs.select(
        "doc_id",
        document_key().alias("key"),
        fingerprint(shingle_words).alias("fingerprint"),
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "key")
    grouped_df = _with_group_minimum(
        saved(fingerprints_df, "fingerprints"), sort_key, max_distance, max_bucket_size
    )

    key_col = unique_column_name(docs, "document_key")
    row_number_col = unique_column_name(docs, "place")
    duplicate_keys_df = (
        grouped_df.filter("key <> minimum.key")
        .select(F.col("key").alias(key_col))
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy(key_col).orderBy(row_hash(docs.drop("text")))
    )
    deduped_df = (
        docs.withColumn(key_col, document_key())
        .withColumn(row_number_col, row_number)
        .filter(F.col(row_number_col) == 1)
    )
    return deduped_df.join(duplicate_keys_df, key_col, "left_anti").select(
        *map(quoted, docs.columns)
    )


def link_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return sparse links between distinct ``fingerprint`` values, with the same connectivity as all close pairs."""
    if not 0 <= max_distance < max_bucket_size.bit_length():
        raise ValueError(
            "max_distance must not be negative, and a bucket must hold 2 ** max_distance fingerprints"
        )
    pending_df, masks, bucket_dfs = (
        fingerprints_df.select("fingerprint", F.lit(0).cast("bigint").alias("mask")),
        [0],
        [],
    )
    while True:
        refined_masks = {
            mask: F.array(*map(_to_signed_long, _refine_mask(mask, max_distance + 1)))
            for mask in masks
        }
        mask_map = F.create_map(
            *[
                expr
                for mask, refined in refined_masks.items()
                for expr in (_to_signed_long(mask), refined)
            ]
        )
        bucketed_df = pending_df.select(
            "fingerprint", F.explode(mask_map[F.col("mask")]).alias("mask")
        )
        # Hash collisions are harmless: the colliding buckets are just compared as one.
        bucketed_df = bucketed_df.withColumn(
            "bucket", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
        )
        small_df, oversized_df = split_large_groups(
            bucketed_df, "bucket", max_bucket_size
        )
        bucket_dfs.append(small_df.select("bucket", "fingerprint"))
        if oversized_df is None:
            return find_links_by_group(
                union_all(bucket_dfs),
                "bucket",
                lambda buckets: _link_buckets(buckets, max_distance),
            )
        pending_df = saved(
            oversized_df.select("fingerprint", "mask").distinct(), "crowded-buckets"
        )
        masks = [mask for (mask,) in pending_df.select("mask").distinct().collect()]


def _with_group_minimum(
    fingerprints_df: DataFrame, value: Column, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Add ``minimum``, the smallest ``value`` in each row's group. Singleton groups need no lookup entry."""
    aggregated_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(value).alias("own"), F.count("*").alias("copies")
    )
    distinct_df = saved(aggregated_df, "distinct-fingerprints")
    components_df = find_connected_components(
        link_fingerprints(distinct_df, max_distance, max_bucket_size)
    )
    members_df = Lookup.of(
        components_df.withColumnRenamed("node", "fingerprint")
    ).join_to(distinct_df, ["fingerprint"], "left")
    members_df = members_df.withColumn("leader", F.coalesce("leader", "fingerprint"))
    groups_df = members_df.groupBy("leader").agg(
        F.min("own").alias("minimum"), F.sum("copies").alias("rows")
    )
    duplicates_df = Lookup.of(groups_df.filter("rows > 1").drop("rows")).join_to(
        members_df, ["leader"], "inner"
    )
    joined_df = Lookup.of(duplicates_df.select("fingerprint", "minimum")).join_to(
        fingerprints_df, ["fingerprint"], "left"
    )
    return joined_df.withColumn("minimum", F.coalesce("minimum", value))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = WordBuffer.of(texts, _NORMALIZATION_TABLE)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    row_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    starts = words.gaps[first_words] + 1
    ends = words.gaps[first_words + np.minimum(word_counts, shingle_words)[row_indices]]
    shingles = map(
        words.data.__getitem__, map(slice, memoryview(starts), memoryview(ends))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
    )

    # Derive each text's set-bit counts from a histogram of values at each byte position of its hashes.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    bit_counts = [
        np.bincount(
            256 * row_indices + byte_values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        @ byte_to_bits
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None]).view("<i8")
    )


def _link_buckets(buckets: pa.Table, max_distance: int) -> pa.RecordBatch:
    fingerprints = buckets["fingerprint"].to_numpy()
    is_bucket_start = mark_run_starts(buckets["bucket"].to_numpy())
    union_find = UnionFind(fingerprints)
    for left, right in find_close_pairs(
        fingerprints,
        np.flatnonzero(is_bucket_start)[np.cumsum(is_bucket_start) - 1],
        max_distance,
    ):
        union_find.unite(left, right)
    return union_find.links()


def _refine_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the unset bits of ``mask`` into ``num_blocks`` disjoint blocks and return ``mask`` combined with each."""
    unset_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return [mask | sum(unset_bits[block::num_blocks]) for block in range(num_blocks)]


def _to_signed_long(bits: int) -> Column:
    return F.lit((bits + 2**63) % 2**64 - 2**63).cast("bigint")
