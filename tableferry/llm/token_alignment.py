"""Token alignment between two tokenizers over the same texts, for cross-tokenizer distillation.

A token from A and a token from B are *linked* if their byte ranges overlap. The text is split wherever both
end on the same byte, and the tokens between two such boundaries form a *group*. Texts are encoded once and
stored as packed ids. Everything else is derived from those ids within tasks, so only id pair counts are
shuffled, never tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.llm.arrays import (
    lengths_to_offsets,
    list_array,
    offsets_to_row_indices,
    row_sums,
    slice_by_size,
    struct_array,
)
from tableferry.llm.lockstep import (
    TokenLinks,
    TokenBatch,
    build_group_labels,
    format_groups,
    align_tokens,
)
from tableferry.llm.spelling_tokenizers import JointEncoder, load_tokenizer
from tableferry.llm.staging import broadcast, is_most_frequent, saved
from tableferry.llm.texts import byte_lengths, map_text_batches
from tableferry.storage import Location

_TEXT_BYTES_PER_BATCH = 2**22
_ID_BYTES_PER_BATCH = 2**21
_ID_BITS = 32
_LINKS_SCHEMA = "group bigint, a_place bigint, b_place bigint, a_id bigint, b_id bigint, start bigint, end bigint"


@dataclass(frozen=True)
class _TokenLengths:
    """The byte length of every token in vocabularies A and B."""

    token_bytes: tuple[np.ndarray, np.ndarray]

    @cached_property
    def labels(self) -> pa.Array:
        return build_group_labels(max(map(len, self.token_bytes)))

    def tokens(self, side: int, packed_ids: pa.Array) -> TokenBatch:
        id_type = np.dtype("<u2" if len(self.token_bytes[side]) <= 2**16 else "<u4")
        ids = np.frombuffer(b"".join(packed_ids.to_pylist()), id_type)
        return TokenBatch.of(
            ids,
            lengths_to_offsets(byte_lengths(packed_ids) // id_type.itemsize),
            self.token_bytes[side],
        )


class _AlignedBatch(NamedTuple):
    """A batch of encoded texts with their tokens and links. ``bounds`` holds the offsets of each text's links."""

    rows: pa.RecordBatch
    a: TokenBatch
    b: TokenBatch
    links: TokenLinks
    bounds: np.ndarray

    def coded_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct id pairs, each packed into one integer, and each link's index into them."""
        a_ids = self.a.ids.take(self.links.a)
        b_ids = self.b.ids.take(self.links.b)
        dict_encoded = pa.array(
            a_ids.astype(np.int64) << _ID_BITS | b_ids
        ).dictionary_encode()
        return dict_encoded.dictionary.to_numpy(), dict_encoded.indices.to_numpy()

    def per_text(
        self, **columns: np.ndarray | pa.Array
    ) -> dict[str, np.ndarray | pa.Array]:
        return {"row": self.rows["row"], "doc_id": self.rows["doc_id"], **columns}


@dataclass(frozen=True)
class Alignment:
    """A corpus encoded with two tokenizers. Results include ``doc_id``, plus ``row`` to distinguish duplicate ids."""

    encoded: DataFrame
    vocabularies: Broadcast[_TokenLengths]

    def groups(self) -> DataFrame:
        """Return ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups`` (e.g. ``a1,a2|b1;a3|b2,b3``) per text."""
        vocabularies = self.vocabularies
        counts_ddl = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
        schema = self._keyed(f"{counts_ddl}, groups string")
        return self._merged(
            lambda merged: _summarize_groups(merged, vocabularies.value.labels), schema
        )

    def links(self) -> DataFrame:
        """Return one row per link with its ``group``, both tokens' positions and ids, and their overlapping byte range.

        Indices are zero-based within each text, where byte 0 is the prepended space. ``end`` is exclusive.
        """
        return self._merged(_build_link_columns, self._keyed(_LINKS_SCHEMA))

    @cached_property
    def pairs(self) -> DataFrame:
        """The link ``count`` per (``a_id``, ``b_id``). ``is_best`` flags the top count per ``b_id``, including ties."""
        grouped_counts = self._merged(
            _count_pairs, "pair bigint, count bigint"
        ).groupBy("pair")
        pairs_df = grouped_counts.agg(F.sum("count").alias("count")).selectExpr(
            "pair",
            f"int(pair >> {_ID_BITS}) AS a_id",
            f"int(pair & {2**_ID_BITS - 1}) AS b_id",
            "count",
        )
        is_best = F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
        return saved(pairs_df.withColumn("is_best", is_best), "token-pairs")

    def support(self, max_broadcast_pairs: int = 2**20) -> DataFrame:
        """Aggregate :attr:`pairs` over each text's links into ``count_sum`` and ``n_best``, the number of best links.

        At most ``max_broadcast_pairs`` of the most frequent pairs are broadcast. The rest are resolved with a
        join, which shuffles few links and has no hot keys because those pairs are rare.
        """
        frequent_pairs = (
            self.pairs.filter(is_most_frequent(self.pairs, max_broadcast_pairs))
            .toArrow()
            .sort_by("pair")
        )
        broadcast_pairs = broadcast(
            self.encoded.sparkSession,
            [frequent_pairs[name].to_numpy() for name in ("pair", "count", "is_best")],
        )
        schema = self._keyed(
            "n_best bigint, count_sum decimal(28,0), unlisted array<bigint>"
        )
        partial_df = saved(
            self._merged(
                lambda merged: _compute_frequent_pair_support(
                    merged, *broadcast_pairs.value
                ),
                schema,
            ),
            "pair-support",
        )
        joined_df = partial_df.select(
            "row", "doc_id", F.explode("unlisted").alias("pair")
        ).join(self.pairs, "pair")
        rare_support_df = joined_df.selectExpr(
            "row", "doc_id", "bigint(is_best) AS n_best", "count AS count_sum"
        )
        aggregations = [F.sum(name).alias(name) for name in ("n_best", "count_sum")]
        return (
            partial_df.drop("unlisted")
            .unionByName(rare_support_df)
            .groupBy("row", "doc_id")
            .agg(*aggregations)
        )

    def _keyed(self, columns_ddl: str) -> StructType:
        return StructType(
            [
                *self.encoded.select("row", "doc_id").schema,
                *StructType.fromDDL(columns_ddl),
            ]
        )

    def _merged(
        self, build_columns: Callable[[_AlignedBatch], dict], schema: StructType | str
    ) -> DataFrame:
        vocabularies = self.vocabularies

        def align_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in slice_by_size(
                    byte_lengths(batch["a"]) + byte_lengths(batch["b"]) + 16,
                    _ID_BYTES_PER_BATCH,
                ):
                    a, b = (
                        vocabularies.value.tokens(side, batch[name][row_slice])
                        for side, name in enumerate("ab")
                    )
                    links = align_tokens(a, b)
                    link_offsets = np.searchsorted(
                        links.a, a.bounds.astype(links.a.dtype)
                    )
                    yield pa.record_batch(
                        build_columns(
                            _AlignedBatch(batch[row_slice], a, b, links, link_offsets)
                        )
                    )

        return self.encoded.mapInArrow(align_batches, schema)


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str) -> Alignment:
    """Encode each text with the tokenizers at the two paths, adding a leading space and no special tokens.

    Each file holds either a byte-level ``tokenizers`` vocabulary or a SentencePiece model. Special token strings
    are treated as plain text. A text gets no tokens if it is null, empty or invalid UTF-8, or if it fails to
    round-trip through either tokenizer. Each text is processed in full by a single task, regardless of length.
    Rows with null or duplicate ids are kept separate and all counted. Other columns are ignored, and empty
    input produces empty results.
    """
    spark = docs.sparkSession
    tokenizers = [
        load_tokenizer(Location(spark, path).read_bytes()) for path in (a_path, b_path)
    ]
    encoder = broadcast(spark, JointEncoder(tokenizers))
    ids = map_text_batches(
        lambda texts: _encode_and_pack(texts, encoder.value),
        "a binary, b binary",
        piece_bytes=_TEXT_BYTES_PER_BATCH,
    )
    texts_df = docs.select(
        "doc_id", F.try_validate_utf8(F.col("text").cast("string")).alias("text")
    )
    # Encoding costs far more than a shuffle, so repartition an input with too few partitions to use all cores.
    if texts_df.rdd.getNumPartitions() < (
        parallelism := spark.sparkContext.defaultParallelism
    ):
        texts_df = texts_df.repartition(parallelism)
    ids_df = texts_df.select("doc_id", ids.alias("ids")).select("doc_id", "ids.*")
    encoded_df = saved(
        ids_df.withColumn("row", F.monotonically_increasing_id()),
        "aligned-ids",
        compression="zstd",
    )
    token_lengths = tuple(byte_lengths(tokenizer.spellings) for tokenizer in tokenizers)
    return Alignment(encoded_df, broadcast(spark, _TokenLengths(token_lengths)))


def _encode_and_pack(texts: pa.Array, encoder: JointEncoder) -> pa.StructArray:
    a, b = (
        pa.array(
            [ids[start:stop].tobytes() for start, stop in pairwise(offsets)],
            pa.binary(),
        )
        for ids, offsets in encoder.encode(texts)
    )
    return struct_array(a=a, b=b)


def _summarize_groups(merged: _AlignedBatch, labels: pa.Array) -> dict:
    return merged.per_text(
        n_a=np.diff(merged.a.bounds),
        n_b=np.diff(merged.b.bounds),
        n_groups=row_sums(merged.links.is_cut, merged.bounds, np.int64),
        n_links=np.diff(merged.bounds),
        groups=format_groups(merged.a, merged.b, merged.links, labels),
    )


def _build_link_columns(merged: _AlignedBatch) -> dict:
    _, a, b, links, link_offsets = merged
    row_indices = offsets_to_row_indices(link_offsets)
    group_indices = lengths_to_offsets(links.is_cut)
    # Links are contiguous: each starts where the previous one ends.
    byte_offsets = np.append(0, np.minimum(a.ends[links.a], b.ends[links.b]))
    columns = {
        "group": group_indices[:-1] - group_indices[link_offsets][row_indices],
        "a_place": links.a - a.bounds[row_indices],
        "b_place": links.b - b.bounds[row_indices],
        "a_id": a.ids[links.a],
        "b_id": b.ids[links.b],
        "start": byte_offsets[:-1] - byte_offsets[link_offsets][row_indices],
        "end": byte_offsets[1:] - byte_offsets[link_offsets][row_indices],
    }
    key_columns = {
        name: values.take(row_indices) for name, values in merged.per_text().items()
    }
    return key_columns | {
        name: values.astype(np.int64) for name, values in columns.items()
    }


def _count_pairs(merged: _AlignedBatch) -> dict:
    pairs, codes = merged.coded_pairs()
    return {"pair": pairs, "count": np.bincount(codes)}


def _compute_frequent_pair_support(
    merged: _AlignedBatch,
    frequent_pairs: np.ndarray,
    counts: np.ndarray,
    is_best: np.ndarray,
) -> dict:
    pairs, codes = merged.coded_pairs()
    pair_indices = np.searchsorted(frequent_pairs, pairs)
    pair_indices[np.append(frequent_pairs, -1)[pair_indices] != pairs] = -1
    link_counts = np.append(counts, 0)[pair_indices].take(codes)
    unmatched_links = np.flatnonzero(link_counts == 0)
    # Sum the high and low halves separately, since a long text's total can overflow 64 bits in a large corpus.
    high, low = (
        row_sums(half, merged.bounds, np.int64)
        for half in (link_counts >> 32, link_counts & 2**32 - 1)
    )
    return merged.per_text(
        n_best=row_sums(
            np.append(is_best, False)[pair_indices].take(codes), merged.bounds, np.int64
        ),
        count_sum=pa.array(
            (high.astype(object) << 32) + low.astype(object), pa.decimal128(28)
        ),
        unlisted=list_array(
            pairs[codes[unmatched_links]],
            np.searchsorted(unmatched_links, merged.bounds),
        ),
    )
