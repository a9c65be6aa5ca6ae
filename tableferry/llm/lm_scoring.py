"""Train a maximum-entropy language model on a corpus and score documents with it.

Each text is tokenized into ASCII-lowercased words plus an end token. Counts for all training tokens are stored
in a distributed table. The most frequent tokens get a dedicated model slot; the rest are hashed by suffix into
shared slots, where a hierarchical softmax selects the word. Every training token therefore keeps its identity,
both as a target and as context, however rare it is. Priors use add-one smoothing, and each shared slot reserves
a count of one for out-of-vocabulary (OOV) words. The untrained model is thus the add-one unigram model, and
training adds the dependence on context.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.llm.arrays import (
    lengths_to_offsets,
    list_array,
    row_sums,
    find_row_indices,
    struct_array,
)
from tableferry.llm.averaging import (
    UPDATES_SCHEMA,
    apply_averaged_updates,
    compute_updates,
)
from tableferry.llm.maxent import BACK_OFFS, FEATURES, Examples, MaxEnt
from tableferry.llm.staging import broadcast, is_most_frequent, saved
from tableferry.llm.texts import (
    DictionaryEncodedWords,
    byte_lengths,
    map_text_batches,
    split_batches,
    find_vocabulary_indices,
    text_or_empty,
)
from tableferry.llm.word_tree import WordTree
from tableferry.operators.joins import salted_join
from tableferry.operators.ordering import MaterializedOrder
from tableferry.session import session_settings

END_TOKEN = ""

_MAX_VOCAB_WORD_BYTES = 64
_TEXT_BYTES_PER_BATCH = 2**22
_LEAF_BYTES_PER_BATCH = 2**21
_PARTIAL_ENCODING_SCHEMA = (
    "text binary, unlisted array<struct<place: bigint, token: string>>"
)
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"
# Each training step saves or collects its result, so Spark can clean up its shuffle files.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent tokens and their leaf IDs, by descending count. Broadcast to tasks to avoid a join."""

    tokens: pa.Array
    leaves: np.ndarray
    own_slots: int
    shared_slots: int

    def look_up(self, unique_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's frequency rank (-1 if not in this vocabulary) and its slot."""
        ranks = find_vocabulary_indices(self.tokens, unique_tokens)
        padded = pc.binary_join_element_wise(
            b"  ", unique_tokens.cast(pa.binary()), b""
        )
        suffixes = np.frombuffer(
            pc.binary_slice(padded, -2, 2**31 - 1).buffers()[2],
            "<u2",
            len(unique_tokens),
        )
        hashed_slots = (
            self.own_slots
            + (suffixes.astype(np.int64) * 40503 >> 7) % self.shared_slots
        )
        return ranks, np.where(
            (ranks >= 0) & (ranks < self.own_slots), ranks, hashed_slots
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model.

    ``counts`` has one row per distinct training token, including its ``leaf`` ID. ``train_tokens`` and
    ``distinct_tokens`` are the total and distinct token counts. ``corpus`` holds all encoded input documents,
    including held-out ones.
    """

    counts: DataFrame
    corpus: DataFrame
    train_tokens: int
    distinct_tokens: int
    slot_masses: np.ndarray
    vocabulary: Broadcast[Vocabulary]
    tree: Broadcast[WordTree]
    maxent: Broadcast[MaxEnt]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row of ``docs``.

        Both scores are log10 probabilities of the whole text: ``base_score`` under the add-one unigram model
        and ``score`` under this model. Null or empty text is scored as just the end token. Each text is scored
        in a single task, regardless of length. Rows with null or duplicate IDs are preserved, and empty input
        returns no rows.
        """
        return self._scored(
            _encode_documents(
                docs.select("doc_id", "text"), self.counts, self.vocabulary, self.tree
            )
        )

    def score_corpus(self) -> DataFrame:
        """Like :meth:`score`, but for all documents passed at fit time, reusing their encoding."""
        return self._scored(self.corpus.drop("share"))

    def _scored(self, encoded_df: DataFrame) -> DataFrame:
        tree = self.tree
        maxent = self.maxent
        smoothed_total = self.train_tokens + self.distinct_tokens + 1
        return encoded_df.mapInArrow(
            lambda batches: _score_batches(
                batches, tree.value, maxent.value, smoothed_total
            ),
            StructType(
                [encoded_df.schema["doc_id"], *StructType.fromDDL(_SCORES_SCHEMA)]
            ),
        )


def fit_language_model(
    docs: DataFrame,
    held_out: Column | None = None,
    *,
    classes: int = 16,
    hash_bits: int = 17,
    listed_tokens: int = 2**18,
    syncs: int = 2,
    tokens_per_copy: int = 2**22,
    fan_in: int = 1024,
    seed: int = 0,
) -> LanguageModel:
    """Count tokens and train for one epoch on the ``docs`` that are not ``held_out``. Rows are not deduplicated.

    The model has ``classes`` classes of ``classes`` slots each, and ``2 ** hash_bits`` weight rows per feature.
    At most ``listed_tokens`` short tokens are broadcast; the rest are resolved with a join. Documents are hashed
    into ``syncs`` shards. For each shard, tasks train model replicas on about ``tokens_per_copy`` tokens each, and
    Spark averages the updates per weight row, weighted by visit count and merging ``fan_in`` replicas at a time.
    The weights therefore depend slightly on how ``docs`` is partitioned; the counts do not. Empty input produces
    a model with an empty vocabulary.
    """
    is_held_out = F.lit(False) if held_out is None else held_out.eqNullSafe(True)
    shard = F.when(
        ~is_held_out, F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(max(syncs, 1)))
    )
    spark = docs.sparkSession
    texts_df = docs.select(
        "doc_id", text_or_empty().alias("text"), shard.alias("share")
    )
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        batch_counts_df = (
            texts_df.filter(F.isnotnull("share"))
            .select("text")
            .mapInArrow(_count_tokens, "token string, count long")
        )
        counts_df = saved(
            batch_counts_df.groupBy("token").agg(F.sum("count").alias("count")),
            "token-counts",
        )
        train_tokens, distinct_tokens = counts_df.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        in_vocabulary = _is_short_token() & is_most_frequent(
            counts_df.filter(_is_short_token()), listed_tokens
        )
        dedicated_slots = classes**2 // 4
        top_tokens = _sort_by_frequency(
            counts_df.filter(_is_short_token())
            .sort(F.desc("count"), "token")
            .limit(dedicated_slots)
        )
        slot_vocab = Vocabulary(
            top_tokens["token"],
            np.arange(len(top_tokens)),
            dedicated_slots,
            classes**2 - dedicated_slots,
        )
        counts_df = saved(
            _with_leaves(counts_df, distinct_tokens, slot_vocab), "token-leaves"
        )
        vocab_batch = _sort_by_frequency(counts_df.filter(in_vocabulary))
        vocabulary = broadcast(
            spark,
            replace(
                slot_vocab,
                tokens=vocab_batch["token"],
                leaves=vocab_batch["leaf"].to_numpy(),
            ),
        )
        word_tree = _build_word_tree(counts_df, dedicated_slots, classes)
        tree = broadcast(spark, word_tree)
        slot_masses = word_tree.slot_masses()

        corpus_df = saved(
            _encode_documents(texts_df, counts_df, vocabulary, tree), "encoded-corpus"
        )
        maxent = MaxEnt.untrained(
            slot_masses, classes, hash_bits, len(FEATURES) + len(BACK_OFFS)
        )
        for shard_id in range(syncs):
            num_replicas = max(1, math.ceil(train_tokens / syncs / tokens_per_copy))
            maxent = _train_distributed(
                maxent,
                corpus_df.filter(F.col("share") == shard_id),
                tree,
                num_replicas,
                fan_in,
                seed + shard_id,
            )
    token_stats = train_tokens, distinct_tokens, slot_masses
    return LanguageModel(
        counts_df, corpus_df, *token_stats, vocabulary, tree, broadcast(spark, maxent)
    )


def _tokenize(texts: pa.Array) -> DictionaryEncodedWords:
    words = DictionaryEncodedWords.of(pc.ascii_lower(texts))
    codes = np.insert(words.codes, words.bounds[1:], len(words.distinct))
    unique_tokens = pa.concat_arrays([words.distinct, pa.array([END_TOKEN])])
    return DictionaryEncodedWords(
        unique_tokens, codes, words.bounds + np.arange(len(words.bounds))
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 2 * _TEXT_BYTES_PER_BATCH):
        tokens = _tokenize(batch["text"])
        yield pa.record_batch(
            {"token": tokens.distinct, "count": np.bincount(tokens.codes)}
        )


def _is_short_token() -> Column:
    return F.octet_length("token") <= _MAX_VOCAB_WORD_BYTES


def _sort_by_frequency(counts_df: DataFrame) -> pa.RecordBatch:
    table = counts_df.toArrow().sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    columns = {name: table[name].combine_chunks() for name in table.column_names}
    return pa.record_batch(columns | {"token": columns["token"].cast(pa.string())})


def _with_leaves(
    counts_df: DataFrame, distinct_tokens: int, slot_vocab: Vocabulary
) -> DataFrame:
    """Add each token's ``slot`` and ``leaf``. The last leaf of each shared slot is reserved for OOV words."""

    def assign_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "slot", pa.array(slot_vocab.look_up(batch["token"])[1])
            )

    slots_df = counts_df.mapInArrow(
        assign_slots, "token string, count bigint, slot bigint"
    )
    sorted_df = slots_df.sort("slot", F.desc("count"), "token").withColumn(
        "position", F.monotonically_increasing_id()
    )
    numbered_df = MaterializedOrder(
        saved(sorted_df, "token-order"), "position", distinct_tokens, is_gapless=False
    ).numbered
    leaf = (
        F.col("position")
        - 1
        + F.greatest(F.col("slot") - slot_vocab.own_slots, F.lit(0))
    )
    return numbered_df.select("token", "count", "slot", leaf.alias("leaf"))


def _build_word_tree(
    counts_df: DataFrame, dedicated_slots: int, width: int
) -> WordTree:
    histogram = (
        counts_df.groupBy("slot", "count").agg(F.count("*").alias("size")).toArrow()
    )
    shared_slots = np.arange(dedicated_slots, width**2)
    oov_entries = shared_slots, np.zeros_like(shared_slots), np.ones_like(shared_slots)
    return WordTree.of(
        *np.hstack(([column.to_numpy() for column in histogram.columns], oov_entries)),
        width,
    )


def _encode_documents(
    docs: DataFrame,
    counts_df: DataFrame,
    vocabulary: Broadcast[Vocabulary],
    tree: Broadcast[WordTree],
) -> DataFrame:
    """Encode ``text`` as packed leaf IDs and add ``found``, the positions and leaf IDs resolved by a join."""
    partial_encoding = map_text_batches(
        lambda texts: _encode_with_vocabulary(texts, vocabulary.value, tree.value),
        _PARTIAL_ENCODING_SCHEMA,
        piece_bytes=_TEXT_BYTES_PER_BATCH,
    )
    encoded_df = docs.withColumn("text", partial_encoding).select(
        *docs.drop("text").columns, "text.*"
    )
    encoded_df = saved(
        encoded_df.withColumn("row", F.monotonically_increasing_id()), "encoded-texts"
    )
    resolved_df = (
        salted_join(
            encoded_df.select("row", F.inline("unlisted")),
            counts_df.select("token", "leaf"),
            ["token"],
        )
        .groupBy("row")
        .agg(F.collect_list(F.struct("place", "leaf")).alias("found"))
    )
    return encoded_df.join(resolved_df, "row", "left").drop("row", "unlisted")


def _encode_with_vocabulary(
    texts: pa.Array, vocabulary: Vocabulary, tree: WordTree
) -> pa.StructArray:
    """Encode texts with the broadcast vocabulary. Unmatched tokens get an OOV leaf until the join resolves them."""
    tokens = _tokenize(texts)
    ranks, slots = vocabulary.look_up(tokens.distinct)
    leaves = np.where(
        ranks >= 0,
        np.append(vocabulary.leaves, 0)[ranks],
        tree.slot_bounds[slots + 1] - 1,
    )
    leaves = leaves.astype(tree.leaf_type)[tokens.codes]
    unmatched_indices = np.flatnonzero((ranks < 0)[tokens.codes])
    positions = (
        unmatched_indices
        - tokens.bounds[find_row_indices(tokens.bounds, unmatched_indices)]
    )
    unmatched_tokens = struct_array(
        place=positions, token=tokens.distinct.take(tokens.codes[unmatched_indices])
    )
    return struct_array(
        text=pa.array(
            [leaves[start:stop].tobytes() for start, stop in pairwise(tokens.bounds)],
            pa.binary(),
        ),
        unlisted=list_array(
            unmatched_tokens, np.searchsorted(unmatched_indices, tokens.bounds)
        ),
    )


def _unpack_leaves(
    batch: pa.RecordBatch, tree: WordTree
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf ID of every token in an encoded batch, and the offsets of each text."""
    leaves = np.frombuffer(bytearray().join(batch["text"].to_pylist()), tree.leaf_type)
    offsets = lengths_to_offsets(byte_lengths(batch["text"]) // leaves.itemsize)
    resolved = batch["found"].flatten()
    lengths = batch["found"].value_lengths().fill_null(0).to_numpy()
    leaves[np.repeat(offsets[:-1], lengths) + resolved.field("place").to_numpy()] = (
        resolved.field("leaf").to_numpy()
    )
    return leaves, offsets


def _train_distributed(
    maxent: MaxEnt,
    encoded_df: DataFrame,
    tree: Broadcast[WordTree],
    num_replicas: int,
    fan_in: int,
    seed: int,
) -> MaxEnt:
    initial_model = broadcast(encoded_df.sparkSession, maxent)
    train_df = encoded_df.select("text", "found").coalesce(num_replicas)
    updates_df = train_df.mapInArrow(
        lambda batches: _train_replica(batches, initial_model.value, tree.value, seed),
        UPDATES_SCHEMA,
    )
    trained_model = apply_averaged_updates(maxent, updates_df, num_replicas, fan_in)
    initial_model.unpersist()
    return trained_model


def _train_replica(
    batches: Iterable[pa.RecordBatch], initial_model: MaxEnt, tree: WordTree, seed: int
) -> Iterator[pa.RecordBatch]:
    replica = initial_model.copy()
    rng = np.random.default_rng(seed)
    for batch in split_batches(batches, _LEAF_BYTES_PER_BATCH):
        replica.learn(Examples.of_leaves(*_unpack_leaves(batch, tree), tree), rng)
    yield from compute_updates(initial_model, replica, TaskContext.get().partitionId())


def _score_batches(
    batches: Iterable[pa.RecordBatch],
    tree: WordTree,
    maxent: MaxEnt,
    smoothed_total: int,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _LEAF_BYTES_PER_BATCH):
        leaves, offsets = _unpack_leaves(batch, tree)
        examples = Examples.of_leaves(leaves, offsets, tree)
        counts = tree.counts(examples.paths.leaves)
        log_probs = maxent.log_probabilities(examples)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": row_sums(
                    (counts > 0).take(examples.codes), offsets, np.int64
                ),
                "base_score": row_sums(
                    np.log10((counts + 1) / smoothed_total).take(examples.codes),
                    offsets,
                ),
                "score": row_sums(log_probs, offsets) / math.log(10),
            }
        )
