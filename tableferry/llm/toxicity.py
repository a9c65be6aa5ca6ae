"""A toxicity classifier over character n-grams, scaled by naive Bayes log-count ratios.

Implements the model from Wang and Manning, "Baselines and Bigrams" (2012), with a logistic loss. Features
are binary n-gram indicators rather than counts, so an insult has the same weight regardless of text length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.llm.arrays import (
    lengths_to_offsets,
    list_array,
    row_sums,
    find_row_indices,
    mark_run_starts,
    slice_by_size,
)
from tableferry.llm.labelled import MAX_TRAINING_ROWS, sample_training_data
from tableferry.llm.logistic import fit_logistic, sigmoid
from tableferry.llm.staging import saved
from tableferry.llm.texts import (
    SPACE,
    WordBuffer,
    build_normalization_table,
    map_text_batches,
    split_batches,
)

# Symbols such as * $ @ are kept inside words because they are used to mask letters.
_NORMALIZATION_TABLE = build_normalization_table(
    rb"""[\x00-\x20.,;:!?"'()\[\]{}<>/|]"""
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_FEATURES_PER_BLOCK = 2**20


@dataclass(frozen=True)
class NGrams:
    """Hashed character n-grams of lowercased words, with each word padded by a space on both sides."""

    shortest: int = 3
    longest: int = 7
    hash_bits: int = 22

    def of(
        self, texts: pa.Array, feature_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct n-gram hashes and the row offsets, filtered by ``feature_mask`` if given."""
        words = WordBuffer.of(pc.utf8_lower(texts), _NORMALIZATION_TABLE)
        code_points = np.frombuffer(words.data.decode().encode("utf-32-le"), np.uint32)
        in_word = code_points != SPACE
        text_starts = np.flatnonzero(~in_word)[words.bounds]
        hashes = np.zeros_like(code_points)
        is_single_word = np.ones_like(in_word)
        pair_chunks = []
        for length in range(1, self.longest + 1):
            count = max(0, len(code_points) - length + 1)
            hashes = (hashes[:count] + code_points[length - 1 :]) * _HASH_MULTIPLIER
            is_single_word = is_single_word[:count] & (
                length < 3 or in_word[length - 2 : length - 2 + count]
            )
            if length >= self.shortest:
                features = hashes >> np.uint32(32 - self.hash_bits)
                positions = np.flatnonzero(
                    is_single_word
                    if feature_mask is None
                    else is_single_word & feature_mask[features]
                )
                pair_chunks.append(
                    find_row_indices(text_starts, positions) << 32 | features[positions]
                )
        pairs = np.sort(np.concatenate(pair_chunks))
        pairs = pairs[mark_run_starts(pairs)]
        bounds = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
        return pairs[: bounds[-1]] & 0xFFFFFFFF, bounds

    def among(
        self, texts: pa.Array, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the sorted ``features`` present in each text, and the row offsets."""
        feature_mask = np.zeros(2**self.hash_bits, bool)
        feature_mask[features] = True
        hashes, bounds = self.of(texts, feature_mask)
        return np.searchsorted(features, hashes).astype(np.int32), bounds


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight for each of the sorted ``features``, premultiplied by its log-count ratio."""

    ngrams: NGrams
    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        feature_indices, bounds = self.ngrams.among(texts, self.features)
        return pa.array(
            sigmoid(self.intercept + row_sums(self.weights[feature_indices], bounds))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for every row, including duplicates, without a shuffle.

        A null or empty text has no features, so its score depends only on the intercept. A very long text is
        scored in full by a single task. Empty input returns no rows.
        """
        return docs.select(
            "doc_id", map_text_batches(self.probabilities, "double").alias("score")
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    ngrams: NGrams = NGrams(),
    max_rows: int = MAX_TRAINING_ROWS,
    min_evidence: float = 12.0,
    l2: float = 2.0,
    max_collected: int = 2**24,
    seed: int = 0,
) -> ToxicityModel:
    """Fit the model on at most ``max_rows`` documents. ``labels`` has ``doc_id`` and ``label`` (1 for toxic).

    Selects every n-gram whose likelihood-ratio statistic is at least ``min_evidence``; the hash space bounds
    the number of features. If the sample's feature matrix has at most ``max_collected`` entries, it is collected
    and the weights are fitted on the driver. Otherwise the same matrix-vector products run on the executors.
    If the labels contain only one class, every text is assigned that class. With no labels, every score is 0.5.
    """
    sample_df = saved(
        sample_training_data(docs, labels, max_rows, seed), "toxicity-sample"
    )
    total_toxic, total_clean = sample_df.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    counts = (
        sample_df.mapInArrow(
            lambda batches: _count_by_class(batches, ngrams),
            "feature bigint, clean int, toxic int",
        )
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn(
            "evidence",
            _likelihood_ratio(F.col("toxic"), F.col("clean"), total_toxic, total_clean),
        )
        .filter(F.col("evidence") >= min_evidence)
        .drop("evidence")
        .toArrow()
        .sort_by("feature")
    )
    features, toxic_counts, clean_counts = (
        counts[name].to_numpy() for name in ("feature", "toxic", "clean")
    )
    ratios = np.log((toxic_counts + 1) / (total_toxic + 2)) - np.log(
        (clean_counts + 1) / (total_clean + 2)
    )

    feature_indices = map_text_batches(
        lambda texts: list_array(*ngrams.among(texts, features)), "array<int>"
    )
    features_df = sample_df.select("doc_id", "label", feature_indices.alias("held"))
    if (toxic_counts + clean_counts).sum() <= max_collected:
        collected = features_df.toArrow().sort_by("doc_id")
        matrix = _LocalFeatureMatrix(collected["held"].combine_chunks(), ratios)
    else:
        collected = sample_df.select("doc_id", "label").toArrow().sort_by("doc_id")
        matrix = _DistributedFeatureMatrix(
            saved(features_df, "toxicity-features"),
            collected["doc_id"].to_numpy(),
            ratios,
        )
    intercept, weights = fit_logistic(
        matrix.times, matrix.transposed_times, collected["label"].to_numpy(), l2=l2
    )
    return ToxicityModel(ngrams, features, weights * ratios, intercept)


def _count_by_class(
    batches: Iterable[pa.RecordBatch], ngrams: NGrams
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2**ngrams.hash_bits, 2), np.int32)
    for batch in split_batches(batches):
        features, bounds = ngrams.of(batch["text"])
        np.add.at(
            counts.ravel(),
            2 * features + np.repeat(batch["label"].to_numpy(), np.diff(bounds)),
            np.int32(1),
        )
    seen = np.flatnonzero(counts[:, 0] | counts[:, 1])
    yield pa.record_batch(
        {"feature": seen, "clean": counts[seen, 0], "toxic": counts[seen, 1]}
    )


def _likelihood_ratio(
    toxic: Column, clean: Column, total_toxic: int, total_clean: int
) -> Column:
    """Compute the G-test statistic for the 2x2 contingency table of class and feature presence."""

    def weighted_entropy(first: Column, second: Column) -> Column:
        total_term, *class_terms = (
            count * F.log(F.greatest(count, F.lit(1)))
            for count in (first + second, first, second)
        )
        return total_term - class_terms[0] - class_terms[1]

    total_entropy = weighted_entropy(F.lit(total_toxic), F.lit(total_clean))
    return 2 * (
        total_entropy
        - weighted_entropy(toxic, clean)
        - weighted_entropy(total_toxic - toxic, total_clean - clean)
    )


class _LocalFeatureMatrix:
    """An in-memory sparse matrix whose entries are the log-count ratios of the features present in each row."""

    def __init__(self, feature_indices: pa.ListArray, ratios: np.ndarray) -> None:
        lengths = feature_indices.value_lengths().to_numpy()
        self.ratios = ratios
        self.rows = len(feature_indices)
        self.blocks = [
            (
                row_slice,
                feature_indices[row_slice].flatten().to_numpy(),
                lengths[row_slice],
            )
            for row_slice in slice_by_size(lengths, _FEATURES_PER_BLOCK)
        ]

    def times(self, weights: np.ndarray) -> np.ndarray:
        scaled_weights = weights * self.ratios
        product = np.zeros(self.rows)
        for row_slice, features, lengths in self.blocks:
            product[row_slice] = row_sums(
                scaled_weights[features], lengths_to_offsets(lengths)
            )
        return product

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        product = np.zeros(len(self.ratios))
        for row_slice, features, lengths in self.blocks:
            product += np.bincount(
                features, np.repeat(residuals[row_slice], lengths), len(product)
            )
        return product * self.ratios


@dataclass(frozen=True)
class _DistributedFeatureMatrix:
    """A feature matrix backed by a DataFrame with feature indices in ``held``. Matrix rows follow ``doc_ids`` order."""

    rows: DataFrame
    doc_ids: np.ndarray
    ratios: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self._summed(
            lambda block, row_indices: (row_indices, block.times(weights)),
            len(self.doc_ids),
        )

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        def multiply_block(
            block: _LocalFeatureMatrix, row_indices: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            values = block.transposed_times(residuals[row_indices])
            return np.flatnonzero(values), values[values != 0]

        return self._summed(multiply_block, len(self.ratios))

    def _summed(
        self,
        multiply_block: Callable[[_LocalFeatureMatrix, np.ndarray], tuple],
        size: int,
    ) -> np.ndarray:
        """Apply ``multiply_block`` to each block of rows and sum the ``(indices, values)`` into a dense vector."""
        doc_ids, ratios = self.doc_ids, self.ratios

        def multiply_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row_indices = np.searchsorted(doc_ids, batch["doc_id"].to_numpy())
                yield pa.record_batch(
                    list(
                        multiply_block(
                            _LocalFeatureMatrix(batch["held"], ratios), row_indices
                        )
                    ),
                    ["place", "value"],
                )

        sums = (
            self.rows.mapInArrow(multiply_partition, "place bigint, value double")
            .groupBy("place")
            .sum("value")
            .toArrow()
        )
        return np.bincount(*(column.to_numpy() for column in sums.columns), size)
