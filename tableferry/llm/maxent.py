"""Numerical routines for a hashed maximum-entropy language model with a class-factored softmax.

Based on Goodman, "Classes for Fast Maximum Entropy Training" (2001), and Mikolov et al., "Strategies
for Training Large Scale Neural Network Language Models" (2011). Words are assigned to slots, which are grouped
into equal-width classes. One softmax predicts the class, a second the slot within it, and further ones follow
the word's tree path within the slot. For each softmax, every context feature is hashed to a weight row,
and the rows are added to the log priors.

Weights are 16-bit fixed-point numbers. Updates use stochastic rounding so that small steps are unbiased
(Gupta et al., "Deep Learning with Limited Numerical Precision", 2015). This halves memory traffic, replaces
the exponential with a lookup table, and lets one 64-bit addition update four weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter

import numpy as np
import pyarrow as pa

from tableferry.llm.arrays import concat_ranges
from tableferry.llm.word_tree import Paths, WordTree

# Lookback distances for each feature: the bigram, the trigram, and bigrams that skip one or two words.
FEATURES = ((1,), (1, 2), (2,), (3,))
# Backoff features represent a word by its slot, which has more training data when the word is rare.
BACK_OFFS = ((1,), (2,))

# The fixed-point weight that adds 1 to a log probability.
FIXED_POINT_SCALE = 1024

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CLASS_HASH_MULTIPLIER = np.uint32(0x85EBCA6B)
_BATCH_TOKENS = 4096
_TILE_DECISIONS = 2048
_LEARNING_RATE = 0.15
_LEARNING_RATE_DECAY_VISITS = 50.0
_MAX_WEIGHT_DELTA = 1.0
_LANES = 4
_CACHE_LINE_BYTES = 64


@dataclass(frozen=True)
class Examples:
    """Per-token examples: hashed context features, the target slot, and the tree path within that slot.

    ``codes`` index the words in ``paths``. If both are omitted, the slots are the prediction targets.
    """

    contexts: np.ndarray
    slots: np.ndarray
    codes: np.ndarray | None = None
    paths: Paths | None = None

    @classmethod
    def of(cls, words: np.ndarray, slots: np.ndarray, offsets: np.ndarray) -> Examples:
        """Build examples from positive word IDs; 0 is reserved for padding before the start of a text."""
        return cls(_hash_contexts(offsets, (words, FEATURES)), slots.astype(np.int32))

    @classmethod
    def of_leaves(
        cls, leaves: np.ndarray, offsets: np.ndarray, tree: WordTree
    ) -> Examples:
        """Build examples with leaf IDs as both context and target. :data:`BACK_OFFS` follow :data:`FEATURES`."""
        encoded = pa.array(leaves).dictionary_encode()
        order = np.argsort(encoded.dictionary.to_numpy())
        ranks = np.empty(len(order), np.int32)
        ranks[order] = np.arange(len(order))
        unique_leaves = encoded.dictionary.to_numpy()[order]
        codes = ranks.take(encoded.indices.to_numpy())
        slots = tree.slots(unique_leaves).astype(np.int32).take(codes)
        contexts = _hash_contexts(
            offsets, (leaves + 1, FEATURES), (slots + 1, BACK_OFFS)
        )
        return cls(contexts, slots, codes, tree.paths(unique_leaves))

    def shuffled(self, rng: np.random.Generator) -> Examples:
        order = rng.permutation(len(self.slots))
        return self._picked(lambda values: values.take(order, axis=-1))

    def batches(self) -> Iterator[Examples]:
        for start in range(0, len(self.slots), _BATCH_TOKENS):
            yield self._picked(itemgetter((..., slice(start, start + _BATCH_TOKENS))))

    def _picked(self, selector: Callable[[np.ndarray], np.ndarray]) -> Examples:
        codes = None if self.codes is None else selector(self.codes)
        return Examples(
            selector(self.contexts), selector(self.slots), codes, self.paths
        )


def _hash_contexts(
    offsets: np.ndarray, *feature_groups: tuple[np.ndarray, Sequence[Sequence[int]]]
) -> np.ndarray:
    """Return one row of context hashes per feature. Each group pairs per-token IDs with the features using them."""
    starts = offsets[offsets < offsets[-1]]
    feature_inputs = []
    for ids, features in feature_groups:
        lagged_ids = [ids.astype(np.uint32)]
        for _ in range(max(map(max, features))):
            lagged_ids.append(np.roll(lagged_ids[-1], 1))
            lagged_ids[-1][starts] = 0
        feature_inputs += [[lagged_ids[lag] for lag in lags] for lags in features]
    contexts = np.zeros((len(feature_inputs), offsets[-1]), np.uint32)
    for hashes, components in zip(contexts, feature_inputs, strict=True):
        for component in components:
            hashes += component
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint32(15)
    return contexts


@dataclass(frozen=True)
class MaxEnt:
    """A hashed maximum-entropy model with fixed-point weights.

    ``priors`` has one row of class priors, followed by one row of slot priors per class. Each feature has its
    own range of rows in ``weights``. ``visits`` counts the training updates to each weight row.
    """

    priors: np.ndarray
    weights: np.ndarray
    visits: np.ndarray

    @classmethod
    def untrained(
        cls,
        slot_masses: np.ndarray,
        width: int,
        hash_bits: int,
        features: int = len(FEATURES),
    ) -> MaxEnt:
        """Create a zero-weight model that predicts slots in proportion to ``slot_masses``, regardless of context."""
        if width % _LANES or features % 2:
            raise ValueError(
                f"the number of classes must be a multiple of {_LANES}, and that of features even"
            )
        masses = np.maximum(slot_masses.reshape(width, width), 1e-9)
        masses = np.vstack((masses.sum(axis=1), masses))
        priors = (masses / masses.sum(axis=1, keepdims=True)).astype(np.float32)
        num_rows = features << hash_bits
        return cls(
            priors, np.zeros((num_rows, width), np.int16), np.zeros(num_rows, np.uint32)
        )

    def copy(self) -> MaxEnt:
        """Return an independently trainable copy, aligned so that no weight row spans two cache lines."""
        buffer = np.empty(self.weights.nbytes + _CACHE_LINE_BYTES, np.uint8)
        weights = np.ndarray(
            self.weights.shape,
            np.int16,
            buffer,
            -buffer.ctypes.data % _CACHE_LINE_BYTES,
        )
        weights[:] = self.weights
        return MaxEnt(self.priors, weights, self.visits.astype(np.uint32))

    def __reduce__(self) -> tuple:
        """Compress weights and visit counts when pickling, since every executor stores broadcasts on disk."""
        arrays = self.weights.astype("<i2"), self.visits.astype("<u4")
        weights, visits = (
            pa.compress(values.tobytes(), "zstd", asbytes=True) for values in arrays
        )
        return _unpack_model, (self.priors, weights, visits, *self.weights.shape)

    def log_probabilities(self, examples: Examples) -> np.ndarray:
        """Return each token's natural log probability, summed over its softmax decisions."""
        log_probs = [np.zeros(0)]
        for batch in examples.batches():
            token_indices, priors, rows, targets = self._decisions(batch)
            scores = self._odds(priors, rows)
            log_probs.append(
                np.bincount(
                    token_indices,
                    np.log(
                        scores.take(targets) / np.einsum("ij->i", scores),
                        dtype=np.float64,
                    ),
                )
            )
        return np.concatenate(log_probs)

    def learn(self, examples: Examples, rng: np.random.Generator) -> None:
        """Train in place by gradient ascent on the log likelihood, using shuffled minibatches.

        Each row's learning rate decays with its ``visits``. Its total update per batch is capped, regardless
        of how many tokens share the row.
        """
        # A broadcast array carries a copy of NumPy's dtype, which makes ``add.at`` much slower than the original does.
        visits, noise = self.visits.view(np.uint32), np.empty(
            (0, self.weights.shape[1]), np.float32
        )
        with _pack_weights(self.weights) as packed_weights:
            for batch in examples.shuffled(rng).batches():
                _, priors, rows, targets = self._decisions(batch)
                errors = self._odds(priors, rows)
                normalizers = np.einsum("ij->i", errors)
                errors.ravel()[targets] -= normalizers
                if len(noise) < len(errors):
                    # Steps are smaller than FIXED_POINT_SCALE, so adding it makes them positive and the cast rounds down.
                    noise = FIXED_POINT_SCALE + rng.random(
                        (2 * len(errors), errors.shape[1]), np.float32
                    )
                scales = np.array(
                    [_advance_step_sizes(visits, feature_rows) for feature_rows in rows]
                ) * (-FIXED_POINT_SCALE / normalizers)
                noise_slices = [
                    noise[rng.integers(len(noise) - len(errors) + 1) :][: len(errors)]
                    for _ in rows
                ]
                for tile in _iter_tiles(len(errors)):
                    for feature_rows, scale, feature_noise in zip(
                        rows, scales, noise_slices, strict=True
                    ):
                        _scatter_add_rows(
                            packed_weights,
                            feature_rows[tile],
                            _quantize_deltas(
                                errors[tile], scale[tile], feature_noise[tile]
                            ),
                        )

    @cached_property
    def _exponentials(self) -> np.ndarray:
        return np.exp(
            np.arange(2**16, dtype=np.uint16).view(np.int16) / FIXED_POINT_SCALE
        ).astype(np.float32)

    def _odds(self, priors: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute the unnormalized softmax scores for each decision, overwriting ``priors``."""
        for tile in _iter_tiles(len(priors)):
            weight_sums = self.weights.take(rows[0, tile], axis=0)
            for feature_rows in rows[1:]:
                weight_sums += self.weights.take(feature_rows[tile], axis=0)
            priors[tile] *= self._exponentials.take(weight_sums.view(np.uint16))
        return priors

    def _decisions(
        self, batch: Examples
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Expand a batch into softmax decisions: classes first, then slots, then tree path steps.

        Return each decision's token index, priors, weight row per feature, and target index in the
        flattened score matrix.
        """
        num_rows, width = self.weights.shape
        classes = batch.slots // width
        positions = np.arange(len(batch.slots))
        prior_rows = np.concatenate((np.zeros_like(classes), classes + 1))
        token_indices = np.tile(positions, 2)
        keys = prior_rows.astype(np.uint32)
        targets = np.concatenate((classes, batch.slots - width * classes))
        prior_lookups = [(self.priors, prior_rows)]
        if paths := batch.paths:
            starts = paths.bounds.take(batch.codes)
            lengths = paths.bounds.take(batch.codes + 1) - starts
            steps = concat_ranges(starts, lengths)
            prior_lookups.append((paths.priors, nodes := paths.nodes.take(steps)))
            token_indices = np.concatenate(
                (token_indices, np.repeat(positions, lengths))
            )
            keys = np.concatenate((keys, paths.hashes.take(nodes)))
            targets = np.concatenate((targets, paths.branches.take(steps)))
        priors = np.empty((len(token_indices), width), np.float32)
        for (table, indices), output in zip(
            prior_lookups, np.split(priors, [len(prior_rows)])
        ):
            table.take(indices, axis=0, out=output, mode="clip")
        hashes = (batch.contexts * _HASH_MULTIPLIER).take(token_indices, axis=1)
        rows_per_feature = num_rows // len(batch.contexts)
        hashes += keys * _CLASS_HASH_MULTIPLIER * _HASH_MULTIPLIER
        hashes >>= np.uint32(33 - rows_per_feature.bit_length())
        hashes += np.arange(0, num_rows, rows_per_feature, dtype=np.uint32)[:, None]
        return (
            token_indices,
            priors,
            hashes.astype(np.intp),
            np.arange(0, width * len(targets), width) + targets,
        )


def _broadcast_to_lanes(value: int) -> np.uint64:
    return np.uint64(value * 0x0001_0001_0001_0001)


@contextmanager
def _pack_weights(weights: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a uint64 view of the weights, packed four per word.

    Each weight is temporarily biased by half its range, so crossing zero does not carry into the next lane.
    The biases cancel over an even number of features, leaving weight sums unchanged.
    """
    packed_weights = weights.view(np.uint64)
    packed_weights ^= _broadcast_to_lanes(2**15)
    try:
        yield packed_weights
    finally:
        packed_weights ^= _broadcast_to_lanes(2**15)


def _advance_step_sizes(visits: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Increment the visit counts of ``rows`` and return the step size for each visit."""
    previous_visits = visits.take(rows)
    np.add.at(visits, rows, np.uint32(1))
    batch_visits = (
        (visits.take(rows) - previous_visits).view(np.int32).astype(np.float32)
    )
    rates = previous_visits.astype(np.float32)
    rates += _LEARNING_RATE_DECAY_VISITS
    np.divide(
        _LEARNING_RATE * _LEARNING_RATE_DECAY_VISITS**0.5,
        np.sqrt(rates, out=rates),
        out=rates,
    )
    return np.minimum(
        rates, np.divide(_MAX_WEIGHT_DELTA, batch_visits, out=batch_visits), out=rates
    )


def _iter_tiles(num_decisions: int) -> Iterator[slice]:
    """Split a batch's decisions into slices whose working arrays fit in a per-core CPU cache."""
    return (
        slice(start, start + _TILE_DECISIONS)
        for start in range(0, num_decisions, _TILE_DECISIONS)
    )


def _quantize_deltas(
    errors: np.ndarray, scales: np.ndarray, noise: np.ndarray
) -> np.ndarray:
    """Scale each row of errors, round stochastically, and pack the deltas four per 64-bit word."""
    # Repeating the scale is faster than broadcasting it over such short rows.
    deltas = scales.repeat(errors.shape[1]).reshape(errors.shape)
    deltas *= errors
    deltas += noise
    packed = deltas.astype(np.uint16).view(np.uint64)
    return np.subtract(packed, _broadcast_to_lanes(FIXED_POINT_SCALE), out=packed)


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to the given rows of ``table``, one column at a time so ``add.at`` takes its fast path."""
    for column, column_values in zip(table.T, values.T, strict=True):
        np.add.at(column, rows, column_values)


def _unpack_model(
    priors: np.ndarray, weights: bytes, visits: bytes, rows: int, width: int
) -> MaxEnt:
    weight_matrix = np.frombuffer(
        pa.decompress(weights, 2 * rows * width, "zstd"), "<i2"
    ).reshape(rows, width)
    visit_counts = np.frombuffer(pa.decompress(visits, 4 * rows, "zstd"), "<u4")
    return MaxEnt(priors, weight_matrix, visit_counts).copy()
