"""A hierarchy of word classes with one leaf per word, represented without a vocabulary table.

Leaves are numbered by slot and then by descending count, so each class is a contiguous range of leaves. Its mass
is derived from a per-slot histogram of word counts, which grows at most with the square root of the corpus size.
Each class splits into children of roughly equal mass, so frequent words get short paths.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tableferry.llm.arrays import lengths_to_offsets, find_row_indices, mark_run_starts

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Paths:
    """The paths to ``leaves``, each starting at its slot. Leaf ``i`` has steps ``bounds[i]:bounds[i + 1]``.

    Step ``j`` takes branch ``branches[j]`` of node ``nodes[j]``. Node ids index into ``hashes`` and ``priors``.
    """

    leaves: np.ndarray
    bounds: np.ndarray
    nodes: np.ndarray
    branches: np.ndarray
    hashes: np.ndarray
    priors: np.ndarray


@dataclass(frozen=True)
class WordTree:
    """An implicit tree over run-length encoded word counts.

    Stores the leaf offsets of slots and of equal-count runs, each run's count, and the cumulative mass before each run.
    """

    width: int
    slot_bounds: np.ndarray
    run_bounds: np.ndarray
    run_counts: np.ndarray
    mass_bounds: np.ndarray

    @classmethod
    def of(
        cls, slots: np.ndarray, counts: np.ndarray, sizes: np.ndarray, width: int
    ) -> WordTree:
        """Build a tree from a histogram in which slot ``slots[i]`` has ``sizes[i]`` words with count ``counts[i]``.

        A word's mass is its count plus one (add-one smoothing).
        """
        order = np.lexsort((-counts, slots))
        slots = slots[order]
        counts = counts[order]
        sizes = sizes[order]
        run_bounds = lengths_to_offsets(sizes)
        slot_bounds = run_bounds[np.searchsorted(slots, np.arange(width**2 + 1))]
        return cls(
            width,
            slot_bounds,
            run_bounds,
            counts,
            lengths_to_offsets(sizes * (counts + 1)),
        )

    @property
    def leaf_type(self) -> np.dtype:
        return np.dtype("<i4" if self.run_bounds[-1] < 2**31 else "<i8")

    def slot_masses(self) -> np.ndarray:
        return np.diff(self._mass_before(self.slot_bounds))

    def slots(self, leaves: np.ndarray) -> np.ndarray:
        return find_row_indices(self.slot_bounds, leaves)

    def counts(self, leaves: np.ndarray) -> np.ndarray:
        return self.run_counts[find_row_indices(self.run_bounds, leaves)]

    def paths(self, leaves: np.ndarray) -> Paths:
        """Return the paths to ``leaves``, which must be distinct and sorted. A slot's only word has an empty path."""
        word_indices = np.arange(len(leaves))
        slots = self.slots(leaves)
        levels = []
        node_offset = 0
        low = self.slot_bounds[slots]
        high = self.slot_bounds[slots + 1]
        while len(word_indices) or not levels:
            is_internal = high - low > 1
            word_indices = word_indices[is_internal]
            low = low[is_internal]
            high = high[is_internal]
            is_node_start = mark_run_starts(low)
            splits = self._cuts(low[is_node_start], high[is_node_start])
            ranges = splits[:, [0, -1]].astype(np.uint64)
            hashes = (
                (ranges[:, 0] * _HASH_MULTIPLIER + ranges[:, 1]) * _HASH_MULTIPLIER
                >> np.uint64(32)
            ).astype(np.uint32)
            masses = np.maximum(np.diff(self._mass_before(splits)), 1e-12).astype(
                np.float32
            )
            nodes = np.cumsum(is_node_start) - 1
            split_indices = find_row_indices(splits.ravel(), leaves[word_indices])
            branches = split_indices - nodes * (self.width + 1)
            levels.append(
                (
                    word_indices,
                    node_offset + nodes,
                    branches,
                    hashes,
                    masses / masses.sum(axis=1, keepdims=True),
                )
            )
            low = splits.take(split_indices)
            high = splits.take(split_indices + 1)
            node_offset = node_offset + len(splits)
        word_indices, nodes, branches, hashes, priors = map(
            np.concatenate, zip(*levels, strict=True)
        )
        order = np.argsort(word_indices, kind="stable")
        bounds = lengths_to_offsets(np.bincount(word_indices, minlength=len(leaves)))
        return Paths(leaves, bounds, nodes[order], branches[order], hashes, priors)

    def _cuts(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the child boundaries of each range. Only ranges smaller than ``width`` have empty children."""
        steps = np.arange(self.width + 1)
        low_mass = self._mass_before(low)
        high_mass = self._mass_before(high)
        target_masses = low_mass[:, None] + (high_mass - low_mass)[:, None] * (
            steps / self.width
        )
        splits = np.rint(
            np.interp(target_masses, self.mass_bounds, self.run_bounds)
        ).astype(np.int64)
        return np.minimum(
            np.maximum.accumulate(splits - steps, axis=1) + steps, high[:, None]
        )

    def _mass_before(self, leaves: np.ndarray) -> np.ndarray:
        return np.interp(leaves, self.run_bounds, self.mass_bounds)
