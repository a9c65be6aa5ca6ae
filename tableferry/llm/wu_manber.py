"""Multi-pattern byte string search using the Wu-Manber algorithm (1994).

A window as long as the shortest pattern slides over the text. Its trailing block of bytes is hashed and
looked up in a shift table, which gives how far the window can advance without skipping a match. When the shift
is zero, the same hash selects a bucket of patterns ending in that block, and those are compared directly.
The text is split into lanes whose windows advance in lockstep, so the scan can be vectorized with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tableferry.llm.arrays import concat_ranges, slice_by_size

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LANE_BYTES = 256
_MAX_WINDOW = 64
_MAX_TABLE_BITS = 25
_CANDIDATE_BATCH_SIZE = 2**18


class WuManber:
    """A search index over the patterns ``source[start:end]``. Patterns may overlap but must not be empty."""

    def __init__(self, source: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        self._source = source
        self._starts = starts
        self._lengths = ends - starts
        blocks = _sliding_block_view(source)
        self._heads = _heads(blocks, starts, self._lengths)
        # A single short pattern would limit every shift, so build a separate table for each length class.
        length_classes = np.log2(np.minimum(self._lengths, _MAX_WINDOW)).astype(int)
        self._tables = [
            _ShiftTable(
                blocks,
                np.flatnonzero(length_classes == length_class),
                ends,
                self._lengths,
            )
            for length_class in np.unique(length_classes)
        ]

    def find(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match in ``text``, including overlapping matches."""
        blocks = _sliding_block_view(text)
        matches = [np.empty((2, 0), np.int64)]
        for table in self._tables:
            for ends, pattern_ids in table.candidates(blocks):
                starts = ends - self._lengths[pattern_ids]
                starts, pattern_ids = starts[starts >= 0], pattern_ids[starts >= 0]
                is_prefix_match = (
                    _heads(blocks, starts, self._lengths[pattern_ids])
                    == self._heads[pattern_ids]
                )
                starts = starts[is_prefix_match]
                pattern_ids = pattern_ids[is_prefix_match]
                spans = zip(
                    starts.tolist(),
                    self._starts[pattern_ids].tolist(),
                    self._lengths[pattern_ids].tolist(),
                )
                is_match = [
                    text.startswith(self._source[start : start + length], pos)
                    for pos, start, length in spans
                ]
                matches.append(
                    np.stack((starts, pattern_ids))[:, np.array(is_match, bool)]
                )
        starts, pattern_ids = np.concatenate(matches, axis=1)
        return starts, pattern_ids


class _ShiftTable:
    """The shift table and hash buckets for a group of patterns, built from their last ``window`` bytes."""

    def __init__(
        self,
        blocks: np.ndarray,
        pattern_ids: np.ndarray,
        ends: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        self.window = min(int(lengths[pattern_ids].min()), _MAX_WINDOW)
        self.block = min(8, self.window // 2 + 1)
        self.bits = min(
            _MAX_TABLE_BITS, (64 * len(pattern_ids) * self.window).bit_length()
        )
        max_shift = self.window - self.block + 1
        ends = ends[pattern_ids]
        self.shifts = np.full(2**self.bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self.shifts[self._hash(blocks[ends - shift])] = shift
        suffix_hashes = self._hash(blocks[ends])
        order = np.argsort(suffix_hashes)
        self.suffixes = suffix_hashes[order]
        self.patterns = pattern_ids[order]

    def candidates(self, blocks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate matches, pairing each zero-shift end offset with every pattern in its bucket."""
        ends = np.arange(self.window, len(blocks), _LANE_BYTES)
        lane_limits = np.minimum(ends + _LANE_BYTES, len(blocks))
        candidate_ends = [ends[:0]]
        while len(ends):
            shifts = self.shifts[self._hash(blocks[ends])]
            candidate_ends.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            is_active = ends < lane_limits
            ends = ends[is_active]
            lane_limits = lane_limits[is_active]
        ends = np.concatenate(candidate_ends)
        suffix_hashes = self._hash(blocks[ends])
        bucket_starts = np.searchsorted(self.suffixes, suffix_hashes)
        sizes = (
            np.searchsorted(self.suffixes, suffix_hashes, side="right") - bucket_starts
        )
        for batch in slice_by_size(sizes, _CANDIDATE_BATCH_SIZE):
            yield np.repeat(ends[batch], sizes[batch]), self.patterns[
                concat_ranges(bucket_starts[batch], sizes[batch])
            ]

    def _hash(self, blocks: np.ndarray) -> np.ndarray:
        mixed = (blocks >> np.uint64(64 - 8 * self.block)) * _MULTIPLIER
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int32)


def _sliding_block_view(data: bytes) -> np.ndarray:
    """Return a view whose element ``i`` is the eight bytes before offset ``i``, read as a little-endian uint64."""
    return np.ndarray(len(data) + 1, "<u8", bytes(8) + data, strides=(1,))


def _heads(blocks: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each string's prefix of up to eight bytes as an integer."""
    prefix_lengths = np.minimum(lengths, 8)
    return blocks[starts + prefix_lengths] >> (64 - 8 * prefix_lengths).astype(
        np.uint64
    )
