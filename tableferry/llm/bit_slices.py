"""Bit-sliced Hamming distance search over 64-bit fingerprints.

Each block of 64 fingerprints is stored as 64 bit planes: word ``p`` holds bit ``p`` of every fingerprint,
one per lane. A single XOR compares one query bit against the whole block. Distances for all lanes are
accumulated in bit-sliced counters, with one word per counter bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tableferry.llm.arrays import concat_ranges, slice_by_size

_LANES = 64
_ALL_LANES_MASK = np.uint64(2**64 - 1)
_PLANES_BETWEEN_CHECKS = 8
_COMPARISONS_PER_BATCH = 2**14


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: bit ``lane`` of ``[p, b]`` is bit ``p`` of fingerprint ``64 * b + lane``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    planes = [
        np.packbits((padded >> plane & 1).astype(bool), bitorder="little")
        for plane in range(64)
    ]
    return np.stack(planes).view("<u8")


def find_close_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all ``(i, j)`` with ``starts[i] <= j < i`` and Hamming distance at most ``radius``, in bounded batches."""
    planes = to_bit_planes(fingerprints)
    query_indices = np.flatnonzero(starts < np.arange(len(starts)))
    first_blocks = starts[query_indices] // _LANES
    block_counts = (query_indices - 1) // _LANES - first_blocks + 1
    for batch in slice_by_size(block_counts, _COMPARISONS_PER_BATCH):
        queries = np.repeat(query_indices[batch], block_counts[batch])
        blocks = concat_ranges(first_blocks[batch], block_counts[batch])
        lane_masks = _build_low_lane_masks(
            queries - blocks * _LANES
        ) & ~_build_low_lane_masks(starts[queries] - blocks * _LANES)
        matched, lane_masks = _filter_lanes_by_distance(
            planes, fingerprints[queries], blocks, lane_masks, radius
        )
        hits, lanes = np.divmod(
            np.flatnonzero(np.unpackbits(lane_masks.view(np.uint8), bitorder="little")),
            _LANES,
        )
        yield queries[matched[hits]], blocks[matched[hits]] * _LANES + lanes


def _filter_lanes_by_distance(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of query-block pairs with a match within ``radius``, and their matching lane masks."""
    # Initialize the counters so that they overflow exactly when the distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counter_bits = [
        np.full(len(queries), _ALL_LANES_MASK if bias >> bit & 1 else 0, np.uint64)
        for bit in range(width)
    ]
    candidates = np.arange(len(queries))
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[p][blocks] ^ (-(queries >> p & 1)).view(np.uint64)
            for p in (plane, plane + 1)
        )
        # A carry-save adder processes two planes at once and propagates a single carry to the higher bits.
        parity = diff_a ^ diff_b
        counter_bits[0], carry = (
            counter_bits[0] ^ parity,
            diff_a & diff_b | parity & counter_bits[0],
        )
        for bit in range(1, width):
            counter_bits[bit], carry = (
                counter_bits[bit] ^ carry,
                counter_bits[bit] & carry,
            )
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            candidates, queries, blocks, lane_masks = (
                candidates[active],
                queries[active],
                blocks[active],
                lane_masks[active],
            )
            counter_bits = [values[active] for values in counter_bits]
            if not len(active):
                break
    return candidates, lane_masks


def _build_low_lane_masks(counts: np.ndarray) -> np.ndarray:
    return np.where(
        counts >= _LANES,
        _ALL_LANES_MASK,
        ~(_ALL_LANES_MASK << np.clip(counts, 0, _LANES - 1).astype(np.uint64)),
    )
