"""Align two tokenizations of a batch of texts using a vectorized two-pointer merge."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tableferry.llm.arrays import list_array

LANE_TOKENS = 256


@dataclass(frozen=True)
class TokenBatch:
    """Flattened token ``ids``, with each token's end byte offset (``ends``) and per-text offsets (``bounds``)."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, offsets: np.ndarray, token_byte_lengths: np.ndarray
    ) -> TokenBatch:
        return cls(
            ids, np.cumsum(token_byte_lengths.take(ids), dtype=np.int32), offsets
        )


@dataclass(frozen=True)
class TokenLinks:
    """Index pairs of overlapping tokens, ``a[i]`` and ``b[i]``. ``is_cut`` marks pairs ending on the same byte."""

    a: np.ndarray
    b: np.ndarray
    is_cut: np.ndarray


def align_tokens(
    a: TokenBatch, b: TokenBatch, lane_tokens: int = LANE_TOKENS
) -> TokenLinks:
    """Return all overlapping token pairs between two tokenizations of the same bytes, in text order.

    Each text is a vector lane with one pointer per tokenization. Each iteration emits the current pair for every
    lane and advances the pointer whose token ends first, or both on a tie, then drops finished lanes. Texts
    longer than ``lane_tokens`` are split across several lanes to avoid stragglers.
    """
    lane_starts = np.union1d(a.bounds, np.arange(0, len(a.ids), lane_tokens))
    start_bytes = np.where(lane_starts[:-1] > 0, a.ends[lane_starts[:-1] - 1], 0)
    state = np.stack(
        (
            lane_starts[:-1],
            np.searchsorted(b.ends, start_bytes, side="right"),
            lane_starts[1:],
        )
    )
    # The sum of the two pointers strictly increases with each link, so it is a unique output position.
    a_indices = np.full(len(a.ids) + len(b.ids), -1, np.int32)
    is_cut = np.zeros(len(a.ids) + len(b.ids), bool)
    while state.size:
        idx_a, idx_b, stop = state
        end_a = a.ends.take(idx_a)
        end_b = b.ends.take(idx_b)
        positions = idx_a + idx_b
        a_indices[positions], is_cut[positions] = idx_a, end_a == end_b
        idx_a += end_a <= end_b
        idx_b += end_b <= end_a
        if not (is_active := idx_a < stop).all():
            state = state.compress(is_active, axis=1)
    positions = np.flatnonzero(a_indices >= 0).astype(np.int32)
    return TokenLinks(
        a_indices[positions], positions - a_indices[positions], is_cut[positions]
    )


def build_group_labels(vocabulary_size: int) -> pa.Array:
    """Build the label lookup table for :func:`format_groups`.

    Each token ID has four labels: within a side, at the end of side A, of side B, and of the text.
    """
    return pa.array(
        [
            f"{token_id}{delimiter}"
            for token_id in range(vocabulary_size)
            for delimiter in (",", "|", ";", "")
        ]
    )


def format_groups(
    a: TokenBatch, b: TokenBatch, links: TokenLinks, labels: pa.Array
) -> pa.Array:
    """Format each text's token IDs as groups split at shared token boundaries, e.g. ``a1,a2|b1;a3|b2,b3``."""
    last_a = links.a[links.is_cut]
    last_b = links.b[links.is_cut]
    end_a = last_a + np.append(0, last_b[:-1] + 1)
    end_b = last_a + last_b + 1
    side_changes = np.zeros(len(a.ids) + len(b.ids) + 1, bool)
    side_changes[end_a + 1] = side_changes[end_b + 1] = True
    is_b = np.logical_xor.accumulate(side_changes[:-1])
    codes = np.empty(len(side_changes) - 1, np.int32)
    codes[np.flatnonzero(~is_b)], codes[np.flatnonzero(is_b)] = a.ids, b.ids
    codes *= 4
    codes[end_a] += 1
    codes[end_b] += 2
    offsets = a.bounds + b.bounds
    codes[offsets[offsets > 0] - 1] |= 3
    return pc.binary_join(list_array(labels.take(codes), offsets), "")
