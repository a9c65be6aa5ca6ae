"""Parameter averaging across model replicas trained by separate tasks.

Only the weight rows that a replica used are shuffled. They are sent in blocks and merged by tree aggregation, so
the number of updates a task receives per block is bounded regardless of the number of training tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.llm.maxent import MaxEnt

UPDATES_SCHEMA = "block bigint, copy bigint, uses binary, visits binary, moves binary"

_ROWS_PER_BLOCK = 1024


class _BlockUpdate(NamedTuple):
    """A block's per-row total visits (``uses``), max visits (``visits``) and mean delta (``moves``) over replicas."""

    block: int
    copy: int
    uses: np.ndarray
    visits: np.ndarray
    moves: np.ndarray

    def to_batch(self) -> pa.RecordBatch:
        # For a single replica, uses equals visits, so only visits is serialized.
        uses = (
            b""
            if np.array_equal(self.uses, self.visits)
            else self.uses.astype("<i8").tobytes()
        )
        deltas = np.rint(self.moves[self.visits > 0]).astype("<i2").tobytes()
        values = (
            self.block,
            self.copy,
            uses,
            self.visits.astype("<u4").tobytes(),
            deltas,
        )
        return pa.record_batch([[value] for value in values], names=self._fields)


def compute_updates(
    base_model: MaxEnt, trained_model: MaxEnt, replica_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield a replica's training updates as one :data:`UPDATES_SCHEMA` batch per block that it used."""
    visits = trained_model.visits - base_model.visits
    for block in np.unique(np.flatnonzero(visits) // _ROWS_PER_BLOCK).tolist():
        rows = _get_block_slice(block)
        yield _BlockUpdate(
            block,
            replica_id,
            visits[rows],
            visits[rows],
            trained_model.weights[rows] - base_model.weights[rows],
        ).to_batch()


def apply_averaged_updates(
    base_model: MaxEnt, updates_df: DataFrame, num_replicas: int, fan_in: int
) -> MaxEnt:
    """Return ``base_model`` plus the averaged updates. The expected ``num_replicas`` only sets the tree depth.

    Each row's average is weighted by how often each replica used it. Visit counts grow by the maximum over replicas.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    while num_replicas > fan_in:
        updates_df = _merged(updates_df, F.floor(F.col("copy") / fan_in))
        num_replicas = math.ceil(num_replicas / fan_in)
    weights = base_model.weights.copy()
    visits = base_model.visits.copy()
    for update in _decode_updates(_merged(updates_df, F.lit(0)).toArrow().to_batches()):
        weights[_get_block_slice(update.block)] += update.moves
        visits[_get_block_slice(update.block)] += update.visits.astype(visits.dtype)
    return replace(base_model, weights=weights, visits=visits)


def _merged(updates_df: DataFrame, group_id: Column) -> DataFrame:
    partitioned_df = updates_df.withColumn("copy", group_id).repartition(
        "block", "copy"
    )
    return partitioned_df.sortWithinPartitions("block", "copy").mapInArrow(
        _merge_updates, UPDATES_SCHEMA
    )


def _merge_updates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for key, updates in groupby(
        _decode_updates(batches), key=lambda update: (update.block, update.copy)
    ):
        uses = visits = weighted_sum = 0
        for update in updates:
            uses = uses + update.uses
            visits = np.maximum(visits, update.visits)
            weighted_sum = weighted_sum + update.uses[:, None] * update.moves
        yield _BlockUpdate(
            *key, uses, visits, weighted_sum / np.maximum(uses, 1)[:, None]
        ).to_batch()


def _decode_updates(batches: Iterable[pa.RecordBatch]) -> Iterator[_BlockUpdate]:
    for batch in batches:
        for values in zip(*batch.columns, strict=True):
            block, replica_id, uses, visits, deltas = (
                value.as_py() for value in values
            )
            visits = np.frombuffer(visits, "<u4").astype(np.int64)
            uses = np.frombuffer(uses, "<i8") if uses else visits
            sparse_deltas = np.frombuffer(deltas, "<i2").reshape(
                np.count_nonzero(visits), -1
            )
            deltas = np.zeros((len(visits), sparse_deltas.shape[1]), np.int16)
            deltas[visits > 0] = sparse_deltas
            yield _BlockUpdate(block, replica_id, uses, visits, deltas)


def _get_block_slice(block: int) -> slice:
    return slice(block * _ROWS_PER_BLOCK, (block + 1) * _ROWS_PER_BLOCK)
