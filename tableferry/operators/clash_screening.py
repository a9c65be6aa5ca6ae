"""Find rows that may be duplicates on any of many column sets, using only a few shuffles.

Rows that match on a column set also match on every subset of it. All sets that share some well-distributed columns
(their anchor) can therefore be checked after one shuffle on that anchor, so each row is shuffled once per group of
sets. Column sets are integer bitmasks. A fixed-size sample of hashes is used only to choose the anchors.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import cache, reduce
from itertools import batched, chain, groupby, pairwise
from operator import and_, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.execution import stage, union_all
from tableferry.operators.hitting_sets import members
from tableferry.storage import create_scratch_folder

MAX_GROUP_CELLS = 2**23

_SAMPLE_ROWS = 2**14
_MAX_GROUP_SHARE = 1 / 256
_ANCHORS_PER_PASS = 16


def find_possible_duplicates(
    hashed_df: DataFrame,
    row_count: int,
    candidates: Collection[int],
    max_group_cells: int = MAX_GROUP_CELLS,
) -> DataFrame:
    """Return the ``number`` of every row that is duplicated on any of the ``candidates``. May include false positives.

    ``hashed_df`` has a unique ``number`` and a 64-bit hash of each column, and is read once per anchor. A task buffers
    at most about ``max_group_cells`` hashes. If an anchor value exceeds that limit, all of its rows are returned.
    """
    column_hashes_df = hashed_df.drop("number")
    sample_table = column_hashes_df.sample(
        min(1.0, _SAMPLE_ROWS / max(row_count, 1)), 1
    ).toArrow()
    sample = _weight_hashes(
        np.array([values.to_numpy() for values in sample_table.columns])
    )
    max_rows = max_group_cells // len(column_hashes_df.columns)
    # Target group sizes well below the limit, since the sample only gives an estimate.
    max_frequency = max(
        1.0,
        sample_table.num_rows * min(_MAX_GROUP_SHARE, max_rows / 4 / max(row_count, 1)),
    )
    screened_dfs = (
        _screen_by_anchor(hashed_df, *group, max_rows)
        for group in _group_candidates_by_anchor(candidates, sample, max_frequency)
    )
    return union_all(
        stage(
            union_all(batch), create_scratch_folder(hashed_df.sparkSession, "screened")
        )
        for batch in batched(screened_dfs, _ANCHORS_PER_PASS)
    ).distinct()


def _group_candidates_by_anchor(
    candidates: Collection[int], sample: np.ndarray, max_frequency: float
) -> Iterator[tuple[int, list[int]]]:
    """Yield each anchor with a group of candidates that contain it. Every candidate is in exactly one group."""

    @cache
    def estimate_skew(column_mask: int) -> float:
        """Return log2 of the factor by which these columns' most frequent value exceeds ``max_frequency``, or 0."""
        top_frequency = np.unique_counts(
            sample[members(column_mask)].sum(axis=0)
        ).counts.max(initial=0)
        return math.log2(max(top_frequency / max_frequency, 1))

    def narrow_group(group: Sequence[int]) -> list[int]:
        """Return the subgroup sharing one more column, chosen to reduce skew most relative to candidates dropped."""
        common_mask = reduce(and_, group)
        subgroups = [
            [mask for mask in group if mask >> index & 1]
            for index in members(reduce(or_, group) & ~common_mask)
        ]
        skew_reductions = [
            (
                estimate_skew(common_mask) - estimate_skew(reduce(and_, subgroup)),
                subgroup,
            )
            for subgroup in subgroups
        ]
        return max(
            skew_reductions,
            key=lambda option: (
                option[0] / math.log2(len(group) / len(option[1])),
                len(option[1]),
            ),
        )[1]

    remaining = sorted(candidates)
    while group := remaining:
        while len(group) > 1 and estimate_skew(reduce(and_, group)):
            group = narrow_group(group)
        required_mask = reduce(and_, group)
        for index in sorted(
            members(required_mask),
            key=lambda index: sum(mask >> index & 1 for mask in remaining),
        ):
            if not estimate_skew(required_mask & ~(1 << index)):
                required_mask &= ~(1 << index)
        group, remaining = [mask for mask in remaining if not required_mask & ~mask], [
            mask for mask in remaining if required_mask & ~mask
        ]
        yield reduce(and_, group), group


def _screen_by_anchor(
    hashed_df: DataFrame, anchor: int, candidates: Sequence[int], max_rows: int
) -> DataFrame:
    """Find possible duplicates per anchor value, where 32 bits of each other hash are enough to distinguish rows."""
    names = hashed_df.drop("number").columns
    other_indices = members(reduce(or_, candidates) & ~anchor)
    candidate_indices = [
        [other_indices.index(index) for index in members(candidate & ~anchor)]
        for candidate in candidates
    ]
    projected_df = hashed_df.select(
        "number",
        F.xxhash64(F.lit(0), *[names[index] for index in members(anchor)]).alias(
            "anchor"
        ),
        F.array(*[F.shiftright(names[index], 32) for index in other_indices])
        .cast("array<int>")
        .alias("others"),
    )
    partitioned_df = projected_df.repartition("anchor").sortWithinPartitions("anchor")
    return partitioned_df.mapInArrow(
        lambda batches: _screen_partition(batches, candidate_indices, max_rows),
        "number bigint",
    )


def _screen_partition(
    batches: Iterable[pa.RecordBatch],
    candidate_indices: Sequence[list[int]],
    max_rows: int,
) -> Iterator[pa.RecordBatch]:
    for _, runs in groupby(
        _split_boundary_runs(batches), key=lambda run: run["anchor"][0].as_py()
    ):
        buffered_runs = []
        for run in runs:
            buffered_runs.append(run)
            if len(buffered_runs) > 1 and sum(map(len, buffered_runs)) > max_rows:
                yield from (
                    batch.select(["number"]) for batch in chain(buffered_runs, runs)
                )
                break
        else:
            yield _find_duplicate_rows(
                pa.concat_batches(buffered_runs), candidate_indices
            )


def _split_boundary_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split off the rows with each batch's first and last anchor values, since those runs may span batches."""
    for batch in filter(len, batches):
        anchors = batch["anchor"].to_numpy()
        boundaries = {
            0,
            int(anchors.searchsorted(anchors[0], "right")),
            int(anchors.searchsorted(anchors[-1])),
            len(batch),
        }
        yield from (batch[start:stop] for start, stop in pairwise(sorted(boundaries)))


def _find_duplicate_rows(
    batch: pa.RecordBatch, candidate_indices: Sequence[list[int]]
) -> pa.RecordBatch:
    anchors = batch["anchor"].to_numpy()
    other_hashes = batch["others"].flatten().to_numpy()
    hashes = _weight_hashes(
        other_hashes.reshape(len(batch), len(other_hashes) // len(batch)).T
    )
    is_duplicate = np.zeros(len(batch), bool)
    for column_indices in candidate_indices:
        fingerprints = sum((hashes[index] for index in column_indices), anchors)
        sorted_fingerprints = np.sort(fingerprints)
        if len(
            duplicates := sorted_fingerprints[1:][
                sorted_fingerprints[1:] == sorted_fingerprints[:-1]
            ]
        ):
            is_duplicate |= np.isin(fingerprints, duplicates)
    return batch.select(["number"]).filter(is_duplicate)


def _weight_hashes(hashes: np.ndarray) -> np.ndarray:
    """Multiply each column's hashes by its own odd weight, so that summing them gives a multi-column hash."""
    weights = np.random.default_rng(0).integers(2**63, size=(len(hashes), 1)) | 1
    return np.multiply(hashes, weights, order="C")
