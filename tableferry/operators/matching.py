"""Maximum matching between two multisets of rows, comparing numeric columns within a tolerance.

Approximate equality is not transitive, so neither grouping nor sorting both sides finds the maximum. Exact
duplicates are first aggregated into counts, and rows are split into blocks that no match can span. A block whose
rows are all within tolerance of each other is resolved from its counts. The rest use maximum bipartite matching.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.execution import checkpoint, checkpoint_with_metrics
from tableferry.functions.tolerance import Tolerance
from tableferry.operators.joins import Lookup, split_large_groups
from tableferry.operators.ordering import with_position, with_running_total

MAX_BLOCK_ROWS = 100_000

_BLOCKS_PER_BATCH = 4096


def count_max_matches(
    df: DataFrame,
    numeric_cols: Sequence[str],
    tolerance: Tolerance,
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Return the maximum number of one-to-one source-target ``pairs`` for each ``scope``.

    ``df`` contains ``scope``, ``label``, the ``numeric_cols``, and the row counts ``sources`` and ``targets``.
    Two rows can match if scope and label are equal and all numeric values are within tolerance. Numeric values
    must not be null. Blocks with more than ``max_block_rows`` distinct rows are first split at gaps in their
    values; a block handled by one task exceeds that limit only if a chain of close values connects its rows.
    """
    count_aggs = [F.sum(side).alias(side) for side in ("sources", "targets")]
    block_key = F.struct("scope", "label", F.lit(0).cast("bigint").alias("part")).alias(
        "block"
    )
    counts = checkpoint(df.groupBy(block_key, *numeric_cols).agg(*count_aggs))
    blocks, max_unresolved_size = _summarize_blocks(counts, numeric_cols, tolerance)
    if max_unresolved_size > max_block_rows:
        for name in numeric_cols:
            small, large = split_large_groups(counts, "block", max_block_rows)
            counts = (
                small
                if large is None
                else checkpoint(
                    small.unionByName(_split_at_gaps(large, name, tolerance))
                )
            )
        blocks, max_unresolved_size = _summarize_blocks(counts, numeric_cols, tolerance)

    pairs = blocks.filter("is_plain").selectExpr(
        "block.scope", "least(sources, targets) AS pairs"
    )
    if max_unresolved_size:
        unresolved = Lookup.of(
            blocks.filter("NOT is_plain").select(
                "block", F.monotonically_increasing_id().alias("id")
            )
        )
        block_rows = unresolved.join_to(counts, ["block"], "inner").select(
            "id", "sources", "targets", *numeric_cols
        )
        sorted_rows = block_rows.repartition("id").sortWithinPartitions("id")
        matched = sorted_rows.mapInArrow(
            lambda batches: _match_blocks(batches, tolerance), "id bigint, pairs bigint"
        )
        pairs = pairs.union(
            matched.join(unresolved.rows, "id").select("block.scope", "pairs")
        )
    return pairs.groupBy("scope").agg(F.sum("pairs").alias("pairs"))


def max_matching_size(
    points: np.ndarray, sources: np.ndarray, targets: np.ndarray, tolerance: Tolerance
) -> int:
    """Return the maximum matching size, given the row counts ``sources`` and ``targets`` at each of ``points``.

    Points are sorted by their highest-cardinality dimension and greedily matched to the lowest free targets.
    This is already optimal in one dimension. Augmenting paths find any remaining matches.
    """
    points = points[
        :, np.argsort([-len(np.unique(values)) for values in points.T], kind="stable")
    ]
    order = np.lexsort(points.T[::-1])
    matching = _Matching(points[order], targets[order], tolerance)
    return sum(
        matching.place(source, int(row_count))
        for source, row_count in enumerate(sources[order])
        if row_count
    )


class _Matching:
    """Bipartite matching state: the sources assigned to each target point and its remaining capacity."""

    def __init__(
        self, points: np.ndarray, capacity: np.ndarray, tolerance: Tolerance
    ) -> None:
        self._points = points
        self._room = capacity.astype(np.int64)
        self._tolerance = tolerance
        search_radius = 2 * tolerance.reach(np.abs(points[:, 0]))
        self._starts = np.searchsorted(points[:, 0], points[:, 0] - search_radius)
        self._stops = np.searchsorted(
            points[:, 0], points[:, 0] + search_radius, side="right"
        )
        self._guests: dict[int, dict[int, int]] = defaultdict(lambda: defaultdict(int))
        # Targets visited by a failed search stay closed: no later search can reach free capacity through them.
        self._is_open, self._lowest_free = capacity > 0, 0

    def place(self, source: int, row_count: int) -> int:
        """Match as many of a point's source rows as possible and return the number matched."""
        remaining = row_count
        while remaining and (
            path := self._next_in_line(source) or self._path_to_room(source)
        ):
            reassigned = [
                (src, old_target) for (src, _), (_, old_target) in zip(path, path[1:])
            ]
            flow = min(
                remaining,
                int(self._room[path[0][1]]),
                *(self._guests[tgt][src] for src, tgt in reassigned),
            )
            self._room[path[0][1]] -= flow
            for src, tgt in path:
                self._guests[tgt][src] += flow
            for src, tgt in reassigned:
                self._guests[tgt][src] -= flow
            remaining -= flow
        return row_count - remaining

    def _next_in_line(self, source: int) -> list[tuple[int, int]]:
        """Return an edge to the lowest free target if within tolerance, which usually avoids a neighbour scan."""
        point = self._points[source]
        target = self._lowest_free
        while target < len(self._room) and (
            not self._room[target] or self._is_left_behind(target, point[0])
        ):
            target += 1
        self._lowest_free = target
        return (
            [(source, target)]
            if target < len(self._room) and self._are_near(point, target).all()
            else []
        )

    def _is_left_behind(self, target: int, value: float) -> bool:
        return not self._tolerance.allows(value - self._points[target, 0], abs(value))

    def _are_near(self, point: np.ndarray, targets: np.ndarray | int) -> np.ndarray:
        return self._tolerance.allows(
            np.abs(self._points[targets] - point), np.abs(point)
        )

    def _path_to_room(self, source: int) -> list[tuple[int, int]]:
        """Return the shortest augmenting path from a free target back to ``source``, or an empty list."""
        predecessors = {source: None}
        queue = deque([source])
        visited = []
        while queue:
            neighbours = self._open_targets(current := queue.popleft())
            if len(free_targets := neighbours[self._room[neighbours] > 0]):
                self._is_open[visited] = True
                path = [(current, int(free_targets[0]))]
                while edge := predecessors[path[-1][0]]:
                    path.append(edge)
                return path
            self._is_open[neighbours] = False
            visited += neighbours.tolist()
            for tgt in neighbours.tolist():
                for src in [
                    src
                    for src, count in self._guests[tgt].items()
                    if count and src not in predecessors
                ]:
                    predecessors[src] = current, tgt
                    queue.append(src)
        return []

    def _open_targets(self, source: int) -> np.ndarray:
        start = self._starts[source]
        point = self._points[source]
        targets = start + np.flatnonzero(self._is_open[start : self._stops[source]])
        return targets[self._are_near(point, targets).all(axis=1)]


def _summarize_blocks(
    counts: DataFrame, numeric_cols: Sequence[str], tolerance: Tolerance
) -> tuple[DataFrame, int]:
    """Return blocks with rows on both sides, and the maximum distinct row count of those needing bipartite matching."""
    all_within_tolerance = F.lit(True)
    for name in numeric_cols:
        low, high = F.min(name), F.max(name)
        all_within_tolerance &= tolerance.allows(
            high - low, F.greatest(low, -high, F.lit(0.0))
        )
    blocks = counts.groupBy("block").agg(
        *[F.sum(side).alias(side) for side in ("sources", "targets")],
        all_within_tolerance.alias("is_plain"),
        F.count("*").alias("size"),
    )
    max_unresolved_size = F.expr("max(if(is_plain, 0, size))")
    summary, metrics = checkpoint_with_metrics(
        blocks.filter("sources > 0 AND targets > 0"), largest=max_unresolved_size
    )
    return summary, metrics["largest"] or 0


def _split_at_gaps(
    counts: DataFrame, numeric_col: str, tolerance: Tolerance
) -> DataFrame:
    """Start a new block ``part`` at each gap in ``numeric_col``. Range partitioning avoids a single-task sort."""
    indexed = with_position(counts, ["block", numeric_col], "place")
    lagged = indexed.selectExpr("place + 1 AS place", f"{numeric_col} AS before")
    current = F.col(numeric_col)
    previous = F.col("before")
    is_gap = F.abs(current - previous) > 2 * tolerance.reach(
        F.greatest(F.abs(current), F.abs(previous))
    )
    flagged = indexed.join(lagged, "place", "left").withColumn(
        "is_gap", is_gap.eqNullSafe(True).cast("int")
    )
    with_gap_counts = with_running_total(flagged, ["place"], "is_gap", "gaps")
    # Part numbers increase with row position, so adding the existing part preserves earlier splits.
    block_key = F.col("block").withField("part", F.col("gaps") + F.col("block.part"))
    return with_gap_counts.withColumn("block", block_key).select(counts.columns)


def _match_blocks(
    batches: Iterable[pa.RecordBatch], tolerance: Tolerance
) -> Iterator[pa.RecordBatch]:
    records = (
        record
        for batch in batches
        for record in zip(*(values.to_pylist() for values in batch.columns))
    )

    def iter_match_counts() -> Iterator[tuple[int, int]]:
        for block_id, block_rows in groupby(records, key=itemgetter(0)):
            _, sources, targets, *coordinates = map(np.array, zip(*block_rows))
            yield block_id, max_matching_size(
                np.column_stack(coordinates), sources, targets, tolerance
            )

    for chunk in batched(iter_match_counts(), _BLOCKS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*chunk))), names=["id", "pairs"])
