"""Distributed connected components for a graph with integer nodes. No component has to fit in a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.execution import checkpoint, checkpoint_with_metrics
from tableferry.llm.arrays import mark_run_starts
from tableferry.operators.joins import Lookup

LINKS_SCHEMA = "node bigint, leader bigint"


class UnionFind:
    """Vectorized union-find over a fixed set of nodes. Each tree is rooted at its smallest node."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes, self._numbers = np.unique(nodes, return_inverse=True)
        self._leaders = np.arange(len(self._nodes))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of nodes, given as indices into the array passed to the constructor."""
        left = self._numbers[left]
        right = self._numbers[right]
        while (disjoint := self._leaders[left] != self._leaders[right]).any():
            left = self._leaders[left[disjoint]]
            right = self._leaders[right[disjoint]]
            np.minimum.at(
                self._leaders, np.maximum(left, right), np.minimum(left, right)
            )
            while not np.array_equal(
                grandparents := self._leaders[self._leaders], self._leaders
            ):
                self._leaders = grandparents

    def links(self) -> pa.RecordBatch:
        """Return a link from each non-root node to its root, preserving the connectivity of all unions."""
        non_roots = np.flatnonzero(self._leaders != np.arange(len(self._leaders)))
        return pa.record_batch(
            {
                "node": self._nodes[non_roots],
                "leader": self._nodes[self._leaders[non_roots]],
            }
        )


def find_links_by_group(
    df: DataFrame, key: str, find_links: Callable[[pa.Table], pa.RecordBatch]
) -> DataFrame:
    """Apply ``find_links`` to tables of complete groups sorted by ``key``, batching multiple groups per call."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            last_group_start = int(
                np.flatnonzero(mark_run_starts(batch[key].to_numpy()))[-1]
            )
            if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
                yield find_links(
                    pa.Table.from_batches([*pending, batch[:last_group_start]])
                )
                pending = []
            pending.append(batch[last_group_start:])
        if pending:
            yield find_links(pa.Table.from_batches(pending))

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, LINKS_SCHEMA)
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``leader``, the smallest node in its connected component.

    Each iteration contracts task-local subgraphs into stars, then applies one step of pointer jumping.
    Links are partitioned by their larger endpoint to avoid skew from the many links to a star's centre.
    """
    while True:
        stars = checkpoint(
            find_links_by_group(links.distinct(), "node", _contract_to_stars)
        )
        parent_lookup = Lookup.of(
            stars.groupBy("node")
            .agg(F.min("leader").alias("above"), F.max("leader").alias("other"))
            .withColumnRenamed("node", "leader")
        )
        links, metrics = checkpoint_with_metrics(
            parent_lookup.join_to(stars, ["leader"], "left"), skips=F.count("above")
        )
        if (
            not metrics["skips"]
            and parent_lookup.rows.filter("above <> other").isEmpty()
        ):
            return parent_lookup.rows.selectExpr("leader AS node", "above AS leader")
        links = links.select("node", F.coalesce("above", "leader").alias("leader"))


def _contract_to_stars(links: pa.Table) -> pa.RecordBatch:
    union_find = UnionFind(
        np.concatenate((links["node"].to_numpy(), links["leader"].to_numpy()))
    )
    union_find.unite(np.arange(len(links)), np.arange(len(links)) + len(links))
    return union_find.links()
