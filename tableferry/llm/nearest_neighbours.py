"""Approximate nearest neighbour search by inner product, using one robust-pruned graph per shard.

Vectors are hash-partitioned by id into fixed-size shards, so duplicate vectors cannot cause skew and recall
does not degrade as the table grows. Queries are partitioned into blocks, and each task handles one (shard, block)
pair. Build cost scales with the number of vectors, and search cost with queries times shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.execution import stage_with_count
from tableferry.llm.arrays import lengths_to_offsets, list_array, concat_ranges
from tableferry.llm.pruned_graph import (
    GraphParams,
    build_graph,
    get_insertion_order,
    search_graph,
)
from tableferry.llm.staging import saved
from tableferry.llm.vectors import as_matrix, is_finite_vector
from tableferry.storage import create_scratch_folder

_NODES_SCHEMA = "shard int, node int, vec_ids array<bigint>, embedding array<double>, neighbours array<int>"
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double"
_QUERIES_PER_BATCH = 128
_MAX_TASKS = 2**16

# Takes a shard's vectors, its edges and a batch of queries. Returns one row of nodes per query, padded with -1.
_SearchFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index for nearest neighbour search.

    ``nodes`` has one row per distinct vector in each ``shard``, with its ``vec_ids`` and ``neighbours``. It is a
    plain DataFrame, so it can be written anywhere and reloaded with the same number of ``shards``.
    """

    nodes: DataFrame
    shards: int

    def search(
        self, queries: DataFrame, k: int, *, beam: int = 128, block_rows: int = 8192
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the top ``k`` matches found per query.

        ``queries`` follow the input rules of :func:`build_index` and never match their own id. The score is the
        exact double-precision inner product, with ties broken by the smaller id. The search is exact if no shard
        is larger than ``beam``. The result is empty if there are no queries or no other vectors.
        """
        return self._best(
            queries, k, partial(search_graph, beam=max(beam, k + 1)), block_rows
        )

    def recall(
        self, queries: DataFrame, k: int, *, beam: int = 128, block_rows: int = 8192
    ) -> float:
        """Return the recall@k of :meth:`search` against a brute-force scan, or 1 if there are no true neighbours."""
        ground_truth = self._best(
            queries, k, partial(_brute_force_search, k=k + 1), block_rows
        )
        retrieved = self.search(
            queries, k, beam=beam, block_rows=block_rows
        ).selectExpr("query_id", "vec_id", "1 AS hit")
        recall_at_k = (
            ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
            .agg(F.avg(F.zeroifnull("hit")))
            .first()[0]
        )
        return 1.0 if recall_at_k is None else recall_at_k

    def _best(
        self, queries: DataFrame, k: int, search_fn: _SearchFunction, block_rows: int
    ) -> DataFrame:
        queries, num_blocks = _assign_partitions(queries, block_rows, "block")
        nodes_and_queries = self.nodes.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        ).unionByName(
            queries.withColumn(
                "shard", F.explode(F.sequence(F.lit(0), F.lit(self.shards - 1)))
            ),
            allowMissingColumns=True,
        )
        cells = nodes_and_queries.withColumn(
            "cell", F.col("shard") * num_blocks + F.col("block")
        )
        matches = _apply_per_partition(
            cells,
            "cell",
            self.shards * num_blocks,
            lambda cell: _find_top_matches(cell, k, search_fn),
            _MATCHES_SCHEMA,
        )
        rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        return matches.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
            F.col("rank") <= k
        )


def build_index(
    vectors: DataFrame, params: GraphParams = GraphParams(), *, shard_rows: int = 8192
) -> GraphIndex:
    """Build an index from ``vec_id`` and ``embedding`` columns, in shards of up to about ``shard_rows`` rows.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or non-finite
    element. Duplicate ids keep the maximum vector. Shorter vectors are zero-padded. Other columns are ignored,
    and empty input produces an index that returns no matches.
    """
    sharded, num_shards = _assign_partitions(vectors, shard_rows, "shard")
    nodes = _apply_per_partition(
        sharded, "shard", num_shards, lambda shard: _nodes(shard, params), _NODES_SCHEMA
    )
    return GraphIndex(saved(nodes, "graph-index"), num_shards)


def _assign_partitions(
    vectors: DataFrame, rows_per_partition: int, partition_col: str
) -> tuple[DataFrame, int]:
    """Return the valid vectors, deduplicated by id and with ``partition_col`` added, and the partition count."""
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite_vector()
        & F.exists("embedding", lambda x: x != 0)
    )
    by_id = vectors.filter(is_valid).groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    )
    folder = create_scratch_folder(vectors.sparkSession, "vectors")
    deduplicated, row_count = stage_with_count(
        by_id.agg(F.max("embedding").alias("embedding")), folder
    )
    num_partitions = max(1, math.ceil(row_count / rows_per_partition))
    return (
        deduplicated.withColumn(
            partition_col,
            F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int"),
        ),
        num_partitions,
    )


def _apply_per_partition(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    # Partitions are small but compute-heavy, so Spark must not coalesce them or hash two into the same task.
    return (
        df.repartitionById(min(num_partitions, _MAX_TASKS), partition_col)
        .groupBy(partition_col)
        .applyInArrow(func, schema)
    )


def _nodes(shard: pa.Table, params: GraphParams) -> pa.Table:
    """Build one shard's node table. Exact duplicates share a node, since distance cannot distinguish them."""
    shard = shard.sort_by("vec_id")
    vectors, row_to_node = np.unique(
        as_matrix(shard["embedding"]), axis=0, return_inverse=True
    )
    order = get_insertion_order(vectors)
    vectors = vectors[order]
    row_to_node = np.argsort(order)[row_to_node]
    nodes = np.arange(len(order), dtype=np.int32)
    edges = build_graph(vectors, params)
    vec_ids = shard["vec_id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
    is_edge = edges != nodes[:, None]
    return pa.table(
        {
            "shard": shard["shard"][: len(nodes)],
            "node": nodes,
            "vec_ids": list_array(
                vec_ids, lengths_to_offsets(np.bincount(row_to_node))
            ),
            "embedding": list_array(
                vectors.ravel(), np.arange(len(nodes) + 1) * vectors.shape[1]
            ),
            "neighbours": list_array(
                edges[is_edge], lengths_to_offsets(is_edge.sum(axis=1))
            ),
        }
    )


def _find_top_matches(cell: pa.Table, k: int, search_fn: _SearchFunction) -> pa.Table:
    """Return the top ``k`` matches per query for one (shard, block) cell. Query rows have a null ``node``."""
    batches = [
        (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)),
        *_search_cell(cell.sort_by("node"), k, search_fn),
    ]
    return pa.table(
        list(map(np.concatenate, zip(*batches, strict=True))),
        names=["query_id", "vec_id", "score"],
    )


def _search_cell(
    cell: pa.Table, k: int, search_fn: _SearchFunction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    if not (num_nodes := len(cell) - cell["node"].null_count):
        return
    vectors, queries = np.split(as_matrix(cell["embedding"]), [num_nodes])
    edges = _pad_edges(cell["neighbours"][:num_nodes].combine_chunks())
    query_ids = cell["vec_id"][num_nodes:].to_numpy()
    # Duplicate vectors tie on score, so only their smallest ids can reach the top k.
    members = pc.list_slice(cell["vec_ids"][:num_nodes].combine_chunks(), 0, k + 1)
    member_ids = members.flatten().to_numpy()
    member_offsets = lengths_to_offsets(members.value_lengths().to_numpy())
    by_dimension = np.ascontiguousarray(vectors.T)
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = queries[start : start + _QUERIES_PER_BATCH]
        candidates = search_fn(vectors, edges, batch)
        # Sum in dimension order so that scores are bit-identical across shards.
        scores = sum(
            values[candidates] * weights[:, None]
            for values, weights in zip(by_dimension, batch.T, strict=True)
        )
        nodes = candidates[candidates >= 0]
        member_counts = np.diff(member_offsets)[candidates[candidates >= 0]]
        match_query_ids = np.repeat(
            query_ids[start + np.nonzero(candidates >= 0)[0]], member_counts
        )
        yield _select_top_k(
            match_query_ids,
            member_ids[concat_ranges(member_offsets[nodes], member_counts)],
            scores[candidates >= 0].repeat(member_counts),
            k,
        )


def _select_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[(query_ids != vec_ids)[order]]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return query_ids[order], vec_ids[order], scores[order]


def _pad_edges(neighbours: pa.ListArray) -> np.ndarray:
    degrees = neighbours.value_lengths().to_numpy()
    edges = np.repeat(
        np.arange(len(degrees), dtype=np.int32)[:, None], degrees.max(initial=1), axis=1
    )
    edges[np.arange(edges.shape[1]) < degrees[:, None]] = (
        neighbours.flatten().to_numpy()
    )
    return edges


def _brute_force_search(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, k: int
) -> np.ndarray:
    """Return each query's top ``k`` nodes, plus any within floating-point tolerance of the k-th score."""
    scores = queries @ vectors.T
    order = np.argsort(-scores, axis=1)
    sorted_scores = np.take_along_axis(scores, order, axis=1)
    kth_score = sorted_scores[:, :k][:, -1:]
    return order[
        :, : (sorted_scores >= kth_score - 1e-9 * np.abs(kth_score)).sum(axis=1).max()
    ]
