"""Connected components of many independent graphs, one per scope."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.execution import checkpoint, checkpoint_with_metrics
from tableferry.operators.joins import split_large_groups, salted_join

MAX_EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label every node with the smallest node in its connected component, treating edges as undirected.

    ``edges`` has the string columns ``scope``, ``node`` and ``neighbour``; the result has ``scope``,
    ``node`` and ``component``. A scope within the size limit is processed by one task in one pass. A
    larger scope uses iterative joins, with a number of passes logarithmic in its size.
    """
    edges = edges.select("scope", "node", "neighbour")
    small_df, large_df = split_large_groups(edges, "scope", max_edges_per_task)
    labels_df = small_df.groupBy("scope").applyInArrow(
        _label_scope, "scope string, node string, component string"
    )
    return (
        labels_df
        if large_df is None
        else labels_df.unionByName(_label_by_star_contraction(large_df))
    )


def _label_scope(key: tuple[pa.Scalar, ...], edges: pa.Table) -> pa.Table:
    parents: dict[str, str] = {}

    def find_root(node: str) -> str:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for node, neighbour in zip(
        edges["node"].to_pylist(), edges["neighbour"].to_pylist(), strict=True
    ):
        smaller_root, larger_root = sorted((find_root(node), find_root(neighbour)))
        parents[larger_root] = smaller_root
    nodes = list(parents)
    return pa.table(
        {
            "scope": pa.repeat(key[0], len(nodes)),
            "node": nodes,
            "component": list(map(find_root, nodes)),
        }
    )


def _label_by_star_contraction(edges: DataFrame) -> DataFrame:
    """Label components by rewiring edges until each is a star centred on its smallest node.

    Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Every edge is directed from the larger node to the smaller one.
    """
    directed_df = checkpoint(_orient_edges_to_smaller_node(edges))
    previous_metrics = None
    while True:
        large_star_df = _with_min_neighbour(_symmetrize_edges(directed_df)).filter(
            "neighbour > node"
        )
        directed_df = checkpoint(
            _orient_edges_to_smaller_node(
                large_star_df.selectExpr("scope", "smallest AS node", "neighbour")
            )
        )
        small_star_df = _with_min_neighbour(directed_df).selectExpr(
            "scope", "explode(array(node, neighbour)) AS node", "smallest AS neighbour"
        )
        checksum = F.bit_xor(F.xxhash64("scope", "node", "neighbour"))
        directed_df, metrics = checkpoint_with_metrics(
            _orient_edges_to_smaller_node(small_star_df),
            count=F.count("*"),
            checksum=checksum,
        )
        if metrics == previous_metrics:
            break
        previous_metrics = metrics
    self_loops_df = _symmetrize_edges(edges).selectExpr(
        "scope", "node", "node AS neighbour"
    )
    return (
        directed_df.unionByName(self_loops_df)
        .groupBy("scope", "node")
        .agg(F.min("neighbour").alias("component"))
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.selectExpr("scope", "neighbour AS node", "node AS neighbour")
    )


def _orient_edges_to_smaller_node(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("node <> neighbour")
        .selectExpr(
            "scope",
            "greatest(node, neighbour) AS node",
            "least(node, neighbour) AS neighbour",
        )
        .distinct()
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours_df = edges.groupBy("scope", "node").agg(
        F.min(F.least("node", "neighbour")).alias("smallest")
    )
    return salted_join(edges, min_neighbours_df, ["scope", "node"])
