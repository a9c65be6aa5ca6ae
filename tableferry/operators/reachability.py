"""Directed graph reachability using pointer doubling and path contraction.

Edges run from ``node`` to ``next``. Each has a ``kind``, a small zero-based integer such as the index of the foreign
key it represents. A search advances one hop per pass, and two types of shortcut edges are added after each pass:

* Pointer doubling: for every kind, each node points back along an incoming edge of that kind, falling back to the next
  available kind, and these pointers are doubled. This shortens long chains of one kind, regardless of branching.
* Path contraction: edges into sinks are pruned, and an edge into a node with a single successor is extended past it
  (Miller and Reif, "Parallel Tree Contraction and Its Application", 1985). This shortens any tree, regardless of kind.

In both cases, a path of ``n`` edges is traversed in ``O(log n)`` passes. Shortcuts only represent existing paths, so
they never change the result. Each pass adds at most one per edge and one per (node, kind) pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.execution import checkpoint_with_metrics, run_in_parallel, union_all
from tableferry.operators.joins import Lookup

_PATH = ["node", "next", "steps"]


class ReachabilityResult(NamedTuple):
    """One row per reachable ``node``, and the number of passes needed to converge."""

    nodes: Lookup
    passes: int


def reachable(sources: Lookup, edges: DataFrame) -> ReachabilityResult:
    """Return ``sources`` (distinct ``node`` values with ``reached`` set to 1) and all nodes reachable from them."""
    visited = sources
    graphs = _iter_shortcut_graphs(edges)
    for passes in count(1):
        targets = visited.join_to(
            next(graphs).drop("steps"), ["node"], "inner"
        ).selectExpr("next AS node", "reached")
        expanded = Lookup.of(targets.unionByName(visited.rows).distinct())
        if expanded.row_count == visited.row_count:
            return ReachabilityResult(visited, passes)
        visited = expanded


def find_nearest_origins(sources: DataFrame, edges: DataFrame) -> ReachabilityResult:
    """Return each reachable ``node`` with the distance (``steps``) and ``origin`` of its nearest source.

    ``sources`` has ``node`` and ``origin``, a label of any orderable type. Ties are broken by the smallest origin.
    """
    graphs = _iter_shortcut_graphs(edges)
    nearest = Lookup.of(
        sources.groupBy("node").agg(
            F.expr("0L AS steps"), F.min("origin").alias("origin")
        )
    )
    for passes in count(1):
        candidates = nearest.join_to(
            next(graphs).withColumnRenamed("steps", "further"), ["node"], "inner"
        )
        combined = nearest.rows.selectExpr(
            "node", "steps", "origin", "false AS is_new"
        ).union(candidates.selectExpr("next", "steps + further", "origin", "true"))
        best = combined.groupBy("node").agg(
            F.min(F.struct("steps", "origin", "is_new")).alias("best")
        )
        updated = Lookup.of(best.select("node", "best.*"))
        if (
            updated.row_count == nearest.row_count
            and updated.rows.filter("is_new").isEmpty()
        ):
            return ReachabilityResult(nearest, passes)
        nearest = replace(updated, rows=updated.rows.drop("is_new"))


def _iter_shortcut_graphs(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield the graph for each pass: the original edges plus all shortcuts so far, with path lengths in ``steps``."""
    edges, metrics = checkpoint_with_metrics(
        edges.filter("node <> next"), last_kind=F.max("kind"), edges=F.count("*")
    )
    graph = spine = edges.selectExpr("node", "next", "1L AS steps")
    yield graph
    # Shortcuts around a cycle would grow without bound. Cap them at the edge count, as no search needs a longer path.
    pointers = _init_pointers(edges, metrics["last_kind"] + 1)
    max_steps = metrics["edges"]
    while True:
        tasks = partial(_double_pointers, pointers, max_steps), partial(
            _contract_paths, spine, max_steps
        )
        pointers, spine = run_in_parallel(edges.sparkSession, *tasks)
        shortcuts = (
            [pointers.rows]
            if spine is None
            else [pointers.rows, spine.filter("is_new")]
        )
        graph = union_all([graph, *[df.select(_PATH) for df in shortcuts]]).coalesce(
            edges.rdd.getNumPartitions()
        )
        yield graph


def _init_pointers(edges: DataFrame, num_kinds: int) -> Lookup:
    candidates = edges.selectExpr(
        "node", "next", "kind AS own", f"explode(sequence(0, {num_kinds - 1})) AS kind"
    )
    predecessor = F.min(
        F.struct(F.pmod(F.col("own") - F.col("kind"), F.lit(num_kinds)), "node")
    )["node"]
    return Lookup.of(
        candidates.groupBy("next", "kind").agg(
            predecessor.alias("node"), F.expr("1L AS steps")
        )
    )


def _double_pointers(pointers: Lookup, longest: int) -> Lookup:
    """Double each pointer, dropping any that pass the start of their chain, form a self-loop or exceed ``longest``."""
    if not pointers.row_count:
        return pointers
    first_hop = replace(
        pointers, rows=pointers.rows.selectExpr("node", "next AS middle", "kind")
    )
    second_hop = pointers.rows.selectExpr(
        "node AS middle", "next", "kind", "2 * steps AS steps"
    )
    joined = first_hop.join_to(second_hop, ["middle", "kind"], "inner")
    return Lookup.of(
        joined.filter(f"node <> next AND steps <= {longest}").drop("middle")
    )


def _contract_paths(spine: DataFrame | None, longest: int) -> DataFrame | None:
    """Return the paths left after one contraction round, or None if none remain. ``is_new`` flags extended paths."""
    if spine is None:
        return None
    sole_successor = F.when(
        F.min("next") == F.max("next"), F.min(F.struct("next", "steps"))
    )
    successors = Lookup.of(
        spine.groupBy(F.col("node").alias("next")).agg(sole_successor.alias("way"))
    )
    extended = successors.join_to(spine.select(_PATH), ["next"], "inner").selectExpr(
        "node",
        "nvl(way.next, next) AS next",
        "steps + nvl(way.steps, 0) AS steps",
        "isnotnull(way) AS is_new",
    )
    paths = extended.filter(f"node <> next AND steps <= {longest}").groupBy(
        "node", "next"
    )
    shortest = paths.agg(
        F.min("steps").alias("steps"), F.bool_or("is_new").alias("is_new")
    )
    remaining, metrics = checkpoint_with_metrics(shortest, paths=F.count("*"))
    return remaining if metrics["paths"] else None
