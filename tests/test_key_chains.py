"""Tests for cascading rejections along long foreign key chains, checked against a reference graph traversal."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tableferry.execution import checkpoint, estimate_size_in_bytes
from tableferry.migration import integrity
from tableferry.migration.linked import migrate_linked
from tableferry.model import Database, ForeignKey, TableSpec
from tableferry.operators.joins import Lookup
from tableferry.operators.reachability import find_nearest_origins, reachable
from tableferry.session import session_settings
from tests.helpers import assert_rows_equal, table


def reference_reachable_nodes(start_nodes, edges):
    successors = defaultdict(list)
    visited = set()
    stack = list(start_nodes)
    for node, next_node, _ in edges:
        successors[node].append(next_node)
    while stack:
        if (node := stack.pop()) not in visited:
            visited.add(node)
            stack += successors[node]
    return visited


def count_reachability_passes(spark, start_nodes, edges, partitions=8):
    seeds = Lookup.of(
        table(spark, "node bigint, reached int", *[(node, 1) for node in start_nodes])
    )
    result = reachable(
        seeds,
        table(spark, "node bigint, next bigint, kind int", *edges).repartition(
            partitions
        ),
    )
    assert_rows_equal(
        result.nodes.rows.select("node"),
        list(zip(reference_reachable_nodes(start_nodes, edges))),
    )
    return result.passes


def test_long_chain_across_many_partitions_takes_logarithmic_passes(spark):
    node_ids = random.Random(0).sample(range(10**6), 12_000)
    edges = [(node, next_node, 0) for node, next_node in zip(node_ids, node_ids[1:])]
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        assert (
            count_reachability_passes(spark, [node_ids[2000]], edges, partitions=64)
            == 15
        )


def test_reachability_matches_reference_traversal_without_broadcast(spark, spread_out):
    rng = random.Random(1)
    edge_targets = [
        (node, kind) for node in range(400) for kind in (0, 2) if rng.random() < 0.8
    ]
    edges = [
        (max(0, node + rng.randint(-30, 4)), node, kind) for node, kind in edge_targets
    ]
    cycle_edges = [(1000 + node, 1000 + (node + 1) % 7, 1) for node in range(7)] + [
        (5, 5, 1),
        (2000, 2000, 0),
    ]
    assert (
        30 < len(reference_reachable_nodes([3, 200, 1003], edges + cycle_edges)) < 380
    )
    count_reachability_passes(spark, [3, 200, 1003], edges + cycle_edges + edges[:20])


def test_branching_chain_with_mixed_foreign_keys_is_contracted(spark):
    rng = random.Random(2)
    edges = [(-1, -2, 0), (-2, -3, 0), (-3, -1, 0)]
    for node in range(1, 2000):
        kind, branch = rng.randrange(2), 10_000 + 2 * node
        # Each row's other foreign key references a cycle of valid rows, so no single edge kind follows the chain.
        edges += [
            (node - 1, node, kind),
            (-1, node, 1 - kind),
            (node, branch, 0),
            (branch, branch + 1, 1),
        ]
    assert count_reachability_passes(spark, [0], edges) <= 18


def test_nearest_origins_match_breadth_first_search(spark, spread_out):
    rng = random.Random(3)
    edge_targets = [
        (node, kind) for node in range(300) for kind in (0, 1) if rng.random() < 0.75
    ]
    edges = [
        (max(0, node + rng.randint(-9, 2)), node, kind) for node, kind in edge_targets
    ]
    edges += [(1000 + node, 1000 + (node + 1) % 21, 1) for node in range(21)]
    seeds = [
        (3, "c"),
        (3, "d"),
        (4, "b"),
        (150, "e"),
        (151, "a"),
        (1000, "z"),
        (1013, "y"),
        (5000, "alone"),
    ]
    expected, frontier, depth = {}, seeds, 0
    while frontier:
        origins = {
            node: origin
            for node, origin in sorted(frontier, reverse=True)
            if node not in expected
        }
        expected |= {node: (node, depth, origin) for node, origin in origins.items()}
        frontier, depth = [
            (next_node, origins[node])
            for node, next_node, _ in edges
            if node in origins
        ], depth + 1
    edges_df = table(spark, "node bigint, next bigint, kind int", *edges)
    result = find_nearest_origins(
        table(spark, "node bigint, origin string", *seeds), edges_df
    )
    assert_rows_equal(result.nodes.rows, list(expected.values()))
    assert result.passes < depth


def test_size_estimates_stay_bounded_after_repeated_self_joins(spark):
    df = table(spark, "node bigint", (1,), (2,))
    for _ in range(12):
        df = checkpoint(df.join(df.select("node"), "node"))
    assert estimate_size_in_bytes(df) < 2**512
    assert_rows_equal(df, [(1,), (2,)])


def test_unreachable_chain_and_empty_graph_take_one_pass(spark):
    assert (
        count_reachability_passes(
            spark, [-1], [(node, node + 1, 0) for node in range(5000)]
        )
        == 1
    )
    assert count_reachability_passes(spark, [-1], []) == 1


@pytest.mark.parametrize("primary_key", [("id",), ()])
def test_pointer_doubling_handles_chain_with_valid_second_parents(
    spark, target, folder, monkeypatch, primary_key
):
    pass_counts = []

    def record_passes(*args):
        pass_counts.append((result := reachable(*args)).passes)
        return result

    monkeypatch.setattr(integrity, "reachable", record_passes)
    valid_rows = [(-n, -n, None) for n in range(1, 61)]
    staff_df = table(
        spark,
        "id bigint, buddy bigint, boss int",
        *valid_rows,
        *[(n, -n, n - 1) for n in range(1, 61)],
    )
    foreign_keys = tuple(
        ForeignKey((name,), "staff", ("id",)) for name in ("buddy", "boss")
    )
    migrate_linked(
        Database({"staff": staff_df}, {"staff": TableSpec(primary_key, foreign_keys)}),
        target,
        folder.path,
    )
    assert_rows_equal(target.read("staff"), valid_rows)
    assert pass_counts == [7]


def test_rejection_does_not_cascade_when_valid_row_shares_parent_key(
    spark, target, folder
):
    valid_rows = [("b", None), ("c", "b")]
    parts_df = table(
        spark,
        "kit string, needs string",
        *valid_rows,
        ("a", "gone"),
        ("b", "a"),
        ("d", "a"),
        ("e", "d"),
    )
    spec = TableSpec(foreign_keys=(ForeignKey(("needs",), "parts", ("kit",)),))
    migrate_linked(Database({"parts": parts_df}, {"parts": spec}), target, folder.path)
    assert_rows_equal(target.read("parts"), valid_rows)
