"""Tests that operators stay correct and keep partitions balanced when one hot key has a third of the rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tableferry.functions.dialects import sort_key
from tableferry.operators import ordering
from tableferry.operators.components import connected_components
from tableferry.operators.dependencies import (
    load_order,
    load_waves,
    sort_topologically,
    iter_table_groups,
)
from tableferry.operators.joins import Lookup, find_hot_keys, salted_join
from tableferry.operators.keys import add_surrogate_key
from tableferry.session import session_settings
from tests.helpers import assert_rows_equal, table

ROW_COUNT = 6000


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    """Disable broadcast joins and partition coalescing, which Spark would otherwise apply to small test tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    return spark.range(ROW_COUNT, numPartitions=16).selectExpr(
        "id",
        "int(CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 = 1 THEN NULL ELSE id % 500 END) AS key",
    )


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_salted_join_matches_plain_join(spark, skewed, how, null_safe):
    small_df = table(
        spark,
        "key bigint, label string",
        (7, "a"),
        (7, "b"),
        (None, "none"),
        (8, "c"),
        (-1, "unused"),
    )
    assert len(find_hot_keys(skewed, ["key"], min_piece_rows=10)) == 2
    condition = (
        skewed.key.eqNullSafe(small_df.key) if null_safe else skewed.key == small_df.key
    )
    expected_df = skewed.join(small_df, condition, how).select(
        F.coalesce(skewed.key, small_df.key), "id", "label"
    )
    joined_df = salted_join(
        skewed, small_df, ["key"], how, null_safe=null_safe, min_piece_rows=10
    )
    assert_rows_equal(joined_df.select("key", "id", "label"), expected_df)


@pytest.mark.parametrize(
    ("hot", "equal"), [("7", "7.0D"), ("7.0BD", "7.00BD"), ("0.0D", "-0.0D")]
)
def test_hot_key_matches_across_numeric_representations(spark, skewed, hot, equal):
    large_df = skewed.withColumn("key", F.expr(hot))
    small_df = spark.range(1).selectExpr(f"{equal} AS key")
    assert (
        salted_join(large_df, small_df, ["key"], min_piece_rows=10).count() == ROW_COUNT
    )


def test_salted_join_splits_hot_key_across_partitions(spark, skewed):
    small_df = spark.range(500).selectExpr("int(id) AS key")
    assert max_partition_fraction(skewed.join(small_df, "key")) > 1 / 3
    assert (
        max_partition_fraction(
            salted_join(skewed, small_df, ["key"], min_piece_rows=10)
        )
        < 1 / 4
    )


@pytest.mark.parametrize(
    ("limit", "broadcast"), [("1MB", True), ("1k", False), ("-1", False)]
)
def test_lookup_is_broadcast_only_within_threshold(
    spark, skewed, capsys, limit, broadcast
):
    lookup = Lookup.of(spark.range(500).selectExpr("int(id) AS key"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        lookup.join_to(skewed, ["key"], "left").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast


def test_duplicate_rows_are_numbered_across_range_partitions(skewed):
    numbered_df = ordering.with_position(skewed.select("key"), ["key"], "place")
    assert_rows_equal(
        numbered_df, skewed.select("key", F.row_number().over(Window.orderBy("key")))
    )
    assert max_partition_fraction(numbered_df) < 1 / 4


def test_surrogate_keys_do_not_depend_on_partitioning(skewed):
    assert_rows_equal(
        add_surrogate_key(skewed, ["key"]),
        add_surrogate_key(skewed.repartition(3), ["key"]),
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("dialect", ["sqlite", "postgresql"])
def test_ranks_match_unpartitioned_window(skewed, dialect, descending):
    order = sort_key(F.col("key"), dialect, descending)
    ranks = [
        F.rank().over(Window.orderBy(order)),
        F.dense_rank().over(Window.orderBy(order)),
    ]
    expected_df = skewed.select(
        "id", *ranks, F.row_number().over(Window.orderBy(order, "id")).alias("place")
    )
    ranked_df = ordering.rank_rows(
        skewed, "key", ["id"], descending=descending, dialect=dialect
    )
    assert_rows_equal(
        ranked_df.select("id", "rank", "dense_rank", "row_position"), expected_df
    )
    positions_df = ordering.positions_by_dialect(skewed, "key", ["id"], [dialect])
    assert_rows_equal(
        positions_df.select("id", "desc_position" if descending else "asc_position"),
        expected_df.select("id", "place"),
    )


def test_running_totals_match_unpartitioned_window(skewed):
    expected_df = skewed.select("id", "key", F.sum("id").over(Window.orderBy("key")))
    assert_rows_equal(
        ordering.with_running_total(skewed, ["key"], "id", "total"), expected_df
    )


@pytest.mark.parametrize(
    "layout", [{}, {"min_piece_rows": 10}, {"all_groups_large": True}]
)
def test_top_ranked_keeps_all_ties(skewed, layout):
    scored_df = skewed.withColumn(
        "score", F.expr("if(key = 7, least(id, 30), nullif(id % 7, 0))")
    )
    rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc_nulls_last("score")))
    expected_df = scored_df.withColumn("rank", rank).filter("rank <= 3")
    assert_rows_equal(
        ordering.top_ranked(scored_df, ["key"], "score", 3, **layout), expected_df
    )


def test_pagination_has_no_overlaps_or_gaps(skewed):
    pages = [
        ordering.get_page(skewed.select("id"), ["id"], size=2500, skip=offset).collect()
        for offset in (0, 2500, 5000)
    ]
    assert sorted(row for page in pages for row in page) == [
        (i + 1, i) for i in range(ROW_COUNT)
    ]


def test_connected_components_are_unchanged_when_scope_is_split(spark):
    names = [f"n{i}" for i in range(60)]
    random.Random(1).shuffle(names)
    chain_edges = [("big", left, right) for left, right in zip(names, names[1:40])]
    star_edges = [("big", "hub", leaf) for leaf in names[40:]]
    edges_df = table(
        spark,
        "scope string, node string, neighbour string",
        *chain_edges,
        *star_edges,
        ("big", "z", "z"),
        ("small", "n1", "a"),
    )
    expected = [("big", name, min(names[:40])) for name in names[:40]] + [
        ("big", name, "hub") for name in [*names[40:], "hub"]
    ]
    expected += [("big", "z", "z"), ("small", "n1", "a"), ("small", "a", "a")]
    assert_rows_equal(connected_components(edges_df), expected)
    assert_rows_equal(connected_components(edges_df, max_edges_per_task=5), expected)


@pytest.mark.parametrize("operator", [load_order, load_waves])
def test_splitting_large_dependency_graph_preserves_result(spark, operator):
    rng = random.Random(2)
    names = [f"t{i}" for i in range(50)]
    tables_df = table(
        spark,
        "db_id string, table_name string",
        *[(db, name) for db in "ab" for name in names],
        ("c", "t"),
    )
    edges = [
        (db, *rng.choices([*names, "unlisted"], k=2)) for db in "ab" for _ in range(35)
    ]
    cycle = [("a", "t1", "t2"), ("a", "t2", "t1")]
    foreign_keys_df = table(
        spark,
        "db_id string, table_name string, foreign_table_name string",
        *edges,
        *cycle,
    )
    assert_rows_equal(
        operator(tables_df, foreign_keys_df, max_edges_per_task=10),
        operator(tables_df, foreign_keys_df),
    )


@pytest.mark.parametrize("operator", [load_order, load_waves])
def test_splitting_high_fan_out_graph_preserves_result(spark, operator):
    children = [f"{letter}{i}" for letter in "amz" for i in range(20)]
    edges = [
        *((child, "hub") for child in children),
        *((child, "c") for child in children[::3]),
        ("hub", "root"),
    ]
    tables_df = table(
        spark,
        "db_id string, table_name string",
        *[("d", name) for name in [*children[1:], "hub", "c", "root"]],
    )
    foreign_keys_df = table(
        spark,
        "db_id string, table_name string, foreign_table_name string",
        *[("d", *edge) for edge in edges],
    )
    assert_rows_equal(
        operator(tables_df, foreign_keys_df, max_edges_per_task=50),
        operator(tables_df, foreign_keys_df),
    )


def test_dependency_chains_can_exceed_recursion_limit():
    names = [f"t{i:05d}" for i in range(5000)]
    parents = {name: names[i + 1 : i + 2] for i, name in enumerate(names)}
    assert sort_topologically(parents) == names[::-1]
    assert list(iter_table_groups(parents))[-1] == (["t00000"], 5000, 4999)


def test_dependency_cycle_forms_one_group():
    parents = {
        "a": ["b", "a"],
        "b": ["a", "root"],
        "root": [],
        "leaf": ["a", "root", "elsewhere"],
    }
    assert list(iter_table_groups(parents)) == [
        (["root"], 1, 0),
        (["a", "b"], 2, 2),
        (["leaf"], 3, 3),
    ]
