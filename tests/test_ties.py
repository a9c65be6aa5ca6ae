"""Tests for tie-aware comparison and maximum matching against brute-force reference implementations."""

from __future__ import annotations

import math
import random
from itertools import permutations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableferry.functions.tolerance import ABS_1E9, REL_1E4, TOLERANCES, Cell, Tolerance
from tableferry.model import Database
from tableferry.operators.matching import max_matching_size, count_max_matches
from tableferry.sources.statements import SparkDatabase
from tableferry.workload.ties import TiedResults, compare_tied_results
from tableferry.workload.validation import validate_workload
from tests.helpers import assert_rows_equal, reference_max_matching_size, table

WITHIN_ONE = Tolerance("within one", absolute=1.5)
RESULT_SCHEMA = "question int, rank int, rate double, weight double"


def near(left, right):
    return all(abs(a - b) < 1.5 for a, b in zip(left, right, strict=True))


@pytest.mark.parametrize("dimensions", [1, 2, 3])
def test_max_matching_size_matches_reference(dimensions):
    rng = np.random.default_rng(dimensions)
    for _ in range(150):
        points = (
            np.unique(
                rng.integers(0, 14 // dimensions, (rng.integers(1, 30), dimensions)),
                axis=0,
            )
            * 1.0
        )
        source_counts, target_counts = rng.integers(0, 4, (2, len(points))) * (
            rng.random((2, len(points))) < 0.7
        )
        expected = reference_max_matching_size(
            points.repeat(source_counts, 0).tolist(),
            points.repeat(target_counts, 0).tolist(),
            near,
        )
        assert (
            max_matching_size(points, source_counts, target_counts, WITHIN_ONE)
            == expected
        )


def test_long_dense_chain_is_matched_without_comparing_all_neighbours():
    indices = np.arange(100_000)
    assert (
        max_matching_size(
            indices[:, None] / 2**14, indices < 60_000, indices >= 30_000, WITHIN_ONE
        )
        == 54_575
    )


def test_splitting_large_blocks_at_gaps_preserves_matches(spark, spread_out):
    rng = random.Random(0)
    rows = [
        (
            n % 2,
            n % 3,
            float(rng.randrange(150)),
            float(rng.randrange(0, 30, 7)),
            n % 5 < 2,
        )
        for n in range(700)
    ]

    def get_points(scope, is_source):
        return [
            (10 * label, x, y)
            for row_scope, label, x, y, row_is_source in rows
            if (row_scope, row_is_source) == (scope, is_source)
        ]

    points_df = table(
        spark, "scope int, label int, x double, y double, is_source boolean", *rows
    )
    points_df = points_df.selectExpr(
        "*", "bigint(is_source) AS sources", "bigint(NOT is_source) AS targets"
    )
    expected = [
        (
            scope,
            reference_max_matching_size(
                get_points(scope, True), get_points(scope, False), near
            ),
        )
        for scope in (0, 1)
    ]
    assert_rows_equal(
        count_max_matches(points_df, ["x", "y"], WITHIN_ONE, max_block_rows=5), expected
    )


def test_comparison_matches_best_source_permutation(spark):
    rng = random.Random(1)

    def generate_result(question_id):
        ranks = rng.choices([None, 1, 1, 2], k=rng.randrange(7))
        return [
            (question_id, rank, *rng.choices([0.0, 1.0, 2.0, 3.0], k=2))
            for rank in ranks
        ]

    def rank_sort_key(row):
        return -(row[1] or 9)

    result_pairs = [
        (generate_result(question_id), generate_result(question_id))
        for question_id in [None, *range(150)]
    ]
    source_df, target_df = (
        table(
            spark, RESULT_SCHEMA, *[row for pair in result_pairs for row in pair[side]]
        )
        for side in (0, 1)
    )
    options = {
        "descending": ["rank"],
        "dialect": "postgresql",
        "target_ties": [F.col("rate"), F.col("weight")],
    }
    tied_results = TiedResults.of(
        source_df.repartition(3),
        target_df,
        ["rank"],
        WITHIN_ONE,
        groups=["question"],
        **options,
    )
    for limit in (None, 2):
        expected = []
        for source_rows, target_rows in filter(any, result_pairs):
            sorted_target = sorted(
                target_rows, key=lambda row: (rank_sort_key(row), row[2:])
            )[:limit]
            source_orders = (
                sorted(order, key=rank_sort_key)[:limit]
                for order in permutations(source_rows)
            )
            max_matches = max(
                sum(
                    a[1] == b[1] and near(a[2:], b[2:])
                    for a, b in zip(order, sorted_target)
                )
                for order in source_orders
            )
            counts = len(source_rows[:limit]), len(sorted_target), max_matches
            expected.append(
                ((source_rows + target_rows)[0][0], *counts, len(set(counts)) == 1)
            )
        assert_rows_equal(tied_results.compare(limit), expected)


@pytest.mark.parametrize(
    ("returned", "matched"),
    [
        ([(1, "a", 1.0), (2, " D", 100.005), (2, "b", math.nan)], True),
        ([(1, "a", 1.0), (2, "d", 100.02), (2, "b", math.nan)], False),
        ([(1, "a", 1.0), (2, "d", 100.0), (2, "d", 100.0)], False),
        ([(2, "d", 100.0), (1, "a", 1.0), (2, "c", None)], False),
    ],
    ids=["other rows of the tie", "a changed row", "one row twice", "out of order"],
)
def test_limit_accepts_any_tied_rows_but_rejects_other_differences(
    spark, returned, matched
):
    rows = [(2, "b", math.nan), (2, "c", None), (2, "d", 100.0), (1, "a", 1.0)]
    source_df = table(spark, "n int, name string, x double", *rows)
    target_df = table(
        spark,
        "row_no int, n bigint, name string, x double",
        *[(n, *row) for n, row in enumerate(returned)],
    )
    comparison = compare_tied_results(
        source_df, target_df, ["n"], REL_1E4, limit=3, target_order=["row_no"]
    ).collect()
    assert [row.matched for row in comparison] == [matched]


def test_workload_accepts_translation_with_different_tie_breaking(spark):
    engine = SparkDatabase(
        Database({"t": spark.range(9).selectExpr("id div 3 AS n", "id")})
    )
    query = "SELECT n, id FROM t ORDER BY n, id"
    incorrect_query = "SELECT n, least(id, 4) FROM t ORDER BY n, id DESC LIMIT 5"
    workload_df = table(
        spark,
        "question_id int, source_query string, candidates array<string>, sort_columns array<int>, row_limit int",
        (1, query, [f"{query} DESC"], None, None),
        (2, query, [f"{query} DESC"], [1], None),
        (3, query, [query, incorrect_query, f"{query} DESC LIMIT 5"], [1], 5),
    )
    report_df = validate_workload(workload_df, engine, engine, "sqlite_to_pg").report
    expected = [
        (1, "exhausted_retry", 1),
        (2, "result_matched", 1),
        (3, "result_matched", 3),
    ]
    assert_rows_equal(report_df.select("question_id", "status", "attempts"), expected)


def test_single_large_tie_group_is_matched_by_value_counts(spark, spread_out):
    source_df = spark.range(300_000).selectExpr("0 AS n", "double(id % 3) AS rate")
    target_df = source_df.withColumn("rate", F.expr("least(rate, 1) + 1e-12"))
    assert_rows_equal(
        compare_tied_results(source_df, target_df, ["n"], ABS_1E9),
        [(300_000, 300_000, 200_000, False)],
    )


@pytest.mark.parametrize("tolerance", TOLERANCES.values(), ids=TOLERANCES)
def test_label_and_numbers_is_consistent_with_cells_equal(spark, tolerance):
    texts = [
        None,
        "",
        " ",
        "a",
        "A ",
        "nan",
        "NaN",
        "1",
        " 1",
        "1.0",
        "1.0000000001",
        "1.00009",
        "0",
        "-0",
        "2",
        "1E0",
    ]
    values_by_kind = {
        "text": [*texts, "True", "true", "TRUE", "False", "false"],
        "bool": [None, "True", "False"],
    }
    values_by_kind["float"] = [None, "1.0", "0.0", "1.0000001", "NaN"]
    for kinds in [
        ("text", "text"),
        ("text", "bool"),
        ("bool", "float"),
        ("float", "text"),
    ]:
        pairs_df = table(
            spark, "a string, b string", *product(*map(values_by_kind.get, kinds))
        )
        (source_label, source_numbers), (target_label, target_numbers) = (
            tolerance.label_and_numbers(F.col(name), set(kinds)) for name in "ab"
        )
        actual_match = source_label == target_label
        for source, target in zip(source_numbers, target_numbers, strict=True):
            actual_match &= tolerance.numbers_close(
                F.zeroifnull(source), F.zeroifnull(target)
            )
        expected_match = tolerance.cells_equal(
            *[Cell.of(F.col(name), F.lit(kind)) for name, kind in zip("ab", kinds)]
        )
        assert_rows_equal(pairs_df.filter(~actual_match.eqNullSafe(expected_match)), [])
