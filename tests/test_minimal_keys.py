"""Tests for minimal key discovery, checked against a brute-force search of all column sets."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import pytest

from tableferry.migration.migrate import migrate
from tableferry.model import Database
from tableferry.operators import minimal_keys as discovery
from tableferry.operators.clash_screening import find_possible_duplicates
from tableferry.operators.hitting_sets import members, minimal_hitting_sets
from tableferry.operators.minimal_keys import minimal_keys
from tableferry.plans.routes import ROUTES
from tableferry.session import session_settings
from tests.helpers import reference_candidate_keys, table


def test_finds_each_minimal_hitting_set_exactly_once():
    rng = random.Random(0)
    for _ in range(200):
        sets = {rng.randrange(128) for _ in range(rng.randint(1, 9))}
        hitting_sets = [
            mask for mask in range(128) if all(mask & bits for bits in sets)
        ]
        expected = [
            mask
            for mask in hitting_sets
            if not any(other & mask == other != mask for other in hitting_sets)
        ]
        assert sorted(minimal_hitting_sets(sets)) == expected


@pytest.mark.parametrize(
    ("candidates_per_pass", "sample_rows"), [(128, 4096), (128, 0), (9, 20)]
)
def test_finds_all_minimal_keys_regardless_of_sample_size(
    spark, candidates_per_pass, sample_rows
):
    rng = random.Random(1)
    columns = ["a", "b.b", "shop_id", "d", "ZipCode", "f", "g", "h"]
    rows = [
        (
            *[rng.randrange(cardinality) for cardinality in (60, 40, 25, 25, 9, 3, 1)],
            n or None,
        )
        for n in range(150)
    ]
    df = table(
        spark, ", ".join(f"`{name}` int" for name in columns), *rows
    ).repartition(3)
    expected = reference_candidate_keys(columns, rows)
    assert len({len(key) for key in expected}) > 1
    assert (
        minimal_keys(
            df, candidates_per_pass=candidates_per_pass, sample_rows=sample_rows
        )
        == expected
    )


def test_composite_key_in_wide_table_is_verified_on_all_rows(spark):
    """Any dozen of the other columns is unique but for three rows, each a twin that differs in one key column."""
    noise_exprs = [f"pmod(xxhash64(twin, {i}), 4) AS noise_{i}" for i in range(37)]
    key_exprs = [
        f"if(id = {50_000 + part}, -1, twin div {40**part} % 40) AS part_{part}"
        for part in range(3)
    ]
    df = (
        spark.range(50_003)
        .selectExpr("id", "id % 50000 AS twin")
        .selectExpr(*noise_exprs[:20], *key_exprs, *noise_exprs[20:])
    )
    assert minimal_keys(df) == [("part_0", "part_1", "part_2")]


def test_large_table_is_not_shuffled_once_per_key(spark, monkeypatch):
    """``shop`` forms a key with each of the twelve line columns except ``line_0``, which the last row duplicates."""
    line_exprs = [f"if(id = 40000, {-i}, id % 20 + {i}) AS line_{i}" for i in range(12)]
    df = spark.range(40_001).selectExpr("id div 20 % 2000 AS shop", *line_exprs)
    shuffle_sizes = []
    find_duplicates = discovery._clashes

    def record_shuffle_size(input_df, candidates, seed):
        shuffle_sizes.append(input_df.count() * len(candidates))
        return find_duplicates(input_df, candidates, seed)

    monkeypatch.setattr(discovery, "_clashes", record_shuffle_size)
    assert minimal_keys(df, sample_rows=2000) == [
        ("shop", f"line_{i}") for i in range(1, 12)
    ]
    assert max(shuffle_sizes) < 40_000


def test_screening_finds_all_duplicates_across_batches_and_in_oversized_groups(spark):
    rng = random.Random(2)
    candidates = [0b00011, 0b00101, 0b01110, 0b10000]
    rows = [
        [rng.randrange(cardinality) for cardinality in (1500, 40, 40, 5000, 10**5)]
        for _ in range(3000)
    ]
    schema = ", ".join(f"{name} bigint" for name in ["number", *"abcde"])
    hashed_df = table(
        spark, schema, *[(row_id, *row) for row_id, row in enumerate(rows)]
    )
    expected = set()
    hashed_df = hashed_df.selectExpr(
        "number", *[f"xxhash64({name}) AS {name}" for name in "abcde"]
    )
    for candidate in candidates:
        counts = Counter(
            key_values := [
                tuple(row[index] for index in members(candidate)) for row in rows
            ]
        )
        expected |= {
            (row_id,) for row_id, key in enumerate(key_values) if counts[key] > 1
        }
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert sorted(
            find_possible_duplicates(hashed_df, 3000, candidates).collect()
        ) == sorted(expected)
        assert (
            set(
                find_possible_duplicates(
                    hashed_df, 3000, candidates, max_group_cells=5
                ).collect()
            )
            >= expected
        )


def test_screening_and_search_compare_floats_and_nested_values_consistently(spark):
    """The last row equals the first in every column except ``gaps``, but uses a different representation."""
    df = spark.range(400).selectExpr(
        "CASE id WHEN 0 THEN 0D WHEN 399 THEN double('-0.0') ELSE id END AS zero",
        "if(id % 399 = 0, double('nan'), id) AS nan",
        "if(id = 399, map(-1L, 1, 0L, 2), map(id, 2, -1L, 1)) AS entries",
        "if(id = 399, array(NULL, 0L), array(id, NULL)) AS gaps",
    )
    assert minimal_keys(df, sample_rows=20) == [("gaps",)]


def test_route_can_infer_composite_key_when_no_single_column_is_unique(
    spark, target, folder
):
    source = Database(
        {
            "t": spark.range(12).selectExpr(
                "id % 2 AS flag", "id div 4 AS shop_id", "id % 4 AS line"
            )
        }
    )
    migrate(
        replace(ROUTES["bigquery_to_pg"], infers_composite_keys=True),
        source,
        target,
        folder.path,
    )
    assert (target.definition("t").primary_key, target.count("t")) == (
        ("shop_id", "line"),
        12,
    )


def test_hash_collisions_do_not_invalidate_keys(spark, monkeypatch):
    original_hashes = discovery._hashes
    monkeypatch.setattr(
        discovery,
        "_hashes",
        lambda *args: f"transform({original_hashes(*args)}, bits -> bits & 4095)",
    )
    assert minimal_keys(spark.range(500).selectExpr("id", "id % 499 AS nearly")) == [
        ("id",)
    ]


@pytest.mark.parametrize(
    ("schema", "rows", "keys"),
    [
        ("a int", [], []),
        ("a int, b int, c int", [(1, None, 1)], [("a",), ("c",)]),
        ("a int, b int", [(1, 1), (2, 2), (1, 1)], []),
        (
            "a double, b double, c string, d string",
            [(math.nan, 0.0, "x", ""), (-math.nan, -0.0, "X", " ")],
            ["c", "d"],
        ),
        (
            "a map<int, int>, b array<int>",
            [({1: 1, 2: 2}, [1, None]), ({2: 2, 1: 1}, [None, 1])],
            [("b",)],
        ),
    ],
    ids=["no rows", "one row", "a repeated row", "floats and padding", "nested values"],
)
def test_minimal_keys_edge_cases(spark, schema, rows, keys):
    assert minimal_keys(table(spark, schema, *rows)) == list(map(tuple, keys))
