"""Tests that reconciliation and repair work scales with the number of mismatches. The corruption is synthetic."""

from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tableferry.errors import STATEMENT_ERRORS
from tableferry.functions.tolerance import ABS_1E9
from tableferry.migration.repair import cast_to_sent_schema, sync_target
from tableferry.model import TableDefinition
from tableferry.operators.digests import find_mismatched_buckets
from tableferry.operators.joins import Lookup
from tableferry.operators.reconcile import diff_cells_by_key
from tableferry.sinks.connector import ConnectorTarget
from tableferry.sinks.key_ranges import KeyRanges
from tableferry.sources.connector import Connector
from tests.helpers import assert_rows_equal, row_multiset, count_scanned_rows, table

ROW_COUNT = 200_000
CORRUPTED_ROWS_FILTER = "id BETWEEN 61000 AND 61199"


@pytest.fixture
def source(spark):
    return spark.range(ROW_COUNT, numPartitions=10).selectExpr(
        "id", "string(id % 97) AS text"
    )


@pytest.fixture
def drifted(source, target):
    """Return a target where 0.1% of the rows, all in one key range, differ from the source."""
    drifted_df = source.withColumn(
        "text", F.expr(f"if({CORRUPTED_ROWS_FILTER}, 'changed', text)")
    )
    target.replace(TableDefinition("t", drifted_df.schema), drifted_df)
    return target


def test_only_rows_near_mismatches_are_rescanned_and_joined(source, drifted):
    mismatches = find_mismatched_buckets(source, drifted.read("t"), ["id"], ["text"])
    assert (
        200
        <= mismatches.rows_of(source).count()
        == mismatches.rows_of(drifted.read("t")).count()
        < 300
    )
    assert (
        count_scanned_rows(drifted.read("t").filter(mismatches.coarse_filter))
        <= ROW_COUNT / 10
    )
    diff_df = diff_cells_by_key(source, drifted.read("t"), ["id"], ["text"], ABS_1E9)
    assert_rows_equal(
        diff_df,
        source.filter(CORRUPTED_ROWS_FILTER).selectExpr(
            "id", "'text'", "'changed' a", "1", "text t", "'changed' b"
        ),
    )


@pytest.mark.parametrize(
    "key",
    [
        "id",
        "if(id = 5, -9223372036854775808, id * id)",
        "string(id)",
        "date_from_unix_date(int(id))",
        "id % 2, id",
    ],
)
@pytest.mark.parametrize("max_buckets", [4, 1000])
def test_detects_all_differences_for_any_key_and_bucket_limit(spark, key, max_buckets):
    def with_key_columns(df):
        key_columns = [f"key_{i}" for i in range(1 + key.endswith(", id"))]
        return (
            df.selectExpr(f"struct({key}) AS key", "n")
            .select("key.*", "n")
            .toDF(*key_columns, "n")
        )

    base_df = spark.range(5000).selectExpr("id", "id % 3 AS n")
    changed_df = base_df.filter("id <> 5").withColumn(
        "n", F.expr("if(id % 700 = 1, NULL, n)")
    )
    source = with_key_columns(base_df)
    target = with_key_columns(
        changed_df.union(table(spark, "id long, n long", (9, 0), (None, 0), (-40, 1)))
    )
    mismatches = find_mismatched_buckets(
        source, target, source.columns[:-1], ["n"], max_buckets=max_buckets
    )
    full = [row_multiset(source), row_multiset(target)]
    pruned = [
        row_multiset(mismatches.rows_of(source)),
        row_multiset(mismatches.rows_of(target)),
    ]
    assert (pruned[0] - pruned[1], pruned[1] - pruned[0]) == (
        full[0] - full[1],
        full[1] - full[0],
    )
    assert len(mismatches.buckets) <= max_buckets
    assert max_buckets == 4 or pruned[0].total() < 1000


@pytest.mark.parametrize(
    ("left", "right"),
    [
        (("decimal(9,2)", Decimal("1.00")), ("decimal(9,1)", Decimal("10.0"))),
        (("array<int>", [1, None]), ("array<int>", [None, 1])),
        tuple(
            ("array<timestamp>", [datetime(2024, 1, 1, microsecond=micros, tzinfo=UTC)])
            for micros in (1, 2)
        ),
    ],
)
def test_distinguishes_values_that_collide_under_naive_hashing(spark, left, right):
    dfs = [
        table(spark, f"id {key_type}, v {value_type}", (1, value))
        for key_type, (value_type, value) in (("int", left), ("long", right))
    ]
    assert_rows_equal(
        diff_cells_by_key(*dfs, ["id"], ["v"], ABS_1E9).select("id", "problem"),
        [(1, "changed")],
    )


def test_identical_tables_have_no_mismatches_except_null_keys(spark):
    df = table(spark, "id int, rate double", (1, math.nan), (2, None), (None, 0.0))
    assert (
        find_mismatched_buckets(
            df.dropna(subset="id"), df.dropna(subset="id"), ["id"], ["rate"]
        ).buckets
        == []
    )
    assert (
        find_mismatched_buckets(df.limit(0), df.limit(0), ["id"], ["rate"])
        .rows_of(df)
        .count()
        == 0
    )
    assert_rows_equal(
        diff_cells_by_key(df, df, ["id"], ["rate"], ABS_1E9).select("problem"),
        [("missing",), ("extra",)],
    )


def test_repair_reuses_unchanged_files_across_versions(source, drifted):
    original_files = set(drifted.files("t"))
    actions_df = sync_target(source, drifted, "t", ["id"], ["text"])
    assert_rows_equal(
        actions_df.groupBy("action").count(),
        [("keep", ROW_COUNT - 200), ("replace", 200)],
    )
    assert (
        len(original_files) == 10 and len(original_files & set(drifted.files("t"))) == 9
    )

    version = drifted.location("t")
    sync_target(source, drifted, "t", ["id"], ["text"])
    assert drifted.location("t") == version
    rekeyed_df = source.withColumn("id", F.expr("if(id = 7, -7, id)"))
    sync_target(rekeyed_df, drifted, "t", ["id"], ["text"])
    assert len(original_files & set(drifted.files("t"))) == 8
    assert (
        drifted.count("t") == ROW_COUNT
        and drifted.read("t").exceptAll(rekeyed_df).isEmpty()
    )
    assert all(Path(file).exists() for file in original_files)


def test_failed_patch_does_not_commit_new_version(spark, drifted):
    version = drifted.location("t")
    with pytest.raises(STATEMENT_ERRORS):
        drifted.patch(
            "t",
            Lookup.of(spark.range(3)),
            spark.range(1).selectExpr("id", "string(raise_error('x')) text"),
        )
    assert (drifted.location("t"), drifted.count("t")) == (version, ROW_COUNT)


def test_manifest_prunes_files_by_key_range_and_computes_stats_once(
    spark, folder, spread_out
):
    rng, opened_files = random.Random(0), []
    files = {
        f"v1/part-{n}": [
            (rng.randint(n, n + 3), rng.choice("abc")) for _ in range(n % 4)
        ]
        for n in range(14)
    }
    files["v1/part-null"] = [(None, "a"), (0, None)]
    for name, keys in files.items():
        Path(folder.path, name).parent.mkdir(exist_ok=True)
        pq.write_table(
            table(spark, "n bigint, `a b` string", *keys).toArrow(),
            Path(folder.path, name),
        )

    def read_files(names):
        opened_files.extend(names)
        return spark.read.schema("n bigint, `a b` string").parquet(
            *[(folder / name).path for name in names]
        )

    def nulls_first_key(key):
        return [(part is not None, part) for part in key]

    lookup_keys = [(None, "a"), files["v1/part-3"][0], (8, "bb"), (11, "b"), (99, "a")]
    keys = table(spark, "n bigint, `a b` string", *lookup_keys)
    ranges = KeyRanges(folder, read_files, ["n", "a b"])
    bounds = {
        name: (
            min(map(nulls_first_key, file_keys)),
            max(map(nulls_first_key, file_keys)),
        )
        for name, file_keys in files.items()
        if file_keys
    }
    expected = sorted(
        name
        for name, (low, high) in bounds.items()
        if any(low <= nulls_first_key(key) <= high for key in lookup_keys)
    )
    for expected_reads in (
        sorted(files),
        sorted(expected + [name for name in files if not files[name]]),
    ):
        opened_files.clear()
        assert ranges.files_with(Lookup.of(keys), list(files)) == [
            n for n in expected if set(files[n]) & set(lookup_keys)
        ]
        assert opened_files == expected_reads
    assert ranges.candidates(keys) == expected
    assert ranges.manifest().count() == len(bounds) > len(expected)


def test_repair_supports_target_without_managed_files(spark, folder):
    target = ConnectorTarget(Connector(spark, "orc", f"{folder.path}/"))
    source_df = spark.range(3).selectExpr("id", "7 n")
    target.replace(
        TableDefinition("t", source_df.schema.toNullable()),
        table(spark, "id long, n int", (0, 1), (None, 7)),
    )
    for df in (source_df.limit(2), source_df):
        sync_target(df, target, "t", ["id"], ["n"])
        assert_rows_equal(target.read("t"), df)


@pytest.mark.parametrize("stored", ["1.5D", "'one'", "4294967297"])
def test_cast_to_sent_schema_rejects_lossy_casts(spark, stored):
    with pytest.raises(STATEMENT_ERRORS, match="is no int"):
        cast_to_sent_schema(
            spark.range(1).selectExpr(f"{stored} AS n"), table(spark, "n int").schema
        ).collect()
