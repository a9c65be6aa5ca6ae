"""Tests for profiling, sizing, naming, cleaning and validation on small tables with edge-case names and values."""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tableferry.errors import VerificationError
from tableferry.functions.tolerance import ABS_1E9_BOOL
from tableferry.model import Database, ForeignKey, TableSpec
from tableferry.operators import cleaning, constraints, keys, profiling, reconcile
from tableferry.operators.aggregates import percentage, string_aggregate
from tableferry.operators.kinds import infer_kinds
from tableferry.operators.naming import sanitize_columns, sanitize_identifiers
from tableferry.operators.preservation import check_preserved
from tableferry.operators.sizing import SIZING_MEASURES, sized_type
from tableferry.plans.type_map import map_column_types, build_create_statements
from tableferry.session import session_settings
from tableferry.sources.catalog import build_catalog, describe_columns, get_primary_keys
from tests.helpers import assert_rows_equal, table


def test_profiling_handles_special_characters_in_column_names(spark):
    df = table(spark, "a string, b int", ("é🥣", -10), ("", None)).toDF(
        "it's a.b", "`{x}`\\"
    )
    profile_df = profiling.profile_table(
        df, ["max_length", "max_bytes", "null_cells", "empty_cells"]
    )
    assert_rows_equal(
        profile_df,
        [("it's a.b", 1, "string", 2, 6, 0, 1), ("`{x}`\\", 2, "integer", 3, 0, 1, 0)],
    )


def test_empty_table_has_all_zero_profile(spark):
    empty_df = table(spark, "a string")
    assert_rows_equal(
        profiling.profile_table(empty_df, ["total_rows", "max_length"]),
        [("a", 1, "string", 0, 0)],
    )
    assert_rows_equal(
        profiling.profile_table(empty_df, ["total_rows"], (BinaryType,)), []
    )
    assert_rows_equal(keys.shortlist_keys(empty_df, ["a"]), [("a", 0, 0, 0, False)])
    assert keys.propose_key(empty_df, ["a"]) is None


def test_sample_returns_first_and_last_rows_and_truncates_long_values(spark):
    df = spark.range(10).withColumn(
        "text", F.repeat(F.lit("x"), F.col("id").cast("int"))
    )
    sample_df = profiling.sample_rows(df, ["id"], count=1, cell_width=3)
    assert_rows_equal(sample_df, [("first", "0", ""), ("last", "9", "xxx...")])


def test_text_sizing_at_policy_boundaries(spark):
    expected = {
        0: ("VARCHAR(255)", "VARCHAR(50)"),
        16: ("VARCHAR(50)", "VARCHAR(66)"),
        99: ("VARCHAR(198)", "VARCHAR(149)"),
        100: ("VARCHAR(255)", "TEXT"),
        255: ("VARCHAR(383)", "TEXT"),
        256: ("TEXT", "TEXT"),
        32_768: ("TEXT", "LONGTEXT"),
    }
    df = spark.range(1).select(
        *[F.lit("é" * length).alias(f"{length}_code") for length in expected]
    )
    sized_df = profiling.profile_table(df, SIZING_MEASURES).select(
        "max_text_length", sized_type("buffered"), sized_type("text_first")
    )
    assert_rows_equal(
        sized_df, [(length, *types) for length, types in expected.items()]
    )


def test_key_proposal_requires_unique_non_null_values_and_prefers_key_like_names(spark):
    df = table(
        spark,
        "name string, shop_id int, sku_code string, rate double",
        ("a", 1, "x", math.nan),
        ("b", None, "y", math.nan),
    )
    assert keys.propose_key(df, df.columns) == "sku_code"
    assert keys.propose_key(df, ["shop_id", "rate"]) is None


def test_supersets_of_unique_column_are_counted_without_grouping(spark, monkeypatch):
    grouped_sets = []
    count_distinct = keys._distinct_counts
    monkeypatch.setattr(
        keys,
        "_distinct_counts",
        lambda df, sets: grouped_sets.extend(sets) or count_distinct(df, sets),
    )
    df = table(
        spark, "id int, a string, b int", (1, "x", 1), (2, "x", 2), (None, "y", 1)
    ).toDF("id", "a.a", "b")
    expected = [
        ("id", 1, 2, False, False),
        ("a.a", 0, 2, False, False),
        ("b", 0, 2, False, False),
        ("id,a.a", 1, 2, False, False),
        ("id,b", 1, 2, False, False),
        ("a.a,b", 0, 3, True, True),
    ]
    assert_rows_equal(keys.infer_keys(df, df.columns, max_columns=2), expected)
    assert grouped_sets == [("id",), ("a.a",), ("b",), ("a.a", "b")]
    assert_rows_equal(
        keys.infer_keys(df.limit(0), ["id"]), [("id", 0, 0, False, False)]
    )


def test_sanitized_identifiers_are_valid_and_unique(spark):
    df = table(spark, "a int, b int, c int, d int").toDF(
        "2013-14 data", "a b", "A-b", "a_b_2"
    )
    assert sanitize_columns(df).columns == [
        "col_2013_14_data",
        "a_b",
        "A_b_2",
        "a_b_2_2",
    ]


@given(st.lists(st.text("aA_2 é", max_size=4), min_size=100))
def test_sanitize_identifiers_is_idempotent(names):
    sanitized = sanitize_identifiers(names)
    assert len({name.lower() for name in sanitized}) == len(names)
    assert sanitize_identifiers(sanitized) == sanitized


def test_create_statements_preserve_column_order_and_primary_key(spark):
    catalog_df = table(
        spark,
        "db_id string, table_name string, column_name string, ordinal_position int, "
        "data_type string, udt_name string, pk_position int",
        ("d", "t", "tags", 3, "ARRAY", "_int4", None),
        ("d", "t", "a`b", 1, "USER-DEFINED", "UUID", 2),
        ("d", "t", "id", 2, "bigint", None, 1),
        ("d", "u", "price", 1, "numeric", "numeric", None),
    )
    keyed_table_ddl = (
        "CREATE TABLE `t` (\n  `a``b` VARCHAR(36) NOT NULL,\n  `id` BIGINT NOT NULL,\n  `tags` LONGTEXT,\n"
        "  PRIMARY KEY (`id`, `a``b`)\n)"
    )
    assert_rows_equal(
        build_create_statements(map_column_types(catalog_df)),
        [
            ("d", "t", keyed_table_ddl),
            ("d", "u", "CREATE TABLE `u` (\n  `price` TEXT\n)"),
        ],
    )
    assert_rows_equal(get_primary_keys(catalog_df), [("d", "t", ["id", "a`b"])])


def test_builds_catalog_from_source_database(spark):
    staff_df = table(spark, "id bigint, boss bigint, badge string")
    spec = TableSpec(
        ("id",),
        (ForeignKey(("boss",), "staff", ("id",)),),
        declared_types={"badge": "uuid"},
    )
    columns_df = describe_columns(
        *build_catalog(Database({"staff": staff_df}, {"staff": spec}), "shop")
    )
    expected = [
        ("id", "BIGINT", True, []),
        ("boss", "BIGINT", False, ["staff.id"]),
        ("badge", "UUID", False, []),
    ]
    assert_rows_equal(
        columns_df.select(
            "column_name", "declared_type", "in_primary_key", "refers_to"
        ),
        expected,
    )


def test_special_floats_are_nulled_only_in_columns_holding_numbers(spark):
    df = table(
        spark,
        "rate double, `price.text` string, note string",
        (math.inf, "NaN", "Infinity"),
        (1.0, "nan", ""),
    )
    assert_rows_equal(
        cleaning.null_special_floats(df, ["price.text"]),
        [(None, None, "Infinity"), (1.0, "nan", "")],
    )


def test_cleaning_uses_no_python_udfs_or_shuffles(spark, capsys):
    df = spark.range(3).selectExpr(
        "string(id) AS text", "array(id) AS list", "id > 1 AS flag", "now() AS at"
    )
    cleaned_df = cleaning.conform_direct(
        cleaning.clean_text(cleaning.normalize_nulls(df, "broad"))
    )
    cleaning.cast_columns(
        cleaning.validate_json(cleaned_df, ["list"]), {"text": "bigint"}
    ).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan
    assert "Exchange" not in plan


def test_partially_null_composite_foreign_key_is_not_an_orphan(spark):
    child_df = table(spark, "a int, b string", (1, "x"), (1, "y"), (1, "y"), (2, None))
    parent_df = table(spark, "c int, d string", (1, "x"), (1, "x"), (2, "y"))
    assert_rows_equal(
        constraints.check_foreign_key(
            child_df, parent_df, ForeignKey(("a", "b"), "parent", ("c", "d"))
        ),
        [(1, "y", 2)],
    )


def test_checksums_detect_duplicates_and_changed_null_positions(spark):
    def create_df(*rows):
        return table(spark, "a string, b string, c array<int>", *rows)

    original = [("x", None, [1, None]), ("y", "y", []), ("y", "y", [])]
    reconcile.require_same_rows(
        create_df(*original), create_df(*original[::-1]), "the same"
    )
    for changed in (
        [(None, "x", [1, None]), *original[1:]],
        [("x", None, [None, 1]), *original[1:]],
        original[:1] * 3,
    ):
        with pytest.raises(VerificationError):
            reconcile.require_same_rows(
                create_df(*original), create_df(*changed), "another"
            )


def test_preservation_check_fails_on_dropped_duplicate_or_added_column(spark):
    df = table(spark, "id int", (1,), (1,), (None,))
    assert_rows_equal(check_preserved(df, df, ["id"]), [(True, 3, 3, 0, True)])
    assert_rows_equal(
        check_preserved(df, df.distinct(), ["id"]), [(True, 3, 2, 1, False)]
    )
    assert_rows_equal(
        check_preserved(df, df.withColumn("extra", F.lit(1)), ["id"]),
        [(False, 3, 3, 0, False)],
    )


def test_cell_diff_compares_values_across_engine_specific_types(spark):
    source_df = table(
        spark,
        "id int, flag int, price decimal(5,2)",
        (1, 1, Decimal("0.50")),
        (2, 0, None),
        (3, None, None),
    )
    target_df = table(
        spark,
        "id bigint, flag boolean, price double",
        (1, True, 0.5),
        (2, True, None),
        (None, None, None),
    )
    expected = [
        (2, "flag", "changed", 1, "0", "True"),
        (3, None, "missing", 0, None, None),
        (None, None, "extra", 1, None, None),
    ]
    assert_rows_equal(
        reconcile.diff_cells_by_key(
            source_df, target_df, ["id"], ["flag", "price"], ABS_1E9_BOOL
        ),
        expected,
    )


def test_string_aggregate_keeps_duplicates_and_sorts_by_code_point(spark):
    names = ["a", "a", "a b", "", "", "🥣", chr(0xFF21), None]
    df = table(
        spark, "key int, name string", *[(1, name) for name in names], (None, None)
    )
    expected = [(1, "', ".join(sorted(names[:-1])), 7), (None, None, 0)]
    assert_rows_equal(string_aggregate(df, ["key"], "name", "', "), expected)


def test_percentage_rounds_half_to_even(spark):
    pairs = [
        (part, total)
        for total in (3, 16, 80, 2000)
        for part in range(min(total, 40) + 1)
    ]
    result_df = table(spark, "a bigint, b bigint", *pairs, (0, 0)).select(
        "*", percentage(F.col("a"), F.col("b"))
    )
    assert_rows_equal(
        result_df,
        [(a, b, float(round(Fraction(100 * a, b), 1))) for a, b in pairs]
        + [(0, 0, None)],
    )


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_key_proposal_breaks_ties_by_column_order(spark, partitions):
    columns = ["name", "cds_code", "county_code", "district_code", "school_code"]
    df = spark.range(50).selectExpr(*[f"id AS {name}" for name in columns])
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert [keys.propose_key(df, order) for order in (columns, columns[::-1])] == [
            "cds_code",
            "school_code",
        ]


def test_type_inference_avoids_lossy_conversions(spark):
    columns = {
        "zip": ["01000"] + ["94110"] * 199,
        "card": ["1" * 25] + ["7"] * 199,
        "letters": ["F", "N"] * 100,
        "memo": ["[draft] note"] * 200,
        "flag": [" Yes", "0", "NULL", None] * 50,
        "hours": ["1.5", "soon"] + ["8"] * 198,
        "day": ["2023-02-30"] + ["2024/02/29"] * 199,
        "extras": ["{}", "17"] * 100,
    }
    df = table(
        spark, ", ".join(f"{name} string" for name in columns), *zip(*columns.values())
    )
    kinds_df = infer_kinds(df, list(columns)).select(
        "column_name", "kind", "misfit_cells", "lossy_cells"
    )
    expected_text = [
        ("zip", "text", 0, 1),
        ("card", "text", 0, 1),
        ("letters", "text", 0, 0),
        ("memo", "text", 0, 0),
    ]
    expected_typed = [
        ("flag", "boolean", 0, 0),
        ("hours", "number", 1, 0),
        ("day", "date", 1, 0),
        ("extras", "json", 0, 0),
    ]
    assert_rows_equal(kinds_df, expected_text + expected_typed)
    assert_rows_equal(infer_kinds(df.limit(0), ["zip"]), [("zip", 0, "text", 0, 0, 0)])
