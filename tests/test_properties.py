"""Property-based tests of invariants that hold for any table. All values, including malformed ones, are generated."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.functions.tolerance import TOLERANCES
from tableferry.migration import repair
from tableferry.model import TableDefinition
from tableferry.operators.reconcile import diff_cells_by_key
from tableferry.plans.drafting import conform_to_route
from tableferry.plans.routes import ROUTES
from tests.helpers import assert_rows_equal, table

TEXT = st.none() | st.text("01.e-/: T\\N\r{}é", max_size=8)
RATE = st.sampled_from([None, math.nan, math.inf, 0.0, 1e308, -1e308])
VALUES = st.lists(st.tuples(TEXT, RATE), min_size=40)
KEYED_SCHEMA = "id int, text string, rate double"

limit_examples = settings(max_examples=3)


def numbered(rows):
    return [(row_id, *row) for row_id, row in enumerate(rows)]


@pytest.mark.parametrize("route", ["sqlite_to_pg", "sqlite_to_mysql", "pg_to_spanner"])
@limit_examples
@given(cells=st.lists(TEXT, min_size=200))
def test_conversion_never_raises_and_preserves_row_count(spark, route, cells):
    kinds = [
        "integer",
        "number",
        "exact_number",
        "boolean",
        "date",
        "timestamp",
        "json",
        "binary",
    ]
    df = table(
        spark,
        ", ".join(f"{kind} string" for kind in kinds),
        *[[cell] * len(kinds) for cell in cells],
    )
    converted_df = conform_to_route(
        df.coalesce(1), ROUTES[route], {kind: kind for kind in kinds}
    )
    assert converted_df.toArrow().num_rows == len(cells)


@pytest.mark.parametrize("tolerance", TOLERANCES)
@limit_examples
@given(values=VALUES)
def test_diff_of_identical_tables_is_empty(spark, tolerance, values):
    df = table(spark, KEYED_SCHEMA, *numbered(values))
    assert_rows_equal(
        diff_cells_by_key(
            df, df.repartition(3), ["id"], ["text", "rate"], TOLERANCES[tolerance]
        ),
        [],
    )


@limit_examples
@given(values=VALUES, chance=st.randoms(use_true_random=False))
def test_resumed_load_matches_uninterrupted_load(spark, target, values, chance):
    source_df = table(spark, "text string, rate double", *values)
    partial_df = table(
        spark,
        "text string, rate double",
        *[row for row in values if chance.random() < 0.5],
    )
    target.replace(TableDefinition("t", source_df.schema), partial_df)
    repair.resume_rows_keyless(source_df, target, "t", copies_per_piece=3)
    assert_rows_equal(target.read("t"), values)


@limit_examples
@given(
    values=VALUES,
    drifted=st.lists(
        st.tuples(st.none() | st.integers(-5, 50), TEXT, RATE), min_size=40
    ),
)
def test_synced_target_matches_source_regardless_of_initial_state(
    spark, target, values, drifted
):
    source_df = table(spark, KEYED_SCHEMA, *numbered(values))
    target.replace(
        TableDefinition("t", source_df.schema), table(spark, KEYED_SCHEMA, *drifted)
    )
    repair.sync_target(source_df, target, "t", ["id"], ["text", "rate"])
    assert_rows_equal(target.read("t"), source_df)
