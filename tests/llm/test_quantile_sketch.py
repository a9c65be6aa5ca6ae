"""Tests comparing quantile sketches with exact quantiles."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tableferry.llm.quantile_sketch import quantiles, roll_up, build_sketches
from tests.helpers import assert_rows_equal, table

QUANTILE_LEVELS = [0.0, 0.25, 0.5, 0.75, 1.0]


def generate_skewed_rows():
    """Generate skewed data where one group has most of the rows and another contains mostly zeros."""
    rng = np.random.default_rng(0)
    groups = {
        ("en", "hot"): rng.lognormal(0, 3, 20_000),
        ("en", None): np.maximum(rng.normal(-0.2, 1, 999), 0),
        (None, "hot"): rng.uniform(4, 5, 10),
    }
    return [
        (*group, value) for group, values in groups.items() for value in values.tolist()
    ]


def merged_quantiles(df):
    return quantiles(
        roll_up(
            build_sketches(df, ["lang", "source"], F.col("value"), 0.01),
            ["lang", "source"],
        ),
        QUANTILE_LEVELS,
    )


def test_quantiles_are_within_relative_error_at_every_rollup_level(
    spark, as_on_a_cluster
):
    rows = generate_skewed_rows()
    results = merged_quantiles(
        table(spark, "lang string, source string, value double", *rows)
    ).collect()
    assert sorted(group.level for group in results) == [0, 0, 0, 1, 1, 2]
    for group in results:
        n_keys = 2 - group.level
        values = [
            row[2]
            for row in rows
            if row[:n_keys] == (group.lang, group.source)[:n_keys]
        ]
        exact = np.quantile(values, QUANTILE_LEVELS, method="inverted_cdf")
        assert group["count"] == len(values)
        assert set(group.quantiles) <= set(values)
        assert np.all((exact <= group.quantiles) & (group.quantiles <= 1.01 * exact))


def test_quantiles_are_independent_of_partitioning(spark, as_on_a_cluster):
    df = table(
        spark, "lang string, source string, value double", *generate_skewed_rows()
    )
    assert_rows_equal(
        merged_quantiles(df.repartition(23)), merged_quantiles(df.coalesce(1))
    )


def test_ties_are_exact_and_invalid_values_are_ignored(spark):
    df = table(
        spark,
        "value double",
        *zip([0.0, 0.3, 0.3, 0.3, 1e300, None, -1.0, math.nan, math.inf]),
    )
    assert_rows_equal(
        quantiles(build_sketches(df, [], F.col("value"), 0.5), QUANTILE_LEVELS),
        [(5, [0.0, 0.3, 0.3, 0.3, 1e300])],
    )
