"""Mergeable quantile sketches stored as DataFrame rows (Masson, Rim and Lee, "DDSketch", 2019).

A sketch counts a group's values in logarithmic buckets, so its size depends on the value range rather
than the row count. Merging sums the counts, so the result is independent of partitioning, and a large
group is spread over as many tasks as it has buckets.

A sketch DataFrame has ``bucket``, ``count`` and ``largest`` columns. All other columns are grouping keys.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_sketches(
    df: DataFrame, group_cols: Sequence[str], value: Column, relative_error: float
) -> DataFrame:
    """Build a sketch of ``value`` for each group, ignoring null, negative and non-finite values."""
    if relative_error <= 0:
        raise ValueError("relative_error must be positive")
    # log(0) is null, so zeros go in the null bucket, which sorts first.
    bucket = F.ceil(F.log(value) / math.log1p(relative_error))
    return (
        df.filter((value >= 0) & (value < math.inf))
        .groupBy(*group_cols, bucket.alias("bucket"))
        .agg(F.count("*").alias("count"), F.max(value).alias("largest"))
    )


def roll_up(sketches: DataFrame, hierarchy: Sequence[str]) -> DataFrame:
    """Return the sketches along with their merged rollups for every prefix of ``hierarchy``.

    Rolled-up columns are null, and ``level`` is the number of such columns.
    """
    fixed_cols = [
        name
        for name in (*_get_group_columns(sketches), "bucket")
        if name not in hierarchy
    ]
    grouping_sets = [
        [*fixed_cols, *hierarchy[:depth]] for depth in range(len(hierarchy) + 1)
    ]
    return sketches.groupingSets(grouping_sets, *fixed_cols, *hierarchy).agg(
        F.bit_count(F.grouping_id()).alias("level"),
        F.sum("count").alias("count"),
        F.max("largest").alias("largest"),
    )


def quantiles(sketches: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return each group's value ``count`` and its estimated ``quantiles`` at the given ``probabilities``.

    Each estimate is an input value. It is never below the exact quantile and exceeds it by at most the
    sketch's relative error.
    """
    group_window = Window.partitionBy(*_get_group_columns(sketches))
    cumulative = sketches.withColumns(
        {
            "so_far": F.sum("count").over(group_window.orderBy("bucket")),
            "total": F.sum("count").over(group_window),
        }
    )
    estimates = [
        F.min(F.when(F.col("so_far") >= p * F.col("total"), F.col("largest")))
        for p in probabilities
    ]
    return cumulative.groupBy(*_get_group_columns(sketches)).agg(
        F.max("total").alias("count"), F.array(*estimates).alias("quantiles")
    )


def _get_group_columns(sketches: DataFrame) -> list[str]:
    return [
        name for name in sketches.columns if name not in ("bucket", "count", "largest")
    ]
