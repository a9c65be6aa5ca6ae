"""Detect key collisions and resolve foreign keys under a target collation that treats distinct values as equal.

Rows are first counted by their exact key. This pre-aggregates each hot key before any shuffle and limits expensive
collation comparisons to distinct values. Results contain the original key values, so joins against full tables
only need exact equality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.execution import checkpoint
from tableferry.functions.collations import Collation
from tableferry.functions.columns import any_null, column, quoted
from tableferry.model import ForeignKey
from tableferry.operators.joins import Lookup


def find_key_collisions(
    df: DataFrame,
    key: Sequence[str],
    collation: Collation,
    row_number: str | None = None,
) -> DataFrame:
    """Return each colliding key variant (``spelling``) with its ``row_count`` and the variant that is ``kept``.

    ``spelling`` and ``kept`` are structs of the key columns, and ``spellings`` counts the colliding variants. The first
    variant by ``row_number`` is kept, or else the smallest in code point order. Keys containing a null never collide.
    """
    first_row_number = F.min(column(row_number)) if row_number else F.lit(0)
    variants_df = checkpoint(
        _count_key_variants(df, key, collation, first_row_number.alias("first"))
    )
    comparison_columns = _comparison_column_names(key)
    collisions = Lookup.of(
        variants_df.groupBy(*comparison_columns)
        .agg(
            F.min(F.struct("first", "spelling"))["spelling"].alias("kept"),
            F.count("*").alias("spellings"),
        )
        .filter("spellings > 1")
    )
    colliding_df = collisions.join_to(
        variants_df if collisions.row_count else variants_df.limit(0),
        comparison_columns,
        "inner",
    )
    return colliding_df.select("spelling", "row_count", "kept", "spellings")


def resolve_references(
    child_df: DataFrame,
    parent_df: DataFrame,
    foreign_key: ForeignKey,
    collation: Collation,
) -> DataFrame:
    """Return each foreign key variant (``spelling``) with its ``row_count`` and the matching ``parent`` key.

    Both keys are structs, and ``parent`` is null for an orphan. If several parent keys match, the smallest is used.
    """
    comparison_columns = _comparison_column_names(foreign_key.columns)
    parent_keys_df = (
        _count_key_variants(parent_df, foreign_key.parent_columns, collation)
        .groupBy(*comparison_columns)
        .agg(F.min("spelling").alias("parent"))
    )
    return (
        _count_key_variants(child_df, foreign_key.columns, collation)
        .join(parent_keys_df, comparison_columns, "left")
        .drop(*comparison_columns)
    )


def _count_key_variants(
    df: DataFrame, key: Sequence[str], collation: Collation, *aggregates: Column
) -> DataFrame:
    counts_df = (
        df.filter(~any_null(key))
        .groupBy(*map(quoted, key))
        .agg(F.struct(F.count("*").alias("row_count"), *aggregates).alias("__measures"))
    )
    collation_keys = [
        value.alias(name)
        for value, name in zip(
            collation.key(df, key), _comparison_column_names(key), strict=True
        )
    ]
    return counts_df.select(
        F.struct(*map(quoted, key)).alias("spelling"), "__measures.*", *collation_keys
    )


def _comparison_column_names(key: Sequence[str]) -> list[str]:
    return [f"compared_{index}" for index in range(len(key))]
