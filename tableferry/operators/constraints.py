"""Find rows that would violate the target's constraints before loading them.

Key checks shuffle only the key columns. They first identify the violating key values, then join
that typically small set back to the full rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.execution import prepend_literal_columns, create_local_df, union_all
from tableferry.functions.collations import EXACT, Collation
from tableferry.functions.columns import any_null, column, matching_labels, quoted
from tableferry.model import Database, ForeignKey
from tableferry.operators.collisions import resolve_references
from tableferry.operators.joins import Lookup

REASONS = "rejection_reasons"

_ORPHAN_COLUMNS = (
    "table_name string, key_columns string, orphan_value string, orphan_rows bigint"
)


def with_reasons(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add the rejection reasons column, listing the rules whose condition is true in the order given."""
    return df.withColumn(REASONS, matching_labels(rules))


def add_reason(df: DataFrame, reason: str, condition: Column) -> DataFrame:
    """Append a rejection reason to rows where ``condition`` is true."""
    reasons = F.col(REASONS)
    return df.withColumn(
        REASONS, F.when(condition, F.array_append(reasons, reason)).otherwise(reasons)
    )


def is_rejected() -> Column:
    """Return whether a row has at least one rejection reason."""
    return F.size(REASONS) > 0


def check_lengths(
    df: DataFrame, limits: Mapping[str, int], row_number: str
) -> DataFrame:
    """Report the maximum length, violation count and first violating row for each column in ``limits``."""
    checks = []
    for name, limit in limits.items():
        length = F.length(quoted(name))
        checks.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(limit).alias("declared_length"),
                F.coalesce(F.max(length), F.lit(0)).alias("max_length"),
                F.count_if(length > limit).alias("too_long"),
                F.min(F.when(length > limit, column(row_number))).alias("first_row_no"),
            )
        )
    return df.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))


def check_primary_key(
    df: DataFrame, key: Sequence[str], collation: Collation = EXACT
) -> DataFrame:
    """Return the key values that contain a null or are duplicated, with ``problem`` and ``row_count``.

    Values that are equal under ``collation`` are grouped together and represented by the smallest one.
    """
    counts_df = df.groupBy(*map(quoted, key)).agg(F.count("*").alias("__rows"))
    if collation.affects(df, key):
        aggregates = F.min(F.struct(*map(quoted, key))).alias("__key"), F.sum(
            "__rows"
        ).alias("__rows")
        counts_df = (
            counts_df.groupBy(*collation.key(df, key))
            .agg(*aggregates)
            .select("__key.*", "__rows")
        )
    problem = F.when(any_null(key), "null_key").when(F.col("__rows") > 1, "duplicate")
    violations_df = counts_df.filter(problem.isNotNull())
    return violations_df.select(
        *map(quoted, key), problem.alias("problem"), F.col("__rows").alias("row_count")
    )


def check_foreign_key(
    child_df: DataFrame,
    parent_df: DataFrame,
    foreign_key: ForeignKey,
    collation: Collation = EXACT,
) -> DataFrame:
    """Return the child key values with no matching parent, counted in ``orphan_rows``. Nulls are never orphans."""
    if collation.affects(child_df, foreign_key.columns):
        orphans_df = resolve_references(
            child_df, parent_df, foreign_key, collation
        ).filter("parent IS NULL")
        return orphans_df.selectExpr("spelling.*", "row_count AS orphan_rows")
    child_groups = child_df.filter(~any_null(foreign_key.columns)).groupBy(
        *map(quoted, foreign_key.columns)
    )
    parent_keys_df = (
        parent_df.select(*map(quoted, foreign_key.parent_columns))
        .toDF(*foreign_key.columns)
        .distinct()
    )
    return child_groups.agg(F.count("*").alias("orphan_rows")).join(
        parent_keys_df, list(foreign_key.columns), "left_anti"
    )


def check_foreign_keys(database: Database, collation: Collation = EXACT) -> DataFrame:
    """Return the orphans of every declared foreign key, by ``table_name``, ``key_columns`` and ``orphan_value``."""
    violation_dfs = [create_local_df(database.spark, [], _ORPHAN_COLUMNS)]
    for name, child_df in database.tables.items():
        for foreign_key in database.spec(name).foreign_keys:
            orphan_value = F.concat_ws(
                ",",
                *[
                    column(key_column).cast("string")
                    for key_column in foreign_key.columns
                ],
            ).alias("orphan_value")
            orphans_df = check_foreign_key(
                child_df, database.tables[foreign_key.parent], foreign_key, collation
            ).select(orphan_value, "orphan_rows")
            violation_dfs.append(
                prepend_literal_columns(
                    orphans_df,
                    table_name=name,
                    key_columns=",".join(foreign_key.columns),
                )
            )
    return union_all(violation_dfs)


def flag_duplicates(
    df: DataFrame,
    key: Sequence[str],
    row_number: str,
    flag_column: str,
    among: Column | None = None,
) -> DataFrame:
    """Add a column that flags rows whose key duplicates that of an earlier row.

    Keys containing a null are never duplicates. If ``among`` is given, only rows that satisfy it are considered.
    """
    is_eligible = ~any_null(key) if among is None else ~any_null(key) & among
    duplicate_keys = Lookup.of(
        df.filter(is_eligible)
        .groupBy(*map(quoted, key))
        .agg(F.min(quoted(row_number)).alias("__first"), F.count("*").alias("__copies"))
        .filter("__copies > 1")
        .drop("__copies")
    )
    if not duplicate_keys.row_count:
        return df.withColumn(flag_column, F.lit(False))
    is_duplicate = (is_eligible & (column(row_number) > F.col("__first"))).eqNullSafe(
        True
    )
    return duplicate_keys.join_to(df, key, "left").select(
        *map(quoted, df.columns), is_duplicate.alias(flag_column)
    )
