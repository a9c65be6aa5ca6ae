"""Aggregations designed to handle skewed groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.execution import prepend_literal_columns
from tableferry.functions.columns import column, quoted, text_literal
from tableferry.functions.dialects import whole_quotient


def string_aggregate(
    df: DataFrame, group_by: Sequence[str], value_column: str, separator: str
) -> DataFrame:
    """Concatenate each group's non-null values in code point order, returning ``joined`` and ``value_count``.

    Duplicates are counted before the shuffle and expanded after it, so a group's task receives
    and sorts each distinct value only once.
    """
    keys = [quoted(name) for name in group_by]
    value = column(value_column)
    counts_df = df.groupBy(*keys, value).agg(F.count(value).alias("__copies"))
    repeated_suffix = F.repeat(
        F.concat(F.lit(separator), value), (F.col("__copies") - 1).cast("int")
    )
    listagg_sql = f"listagg(__run, {text_literal(separator)}) WITHIN GROUP (ORDER BY {quoted(value_column)})"
    return (
        counts_df.withColumn("__run", F.concat(value, repeated_suffix))
        .groupBy(*keys)
        .agg(
            F.expr(listagg_sql).alias("joined"), F.sum("__copies").alias("value_count")
        )
    )


def most_frequent(df: DataFrame, value_column: str, limit: int) -> DataFrame:
    """Return the top ``limit`` non-null values with their ``frequency``, breaking ties by ascending value."""
    counts_df = (
        df.filter(column(value_column).isNotNull())
        .groupBy(quoted(value_column))
        .agg(F.count("*").alias("frequency"))
    )
    return counts_df.orderBy(F.desc("frequency"), quoted(value_column)).limit(limit)


def first_and_last_rows(
    df: DataFrame, group_by: Sequence[str], order_by: str, limit: int = 5
) -> DataFrame:
    """Return each group's first ``limit`` rows, plus its last ``limit`` rows if the group exceeds the limit.

    Adds ``section`` and ``total_rows`` columns. Spark applies the limit in every input partition before the
    shuffle, so a group shuffles at most ``limit`` rows per partition. The grouping columns must be non-null.
    """

    def take_section(section: str, order: Column) -> DataFrame:
        ranked_df = df.withColumn(
            "__place", F.row_number().over(Window.partitionBy(*group_by).orderBy(order))
        )
        return prepend_literal_columns(
            ranked_df.filter(F.col("__place") <= limit).drop("__place"), section=section
        )

    sections_df = take_section("first", column(order_by).asc()).unionByName(
        take_section("last", column(order_by).desc())
    )
    counts_df = df.groupBy(*group_by).agg(F.count("*").alias("total_rows"))
    return sections_df.join(counts_df, list(group_by)).filter(
        (F.col("section") == "first") | (F.col("total_rows") > limit)
    )


def percentage(part: Column, total: Column) -> Column:
    """Return 100 * part / total, rounded half to even to one decimal place, or null if ``total`` is 0.

    Uses integer arithmetic because a double cannot distinguish an exact tie from a value close to it.
    """
    tenths = whole_quotient(part * 1000, total)
    twice_remainder = (part * 1000 - tenths * total) * 2
    should_round_up = (twice_remainder > total) | (
        (twice_remainder == total) & (tenths % 2 == 1)
    )
    return (tenths + should_round_up.cast("bigint")) / 10
