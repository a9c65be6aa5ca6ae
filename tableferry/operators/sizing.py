"""Target column type selection based on profile statistics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.execution import checkpoint
from tableferry.operators.components import MAX_EDGES_PER_TASK, connected_components
from tableferry.operators.joins import salted_join

SIZING_MEASURES = ("max_text_length", "max_bytes", "wide_integers")
KEY_NAME_ENDINGS = ("id", "code")
TEXT_LIMIT_BYTES = 65_535

# Families of underlying catalog types that can be widened to a common type. Integer type names sort by width.
_INTEGER_TYPES = ("int2", "int4", "int8")
_TEXT_TYPES = ("varchar", "bpchar", "text")


def _varchar(length: Column) -> Column:
    return F.format_string("VARCHAR(%d)", length)


def buffered_text_type() -> Column:
    """Map each profile row to a VARCHAR with headroom, or to TEXT if values exceed 255 characters."""
    max_length = F.col("max_text_length")
    return (
        F.when(max_length == 0, "VARCHAR(255)")
        .when(max_length < 100, _varchar(F.greatest(F.lit(50), max_length * 2)))
        .when(
            max_length <= 255,
            _varchar(F.greatest(F.lit(255), F.ceil(max_length * 1.5))),
        )
        .otherwise("TEXT")
    )


def text_first_type() -> Column:
    """Map each profile row to VARCHAR for short ID and code columns, and to TEXT or LONGTEXT otherwise."""
    max_length = F.col("max_text_length")
    has_key_suffix = F.col("column_name").rlike(
        rf"(?i)(?:{'|'.join(KEY_NAME_ENDINGS)})\z"
    )
    return (
        F.when(has_key_suffix & (max_length < 100), _varchar(max_length + 50))
        .when(F.col("max_bytes") > TEXT_LIMIT_BYTES, "LONGTEXT")
        .otherwise("TEXT")
    )


SIZING_POLICIES: dict[str, Callable[[], Column]] = {
    "buffered": buffered_text_type,
    "text_first": text_first_type,
}


def sized_type(policy: str) -> Column:
    """Return the target type for a string or integer column profiled with ``SIZING_MEASURES``."""
    return (
        F.when(F.col("data_type") == "string", SIZING_POLICIES[policy]())
        .when(F.col("wide_integers") > 0, "BIGINT")
        .otherwise("INT")
    )


def align_foreign_keys(
    columns_df: DataFrame,
    foreign_keys_df: DataFrame,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Resolve a common type for catalog columns linked by foreign keys, directly or transitively.

    Target databases reject foreign keys whose columns differ in type or length. Each linked column is
    returned with ``group_size`` and ``aligned_type``, which is null if its group has no common type.
    """
    nodes_df = columns_df.select(
        F.col("db_id").alias("scope"),
        _encode_node("table_name", "column_name").alias("node"),
        "table_name",
        "column_name",
        F.lower("udt_name").alias("type"),
        "char_max_len",
    )
    declared_edges_df = foreign_keys_df.select(
        F.col("db_id").alias("scope"),
        _encode_node("table_name", "column_name").alias("node"),
        _encode_node("foreign_table_name", "foreign_column_name").alias("neighbour"),
    ).distinct()
    with_parent_df = salted_join(
        declared_edges_df,
        nodes_df.selectExpr("scope", "node AS neighbour"),
        ["scope", "neighbour"],
    )
    edges_df = checkpoint(with_parent_df.join(nodes_df, ["scope", "node"], "left_semi"))
    members_df = checkpoint(
        connected_components(edges_df, max_edges_per_task).join(
            nodes_df, ["scope", "node"]
        )
    )
    components_df = members_df.groupBy("scope", "component").agg(
        F.count("*").cast("int").alias("group_size"),
        _common_type().alias("aligned_type"),
    )
    aligned_df = salted_join(members_df, components_df, ["scope", "component"])
    return aligned_df.selectExpr(
        "scope AS db_id", "table_name", "column_name", "group_size", "aligned_type"
    )


def _encode_node(table_name_col: str, column_name_col: str) -> Column:
    return F.to_json(F.array(table_name_col, column_name_col))


def _common_type() -> Column:
    type_name = F.col("type")
    is_unbounded = F.bool_or((type_name == "text") | F.col("char_max_len").isNull())
    widest_text_type = F.when(is_unbounded, "text").otherwise(
        F.format_string("varchar(%d)", F.max("char_max_len"))
    )
    return (
        F.when(F.bool_or(type_name.isNull()), None)
        .when(F.bool_and(type_name.isin(*_TEXT_TYPES)), widest_text_type)
        .when(
            F.bool_and(type_name.isin(*_INTEGER_TYPES))
            | (F.min(type_name) == F.max(type_name)),
            F.max(type_name),
        )
    )
