"""Per-column statistics over a full table, computed in a single pass without shuffling rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tableferry.execution import prepend_literal_columns, union_all
from tableferry.functions.columns import column, quoted, text_literal
from tableferry.functions.rendering import render
from tableferry.functions.text import abbreviate

# Matches a well-known text (WKT) prefix: optional SRID, geometry type, optional dimensions, start of the body.
_GEOMETRY = (
    r"(?i)\A\p{IsWhite_Space}*+(?:SRID=[0-9]+;)?"
    r"(?:POINT|LINESTRING|POLYGON|MULTIPOINT|MULTILINESTRING|MULTIPOLYGON|GEOMETRYCOLLECTION)"
    r" *+(?:ZM|Z|M)? *+(?:\(|EMPTY)"
)


class Measure(NamedTuple):
    """A SQL aggregate template with a ``{column}`` placeholder, and the column types it applies to."""

    sql: str
    result_type: str
    applies_to: tuple[type[DataType], ...] = (DataType,)

    def of(self, field: StructField) -> str:
        if not isinstance(field.dataType, self.applies_to):
            return "0"
        return self.sql.format(column=quoted(field.name), geometry=_GEOMETRY)


MEASURES = {
    "total_rows": Measure("count(*)", "bigint"),
    "null_cells": Measure("count(*) - count({column})", "bigint"),
    "empty_cells": Measure("count_if({column} = '')", "bigint", (StringType,)),
    "true_cells": Measure("count_if({column})", "bigint", (BooleanType,)),
    "max_length": Measure("coalesce(max(length(string({column}))), 0)", "int"),
    "max_text_length": Measure(
        "coalesce(max(length({column})), 0)", "int", (StringType,)
    ),
    "max_bytes": Measure(
        "coalesce(max(octet_length({column})), 0)", "int", (StringType, BinaryType)
    ),
    "geometry_cells": Measure(
        "count_if({column} RLIKE r'{geometry}')", "bigint", (StringType,)
    ),
    "ten_digit_cells": Measure(
        r"count_if(octet_length({column}) > 9 AND {column} RLIKE r'\A(?:\D*+\d){{10}}')",
        "bigint",
        (StringType,),
    ),
    "wide_integers": Measure(
        "count_if({column} < -2147483648 OR {column} > 2147483647)",
        "bigint",
        (IntegralType,),
    ),
}


def profile_schema(measures: Sequence[str]) -> str:
    """Return the DDL schema string for a profile with the given measures."""
    measure_ddl = "".join(f", {name} {MEASURES[name].result_type}" for name in measures)
    return f"column_name string, ordinal int, data_type string{measure_ddl}"


def profile_aggregate(
    schema: StructType,
    measures: Sequence[str],
    data_types: tuple[type[DataType], ...] = (DataType,),
) -> Column:
    """Build an aggregate expression returning an array with one profile struct per column of the given types.

    It can also be passed to ``DataFrame.observe`` to profile a table while it is being written. A
    measure that does not apply to a column's type evaluates to 0.
    """
    fields = {
        ordinal: field
        for ordinal, field in enumerate(schema, 1)
        if isinstance(field.dataType, data_types)
    }
    expr_lists = [
        [text_literal(field.name) for field in fields.values()],
        [str(ordinal) for ordinal in fields],
        [text_literal(field.dataType.typeName()) for field in fields.values()],
        *[[MEASURES[name].of(field) for field in fields.values()] for name in measures],
    ]
    arrays_sql = ", ".join(f"array({', '.join(exprs)})" for exprs in expr_lists)
    return F.expr(
        f"CAST(arrays_zip({arrays_sql}) AS array<struct<{profile_schema(measures)}>>)"
    )


def profile_table(
    df: DataFrame,
    measures: Sequence[str],
    data_types: tuple[type[DataType], ...] = (DataType,),
) -> DataFrame:
    """Return one row per column with ``column_name``, ``ordinal``, ``data_type`` and the given measures."""
    return df.agg(
        profile_aggregate(df.schema, measures, data_types).alias("columns")
    ).select(F.inline("columns"))


def profile_tables(
    tables: Mapping[str, DataFrame],
    measures: Sequence[str],
    data_types: tuple[type[DataType], ...] = (DataType,),
) -> DataFrame:
    """Run :func:`profile_table` on each table and union the results, with a leading ``table_name`` column."""
    return union_all(
        prepend_literal_columns(
            profile_table(df, measures, data_types), table_name=name
        )
        for name, df in tables.items()
    )


def sample_rows(
    df: DataFrame, order_by: Sequence[str] = (), count: int = 5, cell_width: int = 200
) -> DataFrame:
    """Return the first (and, with ``order_by``, last) ``count`` rows as truncated strings, labeled by ``section``."""
    display_cols = [
        abbreviate(render(column(field.name), field.dataType), cell_width).alias(
            field.name
        )
        for field in df.schema
    ]
    sections = {"first": df}
    if order_by:
        sort_cols = [quoted(name) for name in order_by]
        sections = {
            "first": df.orderBy(sort_cols),
            "last": df.orderBy(sort_cols, ascending=False),
        }
    return union_all(
        prepend_literal_columns(
            section_df.limit(count).select(*display_cols), section=section
        )
        for section, section_df in sections.items()
    )


def widest_columns(profile_df: DataFrame, count: int = 20) -> DataFrame:
    """Return each table's top ``count`` columns by max length, ranked in ``place``. Ties keep column order."""
    length_window = Window.partitionBy("table_name").orderBy(
        F.desc("max_length"), "ordinal"
    )
    ranked_df = profile_df.filter("max_length > 0").withColumn(
        "place", F.row_number().over(length_window)
    )
    return ranked_df.filter(F.col("place") <= count)
