"""Static PostgreSQL-to-MySQL type mapping used by the direct copy."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.engines import MYSQL, POSTGRESQL
from tableferry.model import TableSpec
from tableferry.sources.catalog import get_primary_keys

# Source types grouped by target type. Decimals map to text to avoid precision loss.
SOURCE_TYPES = {
    "SMALLINT": ("int2", "smallint", "smallserial"),
    "INT": ("int4", "integer", "serial"),
    "BIGINT": ("int8", "bigint", "bigserial", "oid"),
    "FLOAT": ("float4", "real"),
    "DOUBLE": ("float8", "double precision"),
    "TINYINT(1)": ("bool", "boolean"),
    "DATE": ("date",),
    "DATETIME": (
        "timestamp",
        "timestamptz",
        "timestamp with time zone",
        "timestamp without time zone",
    ),
    "TIME": ("time", "timetz", "time with time zone", "time without time zone"),
    "LONGBLOB": ("bytea",),
    "VARCHAR(36)": ("uuid",),
    "LONGTEXT": ("text", "json", "jsonb", "geometry", "geography", "tsvector", "xml"),
    "TEXT": (
        *("numeric", "decimal", "money"),
        *("varchar", "character varying", "bpchar", "character", "name", "interval"),
        *("inet", "cidr", "macaddr", "macaddr8"),
        *("point", "line", "lseg", "box", "path", "polygon", "circle"),
        *("tsquery", "bit", "varbit", "bit varying"),
    ),
}
_TARGET_TYPES = {
    name: target for target, names in SOURCE_TYPES.items() for name in names
}


def map_table_types(
    schema: StructType, spec: TableSpec, key_lengths: Mapping[str, int]
) -> dict[str, str]:
    """Map each column to a MySQL type from its declared type, falling back to its Spark type's PostgreSQL equivalent.

    Two overrides apply: timestamps keep microsecond precision, and text key columns are sized from ``key_lengths``.
    """
    types = {}
    for field in schema:
        source_type = spec.declared_types.get(field.name) or POSTGRESQL.native_type(
            field.dataType
        )
        target_type = _TARGET_TYPES.get(source_type.lower().split("(")[0], "LONGTEXT")
        if target_type.endswith("TEXT") and field.name in key_lengths:
            target_type = MYSQL.bounded_text.format(key_lengths[field.name])
        types[field.name] = (
            MYSQL.types["timestamp"] if target_type == "DATETIME" else target_type
        )
    return types


def map_column_types(catalog_df: DataFrame) -> DataFrame:
    """Add ``target_type`` and ``not_null`` to a column catalog. Only primary key columns are NOT NULL."""
    udt_name = F.lower("udt_name")
    data_type = F.lower("data_type")
    entries = ", ".join(
        f"'{name}', '{target}'" for name, target in _TARGET_TYPES.items()
    )
    type_map = F.expr(f"map({entries})")
    target_type = F.coalesce(
        F.when(udt_name.startswith("_"), "LONGTEXT"),
        F.try_element_at(type_map, udt_name),
        F.try_element_at(type_map, data_type),
        F.when(data_type == "char", "TEXT").otherwise("LONGTEXT"),
    )
    return catalog_df.withColumns(
        {"target_type": target_type, "not_null": F.isnotnull("pk_position")}
    )


def build_create_statements(mapped_df: DataFrame) -> DataFrame:
    """Build a CREATE TABLE ``statement`` for each table in a mapped catalog, without foreign keys or defaults."""
    column_ddl = F.concat_ws(
        " ", "identifier", "target_type", F.when(F.col("not_null"), "NOT NULL")
    ).alias("line")
    quoted_df = mapped_df.withColumn("identifier", _quote_identifier("column_name"))
    ordered_lines = F.sort_array(
        F.collect_list(F.struct("ordinal_position", "column_name", column_ddl))
    )["line"]
    tables_df = quoted_df.groupBy("db_id", "table_name").agg(
        ordered_lines.alias("lines")
    )
    pk_clause = F.concat(
        F.lit("PRIMARY KEY ("), F.array_join("primary_key", ", "), F.lit(")")
    )
    statement = F.format_string(
        "CREATE TABLE %s (\n  %s\n)",
        _quote_identifier("table_name"),
        F.concat_ws(",\n  ", "lines", pk_clause),
    )
    joined_df = tables_df.join(
        get_primary_keys(quoted_df, "identifier"), ["db_id", "table_name"], "left"
    )
    return joined_df.select("db_id", "table_name", statement.alias("statement"))


def _quote_identifier(name: str) -> Column:
    return F.concat(F.lit("`"), F.replace(name, F.lit("`"), F.lit("``")), F.lit("`"))
