"""Column catalogs for multiple source databases, modeled on ``information_schema``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.engines import POSTGRESQL
from tableferry.execution import create_local_df
from tableferry.model import ColumnLimits, Database

COLUMN_KEY = ["db_id", "table_name", "column_name"]

_COLUMNS_SCHEMA = (
    "db_id string, table_schema string, table_name string, table_type string, column_name string, "
    "ordinal_position int, data_type string, udt_name string, is_nullable string, pk_position int, "
    "char_max_len int, column_default string"
)
_FOREIGN_KEYS_SCHEMA = "db_id string, table_name string, column_name string, foreign_table_name string, foreign_column_name string"


def build_catalog(database: Database, db_id: str) -> tuple[DataFrame, DataFrame]:
    """Build the column and foreign key catalogs for a source database."""
    column_rows, fk_rows = [], []
    for table, df in database.tables.items():
        spec = database.spec(table)
        pk_positions = {
            name: position for position, name in enumerate(spec.primary_key, 1)
        }
        for ordinal, field in enumerate(df.schema, 1):
            declared_type = (
                spec.declared_types.get(field.name)
                or POSTGRESQL.native_type(field.dataType)
            ).lower()
            limits = spec.limits.get(field.name, ColumnLimits())
            nullable = field.nullable and not limits.required
            metadata = (
                declared_type,
                declared_type.split("(")[0],
                "YES" if nullable else "NO",
                pk_positions.get(field.name),
            )
            metadata += limits.max_length, limits.default
            column_rows.append(
                (db_id, "public", table, "BASE TABLE", field.name, ordinal, *metadata)
            )
        for fk in spec.foreign_keys:
            fk_rows += [
                (db_id, table, child, fk.parent, parent)
                for child, parent in zip(fk.columns, fk.parent_columns)
            ]
    return create_local_df(
        database.spark, column_rows, _COLUMNS_SCHEMA
    ), create_local_df(database.spark, fk_rows, _FOREIGN_KEYS_SCHEMA)


def filter_user_columns(catalog_df: DataFrame, schema: str = "public") -> DataFrame:
    """Filter the catalog to the columns to migrate: those of base tables in ``schema``."""
    return catalog_df.filter(
        (F.col("table_schema") == schema) & (F.col("table_type") == "BASE TABLE")
    )


def describe_columns(columns_df: DataFrame, foreign_keys_df: DataFrame) -> DataFrame:
    """Return each column's declared type, nullability, default, primary key flag and references (``refers_to``)."""
    reference = F.concat_ws(".", "foreign_table_name", "foreign_column_name")
    references_df = foreign_keys_df.groupBy(COLUMN_KEY).agg(
        F.sort_array(F.collect_set(reference)).alias("refers_to")
    )
    length_suffix = F.when(
        F.col("char_max_len") > 0, F.format_string("(%d)", "char_max_len")
    ).otherwise("")
    return columns_df.join(references_df, COLUMN_KEY, "left").select(
        *COLUMN_KEY,
        "ordinal_position",
        F.concat(F.upper("data_type"), length_suffix).alias("declared_type"),
        (~F.col("is_nullable").eqNullSafe("NO")).alias("nullable"),
        "column_default",
        F.isnotnull("pk_position").alias("in_primary_key"),
        F.coalesce("refers_to", F.array()).alias("refers_to"),
    )


def get_primary_keys(columns_df: DataFrame, name_col: str = "column_name") -> DataFrame:
    """Return the ``primary_key`` of each table that has one, as an array of ``name_col`` values in key order."""
    key_parts = F.sort_array(F.collect_list(F.struct("pk_position", name_col)))
    pk_columns_df = columns_df.filter("pk_position IS NOT NULL")
    return pk_columns_df.groupBy("db_id", "table_name").agg(
        key_parts[name_col].alias("primary_key")
    )
