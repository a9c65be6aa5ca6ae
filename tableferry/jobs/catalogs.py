"""Migration planning jobs that process the catalogs of all source databases at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.execution import stage
from tableferry.jobs.estate import Workspace
from tableferry.operators import dependencies, sizing
from tableferry.operators.naming import sanitize_catalog
from tableferry.plans import type_map
from tableferry.sources.catalog import (
    COLUMN_KEY,
    describe_columns,
    get_primary_keys,
    filter_user_columns,
)
from tableferry.sources.tables import read_table, read_tables


def scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe every column of every user table: type, nullability, default and keys."""
    return describe_columns(*_read_catalog(spark, data_dir))


def load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each database's table load order, with parents before children, tolerating dependency cycles."""
    return dependencies.load_order(*_read_catalog(spark, data_dir))


def load_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each database's tables into waves that can load in parallel, and report dependency cycles."""
    return dependencies.load_waves(*_read_catalog(spark, data_dir))


def align_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve a common type and length for columns linked by foreign keys."""
    return sizing.align_foreign_keys(*_read_catalog(spark, data_dir))


def map_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each column to its target type for the direct copy, and write a CREATE TABLE statement per table."""
    mapped_df = type_map.map_column_types(
        filter_user_columns(read_table(spark, data_dir, "catalog_columns"))
    )
    type_map.build_create_statements(mapped_df).write.parquet(
        Workspace.create(spark, "schemas").path("table_definitions")
    )
    return mapped_df.select(*COLUMN_KEY, "target_type", "not_null")


def sanitize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each column a valid, unique name, and write each table's primary key using the new names."""
    columns_df = filter_user_columns(read_table(spark, data_dir, "catalog_columns"))
    workspace = Workspace.create(spark, "names")
    sanitized_df = stage(
        sanitize_catalog(
            columns_df.select(*COLUMN_KEY, "ordinal_position", "pk_position")
        ),
        workspace.folder / "columns",
    )
    get_primary_keys(sanitized_df, "new_name").write.parquet(
        workspace.path("primary_keys")
    )
    return sanitized_df.selectExpr(
        *COLUMN_KEY, "new_name", "new_name <> column_name AS renamed"
    )


def _read_catalog(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    columns_df, foreign_keys_df = read_tables(
        spark, data_dir, "catalog_columns", "catalog_fks"
    ).values()
    return filter_user_columns(columns_df), foreign_keys_df
