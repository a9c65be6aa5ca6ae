"""Report each migrated column's definition and the number of rows rejected by its constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from tableferry.execution import prepend_literal_columns, create_local_df, union_all
from tableferry.migration.migrate import Migration
from tableferry.model import ColumnLimits
from tableferry.operators.constraints import REASONS
from tableferry.operators.profiling import profile_tables

_KINDS = (
    (IntegralType, "integer"),
    (FractionalType, "number"),
    (BooleanType, "boolean"),
    (DateType, "date"),
    ((TimestampType, TimestampNTZType), "timestamp"),
    (BinaryType, "binary"),
)
_KEY = ["table_name", "column_name"]
_DECLARED = "table_name string, column_name string, kind string, declared_length int, column_default string, nullable boolean"


def build_column_report(migration: Migration) -> DataFrame:
    """Return the saved definition and load statistics of each column in a migration to a folder target.

    ``broken_rows`` counts the quarantined rows that violate the column's constraints, regardless of other violations.
    """
    column_definitions, violation_dfs = [], []
    for table in (
        migration.target.definition(planned_table.name)
        for planned_table in migration.plan.tables
    ):
        for field in table.schema:
            kind = next(
                (kind for types, kind in _KINDS if isinstance(field.dataType, types)),
                "text",
            )
            limits = table.limits.get(field.name, ColumnLimits())
            nullable = not limits.required and field.name not in table.primary_key
            column_definitions.append(
                (
                    table.name,
                    field.name,
                    kind,
                    limits.max_length,
                    limits.default,
                    nullable,
                )
            )
        invalid_columns = F.array_distinct(
            F.transform(
                REASONS, lambda reason: F.regexp_replace(reason, r"\A[^:]*:", "")
            )
        )
        rejected_df = migration.conversion.quarantine(table.name).select(
            F.explode(invalid_columns).alias("column_name")
        )
        violation_dfs.append(
            prepend_literal_columns(rejected_df, table_name=table.name)
        )
    violation_counts_df = (
        union_all(violation_dfs).groupBy(_KEY).agg(F.count("*").alias("broken_rows"))
    )
    profile_df = profile_tables(
        migration.database().tables, ["total_rows", "null_cells"]
    )
    return (
        create_local_df(migration.target.spark, column_definitions, _DECLARED)
        .join(violation_counts_df, _KEY, "left")
        .fillna(0, ["broken_rows"])
        .join(
            profile_df.select(
                *_KEY, F.col("total_rows").alias("loaded_rows"), "null_cells"
            ),
            _KEY,
        )
    )
