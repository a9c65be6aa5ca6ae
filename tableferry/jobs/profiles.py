"""Jobs that profile full tables to derive a target schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tableferry.execution import prepend_literal_columns, parallel_map, union_all
from tableferry.functions.columns import columns_of_type
from tableferry.jobs.estate import read_delivered_files
from tableferry.operators import keys, profiling
from tableferry.operators.aggregates import first_and_last_rows
from tableferry.operators.kinds import infer_kinds
from tableferry.operators.minimal_keys import build_key_report
from tableferry.operators.sizing import SIZING_MEASURES, SIZING_POLICIES, sized_type
from tableferry.sources.deliveries import profile_files, sample_records
from tableferry.sources.tables import read_table, read_tables

_KEY_CANDIDATES = {
    "meal_claims": ("claim_id", "cds_code", "claim_uuid"),
    "query_runs": ("question_id", "attempt", "route"),
    "conversations": ("conv_id", "turn", "role"),
    "lineitem": ("l_orderkey", "l_partkey", "l_linenumber"),
}


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, maximum length, and null and empty counts for each column of three tables."""
    tables = read_tables(spark, data_dir, "roster_export", "satscores", "documents")
    return profiling.profile_tables(
        tables, ["total_rows", "max_length", "null_cells", "empty_cells"]
    ).drop("data_type")


def profile_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record count and maximum length for each column of each delivered inspections file."""
    return profile_files(
        read_delivered_files(
            spark, data_dir, "inspections.csv", "inspections_cleaned.csv"
        )
    )


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five records of each delivered inspections file, truncating long values."""
    return sample_records(read_delivered_files(spark, data_dir, "inspections.csv"))


def sample_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the first and last five rows of each recorded query result."""
    sample_df = first_and_last_rows(
        read_table(spark, data_dir, "result_rows"), ["question_id", "attempt"], "row_no"
    )
    return sample_df.select(
        "question_id", "attempt", "section", "row_no", "total_rows", "cells"
    )


def widest_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty string columns of each table by maximum value length."""
    tables = read_tables(
        spark, data_dir, "schools", "frpm", "roster_export", "meal_claims"
    )
    widest_df = profiling.widest_columns(
        profiling.profile_tables(tables, ["max_length"], (StringType,))
    )
    return widest_df.select("table_name", "place", "column_name", "max_length")


def size_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive target types for string and integer columns under the buffered and text-first sizing policies."""
    tables = read_tables(spark, data_dir, "schools", "roster_export", "meal_claims")
    return profiling.profile_tables(
        tables, SIZING_MEASURES, (StringType, IntegralType)
    ).select(
        "table_name",
        "column_name",
        F.when(F.col("data_type") == "string", F.col("max_text_length")).alias(
            "max_length"
        ),
        *[sized_type(policy).alias(f"{policy}_type") for policy in SIZING_POLICIES],
    )


def detect_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count WKT geometries in each string column and map columns that contain any to LONGTEXT."""
    tables = read_tables(spark, data_dir, "roster_export", "meal_claims")
    target_type = F.when(F.col("geometry_cells") > 0, "LONGTEXT").alias("target_type")
    profile_df = profiling.profile_tables(tables, ["geometry_cells"], (StringType,))
    return profile_df.select("table_name", "column_name", "geometry_cells", target_type)


def infer_column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the kind of data in each string column of the roster and staff tables, without sampling."""
    return union_all(
        prepend_literal_columns(
            infer_kinds(df, columns_of_type(df, StringType)), table_name=name
        )
        for name, df in read_tables(spark, data_dir, "roster_export", "staff").items()
    )


def infer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check one- and two-column candidate keys of four tables with exact counts and propose the best per table."""

    def infer_table_keys(name: str) -> DataFrame:
        candidates_df = keys.infer_keys(
            read_table(spark, data_dir, name), _KEY_CANDIDATES[name], max_columns=2
        )
        return prepend_literal_columns(candidates_df, table_name=name)

    return union_all(parallel_map(spark, infer_table_keys, _KEY_CANDIDATES))


def discover_minimal_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all minimal keys of five tables, with no limit on column count, and propose the best per table."""
    tables = read_tables(
        spark, data_dir, "schools", "frpm", "teams", "catalog_columns", "lineitem"
    )
    return union_all(
        parallel_map(
            spark,
            lambda name: prepend_literal_columns(
                build_key_report(tables[name]), table_name=name
            ),
            tables,
        )
    )


def shortlist_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortlist likely keys using approximate distinct counts of all string and integer columns."""
    return union_all(
        prepend_literal_columns(
            keys.shortlist_keys(df, columns_of_type(df, StringType, IntegralType)),
            table_name=name,
        )
        for name, df in read_tables(
            spark, data_dir, "meal_claims", "roster_export", "schools"
        ).items()
    )


def add_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a deterministic, gapless surrogate key to the meal counts, ordered by school, year and size."""
    order_by = ["cds_code", "academic_year", "enrollment_k12", "frpm_k12"]
    return keys.add_surrogate_key(
        read_table(spark, data_dir, "frpm").select(order_by), order_by
    )
