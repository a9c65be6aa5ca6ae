"""Jobs that apply each cleaning rule in isolation to a full table to preview its effect before a migration."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.execution import prepend_literal_columns, union_all
from tableferry.functions import booleans
from tableferry.functions.nulls import NULL_POLICIES, null_marker
from tableferry.functions.parsing import parse_hex, parse_integer
from tableferry.jobs.estate import TABLE_SPECS, Workspace
from tableferry.migration.transforms import apply_transforms
from tableferry.model import Database
from tableferry.operators import cleaning
from tableferry.plans import drafting
from tableferry.plans.conversions import accepted_rows
from tableferry.plans.routes import ROUTES
from tableferry.sources.tables import read_table, read_tables

_CLAIM_OFFSETS = TABLE_SPECS["meal_claims"].utc_offsets


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the four null policies to three roster string columns, with one output column per policy."""
    roster_df = read_table(spark, data_dir, "roster_export")
    cells_df = roster_df.unpivot(
        "row_no", ["grade", "pupil_name", "remarks"], "column_name", "cell"
    )
    policy_columns = [
        policy(F.col("cell")).alias(f"as_{name}")
        for name, policy in NULL_POLICIES.items()
    ]
    return cells_df.select("row_no", "column_name", *policy_columns)


def normalize_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each of the four boolean policies to the roster's boarder flag."""
    flag = F.col("is_boarder")
    truthy = booleans.truthy(flag)
    return read_table(spark, data_dir, "roster_export").select(
        "row_no",
        truthy.alias("truthy"),
        booleans.text_to_bit(flag).alias("text_to_bit"),
        booleans.bool_to_bit(truthy).alias("bool_to_bit"),
        booleans.bit_to_letter(flag).alias("bit_to_letter"),
    )


def null_special_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN and infinite claim rates with null, leaving the equivalent strings in notes unchanged."""
    claims_df = read_table(spark, data_dir, "meal_claims")
    return cleaning.null_special_floats(
        claims_df.select("claim_id", "unit_rate", "note")
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace and remove carriage returns from the roster's string columns."""
    return cleaning.clean_text(read_table(spark, data_dir, "roster_export"))


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast four roster columns, keeping every row and listing the columns that fail to parse in each."""
    target_types = {
        "enrol_id": "bigint",
        "days_present": "bigint",
        "score": "double",
        "is_boarder": "boolean",
    }
    roster_df = read_table(spark, data_dir, "roster_export").select(
        "row_no", *target_types
    )
    return cleaning.cast_columns(
        cleaning.normalize_nulls(roster_df, "empty_or_word"), target_types
    )


def format_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the roster's dates and timestamps for each target type."""
    temporal_df = read_table(spark, data_dir, "roster_export").selectExpr(
        "row_no",
        "enrolled_on AS date_text",
        "updated_at AS datetime_text",
        "updated_at AS iso_text",
    )
    return cleaning.format_temporal(
        temporal_df,
        {"date_text": "date", "datetime_text": "datetime", "iso_text": "iso"},
    )


def strip_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each claim's submission timestamp to the local time of the submitter's session."""
    claims_df = cleaning.strip_timezone(
        read_table(spark, data_dir, "meal_claims"), utc_offsets=_CLAIM_OFFSETS
    )
    return claims_df.select("claim_id", "submitted_at")


def decimals_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each claim's amount to a string without losing precision."""
    return cleaning.decimals_to_text(
        read_table(spark, data_dir, "meal_claims").select("claim_id", "amount")
    )


def nested_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each claim's arrays and nested kitchen column to JSON strings."""
    claims_df = read_table(spark, data_dir, "meal_claims")
    return cleaning.nested_to_json(
        claims_df.select("claim_id", "allergens", "daily_counts", "kitchen")
    )


def validate_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim details and roster extras that a strict JSON column would reject."""
    claims_df, roster_df = read_tables(
        spark, data_dir, "meal_claims", "roster_export"
    ).values()
    cells_df = union_all(
        [
            prepend_literal_columns(
                claims_df.selectExpr("claim_id AS row_id", "details AS cell_text"),
                table_name="meal_claims",
            ),
            prepend_literal_columns(
                roster_df.selectExpr("row_no AS row_id", "extras AS cell_text"),
                table_name="roster_export",
            ),
        ]
    )
    return (
        cleaning.validate_json(cells_df, ["cell_text"])
        .where(F.size("invalid_json") > 0)
        .drop("invalid_json")
    )


def convert_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip claim signatures and roster badges through hex encoding and back to bytes."""
    claims_df, roster_df = read_tables(
        spark, data_dir, "meal_claims", "roster_export"
    ).values()
    signatures_df = claims_df.selectExpr(
        "claim_id AS row_id", "signature AS hex_text", "false AS malformed"
    )
    badges_df = (
        roster_df.withColumn("badge", null_marker(F.col("badge")))
        .withColumn("decoded", parse_hex(F.col("badge")))
        .selectExpr(
            "row_no AS row_id",
            "decoded AS hex_text",
            "badge IS NOT NULL AND decoded IS NULL AS malformed",
        )
    )
    combined_df = prepend_literal_columns(
        signatures_df, table_name="meal_claims"
    ).unionByName(prepend_literal_columns(badges_df, table_name="roster_export"))
    converted_df = cleaning.binary_to_hex(combined_df).withColumn(
        "payload", F.unhex("hex_text")
    )
    return converted_df.selectExpr(
        "table_name",
        "row_id",
        "hex_text",
        "payload",
        "length(payload) AS byte_count",
        "malformed",
    )


def conform_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims as the direct copy would write them."""
    return cleaning.conform_direct(
        read_table(spark, data_dir, "meal_claims"), utc_offsets=_CLAIM_OFFSETS
    )


def conform_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the claims to the PostgreSQL-to-MySQL route and return the accepted rows."""
    return accepted_rows(
        drafting.conform_to_route(
            read_table(spark, data_dir, "meal_claims"), ROUTES["pg_to_mysql"]
        )
    )


def apply_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a custom transform to each of three tables; a table is not published if its transform raises."""
    transforms = {
        "schools": _normalize_phone,
        "satscores": _normalize_school_name,
        "roster_export": _normalize_days_present,
    }
    source = Database(read_tables(spark, data_dir, *transforms))
    return apply_transforms(
        source, transforms, Workspace.create(spark, "transform").target()
    )


def _normalize_phone(schools: DataFrame) -> DataFrame:
    return schools.withColumn("phone", F.regexp_replace("phone", "[^0-9]", ""))


def _normalize_school_name(scores: DataFrame) -> DataFrame:
    @F.pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return scores.withColumn("sname", normalize_nfc("sname"))


def _normalize_days_present(roster: DataFrame) -> DataFrame:
    days = F.col("days_present")
    parse_error = F.when(
        days.isNotNull(),
        F.raise_error(F.format_string("days_present is no integer: '%s'", days)),
    )
    return roster.withColumn(
        "days_present", F.coalesce(parse_integer(days).cast("string"), parse_error)
    )
